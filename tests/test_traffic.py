"""Cells crossed by route paths, against exact fractions along each line."""

from __future__ import annotations

import random
from fractions import Fraction

from spokes.operators.traffic import crossed_cells, street_traffic_map


def cells_of_line(a, b):
    """Cells at every edge crossing of the line and halfway between crossings."""
    cuts = {Fraction(0), Fraction(1)}
    for (p, q), size in zip(zip(a, b), (100, 200)):
        if p != q:
            low, high = sorted((p, q))
            cuts |= {Fraction(edge - p, q - p) for edge in range(-(-low // size) * size, high + 1, size)}
    cuts = sorted(cuts)
    points = cuts + [(s + t) / 2 for s, t in zip(cuts, cuts[1:])]
    return {((a[0] + t * (b[0] - a[0])) // 100, (a[1] + t * (b[1] - a[1])) // 200) for t in points}


def test_cells_match_exact_fractions(spark):
    rng = random.Random(5)
    paths = {"lone": [(300, 400)], "edge": [(0, 0), (300, 600), (300, -600), (-300, -600), (0, 0)]}
    for i in range(60):
        step = rng.choice([1, 50, 100])
        paths[f"r{i}"] = [(rng.randint(-9, 9) * step, rng.randint(-9, 9) * step) for _ in range(rng.randint(1, 5))]
    rows = [(name, "z", i, y / 1e5, x / 1e5) for name, path in paths.items() for i, (y, x) in enumerate(path)]
    vertices = spark.createDataFrame(rows, "origin_id string, dest_id string, seq int, lat double, lon double")
    got = {(r.origin_id, r.cell_y, r.cell_x) for r in crossed_cells(vertices).collect()}
    assert got == {(name, y, x) for name, path in paths.items()
                   for a, b in zip(path, path[1:] + path[-1:]) for y, x in cells_of_line(a, b)}
    counts = spark.createDataFrame([("lone", "z", 7), ("unrouted", "z", 1)], "origin_id string, dest_id string, count long")
    assert [tuple(r) for r in street_traffic_map(vertices, counts).collect()] == [(3, 2, 1, 7)]
