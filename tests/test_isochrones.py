"""Triangulation, grid interpolation and contouring against brute force."""

from __future__ import annotations

import itertools
import json
import math
import random

import numpy as np
import pytest

from spokes.operators import isochrones as iso
from spokes.operators import travel_time
from spokes.sources.schemas import TRIPS


def brute_delaunay(points: dict[str, tuple[float, float]]) -> set[tuple[str, str, str]]:
    """Every triple whose circumcircle holds no other point strictly inside."""
    ids = list(points)
    xy = np.array([points[i] for i in ids])
    out = set()
    for a, b, c in itertools.combinations(range(len(ids)), 3):
        (ax, ay), (bx, by), (cx, cy) = xy[a], xy[b], xy[c]
        d = 2 * (ax * (by - cy) + bx * (cy - ay) + cx * (ay - by))
        if abs(d) < 1e-15:
            continue
        ux = ((ax**2 + ay**2) * (by - cy) + (bx**2 + by**2) * (cy - ay) + (cx**2 + cy**2) * (ay - by)) / d
        uy = ((ax**2 + ay**2) * (cx - bx) + (bx**2 + by**2) * (ax - cx) + (cx**2 + cy**2) * (bx - ax)) / d
        r2 = (ax - ux) ** 2 + (ay - uy) ** 2
        dist2 = (xy[:, 0] - ux) ** 2 + (xy[:, 1] - uy) ** 2
        dist2[[a, b, c]] = np.inf
        if np.all(dist2 >= r2 * (1 - 1e-12)):
            out.add(tuple(sorted((ids[a], ids[b], ids[c]))))
    return out


def stations_df(spark, points):
    rows = [(k, f"Station {k}", y, x) for k, (x, y) in points.items()]
    return spark.createDataFrame(rows, "id string, name string, lat double, lon double")


def triangles(spark, points):
    got = iso.station_triangulation(stations_df(spark, points)).collect()
    return {(r.a_id, r.b_id, r.c_id) for r in got}


@pytest.mark.parametrize("seed", [1, 2])
def test_uniform_points_match_brute_force(spark, seed):
    rng = random.Random(seed)
    pts = {str(i): (10.6 + rng.random() * 0.2, 59.9 + rng.random() * 0.06) for i in range(45)}
    assert triangles(spark, pts) == brute_delaunay(pts)


def test_clustered_points_with_far_outliers(spark):
    # A dense centre, a sparse ring and two far stations force several widening rounds.
    rng = random.Random(5)
    pts = {f"c{i}": (10.75 + rng.gauss(0, 0.003), 59.91 + rng.gauss(0, 0.002)) for i in range(30)}
    pts.update({f"r{i}": (10.75 + 0.05 * math.cos(i), 59.91 + 0.03 * math.sin(i)) for i in range(8)})
    pts.update({"far1": (11.5, 60.4), "far2": (9.9, 59.2)})
    assert triangles(spark, pts) == brute_delaunay(pts)


def test_coincident_stations_merge_into_smallest_id(spark):
    pts = {"1": (0.0, 0.0), "2": (1.0, 0.0), "3": (0.0, 1.0)}
    df = stations_df(spark, pts).unionByName(
        spark.createDataFrame([("9", "dup", 0.0, 0.0)], "id string, name string, lat double, lon double"))
    got = {(r.a_id, r.b_id, r.c_id) for r in iso.station_triangulation(df).collect()}
    assert got == {("1", "2", "3")}


@pytest.mark.parametrize("pts", [
    {},
    {"1": (0.0, 0.0), "2": (1.0, 1.0)},
    {"1": (0.0, 0.0), "2": (1.0, 1.0), "3": (2.0, 2.0), "4": (3.0, 3.0)},
])
def test_degenerate_inputs_give_no_triangles(spark, pts):
    assert triangles(spark, pts) == set()


def test_barycentric_interpolation_example(spark):
    # Values 0, 10, 20 at (0, 0), (1, 0), (0, 1) give 7.5 at (0.25, 0.25).
    pts = {"a": (0.0, 0.0), "b": (1.0, 0.0), "c": (0.0, 1.0)}
    st = stations_df(spark, pts)
    matrix = spark.createDataFrame(
        [("o", "a", 0.0, "observed"), ("o", "b", 10.0, "observed"), ("o", "c", 20.0, "observed")],
        "origin_id string, dest_id string, minutes double, source string")
    grid = iso.travel_time_grid(matrix, st, n=5, lat=(0.0, 1.0), lon=(0.0, 1.0))
    cells = {(r.ix, r.iy): r.minutes for r in grid.collect()}
    assert len(cells) == 25
    assert math.isclose(cells[(1, 1)], 7.5)
    assert cells[(0, 0)] == 0.0
    assert cells[(4, 4)] == 60.0


def test_null_vertex_value_fills(spark):
    pts = {"a": (0.0, 0.0), "b": (1.0, 0.0), "c": (0.0, 1.0)}
    matrix = spark.createDataFrame(
        [("o", "a", 0.0, "self"), ("o", "b", None, "estimated"), ("o", "c", 20.0, "observed")],
        "origin_id string, dest_id string, minutes double, source string")
    grid = iso.travel_time_grid(matrix, stations_df(spark, pts), n=5, lat=(0.0, 1.0), lon=(0.0, 1.0))
    assert {r.minutes for r in grid.collect()} == {60.0}


def point_in_ring(x, y, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def test_contours_enclose_the_faster_region(spark):
    n = 40
    lat, lon = (59.898, 59.955), (10.648, 10.818)
    rows = []
    for iy in range(n):
        for ix in range(n):
            rows.append(("o", ix, iy, 30.0 * math.hypot(ix - 20, iy - 18) / n))
    grid = spark.createDataFrame(rows, "origin_id string, ix int, iy int, minutes double")
    polys = iso.isochrone_polygons(grid, bands=(5, 10, 15, 40), n=n, lat=lat, lon=lon).collect()
    bands = {r.time_band_min: json.loads(r.coordinates) for r in polys}
    assert set(bands) == {5, 10, 15, 40}
    dx, dy = (lon[1] - lon[0]) / (n - 1), (lat[1] - lat[0]) / (n - 1)
    for band, geo in bands.items():
        ring = geo["coordinates"][0]
        assert geo["type"] == "Polygon" and ring[0] == ring[-1]
        # Interior points only: a band reaching the grid edge runs along it.
        for iy in range(1, n - 1, 3):
            for ix in range(1, n - 1, 3):
                v = 30.0 * math.hypot(ix - 20, iy - 18) / n
                if abs(v - band) < 1.0:
                    continue
                inside = point_in_ring(lon[0] + ix * dx, lat[0] + iy * dy, ring)
                assert inside == (v < band), (band, ix, iy)


def test_bands_use_the_preceding_band_as_hole(spark):
    def square(k):
        return json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [k, 0], [k, k], [0, k], [0, 0]]]})
    polys = spark.createDataFrame([("s", 5, square(1)), ("s", 10, square(2)), ("s", 20, square(4))],
                                  "station_id string, time_band_min int, coordinates string")
    got = {r.time_band_min: r for r in iso.isochrone_bands(polys).collect()}
    assert got[5].hole is None
    assert [(p.lat, p.lon) for p in got[10].hole] == [(0, 0), (0, 1), (1, 1), (1, 0)]
    assert got[20].hole is None
    assert len(got[20].outer) == 4


def test_isochrones_by_station_nests_bands(spark):
    polys = spark.createDataFrame([("a", 5, "p5"), ("a", 10, "p10")],
                                  "station_id string, time_band_min int, coordinates string")
    st = spark.createDataFrame([("a", "A", 1.0, 2.0), ("b", "B", 3.0, 4.0)],
                               "id string, name string, lat double, lon double")
    got = {r.id: r.isochrones for r in iso.isochrones_by_station(polys, st).collect()}
    assert got == {"a": {5: "p5", 10: "p10"}, "b": {}}


def hull_size(points: dict[str, tuple[float, float]]) -> int:
    """Points on the boundary of the convex hull, collinear boundary points included."""
    pts = sorted(set(points.values()))

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) < 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) < 0:
            upper.pop()
        upper.append(p)
    return len(set(lower[:-1] + upper[:-1]))


def test_lattice_gives_one_valid_triangulation(spark):
    # A 5 x 4 lattice: every unit square is four cocircular stations.
    pts = {f"{i:02d}{j:02d}": (10.70 + i * 0.01, 59.90 + j * 0.01) for i in range(5) for j in range(4)}
    tris = triangles(spark, pts)
    n, h = len(pts), hull_size(pts)
    assert len(tris) == 2 * n - h - 2
    area = 0.0
    for a, b, c in tris:
        (ax, ay), (bx, by), (cx, cy) = pts[a], pts[b], pts[c]
        area += abs((bx - ax) * (cy - ay) - (by - ay) * (cx - ax)) / 2
        d = 2 * (ax * (by - cy) + bx * (cy - ay) + cx * (ay - by))
        ux = ((ax**2 + ay**2) * (by - cy) + (bx**2 + by**2) * (cy - ay) + (cx**2 + cy**2) * (ay - by)) / d
        uy = ((ax**2 + ay**2) * (cx - bx) + (bx**2 + by**2) * (ax - cx) + (cx**2 + cy**2) * (bx - ax)) / d
        r2 = (ax - ux) ** 2 + (ay - uy) ** 2
        for k, (x, y) in pts.items():
            if k not in (a, b, c):
                assert (x - ux) ** 2 + (y - uy) ** 2 >= r2 * (1 - 1e-6)
    assert math.isclose(area, 0.04 * 0.03, rel_tol=1e-6)


def test_polygons_need_no_table_of_grids(spark):
    rng = random.Random(6)
    pts = {str(i): (10.648 + rng.random() * 0.17, 59.898 + rng.random() * 0.057) for i in range(25)}
    rows = [(o, d, None if rng.random() < 0.03 else 300 * math.dist(pts[o], pts[d])) for o in list(pts)[:6] for d in pts]
    matrix, stations = spark.createDataFrame(rows, "origin_id string, dest_id string, minutes double"), stations_df(spark, pts)
    through_grid = iso.isochrone_polygons(iso.travel_time_grid(matrix, stations)).collect()
    assert through_grid and sorted(iso.isochrones_of_matrix(matrix, stations).collect()) == sorted(through_grid)


def test_stations_of_many_pairs_come_from_few_moved_trips(spark, monkeypatch):
    # made-up trips: station 1 is first seen, under another name, in a trip of 9,000 s that is an outlier
    rows = [("2024/01/a.json", i, "2024-01-03 08:00:00", None, 9000 if i == 0 else 60 + i, o, f"{o} old" if i == 0 else o, 59.9, 10.0 + int(o) / 100,
             d, d if i % 2 else None, 59.9, 10.0 + int(d) / 100) for o, d in (("1", "2"), ("3", "4"), ("4", "1")) for i in range(o != "1", 12)]
    rows = [(r[0], at, *r[2:]) for at, r in enumerate(rows)]
    trips = spark.createDataFrame(rows, TRIPS)
    fences = travel_time.trip_fences(trips, broadcast_rows=0)
    expected = {tuple(r) for r in travel_time.isochrone_stations(travel_time.iqr_kept(trips)).collect()}
    moved, within = [], travel_time.within_fences
    monkeypatch.setattr(travel_time, "within_fences", lambda rows, *more, **named: moved.append(rows) or within(rows, *more, **named))
    assert {tuple(r) for r in travel_time.kept_stations(trips, fences, broadcast_rows=0).collect()} == expected
    assert ("1", "1", 59.9, 10.01) in expected and moved[-1].count() < trips.count()
