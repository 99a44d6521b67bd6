"""Polyline decoding, vertex tables, offsets and extents against plain Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from spokes.functions import decode_polyline
from spokes.functions.polyline import value_chunks
from spokes.operators import geometry


def encode_value(v: int) -> str:
    z = (v << 1) if v >= 0 else ~(v << 1)
    out = []
    while z >= 0x20:
        out.append(chr((0x20 | (z & 0x1F)) + 63))
        z >>= 5
    out.append(chr(z + 63))
    return "".join(out)


def encode(points: list[tuple[float, float]]) -> str:
    text, plat, plon = [], 0, 0
    for lat, lon in points:
        ilat, ilon = round(lat * 1e5), round(lon * 1e5)
        text.append(encode_value(ilat - plat) + encode_value(ilon - plon))
        plat, plon = ilat, ilon
    return "".join(text)


def test_known_example(spark):
    df = spark.createDataFrame([("_p~iF~ps|U_ulLnnqC_mqNvxq`@",)], "p string")
    pts = df.select(decode_polyline("p").alias("v")).first()["v"]
    assert [(round(p.lat, 5), round(p.lon, 5)) for p in pts] == [
        (38.5, -120.2), (40.7, -120.95), (43.252, -126.453)]


def test_vertex_table_round_trips_random_paths(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for r in range(40):
        n = rng.randint(1, 60)
        pts = [(round(rng.uniform(-89, 89), 5), round(rng.uniform(-179, 179), 5)) for _ in range(n)]
        rows.append((str(r), "x", encode(pts)))
        expected[str(r)] = pts
    routes = spark.createDataFrame(rows, "origin_id string, dest_id string, encodedPolyline string")
    got = geometry.route_vertices(routes).collect()
    by_route: dict[str, list] = {}
    for row in got:
        by_route.setdefault(row.origin_id, []).append((row.seq, row.lat, row.lon))
    assert set(by_route) == set(expected)
    for key, pts in expected.items():
        verts = sorted(by_route[key])
        assert [v[0] for v in verts] == list(range(len(pts)))
        for (_, lat, lon), (elat, elon) in zip(verts, pts):
            assert math.isclose(lat, elat, abs_tol=1e-9) and math.isclose(lon, elon, abs_tol=1e-9)


@pytest.mark.parametrize("text", [None, "", "_p~iF~ps|U_", "_p~iF~ps|U_ulL", "abc def", "~~~~~~~~~~~~~~?A"])
def test_malformed_polylines_give_no_vertices(spark, text):
    routes = spark.createDataFrame([("a", "b", text)], "origin_id string, dest_id string, encodedPolyline string")
    assert geometry.route_vertices(routes).count() == 0
    assert routes.select(decode_polyline("encodedPolyline").alias("v")).first()["v"] is None


def test_backslash_in_polyline(spark):
    pts = [(59.9, 10.7), (59.90016, 10.70001), (59.9, 10.7)]
    text = encode(pts)
    routes = spark.createDataFrame([("a", "b", text)], "origin_id string, dest_id string, encodedPolyline string")
    got = sorted((r.seq, r.lat, r.lon) for r in geometry.route_vertices(routes).collect())
    assert [(round(a, 5), round(b, 5)) for _, a, b in got] == pts


def test_offset_moves_right_of_travel(spark):
    v = spark.createDataFrame([("a", "b", 0, 60.0, 10.0), ("a", "b", 1, 60.0, 10.001),
                               ("c", "d", 0, 1.0, 1.0)],
                              "origin_id string, dest_id string, seq int, lat double, lon double")
    got = {(r.origin_id, r.seq): (r.lat, r.lon) for r in geometry.route_offset(v).collect()}
    assert math.isclose(got[("a", 0)][0], 60.0 - 0.000218182, abs_tol=1e-9)
    assert math.isclose(got[("a", 1)][0], 60.0 - 0.000218182, abs_tol=1e-9)
    assert got[("a", 0)][1] == 10.0
    assert got[("c", 0)] == (1.0, 1.0)


def test_extents_include_a_total_row(spark):
    v = spark.createDataFrame([("a", "b", 0, 1.0, 5.0), ("a", "b", 1, 3.0, 2.0), ("c", "d", 0, -1.0, 9.0)],
                              "origin_id string, dest_id string, seq int, lat double, lon double")
    rows = {(r.origin_id, r.dest_id): r for r in geometry.route_extents(v).collect()}
    assert rows[("a", "b")].first_lat == 1.0 and rows[("a", "b")].last_lon == 2.0
    total = rows[(None, None)]
    assert (total.min_lat, total.max_lat, total.min_lon, total.max_lon) == (-1.0, 3.0, 2.0, 9.0)
    assert total.first_lat is None


def test_very_long_polylines_decode(spark):
    row = spark.createDataFrame([("??" * 100_000, "??" * 5 + "_")], "long string, cut string").select(
        F.size(value_chunks("long")).alias("values"), value_chunks("cut").alias("cut")).first()
    assert row["values"] == 200_000 and row["cut"] is None
