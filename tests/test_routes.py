"""Route cache resolution, requests, upserts and slim routes on hand-built documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spokes.operators import routes
from spokes.sources.schemas import ROUTE_CACHE, ROUTE_FETCHES


def response(metres: int, duration: str | None, poly: str | None):
    return {"routes": [{"distanceMeters": metres, "duration": duration, "polyline": {"encodedPolyline": poly}}]}


@pytest.fixture
def cache(spark):
    rows = [
        ("1_2.json", "1", "2", "2026-01-01T10:00:00.000001", response(1005, "300s", "_p~iF~ps|U")),
        ("2_1.json", None, None, "2026-01-02T10:00:00.000001", response(990, "301.5s", "")),
        ("1_3.json", "1", "3", "2026-01-03T10:00:00.000001", None),
        ("3_1.json", "3", "1", "2026-01-04T10:00:00.000001", {"routes": []}),
    ]
    return spark.createDataFrame(rows, ROUTE_CACHE)


@pytest.fixture
def plan(spark):
    return spark.createDataFrame([("1", "2"), ("2", "1"), ("1", "3"), ("2", "3")], "origin_id string, dest_id string")


def test_resolve_hits_and_misses(spark, cache, plan):
    got = {(r.origin_id, r.dest_id): r.cached for r in routes.route_cache_resolve(plan, cache).collect()}
    # A document without a response is a miss; one with an empty route list is still a cached answer.
    assert got == {("1", "2"): True, ("2", "1"): True, ("1", "3"): False, ("2", "3"): False}
    forced = routes.route_cache_resolve(plan, cache, force=True)
    assert forced.where("cached").count() == 0 and forced.count() == 4
    report = routes.resolve_report(routes.route_cache_resolve(plan, cache)).first()
    assert (report.hits, report.misses) == (2, 2)


def test_requests_need_known_stations_only_on_a_miss(spark, cache, plan):
    catalog = spark.createDataFrame([("1", 59.9, 10.7), ("2", 59.91, 10.71), ("3", 59.92, 10.72)],
                                    "id string, lat double, lon double")
    req = {(r.origin_id, r.dest_id): r for r in routes.route_requests(plan, cache, catalog).collect()}
    assert set(req) == {("1", "3"), ("2", "3")}
    assert req[("2", "3")].dest_lat == 59.92 and req[("2", "3")].travel_mode == "BICYCLE"
    partial = catalog.where(F.col("id") != "3")
    with pytest.raises(Exception, match="station not in catalog"):
        routes.route_requests(plan, cache, partial).collect()
    only_hits = spark.createDataFrame([("1", "2")], "origin_id string, dest_id string")
    assert routes.route_requests(only_hits, cache, catalog.where(F.col("id") == "9")).count() == 0


def test_upsert_keeps_cache_unless_forced_and_is_idempotent(spark, cache):
    fetches = spark.createDataFrame([
        (10, "1", "2", "2026-03-01T00:00:00.000000", response(2000, "400s", "abc")),
        (11, "1", "3", "2026-03-01T00:00:00.000000", response(1500, "200s", "_p~iF~ps|U")),
        (12, "1", "3", "2026-03-01T00:00:00.000000", response(1600, "210s", "_p~iF~ps|U")),
        (13, "4", "5", "2026-03-02T00:00:00.000000", None),
    ], ROUTE_FETCHES)
    merged = {(r.origin_id, r.dest_id): r for r in routes.route_cache_upsert(cache, fetches).collect()}
    assert merged[("1", "2")].source == "cache"
    assert merged[("1", "3")].source == "fetch" and merged[("1", "3")].response.routes[0].distanceMeters == 1600
    assert ("4", "5") not in merged
    forced = {(r.origin_id, r.dest_id): r for r in routes.route_cache_upsert(cache, fetches, force=True).collect()}
    assert forced[("1", "2")].source == "fetch"
    again = routes.route_cache_upsert(cache, fetches)
    assert sorted(map(str, again.collect())) == sorted(map(str, routes.route_cache_upsert(cache, fetches).collect()))


def test_slim_routes(spark, cache):
    slim = {(r.origin_id, r.dest_id): r for r in routes.routes_slim(cache).collect()}
    assert set(slim) == {("1", "2"), ("2", "1")}
    assert slim[("1", "2")].duration_sec == 300 and slim[("1", "2")].distance_m == 1005
    assert slim[("2", "1")].duration_sec is None and slim[("2", "1")].encodedPolyline is None
    scan = {r.file_name: r.status for r in routes.route_cache_scan(cache).collect()}
    assert scan == {"1_2.json": "ok", "2_1.json": "ok", "1_3.json": "no_response", "3_1.json": "no_routes"}


def test_route_documents_keep_unreadable_ones(spark, tmp_path):
    from spokes.sources.route_json import read_route_json, route_documents

    # Made-up documents: a complete one, one without ids, and one cut off midway.
    (tmp_path / "1_2.json").write_text(
        '{\n "origin_id": "1", "dest_id": "2", "fetched_at": "t",\n "response": {"routes": [{"distanceMeters": 5,'
        ' "duration": "9s", "polyline": {"encodedPolyline": "a\\\\b"}}]}}')
    (tmp_path / "3_4.json").write_text('{"response": {"routes": []}}')
    (tmp_path / "5_6.json").write_text('{"origin_id": "5", "fetched_at": "t", "resp')
    got = {r.file_name: r for r in route_documents(read_route_json(spark, str(tmp_path))).collect()}
    assert got["1_2.json"].response.routes[0].polyline.encodedPolyline == "a\\b"
    assert tuple(got["3_4.json"])[1:5] == ("3", "4", None, True) and got["3_4.json"].response.routes == []
    assert tuple(got["5_6.json"])[1:] == ("5", "6", None, False, None)
