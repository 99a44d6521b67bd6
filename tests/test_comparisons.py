"""Comparisons with the year before and with routed times, and route use, on hand-built records."""

from __future__ import annotations

import pytest

from spokes.operators import flows, routes, travel_time
from spokes.sources.schemas import TRIPS


def trips(spark, records):
    # Made-up trip records: (start month, start id, end id).
    return spark.createDataFrame(
        [("2024/01/a.json", i, f"{month}-03 08:00:00", None, 60, o, "A", 59.9, 10.0, d, "B", 59.9, 10.1)
         for i, (month, o, d) in enumerate(records)], TRIPS)


def test_growth_compares_only_stations_in_use_in_both_years(spark):
    t = trips(spark, [("2023-05", "1", "2")] * 2 + [("2023-05", "3", "1")] + [("2024-05", "1", "2")] * 3
              + [("2024-05", "9", "1")] * 4 + [("2024-06", "1", "1"), ("2024-07", None, "1")])
    got = {r.period: tuple(r)[1:] for r in flows.like_for_like_growth(t).collect()}
    assert got == {"2023-05": (3, 0, 0, 0, None), "2024-05": (7, 1, 3, 2, 0.5), "2024-06": (1, 0, 0, 0, None)}


def test_routed_times_are_compared_per_direction(spark):
    pair = "origin_id string, dest_id string"
    kept = spark.createDataFrame([("1", "2", 100), ("1", "2", 300), ("2", "1", 50), ("3", "4", -10), ("5", "6", 7)], f"{pair}, duration long")
    routed = spark.createDataFrame([("1", "2", 100), ("3", "4", 0), ("5", "6", None), ("7", "8", 9)], f"{pair}, duration_sec long")
    got = {tuple(r) for r in travel_time.route_time_check(kept, routed).collect()}
    assert got == {("1", "2", 2, 200.0, 100, 2.0), ("3", "4", 1, -10.0, 0, None)}


def test_forced_requests_ignore_the_cache_but_not_unknown_stations(spark):
    plan = spark.createDataFrame([("1", "2"), ("2", "1")], "origin_id string, dest_id string")
    catalog = spark.createDataFrame([("1", 59.0, 10.0), ("2", 60.0, 11.0)], "id string, lat double, lon double")
    got = {tuple(r) for r in routes.route_requests(plan, None, catalog, force=True).collect()}
    assert got == {("1", "2", 59.0, 10.0, 60.0, 11.0, "BICYCLE", "METRIC"), ("2", "1", 60.0, 11.0, 59.0, 10.0, "BICYCLE", "METRIC")}
    with pytest.raises(Exception, match="station not in catalog"):
        routes.route_requests(plan, None, catalog.where("id = '1'"), force=True).collect()


def test_yearly_route_use_keeps_ids_that_hold_the_key_separator(spark):
    t = trips(spark, [("2024-05", "a|b", "2"), ("2024-06", "a|b", "2"), ("2023-05", "a|b", "2")])
    slim = spark.createDataFrame([("a|b", "2"), ("a", "b")], "origin_id string, dest_id string")
    counts = routes.route_density_counts(slim, flows.pair_period_counts(t), flows.route_pair_counts(t), "year", "2024")
    assert {tuple(r) for r in counts.collect()} == {("a|b", "2", 2), ("a", "b", 0)}
