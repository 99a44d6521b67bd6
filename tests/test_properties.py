"""Properties that hold whatever the data: grains reconcile, symmetry, planes, layout."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokes.operators import flows, isochrones, profile, route_plan, stations, travel_time
from spokes.plans import batch
from spokes.sources.tables import read_trips

from helpers import spark_rows


def test_flow_grains_reconcile(spark, sf_small):
    hourly = batch.station_hourly_counts(spark, sf_small)
    keys = ["station_id", "direction", "hour"]

    def rolled(grain: str, width: int):
        return (hourly.where(F.col("grain") == grain)
                .groupBy(F.substring("period", 1, width).alias("period"), *keys)
                .agg(F.sum("count").alias("count")))

    def at(grain: str):
        return hourly.where(F.col("grain") == grain).select("period", *keys, "count")

    assert spark_rows(rolled("day", 7)) == spark_rows(at("month"))
    assert spark_rows(rolled("month", 4)) == spark_rows(at("year"))
    totals = {r.station_id: (r["in"], r.out) for r in batch.station_totals(spark, sf_small).collect()}
    by_station = (at("year").groupBy("station_id").pivot("direction", ["in", "out"]).agg(F.sum("count")).collect())
    for r in by_station:
        assert (r["in"] or 0, r.out or 0) == totals[r.station_id]


def test_route_grains_reconcile(spark, sf_small):
    hourly = batch.route_hourly_counts(spark, sf_small)
    periods = batch.route_period_counts(spark, sf_small)
    months = (hourly.where(F.col("grain") == "month").groupBy("period", "route_key").agg(F.sum("count").alias("count")))
    assert spark_rows(months) == spark_rows(periods.where(F.col("grain") == "month").select("period", "route_key", "count"))
    per_pair = periods.where(F.col("grain") == "year").groupBy("route_key").agg(F.sum("count").alias("count"))
    assert spark_rows(per_pair) == spark_rows(batch.route_pair_counts(spark, sf_small).select("route_key", "count"))


def test_candidate_pairs_are_symmetric(spark, sf_small):
    pairs = {(r.origin_id, r.dest_id) for r in batch.pairs_both_directions(spark, sf_small).collect()}
    assert pairs and all((d, o) in pairs for o, d in pairs)
    freq = {(r.origin_id, r.dest_id): r.freq for r in batch.pair_two_way_frequency(spark, sf_small).collect()}
    assert all(freq[(o, d)] == freq[(d, o)] for o, d in freq)


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    trips = read_trips(spark, sf_small)
    shuffled = trips.repartition(7, "duration").sortWithinPartitions(F.desc("rec_index"))
    for op in (stations.station_catalog, profile.monthly_duration, flows.station_totals,
               lambda t: travel_time.isochrone_stations(travel_time.iqr_kept(t)),
               lambda t: route_plan.route_shortlist(t)):
        assert spark_rows(op(trips)) == spark_rows(op(shuffled))


points = st.lists(st.tuples(st.floats(0.0, 1.0), st.floats(0.0, 1.0)), min_size=4, max_size=14,
                  unique_by=lambda p: (round(p[0], 3), round(p[1], 3)))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pts=points, a=st.floats(-20, 20), b=st.floats(-20, 20), c=st.floats(0, 30))
def test_interpolation_reproduces_a_plane(spark, pts, a, b, c):
    ids = [f"s{i}" for i in range(len(pts))]
    stations_df = spark.createDataFrame([(i, i, y, x) for i, (x, y) in zip(ids, pts)],
                                        "id string, name string, lat double, lon double")
    matrix = spark.createDataFrame([("o", i, a * x + b * y + c, "observed") for i, (x, y) in zip(ids, pts)],
                                   "origin_id string, dest_id string, minutes double, source string")
    n = 9
    grid = isochrones.travel_time_grid(matrix, stations_df, n=n, lat=(0.0, 1.0), lon=(0.0, 1.0)).collect()
    assert len(grid) == n * n
    for r in grid:
        if r.minutes != isochrones.FILL_MINUTES:  # inside the hull
            assert math.isclose(r.minutes, a * r.lon + b * r.lat + c, rel_tol=1e-6, abs_tol=1e-6)


def test_period_lookup_clamps_to_the_timeline(spark, sf_small):
    timeline = batch.period_timeline(spark, sf_small)
    years = sorted(r.period for r in timeline.where(F.col("grain") == "year").collect())
    assert flows.period_at(timeline, "year", 0).first().period == years[0]
    assert flows.period_at(timeline, "year", 10_000).first().period == years[-1]
    assert flows.period_at(timeline, "year", -3).first().period == years[0]
    assert flows.period_at(timeline, "week", 0).count() == 0
