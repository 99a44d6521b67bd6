"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from spokes.operators import geometry, isochrones
from spokes.plans import batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_trip_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    text = formatted(batch.trips_valid(spark, sf_small))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "started_at" not in read and "start_station_name" not in read
    assert "PushedFilters: [IsNotNull(duration)" in text


def test_pair_counts_aggregate_before_the_shuffle(spark, sf_small):
    text = plan(batch.route_pair_counts(spark, sf_small))
    assert "partial_sum" in text or "partial_count" in text


def test_vertex_decoding_shuffles_route_rows_once(spark):
    routes = spark.createDataFrame([("a", "b", "_p~iF~ps|U_ulLnnqC")],
                                   "origin_id string, dest_id string, encodedPolyline string")
    text = formatted(geometry.route_vertices(routes))
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 1
    assert "lambdafunction" not in text


def test_triangulation_has_no_cartesian_product(spark):
    st = spark.createDataFrame([(str(i), "n", 59.9 + (i % 7) * 0.01, 10.7 + (i // 7) * 0.013) for i in range(30)],
                               "id string, name string, lat double, lon double")
    tri = isochrones.station_triangulation(st)
    assert tri.count() > 0
    text = plan(tri)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_grid_has_no_cartesian_product(spark):
    st = spark.createDataFrame([("a", "A", 0.0, 0.0), ("b", "B", 0.0, 1.0), ("c", "C", 1.0, 0.0)],
                               "id string, name string, lat double, lon double")
    m = spark.createDataFrame([("a", "b", 1.0, "observed")], "origin_id string, dest_id string, minutes double, source string")
    text = plan(isochrones.travel_time_grid(m, st, n=4, lat=(0.0, 1.0), lon=(0.0, 1.0)))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_outlier_filter_broadcasts_counted_fences(spark, sf_small):
    from spokes.operators import travel_time
    from spokes.sources.tables import read_trips

    small = plan(travel_time.iqr_kept(read_trips(spark, sf_small)))
    assert "BroadcastHashJoin" in small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = travel_time.iqr_kept(read_trips(spark, sf_small), broadcast_rows=0)
        assert df.count() > 0
        assert "SortMergeJoin" in plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
