"""Publishing jobs write what they report, and incremental jobs add only new input."""

from __future__ import annotations

import json
import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from spokes.plans import batch, publish
from spokes.streaming import jobs as streams

from helpers import spark_rows


def test_eda_report_matches_its_parts(spark, sf_small, out_dir):
    report = publish.eda_report(spark, sf_small, out_dir).first()
    overview = batch.dataset_overview(spark, sf_small).first()
    assert report.n_trips == overview.n_trips
    moments = batch.duration_moments(spark, sf_small).first()
    assert report.duration_stats.mean_min == pytest.approx(moments.mean_min)
    assert report.duration_stats.median_min == pytest.approx(moments.median_min)
    assert report.duration_stats.kurtosis == pytest.approx(moments.kurtosis)
    months = batch.monthly_duration(spark, sf_small).orderBy("year", "month").collect()
    assert report.n_months == len(months)
    assert [(m.year, m.month, m.trip_count) for m in report.avg_by_month] == [
        (m.year, m.month, m.trip_count) for m in months]
    nulls = {r.column_name: r.nulls for r in batch.column_profile(spark, sf_small).collect()}
    assert dict(report.null_counts_per_column) == nulls
    names = batch.station_name_counts(spark, sf_small).orderBy(F.desc("trip_count"), "station_name").collect()
    assert [(s.station_name, s.trip_count) for s in report.station_trip_counts] == [
        (n.station_name, n.trip_count) for n in names]
    hist = batch.duration_histogram(spark, sf_small).orderBy("bin_min").collect()
    assert [(h.bin_min, h["count"]) for h in report.duration_distribution] == [(h.bin_min, h["count"]) for h in hist]
    published = spark.read.json(f"{out_dir}/eda_summary_stats").first()
    assert published.last_execution and published.data.n_trips == report.n_trips


def test_flow_counts_publish_writes_every_table(spark, sf_small, out_dir):
    counts = {r.table_name: r.rows for r in publish.flow_counts_publish(spark, sf_small, out_dir).collect()}
    assert counts["station_totals"] == batch.station_totals(spark, sf_small).count()
    assert counts["route_pair_counts"] == batch.route_pair_counts(spark, sf_small).count()
    hourly = batch.station_hourly_counts(spark, sf_small)
    for grain in ("year", "month"):
        assert counts[f"station_by_{grain}"] == hourly.where(F.col("grain") == grain).count()
    days = hourly.where(F.col("grain") == "day").groupBy(F.substring("period", 1, 4).alias("y")).count().collect()
    assert {f"station_by_day_{d.y}": d["count"] for d in days}.items() <= counts.items()
    route_days = spark.read.parquet(f"{out_dir}/route_by_day")
    assert route_days.count() == batch.route_hourly_counts(spark, sf_small).where(F.col("grain") == "day").count()
    meta = spark.read.json(f"{out_dir}/_metadata").first()
    assert meta.trips_processed == batch.flow_summary(spark, sf_small).first().trips_processed


def test_routes_export_publishes_lines_and_metadata(spark, sf_small, out_dir):
    got = publish.routes_export(spark, sf_small, out_dir)
    assert spark_rows(got) == spark_rows(batch.routes_slim(spark, sf_small))
    meta = spark.read.json(f"{out_dir}/routes_metadata").first()
    assert meta.rows == got.count()


def test_isochrone_precompute_writes_tables(spark, sf_small, out_dir):
    counts = {r.table_name: r.rows for r in publish.isochrone_precompute(spark, sf_small, out_dir).collect()}
    assert counts["stations"] == batch.isochrone_stations(spark, sf_small).count()
    polygons = spark.read.parquet(f"{out_dir}/polygons")
    assert counts["polygons"] == polygons.count()
    for r in polygons.limit(20).collect():
        geo = json.loads(r.coordinates)
        ring = geo["coordinates"][0]
        assert r.time_band_min in (5, 10, 15, 20) and ring[0] == ring[-1] and len(ring) >= 4


def split_trips(spark, data_dir: str, target: str) -> tuple[str, str]:
    """Split the trips into the records of the first half of the files and the rest.

    The first part is written as ``trips_a.parquet``; the rest waits under a
    name the stream ignores until the test moves it into place.
    """
    table = pq.read_table(f"{data_dir}/trips.parquet")
    files = sorted(set(table.column("file_path").to_pylist()))
    first = pa.array(files[: len(files) // 2])
    in_first = pc.is_in(table.column("file_path"), value_set=first)
    os.makedirs(target, exist_ok=True)
    a, b = f"{target}/trips_a.parquet", f"{target}/trips_b.parquet"
    pq.write_table(table.filter(in_first), a)
    pq.write_table(table.filter(pc.invert(in_first)), f"{target}/later.bin")
    pq.write_table(pq.read_table(f"{data_dir}/trip_files.parquet"), f"{target}/trip_files.parquet")
    return a, b


def test_incremental_ingest_adds_only_new_files(spark, sf_small, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "landed")
    _, b = split_trips(spark, sf_small, src)
    first = streams.trips_ingest_incremental(spark, src, out)
    n_first = first.count()
    assert streams.trips_ingest_incremental(spark, src, out).count() == n_first
    os.rename(f"{src}/later.bin", b)
    final = streams.trips_ingest_incremental(spark, src, out)
    expected = publish.trips_land(spark, sf_small, str(tmp_path / "full"))
    assert spark_rows(final) == spark_rows(expected)
    again = streams.trips_ingest_incremental(spark, src, out)
    assert again.count() == expected.count()


def test_change_log_snapshots_keep_the_current_result(spark, sf_small, tmp_path):
    from spokes.operators import flows
    from spokes.streaming import jobs

    src = tmp_path / "src"
    os.makedirs(src)
    table = pq.read_table(f"{sf_small}/trips.parquet")
    files = sorted(set(table.column("file_path").to_pylist()))
    for k in range(4):
        part = pa.array(files[k::4])
        pq.write_table(table.filter(pc.is_in(table.column("file_path"), value_set=part)), f"{src}/trips_{k}.parquet")
    out, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    keys = ["origin_id", "dest_id"]
    agg = flows.route_pair_counts(jobs.trip_stream(spark, str(src), max_files_per_trigger=1)).drop("route_key")
    jobs.run_available(jobs.aggregate_to_change_log(agg, out, ckpt, keys, ["count"], snapshot_every=2))
    assert sorted(os.listdir(f"{out}/snapshot")) == ["upto=1", "upto=3"]
    got = jobs.current_result(spark, out, keys, ["count"])
    expected = batch.route_pair_counts(spark, sf_small).select(*keys, "count")
    assert spark_rows(got) == spark_rows(expected)


def test_only_later_changes_are_grouped(spark, out_dir):
    def log(batch, *rows):
        spark.createDataFrame(rows, "year int, month int, trips long").write.parquet(f"{out_dir}/log/batch_id={batch}")

    current = lambda: streams.current_result(spark, out_dir, ["year", "month"], ["trips"])
    log(0, (2024, 1, 5), (2024, None, 2), (None, None, 1))
    assert "Exchange" not in current()._jdf.queryExecution().executedPlan().toString()
    assert set(map(tuple, current().collect())) == {(2024, 1, 5), (2024, None, 2), (None, None, 1)}
    log(1, (2024, None, 3), (2024, 2, 1))
    log(2, (2024, 2, 4))
    expected = [(2024, 1, 5), (2024, 2, 4), (2024, None, 3), (None, None, 1)]
    assert sorted(map(tuple, current().collect()), key=str) == expected
    current().write.parquet(f"{out_dir}/snapshot/upto=2")
    assert sorted(map(tuple, current().collect()), key=str) == expected
    log(3, (None, None, 6))
    assert sorted(map(tuple, current().collect()), key=str) == [*expected[:3], (None, None, 6)]


def test_streams_read_a_table_that_is_a_folder(spark, sf_small, tmp_path):
    src = str(tmp_path / "src")
    spark.read.parquet(f"{sf_small}/trips.parquet").repartition(3).write.parquet(f"{src}/trips.parquet")
    got = streams.route_pair_counts_stream(spark, src, str(tmp_path / "out"))
    assert spark_rows(got) == spark_rows(batch.route_pair_counts(spark, sf_small).select(*got.columns))


def test_a_rerun_replaces_all_years_of_the_daily_tables(spark, sf_small, tmp_path):
    out, src = str(tmp_path / "out"), str(tmp_path / "src")
    publish.flow_counts_publish(spark, sf_small, out)
    spark.read.parquet(f"{sf_small}/trips.parquet").where("started_at like '2024-%'").write.parquet(f"{src}/trips.parquet")
    names = {r.table_name for r in publish.flow_counts_publish(spark, src, out).collect()}
    assert {n for n in names if "_day_" in n} == {"station_by_day_2024", "route_by_day_2024"}


def test_a_second_merge_starts_from_the_first(spark, sf_small, tmp_path):
    out, src = str(tmp_path / "out"), str(tmp_path / "src")
    first = publish.route_cache_upsert(spark, sf_small, out).select("origin_id", "dest_id").collect()
    for name in ("route_cache", "route_fetches"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{src}/{name}.parquet")
    again = publish.route_cache_upsert(spark, src, out).select("origin_id", "dest_id").collect()
    assert sorted(again) == sorted(first)


def test_merging_the_same_fetches_again_changes_nothing(spark, sf_small, odd_dir, out_dir):
    for name, data in (("small", sf_small), ("odd", odd_dir)):
        first = publish.route_cache_upsert(spark, data, f"{out_dir}/{name}").collect()
        assert {r.source for r in first} == {"cache", "fetch"}
        assert sorted(map(str, publish.route_cache_upsert(spark, data, f"{out_dir}/{name}").collect())) == sorted(map(str, first))
