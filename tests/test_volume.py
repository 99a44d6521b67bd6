"""What trip jobs hold and move grows with their results, not with the number of files or the length of texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from spokes.functions import clean_id
from spokes.operators import flows, isochrones, quality, stations, travel_time
from spokes.plans import batch, upkeep
from spokes.sources.schemas import TRIPS


def trips(spark, records):
    # Made-up trip records: (file, record number, start id, start name, start latitude).
    return spark.createDataFrame(
        [(f"2024/01/{file}.json", i, "2024-01-03 08:00:00", None, 60, o, name, lat, 10.0, "2", "B", 59.9, 10.1)
         for file, i, o, name, lat in records], TRIPS)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_stations_are_counted_once_and_not_per_file(spark):
    t = trips(spark, [(f"f{n:02}", i, "1", None if n < 3 else "A", 59.0) for n in range(20) for i in (5, 3)])
    seen = stations._seen(t).where("side = 'origin'").orderBy(F.col("name").asc_nulls_first()).collect()
    assert [(r.name, tuple(r._pos), r.trips) for r in seen] == [
        (None, ("2024/01/f00.json", 3), 6), ("A", ("2024/01/f03.json", 3), 34)]


def test_first_flow_tables_are_written_without_a_comparison(spark, out_dir, monkeypatch):
    monkeypatch.setattr(upkeep, "saved", None)
    t = trips(spark, [("a", 0, "1", "A", 59.0), ("b", 0, "1", "A", 59.0)])
    upkeep._next_version(spark, out_dir, upkeep.file_counts(t), None, "")
    report = {r.table_name: (r.rows, r.added, r.changed, r.removed) for r in spark.read.parquet(f"{out_dir}/report/version=1").collect()}
    assert report["station_totals"] == (2, 2, 0, 0)
    assert report["route_by_day_2024"] == (1, 1, 0, 0)


def test_repeated_records_are_found_without_moving_their_texts(spark):
    t = trips(spark, [("a", 0, "1", "A", 0.0), ("a", 1, "1", "A", -0.0), ("a", 2, "1", None, 0.0), ("a", 3, "1", "null", 0.0),
                      ("b", 0, "1", "A", 0.0)])
    repeated = quality.repeated_records(t)
    assert [tuple(r) for r in repeated.collect()] == [(2024, 1, 5, 1)]
    assert not any("start_station_name" in line.split("], [")[0] for line in plan(repeated).splitlines() if "Aggregate [" in line)


def test_hourly_counts_are_grouped_by_numbers(spark):
    t = trips(spark, [("a", 0, "1", "A", 59.0)])
    for counts in (flows.station_hourly_counts(t), flows.route_hourly_counts(t)):
        assert "Aggregate [slot" in plan(counts)
        assert {tuple(r)[:2] for r in counts.collect()} == {("year", "2024"), ("month", "2024-01"), ("day", "2024-01-03")}


def test_route_periods_are_grouped_by_numbers(spark):
    counts = flows.route_period_counts(trips(spark, [("a", 0, "1", "A", 59.0), ("b", 0, "1", "A", 59.0)]))
    assert "Aggregate [slot" in plan(counts)
    assert {tuple(r) for r in counts.collect()} == {("year", "2024", "1|2", 2), ("month", "2024-01", "1|2", 2)}


def test_kept_counts_need_no_join_with_their_fences(spark):
    t = trips(spark, [("a", i, "1", "A", 59.0) for i in range(6)]).withColumn("duration", F.when(F.col("rec_index") == 5, 9000).otherwise(60 + F.col("rec_index")))
    kept = travel_time.kept_counts(travel_time.duration_counts(t))
    assert "Join" not in plan(kept)
    assert sorted((r.origin_id, r.dest_id, r.duration, r.n, r.lower, r.upper) for r in kept.collect()) == [("1", "2", d, 1, 57.5, 67.5) for d in range(60, 65)]


def test_ids_keep_their_inner_blanks_and_lose_outer_ones(spark):
    ids = {"7": "7", " 7": "7", "7\u00a0": "7", "a b": "a b", "\u2003é": "é", "é7": "é7", "\x7f": "\x7f", "\x1f": None, "": None, None: None}
    found = spark.createDataFrame([(i,) for i in ids], "id string").select("id", clean_id("id").alias("clean")).collect()
    assert {r.id: r.clean for r in found} == ids


def test_stations_and_contours_are_dealt_over_all_cores(spark):
    points = spark.createDataFrame([(str(i), f"{i}", 59.9 + i * i / 1000, 10.7 + i / 100) for i in range(6)], "id string, name string, lat double, lon double")
    matrix = points.select(F.col("id").alias("origin_id")).crossJoin(points.select(F.col("id").alias("dest_id"))).withColumn("minutes", F.lit(4.0))
    assert isochrones.isochrones_of_matrix(matrix, points).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_bands_do_not_draw_each_polygon_twice(spark, sf_small):
    assert "FlatMapGroups" not in plan(batch.isochrone_bands(spark, sf_small))


def test_the_grid_reads_a_table_of_travel_times(spark, sf_small):
    assert batch._isochrone_inputs(spark, sf_small)[1].inputFiles()


def test_daily_route_counts_are_not_grouped_again(spark):
    counts = flows.day_hour_pair_counts(trips(spark, [("a", 0, "1|2", "A", 59.0), ("b", 0, "1|2", "A", 59.0), ("b", 1, "2", "B", 59.0), ("b", 2, None, "B", 59.0)]))
    daily = flows.route_daily_counts(counts)
    assert plan(daily).count("Aggregate [") == plan(counts).count("Aggregate [")
    assert sorted(daily.collect()) == sorted(flows.route_hourly_counts(counts, grains=("day",)).drop("grain").collect())
