"""Landing raw trip documents: single months, refreshes, and deliveries that come late or twice."""

from __future__ import annotations

import json
import os

import pytest

from spokes.plans import publish
from spokes.sources.schemas import TRIP_DOCUMENTS, TRIP_FILES, TRIPS
from spokes.streaming import jobs as streams


def documents(spark, folder, texts):
    os.makedirs(folder, exist_ok=True)
    rows = [(path, text if isinstance(text, str) else json.dumps(text)) for path, text in texts.items()]
    spark.createDataFrame(rows, TRIP_DOCUMENTS).write.mode("overwrite").parquet(f"{folder}/trip_documents.parquet")


def recorded(spark, folder, trips, files, name="trips"):
    rows = [(path, i, None, None, duration, *[None] * 8) for path, i, duration in trips]
    spark.createDataFrame(rows, TRIPS).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(path, None, 1, "array", status) for path, status in files.items()], TRIP_FILES) \
        .write.mode("overwrite").parquet(f"{folder}/trip_files.parquet")


def durations(df):
    return sorted((r.file_path, r.src_pos, r.duration) for r in df.collect())


def test_late_manifests_and_second_deliveries_end_like_a_full_landing(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    a, b, cut = "2024/01/a.json", "2024/01/b.json", "2024/02/a.json"
    recorded(spark, data, [(a, 0, 1), (b, 0, 2), (cut, 0, 3)], {a: "ok", cut: "truncated"})
    assert durations(streams.trips_ingest_incremental(spark, data, out)) == [(a, 0, 1)]
    # the manifest comes late, without further trips
    recorded(spark, str(tmp_path / "later"), [], {a: "ok", b: "ok", cut: "truncated"})
    later = str(tmp_path / "later")
    assert durations(streams.ingest_incremental(spark, data, later, out)) == [(a, 0, 1), (b, 0, 2)]
    # the same trips are delivered again, with the rest of a file that spans two deliveries
    recorded(spark, data, [(a, 0, 1), (b, 0, 2), (b, 1, 4)], {a: "ok", b: "ok", cut: "truncated"}, "trips-2")
    expected = [(a, 0, 1), (b, 0, 2), (b, 1, 4)]
    for _ in range(2):
        assert durations(streams.trips_ingest_incremental(spark, data, out)) == expected
    assert durations(streams.trips_ingest_incremental(spark, data, str(tmp_path / "anew"))) == expected


def test_records_are_read_once_to_list_their_files_and_once_to_land_them(spark, tmp_path):
    a, b, cut = "2024/01/a.json", "2024/02/b.json", "2024/02/cut.json"
    recorded(spark, str(tmp_path), [], {a: "ok", b: "ok", cut: "truncated"})
    listed = spark.read.schema(TRIP_FILES).parquet(f"{tmp_path}/trip_files.parquet")
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    def land(name, *rows):
        records = [(path, i, None, None, duration, *[None] * 8, delivery) for path, i, duration, delivery in rows]
        arrived = spark.createDataFrame(spark.sparkContext.parallelize(records, 2).map(counted), streams.DELIVERED)
        streams._land_arrived(arrived, listed, f"{tmp_path}/{name}")
        landed = publish.read_landed(spark, f"{tmp_path}/{name}/trips").collect()
        return sorted(((r.file_path, r.src_pos, r.duration) for r in landed), key=str)

    # a file in two parts, and rows repeated within one delivery
    assert land("parts", (a, 0, 1, "x"), (a, 1, 2, "x"), (a, 1, 2, "x"), (a, 2, 3, "y"), (b, 0, 4, "y"), (cut, 0, 5, "y")) == [
        (a, 0, 1), (a, 1, 2), (a, 1, 2), (a, 2, 3), (b, 0, 4)]
    assert reads.value == 2 * 6
    # deliveries that overlap: of a record in both, the first delivery counts, also without a position
    assert land("twice", (a, 0, 1, "x"), (a, 2, 3, "x"), (a, 1, 2, "y"), (a, 2, 9, "y"), (b, None, 4, "x"), (b, None, 5, "y")) == [
        (a, 0, 1), (a, 1, 2), (a, 2, 3), (b, None, 4)]
