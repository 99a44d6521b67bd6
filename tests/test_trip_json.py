"""Reading raw monthly trip files in every layout they come in."""

from __future__ import annotations

import json
import os

import pyarrow as pa


def trip(i: int, station: str = "47") -> dict:
    # Made-up trip records for the test.
    return {"started_at": f"2024-01-0{i % 9 + 1} 08:00:00.000000+00:00", "ended_at": None, "duration": 600 + i,
            "start_station_id": station, "start_station_name": "Torget", "start_station_latitude": 59.91,
            "start_station_longitude": 10.75, "end_station_id": "9", "end_station_name": "Kaia",
            "end_station_latitude": 59.92, "end_station_longitude": 10.76, "extra_field": "ignored"}


def write(root, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_json_files_land_once(spark, tmp_path):
    from spokes.streaming.jobs import ingest_json_incremental

    root, out = str(tmp_path / "raw"), str(tmp_path / "landed")
    write(root, "2024/01/a.json", json.dumps([trip(0), trip(1)]))
    write(root, "2024/02/a.json", json.dumps({"data": [trip(2)]}))
    first = ingest_json_incremental(spark, root, out)
    assert first.count() == 3
    assert ingest_json_incremental(spark, root, out).count() == 3
    write(root, "2024/03/a.json", json.dumps({"trips": [trip(3), trip(4), trip(5)]}))
    write(root, "2024/04/a.json", json.dumps([trip(6)])[:-5])
    got = ingest_json_incremental(spark, root, out)
    rows = sorted((r.year, r.month, r.src_pos, r.duration) for r in got.collect())
    assert rows == [(2024, 1, 0, 600), (2024, 1, 1, 601), (2024, 2, 0, 602),
                    (2024, 3, 0, 603), (2024, 3, 1, 604), (2024, 3, 2, 605)]
    assert got.where("start_station_id = '47'").count() == 6


def test_batch_landing_rejects_unparsable_files(spark, tmp_path):
    from spokes.plans.publish import land_trip_json

    root, out = str(tmp_path / "raw"), str(tmp_path / "landed")
    write(root, "2024/01/a.json", json.dumps([trip(0), trip(1)]))
    write(root, "2024/02/a.json", json.dumps({"trips": [trip(2)]}))
    write(root, "2024/03/a.json", json.dumps([trip(3), trip(4)])[:-30])
    got = land_trip_json(spark, root, out)
    assert sorted((r.year, r.month, r.src_pos) for r in got.collect()) == [(2024, 1, 0), (2024, 1, 1), (2024, 2, 0)]
    rejected = {(r.file_path, r.reason) for r in spark.read.parquet(f"{out}/rejected_files").collect()}
    assert rejected == {("2024/03/a.json", "truncated")}
