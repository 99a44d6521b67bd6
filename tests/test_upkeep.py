"""Upkeep of the flow tables against tables counted from all trips before and after the download."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from spokes.plans import upkeep
from spokes.sources.schemas import TRIP_DOCUMENTS, TRIP_FILES, TRIPS


def tables(trips) -> dict:
    """Counts by table and entry, from all trips at once."""
    rows = upkeep.flow_entries(upkeep.file_counts(trips)).collect()
    return {tuple(r[: len(upkeep.KEY)]): tuple(r[len(upkeep.KEY):]) for r in rows}


def table_names(entries: dict) -> Counter:
    return Counter(key[0] for key in entries)


def test_only_entries_with_a_difference_are_summed(spark):
    entry = lambda key, count, station=None: ("route_by_year", "2024", station, key, None, 8, count, None, None)
    published = spark.createDataFrame([entry("a|b", 3), entry("a|c", 2), entry("a|d", 1), entry("a|b|c", 4), entry("a|b|c", 5), entry(None, 6)], upkeep.ENTRY)
    differences = spark.createDataFrame([entry("a|c", 1), entry("a|d", -1), entry("a|e", 7), entry(None, 1)], upkeep.ENTRY)
    kept, summed = upkeep.merged_entries(published, differences)
    assert [(r.route_key, r["count"]) for r in kept.collect()] == [("a|b", 3)]
    assert {(r.route_key, r["count"], r.was, r.differs, r.there) for r in summed.collect()} == {
        ("a|c", 3, 1, True, True), ("a|d", 0, 1, True, False), ("a|e", 7, 0, True, True), (None, 7, 1, True, True),
        ("a|b|c", 9, 2, False, True)}  # stands for two pairs
    assert "Aggregate" not in kept._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("recorded", [[], [("a", "b|c"), ("a|b", "c"), (None, "a"), ("a", "a")]])
def test_refresh_from_no_trips_and_with_odd_ids(spark, tmp_path, recorded):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    start = "2024-01-31 08:00:00"
    spark.createDataFrame([("2024/01/a.json", i, start, None, 60, a, None, None, None, b, None, None, None) for i, (a, b) in enumerate(recorded)],
                          TRIPS).write.parquet(f"{data}/trips.parquet")
    spark.createDataFrame([("2024/01/a.json", None, 1, "array", "ok")], TRIP_FILES).write.parquet(f"{data}/trip_files.parquet")
    text = json.dumps([{"started_at": "2025-02-01T09:00:00", "start_station_id": "a", "end_station_id": "d"}])  # made up
    spark.createDataFrame([("2025/02/a.json", text)], TRIP_DOCUMENTS).write.parquet(f"{data}/trip_documents.parquet")
    report = {r.table_name: tuple(r)[1:] for r in upkeep.flow_counts_refresh(spark, data, out).collect()}
    assert report["route_by_day_2025"] == (1, 1, 0, 0)
    assert report["station_by_day_2025"] == (2, 2, 0, 0)
    if recorded:  # both pairs have the key a|b|c: two rows at first, one entry once the table is merged
        assert report["route_by_day_2024"] == (2, 0, 0, 0) and report["route_pair_counts"] == (2, 1, 0, 0)
        assert report["station_totals"] == (5, 1, 1, 0)
    else:
        assert report["route_pair_counts"] == (1, 1, 0, 0) and "route_by_day_2024" not in report
