"""Row-level trip operators on hand-built odd records."""

from __future__ import annotations

import datetime as dt

from spokes.operators import trips as ops
from spokes.sources.schemas import TRIPS


def make(spark, records):
    # Made-up trip records: (rec_index, started_at, duration, start id, end id, start lat).
    return spark.createDataFrame(
        [("2024/01/a.json", i, s, None, d, o, "A", lat, 10.0, e, "B", 59.9, 10.1) for i, s, d, o, e, lat in records],
        TRIPS)


def test_valid_keeps_zero_and_negative_durations(spark):
    t = make(spark, [(0, "x", 0, "1", "2", 59.9), (1, "x", -30, "1", "2", 59.9), (2, "x", None, "1", "2", 59.9),
                     (3, "x", 60, "1", "2", None), (4, "x", 90, " 1 ", "", 0.0)])
    got = {r.rec_index: (r.duration_min, r.start_station_id, r.end_station_id) for r in ops.trips_valid(t).collect()}
    assert got == {0: (0.0, "1", "2"), 1: (-0.5, "1", "2"), 4: (1.5, "1", None)}


def test_between_stations_drops_round_trips_and_unknown_ids(spark):
    t = make(spark, [(0, "x", 1, "1", "2", 1.0), (1, "x", 1, "1", " 1", 1.0), (2, "x", 1, " ", "2", 1.0),
                     (3, "x", 1, None, "2", 1.0), (4, "x", 1, "\t3", "2　", 1.0)])
    got = {r.rec_index: (r.origin_id, r.dest_id) for r in ops.trips_between_stations(t).collect()}
    assert got == {0: ("1", "2"), 4: ("3", "2")}


def test_time_bins_read_the_clock_as_written(spark):
    t = make(spark, [(0, "2024-01-31 23:59:59.999999+00:00", 1, "1", "2", 1.0),
                     (1, "2024-02-01T00:30:00Z", 1, "1", "2", 1.0),
                     (2, "2024-02-01 02:30:00+02:00", 1, "1", "2", 1.0),
                     (3, "20240201T003000", 1, "1", "2", 1.0), (4, "", 1, "1", "2", 1.0)])
    got = {r.rec_index: (r.period_year, r.period_month, r.period_day, r.hour, r.started_local)
           for r in ops.trips_time_bins(t).collect()}
    assert got == {
        0: ("2024", "2024-01", "2024-01-31", 23, dt.datetime(2024, 1, 31, 23, 59, 59, 999999)),
        1: ("2024", "2024-02", "2024-02-01", 0, dt.datetime(2024, 2, 1, 0, 30)),
        2: ("2024", "2024-02", "2024-02-01", 2, dt.datetime(2024, 2, 1, 2, 30)),
    }
