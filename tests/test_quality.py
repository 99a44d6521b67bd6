"""Data-quality reports on hand-built trip records."""

from __future__ import annotations

from spokes.operators import quality
from spokes.sources.schemas import TRIPS


def rows(spark, records):
    # Made-up trip records for the test: (file_path, rec_index, started_at, duration, start id, name, lat).
    full = [(f, i, s, None, d, sid, name, lat, 10.0, "9", "Kaia", 59.0, 10.0) for f, i, s, d, sid, name, lat in records]
    return spark.createDataFrame(full, TRIPS)


def test_repeats_count_equal_records_within_a_file(spark):
    t = rows(spark, [
        ("2024/01/a.json", 0, "2024-01-02 08:00:00", 60, "1", None, None),
        ("2024/01/a.json", 1, "2024-01-02 08:00:00", 60, "1", None, None),
        ("2024/01/a.json", 2, "2024-01-02 08:00:00", 60, "1", None, None),
        ("2024/01/a.json", 3, "2024-01-02 08:00:00", 61, "1", None, None),
        ("2024/01/b.json", 0, "2024-01-02 08:00:00", 60, "1", None, None),
        ("2024/02/a.json", 0, None, None, None, None, None),
        ("2024/02/a.json", 1, None, None, None, None, None),
    ])
    got = {(r.year, r.month): (r.records, r.repeated) for r in quality.repeated_records(t).collect()}
    assert got == {(2024, 1): (5, 2), (2024, 2): (2, 1)}


def test_start_month_lag(spark):
    t = rows(spark, [
        ("2024/03/a.json", 0, "2024-03-31 23:59:59", 60, "1", "A", 59.9),
        ("2024/03/a.json", 1, "2024-01-15T10:00:00Z", 60, "1", "A", 59.9),
        ("2024/03/a.json", 2, "2023-12-31 10:00:00+02:00", 60, "1", "A", 59.9),
        ("2024/03/a.json", 3, "junk", 60, "1", "A", 59.9),
        ("2024/03/a.json", 4, None, 60, "1", "A", 59.9),
    ])
    got = {(r.lag_months, r.trips) for r in quality.start_month_lag(t).collect()}
    assert got == {(0, 1), (2, 1), (3, 1)}


def test_station_histories(spark):
    t = rows(spark, [
        ("2023/05/a.json", 0, "2023-05-01 08:00:00", 60, " 7", "Old name", 59.9),
        ("2023/06/a.json", 0, "2023-06-01 08:00:00", 60, "7", "Old name", 59.9),
        ("2024/02/a.json", 0, "2024-02-01 08:00:00", 60, "7", "New name", 59.95),
        ("2024/02/a.json", 1, "2024-02-01 08:00:00", 60, "", "Nobody", 1.0),
    ])
    names = {(r.id, r.name): (r.first_month, r.last_month, r.ends)
             for r in quality.station_name_history(t).collect()}
    assert names[("7", "Old name")] == ("2023-05", "2023-06", 2)
    assert names[("7", "New name")] == ("2024-02", "2024-02", 1)
    assert all(k[0] != "" for k in names)
    places = {(r.id, r.lat): r.ends for r in quality.station_location_history(t).collect()}
    assert places[("7", 59.9)] == 2 and places[("7", 59.95)] == 1
    assert places[("9", 59.0)] == 4
