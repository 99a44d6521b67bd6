"""Column expressions on hand-built odd values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spokes.functions import clean_id, haversine_km, round_half_up, safe_speed, start_local


@pytest.mark.parametrize("raw,expected", [
    ("47", "47"), (" 47 ", "47"), ("　 9 ", "9"), ("\x1f12\t", "12"), ("4 7", "4 7"),
    ("", None), ("   ", None), (None, None), (" ", None)])
def test_clean_id(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(clean_id("v").alias("c")).first().c == expected


@pytest.mark.parametrize("raw,expected", [
    ("2024-01-05 08:30:00.123456+00:00", dt.datetime(2024, 1, 5, 8, 30, 0, 123456)),
    ("2024-01-05T08:30:00Z", dt.datetime(2024, 1, 5, 8, 30)),
    ("2024-01-05 10:30:00+02:00", dt.datetime(2024, 1, 5, 10, 30)),
    ("2024-01-05 08:30:00", dt.datetime(2024, 1, 5, 8, 30)),
    ("2024-01-05 08:30:00.5", dt.datetime(2024, 1, 5, 8, 30, 0, 500000)),
    ("20240101T003000", None), ("2024-1-5 08:30:00", None), ("", None), ("not a time", None), (None, None),
    ("2024-02-30 08:00:00", None)])
def test_start_local(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(start_local("v").alias("t")).first().t == expected


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(a))


def test_haversine_and_speed(spark):
    df = spark.createDataFrame([(59.91, 10.75, 59.92, 10.76, 0), (1.0, 1.0, 1.0, 1.0, 0), (0.0, 0.0, 0.0, 1.0, -100)],
                               "a double, b double, c double, d double, t long")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("km"),
                     safe_speed(haversine_km("a", "b", "c", "d"), "t").alias("v")).collect()
    assert math.isclose(rows[0].km, haversine(59.91, 10.75, 59.92, 10.76), rel_tol=1e-12) and rows[0].v == math.inf
    assert rows[1].km == 0.0 and rows[1].v is None
    assert math.isclose(rows[2].km, haversine(0.0, 0.0, 0.0, 1.0), rel_tol=1e-12) and rows[2].v < 0


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (4.395,)], "x double")
    got = [r.r for r in df.select(round_half_up(F.col("x"), 2).alias("r")).collect()]
    assert got == [1.01, 2.5, 4.4]
