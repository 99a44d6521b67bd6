"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from spokes.operators import travel_time
from spokes.operators.sql import sql_text
from spokes.plans import batch

from helpers import TABLES


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_duration_quantiles_per_month(spark, sf_medium):
    got = {(r.year, r.month): r for r in batch.duration_quantiles_approx(spark, sf_medium).collect()}
    con = duck(sf_medium)
    rows = con.execute("""
        SELECT CAST(split_part(file_path, '/', 1) AS INT) AS y, CAST(split_part(file_path, '/', 2) AS INT) AS m,
               list(duration ORDER BY duration) AS v
        FROM trips WHERE duration IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert set(got) == {(y, m) for y, m, _ in rows}
    for y, m, values in rows:
        v = np.array(values, dtype=float)
        r = got[(y, m)]
        assert r.n == len(v)
        for p, name in ((0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            exact = float(np.quantile(v, p))
            approx = r[name]
            close = math.isclose(approx, exact, rel_tol=0.02, abs_tol=1e-9)
            target = p * (len(v) - 1)
            ranks = np.nonzero(v == approx)[0]
            near_rank = len(ranks) > 0 and np.min(np.abs(ranks - target)) <= 0.01 * len(v) + 1
            assert close or near_rank, (y, m, name, approx, exact)


def test_distinct_pairs_and_stations_per_month(spark, sf_medium):
    got = {r.period: r for r in batch.route_pairs_distinct_approx(spark, sf_medium).collect()}
    con = duck(sf_medium)
    exact = con.execute("""
        WITH b AS (
          SELECT nullif(regexp_replace(start_station_id, '^\\s+|\\s+$', '', 'g'), '') AS o,
                 nullif(regexp_replace(end_station_id, '^\\s+|\\s+$', '', 'g'), '') AS d,
                 regexp_extract(started_at, '^(\\d{4}-\\d{2})-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}', 1) AS period,
                 try_cast(regexp_extract(started_at, '^(\\d{4}-\\d{2}-\\d{2})[ T]\\d{2}:\\d{2}:\\d{2}', 1) || ' ' ||
                          regexp_extract(started_at, '^\\d{4}-\\d{2}-\\d{2}[ T](\\d{2}:\\d{2}:\\d{2})', 1) AS TIMESTAMP) AS sl
          FROM trips)
        SELECT period,
               count(DISTINCT CASE WHEN o IS NOT NULL AND d IS NOT NULL AND o <> d THEN o || '|' || d END),
               (SELECT count(*) FROM (SELECT o AS id FROM b b2 WHERE b2.period = b.period AND b2.sl IS NOT NULL AND o IS NOT NULL
                                      UNION SELECT d FROM b b3 WHERE b3.period = b.period AND b3.sl IS NOT NULL AND d IS NOT NULL))
        FROM b WHERE sl IS NOT NULL GROUP BY period""").fetchall()
    assert set(got) == {p for p, _, _ in exact}
    for period, pairs, stations in exact:
        assert math.isclose(got[period].pairs, pairs, rel_tol=0.05)
        assert math.isclose(got[period].stations, stations, rel_tol=0.05)


def test_pair_median_approx_is_near_exact(spark, sf_medium):
    exact = {(r.origin_id, r.dest_id): r.duration_sec for r in batch.pair_median_duration(spark, sf_medium).collect()}
    approx = {(r.origin_id, r.dest_id): r.duration_sec
              for r in batch.pair_median_duration_approx(spark, sf_medium).collect()}
    assert set(exact) == set(approx)
    kept = batch.pair_iqr_filter(spark, sf_medium).groupBy("origin_id", "dest_id").agg(
        F.sort_array(F.collect_list("duration")).alias("v"))
    middles = {}
    for r in kept.collect():
        v = r.v
        middles[(r.origin_id, r.dest_id)] = (v[(len(v) - 1) // 2], v[len(v) // 2])
    for key, value in approx.items():
        lo, hi = middles[key]
        assert math.isclose(value, exact[key], rel_tol=0.02) or lo <= value <= hi, key


def test_median_speed_approx_is_near_exact(spark, sf_medium):
    exact = batch.median_speed(spark, sf_medium).first()[0]
    approx = batch.median_speed_approx(spark, sf_medium).first()[0]
    assert math.isclose(approx, exact, rel_tol=0.01)


def test_exact_median_narrows_in_rounds(spark):
    # Few ranges force many rounds.
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(0.004, 0.001, 5000), [np.inf] * 40, [-0.002] * 7])
    df = spark.createDataFrame([(float(x),) for x in values], "speed double")
    got = travel_time.exact_median_value(df, ranges=8)
    assert got == float(np.median(values))


def test_exact_median_weighs_counts_and_bears_with_outliers(spark):
    rng = np.random.default_rng(4)
    values = [*rng.normal(0.004, 1e-9, 300), 1e300, -1e300, 0.0, 5e-324]
    counts = [int(n) for n in rng.integers(1, 9, len(values))]
    df = spark.createDataFrame([(float(v), n) for v, n in zip(values, counts)] + [(None, 5)], "speed double, n long")
    assert travel_time.exact_median_value(df) == float(np.median(np.repeat(values, counts)))


@pytest.mark.parametrize("values,expected", [
    ([1.0], 1.0), ([1.0, 3.0], 2.0), ([math.inf, math.inf], math.inf), ([2.0, math.inf], math.inf), ([], None)])
def test_exact_median_edge_cases(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "speed double")
    assert travel_time.exact_median_value(df) == expected


def test_exact_sql_median_speed_matches(spark, sf_small):
    con = duck(sf_small)
    expected = con.execute(sql_text("median_speed")).fetchone()[0]
    assert math.isclose(batch.median_speed(spark, sf_small).first()[0], expected, rel_tol=1e-12)
