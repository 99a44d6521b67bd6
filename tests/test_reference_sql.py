"""Every query that has reference SQL returns exactly what the SQL returns.

The SQL files state each result in DuckDB over the raw input tables; the
Spark job must agree row for row (as a multiset), with the same columns,
both on generated data and on the small table copy full of odd rows.
"""

from __future__ import annotations

import pytest

from spokes.operators.sql import sql_texts
from spokes.plans import batch, publish
from spokes.streaming import jobs as streams

from helpers import duckdb_rows, spark_rows

PLAN_MODULES = (publish, streams, batch)


def plan_for(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


SQL = sql_texts()


def test_every_sql_has_a_job():
    for name in SQL:
        assert plan_for(name) is not None


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, name, which, sf_small, odd_dir):
    data_dir = sf_small if which == "small" else odd_dir
    df = plan_for(name)(spark, data_dir)
    cols, expected = duckdb_rows(SQL[name], data_dir)
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
