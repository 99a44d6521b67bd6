"""Aggregate expressions for exact sample statistics.

Spark's ``skewness`` and ``kurtosis`` are the population values g1 and g2.
The profiling report uses the bias-corrected sample values (as pandas does):

    G1 = g1 * sqrt(n (n - 1)) / (n - 2)                       (n >= 3)
    G2 = ((n + 1) g2 + 6) (n - 1) / ((n - 2) (n - 3))         (n >= 4)

and both are 0 for a constant column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokes.functions.columns import as_col


def sample_skewness(c: str | Column) -> Column:
    x = as_col(c)
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.var_pop(x) == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def sample_kurtosis(c: str | Column) -> Column:
    x = as_col(c)
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(F.var_pop(x) == 0, F.lit(0.0))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )


def exact_quantiles(c: str | Column, probs: list[float]) -> Column:
    """Exact quantiles with linear interpolation between order statistics."""
    return F.percentile(as_col(c), F.array(*[F.lit(p) for p in probs]))
