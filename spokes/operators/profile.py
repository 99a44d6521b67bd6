"""Profiling: completeness, duration statistics, histograms and the report.

Every statistic is computed by Spark aggregates with map-side partial
aggregation; no operator collects rows.  Exact quantiles use ``percentile``,
which keeps one count per distinct value: durations are whole seconds, so the
number of distinct values is bounded by the range of trip lengths, not by the
number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import (
    exact_quantiles,
    file_month,
    file_year,
    sample_kurtosis,
    sample_skewness,
)

NUMERIC_COLUMNS = ("duration", "start_station_latitude", "start_station_longitude",
                   "end_station_latitude", "end_station_longitude", "year", "month")


def with_file_month(trips: DataFrame) -> DataFrame:
    return trips.withColumns({"year": file_year("file_path"), "month": file_month("file_path")})


def monthly_duration(trips: DataFrame) -> DataFrame:
    """Mean and count of non-null durations per file month."""
    t = with_file_month(trips).where(F.col("duration").isNotNull())
    return (
        t.groupBy("year", "month")
        .agg(F.avg("duration").alias("avg_trip_seconds"), F.count("duration").alias("trip_count"))
        .select(
            "year", "month",
            F.format_string("%04d-%02d", "year", "month").alias("year_month"),
            "avg_trip_seconds",
            (F.col("avg_trip_seconds") / 60.0).alias("avg_duration_min"),
            "trip_count",
        )
    )


def dataset_overview(trips: DataFrame) -> DataFrame:
    """Records, file months, trips with a duration and the duration range."""
    t = with_file_month(trips)
    has_d = F.col("duration").isNotNull()
    return t.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("year", "month").alias("n_months"),
        F.count("duration").alias("n_trips"),
        F.count_distinct(F.when(has_d, F.col("year")), F.when(has_d, F.col("month")))
        .alias("n_months_with_duration"),
        (F.min("duration") / 60.0).alias("min_duration_min"),
        (F.max("duration") / 60.0).alias("max_duration_min"),
    )


def column_profile(table: DataFrame) -> DataFrame:
    """Non-null and null counts of every column, in one pass over the table."""
    counts = table.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}")
                         for i, c in enumerate(table.columns)])
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("dtype"),
                        F.col(f"nn_{i}").alias("non_null"))
               for i, f in enumerate(table.schema.fields)]
    return (counts.select("_rows", F.inline(F.array(*entries)))
            .select("column_name", "dtype", "non_null",
                    (F.col("_rows") - F.col("non_null")).alias("nulls")))


def missing_patterns(table: DataFrame) -> DataFrame:
    """Records per pattern of null columns (names sorted)."""
    names = sorted(table.columns)
    pattern = F.array_compact(F.array(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in names]))
    return (table.select(pattern.alias("null_columns"))
            .groupBy("null_columns").agg(F.count(F.lit(1)).alias("rows")))


def numeric_describe(trips: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample std, extremes and exact quartiles per numeric column.

    The table is unpivoted to ``(column_name, value)`` and aggregated once by
    column, so all columns share one scan and one small shuffle.
    """
    t = with_file_month(trips)
    long = t.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])))
    q = exact_quantiles("value", [0.25, 0.5, 0.75])
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
             F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
             q.alias("_q"), F.max("value").alias("max"))
        .select("column_name", "count", "mean", "std", "min",
                F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"), "max")
    )


def _minutes(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("duration").isNotNull()).select(
        "duration", (F.col("duration") / 60.0).alias("x"))


def duration_moments(trips: DataFrame) -> DataFrame:
    """Sample moments of duration in minutes; skewness and kurtosis bias-corrected."""
    m = _minutes(trips)
    return m.agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean_min"),
        (F.median("duration") / 60.0).alias("median_min"),
        F.var_samp("x").alias("variance"),
        F.stddev_samp("x").alias("std_min"),
        sample_skewness("x").alias("skewness"),
        sample_kurtosis("x").alias("kurtosis"),
    )


def duration_outliers(trips: DataFrame, k: float = 1.5) -> DataFrame:
    """Global Tukey fences on duration in minutes, outlier count and whiskers.

    The quartiles are one aggregate, used as a scalar subquery (computed
    once, then a constant) by the second aggregate, which counts and bounds.
    No row when there is no duration.
    """
    m = _minutes(trips)
    quartiles = m.agg(exact_quantiles("duration", [0.25, 0.75])).scalar()
    q1, q3 = quartiles[0] / 60.0, quartiles[1] / 60.0
    iqr = q3 - q1
    lower, upper = q1 - k * iqr, q3 + k * iqr
    x = F.col("x")
    stats = m.agg(
        F.count("x").alias("n"),
        F.count_if((x < lower) | (x > upper)).alias("n_outliers"),
        F.min(F.when(x >= lower, x)).alias("whisker_low"),
        F.max(F.when(x <= upper, x)).alias("whisker_high"),
    ).where(F.col("n") > 0)
    return stats.select("n", q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"), lower.alias("lower"),
                        upper.alias("upper"), "n_outliers",
                        (100.0 * F.col("n_outliers") / F.col("n")).alias("pct_outliers"),
                        "whisker_low", "whisker_high")


def duration_histogram(trips: DataFrame, bins: int = 60) -> DataFrame:
    """One-minute bins 0 to ``bins - 1``; negatives dropped, long trips clipped into the last."""
    m = _minutes(trips).where(F.col("x") >= 0)
    counts = (m.select(F.least(F.floor("x"), F.lit(bins - 1)).cast("int").alias("bin_min"))
              .groupBy("bin_min").agg(F.count(F.lit(1)).alias("count")))
    spark = trips.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin_min"))
    return (all_bins.join(counts, "bin_min", "left")
            .select("bin_min", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def duration_histogram_equal_width(trips: DataFrame, bins: int = 50, cap_min: float = 60.0) -> DataFrame:
    """``bins`` equal-width bins over the observed range of durations up to ``cap_min``.

    The range is a one-row aggregate used as a scalar subquery; bins are
    counted with integer bucket numbers so the last bin is closed.  No rows
    when there is no duration in range.
    """
    m = _minutes(trips).where(F.col("x") <= cap_min)
    a, b = F.col("a"), F.col("b")
    edges = m.agg(F.min("x").alias("a"), F.max("x").alias("b")).select(
        F.array(F.when(a == b, a - 0.5).otherwise(a), F.when(a == b, b + 0.5).otherwise(b))).scalar()
    lo0, hi0 = edges[0], edges[1]
    w = (hi0 - lo0) / bins
    spark = trips.sparkSession
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .select("bin", (lo0 + F.col("bin") * w).alias("lo"), (lo0 + (F.col("bin") + 1) * w).alias("hi"))
            .where(F.col("lo").isNotNull()))
    # A value x belongs to the largest bin whose lower edge is <= x; edges are
    # computed exactly as in the output so that boundaries agree.
    raw = F.floor((F.col("x") - lo0) / w).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    lo_b = lo0 + b0 * w
    hi_b = lo0 + (b0 + 1) * w
    fixed = (F.when(F.col("x") < lo_b, b0 - 1)
             .when((F.col("x") >= hi_b) & (b0 < bins - 1), b0 + 1)
             .otherwise(b0))
    counts = m.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def duration_quantiles_approx(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5/25/50/75/95th duration percentiles per file month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``n / accuracy``) and merges partial sketches map-side, so it scales to the
    full history where exact quantiles would not.
    """
    t = with_file_month(trips).where(F.col("duration").isNotNull())
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = F.percentile_approx(F.col("duration").cast("double"), probs, accuracy)
    return (t.groupBy("year", "month")
            .agg(F.count("duration").alias("n"), q.alias("_q"))
            .select("year", "month", "n",
                    *[F.col("_q")[i].alias(name) for i, name in
                      enumerate(["p05", "p25", "p50", "p75", "p95"])]))


def station_name_counts(trips: DataFrame) -> DataFrame:
    """Departures per start station name as written, among trips with a duration."""
    return (trips.where(F.col("duration").isNotNull() & F.col("start_station_name").isNotNull())
            .groupBy(F.col("start_station_name").alias("station_name"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def top_start_stations(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest departure names, ties by name; ``rank`` 1 to ``n``."""
    top = station_name_counts(trips).orderBy(F.desc("trip_count"), "station_name").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("trip_count"), "station_name"))
        .cast("int").alias("rank"),
        "station_name", "trip_count")


def eda_report(trips: DataFrame, bins: int = 60) -> DataFrame:
    """The published profiling report as one nested row.

    The global parts -- duration statistics, null counts of every column
    and the one-minute histogram (bins as conditional counts) -- come from
    one aggregation over the trips.  The per-month means and the per-name
    counts need their own groupings and are attached as scalar subqueries,
    so the trip table is scanned three times and never collected.
    """
    x = F.col("duration") / 60.0
    b = F.least(F.floor(x), F.lit(bins - 1)).cast("int")
    cols = trips.columns
    stats = trips.agg(
        F.count("duration").alias("n_trips"),
        F.struct(
            F.avg(x).alias("mean_min"),
            (F.median("duration") / 60.0).alias("median_min"),
            F.stddev_samp(x).alias("std_min"),
            sample_skewness(x).alias("skewness"),
            sample_kurtosis(x).alias("kurtosis"),
        ).alias("duration_stats"),
        F.map_from_arrays(F.array(*[F.lit(c) for c in cols]),
                          F.array(*[F.count(F.lit(1)) - F.count(F.col(f"`{c}`")) for c in cols])
                          ).alias("null_counts_per_column"),
        F.array(*[F.struct(F.lit(k).alias("bin_min"), F.count_if((x >= 0) & (b == k)).alias("count"))
                  for k in range(bins)]).alias("duration_distribution"),
    )
    monthly = monthly_duration(trips).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.sort_array(F.collect_list(F.struct(
            "year", "month", "avg_duration_min", "trip_count"))).alias("avg_by_month"))
    names = station_name_counts(trips).agg(
        F.sort_array(F.collect_list(F.struct(
            (-F.col("trip_count")).alias("_neg"), "station_name", "trip_count"))).alias("_names"))
    names = names.select(F.transform("_names", lambda s: F.struct(
        s["station_name"].alias("station_name"), s["trip_count"].alias("trip_count"))).alias("station_trip_counts"))
    months = monthly.select(F.struct("n_months", "avg_by_month")).scalar()
    return stats.select("n_trips", months["n_months"].alias("n_months"), "duration_stats",
                        months["avg_by_month"].alias("avg_by_month"), "null_counts_per_column",
                        names.scalar().alias("station_trip_counts"), "duration_distribution")
