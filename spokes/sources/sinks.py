"""Writers for published results.

* ``write_parquet``     -- overwrite a Parquet table, optionally partitioned.
* ``write_partitions``  -- dynamic partition overwrite: only the partitions
  present in the new data are replaced.
* ``write_envelope``    -- a bounded result as one JSON document
  ``{"last_execution": ..., "rows": n, "data": [...]}``.
* ``write_json_lines``  -- a table as JSON Lines, one file per partition.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_stamp() -> str:
    """ISO-8601 UTC time of this run."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a table; rows are brought together by partition, so each gets few files of even size."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def envelope(df: DataFrame, stamp: str | None = None) -> DataFrame:
    """One row wrapping all rows of a bounded result with a run stamp."""
    stamp = stamp or run_stamp()
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.collect_list(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("data")
                  ).select(F.lit(stamp).alias("last_execution"), "rows", "data")


def write_envelope(df: DataFrame, path: str, stamp: str | None = None) -> str:
    """Publish a bounded result as one enveloped JSON document; returns the stamp."""
    stamp = stamp or run_stamp()
    envelope(df, stamp).coalesce(1).write.mode("overwrite").json(path)
    return stamp


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def write_run_metadata(spark, path: str, **fields) -> str:
    """Write a one-row JSON record of the run: its time plus ``fields``."""
    stamp = run_stamp()
    row = {"last_execution": stamp, **fields}
    spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(path)
    return stamp
