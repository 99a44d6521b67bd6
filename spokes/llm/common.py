"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.session import checkpoint_root

#: Spark's setting to delete shuffle files when the query that wrote them ends, not when memory runs short.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def shuffles_cleaned(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each query that is planned and run within, as soon as it ends."""
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps restart from there.

    Nothing reads the shuffles that led to it again, so Spark deletes their files at once.
    """
    checkpoint_root(df.sparkSession)
    with shuffles_cleaned(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a new plan, as a plan keeps the setting it was made with


def held(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` marked for sending to every task if it has at most ``most_rows`` rows, else as it is."""
    return F.broadcast(df) if df.count() <= most_rows else df


def ascii_lower(col):
    """``col`` with A to Z lower-cased and every other character kept."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of ``column`` (or one row)."""
    sizes = np.diff(text_buffers(batch.column(column))[1])
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text or binary column and the offsets of its rows; a null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32,
                            count=column.offset + len(column) + 1)[column.offset:].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]
