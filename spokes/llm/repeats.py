"""Remove passages that an earlier document already has, byte by byte and across all documents.

A byte goes when a string of ``LENGTH`` bytes around it also begins in a document with a smaller
doc_id.  Such strings are found without listing them all: every window of that length is
represented by the smallest hash among the short strings inside it, so equal windows have
equal representatives, and the windows of a text fall into runs with one representative each.
Runs that are equal as a whole settle most of the text; only where a representative is shared
but the run isn't, at the ends of repeated passages, are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.common import held, saved, slices, text_buffers
from spokes.llm.marks import Marks
from spokes.llm.shingles import STEP, mixed

#: Bytes of a repeated string.
LENGTH = 50
#: Bytes of the short strings that represent it, in the order in which they are tried.  Each choice
#: looks only at what the one before left open, and the last settles everything.
SHORT = (20, 40, 50)
#: Largest bitmap of runs that a choice leaves open.
MARK_BITS = 1 << 28
PLACE = np.uint64(63)
_plain = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, 256, dtype=np.uint64)


def string_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes, by their first byte."""
    power = lambda n: np.uint64(pow(int(STEP), n, 2**64))
    part, size, found, done = _plain[raw], 1, None, 0
    while size <= length:
        if length & size:  # strings are put together from parts of 1, 2, 4, ... bytes
            more = part[done:]
            found = more if found is None else found[:len(more)] * power(size) + more[:len(found)]
            done += size
        part, size = part[:-size] * power(size) + part[size:], 2 * size
    return found


def smallest_within(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values."""
    total, reach = len(values) - span + 1, 1
    while 2 * reach <= span:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:total], values[span - reach:span - reach + total])


def _representatives(raw: np.ndarray, short: int) -> np.ndarray:
    """For each window, the smallest hash among its short strings, with their places modulo 64 to tell them apart."""
    brief = mixed(string_hashes(raw, short)) & ~PLACE
    brief |= np.arange(len(brief), dtype=np.uint64) & PLACE
    return smallest_within(brief, LENGTH - short + 1)


def run_hashes(doc_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mixed(mixed(doc_ids.view(np.uint64)) + keys.view(np.uint64))


def runs(raw: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, short: int, left: tuple[int, Marks] | None) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one representative: its hash, the run's, row and place.

    ``left`` has the short strings' length tried before and marks what it left open; only such
    windows are looked at.  A place is the run's first byte in its text times 64, plus its number of windows.
    """
    rows = np.repeat(np.arange(len(doc_ids)), np.diff(offsets))
    at = np.flatnonzero(rows[:max(0, len(raw) - LENGTH + 1)] == rows[LENGTH - 1:])
    if left and len(at):
        earlier, marks = left
        best = _representatives(raw, earlier)[at]
        new = np.flatnonzero(np.r_[True, best[1:] != best[:-1]])
        open_ = marks.has(run_hashes(doc_ids[rows[at[new]]], best[new] & ~PLACE))
        at = at[np.repeat(open_, np.diff(np.r_[new, len(at)]))]
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    best, row = _representatives(raw, short)[at], rows[at]
    new = np.flatnonzero(np.r_[True, (best[1:] != best[:-1]) | (row[1:] != row[:-1]) | (np.diff(at) != 1)])
    first, last = at[new], at[np.r_[new[1:] - 1, len(at) - 1]]
    long = string_hashes(raw, LENGTH)
    whole = mixed(long[first] + mixed(long[last]) + (last - first).astype(np.uint64))
    return (best[new] & ~PLACE).view(np.int64), (whole >> np.uint64(32)).astype(np.int64), row[new], (first - offsets[row[new]]) * 64 + last - first + 1


def _read(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, start and end (bytes) of strings that a smaller doc_id has too; they overlap.

    Runs that need a closer look are marked in a bitmap of bounded size, by which every task finds
    them again in its texts, so neither texts nor places travel.
    """
    def represent(short: int, left: tuple[int, Marks] | None):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    ids = part.column("doc_id")
                    key, whole, row, place = runs(*text_buffers(part.column("text")), ids.to_numpy(), short, left)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key), pa.array(whole.astype(np.uint32).view(np.int32)), ids.take(pa.array(row)), pa.array(place)],
                        names=["key", "whole", "doc_id", "place"])

        return find

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = run_hashes(batch.column("doc_id").to_numpy(), batch.column("value").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])

    by_key, by_run = Window.partitionBy("key"), Window.partitionBy("key", "whole")
    texts, settled, left = _read(docs).where("doc_id is not null"), [], None
    for short in SHORT:
        found = texts.mapInArrow(represent(short, left), "key long, whole int, doc_id long, place long")
        shared = (found.repartition("key").withColumn("_first", F.min("doc_id").over(by_key)).withColumn("_last", F.max("doc_id").over(by_key))
                  .where("_first < _last").withColumn("_owner", F.min("doc_id").over(by_run))
                  .withColumn("_one", F.min("whole").over(by_key) == F.max("whole").over(by_key)))
        done = F.col("doc_id") > F.col("_owner")
        shared = saved(shared.where(done | ~F.col("_one")).select("doc_id", done.alias("settled"), F.when(done, F.col("place")).otherwise(F.col("key")).alias("value")))
        start = F.floor(F.col("value") / 64)
        settled.append(shared.where("settled").select("doc_id", start.alias("start"), (start + F.col("value") % 64 + LENGTH - 1).alias("end")))
        if short != SHORT[-1]:
            left = short, Marks(shared.where("not settled").select("doc_id", "value").distinct().mapInArrow(hashed, "key long"), MARK_BITS)
    return reduce(DataFrame.union, settled)


def merged(spans: DataFrame) -> DataFrame:
    """doc_id and ``spans``, its spans in order, those that overlap or touch as one."""
    by_doc = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    group = F.sum(F.when(F.col("start") <= F.col("_reach"), 0).otherwise(1)).over(by_doc)
    joined = (spans.withColumn("_reach", reach).withColumn("_group", group)
              .groupBy("doc_id", "_group").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return joined.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, held_documents: int = 200_000) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans for every document.

    A null text is empty.  A document without an id is kept whole and is no source either; rows of
    one doc_id count as one document.
    """
    spans = saved(merged(repeated_spans(docs)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, raw, gone in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                gone = [(s["start"], min(s["end"], len(raw))) for s in gone or [] if s["start"] < len(raw)]
                edges = [0, *(x for span in gone for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, kept, len(raw), len(raw) - len(kept), len(gone)))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return _read(docs).join(held(spans, held_documents), "doc_id", "left").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
