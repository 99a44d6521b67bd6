"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized where they are read.  The packing itself is best-fit
decreasing: pieces are taken from long to short, and each goes to the open
sequence with the least room that still holds it.  The rule depends only on
how many pieces there are of each length, so it runs on that histogram (at most
``capacity`` numbers, whatever the corpus size): all pieces of a length are
placed together into runs of equally filled sequences.  The resulting list of
placements is joined back to the pieces by length and rank.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.common import saved, slices

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast encoder gives up on runs of a million blanks; runs this long are left to the exact one.
LONG_BLANKS = re.compile(r"(?<!\s)\s{500000}")

PIECES = "doc_id long, piece int, start long, length long, token_ids binary"


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Merge ranks by byte string.  The vocabulary writes each byte as one printable
    character: printable Latin-1 bytes as themselves, the others from U+0100 upwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()
            if all(c in byte_of for c in token)}


def token_pieces(docs: DataFrame, max_tokens: int = 2048, end_id: int = 0,
                 tokenizer: str | None = None) -> DataFrame:
    """Tokenize every text and cut what is longer than a sequence.

    ``tokenizer`` is a byte-level BPE file (JSON); by default ``byte_bpe_50k.json`` in the
    folder that ``TOKENIZER_DIR`` names.  An added token that a text spells out, such as
    ``<|endoftext|>``, gets its own id.  A document is its ids followed by ``end_id``; a null or empty text is that id alone.
    Only documents longer than ``max_tokens`` are cut, the first piece taking the remainder.
    Returns doc_id, piece, start (ids of the document before the piece), length and
    token_ids (little-endian unsigned 32-bit ids).
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        source = f.read()
    model = json.loads(source)
    special = {t["content"] for t in model.get("added_tokens", [])}
    ranks = byte_ranks({t: i for t, i in model["model"]["vocab"].items() if t not in special})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from tokenizers import Tokenizer

        encoder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        exact = None

        def encoded(text: str) -> list[int]:
            nonlocal exact
            if not any(token in text for token in special) and not LONG_BLANKS.search(text):
                return encoder.encode_ordinary(text)
            exact = exact or Tokenizer.from_str(source)
            return exact.encode(text, add_special_tokens=False).ids

        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array([*encoded(text or ""), end_id], dtype="<u4")
                    first = (len(ids) - 1) % max_tokens + 1
                    bounds = [0, *range(first, len(ids) + 1, max_tokens)]
                    rows += [(doc_id, k, a, b - a, ids[a:b].tobytes())
                             for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


class OpenBins:
    """Segment tree over the room left (0 to ``capacity``) that finds the tightest open bin."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of any open bin that holds ``length``, in logarithmic time."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_placements(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of piece lengths.

    Returns (length, first rank, end rank, first sequence, offset): the pieces of that length
    with these ranks go one each to consecutive sequences, all at the same offset.  Sequences
    with equal room are kept as runs of consecutive numbers, so equal pieces move together.
    """
    bins, runs, placed, sequences = OpenBins(capacity), {}, [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                each = capacity // length
                # as many new sequences as these pieces need when each holds several of them
                new = max(1, left // each)
                first, room, count = sequences, capacity, new
                sequences += new
            else:
                first, count = runs[room].pop()
                if not runs[room]:
                    bins.mark(room, False)
            used = min(left, count)
            if used < count:
                runs.setdefault(room, []).append((first + used, count - used))
                bins.mark(room, True)
            placed.append((length, rank, rank + used, first, capacity - room))
            rank, left = rank + used, left - used
            if room > length:
                runs.setdefault(room - length, []).append((first, used))
                bins.mark(room - length, True)
    return placed


def pack_best_fit(pieces: DataFrame, capacity: int = 2048, group_rows: int = 100_000) -> DataFrame:
    """Give every row of ``pieces`` a sequence_id and its offset there.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; other columns are kept.  A piece of
    ``capacity`` is a sequence by itself.  The others are numbered within random groups of about
    ``group_rows`` equally long ones, so no length lands in one task as a whole.  An empty input
    gives an empty result.
    """
    spark = pieces.sparkSession
    kept = pieces.columns
    rows = saved(pieces.withColumn("_hash", F.xxhash64(*kept)))
    shorter = rows.where(F.col("length") < capacity)
    counts = {r["length"]: r["count"] for r in shorter.groupBy("length").count().collect()}
    placed = best_fit_placements(counts, capacity)
    # both tables are bounded by the number of lengths, not by the corpus: see best_fit_placements
    placements = spark.createDataFrame(placed, "length long, _from long, _to long, _first long, offset long")
    groups = spark.createDataFrame([(length, n // group_rows + 1) for length, n in counts.items()], "length long, _groups long")

    grouped = shorter.join(F.broadcast(groups), "length").withColumn("_group", F.pmod("_hash", "_groups"))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each length and group_rows pieces
    starts = saved(sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    order = Window.partitionBy("length", "_group").orderBy(*[c for c in ("doc_id", "piece") if c in kept] or kept)
    ranked = (grouped.withColumn("_row", F.row_number().over(order) - 1)
              .join(F.broadcast(starts), ["length", "_group"])
              .withColumn("_rank", F.col("_row") + F.col("_before")))
    fits = (ranked["length"] == placements["length"]) & ranked["_rank"].between(placements["_from"], placements["_to"] - 1)
    shared = ranked.join(F.broadcast(placements), fits).select(
        *[ranked[c] for c in kept],
        (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")
    used = max((first + end - begin for _, begin, end, first, _ in placed), default=0)
    full = rows.where(F.col("length") == capacity).select(
        *kept, (F.monotonically_increasing_id() + used).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return shared.union(full)
