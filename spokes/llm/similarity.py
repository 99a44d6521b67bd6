"""Documents whose sets of five-word shingles are alike, found exactly.

All shingles have one order, in which those that only one document holds come first.  Two sets of a
Jaccard similarity of 0.8 or more share a shingle among the first fifth (and one) of each, so most
documents, whose first fifth is theirs alone, meet no other at all.

The sets that meet are put into a prefix tree, common shingles first.  Going down level by level, the
overlap of two branches is counted once for all sets below them, and a pair of branches is left as soon as
what remains below can't lift it to the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.common import saved, slices, text_buffers
from spokes.llm.components import components
from spokes.llm.marks import Marks
from spokes.llm.shingles import mixed, shingle_sets

#: Shingles are counted in this part of the hash range: twice a set's first fifth.
COUNTED = np.uint64(int(0.4 * 2**64))
#: Largest bitmap of shingles that several documents hold; 16 bits for each keep it sharp.
MARK_BITS = 1 << 28
#: Most sets, and most shingles in them, that one comparison holds at a time.
HELD_SETS, HELD_SHINGLES = 2048, 2_000_000


def alike(overlap, a, b):
    """Jaccard similarity of 0.8 or more, in whole numbers."""
    return 9 * overlap >= 4 * (a + b)


def first_shingles(sets: list[np.ndarray], repeated: Marks) -> list[np.ndarray]:
    """Those of the first fifth (and one) of each set that another set may hold."""
    if not sets:
        return []
    shingles = np.concatenate(sets)
    alone = (shingles < COUNTED) & ~repeated.has(shingles)
    found, start = [], 0
    for one in sets:
        own = alone[start:start + len(one)]
        length = len(one) - -(-4 * len(one) // 5) + 1
        found.append(one[~own][:max(0, length - int(own.sum()))])
        start += len(one)
    return found


def tree_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the alike ones of ``sets`` (sorted hashes) into the same components."""
    if len(sets) == 2:
        shared = len(sets[0]) + len(sets[1]) - len(np.union1d(*sets))
        return [(0, 1)] if alike(shared, len(sets[0]), len(sets[1])) else []
    sizes = np.array([len(s) for s in sets], np.int32)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[place] > 1  # what only one set holds adds to no overlap
    depth = np.empty(len(times), np.int64)
    depth[np.argsort(-times, kind="stable")] = np.arange(len(times))  # common shingles first
    owner, place = owner[shared], depth[place[shared]]
    width = int((times > 1).sum())
    rest = np.bincount(owner, minlength=len(sets)).astype(np.int32)
    live = np.flatnonzero(5 * rest >= 4 * sizes)  # the others have too few in common with any set
    node = np.zeros(len(live), np.int64)  # where each live set is in the tree
    overlap, open_ = np.zeros((1, 1), np.int32), np.ones((1, 1), bool)
    step = max(64, min(2048, width // 8 + 1))
    row = np.full(len(sets), -1)
    for low in range(0, width, step):
        if len(live) < 2:
            return []
        row[:] = -1
        row[live] = np.arange(len(live))
        here = (place >= low) & (place < low + step) & (row[owner] >= 0)
        path = np.zeros((len(live), step), bool)
        path[row[owner[here]], place[here] - low] = True
        rest[live] -= path.sum(axis=1, dtype=np.int32)
        # children are told apart by their parent and what follows it
        keys = np.hstack([node.astype(np.int32).view(np.uint8).reshape(len(live), 4), np.packbits(path, axis=1)])
        _, first, child = np.unique(keys.view(f"V{keys.shape[1]}").ravel(), return_index=True, return_inverse=True)
        parent, steps = node[first], path[first].astype(np.float32)
        overlap = overlap[np.ix_(parent, parent)] + (steps @ steps.T).astype(np.int32)
        most, least = np.zeros(len(first), np.int32), np.full(len(first), np.iinfo(np.int32).max // 16, np.int32)
        np.maximum.at(most, child, rest[live])
        np.minimum.at(least, child, sizes[live])
        open_ = open_[np.ix_(parent, parent)] & (9 * (overlap + np.minimum.outer(most, most)) >= 4 * np.add.outer(least, least))
        single = np.bincount(child) == 1
        open_[single, single] = False
        kept = open_.any(axis=1)
        node = (np.cumsum(kept) - 1)[child[kept[child]]]
        live = live[kept[child]]
        overlap, open_ = overlap[np.ix_(kept, kept)], open_[np.ix_(kept, kept)]
    linked = open_[np.ix_(node, node)] & alike(overlap[np.ix_(node, node)], sizes[live][:, None], sizes[live][None, :])
    label = np.arange(len(live))
    while True:
        best = np.where(linked, label[None, :], len(live)).min(axis=1, initial=len(live))
        lower = np.minimum(label, best)
        lower = lower[lower]
        if (lower == label).all():
            return [(int(live[r]), int(live[i])) for i, r in enumerate(label) if r != i]
        label = lower


def _sets(part: pa.RecordBatch) -> list[np.ndarray]:
    return shingle_sets(*text_buffers(part.column("text")))


def _packed(shingles: np.ndarray) -> bytes:
    """The upper five bytes of each hash, which are enough to tell the shingles of a group apart."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    wide = np.zeros((len(raw) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(raw, np.uint8).reshape(-1, 5)
    return wide.view(">u8").reshape(-1).astype(np.uint64)


def _signed(values) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def shingle_counts(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and node, a hash of the set that equal sets share; null for the empty set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _sets(part)
                nodes = _signed([mixed(s).sum() for s in sets])
                sizes = pa.array([len(s) for s in sets], pa.int64())
                nodes = pa.compute.if_else(pa.compute.greater(sizes, 0), nodes, None)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, nodes], names=["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_shingles long, node long")


def meetings(docs: DataFrame) -> DataFrame:
    """``hub`` and ``node``: each set together with the smallest one that has one of its first shingles among its own."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate([s[s < COUNTED] for s in _sets(part)]))], names=["key"])

    several = docs.select("text").mapInArrow(counted, "key long").groupBy("key").count().where("count > 1")
    repeated = Marks(several, MARK_BITS)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _sets(part)
                found = first_shingles(sets, repeated)
                nodes = np.repeat(np.array([mixed(s).sum() for s in sets], np.uint64), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(found)), _signed(nodes)], names=["key", "node"])

    by_key = Window.partitionBy("key").orderBy("node")
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (docs.select("text").mapInArrow(keys, "key long, node long")
            .select("node", F.first("node").over(so_far).alias("hub"))
            .where("hub != node").distinct())


def similar_links(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Links (a, b) between the nodes of alike sets, enough to connect each component."""
    met = saved(meetings(docs))
    groups = met.union(met.select(F.col("hub").alias("node"), "hub").distinct())
    wanted = saved(groups.select("node").distinct().join(counts, "node").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size")))
    totals = groups.join(wanted, "node").groupBy("hub").agg(F.count("*").alias("sets"), F.sum("size").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("sets") * 2 / HELD_SETS, F.col("shingles") * 2 / HELD_SHINGLES)).cast("int")
    # a large group is cut in parts, and each part meets each other one
    parts = totals.select("hub", F.when((F.col("sets") > HELD_SETS) | (F.col("shingles") > HELD_SHINGLES), parts).otherwise(1).alias("parts"))
    own = F.pmod(F.hash("node"), F.col("parts"))
    seats = saved(groups.join(parts, "hub").withColumn("_own", own)
                  .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .select("node", "hub", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"))
                  .join(wanted.select("node", "doc_id"), "node"))
    # one document stands for each set; a bitmap names them, as a table of them would outgrow the driver
    key = F.xxhash64("doc_id").alias("key")
    chosen = Marks(wanted.select(key), MARK_BITS)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(chosen.has(batch.column("key").to_numpy().view(np.uint64))))
            for part in slices(batch, "text") if batch.num_rows else ():
                found = _sets(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _signed([mixed(s).sum() for s in found]), pa.array([_packed(s) for s in found], pa.binary())],
                    names=["doc_id", "node", "shingles"])

    members = (docs.select("doc_id", key, "text").mapInArrow(sets, "doc_id long, node long, shingles binary")
               .join(seats, ["doc_id", "node"]).select("hub", "low", "high", "node", "shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, members = None, [], []

        def links():
            found = tree_links(members) if len(members) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([nodes[i] for i, _ in found], pa.int64()), pa.array([nodes[j] for _, j in found], pa.int64())],
                                              names=["a", "b"])

        for batch in batches:
            for hub, low, high, node, raw in zip(*(batch.column(c).to_pylist() for c in ("hub", "low", "high", "node", "shingles"))):
                if (hub, low, high) != group:
                    yield links()
                    group, nodes, members = (hub, low, high), [], []
                nodes.append(node)
                members.append(_unpacked(raw))
        yield links()

    return (members.repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high")
            .mapInArrow(compare, "a long, b long"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that is reached by links.

    Two documents are linked when their sets have a Jaccard similarity of 0.8 or more.  A text
    without words, or null, has the empty set and is linked with nothing.  Each row gets its result;
    a null doc_id is never the smallest unless its component has no other.
    """
    counts = saved(shingle_counts(docs))
    roots = components(similar_links(docs, counts))
    classes = (counts.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("smallest"))
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = classes.groupBy("root").agg(F.min("smallest").alias("component_id"))
    found = classes.join(smallest, "root").select("node", "component_id")
    return counts.join(found, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
