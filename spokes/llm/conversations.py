"""Repair conversations so that users and assistants take turns, with as few edits as possible.

Turns are kept, given another role or deleted, and missing ones are inserted, until the roles read
``(system)? (user assistant)+`` or nothing is left.  For every place in a conversation and every role
that may have come before it, a cost table holds the least cost of the rest.  Steps that lead from one
entry to another without waste are the best repairs; of these, each entry keeps the one whose letter is
least.  The letters of one entry's steps differ, so this choice of one edit is the choice of the whole
list.  Pointers over 1, 2, 4, ... edits then list the repairs of many conversations at once.

Conversations with very many turns are cut into parts that tasks repair side by side.  Each part first
tells what it costs from any role to any other; a small table of these costs joins the parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.common import held, saved, slices

#: What an edit costs, and what a truncated turn costs on top if it stays.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
CUT_SHORT = 3
BLANKS = " \t\n\x0b\x0c\r"
#: States: nothing yet, after the system's turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 40
#: The state that the next user's or assistant's turn leads to.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: The state that a kept turn leads to, by state and by role (other, system, user, assistant); -1: it can't be kept.
KEPT = np.array([[-1, SYSTEM, USER, -1], [-1, -1, USER, -1], [-1, -1, -1, ASSISTANT], [-1, -1, USER, -1]])
#: What is still to insert once all turns are read, each at the cost of an insertion.
CLOSING = np.array([0, 2, 1, 0])
#: Longer conversations are cut into parts of about so many turns.
PART_TURNS = 10_000
#: Most turns that are repaired at a time, if no conversation has more.
BATCH_TURNS = 8192

EDITS = "conv_id {id}, part long, place long, edit string, fault string, turn {turn}, old_role string, role string, text string"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
TURN = ["turn", "role", "text"]


class Repairs:
    """Least-cost repairs of consecutive parts of conversations, given as flat arrays.

    ``roles`` holds 0 to 3 as in ``KEPT``, ``unfit`` marks turns that have to go and ``cut_short`` those
    that cost more to leave.  Part i has the turns from ``first[i]`` to ``first[i + 1]``; ``after[i]`` is what
    follows costs from each state.
    """

    def __init__(self, roles: np.ndarray, unfit: np.ndarray, cut_short: np.ndarray, first: np.ndarray, after: np.ndarray):
        self.first, sizes = first, np.diff(first)
        #: Entries of the table: one for each turn of each part and one behind its last, for each state.
        self.begin = first[:-1] + np.arange(len(sizes))
        total = int(first[-1] + len(sizes))
        cost = np.full((total, 4), NEVER)
        cost[self.begin + sizes] = after
        self.jump = np.arange(total * 4)
        self.letter = np.zeros(total * 4, "S1")
        by_size = np.argsort(-sizes, kind="stable")
        for back in range(1, int(sizes.max(initial=0)) + 1):
            at = by_size[:np.searchsorted(-sizes[by_size], -back, "right")]  # parts with so many turns
            turn, entry = first[at] + sizes[at] - back, self.begin[at] + sizes[at] - back
            rest, extra = cost[entry + 1], (CUT_SHORT * cut_short[turn] + NEVER * unfit[turn])[:, None]
            to = KEPT[:, roles[turn]].T
            kept = np.where(to >= 0, np.take_along_axis(rest, np.maximum(to, 0), 1) + COSTS["K"] + extra, 4 * NEVER)
            reroled = rest[:, NEXT] + COSTS["R"] + extra
            deleted = rest + COSTS["D"]
            best = np.minimum(np.minimum(kept, reroled), deleted)
            for _ in range(2):  # one more turn, or two
                best = np.minimum(best, best[:, NEXT] + COSTS["I"])
            cost[entry] = best
            letter, step = np.full(best.shape, b"R", "S1"), (entry[:, None] + 1) * 4 + NEXT
            for name, of, target in ((b"K", kept, (entry[:, None] + 1) * 4 + to), (b"I", best[:, NEXT] + COSTS["I"], entry[:, None] * 4 + NEXT),
                                     (b"D", deleted, (entry[:, None] + 1) * 4 + np.arange(4))):  # the least letter comes last
                letter, step = np.where(of == best, name, letter), np.where(of == best, target, step)
            places = entry[:, None] * 4 + np.arange(4)
            self.letter[places], self.jump[places] = letter, step
        self.cost = cost
        self.jumps = [self.jump]
        self.edits = (self.letter != b"").astype(np.int64)
        while (self.jumps[-1] != self.jumps[-1][self.jumps[-1]]).any():
            self.edits = self.edits + self.edits[self.jumps[-1]]
            self.jumps.append(self.jumps[-1][self.jumps[-1]])

    def exits(self) -> np.ndarray:
        """For each part and each state before it, the state behind it."""
        return self.jumps[-1][self.begin[:, None] * 4 + np.arange(4)] % 4

    def listed(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All edits of all parts in order: the part, the letter, the turn (the next one if inserted) and the new state."""
        start = self.begin * 4 + entry
        sizes = self.edits[start]
        part = np.repeat(np.arange(len(start)), sizes)
        place = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        node = start[part]
        for k, jump in enumerate(self.jumps):
            node = np.where(place >> k & 1, jump[node], node)
        return part, self.letter[node], node // 4 - part, self.jump[node] % 4


def _begins(rows: list[dict], i: int) -> bool:
    """Whether a part begins at row ``i``."""
    return not i or (rows[i]["conv_id"], rows[i]["part"]) != (rows[i - 1]["conv_id"], rows[i - 1]["part"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Sorted turns in lists of whole parts, each list as short as ``BATCH_TURNS`` and its parts allow."""
    rows: list[dict] = []
    for batch in batches:
        for piece in slices(batch, "text"):
            for row in piece.to_pylist():
                rows.append(row)
                if len(rows) > BATCH_TURNS and _begins(rows, len(rows) - 1):
                    yield rows[:-1]
                    rows = [row]
    if rows:
        yield rows


def _judged(rows: list[dict]) -> tuple[list[str | None], np.ndarray, Callable[[np.ndarray], Repairs]]:
    """The first fault of each turn, the bounds of the parts, and their repairs for given costs behind them."""
    faults, bounds, seen = [], [], set()
    for i, row in enumerate(rows):
        if _begins(rows, i):
            bounds.append(i)
            seen = set()
        same = (row["role"], row["text"])
        faults.append("blank" if row["blank"] else "duplicate" if row["seen"] or same in seen else "truncated" if row["cut_short"] else None)
        seen.add(same)
    roles = np.array([" sua".find(r["role"][:1]) if r["role"][:1] in ("s", "u", "a") else 0 for r in rows])
    unfit, cut_short = np.array([f in ("blank", "duplicate") for f in faults]), np.array([f == "truncated" for f in faults])
    first = np.array([*bounds, len(rows)])
    return faults, first, lambda after: Repairs(roles, unfit, cut_short, first, after)


def _opened(batches: Iterator[pa.RecordBatch], names: list[str]) -> tuple[dict[str, pa.DataType], Iterator[pa.RecordBatch]]:
    """The types of some columns, and all batches."""
    first = list(islice(batches, 1))
    return {name: batch.schema.field(name).type for batch in first for name in names}, chain(first, batches)


def _rows(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, columns.values())], names=list(columns))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds, batches = _opened(batches, ["conv_id", "turn"])
    for rows in _parts(batches):
        faults, first, repair = _judged(rows)
        heads = [rows[i] for i in first[:-1]]
        repairs, entry = repair(np.array([h["after"] for h in heads])), np.array([h["entry"] for h in heads])
        steps = [[] for _ in heads]
        for part, letter, turn, state in zip(*(x.tolist() for x in repairs.listed(entry))):
            steps[part].append((letter.decode(), turn, "user" if state == USER else "assistant"))
        for part, state in enumerate(repairs.exits()[np.arange(len(heads)), entry]):
            if heads[part]["last"]:
                steps[part] += [("I", None, role) for role in ("user", "assistant")[2 - CLOSING[state]:]]
        columns = {"conv_id": kinds["conv_id"], "part": pa.int64(), "place": pa.int64(), "edit": pa.string(), "fault": pa.string(),
                   "turn": kinds["turn"], "old_role": pa.string(), "role": pa.string(), "text": pa.string()}
        out = []
        for head, edits in zip(heads, steps):
            for place, (edit, turn, new) in enumerate(edits):
                source = (None, None, None, "") if edit == "I" else (faults[turn], *(rows[turn][name] for name in TURN))
                fault, number, old, text = source
                out.append((head["conv_id"], head["part"], place, edit, fault, number, old, new if edit in "IR" else old, text))
        yield _rows(columns, out)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _long(turns: DataFrame, part_turns: int, types: dict[str, str]) -> tuple[DataFrame, DataFrame] | None:
    """Conversations of more than ``part_turns`` turns, cut into parts that know what surrounds them, and their ids."""
    sizes = saved(turns.groupBy("conv_id").count().where(F.col("count") > part_turns))
    total = sizes.agg(F.sum("count")).first()[0]
    if not total:
        return None
    ids = held(sizes.select(F.col("conv_id").alias("_long")), 1_000_000)
    rows = turns.join(ids, _same(turns["conv_id"], F.col("_long")), "left_semi")
    rows = saved(rows.repartitionByRange(int(total // part_turns) + 1, "conv_id", *TURN).withColumn("part", F.spark_partition_id().cast("long")))
    key = F.sha2(F.concat_ws("\0", "role", "text"), 256)
    again = (rows.groupBy("conv_id", key.alias("_key")).agg(F.min("part").alias("_first"), F.max("part").alias("_last"))
             .where("_first < _last").select(F.col("conv_id").alias("_conv"), "_key", "_first"))
    rows = rows.withColumn("_same", key)
    rows = (rows.join(again, _same(rows["conv_id"], again["_conv"]) & (rows["_same"] == again["_key"]), "left")
            .withColumn("seen", F.coalesce(F.col("_first") < F.col("part"), F.lit(False))).drop("_same", "_conv", "_key", "_first"))
    rows = saved(rows)

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, batches = _opened(batches, ["conv_id", "part"])
        for part in _parts(batches):
            _, first, repair = _judged(part)
            heads = [part[i] for i in first[:-1]]
            ways = [(r := repair(np.tile(np.where(np.arange(4) == end, 0, NEVER), (len(heads), 1)))).cost[r.begin] for end in range(4)]
            yield _rows(kinds | {"costs": pa.list_(pa.int64())},
                        [(h["conv_id"], h["part"], way) for h, way in zip(heads, np.stack(ways, 2).reshape(-1, 16).tolist())])

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, batches = _opened(batches, ["conv_id", "part", "after", "last"])
        for part in _parts(batches):
            _, first, repair = _judged(part)
            heads = [part[i] for i in first[:-1]]
            ways = repair(np.array([h["after"] for h in heads])).exits().tolist()
            yield _rows(kinds | {"exits": pa.list_(pa.int64())}, [(*(h[name] for name in kinds), way) for h, way in zip(heads, ways)])

    def backward(parts: pd.DataFrame) -> pd.DataFrame:
        parts, after, found = parts.sort_values("part", ascending=False), COSTS["I"] * CLOSING, []
        for costs in parts["costs"]:
            found.append(after.tolist())
            after = np.minimum((np.reshape(costs, (4, 4)) + after).min(axis=1), NEVER)
        return parts.assign(after=found, last=np.arange(len(parts)) == 0)[["conv_id", "part", "after", "last"]]

    def forward(parts: pd.DataFrame) -> pd.DataFrame:
        parts, entry, found = parts.sort_values("part"), START, []
        for way in parts["exits"]:
            found.append(entry)
            entry = int(way[entry])
        return parts.assign(entry=found)[["conv_id", "part", "after", "last", "entry"]]

    def with_parts(parts: DataFrame) -> DataFrame:
        parts = held(saved(parts), 1_000_000).withColumnsRenamed({"conv_id": "_conv", "part": "_part"})
        joined = rows.join(parts, _same(rows["conv_id"], parts["_conv"]) & (rows["part"] == parts["_part"])).drop("_conv", "_part")
        return _sorted(joined)

    kind = f"conv_id {types['conv_id']}, part long"
    parts = _sorted(rows).mapInArrow(costs, f"{kind}, costs array<long>")
    kind += ", after array<long>, last boolean"
    ended = parts.groupBy("conv_id").applyInPandas(backward, kind)
    joined = with_parts(ended).mapInArrow(exits, f"{kind}, exits array<long>").groupBy("conv_id").applyInPandas(forward, f"{kind}, entry long")
    return with_parts(joined), ids


def _sorted(turns: DataFrame) -> DataFrame:
    return turns.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", *TURN)


def repair_turns(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The edits that repair each conversation, one row each, in the order of ``part`` and ``place``.

    ``turns`` needs conv_id, turn, role and text; a null role or text counts as one blank, and a null
    conv_id is a conversation of its own.  Turns come by number (nulls first); equal numbers by role and
    text.  The first fault of a turn counts: ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (it doesn't end with ``.``, ``!`` or ``?``).

    Edits are K (keep), R (another role, at 3), D (delete, at 4; a must for blank and duplicate turns) and
    I (insert an empty turn, at 3); a truncated turn that stays costs 3.  Of equally cheap repairs, that
    with the least letters is chosen.  ``role`` is the one after the edit and ``old_role`` the one before,
    which is null for inserted turns, as are ``turn`` and ``fault``.
    """
    types = dict(turns.dtypes)
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    clean = (turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
             .withColumn("blank", end == "").withColumn("cut_short", ~F.right(end, F.lit(1)).isin(".", "!", "?")))
    found = _long(clean, part_turns, types)
    if found:
        clean = clean.join(found[1], _same(clean["conv_id"], F.col("_long")), "left_anti")
    rows = _sorted(clean.withColumns({
        "part": F.lit(0).cast("long"), "seen": F.lit(False), "after": F.array(*[F.lit(int(c) * COSTS["I"]).cast("long") for c in CLOSING]),
        "last": F.lit(True), "entry": F.lit(START).cast("long")}))
    schema = EDITS.format(id=types["conv_id"], turn=types["turn"])
    edits = rows.mapInArrow(_edited, schema)
    return edits.union(found[0].mapInArrow(_edited, schema)) if found else edits


def conversation_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``, with the faults found and the repair made.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours (as they came) whose roles can't follow
    each other, and ``audit`` lists the edits' letters.  The hash is that of the remaining turns as
    ``role:text``, one a line.  Texts pass through one by one, so only the letters of a conversation are held.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, batches = _opened(batches, ["conv_id"])
        columns = kinds | dict.fromkeys(COUNTS, pa.int64()) | {"audit": pa.string(), "repaired_sha256": pa.string()}
        now, done = None, []
        for batch in batches:
            for piece in slices(batch, "text"):
                for row in piece.to_pylist():
                    if now is None or row["conv_id"] != now.conv_id:
                        if now:
                            done.append(now.row())
                        now = _Report(row["conv_id"])
                    now.add(row)
            yield _rows(columns, done)
            done = []
        if now:
            yield _rows(columns, [now.row()])

    schema = f"conv_id {dict(edits.dtypes)['conv_id']}, {' long, '.join(COUNTS)} long, audit string, repaired_sha256 string"
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").mapInArrow(report, schema)


class _Report:
    """What the edits of one conversation add up to, taken one by one."""

    def __init__(self, conv_id):
        self.conv_id, self.counts, self.letters, self.digest = conv_id, dict.fromkeys(COUNTS, 0), [], sha256()
        self.role = self.first = self.last = None
        self.line, self.numbers = "", 0

    def add(self, row: dict) -> None:
        edit, fault, counts = row["edit"], row["fault"], self.counts
        self.letters.append(edit)
        counts["cost"] += COSTS[edit] + (CUT_SHORT if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{self.line}{row['role']}:{row['text']}".encode())
            self.line = "\n"
        if edit == "I":
            return
        if fault:
            counts[fault] += 1
        old = row["old_role"]
        counts["illegal"] += self.role is not None and self.role[:1] + old[:1] not in ("su", "ua", "au")
        self.role = old
        if row["turn"] is not None and row["turn"] != self.last:
            self.first = row["turn"] if self.first is None else self.first
            self.last, self.numbers = row["turn"], self.numbers + 1

    def row(self) -> tuple:
        if self.numbers:
            self.counts["gaps"] = self.last - self.first + 1 - self.numbers
        return (self.conv_id, *self.counts.values(), "".join(self.letters), self.digest.hexdigest())
