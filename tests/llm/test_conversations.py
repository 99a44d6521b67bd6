"""Conversation repair against every possible repair of short conversations, and against a plain recursion."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import cache

import pytest

from spokes.llm.conversations import conversation_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string, score double"
ROLES = {"s": "system", "u": "user", "a": "assistant"}


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    found, seen = [], set()
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def every_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and text of the best of all repairs with up to two insertions at each place."""
    faults = faults_of(turns)
    inserts = [()] + [(r,) for r in "ua"] + [tuple(p) for p in itertools.product("ua", repeat=2)]
    best = None
    for edits in itertools.product(*[["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in faults]):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            lines, audit, cost = [f"{ROLES[r]}:" for r in added[0]], "I" * len(added[0]), 3 * sum(map(len, added))
            for (role, text), edit, fault, after in zip(turns, edits, faults, added[1:]):
                cost += {"D": 4, "K": 0, "R": 3}[edit[0]] + 3 * (fault == "truncated" and edit != "D")
                if edit != "D":
                    lines.append(f"{role if edit == 'K' else ROLES[edit[1]]}:{text}")
                audit += edit[0] + "I" * len(after)
                lines += [f"{ROLES[r]}:" for r in after]
            if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
                best = min(best or (cost + 1,), (cost, audit, "\n".join(lines)))
    return best


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The same cost and letters by recursion over whole lists of letters."""
    faults = faults_of(turns)
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i: int, last: str, added: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        steps = [("I", r, i, 3, added + 1) for r in "ua"] if added < 2 else []
        if i < len(turns):
            extra = 3 * (faults[i] == "truncated")
            steps.append(("D", None, i + 1, 4, 0))
            if faults[i] not in ("blank", "duplicate"):
                steps += [("K", turns[i][0][:1] or "-", i + 1, extra, 0), *[("R", r, i + 1, 3 + extra, 0) for r in "ua"]]
        for letter, role, then, cost, count in steps:
            if role is None or role in follows[last]:
                more = rest(then, last if role is None else role, count)
                found.append((cost + more[0], letter + more[1]))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def made_up(rng: random.Random, n: int) -> list[tuple[str, str]]:
    """Chat turns invented for these tests."""
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["Hi.", "Yes!", "Why?", "No", " \t", "a.", "b.", "c.", "d. "]))
            for _ in range(n)]


def reports(spark, talks: dict, **options) -> dict:
    # extra columns with clashing names are ignored
    rows = [(k, i, role, text, "x", 1.0) for k, talk in talks.items() for i, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    return {r.conv_id: r for r in conversation_report(repair_turns(spark.createDataFrame(rows, SCHEMA), **options)).collect()}


def test_repairs_are_the_best_of_all(spark):
    rng = random.Random(5)
    talks = {i: made_up(rng, 1 + i % 3) for i in range(60)}
    found = reports(spark, talks)
    for i, talk in talks.items():
        cost, audit, text = every_repair(talk)
        assert (found[i].cost, found[i].audit) == (cost, audit) == plain_repair(talk), talk
        assert found[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("part_turns", [10_000, 7])
def test_long_conversations_are_repaired_in_parts(spark, part_turns):
    rng = random.Random(8)
    talks = {i: [(role, text if rng.random() < 0.3 else f"{text}{rng.random()}.") for role, text in made_up(rng, rng.randint(1, 60))] for i in range(30)}
    whole, found = reports(spark, talks), reports(spark, talks, part_turns=part_turns)
    assert whole == found
    for i, talk in talks.items():
        faults = faults_of(talk)
        assert (found[i].cost, found[i].audit) == plain_repair(talk)
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[i].illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in itertools.pairwise(talk))


def test_odd_turns(spark):
    # made up for this test: nulls everywhere, repeated rows and missing numbers
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (None, 3, "user", "Hi."), (None, 7, "assistant", "Yes."),
            (1, None, "user", "a."), (1, None, "assistant", "b."), (2, 5, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_report(repair_turns(turns)).collect()}
    assert (found[None].gaps, found[None].blank, found[None].duplicate, found[None].audit, found[None].cost) == (3, 1, 1, "DKDK", 8)
    assert (found[1].gaps, found[1].cost, found[1].audit) == (0, *plain_repair([("assistant", "b."), ("user", "a.")]))
    assert (found[2].audit, found[2].cost, found[2].repaired_sha256) == ("D", 4, hashlib.sha256(b"").hexdigest())
    assert conversation_report(repair_turns(turns.limit(0))).count() == 0
