"""Phrase mining against plain counting, with samples that miss much so that further passes are needed."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from spokes.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b * 100 >= 50 * a and p in (q[:2], q[1:]) for q, b in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


def made_up(rng: random.Random) -> str:
    words = ["Ab", "ab", "é", "cd", "ef", "x-y", "'q", "\x00", "ß"]
    return "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\n", ","]) for _ in range(rng.randint(0, 30)))


@pytest.mark.parametrize("sample", [0.001, 0.05, 1.0])
def test_phrases_are_counted_exactly(spark, sample):
    rng = random.Random(4)
    rows = [(rng.choice(["en", "en", "de", None, "und"]), made_up(rng)) for _ in range(300)] + [("fr", None), ("de", ""), (None, "...")]
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "lang string, text string, rank long, phrase string")
    found = collocations(docs, sample=sample, best=40, bits=1 << 15)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10, 40)


def test_all_phrases_of_real_tables(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = sorted(map(tuple, collocations(docs).collect()))
    assert found and found == plain([(r.lang, r.text) for r in docs.collect()], 10, 2000)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
