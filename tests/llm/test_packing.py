"""Tokenizing and packing: exact round trips, and best fit against a plain simulation."""

from __future__ import annotations

import bisect
import os
import random
from collections import Counter, defaultdict

import numpy as np

from spokes.llm.packing import best_fit_placements, pack_best_fit, token_pieces


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    rooms, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        opened += at == len(rooms)
        room = capacity if at == len(rooms) else rooms.pop(at)
        bisect.insort(rooms, room - length)
    return opened


def test_placements_are_best_fit_decreasing():
    rng = random.Random(7)
    for capacity, n in ((5, 40), (64, 2000), (2048, 3000)):
        lengths = [rng.randint(1, capacity) if rng.random() < 0.5 else rng.randint(1, 1 + capacity // 5) for _ in range(n)]
        filled: Counter = Counter()
        for length, a, b, first, offset in best_fit_placements(Counter(lengths), capacity):
            for sequence in range(first, first + b - a):
                assert filled[sequence] == offset
                filled[sequence] += length
        assert sum(filled.values()) == sum(lengths) and max(filled.values()) <= capacity
        assert len(filled) <= plain_best_fit(lengths, capacity)


def test_pieces_give_back_the_tokens(spark, sf_small):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n  é😀\t\t'S 's" * 400)], "doc_id long, text string")
    docs = docs.union(odd)
    pieces = defaultdict(dict)
    for r in token_pieces(docs, 100).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(r.token_ids) == 4 * r.length <= 400
    for doc_id, text in docs.collect():
        ids = sum((pieces[doc_id][s] for s in sorted(pieces[doc_id])), [])
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(p) == 100 for s, p in pieces[doc_id].items() if s)


def test_added_tokens_and_long_blanks_are_encoded_exactly(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # made up for this test
    texts = ["end <|endoftext|> new", "<|endoftext|>" * 3, "a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "<|endoftext|"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in token_pieces(docs, 4_000_000).collect()}
    for i, text in enumerate(texts):
        assert found[i] == plain.encode(text, add_special_tokens=False).ids + [0]
    assert found[0] == [437, 220, 50256, 649, 0]


def test_sequences_are_gapless_and_hold_repeated_rows(spark):
    rows = [(i % 50, 0, 1 + i * 7 % 90, "x") for i in range(500)] * 2
    packed = pack_best_fit(spark.createDataFrame(rows, "doc_id long, piece int, length long, _rank_note string"), 100)
    places = defaultdict(list)
    for r in packed.collect():
        places[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, places.values())) == 1000
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 100
    assert pack_best_fit(packed.limit(0).select("doc_id", "length"), 100).count() == 0


def test_every_group_size_packs_alike(spark):
    lengths = [8] * 40 + [5] * 30 + [3] * 50 + [1] * 7
    pieces = spark.createDataFrame([(i, n, "mine") for i, n in enumerate(lengths)], "doc_id long, length long, _groups_of string").repartition(3)
    for group_rows in (1, 7, 1000):
        rows = pack_best_fit(pieces, 8, group_rows).collect()
        assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
        sequences = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == sequences.get(r.sequence_id, 0)
            sequences[r.sequence_id] = r.offset + r.length
        # 40 of 8, 30 of 5 + 3, and 10 of 3 + 3, which have room for the single tokens
        assert max(sequences.values()) == 8 and len(sequences) == 80
    assert pack_best_fit(pieces.limit(0), 8).count() == 0
