"""Online packing: exact token round trips, no padding, and the sum-of-squares rule against its definition."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from spokes.llm.window_packing import LevelArray, WordIds, pack_online


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_documents_go_where_the_sum_of_squares_is_least():
    rng = random.Random(3)
    levels, capacity = LevelArray(24), 24
    for _ in range(400):
        length = rng.choice([3, 5, 7, 11, 13, 24])
        before = levels.counts.copy()

        def squares(level: int) -> int:
            after = before.copy()
            after[level] -= level > 0
            after[level + length] += 1
            return int((after[1:capacity] ** 2).sum())

        open_levels = [0, *[h for h in range(1, capacity - length + 1) if before[h]]]
        chosen = levels.level_for(length)
        assert chosen in open_levels and squares(chosen) == min(map(squares, open_levels))
        list(levels.add(1, bytes(4 * length)))


def test_open_windows_are_bounded_and_settled_without_padding():
    levels = LevelArray(100, most_open=10)
    windows = []
    for i in range(1000):  # none of these fit together, so only cutting keeps windows from piling up
        windows += levels.add(i, bytes(4 * 60))
        assert levels.n_open <= 10
    windows += levels.settle()
    sizes = [sum(len(ids) // 4 for *_, ids in window) for window in windows]
    assert sum(sizes) == 60_000 and sizes.count(100) >= 599
    assert all(size == 100 or size & (size - 1) == 0 for size in sizes)


def test_words_get_the_tokenizers_ids(vocabulary):
    words = WordIds(vocabulary)
    signs = [chr(c) for c in [0x0A, *range(0x20, 0x7F), *range(0xA0, 0x234), *range(0x2010, 0x2028)]]
    # made up for this test
    texts = ["", " ", "It's the DOG'S 2nd day, isn't it?!", "".join(signs), " ".join(signs), "a".join(signs), "é İstanbul ΣΣ", "x\x01y\x00",
             "<|endoftext|> <|startoftext|>", "-" * 5000, "ab" * 3000, "中文 \U0001f600"]
    for text in texts:
        assert words.ids(text) == words.whole(text), text[:50]


def test_every_token_lies_in_one_piece(spark, sf_small, vocabulary):
    words = WordIds(vocabulary)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n  é\U0001f600\t\t'S 's" * 400), (-4, "x"), (-4, "x"), (None, "y z")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in docs.union(odd).collect()}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack_online(docs.union(odd), capacity=512).collect():
        assert len(r.token_ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, r.token_ids, r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    assert sum(length for _, length in sum(windows.values(), [])) == sum(len(ids) // 4 for found in pieces.values() for _, ids, _ in found)
    for doc_id, text in texts.items():
        ids = words.whole(text or "") + np.array([1], "<u4").tobytes()
        times = 2 if doc_id == -4 else 1  # that row comes twice
        for start, held, total in pieces[doc_id]:
            assert held == ids[4 * start:][:len(held)] and 4 * total == len(ids)
        assert sum(len(held) for _, held, _ in pieces[doc_id]) == times * len(ids)
    for held in windows.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 512 and (at == 512 or at & (at - 1) == 0)


def test_no_documents_give_no_windows(spark):
    assert pack_online(spark.createDataFrame([], "doc_id long, text string")).count() == 0
