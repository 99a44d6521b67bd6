"""Pack tokenized documents into training windows online, by the sum-of-squares rule.

Each task packs the documents that it reads, in one pass and without a shuffle.  A level array counts
the open windows by how far they are filled.  A document goes where the sum of the squared counts
becomes least, which keeps windows of every level at hand, so that later documents find one that they
fill exactly.  What is still open in the end is cut to fill up the fullest windows, and the last
remainder is cut into windows whose sizes are powers of two, which need no padding either.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spokes.llm.common import slices
from spokes.llm.packing import byte_ranks

#: Texts of other characters than these, whose class and case no Unicode version changes, are left to
#: the tokenizer as a whole, and so are those that may spell out an added token.
UNUSUAL = re.compile(r"[^\n\x20-\x7E\xA1-\xAC\xAE-\u012F\u0131-\u0233\u2010-\u2027]|<\|")
#: How the vocabulary splits a lower-cased text of such characters before merging.
LETTERS, DIGITS = r"a-z\xAA\xB5\xBA\xDF-\xF6\xF8-\u0233", r"0-9\xB2\xB3\xB9\xBC-\xBE"
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\n {LETTERS}{DIGITS}]+")
#: Stands for the end of a word where words are merged.
WORD_END = "\x01"
#: Most words whose ids a task remembers.
REMEMBERED = 1_000_000
#: Most windows that a task keeps open; they hold their tokens.
OPEN_WINDOWS = 4096

PLACED = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
Piece = tuple[int | None, int, int, bytes]


class WordIds(dict):
    """Token ids, as little-endian unsigned 32-bit numbers, of words and of whole texts.

    Words are merged by a faster library than the tokenizer's own, from the same vocabulary.
    """

    def __init__(self, source: str):
        import tiktoken

        vocabulary = json.loads(source)["model"]["vocab"]
        inner = {token: rank for token, rank in vocabulary.items() if not token.endswith("</w>")}
        last = {token[:-4]: rank for token, rank in vocabulary.items() if token.endswith("</w>")}
        ranks = byte_ranks(inner) | {token + WORD_END.encode(): rank for token, rank in byte_ranks(last).items()}
        self.merges = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.source, self.exact = source, None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = np.array(self.merges.encode_ordinary(word + WORD_END), "<u4").tobytes()
        return ids

    def whole(self, text: str) -> bytes:
        from tokenizers import Tokenizer

        self.exact = self.exact or Tokenizer.from_str(self.source)
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if UNUSUAL.search(text):
            return self.whole(text)
        return b"".join([self[word] for word in WORDS.findall(text.lower())])


class LevelArray:
    """Open windows by level, filled one document at a time.

    ``add`` and ``settle`` return the windows that are finished: lists of pieces, each a doc_id, the ids
    before it, the document's number of ids and its own ids.
    """

    def __init__(self, capacity: int, most_open: int = OPEN_WINDOWS):
        self.capacity, self.most_open, self.n_open = capacity, most_open, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def level_for(self, length: int) -> int:
        """The level (0: a new window) whose rise by ``length`` makes the sum of squares least."""
        last = self.capacity - length
        change = 2 * (self.counts[length:] - self.counts[:last + 1] + 1)
        change[0] -= 1  # no window leaves level 0
        change[last] -= 1  # a full window leaves the array
        change[1:][self.counts[1:last + 1] == 0] = np.iinfo(np.int64).max
        return int(last - np.argmin(change[::-1]))  # of equals, the fullest

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        total, start = len(ids) // 4, 0
        while total - start >= self.capacity:
            yield [(doc_id, start, total, ids[4 * start:4 * (start + self.capacity)])]
            start += self.capacity
        length = total - start
        if not length:
            return
        level = self.level_for(length)
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        self.n_open -= level > 0
        window.append((doc_id, start, total, ids[4 * start:]))
        if level + length == self.capacity:
            yield window
            return
        self.windows[level + length].append(window)
        self.counts[level + length] += 1
        self.n_open += 1
        if self.n_open > self.most_open:
            yield from self.settle(last=False)

    def settle(self, last: bool = True) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with what the emptiest hold, cutting where they end.

        The remainder stays open, or leaves in windows of powers of two if it is the ``last``.
        """
        left = deque((level, window) for level in range(self.capacity - 1, 0, -1) for window in self.windows[level])
        self.counts[:], self.n_open, self.windows = 0, 0, [[] for _ in range(self.capacity)]
        while left:
            level, window = left.popleft()
            while level < self.capacity and left:
                other, pieces = left.pop()
                room = self.capacity - level
                moved, kept = cut(pieces, room)
                window += moved
                level += min(room, other)
                if kept:
                    left.append((other - room, kept))
            if level == self.capacity:
                yield window
            elif last:
                for bit in reversed(range(level.bit_length())):
                    if level >> bit & 1:
                        part, window = cut(window, 1 << bit)
                        yield part
            else:
                self.windows[level].append(window)
                self.counts[level], self.n_open = 1, 1


def cut(pieces: list[Piece], length: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``length`` tokens of ``pieces`` and the rest."""
    first, rest = [], []
    for doc_id, start, total, ids in pieces:
        size = len(ids) // 4
        if length:
            first.append((doc_id, start, total, ids[:4 * length]))
        if size > length:
            rest.append((doc_id, start + length, total, ids[4 * length:]))
        length -= min(size, length)
    return first, rest


def pack_online(docs: DataFrame, capacity: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every text and place all of it in windows of at most ``capacity`` tokens.

    ``tokenizer`` is a word-level BPE file (JSON) with lower case and word ends; by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.  A document is its ids followed by
    ``end_id``; a null or empty text is that id alone.  Documents longer than a window are cut, and so are
    some of those that share the last windows of a task; every id lies in exactly one piece.  Repeated
    rows are packed as often as they come, and a null doc_id stays null.

    Returns one row per piece: doc_id, start (the document's ids before it), length, token_ids
    (little-endian unsigned 32-bit ids), doc_tokens, sequence_id and offset.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        source = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, levels = WordIds(source), LevelArray(capacity)
        number = TaskContext.get().partitionId() << 36

        def placed(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            columns: tuple[list, ...] = ([], [], [], [], [], [], [])
            for window in windows:
                offset = 0
                for doc_id, start, total, ids in window:
                    for column, value in zip(columns, (doc_id, start, len(ids) // 4, ids, total, number, offset)):
                        column.append(value)
                    offset += len(ids) // 4
                number += 1
            names = [field.split()[0] for field in PLACED.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if name == "token_ids" else pa.int64()) for name, c in zip(names, columns)], names=names)

        for batch in batches:
            for part in slices(batch, "text"):
                yield placed([window for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                              for window in levels.add(doc_id, words.ids(text or "") + end)])
        yield placed(list(levels.settle()))

    return docs.select("doc_id", "text").mapInArrow(pack, PLACED)
