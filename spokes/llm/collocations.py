"""Phrases whose words come together more often than apart, per language, mined as Toivonen does.

A sample proposes frequent words and pairs.  A full pass then counts, exactly, every phrase whose parts
are all proposed: the proposals and their border, the phrases that only just weren't proposed.  Where one
of the border turns out to be frequent, longer phrases may have been passed over.  Further passes count
those, until no such failure is left.

Tasks know the proposals by a bitmap of bounded size.  Phrases that share a bit with a proposal are counted
too, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.common import saved, slices, text_buffers
from spokes.llm.marks import Marks
from spokes.llm.shingles import BYTE_KEYS, PLACE_KEYS, STEP, mixed

LONGEST = 3
LETTER, BLANK, BREAK = 0, 1, 2
KINDS = np.full(256, LETTER, np.uint8)
KINDS[[0x09, 0x20]] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Words:
    """The words of several texts: their hashes, their bytes, and which follow each other in one piece."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, salts: np.ndarray):
        kinds = KINDS[raw]
        inside = kinds == LETTER
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        breaks = kinds == BREAK
        pieces = np.cumsum(breaks)[starts] if len(starts) else np.zeros(0, np.int64)
        self.text = np.searchsorted(offsets, starts, "right") - 1
        self.joined = np.zeros(len(starts), bool)  # with the next word
        self.joined[:-1] = (pieces[1:] == pieces[:-1]) & (self.text[1:] == self.text[:-1])
        letters = LOWER[raw[inside]]
        first = np.flatnonzero(begins[inside])
        sizes = np.diff(np.append(first, len(letters)))
        number = np.repeat(np.arange(len(first)), sizes)
        powers = np.cumprod(np.full(int(sizes.max(initial=1)), STEP, np.uint64))
        self.hashes = np.zeros(0, np.uint64)
        if len(first):
            self.hashes = mixed(np.add.reduceat(BYTE_KEYS[letters] * powers[np.arange(len(letters)) - first[number]], first) + salts[self.text])
        #: All words with one blank behind each.
        self.bytes = np.full(len(letters) + len(first), 0x20, np.uint8)
        self.bytes[np.arange(len(letters)) + number] = letters
        self.begin = first + np.arange(len(first))
        self.end = self.begin + sizes

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin with the words ``first``."""
        begin, sizes = self.begin[first], self.end[first + size - 1] - self.begin[first]
        ends = np.cumsum(sizes)
        at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begin - (ends - sizes), sizes)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(self.bytes[at]))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """The words of many texts at a time, the languages there and each text's number among them."""
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            langs, codes = np.unique(np.array(part.column("lang").to_pylist(), dtype=object), return_inverse=True)
            salts = np.array([int.from_bytes(name.encode()[:64], "little") % (2**61 - 1) for name in langs], np.uint64)
            yield Words(*text_buffers(part.column("text")), mixed(salts + np.uint64(1))[codes]), langs, codes


def _candidates(words: Words, longest: int, now: Marks | None, before: Marks | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size, the hashes and first words of the phrases whose parts are marked ``now``, unless all were ``before``."""
    hashes, at = words.hashes, np.arange(len(words.hashes))
    seen = np.full(len(at), before is not None)  # by the pass before
    for size in range(1, longest + 1):
        yield size, hashes[~seen], at[~seen]
        if size == longest or not len(at):
            return
        proposed = now.has(hashes) if now else np.ones(len(at), bool)
        seen = seen & before.has(hashes) if before else seen
        # the phrase that begins one word later, if it is in the same piece
        later = np.minimum(np.searchsorted(at, at + 1), len(at) - 1)
        kept = (at[later] == at + 1) & words.joined[at] & proposed & proposed[later]
        seen = (seen & seen[later])[kept]
        hashes = mixed(hashes[kept] * PLACE_KEYS[0] + hashes[later][kept] * PLACE_KEYS[1])
        at = at[kept]


def key_counts(docs: DataFrame, longest: int = LONGEST, now: Marks | None = None, before: Marks | None = None) -> DataFrame:
    """How often each phrase of ``docs`` (lang, text) occurs whose parts are marked ``now``, unless all were ``before``.

    Phrases are given by their hash, ``key``.  ``missed`` ones aren't marked but could be part of longer ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, _ in _texts(batches):
            for size, hashes, _ in _candidates(words, longest, now, before):
                keys, times = np.unique(hashes, return_counts=True)
                missed = ~now.has(keys) if now and size < longest else np.zeros(len(keys), bool)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(missed), pa.array(times)], names=["key", "missed", "n"])

    found = docs.select("lang", "text").mapInArrow(count, "key long, missed boolean, n long")
    return found.groupBy("key", "missed").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, marks: Marks) -> DataFrame:
    """lang, phrase, size and n of the marked phrases, by their words, and of all words of a language as size 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs, codes in _texts(batches):
            totals = np.bincount(codes[words.text], minlength=len(langs))
            yield rows(langs, pa.array([""] * len(langs)), 0, totals)
            for size, hashes, at in _candidates(words, LONGEST, marks):
                marked = marks.has(hashes)
                _, first, times = np.unique(hashes[marked], return_index=True, return_counts=True)
                first = at[marked][first]
                yield rows(langs[codes[words.text[first]]], words.phrases(first, size), size, times)

    def rows(langs: np.ndarray, phrases: pa.Array, size: int, times: np.ndarray) -> pa.RecordBatch:
        sizes = pa.array(np.full(len(times), size, np.int32))
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), phrases, sizes, pa.array(times)], names=["lang", "phrase", "size", "n"])

    found = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = 10, share: float = 0.1, bits: int = 1 << 28) -> DataFrame:
    """lang, phrase, size and n of all phrases of up to three words that occur ``least`` times, and of size 0 for all words.

    A ``share`` of the documents is the sample; it proposes what occurs there twice.  ``bits``, a power of
    two, is the size that bitmaps may have; 16 for each frequent phrase keep them sharp.  Passes count by hash and
    the last one, over what was frequent, by the words themselves, so equal hashes change no count.
    """
    sampled = key_counts(docs.sample(share, seed=1), LONGEST - 1)
    now, before, found = Marks(sampled.where("n > 1"), bits), None, []
    while True:
        found.append(saved(key_counts(docs, LONGEST, now, before).where(F.col("n") >= least)))
        missed = found[-1].where("missed")
        if missed.isEmpty():
            break
        now, before = Marks(missed, bits, now), now
    frequent = Marks(reduce(DataFrame.union, found), bits)
    return phrase_counts(docs, frequent).where((F.col("n") >= least) | (F.col("size") == 0))


def _some_words(phrase: Column, count: int) -> Column:
    """The first ``count`` words, or the last ones if it is negative."""
    return F.call_function("substring_index", phrase, F.lit(" "), count)


def collocations(docs: DataFrame, least: int = 10, share: float = 0.5, best: int = 2000, sample: float = 0.1, bits: int = 1 << 28) -> DataFrame:
    """Each language's ``best`` phrases of two or three words by how much more often they occur than their parts would.

    ``docs`` needs lang and text.  Words are what blanks and tabs separate within pieces that end at
    ``.,;:!?`` or a line break, with A to Z lower-cased; a null text has none, and a null lang is ``und``.
    Only phrases that occur ``least`` times count.  Cut after k words, a phrase that occurs ``a`` times has a
    first part that occurs ``l`` times and a rest that occurs ``r`` times; its ``score`` is the millionfold
    of a * a / (l * r), rounded down, for the cut that makes it least.  A phrase is left out if a longer
    frequent one holds it and occurs at least ``share`` as often.  Returns lang, rank, phrase, a, l, r,
    n (words of the language) and score.  Counts are exact below 10**15.
    """
    counts = saved(frequent_phrases(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), least, sample, bits))
    parts = counts.where("size between 1 and 2").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    phrase, size = F.col("phrase"), F.col("size")
    cut = counts.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "size", F.col("n").alias("a"), "k", _some_words(phrase, F.col("k")).alias("first"),
        _some_words(phrase, F.col("k") - size).alias("rest"))
    for name, column in (("first", "l"), ("rest", "r")):
        cut = cut.join(parts.withColumnsRenamed({"part": name, "times": column}), ["lang", name])
    number = lambda name: F.col(name).cast("decimal(15,0)")
    cut = cut.withColumn("square", F.lit(1_000_000).cast("decimal(7,0)") * number("a") * number("a")).withColumn("product", number("l") * number("r"))
    lowest = cut.withColumn("score", F.expr("square div product")).groupBy("lang", "phrase").agg(
        F.first("size").alias("size"), F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (counts.where("size > 2").select("lang", F.explode(F.array(_some_words(phrase, F.lit(2)), _some_words(phrase, F.lit(-2)))).alias("phrase"), "n")
             .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") < share * F.col("a"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    scored = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # the best of random groups first, so that no task sorts a whole language
    for groups in (["lang", F.pmod(F.hash("phrase"), F.lit(64))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    totals = counts.where("size = 0").select("lang", "n")
    return scored.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
