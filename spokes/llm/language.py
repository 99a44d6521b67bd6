"""Language identification that allows for documents in several languages.

Each known language is a distribution over runs of three bytes.  A document is cut into short
blocks, and expectation-maximisation finds the shares of languages that best explain all its
blocks.  Another language joins the document's set only where it raises the likelihood by
more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.common import slices, text_buffers

#: Runs of three bytes are counted in so many bins, so a model's size doesn't follow the corpus.
BINS = 1 << 15
#: Bytes of a block.
BLOCK = 64
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Byte table: ASCII letters in lower case, bytes beyond ASCII kept, all else a blank."""
    table = np.full(256, 32, dtype=np.uint32)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


LETTERS = _letters()


def bins_of(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bin of the three bytes that start at each place; blanks follow the end of each text."""
    first = np.concatenate([LETTERS[raw], np.full(2, 32, np.uint32)])
    second, third = first[1:-1].copy(), first[2:].copy()
    ends = offsets[1:][np.diff(offsets) > 0]
    second[ends - 1] = third[ends - 1] = 32
    third[np.maximum(ends - 2, 0)] = 32
    code = first[:-2] * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA77) + third * np.uint32(0xC2B2AE3D)
    return ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)


class LanguageModel(NamedTuple):
    names: list[str]
    log_p: np.ndarray  # language x bin


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Count byte runs of all ``examples`` (text, lang); rows without a language don't count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                raw, offsets = text_buffers(part.column("text"))
                if not len(raw):
                    continue
                codes = bins_of(raw, offsets)
                for lang, a, b in zip(part.column("lang").to_pylist(), offsets, offsets[1:]):
                    if b > a:
                        totals[lang] = totals.get(lang, 0) + np.bincount(codes[a:b], minlength=BINS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])], names=["lang", "bin", "n"])

    counts = (examples.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow())
    found = np.array(counts["lang"].to_pylist(), dtype=object)
    names = sorted(set(found))
    table = np.full((len(names), BINS), 0.5)
    for i, name in enumerate(names):
        own = found == name
        table[i, counts["bin"].to_numpy()[own]] += counts["n"].to_numpy()[own]
    return LanguageModel(names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def mixture(likelihood: np.ndarray, first: np.ndarray, steps: int = 12) -> np.ndarray:
    """Language shares of each document by expectation-maximisation.

    ``likelihood`` is block x language, each block's highest being 1; a document's blocks
    begin at ``first``.
    """
    sizes = np.diff(np.append(first, len(likelihood)))
    owner = np.repeat(np.arange(len(first)), sizes)
    shares = np.full((len(first), likelihood.shape[1]), 1 / likelihood.shape[1])
    for _ in range(steps):
        part = likelihood * shares[owner]
        part /= part.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(part, first, axis=0) / sizes[:, None]
    return shares


def chosen(likelihood: np.ndarray, first: np.ndarray, shares: np.ndarray, penalty: float) -> np.ndarray:
    """How many of a document's languages, by share, explain it best at ``penalty`` for each."""
    sizes = np.diff(np.append(first, len(likelihood)))
    owner = np.repeat(np.arange(len(first)), sizes)
    order = np.argsort(-shares, axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    worth = []
    for k in range(1, shares.shape[1] + 1):
        own = np.where(rank < k, shares, 0) + 1e-30 * (rank < k)
        own /= own.sum(axis=1, keepdims=True)
        fit = np.log((likelihood * own[owner]).sum(axis=1) + 1e-300)
        worth.append(np.add.reduceat(fit, first) - penalty * k)
    return 1 + np.argmax(np.array(worth), axis=0)


def readable(text: str) -> Column:
    """True where the column ``text`` has a letter; false for null."""
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 10.0) -> DataFrame:
    """Add lang_pred (the main language), score (its share among the chosen ones) and languages
    (name and share of each chosen one).

    A text that is null or has no letter is ``und`` with score 0, as is every text when the
    model knows no language.  Rows and other columns are kept.
    """
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list = []
            for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
                found += _infer(part.column("text"), model, penalty)
            yield pa.array(found, kind)

    shares = F.arrow_udf(infer, "array<struct<lang:string,share:double>>")
    known = readable("text") & F.lit(bool(model.names))
    main = F.col("languages")[0]
    return (docs.withColumn("languages", shares("text"))
            .withColumn("languages", F.when(known, F.col("languages")).otherwise(F.array()))
            .withColumn("lang_pred", F.when(known, main["lang"]).otherwise(UNKNOWN))
            .withColumn("score", F.when(known, main["share"]).otherwise(0.0)))


def _infer(texts: pa.Array, model: LanguageModel, penalty: float) -> list[list[dict]]:
    raw, offsets = text_buffers(texts)
    full = np.flatnonzero(np.diff(offsets) > 0)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    if not len(full) or not model.names:
        return found
    codes = bins_of(raw, offsets)
    blocks = -(-(offsets[full + 1] - offsets[full]) // BLOCK)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(offsets[full] - first * BLOCK, blocks) + np.arange(blocks.sum()) * BLOCK
    fit = np.stack([np.add.reduceat(log_p[codes], starts) for log_p in model.log_p], axis=1).astype(np.float64)
    likelihood = np.exp(fit - fit.max(axis=1, keepdims=True))
    shares = mixture(likelihood, first)
    counts = chosen(likelihood, first, shares, penalty)
    for i, own, k in zip(full, shares, counts):
        top = np.argsort(-own, kind="stable")[:k]
        found[i] = [{"lang": model.names[j], "share": float(own[j] / own[top].sum())} for j in top]
    return found
