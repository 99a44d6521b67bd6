"""Text quality from compression: how much better a text fits good examples than bad ones.

Two zstandard dictionaries are built from good and from bad labelled texts.  A text is
compressed with each, block by block, so that the dictionary counts throughout.  The
difference of the two sizes relative to their sum, together with how far the text shrinks
at all (repeated filler shrinks most), becomes a probability through a logistic
calibration on labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.common import saved

BLOCK = 512
#: Bytes of a dictionary trained from examples; too few to train one are the dictionary themselves.
DICTIONARY = 112_640


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def dictionary(texts: list[str]) -> bytes:
    blocks = [b for t in texts for b in _blocks(t.encode()) if b]
    try:
        return zstandard.train_dictionary(DICTIONARY, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)


def _blocks(raw: bytes) -> list[bytes]:
    return [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)]


def sizes(good: bytes, bad: bytes, texts: list[str | None]) -> np.ndarray:
    """For each text: 1, the relative size difference and the compressed share."""
    coders = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                       write_dict_id=False) for d in (good, bad)]
    rows = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        near, far = (sum(len(c.compress(b)) for b in _blocks(raw)) for c in coders)
        rows[i] = 1, (far - near) / max(1, far + near), min(near, far) / max(1, len(raw))
    return rows


def probability(features: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ np.array(weights), -30, 30)))


def calibrated(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = probability(features, tuple(weights))
        slope = features.T @ (labels - p) - penalty * weights
        bend = (features * (p * (1 - p) + 1e-9)[:, None]).T @ features + penalty * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -20, 20)
    return tuple(weights)


def fit_labelled(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> QualityModel:
    """Learn from the ``docs`` (doc_id, text) that ``labels`` (doc_id, quality: 1 good or 0 bad) cover.

    At most ``per_label`` labels of each kind are used, those with the smallest hashes, with their
    whole texts.  Scores follow the shares of good and bad among
    all labelled texts, not those of the sample.
    """
    usable = saved(labels.join(docs.where("text <> ''").select("doc_id"), "doc_id", "left_semi"))
    counts = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    each = tuple(max(1.0, counts.get(label, 0) / per_label) for label in (1, 0))
    picked = [usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id")).limit(per_label) for label in (1, 0)]
    examples = docs.join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = examples.where("text <> ''").select("quality", "text").collect()
    rows.sort(key=lambda r: zlib.crc32(r["text"].encode()))
    return fit_quality(*([r["text"] for r in rows if r["quality"] == label] for label in (1, 0)), each)


def fit_quality(good: list[str], bad: list[str], each: tuple[float, float] = (1.0, 1.0)) -> QualityModel:
    """Dictionaries and calibration from two lists of texts in random order.

    ``each`` says how many texts one good and one bad example stand for.
    Without texts of both kinds, every score is the share of good examples (0.5 without any).
    """
    n_good, n_bad = len(good) * each[0], len(bad) * each[1]
    if not good or not bad:
        share = (n_good + 0.5) / (n_good + n_bad + 1)
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0))
    # two of three texts build the dictionaries, the others calibrate; a lone text does both
    build = lambda side: [t for i, t in enumerate(side) if i % 3] or side
    hold = lambda side: side[::3]
    dictionaries = dictionary(build(good)), dictionary(build(bad))
    features = sizes(*dictionaries, hold(good) + hold(bad))
    labels = np.array([1.0] * len(hold(good)) + [0.0] * len(hold(bad)))
    level, *slopes = calibrated(features, labels)
    # the calibration knows the odds of its own examples only
    level += float(np.log(n_good / n_bad) - np.log(len(hold(good)) / len(hold(bad))))
    return QualityModel(*dictionaries, (level, *slopes))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is good.  Null counts as empty; rows are kept as they are."""
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(probability(sizes(model.good, model.bad, texts.to_pylist()), model.weights))

    return docs.withColumn("score", F.arrow_udf(score, "double")("text"))
