"""Find benchmark passages inside training documents with built-in SQL functions only.

A benchmark item is cut into windows of consecutive words.  A document can hold
a window only if it has the window's rarest word, so that word alone is looked up
for every document word; a window's place in the text must leave room for all its words,
and then the words themselves are compared.  Documents are never shuffled for the search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.common import ascii_lower, held, saved

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words in their own case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS, -1), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """One row per window of each item: item_id, window (lower-cased words joined by blanks), n words.

    An item of fewer than ``size`` words, but not none, is one window.
    """
    return (items.select("item_id", words(ascii_lower(F.col("text"))).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))).alias("at"))
            .select("item_id", F.slice("words", F.col("at"), F.lit(size)).alias("words"))
            .select("item_id", F.array_join("words", " ").alias("window"), F.size("words").alias("n")).distinct())


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each window its rarest word in ``docs`` as ``token`` and that word's place.

    Counts cover all documents.  Windows with a word that no document has can't occur and go.
    """
    parts = windows.select("item_id", "window", "n", F.posexplode(F.split("window", " ")).alias("place", "word"))
    parts = parts.withColumn("token", F.lower("word"))
    vocabulary = parts.select("token").distinct()
    counts = (docs.select(F.explode(words(F.col("text"))).alias("word")).select(F.lower("word").alias("token"))
              .join(F.broadcast(vocabulary), "token", "left_semi").groupBy("token").agg(F.count("*").alias("seen")))
    rarest = F.min(F.struct("seen", "place", "token")).alias("rarest")
    return (parts.join(counts, "token", "left").groupBy("item_id", "window", "n")
            .agg(rarest, F.count("seen").alias("known")).where("known = n")
            .select("item_id", "window", "n", "rarest.token", "rarest.place"))


def window_hits(docs: DataFrame, items: DataFrame, size: int = 10, block_windows: int = 500_000) -> DataFrame:
    """Every occurrence of an item's window: doc_id, text_hash, item_id, start (word number from 0), n.

    The windows are held in every task, at most ``block_windows`` at a time; a larger benchmark
    is searched in several blocks.
    """
    windows = saved(item_windows(items, size))
    blocks = -(-windows.count() // block_windows) or 1
    text = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))

    def search(block: int) -> DataFrame:
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        keyed = saved(rarest_words(part, docs))
        first = F.col("at") - F.col("place")
        fits = ((F.lower("word") == F.col("token")) & (first >= 0) & (first + F.col("n") <= F.size("words"))
                & (ascii_lower(F.array_join(F.slice("words", F.greatest(first, F.lit(0)) + 1, F.col("n")), " ")) == F.col("window")))
        return (text.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
                .join(F.broadcast(keyed), fits).select("doc_id", "text_hash", "item_id", first.alias("start"), "n"))

    return reduce(DataFrame.union, map(search, range(blocks)))


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Add n_words, n_hit (words inside any occurrence of a window) and items (sorted item ids, as text).

    Null and empty texts have no words and no hits.  Repeated rows each get their result; the
    same doc_id with another text counts as another document.  Items without an id hit words
    but aren't listed.
    """
    def join_up(state, span):
        more = F.greatest(span["end"] - F.greatest(span["start"], state["end"]), F.lit(0))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), (state["hit"] + more).alias("hit"))

    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end"))))
    found = (window_hits(docs, items, size).groupBy("doc_id", "text_hash")
             .agg(spans.alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("_items"))
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_items",
                     F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")), join_up,
                                 lambda state: state["hit"]).alias("_hit")))
    return (docs.withColumn("n_words", F.size(words(F.col("text"))).cast("long"))
            .join(held(saved(found), 1_000_000), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
            .withColumn("n_hit", F.coalesce(F.col("_hit"), F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce("_items", F.array().cast("array<string>")))
            .drop("_id", "_hash", "_items", "_hit"))
