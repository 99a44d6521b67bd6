"""Training-data jobs over a data folder: each reads its tables and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import (
    collocations, decontamination, language, packing, personal_data, quality, repeats, similarity, url_filter, web_archive,
    window_packing)
from spokes.llm.common import read_table
from spokes.session import scratch_dir

#: Which addresses are wanted whatever the model says.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]
#: Documents count as good from this probability on.
GOOD = 0.3


def _fold(folds: int, held_out: int) -> Column:
    """True for the documents that a model doesn't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are alike, each under its smallest doc_id."""
    return similarity.similar_documents(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pages written to web archives and what the archives give back for each."""
    path = f"{out_dir or scratch_dir(spark, 'archives')}/pages"
    web_archive.write_archives(read_table(spark, data_dir, "pages"), path)
    return web_archive.read_archives(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(5, 0))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit_labelled(docs.where("not held_out"), labels)
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once passages of earlier documents are removed."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learned from those with a language outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4, 2))
    model = language.fit_languages(docs.where("not held_out"))
    return language.identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page addresses to crawl: by rule, else by how they read."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds and where."""
    found = personal_data.personal_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = [kind.name for kind in personal_data.BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(names))
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")
    return found.select(
        "doc_id", *[count(name).alias(f"n_{name}") for name in names],
        F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed into training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), max_tokens=2048)
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_best_fit(digests, capacity=2048)


def online_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed into training windows of 2048 tokens as the documents come."""
    return window_packing.pack_online(read_table(spark, data_dir, "documents"), capacity=2048).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of two or three words that occur together far more often than apart."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
