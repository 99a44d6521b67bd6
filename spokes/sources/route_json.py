"""Route cache documents as JSON files, one per directed station pair (``<origin>_<dest>.json``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.sources import sinks
from spokes.sources.schemas import ROUTE_CACHE
from spokes.sources.trip_json import document_state


def read_route_json(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """``file_name`` and whole ``text`` of every document under ``root``."""
    return spark.read.text(f"{root.rstrip('/')}/{pattern}", wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))


def route_documents(documents: DataFrame) -> DataFrame:
    """Route cache rows of JSON documents, with ``readable`` false for those cut off midway.

    An unreadable document keeps its row without a response; ids that it lacks come from its name.
    """
    fields = [f for f in ROUTE_CACHE.fields if f.name != "file_name"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    readable = F.coalesce(document_state("text")["complete"], F.lit(False))
    found = documents.select("file_name", "text", readable.alias("readable")).select(
        "file_name", "readable", F.when(F.col("readable"), F.from_json("text", schema)).alias("d"))
    stem = F.regexp_replace("file_name", r"\.json$", "")
    return found.select(
        "file_name",
        F.coalesce("d.origin_id", F.substring_index(stem, "_", 1)).alias("origin_id"),
        F.coalesce("d.dest_id", F.regexp_extract(stem, "_(.*)", 1)).alias("dest_id"),
        "d.fetched_at", "readable", "d.response")


def load_route_documents(documents: DataFrame, out_dir: str) -> DataFrame:
    """Write the route cache read from ``documents``, and the names of the unreadable ones beside it."""
    sinks.write_parquet(route_documents(documents), f"{out_dir}/route_cache")
    loaded = documents.sparkSession.read.parquet(f"{out_dir}/route_cache")
    sinks.write_parquet(loaded.where("NOT readable").select("file_name"), f"{out_dir}/unreadable_documents")
    return loaded
