"""Write pages to WARC files and read such files back in parallel.

Reading splits a file at every occurrence of the record magic, wherever the splits of the
file begin, so payloads that hold the magic themselves give false beginnings.  Each candidate's
header tells where the next record begins.  Following these links from the start of the file
by pointer jumping keeps the true records; what lies between them is payload.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.llm.common import held, saved, shuffles_cleaned, text_buffers

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Shorter payloads are stored each time.
REVISIT_BYTES = 100
#: So many parts of the pages are written in turn where they have to be shuffled, so that few wait on disk at once.
SHUFFLED_PARTS = 4


def first_copies(pages: DataFrame) -> DataFrame:
    """page_id and refers_to of the pages whose payload an earlier page (by page_id) has too."""
    payload = F.coalesce("html", F.lit(""))
    digests = (pages.where(F.octet_length(payload) >= REVISIT_BYTES)
               .select("page_id", F.sha2(payload, 256).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, held_records: int = 1_000_000) -> None:
    """One record per row of ``pages`` (page_id, url, html), in a file for each partition that writes some.

    Of equal payloads of at least ``REVISIT_BYTES``, the page with the smallest page_id is stored and
    the others are revisits of it.  A null html is an empty payload, a null url leaves its header out;
    control characters in a url are written as %XX.

    Every task holds the list of revisits up to ``held_records``, so pages are written where they are read.
    With more, pages are shuffled to their revisits, ``SHUFFLED_PARTS`` parts one after the other.
    """
    copies = saved(first_copies(pages).withColumnRenamed("page_id", "_page"))
    if copies.count() <= held_records:
        _records(pages.join(F.broadcast(copies), F.col("page_id") == F.col("_page"), "left")).write.text(path, lineSep=END)
        return
    for part in range(SHUFFLED_PARTS):
        own = lambda df, page: df.where(F.pmod(F.xxhash64(page), F.lit(SHUFFLED_PARTS)) == part)
        rows = own(pages, "page_id").join(own(copies, "_page"), F.col("page_id") == F.col("_page"), "left")
        with shuffles_cleaned(pages.sparkSession):
            _records(rows).write.mode("append" if part else "error").text(path, lineSep=END)


def _records(rows: DataFrame) -> DataFrame:
    """The text of each page's record; those with refers_to are revisits."""
    payload = F.coalesce("html", F.lit(""))
    url = F.col("url")
    for code in (*range(32), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">\r\n"))
    header = lambda title, value: F.coalesce(F.concat(F.lit(f"{title}: "), value), F.lit(""))
    response = F.col("refers_to").isNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload), F.lit(END))
    size = F.octet_length(http) + F.when(response, F.octet_length(payload)).otherwise(0)
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(response, "response\r\n").otherwise("revisit\r\n"),
        header("WARC-Record-ID", name(F.col("page_id"))), header("WARC-Refers-To", name(F.col("refers_to"))),
        header("WARC-Target-URI", F.concat(url, F.lit("\r\n"))),
        F.lit("WARC-Payload-Digest: sha256:"), F.sha2(payload, 256),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), size, F.lit(END),
        http, F.when(response, payload).otherwise(""))
    return rows.select(record)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The text after each magic: file, split, at (its place after the start of what the split holds), value."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, at = None, 0
        for batch in batches:
            places = np.zeros(batch.num_rows, np.int64)
            sizes = np.diff(text_buffers(batch.column("value"))[1])
            splits = zip(batch.column("file").to_pylist(), batch.column("split").to_pylist())
            for i, split in enumerate(splits):
                if split != last:
                    last, at = split, 0
                places[i] = at
                at += int(sizes[i]) + len(MAGIC)
            yield batch.append_column("at", pa.array(places))

    return (spark.read.text(path, lineSep=MAGIC)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
            .mapInArrow(place, "file string, split long, value string, at long"))


def _header(value: Column) -> Column:
    return F.substring_index(value, END, 1)


def _field(header: Column, title: str) -> Column:
    found = F.regexp_extract(F.concat(F.lit("\r\n"), header), rf"(?i)\r\n{title}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _follow(candidates: DataFrame) -> DataFrame:
    """Candidates that are reached from the start of their file, by pointer jumping.

    Neighbours that link to each other form runs, and only runs are followed: a jump goes from a
    run to the run where its last record ends.  A run also begins wherever a jump lands.
    """
    by_place = Window.partitionBy("file").orderBy("offset")
    linked = candidates.withColumn("_joined", F.coalesce(F.lag("next").over(by_place) == F.col("offset"), F.lit(False))) \
        .withColumn("_last", F.coalesce(F.lead("offset").over(by_place) != F.col("next"), F.lit(True)))
    landings = linked.where("_last").select("file", F.col("next").alias("offset"), F.lit(True).alias("_landing")).distinct()
    placed = saved(linked.join(landings, ["file", "offset"], "left").withColumn(
        "run", F.max(F.when(~F.col("_joined") | F.col("_landing"), F.col("offset"))).over(by_place)))
    last = F.max_by("next", "offset").alias("to")
    jumps = saved(placed.groupBy("file", "run").agg(last))
    jumps = saved(jumps.join(jumps.select("file", F.col("run").alias("to")), ["file", "to"], "left_semi"))
    reached = saved(placed.groupBy("file").agg(F.min("run").alias("run")))
    size = reached.count()
    while not jumps.isEmpty():
        onward = reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = saved(reached.union(onward).distinct())
        if (grown := reached.count()) == size:
            break
        size = grown
        twice = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("_to"))
        jumps = saved(jumps.join(twice, ["file", "to"]).select("file", "run", F.col("_to").alias("to")))
    return placed.join(reached, ["file", "run"], "left_semi")


def read_archives(spark: SparkSession, path: str, held_records: int = 1_000_000) -> DataFrame:
    """Records of uncompressed WARC files: file, offset, record_type, record_id, refers_to, url, payload_digest,
    payload_bytes (as the page was served) and payload (binary; null for revisits).

    A record that its file cuts off is left out.  Records whose payload holds the magic are joined from
    several parts; every task holds the list of these parts up to ``held_records``, and more are shuffled.
    """
    segments = _segments(spark, path)
    size = F.octet_length("value") + len(MAGIC)
    header = _header(F.col("value"))
    declared = _field(header, "Content-Length").try_cast("long")
    index = saved(segments.select("file", "split", "at", size.alias("size"), F.octet_length("value").alias("held"),
                                  (F.octet_length(header) + F.lit(len(MAGIC) + 2 * len(END)) + declared).alias("length")))
    # the first text of a file ends where the first magic begins, so it counts without one
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = saved(index.groupBy("file", "split").agg(F.sum("size").alias("size"))
                  .select("file", "split", (F.coalesce(F.sum("size").over(before), F.lit(0)) - len(MAGIC)).alias("base")))
    placed = index.join(bases, ["file", "split"]).withColumn("offset", F.col("base") + F.col("at"))
    starts = placed.where("offset >= 0")
    true = _follow(starts.where("length is not null").select("file", "offset", (F.col("offset") + F.col("length")).alias("next")))
    true = saved(true.select("file", "offset", "next"))
    whole = segments.where(F.octet_length("value") > 0).withColumn("complete", size == F.octet_length(header) + len(MAGIC) + 2 * len(END) + declared)
    if starts.count() > true.count():  # some lie within a payload
        owner = F.last(F.when(F.col("next").isNotNull(), F.col("offset")), ignorenulls=True)
        by_place = Window.partitionBy("file").orderBy("offset")
        owned = (starts.join(true, ["file", "offset"], "left")
                 .withColumn("record", owner.over(by_place)))
        several = owned.where("next is null").select("file", "record").distinct()
        parts = saved(owned.join(several, ["file", "record"], "left_semi").select("file", "split", "at", "offset", "record"))
        near = held(parts, held_records)
        pieces = (segments.join(near, ["file", "split", "at"]).groupBy("file", "record")
                  .agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("parts"))
                  .select("file", F.lit(None).cast("long").alias("split"), F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value"),
                          F.col("record").alias("at")))
        joined = pieces.withColumn("complete", size == F.octet_length(header) + len(MAGIC) + 2 * len(END) + declared)
        whole = whole.join(near.select("file", "split", "at"), ["file", "split", "at"], "left_anti").unionByName(joined)
    # one small row for each split of a file
    body = F.expr(f"substring(cast(value as binary), octet_length(substring_index(value, '\\r\\n\\r\\n', 1)) + {len(END) + 1})")
    records = (whole.where("complete").join(held(bases, held_records), ["file", "split"], "left")
               .select("file", F.coalesce(F.col("base") + F.col("at"), F.col("at")).alias("offset"), header.alias("_header"), body.alias("_body")))
    # HTTP headers are ASCII, so the first blank line is at the same place in bytes and characters
    http = F.substring_index(F.col("_body").cast("string"), END, 1)
    number = lambda title: F.regexp_extract(_field(F.col("_header"), title), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return (records.withColumn("_http", http)
            .withColumn("payload_bytes", _field(F.col("_http"), "Content-Length").try_cast("long"))
            .select("file", "offset", _field(F.col("_header"), "WARC-Type").alias("record_type"),
                    number("WARC-Record-ID").alias("record_id"), number("WARC-Refers-To").alias("refers_to"),
                    _field(F.col("_header"), "WARC-Target-URI").alias("url"),
                    F.regexp_replace(_field(F.col("_header"), "WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
                    "payload_bytes",
                    F.when(_field(F.col("_header"), "WARC-Type") == "response",
                           F.expr(f"substring(_body, octet_length(_http) + {len(END) + 1}, cast(payload_bytes as int))")).alias("payload")))
