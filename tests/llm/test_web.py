"""Web archives as exact round trips, and address rules."""

from __future__ import annotations

import hashlib
from collections import Counter

from spokes.llm.url_filter import Rule, filter_urls
from spokes.llm.web_archive import MAGIC, read_archives, write_archives


def test_archives_give_back_every_payload(spark, tmp_path):
    # made-up pages, some of which hold whole archive records themselves
    inner = MAGIC + "WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    long = "z" * 150
    rows = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, None), (4, "http://é", "short"), (5, "u", "short"),
            (6, "m", "é" + inner + long + MAGIC + "tail" + inner), (7, "x", MAGIC), (8, "x", inner * 900), (9, "x", inner * 900),
            (10, "x", "\r\n\r\n" * 9), (None, "n", "no id"), (5, "u", "again")] + [(i, "v", f"<p>{i}" * 50) for i in range(20, 200)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{tmp_path}/a")
        found = read_archives(spark, f"{tmp_path}/a").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    digest = lambda html: hashlib.sha256((html or "").encode()).hexdigest()
    assert Counter((r.record_id, r.payload_bytes, r.payload_digest) for r in found) == Counter((i, len((h or "").encode()), digest(h)) for i, _, h in rows)
    assert {r.record_id: r.refers_to for r in found if r.record_type == "revisit"} == {2: 1, 9: 8}
    assert all(hashlib.sha256(bytes(r.payload)).hexdigest() == r.payload_digest for r in found if r.record_type == "response")


def test_pages_are_written_where_they_are_read(spark, tmp_path):
    # made-up pages in four partitions of ten; the last ten repeat the first
    pages = spark.range(0, 40, 1, 4).selectExpr("id AS page_id", "string(id div 10) AS url", "repeat(string(id % 30), 100) AS html")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        write_archives(pages, f"{tmp_path}/here")
        here = read_archives(spark, f"{tmp_path}/here").collect()
        write_archives(pages, f"{tmp_path}/moved", held_records=9)
        moved = read_archives(spark, f"{tmp_path}/moved").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len({r.file for r in here}) == len({(r.file, r.url) for r in here}) == 4
    assert {r.record_id: r.refers_to for r in here if r.record_type == "revisit"} == {i: i - 30 for i in range(30, 40)}
    assert sorted(tuple(r)[2:] for r in here) == sorted(tuple(r)[2:] for r in moved)


def test_the_longest_rule_decides(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    urls = ["http://WWW.example.com/en/1?q", "http://m.example.com/en/", "http://example.com/fr", "http://notexample.com/en/", "http://x.org/en/", None, "plain"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1] == ("m.example.com", "/en/", "example.com/en/", "block")
    assert found[2][2:] == ("com/", "allow") and found[3][2:] == ("com/", "allow")
    assert found[4][2] is None and found[5][:3] == found[6][:3] == ("", "", None)
    assert {v[3] for v in found.values()} <= {"allow", "block"}
    assert filter_urls(pages.limit(0), rules).count() == 0
