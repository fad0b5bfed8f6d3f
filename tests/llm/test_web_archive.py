"""Web archives: every page comes back, alone or among others."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from roomledger.llm.web_archive import read_records, write_archives

DATE = "2025-01-01T00:00:00Z"
# Made-up pages; some hold what ends a header or starts a record.
PAGES = [(1, "http://a/ü?x y", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://c\r\nWARC-Type: x", None), (4, "", ""),
         (5, "http://e/%41", "\r\n\r\nWARC/1.1\r\n\r\n"), (6, "http://f", "é" * 70_000), (None, "http://g", "<p>same</p>"),
         (8, "http://h", "<p>same</p>"), (9, "http://i", "x")]


def _digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_records_equal_the_pages(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("file", F.lit("clash")).repartition(3)
    index = write_archives(pages, scratch, DATE)
    found = {r.page_id: r for r in read_records(index).collect()}
    assert len(found) == len(PAGES)
    refers = {1: 8, 2: 8, 3: 4}
    for page_id, url, html in PAGES:
        row, payload = found[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(payload), _digest(html), refers.get(page_id))
        assert row.record_type == ("revisit" if page_id in refers else "response")
        assert row.payload == (None if page_id in refers else payload)
        assert (row.url is None) == (url is None)


def test_a_selection_reads_only_its_records(spark, scratch):
    pages = spark.range(500).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.repeat(F.col("id").cast("string"), 50).alias("html"))
    index = write_archives(pages, scratch, DATE)
    found = read_records(index.where("page_id % 7 = 0")).collect()
    assert {(r.page_id, r.payload.decode()) for r in found} == {(i, str(i) * 50) for i in range(0, 500, 7)}


def test_small_payloads_may_all_be_stored(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    found = read_records(write_archives(pages, scratch, DATE, min_revisit_bytes=3)).collect()
    assert {r.page_id: r.refers_to for r in found} == {1: None, 2: None, 3: 4, 4: None}


def test_archives_are_plain_gzip_members(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a", "one"), (2, "http://b", "two")], "page_id long, url string, html string").coalesce(1)
    file = write_archives(pages, scratch, DATE).first().file
    text = gzip.decompress(open(file.removeprefix("file:"), "rb").read()).decode()
    assert text.count("WARC/1.1\r\n") == 2 and "\r\n\r\none\r\n\r\n" in text


def test_no_pages_give_no_records(spark, scratch):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_archives(empty, scratch, DATE)).count() == 0
