"""Web archives against the pages they were made from; all pages are made up for the test."""

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from weft.llm import warc
from weft.storage import Scratch


@pytest.fixture(scope="module")
def pages():
    common = "<html>" + "same page " * 30
    rows = [(i, f"https://site{i % 7}.example.com/p/{i}?q#top", f"<p>page {i} " + "é" * i) for i in range(300)]
    rows += [(1000 + i, "https://hot.example.com/", common) for i in range(200)]
    rows += [(2000, None, None), (2001, "no host", ""), (2002, "", "x" * 99), (2003, "http://a/b\r\nWARC-Type: revisit", "x" * 99)]
    rows += [(2004, "http://long.example/" + "a" * 3000, "y" * 3_000_000), (2005, "HTTP://A.Example/\tx", "y" * 3_000_000)]
    rows += [(None, "http://none.example/", common), (7, "https://site0.example.com/p/7?q", "<p>page 7 " + "é" * 7)]
    return rows


@pytest.fixture(scope="module")
def archive(spark, pages):
    scratch, before = Scratch(spark, "t"), warc.BLOCK_CAPTURES
    table = spark.createDataFrame([(i, u, h, "clash") for i, u, h in pages], "page_id long, url string, html string, digest string")
    warc.BLOCK_CAPTURES = 16
    index = warc.build_index(warc.write_archives(table.repartition(6), scratch), scratch)
    warc.BLOCK_CAPTURES = before
    return table, scratch, index


def test_every_page_is_read_back(pages, archive):
    table, scratch, index = archive
    least = {}
    for i, _, h in pages:
        if i is not None and len((h or "").encode()) >= 100:
            least[h] = min(i, least.get(h, i))
    expected = []
    for i, _, h in pages:
        body, first = (h or "").encode(), least.get(h, i)
        kind = "response" if first == i else "revisit"
        expected.append((str(i), kind, len(body), hashlib.sha256(body).hexdigest(), None if first == i else str(first), body if first == i else None))
    rows = warc.read_records(warc.find_captures(table, index), scratch).collect()
    got = [(str(r.id), r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload) or (b"" if r.record_type == "response" else None)) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_look_up_reads_only_what_it_needs(spark, archive):
    _, scratch, index = archive
    assert len(index.first) > 20 and index.first == sorted(index.first)
    assert len(index.blocks_with(b"com,example,hot)/")) > 5  # one URL with very many captures
    asked = spark.createDataFrame([("http://SITE3.example.com/p/3?q",), ("https://site3.example.com/p/3?q#x",), ("http://unknown.example/",)], "url string")
    found = warc.find_captures(asked, index)
    assert [r.id for r in warc.read_records(found, scratch).collect()] == ["3"]
    assert warc.find_captures(asked.limit(0), index).count() == 0


def test_files_are_plain_web_archives(archive, pages):
    _, scratch, _ = archive
    folder = scratch.path("archives").removeprefix("file:")
    text = b"".join(gzip.open(os.path.join(folder, name)).read() for name in os.listdir(folder))
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)
    assert b"\r\nWARC-Target-URI: http://a/b%0D%0AWARC-Type:%20revisit\r\n" in text


def test_keys_put_subdomains_together(spark):
    urls = ["https://Blog.Example.com/A?b#c", "http://example.com", None, "x/y", "", "http://e.com/" + "z" * 500]
    keys = [r.k for r in spark.createDataFrame([(u,) for u in urls], "u string").select(warc.capture_key(F.col("u")).alias("k")).collect()]
    assert keys[:5] == ["com,example,blog)/A?b", "com,example)", "", ")x/y", ""] and len(keys[5]) == 105


def test_no_pages(spark, archive):
    table, scratch = archive[0].limit(0), Scratch(spark, "t")
    index = warc.build_index(warc.write_archives(table, scratch), scratch)
    assert index.first == [] and warc.read_records(warc.find_captures(archive[0], index), scratch).count() == 0
