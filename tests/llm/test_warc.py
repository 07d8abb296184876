"""WARC archives: a round trip, skipped payloads, and archives as other tools write them. All pages are made up."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from kestrel.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, stored_id int, n int"
LONG = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 200


@pytest.fixture(scope="module")
def pages(spark):
    htmls = [LONG, None, "", "short", "short", LONG, "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, LONG]
    rows = [(i, None if i == 3 else f"http://shop.example/é\r\nX: {i}", h, "d", 0, 0) for i, h in enumerate(htmls)]
    return spark.createDataFrame([*rows, (None, "u", LONG, "d", 0, 0)], SCHEMA).repartition(3)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_pages_come_back(spark, pages, scratch_dir, compression):
    warc.archive_pages(pages, scratch_dir, compression)
    got = {r.record_id: r for r in warc.read_archive(spark, scratch_dir).where("record_type != 'warcinfo'").collect()}
    refers = {0: 10, 5: 10, 8: 9}
    rows = {"none" if r.page_id is None else r.page_id: r for r in pages.collect()}
    assert len(got) == len(rows) == 12
    for page_id, page in rows.items():
        payload, r = (page.html or "").encode(), got[f"urn:page:{page_id}"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.target_uri == (page.url and page.url.replace("\r\n", "%0D%0A"))
        if page_id in refers:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{refers[page_id]}", None)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, payload)
    assert not [name for name in os.listdir(scratch_dir) if name.startswith("_")]


def test_predicates_reach_the_headers(spark, pages, scratch_dir):
    warc.archive_pages(pages, scratch_dir)
    records = warc.read_archive(spark, scratch_dir, "record_id", "record_type", "target_uri")
    some = records.where((F.col("record_type") == "revisit") & F.col("target_uri").startswith("http://shop.") & (F.length("record_id") > 1))
    assert sorted(r.record_id for r in some.collect()) == ["urn:page:0", "urn:page:5", "urn:page:8"]
    assert records.where("target_uri is null and record_type = 'response'").count() == 1
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "length(record_id" in plan and "revisit" not in plan


def test_unwanted_payloads_are_skipped():
    class Counting(warc.io.BytesIO):
        taken = 0

        def read(self, n=-1):
            self.taken += n
            return super().read(n)

    record = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: 5000\r\n\r\n" + b"z" * 5000 + b"\r\n\r\n"
    stream = Counting(record % b"request" + record % b"resource")
    reader = warc.WarcReader("", warc.StructType.fromDDL("record_type string, payload binary"))
    assert list(reader.pushFilters([warc.ds.EqualTo(("record_type",), "resource")])) == []
    assert [(r["record_type"], len(r["payload"])) for r in reader._records(stream)] == [("resource", 5000)]
    assert stream.taken == 5000


def test_archives_of_other_tools(spark, scratch_dir):
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody"
    head = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n  folded\r\n"
    record = head + b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-Type: application/http;msgtype=response\r\n"
    record += b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
    plain = b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    with open(os.path.join(scratch_dir, "one.warc.gz"), "wb") as out:
        out.write(gzip.compress(record) + gzip.compress(plain))
    rows = sorted(warc.read_archive(spark, scratch_dir).collect(), key=lambda r: r.record_type)
    assert [(r.record_type, r.payload_bytes, bytes(r.payload)) for r in rows] == [("metadata", 4, b"a: b"), ("response", 4, b"body")]
    assert (rows[1].target_uri, rows[1].payload_digest, rows[1].record_id) == ("http://a.example/ folded", "0" * 40, None)


def test_no_pages(spark, pages, scratch_dir):
    warc.archive_pages(pages.limit(0), scratch_dir)
    assert warc.read_archive(spark, scratch_dir).count() == 0
