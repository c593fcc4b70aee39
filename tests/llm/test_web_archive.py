"""Archives round-trip, revisit equal payloads and serve single records."""

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from dwell.llm.web_archive import read_archive, write_archive


def test_round_trip(spark, tmp_path):
    rows = [(3, "http://a/\r\nx", "<p>é\r\n\r\n</p>"), (1, None, "<p>é\r\n\r\n</p>"), (2, "http://b", None), (4, "http://c", ""), (5, "http://d", "x" * 300_000),
            (None, "http://e", "x" * 300_000), (6, "http://f", "WARC/1.1\r\n\r\n"), (7, "http://g", "same"), (7, "http://g", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("first", F.lit("clash"))
    folder = f"file://{tmp_path}/archive"
    index = write_archive(pages, folder)
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in read_archive(index, folder).collect()}
    first = {"<p>é\r\n\r\n</p>": 1, "": 2, "x" * 300_000: 5, "WARC/1.1\r\n\r\n": 6, "same": 7}
    want = set()
    for page_id, _, html in rows:
        data = (html or "").encode()
        copy = first[html or ""] != page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.add((page_id, "revisit" if copy else "response", first[html or ""] if copy else None, len(data), digest, None if copy else data))
    assert got == {(*w[:5], w[5] or None if w[5] is None else w[5]) for w in want}
    one = read_archive(index.filter("page_id = 6"), folder).collect()
    assert [(r.page_id, bytes(r.payload)) for r in one] == [(6, b"WARC/1.1\r\n\r\n")]
    files = os.listdir(tmp_path / "archive/records")
    text = b"".join(gzip.open(tmp_path / "archive/records" / f).read() for f in files)
    assert text.count(b"WARC-Type: ") == len(rows)


def test_small_payloads_need_not_be_revisited_and_empty_tables_work(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "page_id long, url string, html string")
    index = write_archive(pages, f"{tmp_path}/small", revisit_bytes=2)
    assert {r.record_type for r in read_archive(index, f"{tmp_path}/small").collect()} == {"response"}
    assert read_archive(write_archive(pages.limit(0), f"{tmp_path}/none"), f"{tmp_path}/none").collect() == []
