"""Web pages as WARC archives with an index, read back by byte ranges.

The archive is a set of gzip-compressed WARC 1.1 files, one member per record,
and a table of every record's file, offset, length, address and payload digest.
Readers pick records from the table; sorted ranges of one file are then fetched
together. A payload that an earlier page has is stored once and revisited.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm.files import RecordWriter, read_records

FILE_BYTES = 1 << 30
READ_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record; with ``first`` it refers to that page's equal payload instead of holding it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first is not None else http + payload
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", _name(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if first is not None:
        fields += [("WARC-Refers-To", _name(first)), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields and payload of one record; a revisit has the length of its payload but not the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    kind = fields["WARC-Type"]
    return {"page_id": _number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload": payload if kind == "response" else None,
            "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": kind,
            "refers_to": _number(fields.get("WARC-Refers-To"))}


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write every row as a record under ``folder`` and return the index, stored there as a table.

    Of rows with equal payloads of ``revisit_bytes`` or more, the one with the
    least id holds the payload and the others revisit it; rows that share that
    id all hold it. A null payload is empty, a null address is blank, and rows
    without an id revisit others but are never referred to.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    copies = rows.filter(F.col("size") >= revisit_bytes).groupBy("sha1", "size").agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
    rows = rows.join(copies.filter("n > 1").drop("n"), ["sha1", "size"], "left")
    rows = rows.withColumn("first", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            out = []
            for page_id, url, payload, sha1, first in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "sha1", "first"))):
                writer = writer or RecordWriter(f"{folder}/records", ".warc.gz")
                page_id, url, digest = page_id.as_py(), url.as_py(), base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                place = writer.add(gzip.compress(record(page_id, url, payload.as_py(), digest, first.as_py(), date), 6, mtime=0))
                out.append((page_id, url, *place, digest))
                if writer.offset >= FILE_BYTES:
                    writer.close()
                    writer = None
            names = ["page_id", "url", "file", "offset", "length", "payload_digest"]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names)
        if writer:
            writer.close()

    rows.select("page_id", "url", "payload", "sha1", "first").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_archive(selected: DataFrame, folder: str) -> DataFrame:
    """The records of the ``selected`` index rows; a revisit has no payload of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for _, data in read_records(f"{folder}/records", batches):
            rows.append(parse(zlib.decompress(data, 31)))
            size += rows[-1]["payload_bytes"]
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, ROWS)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, ROWS)

    stretch = F.floor(F.col("offset") / READ_BYTES)
    ranges = selected.select("file", "offset", "length").repartition("file", stretch).sortWithinPartitions("file", "offset")
    return ranges.mapInArrow(read, RECORD)


ROWS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                  ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
