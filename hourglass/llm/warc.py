"""WARC archives of web captures: writing them with Spark, reading them back, and assembling captures.

Each capture is written as three records: the response (or, for a payload that
another capture already stores, a revisit that names it), the request and a
metadata record.  The latter two name the response in WARC-Concurrent-To.
Reading joins the records of a capture through these identifiers into one
nested row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
# About how many bytes of payload go into an archive file, which is read by one task.
FILE_BYTES = 128_000_000
# Payload bytes and records that the reader hands over at once.
BATCH_BYTES, BATCH_RECORDS = 8_000_000, 1_000

_KINDS = ("response", "request", "metadata")
_RECORD = "record_id string, type string, concurrent_to string, refers_to string, target_uri string, payload_bytes long, payload_digest string, fields map<string,string>, payload binary"
_ARROW_RECORD = pa.schema(
    [(c, pa.string()) for c in ("record_id", "type", "concurrent_to", "refers_to", "target_uri")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
)


def sha1_base32(content: Column) -> Column:
    """The SHA-1 of a string's bytes in upper-case base32, 20 bits at a time."""
    digest = F.sha1(F.coalesce(content.cast("binary"), F.lit(b"")))
    groups = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(capture: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), capture.cast("string"), F.lit(f":{kind}>"))


def write_captures(pages: DataFrame, path: str) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzip-compressed WARC files.

    Of captures with equal payloads the one with the largest id holds the
    payload; the others are revisits of it.  Null html is an empty payload, a
    null url an empty target.  Rows without an id are left out.  Rows with the same
    id are all written; assembling makes one capture of them.
    """
    page = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).dropna(subset=["page_id"]).withColumn("digest", sha1_base32(F.col("html")))
    keepers = page.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).filter("n > 1").drop("n")
    page = page.join(keepers, "digest", "left").withColumn("keeper", F.coalesce("keeper", "page_id"))

    def record(kind: Column | str, own: str, headers: list[Column], content_type: str, *block: Column) -> Column:
        length = sum((F.octet_length(b) for b in block[1:]), F.octet_length(block[0]))
        lines = [
            F.lit("WARC/1.1"),
            F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
            F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"), own)),
            F.lit("WARC-Date: 1970-01-01T00:00:00Z"),  # the pages carry no capture time
            F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
            *headers,
            F.lit(f"Content-Type: {content_type}"),
            F.concat(F.lit("Content-Length: "), length.cast("string")),
        ]
        return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), *block)

    again = F.col("keeper") != F.col("page_id")
    header = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("html").cast("string"), F.lit(CRLF * 2),
    )
    refers = F.when(again, F.concat(
        F.lit("WARC-Refers-To: "), record_id(F.col("keeper"), "response"), F.lit(CRLF),
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), record_id(F.col("page_id"), "response"))
    host, target = F.regexp_extract("url", "^[a-z]+://([^/?#]*)", 1), F.regexp_extract("url", "^[a-z]+://[^/?#]*([^#]*)", 1)
    records = [
        record(F.when(again, "revisit").otherwise("response"), "response", [digest, refers], "application/http;msgtype=response",
               header, F.when(again, "").otherwise(F.col("html"))),
        record("request", "request", [concurrent], "application/http;msgtype=request",
               F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF * 2))),
        record("metadata", "metadata", [concurrent], "application/warc-fields",
               F.concat(F.lit("payloadBytes: "), F.octet_length("html").cast("string"), F.lit(CRLF))),
    ]
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    per_file = max(1, int(FILE_BYTES / (mean + 1_000)))  # the headers take about 1,000 bytes
    # The separator that the text writer adds after each value is the one that ends a WARC record.
    page.select(F.concat_ws(CRLF * 2, *records)).write.option("lineSep", CRLF * 2).option("maxRecordsPerFile", per_file).option("compression", "gzip").text(path)


def parse_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names; the first of repeated ones) and block of each record of a WARC file, one at a time."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):  # the empty lines after a record
            continue
        headers: dict[str, str] = {}
        while line := file.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), value.strip())
        yield headers, file.read(int(headers.get("content-length", 0)))


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of a folder of WARC files, compressed or not; without ``payloads`` only their length and digest."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                file = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                packed = file.peek(2)[:2] == b"\x1f\x8b"
                for headers, block in parse_records(gzip.GzipFile(fileobj=file) if packed else file):
                    kind, fields, payload = headers.get("warc-type"), None, block
                    if "msgtype" in headers.get("content-type", ""):
                        _, _, payload = block.partition(b"\r\n\r\n")
                    elif headers.get("content-type") == "application/warc-fields":
                        fields = [tuple(x.strip() for x in line.split(":", 1)) for line in block.decode("utf-8", "replace").splitlines() if ":" in line]
                    digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
                    if kind == "response":
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((
                        headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
                        headers.get("warc-target-uri"), len(payload), digest, fields, payload if payloads else None,
                    ))
                    held += len(payload) if payloads else 0
                    if len(rows) == BATCH_RECORDS or held >= BATCH_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, _RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_ARROW_RECORD)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_RECORD)], schema=_ARROW_RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture into one row: ``capture`` (the response's id), ``response``, ``request``, ``metadata``.

    A request or metadata record belongs to the response it names, or to the
    response that the record it names belongs to.  A record that names none
    stands for itself.  Of several records of a kind the one with the largest id
    is taken; missing ones are null.
    """
    names = records.filter("concurrent_to is not null and concurrent_to != record_id and type = 'request'").select(
        F.col("record_id").alias("named"), F.col("concurrent_to").alias("through")).dropDuplicates(["named"])
    # Records that name none are looked up by their own id, which spreads them over all tasks.
    placed = records.join(names, F.coalesce("concurrent_to", "record_id") == F.col("named"), "left").withColumn("capture", F.when(F.col("concurrent_to").isNotNull(), F.coalesce("through", "concurrent_to")).otherwise(F.col("record_id")))
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    kind = F.when(F.col("type") == "revisit", "response").otherwise(F.col("type"))
    return placed.groupBy("capture").agg(*[F.max_by(F.when(kind == k, whole), F.when(kind == k, F.col("record_id"))).alias(k) for k in _KINDS])
