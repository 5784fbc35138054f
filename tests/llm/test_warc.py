"""Captures written as WARC files and assembled again (the pages are made up)."""

import base64
import hashlib

from hourglass.llm import warc
from hourglass.session import fresh_path


def test_round_trip(spark):
    pages = [
        (1, "http://a.example/x?y=1#z", "<p>one</p>\r\n\r\nWARC/1.1\r\n"), (2, "https://b.example", "<p>one</p>\r\n\r\nWARC/1.1\r\n"),
        (3, None, None), (4, "http://c.example/ b", ""), (5, "bad", "é" * 3000), (6, "http://a.example/", "\x00\n\r\n"),
    ]
    path = fresh_path(spark, "captures")
    warc.write_captures(spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int"), path)
    got = {r["capture"]: r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert len(got) == len(pages)
    for i, url, html in pages:
        row, payload = got[f"<urn:capture:{i}:response>"], (html or "").encode()
        last = max(k for k, _, h in pages if (h or "") == (html or ""))
        assert row["response"]["type"] == ("response" if last == i else "revisit")
        assert row["response"]["refers_to"] == (None if last == i else f"<urn:capture:{last}:response>")
        assert row["response"]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert bytes(row["response"]["payload"]) == (payload if last == i else b"")
        assert row["metadata"]["fields"] == {"payloadBytes": str(len(payload))}
        assert row["request"]["target_uri"] == (url or "").replace(" ", "%20")


def test_small_files_and_batches(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 6_000)
    monkeypatch.setattr(warc, "BATCH_BYTES", 1_500)
    path = fresh_path(spark, "captures")
    pages = [(i, "http://a.example/", f"{i} " * 400) for i in range(40)] + [(7, "http://a.example/", "7 " * 400)]
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    assert spark.read.format("binaryFile").load(path).count() > 10
    got = warc.assemble_captures(warc.read_records(spark, path)).select("capture", "response.payload").collect()
    assert {c: bytes(p).decode() for c, p in got} == {f"<urn:capture:{i}:response>": html for i, _, html in pages} and len(got) == 40


def test_records_found_through_the_request_and_alone(spark):
    rows = [("r", "response", None), ("q", "request", "r"), ("m", "metadata", "q"), ("alone", "metadata", None)]
    records = spark.createDataFrame([(a, b, c, 1) for a, b, c in rows], "record_id string, type string, concurrent_to string, payload_bytes long")
    got = {r["capture"]: r for r in warc.assemble_captures(records).collect()}
    assert got["r"]["metadata"]["record_id"] == "m" and got["r"]["request"]["record_id"] == "q"
    assert got["alone"]["response"] is None


def test_long_and_missing_http_headers(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nX-Note: " + b"n" * 70_000 + b"\r\n\r\nbody"
    record = lambda name, content: (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {name}\r\nContent-Type: application/http;msgtype=response\r\n"
        f"Content-Length: {len(content)}\r\n\r\n").encode() + content + b"\r\n\r\n"
    (tmp_path / "long.warc").write_bytes(record("long", block) + record("cut", b"HTTP/1.1 200 OK"))
    got = {r["record_id"]: (r["payload_bytes"], bytes(r["payload"])) for r in warc.read_records(spark, str(tmp_path)).collect()}
    assert got == {"long": (4, b"body"), "cut": (0, b"")}


def test_empty_table(spark):
    path = fresh_path(spark, "captures")
    warc.write_captures(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.assemble_captures(warc.read_records(spark, path)).collect() == []
