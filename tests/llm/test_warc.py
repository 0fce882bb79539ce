"""Derived WARC records of responses made up for the test."""

from __future__ import annotations

import gzip
import time
import zlib

import pytest

from ventana.llm.warc import as_warc, derive, derived_records, digest, parse_headers

PAGE = "<html><head><title>A &amp; B</title><script>var x = '<p>no</p>';</script></head><body><h1>One</h1><p>Two&nbsp;<b>three</b><br>four <!-- no --></p><a href='/x'>five</a> 1 < 2</body>"


def _response(page=PAGE, kind="text/html; charset=utf-8", extra="", number=1) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\nX-Long: a\r\n b\r\n\r\n".encode() + page.encode()
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nWARC-Date: 2025-01-01T00:00:00Z\r\nWARC-Target-URI: http://a.example/\r\n{extra}Content-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def test_records_are_linked():
    metadata, conversion = derive(_response(extra="WARC-Payload-Digest: sha1:GIVEN\r\n"))
    assert conversion["content"] == "A & B\nOne\nTwo three\nfour\nfive 1 < 2"
    assert "title: A & B\r\n" in metadata["content"] and "outlinks: 1\r\n" in metadata["content"]
    for row in (metadata, conversion):
        assert (row["refers_to"], row["target_uri"], row["source_payload_digest"]) == ("<urn:uuid:1>", "http://a.example/", "sha1:GIVEN")
        assert "X-Long: a\r\n b" in row["source_headers"] and row["block_digest"] == digest(row["content"].encode())
    head, body = as_warc(conversion).split(b"\r\n\r\n", 1)
    assert parse_headers(head)[1]["warc-refers-to"] == "<urn:uuid:1>"
    assert body == conversion["content"].encode() + b"\r\n\r\n"


def test_table(spark):
    records = [_response(), None, b"", b"\xff\x00", _response().replace(b"response", b"request", 1), _response("", number=2), _response("x " * 10**6, "text/plain", number=3), _response(kind="image/png; charset=nonsense", number=4)]
    rows = derived_records(spark.createDataFrame([(r, "clash") for r in records], "record binary, content string")).collect()
    texts = {r.refers_to: r.content for r in rows if r.warc_type == "conversion"}
    assert len(rows) == 8 and len({r.record_id for r in rows}) == 8
    assert texts["<urn:uuid:2>"] == "" and len(texts["<urn:uuid:3>"]) == 2 * 10**6 and texts["<urn:uuid:4>"] == ""


@pytest.mark.parametrize("charset", ["idna", "undefined", "punycode", "nonsense", "latin-1"])
def test_pages_of_odd_charsets_are_read(charset):
    assert derive(_response("<p>one</p>", f"text/html; charset={charset}"))[1]["content"] == "one"


@pytest.mark.parametrize("piece", ["<a ", "<title>", "<title ", "<p ", "<!--", "<script ", "<a href='"])
def test_unclosed_tags_take_linear_time(piece):
    start = time.process_time()
    assert len(derive(_response(piece * (1_000_000 // len(piece))))) == 2
    assert time.process_time() - start < 1


def _sent(body: bytes, headers: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n".encode() + body
    return f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(http)}\r\n\r\n".encode() + http


def test_bodies_are_read_as_before_sending():
    page = "<title>t</title><p>é one</p><p>two</p>".encode()
    chunked = b"".join(b"%x;x=y\r\n%s\r\n" % (len(page[k : k + 7]), page[k : k + 7]) for k in range(0, len(page), 7)) + b"0\r\n\r\n"
    packed = gzip.compress(page)
    cases = [
        (chunked, "Transfer-Encoding: chunked\r\n"), (packed, "Content-Encoding: gzip\r\n"), (zlib.compress(page), "Content-Encoding: deflate\r\n"),
        (b"%x\r\n%s\r\n0\r\n\r\n" % (len(packed), packed), "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"),
        (page, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"),
    ]
    for body, headers in cases:
        metadata, conversion = derive(_sent(body, headers))
        assert conversion["content"] == "t\né one\ntwo" or conversion["content"] == "té one\ntwo"
        assert conversion["source_payload_digest"] == digest(body)
