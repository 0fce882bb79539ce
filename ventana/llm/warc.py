"""Metadata and plain-text records derived from WARC responses.

Every response becomes a ``metadata`` record (WARC fields about the page) and a
``conversion`` record (its text).  Both name the response in ``WARC-Refers-To`` and keep
its target, date and digests, so that a derivative can be traced and checked without the
original archive.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ventana.session import ship_package

COLUMNS = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_block_digest string, source_payload_digest string, source_headers string, block_digest string, content_type string, content string"
)
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|ul|ol|table|section|article|header|footer|blockquote|pre)|br|li|tr|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<(?:[a-zA-Z/!?][^>]*(?:>|\Z))")
_TITLE = re.compile(r"<title\b[^<>]*>(.*?)</title", re.S | re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
#: Python codecs that no page is written in.
_NO_CHARSETS = {"idna", "punycode", "raw-unicode-escape", "undefined", "unicode-escape"}
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def parse_headers(block: bytes) -> tuple[str, dict[str, str]]:
    """The first line, and the fields with names in lower case; folded lines are joined."""
    first, *lines = block.decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
    fields: dict[str, str] = {}
    name = ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return first, fields


def _head(data: bytes) -> tuple[bytes, bytes]:
    found = re.search(rb"\r?\n\r?\n", data)
    return (data[: found.start()], data[found.end() :]) if found else (data, b"")


def page_text(page: str) -> str:
    """The visible text of a page, a line for each block, without blank lines."""
    page = _HIDDEN.sub(" ", page)
    closed = page.rfind(">") + 1  # no tag ends after it, so none is looked for there
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", page[:closed]) + page[closed:]))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def _title(page: str) -> str:
    end = max(page.rfind("</title"), page.lower().rfind("</title"))
    found = _TITLE.search(page[: end + 7]) if end >= 0 else None
    return " ".join(html.unescape(found[1]).split()) if found else ""


def _unchunked(data: bytes) -> bytes:
    """A body sent in chunks, put together as far as its chunk sizes can be read."""
    out, at = [], 0
    while (end := data.find(b"\n", at)) >= 0:
        size = re.match(rb"\s*([0-9a-fA-F]+)", data[at:end])
        if not size or not int(size[1], 16):
            break
        out.append(data[end + 1 : end + 1 + int(size[1], 16)])
        at = end + 1 + int(size[1], 16)
        at += 2 if data[at : at + 2] == b"\r\n" else 1
    return b"".join(out) if out else data


def _inflated(data: bytes) -> bytes:
    """A gzip or deflate body, as far as it is whole; other data stays as it is."""
    for window in (47, -15):
        try:
            return zlib.decompressobj(window).decompress(data)
        except zlib.error:
            continue
    return data


def _body(payload: bytes, http: dict[str, str]) -> bytes:
    """The page as it was before it was sent."""
    if "chunked" in http.get("transfer-encoding", "").lower():
        payload = _unchunked(payload)
    codings = re.findall(r"gzip|deflate", http.get("content-encoding", "").lower())
    for _ in codings:
        payload = _inflated(payload)
    return payload


def digest(data: bytes) -> str:
    """A labelled digest in the form that WARC files use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derive(record: bytes | None) -> list[dict[str, str | None]]:
    """The metadata and the conversion record of a response; nothing for other records."""
    head, block = _head(record or b"")
    version, fields = parse_headers(head)
    if not version.startswith("WARC/") or fields.get("warc-type", "").lower() != "response":
        return []
    if fields.get("content-length", "").isdigit():
        block = block[: int(fields["content-length"])]
    http_head, payload = _head(block)
    status, http = parse_headers(http_head)
    kind = http.get("content-type", "")
    charset = _CHARSET.search(kind)
    body = _body(payload, http)
    try:
        codec = codecs.lookup(charset[1] if charset else "utf-8").name
        page = body.decode("utf-8" if codec in _NO_CHARSETS else codec, "replace")
    except (LookupError, UnicodeError):
        page = body.decode("utf-8", "replace")
    is_page = "html" in kind.lower() or not kind
    text = page_text(page) if is_page else page if kind.lower().startswith("text/") else ""
    about = {
        "title": _title(page) if is_page else "",
        "status": (status.split(" ", 2) + [""])[1],
        "source-content-type": kind,
        "charset": charset[1] if charset else "",
        "outlinks": str(len(_LINK.findall(page))) if is_page else "0",
        "text-characters": str(len(text)),
    }
    metadata = "".join(f"{k}: {v}\r\n" for k, v in about.items() if v)
    source = fields.get("warc-record-id")
    out = []
    for name, content_type, content in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=UTF-8", text)):
        data = content.encode("utf-8", "replace")
        own = uuid.uuid5(uuid.NAMESPACE_URL, f"{name} {source} {digest(data)}")
        out.append(
            {
                "warc_type": name, "record_id": f"<urn:uuid:{own}>", "refers_to": source, "target_uri": fields.get("warc-target-uri"),
                "warc_date": fields.get("warc-date"), "source_block_digest": fields.get("warc-block-digest") or digest(block),
                "source_payload_digest": fields.get("warc-payload-digest") or digest(payload),
                "source_headers": http_head.decode("utf-8", "replace"), "block_digest": digest(data), "content_type": content_type,
                "content": data.decode(),
            }
        )
    return out


def as_warc(row: dict[str, str | None]) -> bytes:
    """A derived record in the WARC/1.1 file format."""
    data = (row["content"] or "").encode()
    fields = {
        "WARC-Type": row["warc_type"], "WARC-Record-ID": row["record_id"], "WARC-Refers-To": row["refers_to"], "WARC-Target-URI": row["target_uri"],
        "WARC-Date": row["warc_date"], "WARC-Block-Digest": row["block_digest"], "Content-Type": row["content_type"], "Content-Length": str(len(data)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + data + b"\r\n\r\n"


def derived_records(records: DataFrame, column: str = "record") -> DataFrame:
    """The derived records of a table of WARC records, two for each response.

    ``column`` holds whole records (binary: WARC headers, HTTP headers, payload); other
    columns are ignored.  Null and damaged records and records of other types give no
    row.  Digests that a response lacks are computed.  Ids depend on the content only, so
    a rerun gives the same records.
    """
    ship_package(records.sparkSession)
    names = [x.split(" ")[0] for x in COLUMNS.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = [row for record in batch.column(0).slice(start, 500).to_pylist() for row in derive(record)]
                yield pa.RecordBatch.from_arrays([pa.array([row[x] for row in rows], pa.string()) for x in names], names)

    return records.select(column).mapInArrow(run, COLUMNS)
