"""Derived records of crawled pages: metadata and plain text.

Every crawled response yields a metadata record (status, HTTP headers, title, links)
and, if it holds text, a conversion record with its plain text. Both name the response
they refer to and keep its address, date and payload digest; the metadata record also
names the conversion record made with it. Ids are derived from the response's id, so a
rerun gives the same records.
"""

from __future__ import annotations

import html
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS = ("record_id string, record_type string, refers_to string, concurrent_to string, target_uri string, date string, "
           "content_type string, payload_digest string, block_digest string, block string")

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|option|"
                    r"p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title", re.I)
_LINK_PART = re.compile(r"(<a\b)|(>)|\bhref\s*=\s*", re.I)
_VALUE = re.compile(r""""([^"]*)"|'([^']*)'|([^\s"'>]+)""")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_LINE_END = re.compile(rb"\r?\n")


def digest(data: bytes) -> str:
    """A digest in the form that web archives use."""
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def _closed(page: str) -> tuple[str, str]:
    """The page up to its last ``>``, where tags can end, and the rest. A tag that never ends is not searched for again and again."""
    end = page.rfind(">") + 1
    return page[:end], page[end:]


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block, with white space collapsed."""
    page, rest = _closed(_HIDDEN.sub(" ", page))
    page = _TAG.sub("", _BREAK.sub("\n", page)) + rest
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str | None:
    """The text of the first title, if that is closed."""
    start = _TITLE.search(_closed(page)[0])
    end = start and _TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else None


def page_links(page: str) -> list[str]:
    """The addresses of all links, in order."""
    links, at, in_link = [], 0, False
    while part := _LINK_PART.search(page, at):
        at = part.end()
        if part[1] or part[2]:
            in_link = bool(part[1])
        elif in_link and (value := _VALUE.match(page, at)):
            links.append(html.unescape(value[value.lastindex]).strip())
            at, in_link = value.end(), False
    return links


def split_response(block: bytes) -> tuple[int | None, list[list[str]], bytes]:
    """Status, headers in order, and payload of an HTTP response; a block without a status line is all payload."""
    if not block.startswith(b"HTTP/"):
        return None, [], block
    end = re.search(rb"\r?\n\r?\n", block)
    head, payload = (block[: end.start()], block[end.end() :]) if end else (block, b"")
    first, *lines = _LINE_END.split(head)
    status = re.match(rb"HTTP/\S+ +(\d{3})\b", first)
    headers = [[p.strip() for p in line.decode("latin-1").split(":", 1)] for line in lines if b":" in line]
    return int(status[1]) if status else None, headers, payload


def unpacked(data: bytes) -> bytes:
    """A compressed payload with all its members; bytes after the last member are left out."""
    parts = []
    while data:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(data))
        except zlib.error:
            if not parts:
                raise
            break
        data = member.unused_data
    return b"".join(parts)


def decoded(headers: dict[str, str], payload: bytes) -> str:
    """The payload as text: unpacked if it is compressed, in the declared character set, or else UTF-8."""
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            payload = unpacked(payload)
        except zlib.error:
            pass  # crawlers often store the unpacked payload under the original header
    named = _CHARSET.search(headers.get("content-type", "").encode()) or _CHARSET.search(payload[:2048])
    try:
        return payload.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _derive(source: str, uri: str | None, date: str | None, block: bytes | None, kept_digest: str | None) -> Iterator[tuple]:
    status, headers, payload = split_response(block or b"")
    first = {name.lower(): value for name, value in reversed(headers)}
    kind = first.get("content-type", "text/html" if payload else "").split(";")[0].strip().lower()
    kept_digest = kept_digest or digest(payload)
    new_id = lambda what: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {what}')}>"
    about = {"status": status, "headers": headers, "length": len(payload)}
    text = None
    if kind.startswith("text/") or kind == "application/xhtml+xml":
        page = text = decoded(first, payload)
        if kind != "text/plain":
            text = plain_text(page)
            about["title"] = page_title(page)
            about["links"] = []
            for address in page_links(page):
                try:
                    about["links"].append(urljoin(uri or "", address))
                except ValueError:
                    about["links"].append(address)
    for record_type, content_type, body in (("metadata", "application/json", json.dumps(about, ensure_ascii=False)), ("conversion", "text/plain", text)):
        if body is not None:
            body = body.encode("utf-8", "replace").decode()
            other = new_id("conversion") if record_type == "metadata" and text is not None else None
            yield (new_id(record_type), record_type, source, other, uri, date, content_type, kept_digest, digest(body.encode()), body)


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of crawled responses.

    ``responses`` has one row per response record: ``record_id``, ``target_uri``, ``date``
    (text) and ``block`` (the HTTP response with its headers, binary); ``payload_digest`` is
    kept if there is such a column, and computed where it is missing. Other columns are ignored.

    A response that is no text has only a metadata record; so has an empty or NULL block. A
    damaged page is converted as far as its tags can be told. Rows without an id have no
    derived records, as nothing could refer to them; repeated rows are converted each on their own.
    """
    kept = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    rows = responses.where("record_id IS NOT NULL").select("record_id", "target_uri", F.col("date").cast("string").alias("date"), "block",
                                                           kept.cast("string").alias("payload_digest"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            yield pd.DataFrame([r for row in batch.itertuples(index=False, name=None) for r in _derive(*row)], columns=names)

    return rows.mapInPandas(run, RECORDS)


def as_warc() -> Column:
    """A derived record in the text form of a WARC file, without the two line ends that close it."""
    field = lambda name, column: F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(column)))
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), field("WARC-Type", "record_type"), field("WARC-Record-ID", "record_id"),
                       field("WARC-Refers-To", "refers_to"), field("WARC-Concurrent-To", "concurrent_to"), field("WARC-Target-URI", "target_uri"),
                       field("WARC-Date", "date"), field("WARC-Payload-Digest", "payload_digest"), field("WARC-Block-Digest", "block_digest"),
                       field("Content-Type", "content_type"), F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")), F.lit(""), F.col("block"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as WARC files, one per partition, below ``path``."""
    records.select(as_warc().alias("record")).write.option("lineSep", "\r\n\r\n").text(path)
