"""Derivative records of a web archive: metadata and plain text linked to each response.

Every HTTP response record gives two records that refer to it: a ``metadata`` record with the
response's headers and payload digest as warc-fields, and a ``conversion`` record with the page's plain
text. Both keep the response's record id (``WARC-Refers-To``), target URI and date, and carry a digest of
their own block.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = ("record_id string, refers_to string, type string, target_uri string, date string, payload_digest string, "
           "block_digest string, status int, digest_ok boolean, text string, record binary")
_OPENING = re.compile(r"<(script\b|style\b|noscript\b|template\b|head\b|!--|!)", re.I)
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head")} | {
    "!--": re.compile("-->"), "!": re.compile(">")}
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|pre|blockquote|title)"
                    r"\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z][^>]*>")
_SPACES = re.compile(r"[ \t\r\f\v\n]+")
_CHUNK = re.compile(rb"(?:\r\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_DIGESTS = {"md5", "sha1", "sha256", "sha384", "sha512"}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def matches_digest(claimed: str, data: bytes) -> bool | None:
    """Whether ``data`` has the digest ``algorithm:value``, in base 32, hexadecimal or base 64; null if
    the algorithm is unknown."""
    name, _, value = claimed.partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in _DIGESTS:
        return None
    real, value = hashlib.new(name, data).digest(), value.strip().rstrip("=")
    return (value.upper() == base64.b32encode(real).decode().rstrip("=") or value.lower() == real.hex()
            or value == base64.b64encode(real).decode().rstrip("="))


def _visible(page: str) -> str:
    """``page`` with a space for each comment, declaration and element that browsers don't show. One that is
    never closed hides nothing; its end is sought only once, so the time stays linear."""
    kept, at, unclosed = [], 0, set()
    for opening in _OPENING.finditer(page):
        if opening.start() < at:
            continue
        for kind in ("!--", "!") if opening[1] == "!--" else (opening[1].lower(),):
            closing = None if kind in unclosed else _CLOSING[kind].search(page, opening.end())
            if closing:
                kept.append(page[at:opening.start()])
                at = closing.end()
                break
            unclosed.add(kind)
    return " ".join([*kept, page[at:]])


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block element."""
    page = _SPACES.sub(" ", _visible(page))
    end = page.rfind(">") + 1  # no tag is complete behind it
    page = html.unescape(_TAG.sub("", _BREAK.sub("\n", page[:end])) + page[end:])
    return "\n".join(line for line in map(str.strip, page.split("\n")) if line)


def _unchunked(body: bytes) -> bytes:
    """The content of a chunked body; a body without chunk sizes is taken as it is."""
    parts, at = [], 0
    while chunk := _CHUNK.match(body, at):
        at = chunk.end() + int(chunk[1], 16)
        parts.append(body[chunk.end():at])
        if at == chunk.end():
            break
    return b"".join(parts) if parts else body


def _inflated(body: bytes, window: int) -> bytes:
    """What can be read of compressed data, all members of it."""
    parts, start = [], 0
    while start < len(body):
        stream, at = zlib.decompressobj(window), start
        try:
            while at < len(body) and not stream.eof:
                parts.append(stream.decompress(body[at:at + 16384]))
                at += 16384
        except zlib.error:
            break
        if not stream.eof:
            break
        start = min(at, len(body)) - len(stream.unused_data)
    return b"".join(parts)


def _decoded(body: bytes, codings: str) -> bytes:
    """``body`` without its content codings, the last of which was applied last. Archives often keep the header
    of a body that they have decoded, so a body that doesn't look compressed is taken as it is."""
    for coding in reversed([c.strip().lower() for c in codings.split(",")]):
        if coding in ("gzip", "x-gzip"):
            body = _inflated(body, 31) if body[:2] == b"\x1f\x8b" else body
        elif coding == "deflate":  # with or without the zlib header
            body = _inflated(body, 15) or _inflated(body, -15) or body
        elif coding not in ("", "identity"):
            return b""
    return body


def _headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers (lower-case names, repeats joined by a comma) and what follows them."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    found: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            found[name] = f"{found[name]}, {value.strip()}" if name in found else value.strip()
    return first, found, body


def _record(kind: str, of: dict[str, str], content_type: str, block: bytes) -> tuple[str, str, bytes]:
    """Record id, block digest and bytes of a record that refers to the response ``of``."""
    refers, own = of.get("warc-record-id", ""), digest(block)
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers} {own}')}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", refers),
              ("WARC-Target-URI", of.get("warc-target-uri", "")), ("WARC-Date", of.get("warc-date", "")),
              ("WARC-Payload-Digest", of.get("warc-payload-digest", "") if kind == "metadata" else ""),
              ("WARC-Block-Digest", own), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v)
    return name, own, f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def derive(record: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response record; nothing for another record."""
    version, warc, block = _headers(record)
    if not version.startswith("WARC/") or warc.get("warc-type") != "response":
        return []
    if warc.get("content-length", "").isdigit():
        block = block[:int(warc["content-length"])]
    status, http, payload = _headers(block)
    body = _unchunked(payload) if "chunked" in http.get("transfer-encoding", "").lower() else payload
    content = _decoded(body, http.get("content-encoding", ""))
    code = status.split(" ")[1] if status.startswith("HTTP/") and " " in status else ""
    charset = re.search(r"charset=[\"']?([\w-]+)", http.get("content-type", ""), re.I)
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    is_html = "html" in http.get("content-type", "html").lower()
    text = plain_text(page) if is_html else page
    claimed, real = warc.get("warc-payload-digest"), digest(payload)
    # some archives take the digest of a chunked body without its chunk sizes
    intact = None if claimed is None else matches_digest(claimed, payload) or matches_digest(claimed, body)
    listed = "".join(f"{k}: {v}\r\n" for k, v in [("status", code), ("payload-digest", claimed or real), *((f"http-{k}", v) for k, v in http.items())])
    out = []
    for kind, content_type, data in (("metadata", "application/warc-fields", listed.encode()),
                                     ("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"))):
        name, own, made = _record(kind, warc, content_type, data)
        out.append((name, warc.get("warc-record-id"), kind, warc.get("warc-target-uri"), warc.get("warc-date"),
                    claimed or real, own, int(code) if code.isdigit() and len(code) < 6 else None,
                    intact, text if kind == "conversion" else None, made))
    return out


def derived_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Two rows per response record: its metadata and its plain-text conversion, as columns and as
    WARC bytes (``record``), which written one after another form a WARC file.

    ``responses`` has one whole WARC record per row. Null records and records of other types give
    nothing; a response without HTTP headers or with an empty page gives an empty text. Repeated
    responses give repeated records with equal ids. Chunked, gzip and deflate bodies are decoded first, as far as
    they can be read; other codings give an empty text. ``digest_ok`` says whether the response's payload
    still has its digest (null: it names none, or an unknown algorithm).
    """
    schema = pa.schema([("record_id", pa.string()), ("refers_to", pa.string()), ("type", pa.string()),
                        ("target_uri", pa.string()), ("date", pa.string()), ("payload_digest", pa.string()),
                        ("block_digest", pa.string()), ("status", pa.int32()), ("digest_ok", pa.bool_()),
                        ("text", pa.string()), ("record", pa.binary())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [r for x in batch.column(0).slice(at, 256) for r in derive(x.as_py())]
                columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                                 schema=schema)

    return responses.where(F.col(record).isNotNull()).select(F.col(record).cast("binary")).mapInArrow(convert, RECORDS)
