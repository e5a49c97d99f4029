"""Plain text of awkward web pages. All pages and records are made up for the tests."""

import gzip
import hashlib
import re
import time
import zlib

import pytest

from cohortlens.llm import warc

PAGE = "<html><head><title>T</title></head><body><p>Café &amp; more<p>two</body></html>".encode()
TEXT = "Café & more\ntwo"


def response(body, headers="", digest=None):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + headers.encode() + b"\r\n" + body
    claimed = f"WARC-Payload-Digest: {digest}\r\n" if digest else ""
    return f"WARC/1.1\r\nWARC-Type: response\r\n{claimed}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def chunked(body, size=7):
    parts = [body[k:k + size] for k in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def text_and_digest(record):
    row = warc.derive(record)[1]
    return row[9], row[8]


def raw_deflate(data):
    packer = zlib.compressobj(wbits=-15)
    return packer.compress(data) + packer.flush()


@pytest.mark.parametrize("body, headers", [
    (PAGE, ""),
    (chunked(PAGE), "Transfer-Encoding: chunked\r\n"),
    (PAGE, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"),  # decoded by the crawler, header kept
    (gzip.compress(PAGE), "Content-Encoding: gzip\r\n"),
    (gzip.compress(PAGE[:40]) + gzip.compress(PAGE[40:]), "Content-Encoding: x-gzip\r\n"),
    (chunked(gzip.compress(PAGE)), "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"),
    (zlib.compress(PAGE), "Content-Encoding: deflate\r\n"),
    (raw_deflate(PAGE), "Content-Encoding: deflate\r\n"),
    (gzip.compress(zlib.compress(PAGE)), "Content-Encoding: deflate, gzip\r\n"),
])
def test_encoded_pages_give_their_text(body, headers):
    assert text_and_digest(response(body, headers)) == (TEXT, None)


def test_unreadable_pages_give_what_can_be_read():
    cut = gzip.compress(b"<p>start " + b"x" * 100_000)[:-20]
    assert text_and_digest(response(cut, "Content-Encoding: gzip\r\n"))[0].startswith("start x")
    assert text_and_digest(response(b"\x8b\x01\x02", "Content-Encoding: br\r\n"))[0] == ""


def test_digests_are_checked_with_the_algorithm_that_they_name():
    for name in ("md5", "sha1", "sha256", "SHA-512"):
        real = hashlib.new(name.lower().replace("-", ""), PAGE).hexdigest()
        assert text_and_digest(response(PAGE, digest=f"{name}:{real}"))[1] is True
        assert text_and_digest(response(PAGE + b" ", digest=f"{name}:{real}"))[1] is False
    assert text_and_digest(response(PAGE, digest="blake9:00"))[1] is None
    for body in (PAGE, chunked(PAGE)):  # with and without chunk sizes
        assert text_and_digest(response(chunked(PAGE), "Transfer-Encoding: chunked\r\n", warc.digest(body)))[1] is True


def test_hidden_parts_match_a_plain_pattern():
    plain = re.compile(r"<(script|style|noscript|template|head)\b.*?</\1\s*>|<!--.*?-->|<![^>]*>", re.S | re.I)
    pieces = ["<script>", "</script >", "<STYLE a=1>", "</style>", "<!--", "-->", "<!doctype x>", "<!", ">", "a", "<header>", "<head>"]
    for k in range(4000):
        page = "".join(pieces[(k * 7919 + j * j * (k % 89 + 1)) % len(pieces)] for j in range(k % 12))
        assert warc._visible(page) == plain.sub(" ", page), page


@pytest.mark.parametrize("piece", ["<script ", "<!-- ", "<!", "<a ", "<p ", "</script  ", "<script></script", "&", "<style><!--"])
def test_unclosed_tags_take_linear_time(piece):
    started = time.monotonic()
    warc.plain_text("<p>x</p>" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 5
