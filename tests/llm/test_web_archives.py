"""Round trips of pages through web archives."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from pathlib import Path

import pytest

from effectpanel.llm.web_archives import decode_http, read_archives, write_archives
from effectpanel.sources.store import shared_root

SCHEMA = "page_id long, url string, html string, digest string"
LONG = "".join(f"<p>Absatz {i} — straße</p>\r\n\r\nWARC/1.1\r\n" for i in range(3000))


@pytest.fixture
def folder(spark) -> str:
    return f"{shared_root(spark)}/archive-{uuid.uuid4().hex}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _read(spark, folder):
    return sorted(read_archives(spark, folder).collect(), key=lambda r: (r.page_id, r.record_type))


def test_pages_return_whole_and_repeats_refer_to_the_first(spark, folder):
    same = "x" * 100
    pages = [
        (5, "http://a/", same), (3, None, same), (9, "http://b/\r\nWARC-Type: none", same),
        (1, "http://c/", "short"), (2, "http://c/", "short"), (4, "http://d/", None), (6, "http://e/", ""),
        (7, "http://f/", LONG), (8, "http://g/", LONG), (10, "http://h/", LONG + "end"), (10, "http://h/", LONG + "end"),
        (None, "http://i/", "no id"),
    ]
    write_archives(spark.createDataFrame([(*p, "own") for p in pages], SCHEMA).repartition(3), folder)
    held = [(i, u, h or "") for i, u, h in pages if i is not None]
    first = {}
    for i, _, text in sorted(held, key=lambda p: p[0]):
        first.setdefault(text, i)
    want = []
    for i, url, text in sorted(held, key=lambda p: p[0]):
        again = len(text) >= 100 and first[text] != i
        url = url and url.replace("\r\n", "%0D%0A")
        kind, refers_to = ("revisit", first[text]) if again else ("response", None)
        payload = None if again else text.encode()
        want.append((i, url, kind, refers_to, len(text.encode()), _digest(text), True, payload))
    assert [tuple(r) for r in _read(spark, folder)] == want


def test_archives_with_missing_segments_say_so(spark, folder):
    pages = spark.createDataFrame([(1, "http://a/", LONG, ""), (2, "http://b/", "whole", "")], SCHEMA)
    write_archives(pages.coalesce(1), folder)
    (archive,) = Path(folder.removeprefix("file:")).glob("*.gz")
    records = gzip.decompress(archive.read_bytes()).split(b"WARC/1.1\r\nWARC-Type: ")
    damaged = [r for r in records if b"WARC-Segment-Number: 3\r\n" not in r]
    assert len(damaged) == len(records) - 1
    other = Path(f"{folder}-damaged".removeprefix("file:"))
    other.mkdir()
    (other / "plain.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: ".join(damaged))
    one, two = _read(spark, str(other))
    assert (one.page_id, one.complete, one.payload, one.payload_digest) == (1, False, None, None)
    assert (two.page_id, two.complete, two.payload) == (2, True, b"whole")


def test_an_empty_table(spark, folder):
    write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert _read(spark, folder) == []


def test_chunked_bodies():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert decode_http(head + b"3;name=x\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n")[1] == b"abc0123456789"
    assert decode_http(head + b"0\r\n\r\n")[1] == b""
    assert decode_http(head + b"5\r\nabc")[1] is None
    assert decode_http(b"HTTP/1.1 200 OK\r\n\r\nas it is")[1] == b"as it is"
