"""Web pages as WARC archives: writing them, and reading them back whole.

Each page is one HTTP exchange in chunked transfer framing. Pages that repeat the
payload of another one are short revisit records. A long record is written as
segments: a first one and continuation records, which name the first as their origin
and may lie in any file. The reader decodes whole records where it finds them and
shuffles only segments, which it puts in order, checks against the total length and
then decodes like the others.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectpanel.llm.bloom import bloom_filter, mark_possible
from effectpanel.llm.stored import stored

#: Bytes of a record's block in one segment, and of a payload in one transfer chunk.
SEGMENT_BYTES, CHUNK_BYTES = 1 << 14, 1 << 12
#: Shorter payloads are written again rather than referred to.
REVISIT_BYTES = 100
#: Records in an archive file, at most.
FILE_RECORDS = 50_000
#: Bytes of payload that the reader hands on at once.
BATCH_BYTES = 16_000_000

_END = "\r\n"
PAGES = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, complete boolean, payload binary"
)
_PAGE_TYPES = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "complete": pa.bool_(),
    "payload": pa.binary(),
}
_SEGMENT_TYPES = {"origin": pa.string(), "segment": pa.int32(), "headers": pa.string(), "block": pa.binary()}


# -- writing ---------------------------------------------------------------------


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write every page as a WARC record into gzip-compressed archives in ``folder``.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the
    smallest id is a response and the others refer to it. A null payload is an empty
    one, a null URL is left out. Ids are whole numbers; a row without one has no
    record. Rows that repeat an id are written as often as they occur.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    held = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    held = held.filter("id IS NOT NULL").withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})

    brief = held.select("id", "url", "size", "digest")
    repeated = brief.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    revisits = stored(
        brief.filter(F.col("size") >= REVISIT_BYTES).join(repeated.filter("n > 1"), "digest").filter("id <> first"),
        "archive-revisits",
    )
    # The pages themselves aren't shuffled, unless they may be revisits.
    tested = mark_possible(held, "digest", bloom_filter(revisits, "digest"))
    again = revisits.select("id", "digest").distinct()
    responses = tested.filter("NOT possible").union(
        tested.filter("possible").join(again, ["id", "digest"], "left_anti").select(tested.columns)
    )
    records = _responses(responses, segment_bytes).union(_revisits(revisits))
    # A record ends with two empty lines.
    records.write.options(lineSep=_END * 2, compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(folder)


def _record_id(page: Column, digest: Column, *more: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.concat_ws(":", page.cast("string"), F.substring(digest, 1, 16), *more), F.lit(">"))


def _lines(*lines: tuple[str, Column | str]) -> Column:
    """Header lines with their end; those with a null value are left out."""
    held = [
        F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit(_END))
        for name, value in lines
    ]
    return F.concat_ws("", *held)


def _url() -> Column:
    return F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _now() -> Column:
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def _responses(pages: DataFrame, segment_bytes: int) -> DataFrame:
    """One or more records of each page's HTTP response."""
    def chunk(i: Column) -> Column:
        piece = F.substring("payload", i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))
        return F.concat(F.lower(F.hex(F.octet_length(piece))), F.lit(_END), piece.cast("string"), F.lit(_END))

    chunks = F.transform(F.sequence(F.lit(0), F.ceil(F.col("size") / CHUNK_BYTES).cast("int") - 1), chunk)
    body = F.when(F.col("size") > 0, F.array_join(chunks, "")).otherwise("")
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = F.concat(F.lit(head), body, F.lit("0\r\n\r\n")).cast("binary")
    whole = pages.select("id", "url", "digest", block.alias("block")).withColumn("total", F.octet_length("block"))
    count = F.ceil(F.col("total") / segment_bytes).cast("int")
    segments = whole.withColumn("count", count).withColumn("number", F.explode(F.sequence(F.lit(1), F.col("count"))))
    part = F.substring("block", (F.col("number") - 1) * segment_bytes + 1, F.lit(segment_bytes))

    page, digest, number = F.col("id"), F.col("digest"), F.col("number")
    origin = _record_id(page, digest)
    first = _lines(
        ("WARC-Type", "response"),
        ("WARC-Record-ID", origin),
        ("WARC-Target-URI", _url()),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        ("WARC-Segment-Number", F.when(F.col("count") > 1, F.lit(1))),
        ("Content-Type", "application/http; msgtype=response"),
    )
    later = _lines(
        ("WARC-Type", "continuation"),
        ("WARC-Record-ID", _record_id(page, digest, number.cast("string"))),
        ("WARC-Segment-Origin-ID", origin),
        ("WARC-Segment-Number", number),
        ("WARC-Segment-Total-Length", F.when(number == F.col("count"), F.col("total"))),
    )
    return segments.select(_record(F.when(number == 1, first).otherwise(later), part))


def _revisits(revisits: DataFrame) -> DataFrame:
    """A record without payload for each page that repeats another one's."""
    digest = F.col("digest")
    head = _lines(
        ("WARC-Type", "revisit"),
        ("WARC-Record-ID", _record_id(F.col("id"), digest)),
        ("WARC-Target-URI", _url()),
        ("WARC-Refers-To", _record_id(F.col("first"), digest)),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        ("Content-Type", "application/http; msgtype=response"),
    )
    http = _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size")))
    return revisits.select(_record(head, F.concat(F.lit("HTTP/1.1 200 OK\r\n"), http, F.lit(_END)).cast("binary")))


def _record(headers: Column, block: Column) -> Column:
    rest = _lines(("WARC-Date", _now()), ("Content-Length", F.octet_length(block)))
    return F.concat(F.lit("WARC/1.1\r\n"), headers, rest, F.lit(_END), block.cast("string")).alias("value")


# -- reading ---------------------------------------------------------------------


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in the archives of ``folder``, one row for each response or revisit.

    ``payload`` is the decoded body, ``payload_bytes`` and ``payload_digest`` (SHA-256,
    hex) are its own. A revisit has no payload, but states both of the page that it
    ``refers_to``. Where segments are missing, or lengths or digests disagree,
    ``complete`` is false, and the payload and what is known of it are null.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    whole = files.mapInArrow(_whole_records, PAGES)
    parts = files.mapInArrow(_segments, "origin string, segment int, headers string, block binary")
    joined = parts.repartition("origin").sortWithinPartitions("origin", "segment").mapInArrow(_joined_segments, PAGES)
    return whole.union(joined)


def read_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of one archive."""
    while line := archive.readline():
        if line.startswith(b"WARC/"):
            headers = _headers(iter(archive.readline, b"\r\n"))
            yield headers, archive.read(int(headers["content-length"]))


def _headers(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _archives(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    for batch in batches:
        for content in batch.column(0):
            data = pa.BufferReader(content.as_buffer())
            packed = data.read(2) == b"\x1f\x8b"
            data.seek(0)
            yield from read_records(io.BufferedReader(gzip.GzipFile(fileobj=data) if packed else data, 1 << 20))


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (r for r in _archives(batches) if "warc-segment-number" not in r[0])
    wanted = (r for r in records if r[0]["warc-type"] in ("response", "revisit"))
    return _in_batches((_page(headers, block) for headers, block in wanted), _PAGE_TYPES)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for headers, block in _archives(batches):
            if "warc-segment-number" in headers:
                origin = headers.get("warc-segment-origin-id", headers["warc-record-id"])
                lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
                yield origin, int(headers["warc-segment-number"]), lines, block

    return _in_batches(rows(), _SEGMENT_TYPES)


def _joined_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages from segments that arrive by origin and number."""

    def rows():
        for batch in batches:
            yield from zip(*(column for column in batch.columns), strict=True)

    def pages():
        for _, group in groupby(rows(), key=lambda row: row[0]):
            parts, copies, total = [], 0, None
            for _, number, lines, block in group:
                headers = _headers(lines.as_py().encode().splitlines())
                copies += number.as_py() == 1
                if number.as_py() == len(parts) + 1:
                    parts.append(block.as_py())
                    first = headers if len(parts) == 1 else first
                total = headers.get("warc-segment-total-length", total)
            if not parts:  # nothing says what the page was
                continue
            whole = b"".join(parts)
            page = _page(first, whole if total == str(len(whole)) else None)
            yield from [page] * copies

    return _in_batches(pages(), _PAGE_TYPES)


def _page(headers: dict[str, str], block: bytes | None) -> tuple:
    """A row of ``PAGES`` from a record; without a block, or with a damaged one, it is incomplete."""
    kind, url = headers["warc-type"], headers.get("warc-target-uri")
    declared = headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
    http, payload = decode_http(block) if block is not None else ({}, None)
    if kind == "revisit":
        size = http.get("content-length")
        refers_to = _page_id(headers.get("warc-refers-to"))
        return _page_id(headers["warc-record-id"]), url, kind, refers_to, size and int(size), declared, size is not None, None
    digest = payload if payload is None else hashlib.sha256(payload).hexdigest()
    if digest is None or declared not in (None, digest):
        return _page_id(headers["warc-record-id"]), url, kind, None, None, None, False, None
    return _page_id(headers["warc-record-id"]), url, kind, None, len(payload), digest, True, payload


def _page_id(record_id: str | None) -> int | None:
    parts = (record_id or "").strip("<>").split(":")
    return int(parts[2]) if parts[:2] == ["urn", "page"] else None


def decode_http(block: bytes) -> tuple[dict[str, str], bytes | None]:
    """Headers and body of an HTTP message; the body is null if its chunks are damaged."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = _headers(head.splitlines()[1:])
    if headers.get("transfer-encoding", "").lower() != "chunked":
        return headers, body
    chunks, place = [], 0
    while True:
        end = body.find(b"\r\n", place)
        try:
            size = int(body[place:end].partition(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size == 0:
            return headers, b"".join(chunks)
        chunk = body[end + 2 : end + 2 + size]
        if size < 0 or len(chunk) < size:
            return headers, None
        chunks.append(chunk)
        place = end + 2 + size + 2


def _in_batches(rows: Iterable[tuple], types: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size; the last column holds the bytes."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True) if held else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 200
        if size > BATCH_BYTES:
            yield batch()
            held, size = [], 0
    yield batch()
