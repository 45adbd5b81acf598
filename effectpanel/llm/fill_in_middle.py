"""Fill-in-the-middle examples from texts kept as seekable compressed frames.

A text is stored once as a row of independent zstandard frames, with the number of
lines and characters before each frame. Each epoch can then cut the same texts at
other places: the counts tell in which frame a cut falls, only such frames are
decompressed and split, and all others move to their new place as they are. The
result is again a row of frames, which together are one valid zstandard stream;
digests read them one by one, so a long text is never whole in memory again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.llm.words import text_groups

#: Bytes of text in a frame, unless one line is longer.
FRAME_BYTES = 1 << 16
#: What starts each part of an example.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKERS = (PREFIX, SUFFIX, MIDDLE)

FRAMED = "frames array<binary>, lines array<long>, chars array<long>, marked boolean"
EXAMPLES = (
    "n long, form string, prefix_chars long, middle_chars long, output array<binary>, "
    "output_sha256 string, restored_sha256 string"
)
_EXAMPLE_TYPES = {
    "n": pa.int64(),
    "form": pa.string(),
    "prefix_chars": pa.int64(),
    "middle_chars": pa.int64(),
    "output": pa.list_(pa.binary()),
    "output_sha256": pa.string(),
    "restored_sha256": pa.string(),
}


_compressor = zstandard.ZstdCompressor(level=1)
_decompressor = zstandard.ZstdDecompressor()
_MARKER_FRAMES = {marker: _compressor.compress(marker) for marker in _MARKERS}


@dataclass
class FramedText:
    """Frames of a text; ``lines`` and ``chars`` count those before each frame and, last, all."""

    frames: list[bytes]
    lines: np.ndarray
    chars: np.ndarray
    marked: bool

    def cut(self, line: int) -> tuple[int, bytes, int]:
        """Where the first ``line`` lines end: the frame, its bytes before that place
        (none at the frame's start, which needs no look into it) and all characters before."""
        frame = int(np.searchsorted(self.lines, line, side="right")) - 1
        left, place = line - int(self.lines[frame]), 0
        if not left:
            return frame, b"", int(self.chars[frame])
        raw = _decompressor.decompress(self.frames[frame])
        for _ in range(left):
            place = raw.index(b"\n", place) + 1
        return frame, raw[:place], int(self.chars[frame]) + count_chars(raw[:place])

    def between(self, start: tuple[int, bytes, int], end: tuple[int, bytes, int]) -> list[bytes]:
        """The frames between two cuts; only a frame with a cut in it is compressed again."""
        (first, skipped, _), (last, held, _) = start, end
        if first == last:
            return _compressed(held[len(skipped) :])
        frames = self.frames[first:last]
        if skipped:
            frames[:1] = _compressed(_decompressor.decompress(frames[0])[len(skipped) :])
        return [*frames, *_compressed(held)]


def _compressed(raw: bytes) -> list[bytes]:
    return [_compressor.compress(raw)] if raw else []


def count_chars(raw: bytes) -> int:
    """Code points in UTF-8."""
    return len(raw) if raw.isascii() else len(raw.decode(errors="replace"))


def frame_text(text: str | None, frame_bytes: int = FRAME_BYTES) -> FramedText:
    """Compress a text in frames that end at line ends."""
    raw = text.encode() if text else b""
    frames, lines, chars, start = [], [0], [0], 0
    while start < len(raw):
        end = raw.rfind(b"\n", start, start + frame_bytes) + 1 if start + frame_bytes < len(raw) else len(raw)
        if end <= start:  # one line fills the frame and more
            end = raw.find(b"\n", start + frame_bytes) + 1 or len(raw)
        part = raw[start:end]
        frames.append(_compressor.compress(part))
        lines.append(lines[-1] + part.count(b"\n") + (not part.endswith(b"\n")))
        chars.append(chars[-1] + count_chars(part))
        start = end
    return FramedText(frames, np.array(lines), np.array(chars), any(m in raw for m in _MARKERS))


def frame_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's text as frames: ``id_col``, ``frames``, ``lines``, ``chars``, ``marked``.

    Null and empty texts have no frames. ``marked`` says that the text has a marker
    of its own. Rows without an id and rows that repeat one stay; other columns don't.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches, "text"):
            framed = [frame_text(text) for text in texts]
            columns = [
                part.column("id"),
                pa.array([f.frames for f in framed], pa.list_(pa.binary())),
                pa.array([f.lines for f in framed], pa.list_(pa.int64())),
                pa.array([f.chars for f in framed], pa.list_(pa.int64())),
                pa.array([f.marked for f in framed]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "frames", "lines", "chars", "marked"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, {FRAMED}").withColumnRenamed("id", id_col)


def fill_in_middle(
    framed: DataFrame, id_col: str = "doc_id", seed: int = 7, percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """One training example of each framed text, cut at two places that follow from seed and id.

    Adds to ``id_col``: ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``,
    ``output`` (the example as frames in order) and the SHA-256 of the example and of
    the text restored from it. The form is ``psm`` (prefix, suffix, middle) or, for
    ``suffix_first_percent`` of the examples, ``spm`` (suffix first). It is ``plain``,
    the text as it is, for empty texts, for texts that hold a marker themselves and for
    all but ``percent`` of the others. Rows that repeat an id have the same draws; rows
    without one share theirs.
    """
    id_type = framed.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("key", "frames", "lines", "chars", "marked")]
            # Row by row, so that only one text's frames are Python objects at a time.
            examples = (
                _example(FramedText(f.as_py(), np.array(li.as_py()), np.array(ch.as_py()), m.as_py()),
                         draws(key.as_py(), seed), percent, suffix_first_percent)
                for key, f, li, ch, m in zip(*columns, strict=True)
            )
            made = [pa.array(c, t) for c, t in zip(_columns(examples), _EXAMPLE_TYPES.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *made], ["id", *_EXAMPLE_TYPES])

    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = framed.select(F.col(id_col).alias("id"), key.alias("key"), "frames", "lines", "chars", "marked")
    return rows.mapInArrow(run, f"id {id_type}, {EXAMPLES}").withColumnRenamed("id", id_col)


def draws(key: str, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on seed and key alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[4 * i : 4 * i + 4]) for i in range(4)]


def _columns(examples: Iterable[tuple]) -> list[tuple]:
    return list(zip(*examples, strict=True)) or [()] * len(_EXAMPLE_TYPES)


def _example(text: FramedText, drawn: list[int], percent: int, suffix_first_percent: int) -> tuple:
    """The values of one row of ``fill_in_middle``."""
    n = int(text.lines[-1])
    form, output, prefix_chars, middle_chars = "plain", text.frames, None, None
    if n and not text.marked and drawn[2] % 100 < percent:
        first, last = sorted(h % (n + 1) for h in drawn[:2])
        start, one, two, end = (text.cut(line) for line in (0, first, last, n))
        parts = {
            PREFIX: text.between(start, one),
            MIDDLE: text.between(one, two),
            SUFFIX: text.between(two, end),
        }
        form = "spm" if drawn[3] % 100 < suffix_first_percent else "psm"
        order = (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE)
        output = [frame for marker in order for frame in (_MARKER_FRAMES[marker], *parts[marker])]
        prefix_chars, middle_chars = one[2], two[2] - one[2]
    whole = map(_decompressor.decompress, output)
    return n, form, prefix_chars, middle_chars, output, _digest(whole), _digest(restored_text(output, form))


def restored_text(output: list[bytes], form: str) -> Iterator[bytes]:
    """The text that an example was made from, in pieces."""
    parts: dict[bytes, list[bytes]] = {}
    if form == "plain":
        parts[PREFIX] = output
    else:
        for frame in output:
            raw = _decompressor.decompress(frame)
            if raw in _MARKERS:  # always a frame of its own, and never in such a text
                own = parts[raw] = []
            else:
                own.append(frame)
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield from map(_decompressor.decompress, parts.get(marker, []))


def _digest(pieces: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()
