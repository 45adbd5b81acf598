"""Words of a text and 64-bit hashes of them and of their sequences.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which is how
``bytes.split`` divides UTF-8. Sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Characters of text handled at once inside a task; bounds its memory.
GROUP_CHARS = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_A = np.uint64(0xFF51AFD7ED558CCD)
_B = np.uint64(0xC4CEB9FE1A85EC53)
_33 = np.uint64(33)


def split_words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; one-to-one."""
    out = values ^ (values >> _33)
    out *= _A
    out ^= out >> _33
    out *= _B
    out ^= out >> _33
    return out


def hash_sequence(hashes: np.ndarray) -> int:
    """One hash of a whole sequence of word hashes."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes())


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, by doubling the run's length."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    out, size = hashes, 1
    while size < length:
        step = min(size, length - size)
        out = mix(out[:-step] * _ODD + out[step:] + np.uint64(step))
        size += step
    return out


def lowest_in_windows(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    if len(values) < length:
        return np.empty(0, values.dtype)
    out, size = values, 1
    while size < length:
        step = min(size, length - size)
        out = np.minimum(out[:-step], out[step:])
        size += step
    return out


def text_groups(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Slices of the batches whose texts stay near ``GROUP_CHARS`` characters."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text_col)).to_numpy(zero_copy_only=False)
        ends = np.nan_to_num(np.asarray(sizes, dtype=float)).cumsum() // GROUP_CHARS
        starts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:], strict=False):
            if end > start:
                part = batch.slice(start, end - start)
                yield part, part.column(text_col).to_pylist()


def long_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of 64-bit integers from arrays of hashes."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(offsets, pa.array(flat.view(np.int64)))
