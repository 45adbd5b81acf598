"""Removal of passages that an earlier document already has.

A passage is a run of ``length`` consecutive words. It is found level by level:
only where runs of half the length repeat between documents are they extended
to the full length, and only full runs that start in a document with a smaller
id are removed. Longer repeats need no level of their own, since full runs
cover them word by word.

Half-length runs are sampled by content: of those inside one full run, the one
with the smallest hash stands for it. Equal full runs have equal
representatives, so none is missed, while one run in thirteen is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.llm.stored import stored
from effectpanel.llm.words import (
    hash_sequence,
    hash_windows,
    hash_words,
    long_lists,
    lowest_in_windows,
    split_words,
    text_groups,
)

PASSAGE_WORDS = 50


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_WORDS
) -> DataFrame:
    """Each document's word count, words removed and remaining text.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept`` (the remaining
    words joined by one space), one row per input row. All documents are judged
    on their input, not on what other removals leave. Null and empty texts have
    no words; texts shorter than ``length`` words lose none. A row without an id
    is neither earlier nor later than another and keeps all its words; rows that
    repeat an id are not earlier than each other. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.filter("id IS NOT NULL AND text IS NOT NULL")
    profiles = stored(
        known.mapInArrow(_profiles(length), "id long, whole long, halves array<long>"),
        "passage-profiles",
    )

    # Later copies of a whole text need no search: all their runs are the first copy's.
    firsts = stored(
        profiles.groupBy("whole").agg(F.min("id").alias("first")), "passage-first-copies"
    )
    copies = profiles.join(firsts, "whole").filter("id > first").select("id", "whole")
    originals = profiles.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")

    halves = originals.select("id", F.explode("halves").alias("half"))
    repeated = stored(_shared(halves, "half").select("half"), "passage-half-runs")
    candidates = halves.join(repeated, "half").groupBy("id").agg(F.collect_set("half").alias("halves"))
    runs = stored(
        known.join(candidates, "id").mapInArrow(_full_runs(length), "id long, run long"),
        "passage-full-runs",
    )
    owners = stored(_shared(runs, "run"), "passage-owners")
    later = runs.join(owners, "run").filter("id > first").select("id", "run")

    marks = later.union(copies).groupBy("id").agg(F.collect_set("run").alias("runs"))
    return texts.join(marks, "id", "left").mapInArrow(
        _remaining(length, id_col), f"`{id_col}` long, n_words long, n_removed long, kept string"
    )


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The keys that more than one document has, with the smallest of their ids."""
    ends = rows.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return ends.filter("first < last").drop("last")


def _representatives(hashes: np.ndarray, length: int) -> np.ndarray:
    """For every full run, the smallest hash of the half-length runs in it."""
    half = length // 2
    return lowest_in_windows(hash_windows(hashes, half), length - half + 1)


def _profiles(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches, "text"):
            ids, wholes, halves = part.column("id").to_pylist(), [], []
            keep = []
            for i, text in enumerate(texts):
                words = split_words(text)
                if len(words) < length:
                    continue
                hashes = hash_words(words)
                keep.append(ids[i])
                wholes.append(hash_sequence(hashes))
                halves.append(np.unique(_representatives(hashes, length)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keep, pa.int64()), _longs(wholes), long_lists(halves)],
                ["id", "whole", "halves"],
            )

    return run


def _longs(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _full_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches, "text"):
            found = []
            for text, halves in zip(texts, part.column("halves"), strict=True):
                hashes = hash_words(split_words(text))
                wanted = halves.values.to_numpy(zero_copy_only=False).view(np.uint64)
                at = np.isin(_representatives(hashes, length), wanted)
                found.append(np.unique(hash_windows(hashes, length)[at]))
            ids = np.repeat(part.column("id").to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.concatenate(found).view(np.int64))],
                ["id", "run"],
            )

    return run


def _remaining(length: int, id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches, "text"):
            counts, removed, kept = [], [], []
            for text, marks in zip(texts, part.column("runs"), strict=True):
                words = split_words(text)
                counts.append(len(words))
                if marks.is_valid:
                    words = _unmarked(words, marks.values.to_numpy(zero_copy_only=False), length)
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.string()),
                ],
                [id_col, "n_words", "n_removed", "kept"],
            )

    return run


def _unmarked(words: list[bytes], marks: np.ndarray, length: int) -> list[bytes]:
    """The words that no marked run covers; a mark on the whole text covers all."""
    hashes, marks = hash_words(words), marks.view(np.uint64)
    if len(words) >= length and hash_sequence(hashes) in marks:
        return []
    starts = np.isin(hash_windows(hashes, length), marks).astype(np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    change[: len(starts)] += starts
    change[length : length + len(starts)] -= starts
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
