"""Ranked lexical search of a whole corpus for a set of items, the other way round.

Instead of an index of the corpus there is one of the items' terms, which is small
enough to be broadcast. Every document's term counts are streamed through it once
and scored against all items that share a term; each task keeps the best ``k``
documents of every item, and these short lists are merged at the end. Items beyond
a fixed number of terms are served in blocks of their own.

Scores weigh rare terms more and damp repeats and long documents. They are whole
numbers, so that results are the same wherever and in whatever order they are summed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectpanel.llm.stored import stored
from effectpanel.llm.words import text_groups

#: Terms of the items in one broadcast index, on average; bounds the index's size.
BLOCK_TERMS = 1_000_000
#: Items in one block, on average; with the documents scored at once it bounds the scores in memory.
BLOCK_ITEMS = 2_000
#: Scores and matched terms that a task holds at once.
SCORES_AT_ONCE, MATCHES_AT_ONCE = 2_000_000, 1_000_000
#: Lists that the first merge of an item's candidates is dealt to.
MERGE_LISTS = 64

# ASCII characters other than letters and digits part terms; A to Z become lower case.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

COUNTED = "id long, length long, terms array<int>, times array<long>"


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and characters beyond ASCII."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def search_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 20,
    item_col: str = "item_id",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of every item.

    Returns ``item_col``, ``rank`` from 1, ``id_col`` and ``score``; equal scores go
    by ascending id, and documents without a shared term are left out. Both tables
    have their text in ``text_col``; null texts have no terms. Rows of ``items``
    without an id, and items without results, give no rows; rows that repeat an
    item's id are one item with the terms of all of them. Rows of ``docs`` without
    an id take no part; rows that repeat one are documents of their own. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    asked = stored(asked.filter("item IS NOT NULL AND text IS NOT NULL"), "search-items")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")

    # A term has at least one character and a separator.
    size = asked.agg(F.count("*").alias("items"), F.sum(F.length("text") / 2).alias("terms")).first()
    n_blocks = max(1, math.ceil(size.items / BLOCK_ITEMS), math.ceil((size.terms or 0) / BLOCK_TERMS))
    block_of = F.pmod(F.xxhash64("item"), F.lit(n_blocks))
    found = None
    for block in range(n_blocks):
        index = ItemIndex.of(asked.filter(block_of == block).collect())
        part = _best_documents(spark, index, texts, k)
        found = part if found is None else found.union(part)

    best = [F.desc("score"), F.asc("id")]
    # Lists of one item are first merged in groups, so that no task gets all lists of all tasks.
    group = F.pmod(F.xxhash64("id"), F.lit(MERGE_LISTS))
    for keys in (["item", "list"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(*best)
        found = found.withColumn("list", group).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    item_type = items.schema[item_col].dataType
    return found.select(
        F.col("item").cast(item_type).alias(item_col), "rank", F.col("id").alias(id_col), "score"
    )


@dataclass
class ItemIndex:
    """Which items have which terms, how often: one run of ``items`` and ``times`` for each term."""

    names: list
    terms: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: list) -> ItemIndex:
        counts: dict[object, Counter] = {}
        for row in rows:
            counts.setdefault(row.item, Counter()).update(split_terms(row.text))
        by_term: dict[bytes, list[tuple[int, int]]] = {}
        for place, own in enumerate(counts.values()):
            for term, times in own.items():
                by_term.setdefault(term, []).append((place, times))
        held = np.array([pair for pairs in by_term.values() for pair in pairs], np.int64).reshape(-1, 2)
        starts = np.cumsum([0, *map(len, by_term.values())])
        return cls(list(counts), {t: i for i, t in enumerate(by_term)}, starts, held[:, 0], held[:, 1])


def _best_documents(spark, index: ItemIndex, texts: DataFrame, k: int) -> DataFrame:
    """Each task's best documents for the items of one index."""
    shared = spark.sparkContext.broadcast(index)
    counted = stored(texts.mapInArrow(_count_terms(shared), COUNTED), "search-counts")
    corpus = counted.agg(F.count_if(F.col("length") > 0).alias("n"), F.sum("length").alias("all")).first()
    # One row for each term of the index.
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()
    weights = np.zeros(len(index.terms), np.int64)
    for row in holders:
        weights[row.term] = math.floor(1000 * math.log((2 * corpus.n + 2) / (2 * row.n + 1)))
    # 100 at the average length; repeats count for less in longer documents.
    relative = F.expr(f"75 + (25 * length * {corpus.n}L) div {max(1, corpus['all'] or 0)}L")
    scored = counted.filter("size(terms) > 0").select("id", relative.alias("length"), "terms", "times")
    found = scored.mapInArrow(_keep_best(shared, spark.sparkContext.broadcast(weights), k), "place int, id long, score long")
    names = spark.createDataFrame([(i, str(name)) for i, name in enumerate(index.names)], "place int, item string")
    return found.join(F.broadcast(names), "place").select("item", "id", "score")


def _count_terms(shared):
    """Every document's length, and how often it has each term of the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        for part, texts in text_groups(batches, "text"):
            lengths, found, times, ends = [], [], [], [0]
            for text in texts:
                words = split_terms(text)
                lengths.append(len(words))
                for term, n in Counter(words).items():
                    if (number := terms.get(term)) is not None:
                        found.append(number)
                        times.append(n)
                ends.append(len(found))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64())),
                ],
                ["id", "length", "terms", "times"],
            )

    return run


def _keep_best(shared, weights, k: int):
    """Score documents against all items and keep each item's best ``k``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weight = shared.value, weights.value
        best = BestDocuments(len(index.names), k)
        for batch in batches:
            ids = batch.column("id").to_numpy()
            lengths = batch.column("length").to_numpy()
            ends = batch.column("terms").offsets.to_numpy()
            terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
            ends = ends - ends[0]
            damped = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(lengths, np.diff(ends)))
            values = weight[terms] * damped
            matches = np.concatenate([[0], np.cumsum(np.diff(index.starts)[terms])])[ends]
            for start, end in _slices(matches, len(index.names)):
                rows = slice(ends[start], ends[end])
                best.add(ids[start:end], _scores(index, terms[rows], values[rows], np.diff(ends[start : end + 1])))
        places, found, scores = best.listed()
        yield pa.RecordBatch.from_arrays(
            [pa.array(places, pa.int32()), pa.array(found, pa.int64()), pa.array(scores, pa.int64())],
            ["place", "id", "score"],
        )

    return run


def _slices(matches: np.ndarray, n_items: int) -> Iterator[tuple[int, int]]:
    """Runs of documents with bounded numbers of scores and of matched terms."""
    start, most = 0, max(1, SCORES_AT_ONCE // max(1, n_items))
    while start < len(matches) - 1:
        end = int(np.searchsorted(matches, matches[start] + MATCHES_AT_ONCE, side="right")) - 1
        end = min(max(end, start + 1), start + most, len(matches) - 1)
        yield start, end
        start = end


def _scores(index: ItemIndex, terms: np.ndarray, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The score of every document (row) for every item (column)."""
    starts, lengths = index.starts[terms], index.starts[terms + 1] - index.starts[terms]
    first = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    held = first + np.arange(len(first))
    rows = np.repeat(np.repeat(np.arange(len(counts)), counts), lengths)
    out = np.zeros(len(counts) * len(index.names), np.int64)
    np.add.at(out, rows * len(index.names) + index.items[held], np.repeat(values, lengths) * index.times[held])
    return out.reshape(len(counts), -1)


class BestDocuments:
    """The best ``k`` documents of every item so far; memory is bounded by their number."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.least = np.ones(n_items, np.int64)  # a score that a new document must reach
        self.places = self.ids = self.scores = np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.least
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=0)[-self.k])
        rows, places = np.nonzero(scores >= least)
        if not len(rows):
            return
        places = np.concatenate([self.places, places])
        ids = np.concatenate([self.ids, ids[rows]])
        values = np.concatenate([self.scores, scores[rows, places[len(self.places) :]]])
        order = np.lexsort((ids, -values, places))
        places = places[order]
        rank = np.arange(len(places)) - np.searchsorted(places, places)
        kept = order[rank < self.k]
        self.ids, self.scores, self.places = ids[kept], values[kept], places[rank < self.k]
        full = rank[rank < self.k] == self.k - 1
        self.least[self.places[full]] = self.scores[full]

    def listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.places, self.ids, self.scores
