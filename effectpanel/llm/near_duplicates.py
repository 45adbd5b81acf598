"""Groups of near-duplicate documents by word shingles.

Each document's set of shingles is summarised by a fast similarity sketch:
rounds of hashed bin placement, in which every shingle falls into one bin a
round and the smallest hash keeps the bin. After ``bins`` rounds each further
round fills one given bin, so no coordinate stays empty, and two sketches agree
in a coordinate with the probability of the sets' Jaccard similarity, with the
concentration of sampling without replacement. Documents that agree in a whole
band of coordinates are candidates; every link is confirmed on the full sets.

Candidates are compared in two steps, so that a bucket of many near copies does
not become all its pairs. First every member is compared with the bucket's
smallest id, which joins nearly all that belong together. Where a bucket still
holds several components, only members whose rarest shingles occur in another
component can have a link left; the others, like texts that share a template and
little else, drop out without being compared. The rest are compared in blocks of
bounded size, each of which returns at most one link for two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.llm.bloom import join_few
from effectpanel.llm.components import connected_components
from effectpanel.llm.stored import stored
from effectpanel.llm.words import (
    hash_sequence,
    hash_windows,
    hash_words,
    long_lists,
    mix,
    text_groups,
)

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: At a similarity of 0.8 a pair shares no band with probability (1 - 0.8**5)**32, or 3e-6.
BANDS, BAND_ROWS = 32, 5
#: Members of a bucket that one comparison block takes from each side.
BLOCK = 256
#: Slots that count shingles to tell rare from frequent ones: 2 MB for any corpus.
SLOTS = 1 << 18
_FREE = np.uint64(2**64 - 1)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Each document's shingle count and the group it belongs to.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether the document is that one), one
    row per input row. Two documents are linked if 100 times their shared
    shingles are at least ``percent`` times their united ones. A to Z are
    lower-cased; a text with fewer words than a shingle is one shingle. Null and
    empty texts have no shingles and no links. A row without an id has no links,
    no group and is kept. Rows that repeat an id with the same text share a
    group. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        texts.mapInArrow(
            _sketches(shingle_words), "id long, n_shingles long, content long, bands array<long>"
        ),
        "near-sketches",
    )

    # Equal sets are one node, named by their smallest id.
    sets = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    nodes = stored(sets.groupBy("content").agg(F.min("id").alias("node")), "near-nodes")
    members = (
        sets.join(nodes, "content")
        .filter("id = node")
        .dropDuplicates(["node"])
        .select("node", F.explode("bands").alias("band"))
    )
    buckets = stored(
        members.groupBy("band")
        .agg(F.min("node").alias("lead"), F.count("*").alias("size"))
        .filter("size > 1"),
        "near-buckets",
    )
    crowd = stored(members.join(buckets, "band"), "near-members")
    wanted = stored(crowd.select(F.col("node").alias("id")).distinct(), "near-wanted")
    shingles = stored(
        join_few(texts, wanted, "id", "left_semi").mapInArrow(
            _shingle_sets(shingle_words), "id long, content long, shingles binary"
        ),
        "near-sets",
    )
    shingles = shingles.join(nodes, "content").filter("id = node").select("node", "shingles")
    shingles = stored(shingles.dropDuplicates(["node"]), "near-node-sets")

    pairs = crowd.filter("node <> lead").select("node", "lead").distinct()
    a = shingles.toDF("node", "set_a")
    b = shingles.toDF("lead", "set_b")
    links = stored(
        pairs.join(a, "node").join(b, "lead").mapInArrow(_confirmed(percent), "a long, b long"),
        "near-links",
    )
    found = stored(connected_components(links), "near-components")
    rest = _links_within_buckets(crowd, found, shingles, percent)
    found = connected_components(
        found.toDF("a", "b").union(rest)
    ).toDF("node", "found")

    grouped = stored(
        nodes.join(found, "node", "left").select(
            "content", F.coalesce("found", "node").alias("component_id")
        ),
        "near-groups",
    )
    rows = sketches.select("id", "n_shingles", "content")
    linked = rows.join(grouped, "content", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return linked.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _links_within_buckets(
    crowd: DataFrame, found: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    """Links between components that still share a bucket of three or more."""
    placed = crowd.filter("size > 2").join(found, "node", "left")
    placed = stored(
        placed.select("band", "size", "node", F.coalesce("component", "node").alias("component")),
        "near-placed",
    )
    # Bands with the same members are one bucket.
    open_buckets = (
        placed.groupBy("band", "size")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"),
        )
        .filter("low < high")
        .groupBy("size", "who")
        .agg(F.min("band").alias("band"))
    )
    open_buckets = stored(open_buckets.select("band"), "near-open-buckets")
    members = placed.join(open_buckets, "band").select("band", "node", "component")
    crowded = join_few(shingles, members.select("node", "component").distinct(), "node")
    crowded = stored(crowded.filter("component IS NOT NULL"), "near-crowded")
    partners = stored(_with_partners(crowded, percent), "near-partners")
    members = stored(members.join(partners, "node"), "near-left")
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (
        members.join(sizes, "band")
        .join(crowded.select("node", "shingles"), "node")
        .select("band", "node", "component", "shingles", mine.alias("mine"), blocks.alias("blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("low", F.least("mine", "other"))
        .withColumn("high", F.greatest("mine", "other"))
    )
    return dealt.groupBy("band", "low", "high").applyInPandas(
        _links_between_components(percent), "a long, b long"
    )


def _with_partners(crowded: DataFrame, percent: int) -> DataFrame:
    """Each ``node`` whose set may be near a set of another component.

    With all shingles in one order, rarest first, two near sets have their first
    common shingle early in both: in the larger one before the shingles that it
    must share with any near set, in the smaller one earlier still, as it must
    share more of its own. So one pass over these few shingles finds every such
    node, and no pairs are made.
    """
    counts = np.zeros(SLOTS, np.int64)
    counted = crowded.select("shingles").mapInArrow(_slot_counts, "slot int, n long")
    for row in counted.groupBy("slot").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.slot] = row.n
    rarest = stored(
        crowded.mapInArrow(
            _rarest_shingles(counts, percent), "node long, component long, shingle long, early boolean"
        ),
        "near-rarest",
    )
    shared = (
        rarest.groupBy("shingle")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.bool_or("early").alias("early"))
        .filter("low < high AND early")
    )
    return rarest.join(shared, "shingle", "left_semi").select("node").distinct()


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = text.encode().lower().split() if text else []  # bytes have only A to Z in two cases
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(words)
    if len(words) < shingle_words:
        return np.array([hash_sequence(hashes)], np.uint64)
    return np.unique(hash_windows(hashes, shingle_words))


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """A row of ``bins`` hashes for each set; sets must not be empty."""
    out = np.full(len(sets) * bins, _FREE)
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    base = np.repeat(np.arange(len(sets)) * bins, [len(s) for s in sets])
    for turn in range(2 * bins):
        if not len(values):
            break
        hashes = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (hashes >> np.uint64(32)) % np.uint64(bins) if turn < bins else turn - bins
        lowest = np.full(len(out), _FREE)
        np.minimum.at(lowest, base + np.asarray(place, np.int64), mix(hashes))
        out = np.where(out == _FREE, lowest, out)
        unfilled = (out.reshape(-1, bins) == _FREE).any(axis=1)
        rows = unfilled[base // bins]
        values, base = values[rows], base[rows]
    return out.reshape(-1, bins)


def _sketches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches, "text"):
            sets = [shingle_set(text, shingle_words) for text in texts]
            counts = np.array([len(s) for s in sets])
            full = np.flatnonzero(counts)
            rows = sketch([sets[i] for i in full], BANDS * BAND_ROWS)
            bands = np.zeros((len(rows), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands + rows.reshape(-1, BANDS, BAND_ROWS)[:, :, k])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            of_row: list[np.ndarray] = [np.empty(0, np.uint64)] * len(sets)
            for i, own in zip(full, bands, strict=True):
                of_row[i] = own
            content = np.array([hash_sequence(s) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array(content, mask=counts == 0),
                    long_lists(of_row),
                ],
                ["id", "n_shingles", "content", "bands"],
            )

    return run


def _shingle_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches, "text"):
            sets = [shingle_set(text, shingle_words) for text in texts]
            content = np.array([hash_sequence(s) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(content), pa.array([s.tobytes() for s in sets])],
                ["id", "content", "shingles"],
            )

    return run


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(SLOTS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for own in batch.column("shingles"):
            slots, n = np.unique(_slots(np.frombuffer(own.as_buffer(), np.uint64)), return_counts=True)
            counts[slots] += n
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["slot", "n"])


def _rarest_shingles(counts: np.ndarray, percent: int):
    """The shingles of each set among which it has one in common with any near set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest, early, lengths = [np.empty(0, np.uint64)], [np.empty(0, bool)], []
            for own in batch.column("shingles"):
                values = np.frombuffer(own.as_buffer(), np.uint64)
                n = len(values)
                # What it shares at least with a near set of any size, and with one that isn't smaller.
                least, least_with_larger = -(-percent * n // 100), -(-2 * percent * n // (100 + percent))
                ordered = values[np.lexsort((values, counts[_slots(values)]))]
                rarest.append(ordered[: n - least + 1])
                early.append(np.arange(len(rarest[-1])) <= n - least_with_larger)
                lengths.append(len(rarest[-1]))
            of_row = np.repeat(np.arange(len(lengths)), lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").take(pa.array(of_row)),
                    batch.column("component").take(pa.array(of_row)),
                    pa.array(np.concatenate(rarest).view(np.int64)),
                    pa.array(np.concatenate(early)),
                ],
                ["node", "component", "shingle", "early"],
            )

    return run


def is_near(shared: np.ndarray | int, size_a, size_b, percent: int):
    return 100 * shared >= percent * (size_a + size_b - shared)


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                shared = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                near.append(is_near(shared, len(x), len(y), percent))
            yield batch.select(["node", "lead"]).rename_columns(["a", "b"]).filter(pa.array(near))

    return run


def _links_between_components(percent: int):
    """Compare the two sides of a block; one link for each two components."""

    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        left = block[block["mine"] == low]
        right = block[block["mine"] == high]
        shared = _shared_counts(left["shingles"], right["shingles"])
        sizes = [side["shingles"].str.len().to_numpy() // 8 for side in (left, right)]
        groups = [side["component"].to_numpy() for side in (left, right)]
        near = is_near(shared, sizes[0][:, None], sizes[1][None, :], percent)
        i, j = np.nonzero(near & (groups[0][:, None] != groups[1][None, :]))
        links = pd.DataFrame({"a": groups[0][i], "b": groups[1][j]})
        return links.drop_duplicates()

    return run


def _shared_counts(left: pd.Series, right: pd.Series, width: int = 8192) -> np.ndarray:
    """Shared shingles of every left and right set, over slices of the shingles."""
    x, y = ([np.frombuffer(s, np.uint64) for s in side] for side in (left, right))
    values, at = np.unique(np.concatenate([*x, *y]), return_inverse=True)
    rows = np.repeat(np.arange(len(x) + len(y)), [len(s) for s in (*x, *y)])
    order = np.argsort(at, kind="stable")
    at, rows = at[order], rows[order]
    out = np.zeros((len(x), len(y)), np.float32)
    for start in range(0, len(values), width):
        lo, hi = np.searchsorted(at, (start, start + width))
        holds = np.zeros((len(x) + len(y), width), np.float32)
        holds[rows[lo:hi], at[lo:hi] - start] = 1
        out += holds[: len(x)] @ holds[len(x) :].T
    return out.astype(np.int64)
