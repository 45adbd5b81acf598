"""Mixing sources to target weights by systematic sampling.

Every source has a target number of words. Its documents are laid out in order
of size, each with the same expected number of copies; the running sum of these
plus one random offset crosses whole numbers, and a document is taken once for
each that it crosses. The order spreads long and short documents evenly over
the sample. Within a source, the longest documents are sampled first and shorter
ones after them, in a few levels; each level shares what the ones before have left
of the target. So a source comes near its target wherever it has short documents
to make up for what the long ones take.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectpanel.llm.bloom import join_few
from effectpanel.llm.stored import stored
from effectpanel.operators.ranking import global_rank

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
#: Levels of document sizes, as parts of the source's target; the last level has all shorter ones.
LEVELS = (1 / 4, 1 / 16, 1 / 64, 1 / 256)
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words in a text; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Each source's size, its target and where its documents begin.

    ``sizes`` has ``source`` and ``size``. The sources share the size of all by
    weight, given out in turn in the order of their names, null last. No target
    exceeds ``max_copies`` times its source; what is cut off goes to the others
    by weight. In the order of size by weight, the sources that are cut come
    first, and the level that all others share is the highest that cuts none of
    them, so one pass finds it.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    # One row per source from here on.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    before = by_name.rowsBetween(Window.unboundedPreceding, -1)
    sources = sources.select(
        "*",
        F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"),
        F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("first"),
    )
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    smaller = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("source_size") * float(max_copies)
    cut_off = F.coalesce(F.sum(cap).over(smaller), F.lit(0.0))
    level = (F.sum("source_size").over(every) - cut_off) / F.sum("weight").over(rest)
    levels = sources.withColumn("level", level).withColumn("cap", cap)
    shared = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    target = F.least("cap", F.coalesce(shared.over(whole) * F.col("weight"), "cap"))
    return levels.select("source", "source_size", "first", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``id_col``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``, one row per input row. Null ids and sources are values like any
    other. Texts without words have size 0. Reruns agree, except that rows with
    the same id, source and size may swap their copies.
    """
    size = count_words(F.col(text_col))
    sizes = stored(docs.select(id_col, F.col(source_col).alias("source"), size.alias("size")), "sizes")
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), id_col), F.col(id_col)]
    ranked = global_rank(sizes, order)
    targets = source_targets(ranked, weights, max_copies).withColumnRenamed("source", "of")
    targets = stored(targets, "source-targets")
    own = F.col("source").eqNullSafe(F.col("of"))

    level = sum((F.col("size") <= part * F.col("target")).cast("int") for part in LEVELS)
    placed = ranked.join(targets, own).withColumns({"place": F.col("rank") - F.col("first"), "level": level})
    placed = stored(placed.drop("rank", "first", "of"), "mix-places")
    # One row per source: what is missing, and the size of the documents not sampled yet.
    left = targets.select("of", F.col("target").alias("missing"), F.col("source_size").alias("rest"))
    shares = None
    for number in range(len(LEVELS) + 1):
        even = F.least(F.lit(float(max_copies)), F.try_divide(F.greatest("missing", F.lit(0.0)), "rest"))
        share = left.select("of", F.lit(number).alias("of_level"), F.coalesce(even, F.lit(0.0)).alias("share"))
        shares = share if shares is None else shares.union(share)
        done = placed.filter(F.col("level") == number).join(share, own).groupBy(F.col("of").alias("done"))
        done = done.agg(F.sum(_copies(seed) * F.col("size")).alias("taken"), F.sum("size").alias("sampled"))
        left = left.join(done, F.col("of").eqNullSafe(F.col("done")), "left").select(
            "of",
            (F.col("missing") - F.coalesce("taken", F.lit(0))).alias("missing"),
            (F.col("rest") - F.coalesce("sampled", F.lit(0))).alias("rest"),
        )
        left = stored(left, "mix-left")
    return placed.join(shares, own & (F.col("level") == F.col("of_level"))).select(
        id_col, "source", "size", "source_size", "target", _copies(seed).alias("copies")
    )


def _copies(seed: int) -> Column:
    """Whole numbers that the running sum of expected copies crosses at a document.

    There is one draw for each source and level, whatever it takes, so that every
    document keeps its expected copies.
    """
    drawn = F.xxhash64(F.lit(seed), "level", F.coalesce("source", F.lit("")))
    offset = F.pmod(drawn, F.lit(1_000_003)) / 1_000_003
    crossed = F.floor(F.col("place") * F.col("share") + offset) - F.floor((F.col("place") - 1) * F.col("share") + offset)
    return F.when(F.col("source_size") > 0, crossed).otherwise(0).cast("long")


def take_copies(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, each as often as the mix takes it.

    All columns stay. Rows without an id are taken once; rows that repeat an id
    are each taken as often as one of them.
    """
    counts = mixed.select(F.col(id_col).alias("_id"), F.col("copies").alias("_copies")).dropDuplicates(["_id"])
    times = F.coalesce("_copies", F.lit(1)).cast("int")
    changed = stored(counts.filter("_copies <> 1"), "mix-changed")
    drawn = join_few(docs.withColumn("_id", F.col(id_col)), changed, "_id")
    copies = F.explode(F.array_repeat(F.lit(True), times)).alias("_copy")
    return drawn.select(*[F.col(f"`{c}`") for c in docs.columns], copies).drop("_copy")
