"""Exact global ranks without funnelling rows through one task.

A window with no partition key moves every row into a single task. Instead,
rows are range-partitioned on the full sort key (Spark samples the
boundaries, and a unique tie-breaking key spreads even a value shared by a
third of all rows across partitions), sorted within each partition, and
numbered by position. The positions are then made global by adding the sizes
of all earlier partitions, a table with one row per partition.

The numbered rows are checkpointed to the shared checkpoint folder before the
partition sizes are counted, so positions and sizes come from the same
materialised data even if tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectpanel.sources.store import shared_root


def global_rank(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank", size_col: str = "_n"
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` and the row count.

    ``order`` must be a total order (end it with a unique key) for the rank
    to be deterministic.
    """
    shared_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_size"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row per partition of the range exchange: bounded by the partition
    # count, so it is broadcast.
    offsets = sizes.select(
        "_part",
        "_first",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(every).alias(size_col),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    ).drop("_part", "_pos", "_first", "_offset")


def quantile_bins(
    scores: DataFrame, score: str, key: str, bins: int = 10, bin_col: str = "bin"
) -> DataFrame:
    """Equal-frequency bins by rank, bin 1 lowest.

    Ranks ascend by score, ties by key; ``bin = max(1, ceil(bins * (r - 1) /
    (n - 1)))`` in integer arithmetic, and 1 when there is a single unit.
    This is not ``ntile``: the short bins fall where interpolated quantile
    edges put them.
    """
    ranked = global_rank(scores, [F.col(score).asc(), F.col(key).asc()])
    n = F.col("_n")
    ceil_div = F.expr(f"({int(bins)} * (`rank` - 1) + `_n` - 2) div (`_n` - 1)")
    b = F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.when(n > 1, ceil_div).cast("int")))
    return ranked.withColumn(bin_col, b.cast("int"))


def pseudonymize(units: DataFrame, key: str, prefix: str = "HCP") -> DataFrame:
    """Number units in key order from 1 as ``PREFIX-000001`` (never truncated)."""
    ranked = global_rank(units.select(key), [F.col(key).asc()])
    return ranked.select(
        key, F.format_string("%s-%06d", F.lit(prefix), F.col("rank")).alias("pseudonym")
    )


def stratified_folds(
    units: DataFrame, key: str, arm: str, k: int = 5, seed: int = 42, fold_col: str = "fold"
) -> DataFrame:
    """Shuffled folds that keep each arm's share about equal across folds.

    Units are ordered within their arm by a seeded hash of the key and dealt
    round-robin, so fold sizes within an arm differ by at most one. The
    assignment depends only on the seed and the unit set.
    """
    shuffled = units.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = global_rank(shuffled, [F.col(arm).asc(), F.col("_h").asc(), F.col(key).asc()])
    # One row per arm value.
    starts = ranked.groupBy(arm).agg(F.min("rank").alias("_start"))
    return (
        ranked.join(F.broadcast(starts), arm)
        .withColumn(fold_col, ((F.col("rank") - F.col("_start")) % k).cast("int"))
        .drop("_h", "rank", "_n", "_start")
    )


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], key: str, names: Sequence[str] | None = None
) -> DataFrame:
    """One row of exact quantiles with linear interpolation between order
    statistics (position ``p * (n - 1)`` from 0), computed from the
    distributed rank instead of buffering every value in one task."""
    names = list(names or [f"q{i}" for i in range(len(probs))])
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).alias("_v"), F.col(key).alias("_k"))
    ranked = global_rank(vals, [F.col("_v").asc(), F.col("_k").asc()])
    pos = F.col("rank") - 1
    aggs = []
    for p, name in zip(probs, names):
        at = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(at), F.ceil(at)
        aggs += [
            F.max(F.when(pos == lo, F.col("_v"))).alias(f"{name}__lo"),
            F.max(F.when(pos == hi, F.col("_v"))).alias(f"{name}__hi"),
            F.max(at - lo).alias(f"{name}__frac"),
        ]
    agg = ranked.agg(*aggs)
    return agg.select(
        *[
            (
                F.col(f"{n}__lo") + F.col(f"{n}__frac") * (F.col(f"{n}__hi") - F.col(f"{n}__lo"))
            ).alias(n)
            for n in names
        ]
    )
