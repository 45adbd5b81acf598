"""Exact search for the vectors with the largest inner products.

Vectors are grouped into buckets of similar length. A query's best products on a
small sample give a score that its final results reach at least, and this score
over the lengths of query and bucket is the cosine that a vector of the bucket
needs. From it each bucket is pruned per query, by length or by the query's
strongest coordinate, whichever leaves fewer vectors; the rest are multiplied.
Buckets and queries meet in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectpanel.llm.stored import stored

#: Vectors and queries in a block, and vectors in the sample, at most on average.
BLOCK_VECTORS, BLOCK_QUERIES, SAMPLE = 8192, 1024, 2048
#: Ratio of the longest to the shortest vector in a bucket.
BUCKET_RATIO = 1.1
#: Products of lengths from which inner products are summed as whole numbers.
EXACT = 2.0**52


def top_products(
    queries: DataFrame, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", k: int = 5
) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner products, other than its own.

    The vectors hold integers. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id. Rows without an id, with a null
    vector or with null components take no part. Vectors of different dimensions
    are not compared. A vector given in several rows of one id counts once.
    """
    vectors, queries = (stored(_usable(rows, id_col, vector_col), "vectors") for rows in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    lengths = vectors.groupBy("dims", "bucket").agg(F.count("*").alias("size"), F.max("length").alias("top"))
    parts = F.ceil(F.col("size") / BLOCK_VECTORS).cast("int")
    # One row per length bucket: lengths in a ratio of 1.1 give a few hundred at most.
    lengths = stored(lengths.withColumn("parts", parts), "length-buckets")

    n_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    query_block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    asked = queries.withColumn("block", query_block).mapInPandas(
        _with_floor(sample, k), "id long, dims int, length double, vector array<long>, block int, floor double"
    )
    needed = F.col("floor") <= F.col("length") * F.col("top") * (1 + 1e-9)
    asked = (
        stored(asked, "queries")
        .join(F.broadcast(lengths.select("dims", "bucket", "parts", "top")), "dims")
        .filter(needed)
        .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    )
    held = (
        vectors.join(F.broadcast(lengths.select("dims", "bucket", "parts")), ["dims", "bucket"])
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    )
    keys = ["dims", "bucket", "part", "block"]
    asked = _columns(asked, *keys, "id", "length", "vector", "floor")
    held = _columns(held, *keys, "id", "length", "vector")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        _best_in_block(k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _columns(rows: DataFrame, *names: str) -> DataFrame:
    """Columns of their own, which the other side of a cogroup doesn't share."""
    return rows.select(*[F.col(name).alias(name) for name in names])


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col)
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    length = F.sqrt(squares)
    bucket: Column = F.when(length >= 1, F.floor(F.log(length) / math.log(BUCKET_RATIO))).otherwise(-1)
    return (
        rows.filter(F.col(id_col).isNotNull() & vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
        .select(
            F.col(id_col).cast("long").alias("id"),
            F.size(vector).alias("dims"),
            length.alias("length"),
            bucket.cast("int").alias("bucket"),
            vector.cast("array<long>").alias("vector"),
        )
        .dropDuplicates(["id"])
    )


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _with_floor(sample: pd.DataFrame, k: int):
    """Add to each query the least score that its results have, from the sample."""

    def run(batches):
        for queries in batches:
            floor = np.full(len(queries), -np.inf)
            for dims, own in queries.groupby("dims").indices.items():
                known = sample[sample["dims"] == dims]
                if len(known) <= k or dims == 0:
                    continue
                scores = _matrix(queries["vector"].iloc[own]) @ _matrix(known["vector"]).T
                scores[queries["id"].to_numpy()[own][:, None] == known["id"].to_numpy()[None, :]] = -np.inf
                # A little lower, since large products are rounded here.
                least = np.partition(scores, -k, axis=1)[:, -k]
                floor[own] = least - 1e-12 * np.abs(least)
            columns = ["id", "dims", "length", "vector", "block"]
            yield queries[columns].assign(floor=floor)

    return run


def _best_in_block(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({c: np.empty(0, np.int64) for c in ("query_id", "vec_id", "score")})
        if queries.empty or vectors.empty:
            return empty
        vectors = vectors.sort_values(["length", "id"], ascending=[False, True])
        ids, lengths, matrix = vectors["id"].to_numpy(), vectors["length"].to_numpy(), _matrix(vectors["vector"])
        units = matrix / np.maximum(lengths, 1e-300)[:, None]
        if lengths[0] * queries["length"].max() >= EXACT:
            matrix = np.stack(vectors["vector"].to_list())
        by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        out = []
        for own, size, floor, vector in zip(
            queries["id"], queries["length"], queries["floor"], _matrix(queries["vector"]), strict=True
        ):
            left = _left_by_pruning(vector, size, floor, lengths, units, by_coordinate)
            scores = matrix[left] @ vector.astype(matrix.dtype)
            passed = scores >= floor
            near, scores = ids[left][passed], scores[passed]
            other = near != own
            near, scores = near[other], scores[other]
            best = np.lexsort((near, -scores))[:k]
            out.append(pd.DataFrame({"query_id": own, "vec_id": near[best], "score": scores[best].astype(np.int64)}))
        return pd.concat(out)

    return run


def _left_by_pruning(vector, size, floor, lengths, units, by_coordinate) -> np.ndarray | slice:
    """Vectors of a block, longest first, that can reach ``floor`` with this query.

    By length: the product is at most the product of the lengths. By coordinate:
    two directions with cosine ``c`` differ in a coordinate by no more than the
    angle between them allows.
    """
    if not (floor > 0 and size > 0):
        return slice(None)
    slack = 1e-9
    by_length = int(np.searchsorted(-lengths, -(floor / size) * (1 - slack), side="right"))
    cosine = min(1.0, floor / (size * lengths[0]) * (1 - slack))
    axis = int(np.abs(vector).argmax())
    q = vector[axis] / size
    if axis not in by_coordinate:
        order = np.argsort(units[:, axis], kind="stable")
        by_coordinate[axis] = order, units[order, axis]
    order, values = by_coordinate[axis]
    # With an angle a to the axis and b to the query, the coordinate is between cos(a + b) and cos(a - b).
    a, b = math.acos(max(-1.0, min(1.0, q))), math.acos(cosine)
    low = math.cos(min(math.pi, a + b)) - slack
    high = math.cos(max(0.0, a - b)) + slack
    first = int(np.searchsorted(values, low, side="left"))
    last = int(np.searchsorted(values, high, side="right"))
    return order[first:last] if last - first < by_length else slice(0, by_length)
