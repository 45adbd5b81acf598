"""A blocked Bloom filter of fixed size, as a small table that can always be broadcast.

It tells most rows apart from a set of any size without a shuffle; only the rows that
it lets through need an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of eight 64-bit words. The filter has at most 4 MB whatever the set's
#: size, so it is always broadcast; a larger set only lets more false hits through.
FILTER_BLOCKS = 1 << 16
_WORDS = [f"_w{i}" for i in range(8)]


def bloom_filter(entries: DataFrame, entry: str = "entry") -> DataFrame:
    """One row per used block with its eight words; each entry sets one bit in each."""
    block, bits = _bits(entry)
    placed = entries.select(block.alias("_block"), *[bit.alias(word) for word, bit in zip(_WORDS, bits, strict=True)])
    return placed.groupBy("_block").agg(*[F.bit_or(word).alias(word) for word in _WORDS])


def mark_possible(rows: DataFrame, entry: str, known: DataFrame, mark: str = "possible") -> DataFrame:
    """Add whether ``entry`` may be in the set behind the filter ``known``; false means surely not."""
    block, bits = _bits(entry)
    tests = [F.col(word).bitwiseAND(bit) != 0 for word, bit in zip(_WORDS, bits, strict=True)]
    every = tests[0]
    for test in tests[1:]:
        every &= test
    tested = rows.withColumn("_block", block).join(F.broadcast(known), "_block", "left")
    return tested.withColumn(mark, F.coalesce(every, F.lit(False))).drop("_block", *_WORDS)


def join_few(rows: DataFrame, few: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` with a table that has few of their keys; only possible matches are shuffled.

    ``how`` is ``left``, ``left_semi`` or ``left_anti``. ``few`` has each key once at most.
    """
    tested = mark_possible(rows, key, bloom_filter(few, key), "_possible")
    near = tested.filter("_possible").drop("_possible").join(few, key, how)
    if how == "left_semi":
        return near
    far = tested.filter("NOT _possible").drop("_possible")
    return near.unionByName(far, allowMissingColumns=True)


def _bits(entry: str) -> tuple[Column, list[Column]]:
    block = F.pmod(F.xxhash64(entry), F.lit(FILTER_BLOCKS))
    places = F.xxhash64(F.lit("bit"), entry)
    one = F.lit(1).cast("long")
    return block, [
        F.call_function("shiftleft", one, F.shiftright(places, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(8)
    ]
