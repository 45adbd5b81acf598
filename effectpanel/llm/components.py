"""Connected components of a link table, entirely as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of the links ``a``, ``b``.

    The component is its smallest node. In each pass every node points to its
    smallest neighbour, the pointers are followed to their ends by doubling, and
    the links are redrawn between the ends. At least half of the nodes are gone
    after a pass, and a star of any size takes one.
    """
    links = stored(_redrawn(links), "links")
    passes = []
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "near")
        ends = both.groupBy("node").agg(F.min("near").alias("near"))
        ends = stored(ends.select("node", F.least("node", "near").alias("end")), "pointers")
        while True:
            after = ends.select(F.col("node").alias("end"), F.col("end").alias("next"))
            ends = stored(
                ends.join(after, "end").select(
                    "node", F.col("next").alias("end"), (F.col("next") < F.col("end")).alias("moved")
                ),
                "pointers",
            )
            if ends.filter("moved").isEmpty():
                break
            ends = ends.drop("moved")
        passes.append(ends.select("node", "end"))
        a, b = ends.select("node", "end").toDF("a", "x"), ends.select("node", "end").toDF("b", "y")
        moved = links.join(a, "a").join(b, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        links = stored(_redrawn(moved), "links")
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = passes[0].withColumnRenamed("end", "component")
    for ends in passes[1:]:
        found = found.join(ends.toDF("component", "end"), "component", "left").select(
            "node", F.coalesce("end", "component").alias("component")
        )
    return found


def _redrawn(links: DataFrame) -> DataFrame:
    """Each link between different nodes once, larger node first."""
    return (
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
