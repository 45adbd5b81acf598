"""Share of voice: how much of what a prescriber hears comes from one maker."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectpanel.functions.parsing import strip_edges
from effectpanel.spec import Catalog


def share_of_voice(
    facts: DataFrame, events: DataFrame, panel: DataFrame, catalog: Catalog, pre: int, post: int
) -> DataFrame:
    """Per maker and direction of its share of voice: mean changes of own and rival claims.

    Units have a panel row in both years. A maker's share is its part of the unit's
    payment lines in a year, 0 without lines; lines without a payer count in the whole.
    Payers and makers are compared upper-cased and edge-stripped. Claims and lines are each
    reduced to one row per unit before they meet, whatever the number of makers.
    """
    brands_of: dict[str, list[str]] = defaultdict(list)
    for b in catalog.brands:
        if b.has_outcomes and b.maker is not None:
            brands_of[b.maker.strip().upper()].append(b.brand)
    makers = sorted(brands_of)
    if not makers:
        raise ValueError("the catalog names no maker of a brand with outcomes")
    chosen, at_post = F.col("year").isin(pre, post), F.col("year") == post
    payer = F.upper(strip_edges(F.col("manufacturer")))
    lines = events.where(chosen).groupBy("npi").agg(
        F.count_if(~at_post).alias("pre"),
        F.count_if(at_post).alias("post"),
        *[F.count_if(~at_post & (payer == m)).alias(f"pre{i}") for i, m in enumerate(makers)],
        *[F.count_if(at_post & (payer == m)).alias(f"post{i}") for i, m in enumerate(makers)],
    )
    moved = F.when(at_post, F.col("claims")).otherwise(-F.col("claims"))
    claims = facts.where(chosen).groupBy("npi").agg(
        F.sum(moved).alias("all"),
        *[F.sum(F.when(F.col("brand").isin(brands_of[m]), moved)).alias(f"own{i}") for i, m in enumerate(makers)],
    )
    units = panel.where(chosen).groupBy("npi").agg(F.count("*").alias("years")).where("years = 2")

    def known(column: Column) -> Column:
        return F.coalesce(column, F.lit(0.0))

    rows = [
        F.struct(
            F.lit(m).alias("maker"),
            known(F.try_divide(f"pre{i}", "pre")).alias("before"),
            known(F.try_divide(f"post{i}", "post")).alias("after"),
            known(F.col(f"own{i}")).alias("own"),
            (known(F.col("all")) - known(F.col(f"own{i}"))).alias("rival"),
        )
        for i, m in enumerate(makers)
    ]
    heard = units.join(claims, "npi", "left").join(lines, "npi", "left").select(F.inline(F.array(*rows)))
    direction = (
        F.when(F.col("after") > F.col("before"), "rose").when(F.col("after") < F.col("before"), "fell").otherwise("same")
    )
    return heard.groupBy("maker", direction.alias("direction")).agg(
        F.count("*").alias("units"),
        F.avg(F.col("after") - F.col("before")).alias("voice_change"),
        F.avg("own").alias("own_change"),
        F.avg("rival").alias("rival_change"),
    )
