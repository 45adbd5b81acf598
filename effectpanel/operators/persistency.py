"""What becomes of prescribers who take up a brand: they keep it, switch within its class, or leave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.functions.parsing import strip_edges
from effectpanel.sources.payments import PRODUCT_COLUMNS
from effectpanel.spec import Catalog


def named_products(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Each ``npi``, ``year`` and upper-cased catalog brand that a payment line names, once."""
    slots = F.array(*[F.upper(strip_edges(F.col(c))) for c in PRODUCT_COLUMNS])
    named = events.select("npi", "year", F.explode(F.array_distinct(slots)).alias("product"))
    return named.where(F.col("product").isin(sorted({b.upper() for b in catalog.all_brands}))).distinct()


def persistency(facts: DataFrame, events: DataFrame, catalog: Catalog, years: Sequence[int]) -> DataFrame:
    """Per brand, first year with it and promotion in that year: who still prescribes it in later years.

    A unit starts a brand in its first year with a record of it; starts in the first of
    ``years`` may be older and are left out. ``switched`` counts starters without the
    brand in a year but with another one of its class. A unit may stop and return.
    Each unit and class is one row with a few short lists of years, so records are
    shuffled once by unit and brand whatever the number of years.
    """
    years = sorted(set(years))
    classes = F.create_map(*[F.lit(v) for b in catalog.brands for v in (b.brand, b.drug_class)])
    brands = facts.where(F.col("year").isin(years)).groupBy("npi", "brand").agg(F.collect_set("year").alias("own"))
    in_class = brands.groupBy("npi", classes[F.col("brand")].alias("drug_class")).agg(
        F.collect_list(F.struct("brand", "own")).alias("brands"), F.flatten(F.collect_list("own")).alias("any")
    )
    starters = (
        in_class.select("npi", "any", F.inline("brands"))
        .withColumn("start_year", F.array_min("own"))
        .where(F.col("start_year") > years[0])
        .withColumn("product", F.upper("brand"))
    )
    named = named_products(events, catalog).select("npi", F.col("year").alias("start_year"), "product", F.lit(True).alias("named"))
    marked = starters.join(named, ["npi", "start_year", "product"], "left")
    later = [
        F.struct(
            F.lit(y).alias("year"),
            F.count_if(F.array_contains("own", y)).alias("kept"),
            F.count_if(~F.array_contains("own", y) & F.array_contains("any", y)).alias("switched"),
        )
        for y in years
    ]
    return (
        marked.groupBy("brand", "start_year", F.coalesce("named", F.lit(False)).alias("promoted"))
        .agg(F.count("*").alias("starters"), F.array(*later).alias("later"))
        .select("brand", "start_year", "promoted", "starters", F.inline("later"))
        .where(F.col("year") > F.col("start_year"))
        .select(
            "brand", F.col("start_year").cast("int"), "promoted", F.col("year").cast("int"), "starters", "kept",
            "switched", (F.col("kept") / F.col("starters")).alias("kept_share"),
        )
    )
