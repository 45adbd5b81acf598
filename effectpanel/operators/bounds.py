"""How far cells that the publisher omits could move the promotion effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of fewer than eleven claims are omitted by the publisher.
MOST_OMITTED = 10


def suppression_bounds(
    panel: DataFrame, facts: DataFrame, events: DataFrame, pre: int, post: int, most: int = MOST_OMITTED
) -> DataFrame:
    """The difference-in-differences with omitted cells at 0, at ``most`` and at either extreme.

    A unit lacks a cell where it has no record of a brand that others prescribe in that
    year. Units are compared if they have panel rows in both years (``both``) or in at
    least one (``either``). Treated units have payment lines in ``post`` and none in
    ``pre``, controls none in either. Missing cells enter only by their number, so each
    unit is one row and no cell is ever made up.
    """
    at_pre, at_post = F.col("year") == pre, F.col("year") == post
    chosen = F.col("year").isin(pre, post)
    market = (
        facts.where(chosen)
        .agg(
            F.count_distinct(F.when(at_pre, F.col("brand"))).alias("pre"),
            F.count_distinct(F.when(at_post, F.col("brand"))).alias("post"),
        )
        .first()
    )

    def held(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    units = (
        panel.where(chosen)
        .groupBy("npi")
        .agg(
            F.count("*").alias("years"),
            (held("rx_total", at_post) - held("rx_total", at_pre)).alias("change"),
            (F.lit(market["pre"]) - held("n_drugs", at_pre)).alias("open_pre"),
            (F.lit(market["post"]) - held("n_drugs", at_post)).alias("open_post"),
        )
    )
    paid = events.where(chosen).groupBy("npi").agg(F.max(at_pre).alias("paid_pre"), F.max(at_post).alias("paid_post"))
    arms = (
        units.join(paid, "npi", "left")
        .where(~F.coalesce("paid_pre", F.lit(False)))
        .withColumn("treated", F.coalesce("paid_post", F.lit(False)))
    )
    lowest = F.col("change") - most * F.col("open_pre")
    highest = F.col("change") + most * F.col("open_post")
    evenly = F.col("change") + most * (F.col("open_post") - F.col("open_pre"))

    def row(name: str, member: Column) -> Column:
        treated, control = member & F.col("treated"), member & ~F.col("treated")

        def gap(of_treated: Column, of_control: Column) -> Column:
            return F.avg(F.when(treated, of_treated)) - F.avg(F.when(control, of_control))

        return F.struct(
            F.lit(name).alias("population"),
            F.count_if(treated).alias("n_treated"),
            F.count_if(control).alias("n_control"),
            gap(F.col("change"), F.col("change")).alias("did_zero"),
            gap(evenly, evenly).alias("did_ten"),
            gap(lowest, highest).alias("did_lowest"),
            gap(highest, lowest).alias("did_highest"),
        )

    both = row("both", F.col("years") == 2)
    return arms.agg(F.array(both, row("either", F.lit(True))).alias("rows")).select(F.inline("rows"))
