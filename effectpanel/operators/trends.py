"""Parallel-trend checks on the full-history cohort.

:func:`group_trends` is the distributed step: a join of the cohort to the
panel and one aggregate per period. Everything after it works on one row per
period (a handful of rows), so its windows need no partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectpanel.functions.frames import beside


def group_trends(panel: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per period: cohort units by arm, mean outcome by arm and their gap."""
    t = F.col("treated") == 1
    joined = panel.select("npi", "year", "rx_total").join(cohort.select("npi", "treated"), "npi")
    out = joined.groupBy("year").agg(
        F.count_if(t).alias("n_treated"),
        F.count_if(~t).alias("n_control"),
        F.avg(F.when(t, F.col("rx_total"))).alias("mean_treated"),
        F.avg(F.when(~t, F.col("rx_total"))).alias("mean_control"),
    )
    return out.withColumn("gap", F.col("mean_treated") - F.col("mean_control"))


def event_study(trends: DataFrame, base_year: int, last_year: int) -> DataFrame:
    """Each period's gap against the base period's gap and the previous period's."""
    w = Window.orderBy("year")
    base_gap = F.max(F.when(F.col("year") == base_year, F.col("gap"))).over(
        Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return trends.select(
        F.col("year").cast("int"),
        "gap",
        (F.col("gap") - base_gap).alias("rel_gap"),
        (F.col("gap") - F.lag("gap").over(w)).alias("gap_change"),
        F.when(F.col("year") == last_year, "post").otherwise("pre").alias("phase"),
    )


def _adjacent_pairs(trends: DataFrame) -> DataFrame:
    w = Window.orderBy("year")
    return trends.select(
        F.lag("year").over(w).alias("year_from"),
        F.col("year").alias("year_to"),
        F.lag("mean_treated").over(w).alias("mt_from"),
        F.col("mean_treated").alias("mt_to"),
        F.lag("mean_control").over(w).alias("mc_from"),
        F.col("mean_control").alias("mc_to"),
    ).where(F.col("year_from").isNotNull())


def _kind(last_year: int):
    return F.when(F.col("year_to") == last_year, "real").otherwise("placebo").alias("kind")


def placebo_levels(trends: DataFrame, last_year: int) -> DataFrame:
    """DiD for each adjacent pair of periods; the pair ending last is real."""
    pairs = _adjacent_pairs(trends)
    did = (F.col("mt_to") - F.col("mt_from")) - (F.col("mc_to") - F.col("mc_from"))
    return pairs.select(
        F.col("year_from").cast("int"),
        F.col("year_to").cast("int"),
        _kind(last_year),
        did.alias("did"),
        F.abs(did).alias("abs_did"),
    )


def _growth(to, frm):
    return F.when(frm != 0, F.lit(100.0) * (to / frm - F.lit(1.0))).cast("double")


def placebo_growth(trends: DataFrame, last_year: int) -> DataFrame:
    """The placebo comparison on growth of the group means, in percentage points."""
    pairs = _adjacent_pairs(trends)
    gt = _growth(F.col("mt_to"), F.col("mt_from"))
    gc = _growth(F.col("mc_to"), F.col("mc_from"))
    return pairs.select(
        F.col("year_from").cast("int"),
        F.col("year_to").cast("int"),
        _kind(last_year),
        gt.alias("growth_treated"),
        gc.alias("growth_control"),
        (gt - gc).alias("growth_gap"),
    )


def trends_verdict(placebos: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Credible when the worst placebo is below ``tolerance`` times the real effect."""
    agg = placebos.agg(
        F.max(F.when(F.col("kind") == "real", F.col("did"))).alias("real"),
        F.max(F.when(F.col("kind") == "placebo", F.col("abs_did"))).alias("worst"),
    )
    return agg.select(
        "real",
        "worst",
        F.when(F.col("worst") != 0, F.col("real") / F.col("worst")).cast("double").alias("ratio"),
        (F.col("worst") < F.lit(tolerance) * F.abs(F.col("real"))).alias("credible"),
    )


def trend_adjusted_effect(placebos: DataFrame, verdict: DataFrame) -> DataFrame:
    """The real effect minus the latest placebo, in absolute and signed form."""
    is_placebo = F.col("kind") == "placebo"
    agg = placebos.agg(
        F.max(F.when(F.col("kind") == "real", F.col("did"))).alias("real"),
        F.max_by(F.when(is_placebo, F.col("did")), F.when(is_placebo, F.col("year_to"))).alias(
            "latest_placebo"
        ),
    )
    out = beside(agg, verdict.select("credible"))
    return out.select(
        "real",
        "latest_placebo",
        (F.col("real") - F.abs(F.col("latest_placebo"))).alias("adjusted"),
        (F.col("real") - F.col("latest_placebo")).alias("signed_adjusted"),
        "credible",
    )
