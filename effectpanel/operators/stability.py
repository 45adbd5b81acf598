"""Seed stability of uplift rankings, the review table and the method ladder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.functions.frames import beside
from effectpanel.operators.cohorts import attach_attributes
from effectpanel.operators.panel import pivot_periods
from effectpanel.operators.ranking import exact_quantiles, pseudonymize, quantile_bins
from effectpanel.operators.uplift import qini_area, qini_curve


def seed_verdicts(scores_by_seed: Sequence[tuple[int, DataFrame]], points: int = 20) -> DataFrame:
    """The gain-curve area per seed and its sign (only an area above 0 is positive)."""
    out = None
    for seed, scores in scores_by_seed:
        area = qini_area(qini_curve(scores, points)).select(
            F.lit(seed).cast("int").alias("seed"), "area"
        )
        out = area if out is None else out.unionByName(area)
    return out.withColumn(
        "sign",
        F.when(F.col("area").isNull(), F.lit(None).cast("string"))
        .when(F.col("area") > 0, "positive")
        .otherwise("negative"),
    )


def score_stability(scores_by_seed: Sequence[tuple[int, DataFrame]], bins: int = 10) -> DataFrame:
    """Per unit: uplift under each seed, its spread over all seeds, the rank bin
    under the first two seeds and the absolute shift between them."""
    seeds = [s for s, _ in scores_by_seed]
    tagged = None
    for seed, scores in scores_by_seed:
        part = scores.select("npi", "uplift", F.lit(seed).alias("_seed"))
        tagged = part if tagged is None else tagged.unionByName(part)
    wide = tagged.groupBy("npi").agg(
        *[F.max(F.when(F.col("_seed") == s, F.col("uplift"))).alias(f"uplift_{s}") for s in seeds]
    )
    ups = [F.col(f"uplift_{s}") for s in seeds]
    wide = wide.withColumn("spread", F.greatest(*ups) - F.least(*ups) if len(ups) > 1 else F.lit(0.0))
    first, second = scores_by_seed[0], scores_by_seed[1]
    b1 = quantile_bins(first[1].select("npi", "uplift"), "uplift", "npi", bins).select(
        "npi", F.col("bin").alias(f"bin_{first[0]}")
    )
    b2 = quantile_bins(second[1].select("npi", "uplift"), "uplift", "npi", bins).select(
        "npi", F.col("bin").alias(f"bin_{second[0]}")
    )
    out = wide.join(b1, "npi", "left").join(b2, "npi", "left")
    return out.withColumn(
        "shift", F.abs(F.col(f"bin_{first[0]}") - F.col(f"bin_{second[0]}")).cast("int")
    ).select(
        "npi",
        *[f"uplift_{s}" for s in seeds],
        "spread",
        f"bin_{first[0]}",
        f"bin_{second[0]}",
        "shift",
    )


def stability_summary(stability: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Median shift, units moving 3 and 5 or more bins, spread, and area range."""
    counts = stability.agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("shift") >= 3).alias("n_shift3"),
        F.count_if(F.col("shift") >= 5).alias("n_shift5"),
        F.max("spread").alias("max_spread"),
    )
    meds = beside(
        exact_quantiles(stability, "shift", [0.5], "npi", ["median_shift"]),
        exact_quantiles(stability, "spread", [0.5], "npi", ["median_spread"]),
    )
    areas = verdicts.agg(F.min("area").alias("area_min"), F.max("area").alias("area_max"))
    row = beside(beside(counts, meds), areas)

    def share(c):
        return F.when(F.col("_n") > 0, F.col(c) / F.col("_n")).cast("double")

    return row.select(
        F.col("median_shift").cast("double"),
        "n_shift3",
        share("n_shift3").alias("share_shift3"),
        "n_shift5",
        share("n_shift5").alias("share_shift5"),
        F.col("median_spread").cast("double"),
        "max_spread",
        "area_min",
        "area_max",
    )


def review_table(
    panel: DataFrame,
    cohort: DataFrame,
    years: Sequence[int],
    stability: DataFrame,
    seeds: Sequence[int],
    prefix: str = "HCP",
) -> DataFrame:
    """Per cohort unit: pseudonym, post-period specialty and state, outcome per
    period, arm as yes/no, and seed stability. The raw key is dropped."""
    post = sorted(years)[-1]
    names = pseudonymize(cohort.select("npi"), "npi", prefix)
    attrs = attach_attributes(cohort, panel, post)
    units = panel.join(cohort.select("npi"), "npi", "left_semi")
    rx = pivot_periods(units, "rx_total", years)
    rx = rx.select("npi", *[F.col(f"rx_total_{y}").alias(f"rx_{y}") for y in years])
    first, second = seeds[0], seeds[1]
    out = (
        cohort.select("npi", F.when(F.col("treated") == 1, "yes").otherwise("no").alias("treated"))
        .join(names, "npi")
        .join(attrs, "npi", "left")
        .join(rx, "npi", "left")
        .join(stability, "npi", "left")
    )
    return out.select(
        "pseudonym",
        "specialty",
        "state",
        *[f"rx_{y}" for y in years],
        "treated",
        *[f"uplift_{s}" for s in seeds],
        "spread",
        f"bin_{first}",
        f"bin_{second}",
        "shift",
    )


def method_ladder(
    naive: DataFrame, effects: DataFrame, adjusted: DataFrame, verdict: DataFrame
) -> DataFrame:
    """Every effect estimate beside the population it was computed on."""
    clean = "two-period cohort"
    names = {
        "naive": "naive, clean sample",
        "psm": "propensity score matching",
        "did": "difference-in-differences",
        "psm_did": "PSM + DiD",
    }
    rows = naive.select(
        F.lit("all promoted vs all unpromoted").alias("method"),
        F.col("gap").alias("estimate"),
        F.lit("all post-year rows").alias("population"),
        F.lit(None).cast("boolean").alias("passes"),
    )
    label = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    rows = rows.unionByName(
        effects.select(
            label[F.col("estimate")].alias("method"),
            F.col("value").alias("estimate"),
            F.lit(clean).alias("population"),
            F.lit(None).cast("boolean").alias("passes"),
        )
    )
    rows = rows.unionByName(
        adjusted.select(
            F.lit("trend-adjusted").alias("method"),
            F.col("adjusted").alias("estimate"),
            F.lit("full-history cohort").alias("population"),
            F.lit(None).cast("boolean").alias("passes"),
        )
    )
    rows = rows.unionByName(
        verdict.select(
            F.lit("per-doctor uplift ranking").alias("method"),
            F.lit(None).cast("double").alias("estimate"),
            F.lit("full-history cohort").alias("population"),
            F.col("passes"),
        )
    )
    return rows
