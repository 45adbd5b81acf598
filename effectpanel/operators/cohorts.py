"""Cohorts and unit-level lookups built from the panel.

Each cohort is one ``groupBy(npi)`` with conditional aggregates over the
periods it needs, so forming it costs a single shuffle of the (already
aggregated) panel, whatever the number of periods. The panel has one row per
unit and period, so counting rows counts periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.sources.landing import distinct_years

COVARIATES = ("rx_total", "rx_glp1", "rx_sglt2", "cost_total", "beneficiaries", "n_drugs")


def panel_years(panel: DataFrame) -> list[int]:
    """The periods present in the panel, ascending (a short list)."""
    return distinct_years(panel)


def last_two_years(years: Sequence[int]) -> tuple[int, int]:
    """(pre, post): the last period in the data and the one before it."""
    if len(years) < 2:
        raise ValueError(f"need at least two periods, got {list(years)}")
    return years[-2], years[-1]


def balanced_units(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Units with a panel row in every listed year (intersection of year sets)."""
    return (
        panel.where(F.col("year").isin(list(years)))
        .groupBy("npi")
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") == len(set(years)))
        .select("npi")
    )


def _at(year: int, col: str):
    return F.max(F.when(F.col("year") == year, F.col(col)))


def two_period_cohort(
    panel: DataFrame,
    pre: int,
    post: int,
    min_exposure: int = 1,
    covariates: Sequence[str] = COVARIATES,
) -> DataFrame:
    """Units seen in ``pre`` and ``post`` and unexposed in ``pre``.

    Treated (1) when exposed at least ``min_exposure`` times in ``post``,
    control (0) when not exposed in ``post``; units in between are left out.
    Covariates and specialty come from the ``pre`` row.
    """
    per_unit = (
        panel.where(F.col("year").isin(pre, post))
        .groupBy("npi")
        .agg(
            F.max(F.col("year") == pre).alias("_has_pre"),
            F.max(F.col("year") == post).alias("_has_post"),
            _at(pre, "pay_n").alias("_pay_pre"),
            _at(post, "pay_n").alias("_pay_post"),
            _at(pre, "specialty").alias("specialty"),
            *[_at(pre, c).alias(c) for c in covariates],
            _at(pre, "rx_total").alias("y_pre"),
            _at(post, "rx_total").alias("y_post"),
        )
    )
    kept = per_unit.where(
        F.col("_has_pre")
        & F.col("_has_post")
        & (F.col("_pay_pre") == 0)
        & ((F.col("_pay_post") >= min_exposure) | (F.col("_pay_post") == 0))
    )
    return kept.select(
        "npi",
        "specialty",
        F.when(F.col("_pay_post") >= min_exposure, 1).otherwise(0).cast("int").alias("treated"),
        *[F.col(c).cast("double").alias(c) for c in covariates],
        F.col("y_pre").cast("double"),
        F.col("y_post").cast("double"),
    )


def full_history_cohort(panel: DataFrame, years: Sequence[int], min_exposure: int = 1) -> DataFrame:
    """Units seen in every year and unexposed in every year before the last.

    Arms are set by the last year's exposure as in :func:`two_period_cohort`.
    """
    years = sorted(set(years))
    post = years[-1]
    pre_years = years[:-1]
    per_unit = (
        panel.where(F.col("year").isin(years))
        .groupBy("npi")
        .agg(
            F.count("*").alias("_n"),
            F.max(F.when(F.col("year").isin(pre_years), F.col("pay_n"))).alias("_pay_pre"),
            _at(post, "pay_n").alias("_pay_post"),
        )
    )
    pre_ok = (F.col("_pay_pre") == 0) if pre_years else F.lit(True)
    kept = per_unit.where(
        (F.col("_n") == len(years))
        & pre_ok
        & ((F.col("_pay_post") >= min_exposure) | (F.col("_pay_post") == 0))
    )
    return kept.select(
        "npi", F.when(F.col("_pay_post") >= min_exposure, 1).otherwise(0).cast("int").alias("treated")
    )


def attach_attributes(
    units: DataFrame,
    panel: DataFrame,
    year: int,
    columns: Sequence[str] = ("specialty", "state"),
    defaults: Sequence[str] = ("UNKNOWN", "--"),
) -> DataFrame:
    """Each unit's attributes on its panel row of ``year``; defaults when absent."""
    at_year = panel.where(F.col("year") == year).select("npi", *columns)
    joined = units.select("npi").join(at_year, "npi", "left")
    return joined.select(
        "npi", *[F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in zip(columns, defaults)]
    )


def top_k_categories(
    df: DataFrame, col: str, k: int = 12, out: str | None = None, other: str = "OTHER"
) -> DataFrame:
    """Keep the ``k`` most frequent values of ``col`` (ties by text); the rest,
    and NULL, become ``other``.

    The top-k table has at most ``k`` rows, so broadcasting it is safe at any
    input size.
    """
    out = out or f"{col}_group"
    top = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count("*").alias("_count"))
        .orderBy(F.desc("_count"), F.asc(col))
        .limit(k)
        .select(F.col(col).alias("_top"))
    )
    joined = df.join(F.broadcast(top), df[col] == top["_top"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_top"), F.lit(other))).drop("_top")
