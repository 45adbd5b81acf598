"""Model features of each unit.

Models read one row per unit with all values in an array, beside a list of their
names. Reports read the long form, one row per unit and feature, in which a new
period or category level changes rows, not the schema; it is the same row exploded.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.operators.cohorts import COVARIATES, top_k_categories

# Category levels per feature table are few (top k plus OTHER); refuse more.
MAX_LEVELS = 1_000


def _levels(df: DataFrame, col: str) -> list[str]:
    rows = df.select(col).distinct().limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"too many levels in {col}")
    return sorted(r[0] for r in rows if r[0] is not None)


class Features(NamedTuple):
    """``rows`` holds ``npi`` and ``x``, an array of doubles in the order of ``names``."""

    names: list[str]
    rows: DataFrame

    def long(self) -> DataFrame:
        """One row per unit and feature."""
        named = F.arrays_zip(F.array(*map(F.lit, self.names)).alias("feature"), F.col("x").alias("value"))
        return self.rows.select("npi", F.inline(named)).toDF("npi", "feature", "value")


def _features(df: DataFrame, pairs: list[tuple[str, object]]) -> Features:
    return Features([n for n, _ in pairs], df.select("npi", F.array(*[v.cast("double") for _, v in pairs]).alias("x")))


def one_hot(group_col: str, levels: Sequence[str], prefix: str) -> list[tuple[str, object]]:
    """One 0/1 feature per observed level; no level is dropped."""
    return [(f"{prefix}={lv}", (F.col(group_col) == F.lit(lv)).cast("double")) for lv in levels]


def propensity_inputs(sample: DataFrame, k: int = 12, covariates: Sequence[str] = COVARIATES) -> Features:
    """Log-scaled covariates ``ln(1 + max(x, 0))`` and specialty indicators
    (top ``k`` specialties of the sample, the rest as OTHER)."""
    grouped = top_k_categories(sample, "specialty", k, out="specialty_group")
    levels = _levels(grouped, "specialty_group")

    def scaled(c):
        x = F.col(c)
        return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x))

    pairs = [(c, scaled(c)) for c in covariates] + one_hot("specialty_group", levels, "specialty")
    return _features(grouped, pairs)


def trajectory_inputs(
    panel: DataFrame,
    cohort: DataFrame,
    years: Sequence[int],
    k: int = 12,
    covariates: Sequence[str] = COVARIATES,
) -> Features:
    """Pre-period trajectory features of cohort units, with the post level as label.

    Last pre-period levels of the covariates; per adjacent pre-period pair
    ``growth_A_B = y_B - y_A`` and ``ratio_A_B = (y_B + 1) / (y_A + 1)``;
    ``first_rx``; specialty at the last pre-period, folded to the top ``k``
    cohort values and one-hot encoded; ``label`` is the post-period outcome.
    """
    years = sorted(set(years))
    post, pre_years = years[-1], years[:-1]
    last_pre = pre_years[-1]

    def at(y, c):
        return F.max(F.when(F.col("year") == y, F.col(c)))

    wide = (
        panel.where(F.col("year").isin(years))
        .join(cohort.select("npi"), "npi", "left_semi")
        .groupBy("npi")
        .agg(
            *[at(y, "rx_total").alias(f"_y{y}") for y in years],
            *[at(last_pre, c).alias(f"_c_{c}") for c in covariates],
            at(last_pre, "specialty").alias("specialty"),
        )
    )
    grouped = top_k_categories(wide, "specialty", k, out="specialty_group")
    levels = _levels(grouped, "specialty_group")
    pairs: list[tuple[str, object]] = [(c, F.col(f"_c_{c}")) for c in covariates]
    for a, b in zip(pre_years, pre_years[1:]):
        ya, yb = F.col(f"_y{a}"), F.col(f"_y{b}")
        pairs.append((f"growth_{a}_{b}", yb - ya))
        pairs.append((f"ratio_{a}_{b}", F.try_divide(yb + 1, ya + 1)))
    pairs.append(("first_rx", F.col(f"_y{years[0]}")))
    pairs += one_hot("specialty_group", levels, "specialty")
    pairs.append(("label", F.col(f"_y{post}")))
    return _features(grouped, pairs)


def propensity_features(sample: DataFrame, k: int = 12, covariates: Sequence[str] = COVARIATES) -> DataFrame:
    """:func:`propensity_inputs` in long form."""
    return propensity_inputs(sample, k, covariates).long()


def trajectory_features(
    panel: DataFrame, cohort: DataFrame, years: Sequence[int], k: int = 12, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """:func:`trajectory_inputs` in long form, the label among the features."""
    return trajectory_inputs(panel, cohort, years, k, covariates).long()
