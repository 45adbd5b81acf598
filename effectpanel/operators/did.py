"""Naive comparison and difference-in-differences.

Each estimator is a single global aggregate (conditional means), so it runs as
one partial-then-final aggregation with no data skew concerns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectpanel.functions.frames import beside


def _mean_if(cond, col: str):
    return F.avg(F.when(cond, F.col(col)))


def naive_gap(panel: DataFrame, post: int) -> DataFrame:
    """Over all rows of ``post``: exposed versus unexposed mean outcome."""
    exposed = F.col("pay_n") >= 1
    rows = panel.where(F.col("year") == post)
    agg = rows.agg(
        F.count_if(exposed).alias("n_exposed"),
        F.count_if(~exposed).alias("n_unexposed"),
        _mean_if(exposed, "rx_total").alias("mean_exposed"),
        _mean_if(~exposed, "rx_total").alias("mean_unexposed"),
    )
    return agg.select(
        "n_exposed",
        "n_unexposed",
        "mean_exposed",
        "mean_unexposed",
        (F.col("mean_exposed") - F.col("mean_unexposed")).alias("gap"),
        F.when(F.col("mean_unexposed") != 0, F.col("mean_exposed") / F.col("mean_unexposed"))
        .cast("double")
        .alias("ratio"),
    )


def baseline_gap(sample: DataFrame) -> DataFrame:
    """Arm sizes and pre-period means of the analysis sample."""
    t = F.col("treated") == 1
    agg = sample.agg(
        F.count_if(t).alias("n_treated"),
        F.count_if(~t).alias("n_control"),
        _mean_if(t, "y_pre").alias("pre_treated"),
        _mean_if(~t, "y_pre").alias("pre_control"),
    )
    return agg.withColumn("gap", F.col("pre_treated") - F.col("pre_control"))


def diff_in_diff(sample: DataFrame) -> DataFrame:
    """Four cell means, each arm's change and the difference of changes."""
    t = F.col("treated") == 1
    agg = sample.agg(
        _mean_if(t, "y_pre").alias("pre_treated"),
        _mean_if(t, "y_post").alias("post_treated"),
        _mean_if(~t, "y_pre").alias("pre_control"),
        _mean_if(~t, "y_post").alias("post_control"),
    )
    return (
        agg.withColumn("change_treated", F.col("post_treated") - F.col("pre_treated"))
        .withColumn("change_control", F.col("post_control") - F.col("pre_control"))
        .withColumn("did", F.col("change_treated") - F.col("change_control"))
    )


def did_by_threshold(panel: DataFrame, years: Sequence[int], thresholds: Sequence[int]) -> DataFrame:
    """Arm sizes and difference-in-differences at several exposure thresholds.

    At each threshold, treated units have at least so many exposures in the last
    year and controls none. ``n_treated``, ``n_control`` and ``did`` are of the units
    seen in the last two years and unexposed in the first of them; ``fh_treated``,
    ``fh_control`` and ``real`` of those seen in every year and unexposed before
    the last. All thresholds share one shuffle of the panel.
    """
    pre, post = sorted(set(years))[-2:]
    year, exposures = F.col("year"), F.col("pay_n")
    units = (
        panel.where(year.isin(list(years)))
        .groupBy("npi")
        .agg(
            F.count("*").alias("n_years"),
            F.max(F.when(year == pre, exposures)).alias("pay_pre"),
            F.max(F.when(year < post, exposures)).alias("pay_before"),
            F.max(F.when(year == post, exposures)).alias("pay_post"),
            F.max(F.when(year == pre, F.col("rx_total"))).alias("y_pre"),
            F.max(F.when(year == post, F.col("rx_total"))).alias("y_post"),
        )
        .where("pay_pre = 0")
    )
    always = (F.col("n_years") == len(set(years))) & (F.col("pay_before") == 0)
    control = F.col("pay_post") == 0

    def change(arm: Column) -> Column:
        return _mean_if(arm, "y_post") - _mean_if(arm, "y_pre")

    rows = []
    for least in thresholds:
        treated = F.col("pay_post") >= least
        rows.append(
            F.struct(
                F.lit(least).cast("int").alias("min_exposure"),
                F.count_if(treated).alias("n_treated"),
                F.count_if(control).alias("n_control"),
                (change(treated) - change(control)).alias("did"),
                F.count_if(always & treated).alias("fh_treated"),
                F.count_if(always & control).alias("fh_control"),
                (change(always & treated) - change(always & control)).alias("real"),
            )
        )
    return units.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def diff_in_diff_by(sample: DataFrame, by: str) -> DataFrame:
    """The difference-in-differences of each segment of the sample.

    One row per value of ``by`` (NULL is its own segment): arm sizes, the
    four cell means, each arm's change and their difference, which is NULL
    when the segment lacks an arm. One grouped aggregate with map-side
    partial aggregation, so a segment holding a third of the units costs one
    partial row per task.
    """
    t = F.col("treated") == 1
    agg = sample.groupBy(by).agg(
        F.count_if(t).alias("n_treated"),
        F.count_if(~t).alias("n_control"),
        _mean_if(t, "y_pre").alias("pre_treated"),
        _mean_if(t, "y_post").alias("post_treated"),
        _mean_if(~t, "y_pre").alias("pre_control"),
        _mean_if(~t, "y_post").alias("post_control"),
    )
    return (
        agg.withColumn("change_treated", F.col("post_treated") - F.col("pre_treated"))
        .withColumn("change_control", F.col("post_control") - F.col("pre_control"))
        .withColumn("did", F.col("change_treated") - F.col("change_control"))
    )


def selection_share(naive: DataFrame, did: DataFrame) -> DataFrame:
    """Share of the naive gap that survives DiD, and the share due to selection."""
    both = beside(naive.select(F.col("gap").alias("naive_gap")), did.select("did"))
    share = F.when(F.col("naive_gap") != 0, F.col("did") / F.col("naive_gap")).cast("double")
    return both.select(
        "naive_gap",
        "did",
        share.alias("effect_share"),
        (F.lit(1.0) - share).alias("selection_share"),
    )


# Post-period exposure bands: (lowest count, highest count or None, label).
DOSE_BANDS = ((1, 1, "1"), (2, 4, "2-4"), (5, None, "5+"))


def dose_response(panel: DataFrame, pre: int, post: int, bands=DOSE_BANDS) -> DataFrame:
    """Difference-in-differences of each post-period exposure band against the
    unexposed, on units seen in both periods and unexposed in ``pre``.

    One row per band with units: size, pre and post means, change, the
    control change and their difference. One grouped aggregate per unit, then
    one global aggregate with a conditional mean per band.
    """
    per_unit = (
        panel.where(F.col("year").isin(pre, post))
        .groupBy("npi")
        .agg(
            F.max(F.when(F.col("year") == pre, F.col("pay_n"))).alias("_pay_pre"),
            F.max(F.when(F.col("year") == post, F.col("pay_n"))).alias("_pay_post"),
            F.max(F.when(F.col("year") == pre, F.col("rx_total"))).alias("y_pre"),
            F.max(F.when(F.col("year") == post, F.col("rx_total"))).alias("y_post"),
        )
        .where((F.col("_pay_pre") == 0) & F.col("_pay_post").isNotNull())
    )
    control = F.col("_pay_post") == 0
    aggs = [
        _mean_if(control, "y_post").alias("_c_post"),
        _mean_if(control, "y_pre").alias("_c_pre"),
    ]
    for i, (low, high, _) in enumerate(bands):
        inside = F.col("_pay_post") >= low
        if high is not None:
            inside = inside & (F.col("_pay_post") <= high)
        aggs += [
            F.count_if(inside).alias(f"_n{i}"),
            _mean_if(inside, "y_pre").alias(f"_pre{i}"),
            _mean_if(inside, "y_post").alias(f"_post{i}"),
        ]
    row = per_unit.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("band"),
                F.lit(low).cast("int").alias("min_payments"),
                F.col(f"_n{i}").alias("units"),
                F.col(f"_pre{i}").alias("pre_mean"),
                F.col(f"_post{i}").alias("post_mean"),
            )
            for i, (low, _, label) in enumerate(bands)
        ]
    )
    out = row.select(F.explode(rows).alias("b"), (F.col("_c_post") - F.col("_c_pre")).alias("control_change"))
    change = F.col("b.post_mean") - F.col("b.pre_mean")
    return out.where(F.col("b.units") > 0).select(
        "b.band",
        "b.min_payments",
        "b.units",
        "b.pre_mean",
        "b.post_mean",
        change.alias("change"),
        "control_change",
        (change - F.col("control_change")).alias("did"),
    )


def fixed_effects(panel: DataFrame, cohort: DataFrame, years: Sequence[int]) -> DataFrame:
    """The effect in a regression of the outcome on unit effects, year effects and treatment.

    Treatment is 1 for treated units in the last year. Cohort units have a row in
    every year, and for such a panel least squares has a closed form: with ``d`` a
    unit's last outcome minus its mean outcome, the effect is the arms' difference in
    mean ``d`` over ``1 - 1/years``, and the variance clustered by unit is the sum of
    the arms' population variances of ``d`` over their sizes, on the same scale. So one
    pass over the panel is enough. Returns sizes, effect, standard error and the 95%
    interval; these four are NULL with an empty arm or a single year.
    """
    last, span = max(years), len(set(years))
    units = (
        panel.where(F.col("year").isin(list(years)))
        .join(cohort, "npi")
        .groupBy("npi", "treated")
        .agg((F.max(F.when(F.col("year") == last, F.col("rx_total"))) - F.avg("rx_total")).alias("d"))
    )
    t, c = F.col("treated") == 1, F.col("treated") == 0
    arms = units.agg(
        F.count("*").alias("n_units"),
        F.count_if(t).alias("n_treated"),
        F.count_if(c).alias("n_control"),
        (F.avg(F.when(t, F.col("d"))) - F.avg(F.when(c, F.col("d")))).alias("gap"),
        F.var_pop(F.when(t, F.col("d"))).alias("var_t"),
        F.var_pop(F.when(c, F.col("d"))).alias("var_c"),
    )
    scale = F.lit(1.0 - 1.0 / span if span > 1 else None).cast("double")
    variance = F.try_divide("var_t", "n_treated") + F.try_divide("var_c", "n_control")
    fitted = arms.select(
        "n_units",
        "n_treated",
        (F.col("n_units") * span).cast("long").alias("n_rows"),
        (F.col("gap") / scale).alias("effect"),
        (F.sqrt(variance) / scale).alias("std_error"),
    )
    margin = 1.96 * F.col("std_error")
    return fitted.select("*", (F.col("effect") - margin).alias("ci_low"), (F.col("effect") + margin).alias("ci_high"))
