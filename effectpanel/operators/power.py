"""Sizing and pricing of holdout experiments from the panel's outcome noise.

The core is one variance aggregate (:func:`outcome_noise`). With ``by``
columns, every segment is sized in the same job: the per-unit step groups by
unit, the second step by segment, and the lift grid is a literal array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# (z_{1-alpha/2} + z_{power})^2 * 2 with z-values rounded to two places
# (1.96 and 0.84), as used by the published sizing.
SIZE_CONSTANT = 15.68


def outcome_noise(
    panel: DataFrame, prev: int, last: int, by: Sequence[str] = ()
) -> DataFrame:
    """Level and change noise of the outcome in the last period, per group.

    Groups come from the unit's last-period row. ``sd_change`` uses units with
    rows in both of the last two periods.
    """
    per_unit = (
        panel.where(F.col("year").isin(prev, last))
        .groupBy("npi")
        .agg(
            F.max(F.col("year") == last).alias("_has_last"),
            F.max(F.col("year") == prev).alias("_has_prev"),
            F.max(F.when(F.col("year") == last, F.col("rx_total"))).alias("_y_last"),
            F.max(F.when(F.col("year") == prev, F.col("rx_total"))).alias("_y_prev"),
            *[F.max(F.when(F.col("year") == last, F.col(c))).alias(c) for c in by],
        )
        .where(F.col("_has_last"))
    )
    change = F.when(F.col("_has_prev"), F.col("_y_last") - F.col("_y_prev"))
    agg = per_unit.groupBy(*by).agg(
        F.count("*").alias("units"),
        F.avg("_y_last").alias("mean"),
        F.stddev_samp("_y_last").alias("sd_level"),
        F.stddev_samp(change).alias("sd_change"),
    )
    r = F.when(F.col("sd_level") != 0, F.col("sd_change") / F.col("sd_level"))
    return agg.select(
        *by,
        "units",
        "mean",
        "sd_level",
        "sd_change",
        (F.lit(1.0) - r).alias("noise_reduction"),
        (F.lit(1.0) - r * r).alias("sample_reduction"),
    )


def power_table(
    noise: DataFrame,
    lifts: Sequence[float] = (0.20, 0.10, 0.05, 0.025, 0.01),
    cluster: int = 8,
    icc: float = 0.05,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per group and lift: per-arm sample sizes on level and change, unrounded,
    with a cluster design effect; feasible when both arms fit in the units."""
    de = 1.0 + (cluster - 1) * icc
    grid = noise.select(
        *by,
        "units",
        "mean",
        "sd_level",
        "sd_change",
        F.explode(F.array(*[F.lit(float(x)) for x in lifts])).alias("lift"),
    )
    delta = F.col("mean") * F.col("lift")

    def size(sd):
        return F.when(delta != 0, F.lit(SIZE_CONSTANT) * sd * sd / (delta * delta) * F.lit(de))

    return grid.select(
        *by,
        "lift",
        delta.alias("delta"),
        F.lit(de).alias("design_effect"),
        size(F.col("sd_level")).alias("n_level"),
        size(F.col("sd_change")).alias("n_change"),
        F.coalesce(F.lit(2.0) * size(F.col("sd_change")) <= F.col("units"), F.lit(False)).alias(
            "feasible"
        ),
        "units",
        "mean",
        "sd_level",
        "sd_change",
    )


def holdout_cost(power: DataFrame, unit_value: float = 900.0, by: Sequence[str] = ()) -> DataFrame:
    """Feasible designs priced in forgone outcome and its value."""
    forgone = F.col("n_change") * F.col("delta")
    return power.where(F.col("feasible")).select(
        *by,
        "lift",
        "n_change",
        forgone.alias("forgone"),
        (forgone * F.lit(float(unit_value))).alias("cost"),
    )


def minimum_detectable_effect(costs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The smallest feasible lift on the grid, with its size and cost; no row
    for a group where nothing is feasible."""
    best = F.min_by(F.struct("lift", "n_change", "cost"), F.col("lift"))
    # A global aggregate of no rows still yields one row; drop it.
    out = costs.groupBy(*by).agg(best.alias("_best")).where(F.col("_best").isNotNull())
    return out.select(
        *by,
        F.col("_best.lift").alias("lift"),
        F.col("_best.n_change").alias("n_change"),
        F.col("_best.cost").alias("cost"),
    )


def experiment_sizing(power: DataFrame, unit_value: float = 900.0) -> DataFrame:
    """One row per lift with sizes, feasibility, cost and the minimum detectable flag."""
    forgone = F.when(F.col("feasible"), F.col("n_change") * F.col("delta"))
    # The grid has a handful of rows, so an unpartitioned window is harmless.
    smallest = F.min(F.when(F.col("feasible"), F.col("lift"))).over(Window.partitionBy())
    return power.select(
        "lift",
        "units",
        "mean",
        "sd_level",
        "sd_change",
        "n_level",
        "n_change",
        "feasible",
        forgone.alias("forgone"),
        (forgone * F.lit(float(unit_value))).alias("cost"),
        F.coalesce(F.col("lift") == smallest, F.lit(False)).alias("is_mde"),
    )


def territory_power(
    panel: DataFrame, prev: int, last: int, lifts: Sequence[float], territory: str = "state"
) -> DataFrame:
    """Sizes of a holdout randomised by whole territories, for outcome levels and changes.

    Cluster size and correlation within territories are measured: from the variance
    between territories (B) and within them (W), and the size ``m`` of an even-sized
    design with the same information, ``icc = (B - W) / (B + (m - 1) * W)``. Territories
    are those of the last period; units without one are left out. Undefined values are
    NULL and such designs not feasible. Each territory is summed up by size, mean and
    squares about its mean, so a third of all units in one territory is no burden.
    """
    at_last = F.col("year") == last
    units = (
        panel.where(F.col("year").isin(prev, last))
        .groupBy("npi")
        .agg(
            F.max(F.when(at_last, F.col(territory))).alias("territory"),
            F.max(F.when(at_last, F.col("rx_total"))).alias("level"),
            F.max(F.when(~at_last, F.col("rx_total"))).alias("before"),
        )
        .where(F.col("territory").isNotNull() & F.col("level").isNotNull())
        .withColumn("change", F.col("level") - F.col("before"))
    )
    measures = ("level", "change")
    moments = units.groupBy("territory").agg(
        *[
            F.struct(
                F.count(m).alias("n"), F.avg(m).alias("mean"), (F.var_pop(m) * F.count(m)).alias("squares")
            ).alias(m)
            for m in measures
        ]
    )
    # One row per territory and measure from here on.
    listed = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("of")) for m in measures])
    rows = moments.select(F.inline(listed)).select("measure", "of.*")
    held = rows.where(F.col("n") > 0)
    mean = held.groupBy("measure").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    apart = F.col("mean") - F.col("overall")
    totals = held.join(F.broadcast(mean), "measure").groupBy("measure", "overall").agg(
        F.sum("n").alias("units"),
        F.count("*").alias("territories"),
        F.sum(F.col("n") * F.col("n")).alias("n_squared"),
        F.sum(F.col("n") * apart * apart).alias("between"),
        F.sum("squares").alias("within"),
    )
    every = panel.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    level = mean.where(F.col("measure") == "level").agg(F.max("overall").alias("mean_level"))
    sized = every.join(F.broadcast(totals), "measure", "left").join(F.broadcast(level), how="cross")
    n, k = F.coalesce("units", F.lit(0)).cast("long"), F.coalesce("territories", F.lit(0)).cast("long")
    sized = sized.withColumns({"units": n, "territories": k})
    b = F.try_divide(F.col("between"), F.col("territories") - 1)
    w = F.try_divide(F.col("within"), F.col("units") - F.col("territories"))
    m = F.try_divide(F.col("units") - F.try_divide("n_squared", "units"), F.col("territories") - 1)
    sized = sized.withColumn("icc", F.try_divide(b - w, b + (m - 1) * w))
    sized = sized.withColumn("cluster_size", F.try_divide("units", "territories"))
    grown = F.when(F.col("icc").isNotNull(), 1 + (F.col("cluster_size") - 1) * F.greatest("icc", F.lit(0.0)))
    sized = sized.withColumn("design_effect", grown)
    variance = F.try_divide(F.col("between") + F.col("within"), F.col("units") - 1)
    sized = sized.withColumn("lift", F.explode(F.array(*map(F.lit, lifts))))
    delta = F.col("lift") * F.col("mean_level")
    size = SIZE_CONSTANT * F.try_divide(variance, delta * delta) * F.col("design_effect")
    return sized.withColumn("n_per_arm", size).select(
        "measure",
        "lift",
        "units",
        "territories",
        "cluster_size",
        "icc",
        "design_effect",
        "n_per_arm",
        F.coalesce(2 * F.col("n_per_arm") <= F.col("units"), F.lit(False)).alias("feasible"),
    )
