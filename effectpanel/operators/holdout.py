"""Drawing a holdout experiment: territories in pairs, one of each pair without promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The lift that a drawn experiment is sized to detect.
HOLDOUT_LIFT = 0.10


def assign_territories(
    panel: DataFrame, last: int, n_per_arm: float | None, seed: int = 42, territory: str = "state"
) -> DataFrame:
    """An arm for every unit of the last year that has a territory.

    Territories next to each other in mean outcome form a pair. Pairs join in an order
    drawn from ``seed`` until both arms hold ``n_per_arm`` units; with None all join. In
    each joined pair a coin sends one territory to ``holdout`` and the other to
    ``promoted``; every other unit gets ``none``. Order and coin are hashes of seed and
    territories, so the draw repeats whatever the order of rows.
    """
    units = panel.where((F.col("year") == last) & F.col(territory).isNotNull() & F.col("rx_total").isNotNull())
    # One row per territory; the windows below run over these few rows only.
    places = units.groupBy(territory).agg(F.count("*").alias("n"), F.avg("rx_total").alias("mean"))
    ranked = places.withColumn("rank", F.row_number().over(Window.orderBy("mean", territory)))
    pairs = (
        ranked.groupBy(F.ceil(F.col("rank") / 2).cast("int").alias("pair"))
        .agg(F.sort_array(F.collect_list(F.struct("rank", F.col(territory).alias("place"), "n"))).alias("both"))
        .where(F.size("both") == 2)
    )
    names = [F.lit(seed), F.col("both")[0]["place"], F.col("both")[1]["place"]]
    first_out = F.pmod(F.xxhash64(F.lit("coin"), *names), F.lit(2)) == 0
    drawn = pairs.select(
        "pair",
        F.xxhash64(F.lit("order"), *names).alias("turn"),
        F.when(first_out, F.col("both")[0]).otherwise(F.col("both")[1]).alias("holdout"),
        F.when(first_out, F.col("both")[1]).otherwise(F.col("both")[0]).alias("promoted"),
    )
    before = Window.orderBy("turn", "pair").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.least(*[F.coalesce(F.sum(f"{arm}.n").over(before), F.lit(0)) for arm in ("holdout", "promoted")])
    joins = F.lit(True) if n_per_arm is None else smaller < F.lit(float(n_per_arm))
    arms = drawn.withColumn("joins", joins).select(
        "pair",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.col(f"{arm}.place").alias(territory),
                        F.when(F.col("joins"), F.lit(arm)).otherwise(F.lit("none")).alias("arm"),
                    )
                    for arm in ("holdout", "promoted")
                ]
            )
        ),
    )
    return units.select("npi", territory).join(arms, territory, "left").select(
        "npi", territory, "pair", F.coalesce("arm", F.lit("none")).alias("arm")
    )


def arm_report(assigned: DataFrame, panel: DataFrame, last: int) -> DataFrame:
    """Units and mean outcome of every arm in the last year, to see that the draw is balanced."""
    outcome = panel.where(F.col("year") == last).select("npi", "rx_total")
    return assigned.join(outcome, "npi").groupBy("arm").agg(F.count("*").alias("units"), F.avg("rx_total").alias("mean_rx"))
