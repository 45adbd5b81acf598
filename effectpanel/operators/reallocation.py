"""Moving promotion to the units with most predicted uplift, at the same number promoted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.operators.ranking import global_rank, quantile_bins


def plan_promotion(scores: DataFrame, volumes: DataFrame, bins: int = 10) -> DataFrame:
    """Each unit's volume ``decile`` and whether it is ``planned``.

    ``scores`` has ``npi``, the arm ``t`` and ``uplift``; ``volumes`` has ``npi``, ``volume``
    and ``contacts``. As many units are planned as are treated now: those with the
    highest uplift, ties by key.
    """
    treated = scores.agg(F.count_if(F.col("t") == 1)).first()[0]
    units = scores.select("npi", "t", "uplift").join(volumes, "npi")
    ranked = global_rank(units, [F.col("uplift").desc(), F.col("npi").asc()], "place", "_size").drop("_size")
    planned = ranked.withColumn("planned", F.col("place") <= treated).drop("place")
    return quantile_bins(planned, "volume", "npi", bins, "decile").drop("rank", "_n")


def price_plan(plan: DataFrame, unit_value: float = 900.0) -> DataFrame:
    """Per volume decile: who is promoted now and by the plan, and what the move is worth."""
    now, then = F.col("t") == 1, F.col("planned")

    def uplift_of(units):
        return F.coalesce(F.sum(F.when(units, F.col("uplift"))), F.lit(0.0))

    priced = plan.groupBy("decile").agg(
        F.count("*").alias("units"),
        F.count_if(now).alias("promoted_now"),
        F.coalesce(F.sum("contacts"), F.lit(0)).cast("long").alias("contacts"),
        F.count_if(then).alias("promoted_plan"),
        F.avg("uplift").alias("mean_uplift"),
        (uplift_of(then) - uplift_of(now)).alias("extra_rx"),
    )
    return priced.withColumn("extra_value", F.col("extra_rx") * F.lit(float(unit_value)))
