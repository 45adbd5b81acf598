"""The promotion effect from propensity and outcome models together.

The estimate is right if either model is: the outcome models predict both arms for
every unit, and inverse propensity weights correct them by the errors seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectpanel.operators.features import Features
from effectpanel.operators.matching import fitted_propensity, standardized

ESTIMATES = ["model_effect", "effect", "std_error", "ci_low", "ci_high"]


def fit_ridge(data: DataFrame, cols: Sequence[str], target: str, by: str) -> dict[int, np.ndarray]:
    """For each value of ``by``, intercept and weights that minimise ``|w|^2`` plus squared errors.

    The intercept is free. One pass sums the products of columns in every task; only
    these sums, one small matrix per task and group, reach the Spark driver.
    """
    width = len(cols) + 2

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            rows = np.column_stack([np.ones(len(pdf)), pdf[[*cols, target]].to_numpy(dtype=float)])
            for group in pdf[by].unique():
                own = rows[(pdf[by] == group).to_numpy()]
                sums[group] = sums.get(group, 0) + own.T @ own
        if sums:
            yield pd.DataFrame({"of": list(sums), "products": [m.ravel().tolist() for m in sums.values()]})

    totals: dict[int, np.ndarray] = {}
    needed = data.select(by, *cols, target)
    for row in needed.mapInPandas(products, "of int, products array<double>").toLocalIterator():
        totals[row["of"]] = totals.get(row["of"], 0) + np.array(row["products"]).reshape(width, width)
    penalty = np.diag([0.0, *[1.0] * len(cols)])
    return {of: np.linalg.solve(m[:-1, :-1] + penalty, m[:-1, -1]) for of, m in totals.items()}


def doubly_robust(inputs: Features, sample: DataFrame, eps: float = 1e-6) -> DataFrame:
    """One row: arm sizes, the outcome models' effect, the doubly robust effect and its interval.

    ``sample`` has ``npi``, ``treated``, ``y_pre`` and ``y_post``. Without one of the
    arms the estimates are NULL.
    """
    units = sample.select("npi", F.col("treated").cast("int").alias("t"), (F.col("y_post") - F.col("y_pre")).alias("d"))
    sizes = [F.count_if(F.col("t") == 1).alias("n_treated"), F.count_if(F.col("t") == 0).alias("n_control")]
    if not all(units.agg(*sizes).first()):
        return units.agg(*sizes).select("*", *[F.lit(None).cast("double").alias(name) for name in ESTIMATES])
    data, cols = standardized(inputs, units)
    models = fit_ridge(data, cols, "d", "t")

    def predicted(arm: int) -> Column:
        total = F.lit(float(models[arm][0]))
        for name, weight in zip(cols, models[arm][1:], strict=True):
            total = total + F.lit(float(weight)) * F.col(name)
        return total

    ps = F.greatest(F.lit(eps), F.least(F.lit(1 - eps), fitted_propensity(data, cols)))
    scored = data.select("t", "d", ps.alias("p"), predicted(0).alias("m0"), predicted(1).alias("m1"))
    corrected = F.when(F.col("t") == 1, (F.col("d") - F.col("m1")) / F.col("p")).otherwise(
        -(F.col("d") - F.col("m0")) / (1 - F.col("p"))
    )
    modelled = F.col("m1") - F.col("m0")
    scores = scored.select("t", modelled.alias("modelled"), (modelled + corrected).alias("score"))
    effect = scores.agg(
        *sizes,
        F.avg("modelled").alias("model_effect"),
        F.avg("score").alias("effect"),
        (F.stddev_samp("score") / F.sqrt(F.count("*"))).alias("std_error"),
    )
    half = 1.96 * F.col("std_error")
    return effect.select("*", (F.col("effect") - half).alias("ci_low"), (F.col("effect") + half).alias("ci_high"))
