"""Propensity score matching: scores, overlap, nearest-neighbour pairs, balance
and the matched effect estimates.

Evaluation operators accept any score column, so learned and fixed scores
share one code path. Pairs are formed with a nearest as-of join built from
range partitions and windows: no band join (which grows quadratically with the
caliper) and no single-task window. A control reused by many treated units is
handled by weighting it by its pair count instead of joining it once per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectpanel.functions.frames import beside
from effectpanel.operators.features import Features
from effectpanel.operators.ranking import exact_quantiles
from effectpanel.sources.store import shared_root

# -- scores -----------------------------------------------------------------


def logistic(logit):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def clipped_logit(ps, eps: float = 1e-6):
    p = F.least(F.greatest(ps, F.lit(eps)), F.lit(1.0 - eps))
    return F.log(p / (F.lit(1.0) - p))


def score_distribution(scored: DataFrame) -> DataFrame:
    """Per arm present: size, minimum, quartiles and maximum of ``ps``."""
    out = None
    arms = [r[0] for r in scored.select("t").distinct().where(F.col("t").isNotNull()).collect()]
    for arm in sorted(arms):
        rows = scored.where(F.col("t") == arm)
        q = exact_quantiles(rows, "ps", [0.0, 0.25, 0.5, 0.75, 1.0], "npi",
                            ["min", "q25", "median", "q75", "max"])
        one = beside(rows.agg(F.count("*").alias("n")), q).select(
            F.lit(arm).cast("int").alias("t"), "n", "min", "q25", "median", "q75", "max"
        )
        out = one if out is None else out.unionByName(one)
    if out is None:
        return scored.sparkSession.createDataFrame(
            [], "t int, n bigint, min double, q25 double, median double, q75 double, max double"
        )
    return out


def common_support(scored: DataFrame) -> DataFrame:
    """The overlap of the arms' score ranges and an inclusive on-support flag."""
    t = F.col("t") == 1
    c = F.col("t") == 0
    bounds = scored.agg(
        F.min(F.when(t, F.col("ps"))).alias("_min_t"),
        F.min(F.when(c, F.col("ps"))).alias("_min_c"),
        F.max(F.when(t, F.col("ps"))).alias("_max_t"),
        F.max(F.when(c, F.col("ps"))).alias("_max_c"),
    )
    both = F.col("_min_t").isNotNull() & F.col("_min_c").isNotNull()
    bounds = bounds.select(
        F.when(both, F.greatest("_min_t", "_min_c")).alias("low"),
        F.when(both, F.least("_max_t", "_max_c")).alias("high"),
    )
    joined = scored.join(F.broadcast(bounds), how="cross")
    return joined.withColumn(
        "on_support",
        F.coalesce((F.col("ps") >= F.col("low")) & (F.col("ps") <= F.col("high")), F.lit(False)),
    )


def caliper(scored: DataFrame, caliper_sd: float = 0.2) -> DataFrame:
    """``caliper_sd`` times the population SD of the logit over all units."""
    return scored.agg((F.lit(caliper_sd) * F.stddev_pop("logit")).alias("caliper"))


def nearest_controls(supported: DataFrame) -> DataFrame:
    """For each on-support treated unit, its nearest on-support control by logit.

    Controls are first reduced to the smallest key per distinct logit, then
    treated units and controls are range-partitioned together by logit. Inside
    a partition the last control at or below, and the first control above,
    are carried to each treated unit by windows that end at the current row.
    A partition without such a control takes it from a small table holding
    the edge controls of every partition. Equal distances go to the smaller
    control key.
    """
    shared_root(supported.sparkSession)
    on = supported.where(F.col("on_support"))
    controls = (
        on.where(F.col("t") == 0)
        .groupBy("logit")
        .agg(F.min("npi").alias("cnpi"))
        .select("logit", F.lit(0).alias("_kind"), F.col("cnpi").alias("_key"), "cnpi")
    )
    treated = on.where(F.col("t") == 1).select(
        "logit", F.lit(1).alias("_kind"), F.col("npi").alias("_key"), F.lit(None).cast("string").alias("cnpi")
    )
    both = controls.unionByName(treated)
    order = [F.col("logit").asc(), F.col("_kind").asc(), F.col("_key").asc()]
    parted = both.repartitionByRange(*order).withColumn("_b", F.spark_partition_id())
    ctrl = F.when(F.col("_kind") == 0, F.struct(F.col("logit").alias("l"), F.col("cnpi").alias("k")))
    up = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    down = (
        Window.partitionBy("_b")
        .orderBy(F.col("logit").desc(), F.col("_kind").desc(), F.col("_key").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carried = parted.select(
        "_b",
        "_kind",
        "_key",
        "logit",
        F.last(ctrl, ignorenulls=True).over(up).alias("_below"),
        F.last(ctrl, ignorenulls=True).over(down).alias("_above"),
    ).checkpoint(eager=True)
    # Edge controls of each partition: one row per range partition.
    edges = carried.where(F.col("_kind") == 0).groupBy("_b").agg(
        F.max(F.struct(F.col("logit").alias("l"), F.col("_key").alias("k"))).alias("_hi"),
        F.min(F.struct(F.col("logit").alias("l"), F.col("_key").alias("k"))).alias("_lo"),
    )
    prev_w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    next_w = Window.orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    parts = carried.select("_b").distinct().join(edges, "_b", "left")
    parts = parts.select(
        "_b",
        F.last("_hi", ignorenulls=True).over(prev_w).alias("_prev"),
        F.first("_lo", ignorenulls=True).over(next_w).alias("_next"),
    )
    t_rows = carried.where(F.col("_kind") == 1).join(F.broadcast(parts), "_b")
    below = F.coalesce(F.col("_below"), F.col("_prev"))
    above = F.coalesce(F.col("_above"), F.col("_next"))
    d_below = F.col("logit") - below.getField("l")
    d_above = above.getField("l") - F.col("logit")
    pick_below = above.isNull() | (
        below.isNotNull()
        & ((d_below < d_above) | ((d_below == d_above) & (below.getField("k") < above.getField("k"))))
    )
    chosen = F.when(pick_below, below).otherwise(above)
    return t_rows.select(
        F.col("_key").alias("treated_npi"),
        chosen.getField("k").alias("control_npi"),
        F.abs(F.col("logit") - chosen.getField("l")).alias("distance"),
    ).where(F.col("control_npi").isNotNull())


def caliper_match(supported: DataFrame, caliper_sd: float = 0.2) -> DataFrame:
    """Nearest on-support control with replacement, kept within the caliper."""
    cal = caliper(supported, caliper_sd)
    pairs = nearest_controls(supported).join(F.broadcast(cal), how="cross")
    return pairs.where(F.col("distance") <= F.col("caliper")).select(
        "treated_npi", "control_npi", "distance"
    )


def match_summary(supported: DataFrame, pairs: DataFrame, caliper_sd: float = 0.2) -> DataFrame:
    on_t = supported.agg(
        F.count_if(F.col("on_support") & (F.col("t") == 1)).alias("on_support_treated")
    )
    matched = pairs.agg(
        F.count("*").alias("matched"), F.count_distinct("control_npi").alias("n_controls_used")
    )
    row = beside(beside(caliper(supported, caliper_sd), on_t), matched)
    return row.select(
        "caliper",
        "on_support_treated",
        "matched",
        (F.col("on_support_treated") - F.col("matched")).alias("discarded"),
        (F.col("matched") / F.greatest(F.col("on_support_treated"), F.lit(1))).cast("double").alias(
            "match_rate"
        ),
        "n_controls_used",
    )


# -- balance -------------------------------------------------------------------


def _smd(mt, mc, vt, vc):
    denom = F.sqrt((vt + vc) / F.lit(2.0))
    return F.when(denom == 0, F.lit(0.0)).otherwise((mt - mc) / denom)


def matched_weights(pairs: DataFrame) -> DataFrame:
    """(npi, t, w): how many times each unit appears among matched rows."""
    t_rows = pairs.groupBy(F.col("treated_npi").alias("npi")).agg(F.count("*").alias("w"))
    c_rows = pairs.groupBy(F.col("control_npi").alias("npi")).agg(F.count("*").alias("w"))
    return t_rows.withColumn("t", F.lit(1)).unionByName(c_rows.withColumn("t", F.lit(0)))


def _variance(x: Column) -> Column:
    """Sample variance, exactly 0 for a constant and NULL for fewer than two values."""
    return F.when((F.count(x) > 1) & (F.min(x) == F.max(x)), 0.0).otherwise(F.var_samp(x))


def covariate_balance(features: DataFrame, arms: DataFrame, pairs: DataFrame) -> DataFrame:
    """Standardised mean differences per feature, before and after matching.

    ``features`` is long (npi, feature, value); ``arms`` is (npi, t). After
    matching each pair contributes its treated unit and its control, a reused
    control once per pair; this is computed with pair-count weights.
    """
    t = F.col("t") == 1
    c = F.col("t") == 0
    before = (
        features.join(arms.select("npi", "t"), "npi")
        .groupBy("feature")
        .agg(
            F.avg(F.when(t, F.col("value"))).alias("mt"),
            F.avg(F.when(c, F.col("value"))).alias("mc"),
            _variance(F.when(t, F.col("value"))).alias("vt"),
            _variance(F.when(c, F.col("value"))).alias("vc"),
        )
        .select("feature", _smd(F.col("mt"), F.col("mc"), F.col("vt"), F.col("vc")).alias("smd_before"))
    )
    w = matched_weights(pairs)
    # Squares are summed about each feature's mean, so that large values keep their digits.
    # One row per feature, so the means are broadcast.
    means = features.groupBy("feature").agg(F.avg("value").alias("middle"))
    x = F.col("value") - F.col("middle")
    wx = F.col("w") * x
    stats = (
        features.where(F.col("value").isNotNull())
        .join(F.broadcast(means), "feature")
        .join(w, "npi")
        .groupBy("feature")
        .agg(
            F.sum(F.when(t, F.col("w"))).alias("nt"),
            F.sum(F.when(c, F.col("w"))).alias("nc"),
            F.sum(F.when(t, wx)).alias("st"),
            F.sum(F.when(c, wx)).alias("sc"),
            F.sum(F.when(t, wx * x)).alias("qt"),
            F.sum(F.when(c, wx * x)).alias("qc"),
            (F.min(F.when(t, x)) == F.max(F.when(t, x))).alias("same_t"),
            (F.min(F.when(c, x)) == F.max(F.when(c, x))).alias("same_c"),
        )
    )

    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    def var(q, s, n, same):
        return F.when(
            F.col(n) > 1,
            F.when(F.col(same), 0.0).otherwise(
                F.greatest(F.lit(0.0), (F.col(q) - F.col(s) * F.col(s) / F.col(n)) / (F.col(n) - 1))
            ),
        )

    after = stats.select(
        "feature",
        _smd(
            mean("st", "nt"),
            mean("sc", "nc"),
            var("qt", "st", "nt", "same_t"),
            var("qc", "sc", "nc", "same_c"),
        ).alias("smd_after"),
    )
    return before.join(after, "feature", "left").select("feature", "smd_before", "smd_after")


def balance_report(balance: DataFrame, limit: float = 0.10, top: int = 9) -> DataFrame:
    """Absolute SMDs, which improved, which exceed the limit, and the worst
    features before matching. The feature table is small (one row per feature)."""
    ab, aa = F.abs(F.col("smd_before")), F.abs(F.col("smd_after"))
    w = Window.orderBy(F.col("abs_before").desc_nulls_last(), F.col("feature").asc())
    return (
        balance.select("feature", ab.alias("abs_before"), aa.alias("abs_after"))
        .withColumn("improved", F.coalesce(F.col("abs_after") < F.col("abs_before"), F.lit(False)))
        .withColumn("over_before", F.coalesce(F.col("abs_before") > limit, F.lit(False)))
        .withColumn("over_after", F.coalesce(F.col("abs_after") > limit, F.lit(False)))
        .withColumn("rank_before", F.row_number().over(w).cast("int"))
        .withColumn("top", F.col("rank_before") <= top)
    )


# -- effects ---------------------------------------------------------------------


def matched_effects(sample: DataFrame, pairs: DataFrame) -> DataFrame:
    """Clean naive gap, matched gap, DiD and matched DiD, each with its share
    of the naive gap. Pair means are sums over pairs, with each control's
    contribution weighted by its pair count."""
    t = F.col("treated") == 1
    c = F.col("treated") == 0
    change = F.col("y_post") - F.col("y_pre")
    cells = sample.agg(
        F.avg(F.when(t, F.col("y_post"))).alias("mt_post"),
        F.avg(F.when(c, F.col("y_post"))).alias("mc_post"),
        F.avg(F.when(t, change)).alias("mt_change"),
        F.avg(F.when(c, change)).alias("mc_change"),
    )
    w = matched_weights(pairs)
    sums = (
        w.join(sample.select("npi", "y_post", change.alias("chg")), "npi")
        .agg(
            F.sum(F.when(F.col("t") == 1, F.col("w"))).alias("n_pairs"),
            F.sum(F.when(F.col("t") == 1, F.col("w") * F.col("y_post"))).alias("st_post"),
            F.sum(F.when(F.col("t") == 0, F.col("w") * F.col("y_post"))).alias("sc_post"),
            F.sum(F.when(F.col("t") == 1, F.col("w") * F.col("chg"))).alias("st_chg"),
            F.sum(F.when(F.col("t") == 0, F.col("w") * F.col("chg"))).alias("sc_chg"),
        )
    )
    row = beside(cells, sums)
    has_pairs = F.col("n_pairs") > 0
    naive = F.col("mt_post") - F.col("mc_post")
    psm = F.when(has_pairs, (F.col("st_post") - F.col("sc_post")) / F.col("n_pairs"))
    dd = F.col("mt_change") - F.col("mc_change")
    psm_did = F.when(has_pairs, (F.col("st_chg") - F.col("sc_chg")) / F.col("n_pairs"))
    values = row.select(
        F.explode(
            F.array(
                F.struct(F.lit("naive").alias("estimate"), naive.alias("value")),
                F.struct(F.lit("psm").alias("estimate"), psm.alias("value")),
                F.struct(F.lit("did").alias("estimate"), dd.alias("value")),
                F.struct(F.lit("psm_did").alias("estimate"), psm_did.alias("value")),
            )
        ).alias("e"),
        naive.alias("_naive"),
    )
    return values.select(
        F.col("e.estimate").alias("estimate"),
        F.col("e.value").cast("double").alias("value"),
        F.when(F.col("_naive") != 0, F.col("e.value") / F.col("_naive")).cast("double").alias("share"),
    )


def propensity_weights(supported: DataFrame, eps: float = 1e-6) -> DataFrame:
    """Units on support with the inverse of their own arm's propensity as weight ``w``."""
    p = F.least(F.greatest("ps", F.lit(eps)), F.lit(1.0 - eps))
    return supported.where("on_support").select("npi", "t", (1.0 / F.when(F.col("t") == 1, p).otherwise(1.0 - p)).alias("w"))


def weighted_effects(sample: DataFrame, supported: DataFrame) -> DataFrame:
    """Gap and difference-in-differences of the arms weighted by inverse propensity, with
    the units on support. Both are NULL if an arm has none there."""
    sizes = supported.agg(F.count("*").alias("units"), F.count_if("on_support").alias("on_support"))
    change = F.col("y_post") - F.col("y_pre")

    def mean(y: Column, arm: int) -> Column:
        own = F.col("t") == arm
        return F.sum(F.when(own, F.col("w") * y)) / F.sum(F.when(own, F.col("w")))

    effects = propensity_weights(supported).join(sample.select("npi", "y_pre", "y_post"), "npi").agg(
        F.count_if(F.col("t") == 1).alias("n_treated"),
        F.count_if(F.col("t") == 0).alias("n_control"),
        (mean(F.col("y_post"), 1) - mean(F.col("y_post"), 0)).alias("weighted_gap"),
        (mean(change, 1) - mean(change, 0)).alias("weighted_did"),
    )
    share = F.try_divide("on_support", "units").alias("support_share")
    names = ["n_treated", "n_control", "weighted_gap", "weighted_did"]
    return beside(sizes, effects).select("units", "on_support", share, *names)


def weighted_balance(inputs: Features, supported: DataFrame) -> DataFrame:
    """Standardised mean differences per feature over all units, and over weighted ones on support."""
    weights = propensity_weights(supported).select("npi", "w")
    units = supported.select("npi", "t").join(weights, "npi", "left")
    values = inputs.long().join(units, "npi").where(F.col("value").isNotNull())

    def difference(w: Column) -> Column:
        moments = []
        for arm in (1, 0):
            own = F.when(F.col("t") == arm, w)
            mean = F.sum(own * F.col("value")) / F.sum(own)
            moments.append((mean, F.sum(own * F.col("value") * F.col("value")) / F.sum(own) - mean * mean))
        (mean_t, var_t), (mean_c, var_c) = moments
        return _smd(mean_t, mean_c, F.greatest(var_t, F.lit(0.0)), F.greatest(var_c, F.lit(0.0)))

    return values.groupBy("feature").agg(
        difference(F.lit(1.0)).alias("smd_before"), difference(F.col("w")).alias("smd_after")
    )


# -- the propensity model ------------------------------------------------------------


def to_wide(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """Long (npi, feature, value) to one row per unit with a column per feature."""
    return features.groupBy("npi").agg(
        *[F.max(F.when(F.col("feature") == n, F.col("value"))).alias(f"f{i}") for i, n in enumerate(names)]
    )


def feature_names(features: DataFrame, limit: int = 10_000) -> list[str]:
    """The feature names of a long feature table (a short list)."""
    rows = features.select("feature").distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("too many features")
    return sorted(r[0] for r in rows)


def fit_logistic(
    data: DataFrame, cols: Sequence[str], label: str, c: float = 1.0, max_iter: int = 50, tol: float = 1e-10
) -> tuple[float, list[float]]:
    """Minimise ``0.5 |w|^2 + C * sum(log-loss)`` (free intercept) by Newton steps.

    Each step is one distributed pass: every task sums the gradient and the
    (p+1) x (p+1) Hessian of its rows with vectorised numpy and emits a
    single row, so only one small row per partition reaches the driver,
    where the linear system is solved. A step that raises the objective is
    halved. The objective is strictly convex, so the steps converge to its
    unique optimum in a few passes; an error is raised if they do not.
    """
    import numpy as np

    p = len(cols)
    penalty = np.eye(p + 1)
    penalty[0, 0] = 0.0
    rows = data.select(*[F.col(x).cast("double") for x in cols], F.col(label).cast("double").alias("_y"))
    # Tasks hold one batch at a time, so there need be no more of them than cores.
    rows = rows.coalesce(data.sparkSession.sparkContext.defaultParallelism)
    out_schema = "loss double, grad array<double>, hess array<double>"

    def partial_sums(beta):
        def run(batches):
            import pandas as pd

            grad = np.zeros(p + 1)
            hess = np.zeros((p + 1, p + 1))
            loss = 0.0
            for pdf in batches:
                x = np.column_stack([np.ones(len(pdf)), pdf[list(cols)].to_numpy(dtype=float)])
                score, y = x @ beta, pdf["_y"].to_numpy(dtype=float)
                prob = 1.0 / (1.0 + np.exp(-score))
                loss += float(np.sum(np.logaddexp(0.0, score) - y * score))
                grad += x.T @ (prob - y)
                hess += (x * (prob * (1.0 - prob))[:, None]).T @ x
            yield pd.DataFrame({"loss": [loss], "grad": [grad.tolist()], "hess": [hess.ravel().tolist()]})

        return run

    b, step, least = np.zeros(p + 1), np.zeros(p + 1), np.inf
    for _ in range(max_iter):
        parts = rows.mapInPandas(partial_sums(b.copy()), out_schema).collect()
        loss = c * sum(r["loss"] for r in parts) + 0.5 * b @ penalty @ b
        if loss > least * (1 + 1e-12):
            step = step / 2
            b = b + step
            continue
        least = loss
        grad = c * np.sum([np.array(r["grad"]) for r in parts], axis=0) + penalty @ b
        hess = c * np.sum([np.array(r["hess"]).reshape(p + 1, p + 1) for r in parts], axis=0) + penalty
        step = np.linalg.solve(hess, grad)
        b = b - step
        if float(np.max(np.abs(step))) < tol:
            return float(b[0]), [float(v) for v in b[1:]]
    raise RuntimeError(f"the logistic model did not converge in {max_iter} steps")


def standardized(inputs: Features, units: DataFrame) -> tuple[DataFrame, list[str]]:
    """``units`` with a column for every feature, and these columns' names.

    Features are standardised over all units (population SD; a constant feature
    becomes 0). ``units`` has ``npi`` and the arm ``t``; both arms must occur.
    """
    cols = [f"f{i}" for i in range(len(inputs.names))]
    wide = inputs.rows.join(units, "npi").select(
        *units.columns, *[F.col("x")[i].alias(name) for i, name in enumerate(cols)]
    )
    wide = wide.cache()
    stats = wide.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("t") == 1).alias("treated"),
        *[F.avg(name).alias(f"mean_{name}") for name in cols],
        *[F.stddev_pop(name).alias(f"sd_{name}") for name in cols],
    ).first()
    if not stats["n"]:
        raise ValueError("the sample is empty")
    if stats["treated"] in (0, stats["n"]):
        raise ValueError("the propensity model needs both arms in the sample")

    def standard(name: str) -> Column:
        mean, sd = stats[f"mean_{name}"], stats[f"sd_{name}"]
        return F.coalesce((F.col(name) - mean) / sd, F.lit(0.0)) if sd else F.lit(0.0)

    return wide.select(*units.columns, *[standard(name).alias(name) for name in cols]), cols


def fitted_propensity(data: DataFrame, cols: Sequence[str], c: float = 1.0) -> Column:
    """The probability of ``t`` under an L2 logistic model of ``cols``, fitted on ``data``."""
    intercept, weights = fit_logistic(data, cols, "t", c)
    linear = F.lit(intercept)
    for name, weight in zip(cols, weights):
        linear = linear + F.lit(weight) * F.col(name)
    return logistic(linear)


def propensity_scores(inputs: Features, arms: DataFrame, c: float = 1.0) -> DataFrame:
    """L2 logistic regression of the arm on standardised features, scored in sample.

    The objective is ``0.5 |w|^2 + C * sum(log-loss)`` with a free intercept,
    solved exactly by :func:`fit_logistic`. Only the coefficients reach the
    driver; scoring is a column expression.
    """
    data, cols = standardized(inputs, arms.select("npi", F.col("t").cast("int").alias("t")))
    scored = data.select("npi", "t", fitted_propensity(data, cols, c).alias("ps"))
    return scored.withColumn("logit", clipped_logit(F.col("ps")))
