"""Cross-fitted uplift scores and their evaluation.

Scores are a long DataFrame ``(npi, t, y, pred_treated, pred_control,
uplift)``. Evaluation operators accept any such table, learned or fixed.
Ranks come from the distributed rank in :mod:`effectpanel.operators.ranking`;
per-point and per-bin results are a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectpanel.functions.frames import beside
from effectpanel.operators.boosting import BoostingSpec, cross_fit_trees
from effectpanel.operators.features import Features
from effectpanel.operators.ranking import exact_quantiles, global_rank, quantile_bins

MEASURES = ("pred_treated", "pred_control", "uplift")


def uplift_summary(scores: DataFrame) -> DataFrame:
    """Mean and interpolated median of both predictions and of uplift."""
    out = None
    for m in MEASURES:
        mean = scores.agg(F.avg(m).alias("mean"))
        med = exact_quantiles(scores, m, [0.5], "npi", ["median"])
        row = beside(mean, med).select(F.lit(m).alias("measure"), "mean", "median")
        out = row if out is None else out.unionByName(row)
    return out


def approx_score_quantiles(
    scores: DataFrame,
    probs: Sequence[float] = (0.25, 0.5, 0.75, 0.9),
    measures: Sequence[str] = ("uplift", "pred_control"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles from mergeable sketches, rank error about 1/accuracy."""
    agg = scores.agg(
        *[F.percentile_approx(m, list(probs), accuracy).alias(m) for m in measures]
    )
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.lit(float(p)).alias("q"), F.col(m)[i].alias("value"))
            for m in measures
            for i, p in enumerate(probs)
        ]
    )
    return agg.select(F.explode(rows).alias("r")).select(
        "r.measure", "r.q", F.col("r.value").cast("double").alias("value")
    )


def uplift_deciles(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Per rank bin of uplift: size, treated count, mean predicted uplift, arm
    means of the outcome, observed uplift and its standard error."""
    binned = quantile_bins(scores, "uplift", "npi", bins)
    t = F.col("t") == 1
    c = F.col("t") == 0
    agg = binned.groupBy("bin").agg(
        F.count("*").alias("units"),
        F.count_if(t).alias("treated"),
        F.avg("uplift").alias("predicted_uplift"),
        F.avg(F.when(t, F.col("y"))).alias("treated_mean_y"),
        F.avg(F.when(c, F.col("y"))).alias("control_mean_y"),
        F.var_samp(F.when(t, F.col("y"))).alias("_vt"),
        F.var_samp(F.when(c, F.col("y"))).alias("_vc"),
        F.count_if(c).alias("_nc"),
    )
    se = F.sqrt(F.col("_vt") / F.col("treated") + F.col("_vc") / F.col("_nc"))
    return agg.select(
        F.col("bin").cast("int"),
        "units",
        "treated",
        "predicted_uplift",
        "treated_mean_y",
        "control_mean_y",
        (F.col("treated_mean_y") - F.col("control_mean_y")).alias("observed_uplift"),
        F.when((F.col("treated") > 1) & (F.col("_nc") > 1), se).alias("std_error"),
    ).orderBy(F.col("bin").desc())


def qini_curve(scores: DataFrame, points: int = 20) -> DataFrame:
    """Cumulative gain from targeting the highest predicted uplift first.

    Units are ranked by uplift descending, ties by key. Point i (1..points)
    covers the top ``k = max(n * i div points, 2)`` units and its gain is
    ``(mean y of treated - mean y of controls) * k``; points whose slice
    lacks an arm are omitted. Each unit is counted once, in the first slice
    that contains it, and slices are accumulated over at most ``points`` rows.
    """
    ranked = global_rank(scores, [F.col("uplift").desc(), F.col("npi").asc()])

    def k_of(i):
        return F.greatest(F.expr(f"(`_n` * {i}) div {points}"), F.lit(2))

    seg = None
    for i in range(1, points + 1):
        cond = F.col("rank") <= k_of(i)
        seg = F.when(cond, F.lit(i)) if seg is None else seg.when(cond, F.lit(i))
    t = F.col("t") == 1
    per_seg = ranked.withColumn("_seg", seg).groupBy("_seg").agg(
        F.count_if(t).alias("_nt"),
        F.count_if(~t).alias("_nc"),
        F.sum(F.when(t, F.col("y"))).alias("_st"),
        F.sum(F.when(~t, F.col("y"))).alias("_sc"),
    )
    grid = (
        ranked.agg(F.max("_n").alias("_n"))
        .select("_n", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
        .withColumn("k", F.greatest(F.expr(f"(`_n` * `point`) div {points}"), F.lit(2)).cast("long"))
    )
    # At most ``points`` rows on each side.
    joined = grid.join(F.broadcast(per_seg), grid["point"] == per_seg["_seg"], "left")
    run = Window.orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
    cum = joined.select(
        "point",
        "k",
        F.sum(F.coalesce("_nt", F.lit(0))).over(run).alias("nt"),
        F.sum(F.coalesce("_nc", F.lit(0))).over(run).alias("nc"),
        F.sum(F.coalesce("_st", F.lit(0.0))).over(run).alias("st"),
        F.sum(F.coalesce("_sc", F.lit(0.0))).over(run).alias("sc"),
    )
    gain = (F.col("st") / F.col("nt") - F.col("sc") / F.col("nc")) * F.col("k")
    return cum.where((F.col("nt") > 0) & (F.col("nc") > 0)).select(
        F.col("point").cast("int"),
        (F.col("point") / F.lit(float(points))).alias("fraction"),
        "k",
        gain.alias("gain"),
    )


def qini_area(curve: DataFrame) -> DataFrame:
    """Trapezoid integral of ``gain - last_gain * fraction`` over kept points.

    Not normalised and with no point at the origin; NULL with fewer than two
    points. The curve has at most a few dozen rows.
    """
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_point = Window.orderBy("point")
    last_gain = F.max_by("gain", "point").over(every)
    v = curve.select("point", "fraction", (F.col("gain") - last_gain * F.col("fraction")).alias("v"))
    steps = v.select(
        ((F.col("fraction") - F.lag("fraction").over(by_point)) * (F.col("v") + F.lag("v").over(by_point)) / 2).alias(
            "_s"
        )
    )
    points = curve.agg(F.count("*").alias("points"))
    area = steps.agg(F.sum("_s").alias("_area"))
    return beside(points, area).select(
        "points", F.when(F.col("points") >= 2, F.col("_area")).cast("double").alias("area")
    )


def ranking_verdict(area: DataFrame, deciles: DataFrame, bins: int = 10) -> DataFrame:
    """Pass only with a positive area and a top bin that beats the bottom bin."""
    ends = deciles.agg(
        F.max(F.when(F.col("bin") == bins, F.col("observed_uplift"))).alias("top_observed"),
        F.max(F.when(F.col("bin") == 1, F.col("observed_uplift"))).alias("bottom_observed"),
    )
    row = beside(area.select("area"), ends)
    return row.withColumn(
        "passes",
        F.coalesce(
            (F.col("area") > 0) & (F.col("top_observed") > F.col("bottom_observed")), F.lit(False)
        ),
    )


def response_segments(scores: DataFrame) -> DataFrame:
    """Sleeping Dog, Persuadable, Sure Thing or Lost Cause; first rule wins,
    strict comparisons, cut points are interpolated quantiles."""
    p75 = exact_quantiles(scores, "uplift", [0.75], "npi", ["_p75"])
    med = exact_quantiles(scores, "pred_control", [0.5], "npi", ["_med"])
    cuts = beside(p75, med)
    joined = scores.join(F.broadcast(cuts), how="cross")
    seg = (
        F.when(F.col("uplift") < 0, "Sleeping Dog")
        .when(F.col("uplift") > F.col("_p75"), "Persuadable")
        .when(F.col("pred_control") > F.col("_med"), "Sure Thing")
        .otherwise("Lost Cause")
    )
    return joined.select("npi", "uplift", "pred_control", seg.alias("segment"))


def segment_profile(segments: DataFrame) -> DataFrame:
    """Size, share, mean control prediction and mean uplift per segment."""
    agg = segments.groupBy("segment").agg(
        F.count("*").alias("units"),
        F.avg("pred_control").alias("mean_pred_control"),
        F.avg("uplift").alias("mean_uplift"),
    )
    # One row per segment (four at most).
    total = F.sum("units").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return agg.select(
        "segment", "units", (F.col("units") / total).alias("share"), "mean_pred_control", "mean_uplift"
    )


def gated_targets(segments: DataFrame, verdict: DataFrame) -> DataFrame:
    """Persuadable units, released only when the ranking verdict passes."""
    gate = verdict.where(F.col("passes")).select(F.lit(1).alias("_open"))
    return (
        segments.where(F.col("segment") == "Persuadable")
        .join(F.broadcast(gate), F.lit(True), "left_semi")
        .select("npi", "uplift")
    )


# -- cross-fitting -----------------------------------------------------------------


def boosted_uplift(
    inputs: Features, folds: DataFrame, seeds: Sequence[int] = (42,), k: int = 5, spec: BoostingSpec = BoostingSpec()
) -> DataFrame:
    """T-learner scores from boosted trees: for each fold, one model per arm is trained on the other
    folds' units of that arm, and both score the fold's units.

    ``inputs`` includes ``label``, the outcome, which is no feature; ``folds`` is
    (npi, t, fold, seed) with every unit once per seed. All models of all seeds are
    fitted together. No unit is scored by a model trained on it. Returns one row per
    unit and seed.
    """
    at = inputs.names.index("label")
    label = F.col("x")[at]
    x = F.filter("x", lambda _, i: i != at)
    units = folds.select(F.col("npi").alias("key"), "t", "fold", "seed").join(
        inputs.rows.select(F.col("npi").alias("key"), label.alias("label"), x.alias("x")), "key"
    )
    units = units.persist()
    scores = cross_fit_trees(units, k, list(seeds), spec)
    own = units.select("seed", "key", "fold", "t", F.col("label").alias("y"))
    return own.join(scores, ["seed", "key"]).select(
        F.col("key").alias("npi"),
        F.col("seed").cast("int"),
        F.col("fold").cast("int"),
        F.col("t").cast("int"),
        F.col("y").cast("double"),
        "pred_treated",
        "pred_control",
        (F.col("pred_treated") - F.col("pred_control")).alias("uplift"),
    )


def cross_fit_uplift(
    features: DataFrame,
    folds: DataFrame,
    learner_factory,
    seed: int = 42,
    k: int = 5,
    parallelism: int = 4,
) -> DataFrame:
    """T-learner scores with any regressor of Spark's machine learning library.

    For each fold, one regressor per arm is trained on the other folds' units of
    that arm, and both score the fold's units. ``learner_factory`` makes one from a
    seed; it reads ``_x`` and ``_label`` and writes ``_pred``.

    ``features`` is long (npi, feature, value) and includes ``label``;
    ``folds`` is (npi, t, fold). No unit is scored by a model trained on it.
    The 2k fits are independent Spark jobs and run concurrently from a small
    thread pool.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.feature import VectorAssembler

    from effectpanel.operators.matching import feature_names, to_wide

    names = [n for n in feature_names(features) if n != "label"]
    wide = to_wide(features, names + ["label"])
    cols = [f"f{i}" for i in range(len(names))]
    label = f"f{len(names)}"
    data = wide.join(folds.select("npi", "t", "fold"), "npi").select(
        "npi", "t", "fold", F.col(label).alias("_label"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols]
    )
    data = VectorAssembler(inputCols=cols, outputCol="_x").transform(data).select(
        "npi", "t", "fold", "_label", "_x"
    )
    data = data.cache()

    def fit_and_score(job):
        f, arm = job
        train = data.where((F.col("fold") != f) & (F.col("t") == arm))
        model = learner_factory(seed).fit(train)
        held = data.where(F.col("fold") == f)
        return model.transform(held).select("npi", F.lit(arm).alias("_arm"), F.col("_pred"))

    jobs = [(f, arm) for f in range(k) for arm in (1, 0)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(fit_and_score, jobs))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    per_unit = preds.groupBy("npi").agg(
        F.max(F.when(F.col("_arm") == 1, F.col("_pred"))).alias("pred_treated"),
        F.max(F.when(F.col("_arm") == 0, F.col("_pred"))).alias("pred_control"),
    )
    out = data.select("npi", "fold", "t", F.col("_label").alias("y")).join(per_unit, "npi")
    return out.select(
        "npi",
        F.col("fold").cast("int"),
        F.col("t").cast("int"),
        F.col("y").cast("double"),
        "pred_treated",
        "pred_control",
        (F.col("pred_treated") - F.col("pred_control")).alias("uplift"),
    )
