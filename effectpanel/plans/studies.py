"""End-to-end studies that fit models: matching, uplift and the review export.

Fitted scores are stored in the study's workspace, so later steps (deciles,
segments, the review bundle) read them instead of refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.functions.frames import beside, beside_all
from effectpanel.operators import did, matching, stability, trends, uplift
from effectpanel.operators.boosting import BoostingSpec
from effectpanel.operators.features import propensity_inputs, trajectory_inputs
from effectpanel.operators.ranking import stratified_folds
from effectpanel.operators.reallocation import plan_promotion, price_plan
from effectpanel.plans.study import Study
from effectpanel.sources.store import is_committed

# The published learner of the uplift study.
LEARNER = BoostingSpec(trees=400, depth=5, rate=0.05, row_share=0.8, feature_share=0.8, leaf_penalty=1.0)


def learned_propensity(s: Study) -> DataFrame:
    sample = s.two_period_cohort()
    feats = propensity_inputs(sample, s.spec.top_k_specialties, s.spec.covariates)
    arms = sample.select("npi", F.col("treated").alias("t"))
    return matching.propensity_scores(feats, arms)


@dataclass
class PsmResult:
    scores: DataFrame
    supported: DataFrame
    pairs: DataFrame
    summary: DataFrame
    balance: DataFrame
    report: DataFrame
    effects: DataFrame


def run_psm(s: Study, store_reports: bool = True) -> PsmResult:
    """Cohort, features, learned scores, support, caliper match, balance and effects."""
    sample = s.two_period_cohort().cache()
    feats = propensity_inputs(sample, s.spec.top_k_specialties, s.spec.covariates)
    arms = sample.select("npi", F.col("treated").alias("t"))
    scores = matching.propensity_scores(feats, arms).cache()
    supported = matching.common_support(scores)
    pairs = matching.caliper_match(supported, s.spec.caliper_sd).cache()
    summary = matching.match_summary(supported, pairs, s.spec.caliper_sd)
    balance = matching.covariate_balance(feats.long(), arms, pairs)
    report = matching.balance_report(balance, s.spec.balance_limit, s.spec.balance_top)
    effects = matching.matched_effects(sample, pairs)
    if store_reports:
        base = s.workspace.scratch("psm")
        report.write.mode("overwrite").parquet(f"{base}/balance")
        summary.write.mode("overwrite").parquet(f"{base}/match_summary")
    return PsmResult(scores, supported, pairs, summary, balance, report, effects)


def run_weighting(s: Study) -> DataFrame:
    """Effects weighted by inverse propensity; the balance it reaches is stored."""
    sample = s.two_period_cohort().cache()
    inputs = propensity_inputs(sample, s.spec.top_k_specialties, s.spec.covariates)
    arms = sample.select("npi", F.col("treated").alias("t"))
    supported = matching.common_support(matching.propensity_scores(inputs, arms)).cache()
    balance = matching.weighted_balance(inputs, supported)
    report = matching.balance_report(balance, s.spec.balance_limit, s.spec.balance_top)
    report.write.mode("overwrite").parquet(s.workspace.scratch("weighting/balance"))
    return matching.weighted_effects(sample, supported)


def _scores_path(s: Study, seed: int) -> str:
    return s.workspace.scratch(f"uplift_scores/spec={s.spec.key}/boosting={LEARNER.key}/seed={seed}")


def learned_uplift(s: Study, seed: int) -> DataFrame:
    """Cross-fitted uplift scores for one seed, stored once and then reused."""
    return learned_uplift_many(s, [seed])[seed]


def learned_uplift_many(s: Study, seeds) -> dict[int, DataFrame]:
    """Scores for several seeds; the models of all that aren't stored yet are fitted together."""
    missing = [seed for seed in seeds if not is_committed(s.spark, _scores_path(s, seed))]
    if missing:
        cohort = s.full_history_cohort().select("npi", F.col("treated").alias("t")).cache()
        inputs = trajectory_inputs(s.panel, cohort, s.years, s.spec.top_k_specialties, s.spec.covariates)
        folds = None
        for seed in missing:
            dealt = stratified_folds(cohort, "npi", "t", s.spec.folds, seed).withColumn("seed", F.lit(seed))
            folds = dealt if folds is None else folds.unionByName(dealt)
        scores = uplift.boosted_uplift(inputs, folds, missing, s.spec.folds, LEARNER).persist()
        for seed in missing:
            scores.where(F.col("seed") == seed).drop("seed").write.mode("overwrite").parquet(_scores_path(s, seed))
        scores.unpersist()
    return {seed: s.spark.read.parquet(_scores_path(s, seed)) for seed in seeds}


def evaluate_uplift(s: Study, scores: DataFrame) -> dict[str, DataFrame]:
    """Deciles, gain curve and area, verdict, segments, profile and gated targets."""
    spec = s.spec
    deciles = uplift.uplift_deciles(scores, spec.bins)
    curve = uplift.qini_curve(scores, spec.qini_points)
    area = uplift.qini_area(curve)
    verdict = uplift.ranking_verdict(area, deciles, spec.bins)
    segments = uplift.response_segments(scores)
    return {
        "summary": uplift.uplift_summary(scores),
        "deciles": deciles,
        "curve": curve,
        "area": area,
        "verdict": verdict,
        "segments": segments,
        "profile": uplift.segment_profile(segments),
        "targets": uplift.gated_targets(segments, verdict),
    }


def run_uplift(s: Study) -> DataFrame:
    """The uplift study in one row: units, mean uplift, area, verdict and targets."""
    scores = learned_uplift(s, s.spec.seeds[0]).cache()
    ev = evaluate_uplift(s, scores)
    sizes = scores.agg(
        F.count("*").alias("units"),
        F.count_if(F.col("t") == 1).alias("treated"),
        F.avg("uplift").alias("mean_uplift"),
    )
    persuadable = ev["segments"].agg(F.count_if(F.col("segment") == "Persuadable").alias("persuadable"))
    targets = ev["targets"].agg(F.count("*").alias("targets"))
    row = beside(beside(beside(sizes, ev["verdict"]), persuadable), targets)
    return row.select(
        "units",
        "treated",
        "mean_uplift",
        "area",
        "top_observed",
        "bottom_observed",
        "passes",
        "persuadable",
        "targets",
    )


def run_reallocation(s: Study) -> DataFrame:
    """What moving promotion to the highest predicted uplift is worth, by prescribing volume.

    The planned prescribers are listed beside the panel only if the ranking works.
    """
    spec, (pre, post) = s.spec, s.pre_post
    scores = learned_uplift(s, spec.seeds[0]).cache()
    area = uplift.qini_area(uplift.qini_curve(scores, spec.qini_points))
    verdict = uplift.ranking_verdict(area, uplift.uplift_deciles(scores, spec.bins), spec.bins)
    passes = bool(verdict.first()["passes"])
    volumes = (
        s.panel.where(F.col("year").isin(pre, post))
        .groupBy("npi")
        .agg(
            F.max(F.when(F.col("year") == pre, F.col("rx_total"))).alias("volume"),
            F.max(F.when(F.col("year") == post, F.col("pay_n"))).alias("contacts"),
        )
    )
    plan = plan_promotion(scores, volumes, spec.bins)
    if passes:
        targets = plan.where("planned").select("npi", "decile", "uplift")
        targets.write.mode("overwrite").parquet(s.workspace.scratch("reallocation/targets"))
    return price_plan(plan, spec.unit_value).withColumn("ranking_passes", F.lit(passes))


def cross_check_uplift(s: Study) -> DataFrame:
    """Mean uplift beside three estimates of the average effect, and whether it lies among them."""
    scores = learned_uplift(s, s.spec.seeds[0])
    by_year = trends.group_trends(s.panel, s.full_history_cohort())
    placebos = trends.placebo_levels(by_year, s.pre_post[1])
    adjusted = trends.trend_adjusted_effect(placebos, trends.trends_verdict(placebos, s.spec.trends_tolerance))
    matched = run_psm(s, store_reports=False).effects.where(F.col("estimate") == "psm_did")
    row = beside(
        beside(
            scores.agg(F.count("*").alias("units"), F.avg("uplift").alias("mean_uplift")),
            did.diff_in_diff(s.two_period_cohort()).select("did"),
        ),
        beside(
            matched.agg(F.max("value").alias("psm_did")), adjusted.agg(F.max("adjusted").alias("trend_adjusted"))
        ),
    )
    estimates = ["did", "psm_did", "trend_adjusted"]
    row = row.withColumns({"lowest": F.least(*estimates), "highest": F.greatest(*estimates)})
    within = F.col("mean_uplift").between(F.col("lowest"), F.col("highest"))
    return row.withColumn("within_range", F.when(F.col("lowest").isNotNull(), F.coalesce(within, F.lit(False))))


# Caveats shipped with every review bundle.
CAVEATS = [
    ("exposure timing", "Exposure and outcome are measured in the same period, so reverse causation is possible."),
    ("suppression", "Outcome cells below the publisher's threshold are absent, not zero."),
    ("pseudonyms", "Pseudonyms are ranks of the unit key within the cohort; they are not anonymous."),
    ("uplift", "Uplift scores are model estimates; act on them only when the ranking verdict passes."),
    ("populations", "Each estimate is labelled with the cohort it was computed on; they are not interchangeable."),
]


def export_review(s: Study, by_seed: dict[int, DataFrame]) -> DataFrame:
    """Write caveats, review rows, decile evidence, seed verdicts with the
    stability summary, and the method ladder as five datasets.

    ``by_seed`` has the uplift scores of every seed of the study. Each review row
    says whether the ranking passed, so that no row is read without it. Returns
    one row per dataset with its path and row count.
    """
    spec = s.spec
    pairs = [(seed, by_seed[seed]) for seed in spec.seeds]
    stab = stability.score_stability(pairs, spec.bins).cache()
    verdicts = stability.seed_verdicts(pairs, spec.qini_points)
    cohort = s.full_history_cohort()
    review = stability.review_table(s.panel, cohort, s.years, stab, list(spec.seeds))
    first = by_seed[spec.seeds[0]]
    deciles = uplift.uplift_deciles(first, spec.bins)
    verdict = uplift.ranking_verdict(uplift.qini_area(uplift.qini_curve(first, spec.qini_points)), deciles)
    review = beside_all(review, verdict.select(F.col("passes").alias("ranking_passes")))
    verdicts = beside_all(verdicts, stability.stability_summary(stab, verdicts))
    pre, post = s.pre_post
    psm = run_psm(s, store_reports=False)
    by_year = trends.group_trends(s.panel, cohort)
    placebos = trends.placebo_levels(by_year, post)
    adjusted = trends.trend_adjusted_effect(placebos, trends.trends_verdict(placebos, spec.trends_tolerance))
    ladder = stability.method_ladder(did.naive_gap(s.panel, post), psm.effects, adjusted, verdict)
    caveats = s.spark.createDataFrame(CAVEATS, "topic string, caveat string")
    base = s.workspace.scratch("review_bundle")
    datasets = {
        "caveats": caveats,
        "review_rows": review,
        "decile_evidence": deciles,
        "seed_verdicts": verdicts,
        "method_ladder": ladder,
    }
    rows = []
    for name, df in datasets.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, s.spark.read.parquet(path).count()))
    return s.spark.createDataFrame(rows, "dataset string, path string, rows bigint")


def publish_review(s: Study, review: DataFrame, verdict: DataFrame) -> DataFrame:
    """Write review rows for readers outside the study, with the caveats beside them.

    Every row says whether the ranking passed and how many rows share its specialty
    and state (``peers``), since a row with few peers could identify a person.
    """
    first = s.spec.seeds[0]
    names = ["pseudonym", "specialty", "state", "treated", f"uplift_{first}", "spread", "shift"]
    passes = verdict.agg(F.coalesce(F.max("passes"), F.lit(False)).alias("ranking_passes"))
    rows = beside_all(review.select(*names), passes)
    # Groups are counted before they meet their rows again, so that a large one is no single task's work.
    peers = rows.groupBy("specialty", "state").agg(F.count("*").alias("peers"))
    base = s.workspace.scratch("published_review")
    rows.join(peers, ["specialty", "state"]).select(*names, "ranking_passes", "peers").write.mode("overwrite").parquet(
        f"{base}/rows"
    )
    s.spark.createDataFrame(CAVEATS, "topic string, caveat string").write.mode("overwrite").parquet(f"{base}/caveats")
    return s.spark.read.parquet(f"{base}/rows")
