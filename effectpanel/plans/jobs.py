"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the landed tables (or the stored panel derived from them),
so its work grows with the data. Jobs over the same folder share one
:class:`Study`, so the panel is landed and stored once per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectpanel.functions.frames import beside
from effectpanel.operators import cohorts, did, power, trends
from effectpanel.operators.designs import BrandDesign, brand_designs
from effectpanel.operators.designs import staggered_adoption as adoption_by_year
from effectpanel.operators.designs import reach_event_study as reach_by_year
from effectpanel.operators.panel import panel_summary as summarize_panel
from effectpanel.operators.panel import pivot_periods as pivot
from effectpanel.operators.panel import segment_trends
from effectpanel.plans.study import Study
from effectpanel.sources import manifest, payments

_STUDIES: dict[tuple[str, str, str], Study] = {}


def study(spark: SparkSession, source_dir: str) -> Study:
    """The session's study over ``source_dir``; a new one when the inputs have changed."""
    fresh = Study(spark, source_dir)
    key = (spark.sparkContext.applicationId, fresh.source_dir, fresh.workspace.root)
    if key not in _STUDIES:
        _STUDIES[key] = fresh
    return _STUDIES[key]


# -- landing ----------------------------------------------------------------


def ingest_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land typed prescribing facts by brand and year; rerun-safe."""
    return study(spark, source_dir).ingest_claims()


def ingest_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land typed payment events of the studied brands by file year; rerun-safe."""
    return study(spark, source_dir).ingest_payments()


def ingest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment lines read and kept by the product filter, per file year."""
    s = study(spark, source_dir)
    return payments.ingest_audit(s.raw_payments(), s.catalog)


def pending_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wanted fact and event partitions that the fetch log has not stored."""
    s = study(spark, source_dir)
    wanted = manifest.wanted_partitions(spark, s.catalog, s.spec.landing_years)
    return manifest.pending_partitions(wanted, s.fetch_manifest())


def load_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored facts of all years and outcome brands, with clean keys."""
    return study(spark, source_dir).facts()


def load_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored events of all years, teaching hospitals out, clean keys."""
    return study(spark, source_dir).events()


def parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table, year and column: values the typing rules turned into NULL."""
    from effectpanel.sources.quality import parse_failures as failures

    s = study(spark, source_dir)
    return failures(s.raw_claims(), s.raw_payments())


# -- the panel --------------------------------------------------------------


def build_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored prescriber-by-year panel (built and written once)."""
    return study(spark, source_dir).panel


def panel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarize_panel(study(spark, source_dir).panel)


def pivot_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return pivot(s.panel, "rx_total", s.years)


def claims_by_specialty_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean prescribing, promoted share and growth per specialty and year."""
    s = study(spark, source_dir)
    return segment_trends(s.panel, s.years, "specialty")


def balanced_units(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return cohorts.balanced_units(s.panel, s.years)


def two_period_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return study(spark, source_dir).two_period_cohort()


def full_history_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return study(spark, source_dir).full_history_cohort()


def attach_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return cohorts.attach_attributes(s.full_history_cohort(), s.panel, s.pre_post[1])


def top_k_specialties(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    grouped = cohorts.top_k_categories(
        s.two_period_cohort(), "specialty", s.spec.top_k_specialties, out="specialty_group"
    )
    return grouped.select("npi", "specialty_group")


# -- naive comparison and difference-in-differences --------------------------


def naive_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return did.naive_gap(s.panel, s.pre_post[1])


def baseline_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return did.baseline_gap(study(spark, source_dir).two_period_cohort())


def diff_in_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return did.diff_in_diff(study(spark, source_dir).two_period_cohort())


def selection_share(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return did.selection_share(
        did.naive_gap(s.panel, s.pre_post[1]), did.diff_in_diff(s.two_period_cohort())
    )


def did_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Naive gap, clean sample, baseline gap, DiD and selection share in one row."""
    s = study(spark, source_dir)
    pre, post = s.pre_post
    sample = s.two_period_cohort().cache()
    naive = did.naive_gap(s.panel, post)
    base = did.baseline_gap(sample)
    dd = did.diff_in_diff(sample)
    share = did.selection_share(naive, dd)
    row = beside(
        beside(
            naive.select("n_exposed", "n_unexposed", F.col("gap").alias("naive_gap")),
            base.select("n_treated", "n_control", F.col("gap").alias("baseline_gap")),
        ),
        share.select("did", "effect_share", "selection_share"),
    )
    return row.select(
        F.lit(post).cast("int").alias("post_year"),
        F.lit(pre).cast("int").alias("pre_year"),
        "n_exposed",
        "n_unexposed",
        "naive_gap",
        "n_treated",
        "n_control",
        "baseline_gap",
        "did",
        "effect_share",
        "selection_share",
    )


def fixed_effects_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The effect in a regression with prescriber and year effects, with its standard error."""
    s = study(spark, source_dir)
    return did.fixed_effects(s.panel, s.full_history_cohort(), s.years)


def staggered_adoption_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The effect for every year of first promotion, before and after it."""
    s = study(spark, source_dir)
    return adoption_by_year(s.panel, s.years, s.spec.min_exposure)


def withdrawal_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """What happens to prescribing when promotion stops."""
    from effectpanel.operators.designs import withdrawal_effects

    s = study(spark, source_dir)
    return withdrawal_effects(s.panel, s.years)


def suppression_bounds_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounds of the effect over the small cells that the publisher omits."""
    from effectpanel.operators.bounds import suppression_bounds

    s = study(spark, source_dir)
    events = s.events(years=list(s.pre_post), skip_missing=True)
    return suppression_bounds(s.panel, s.facts(), events, *s.pre_post)


def persistency_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether prescribers who take up a brand keep it, with and without promotion."""
    from effectpanel.operators.persistency import persistency

    s = study(spark, source_dir)
    return persistency(s.facts(), s.events(years=s.years, skip_missing=True), s.catalog, s.years)


def share_of_voice_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether prescribers who hear more from a maker prescribe more of its brands, or less of its rivals'."""
    from effectpanel.operators.voice import share_of_voice

    s = study(spark, source_dir)
    events = s.events(years=list(s.pre_post), skip_missing=True)
    return share_of_voice(s.facts(), events, s.panel, s.catalog, *s.pre_post)


def specialty_did(spark: SparkSession, source_dir: str) -> DataFrame:
    """Difference-in-differences per pre-year specialty of the two-period sample."""
    return did.diff_in_diff_by(study(spark, source_dir).two_period_cohort(), "specialty")


def exposure_dose_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """DiD by post-year payment band (1, 2-4, 5+) against unpromoted prescribers."""
    s = study(spark, source_dir)
    pre, post = s.pre_post
    return did.dose_response(s.panel, pre, post)


def payer_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, recipients and the top-10 recipients' share of lines per payer and year."""
    from effectpanel.operators.exposure import payer_concentration as concentration

    return concentration(study(spark, source_dir).events())


def manufacturer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payer and year: prescribers reached against same-specialty unreached ones."""
    from effectpanel.operators.exposure import payer_reach

    s = study(spark, source_dir)
    return payer_reach(s.events(), s.panel)


def reach_did(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payer: DiD of prescribers it first reached in the post year against unpromoted ones."""
    from effectpanel.operators.exposure import reach_did as did_by_payer

    s = study(spark, source_dir)
    pre, post = s.pre_post
    return did_by_payer(s.events(years=[pre, post], skip_missing=True), s.panel, pre, post)


#: Did promoting the launched brand grow its class, and the established brand itself?
BRAND_DESIGNS = (
    BrandDesign("launch", "pay_n_tirzora", "pay_n_tirzora", "rx_glp1"),
    BrandDesign("classic", "pay_n_semavira", "pay_n", "rx_semavira"),
)


def brand_design_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The launched and the established brand's first promotion against no promotion, year by year."""
    s = study(spark, source_dir)
    return brand_designs(s.panel, s.years, BRAND_DESIGNS)


def reach_event_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether prescribers that a payer newly reached were diverging before its first contact."""
    s = study(spark, source_dir)
    return reach_by_year(s.events(years=s.years, skip_missing=True), s.panel, s.years)


# -- parallel trends -----------------------------------------------------------


def _trends(s: Study, min_exposure: int | None = None) -> DataFrame:
    return trends.group_trends(s.panel, s.full_history_cohort(min_exposure))


def group_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return _trends(study(spark, source_dir)).select(
        F.col("year").cast("int"), "n_treated", "n_control", "mean_treated", "mean_control", "gap"
    )


def event_study(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    pre, post = s.pre_post
    return trends.event_study(_trends(s), pre, post)


def placebo_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return trends.placebo_levels(_trends(s), s.pre_post[1])


def placebo_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return trends.placebo_growth(_trends(s), s.pre_post[1])


def trends_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return trends.trends_verdict(
        trends.placebo_levels(_trends(s), s.pre_post[1]), s.spec.trends_tolerance
    )


def trend_adjusted_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    placebos = trends.placebo_levels(_trends(s), s.pre_post[1])
    return trends.trend_adjusted_effect(
        placebos, trends.trends_verdict(placebos, s.spec.trends_tolerance)
    )


def trends_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parallel-trends study in one row: cohort, verdict and adjusted effect."""
    s = study(spark, source_dir)
    post = s.pre_post[1]
    cohort = s.full_history_cohort().cache()
    by_year = trends.group_trends(s.panel, cohort).cache()
    placebos = trends.placebo_levels(by_year, post)
    verdict = trends.trends_verdict(placebos, s.spec.trends_tolerance)
    adjusted = trends.trend_adjusted_effect(placebos, verdict)
    growth = trends.placebo_growth(by_year, post).agg(
        F.max(F.when(F.col("kind") == "real", F.col("growth_gap"))).alias("real_growth_gap")
    )
    sizes = cohort.agg(
        F.count_if(F.col("treated") == 1).alias("n_treated"),
        F.count_if(F.col("treated") == 0).alias("n_control"),
    )
    row = beside(beside(beside(sizes, verdict), adjusted.select("adjusted", "signed_adjusted")), growth)
    return row.select(
        "n_treated",
        "n_control",
        "real",
        "worst",
        "ratio",
        "credible",
        "adjusted",
        "signed_adjusted",
        "real_growth_gap",
    )


def exposure_threshold_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """DiD and the real trend effect at exposure thresholds of one and three."""
    s = study(spark, source_dir)
    return did.did_by_threshold(s.panel, s.years, s.spec.exposure_thresholds)


# -- experiment sizing -----------------------------------------------------------


def _noise(s: Study, by=()) -> DataFrame:
    pre, post = s.pre_post
    return power.outcome_noise(s.panel, pre, post, by)


def _power(s: Study, by=()) -> DataFrame:
    spec = s.spec
    return power.power_table(_noise(s, by), spec.lifts, spec.cluster_size, spec.icc, by)


def outcome_noise(spark: SparkSession, source_dir: str) -> DataFrame:
    return _noise(study(spark, source_dir))


def power_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _power(study(spark, source_dir)).select(
        "lift", "delta", "design_effect", "n_level", "n_change", "feasible"
    )


def holdout_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return power.holdout_cost(_power(s), s.spec.unit_value)


def minimum_detectable_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return power.minimum_detectable_effect(power.holdout_cost(_power(s), s.spec.unit_value))


def experiment_sizing(spark: SparkSession, source_dir: str) -> DataFrame:
    s = study(spark, source_dir)
    return power.experiment_sizing(_power(s), s.spec.unit_value)


def sizing_by_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    """One holdout sized per last-year specialty, in a single job."""
    s = study(spark, source_dir)
    by = ["specialty"]
    noise = _noise(s, by)
    table = power.power_table(noise, s.spec.lifts, s.spec.cluster_size, s.spec.icc, by)
    mde = power.minimum_detectable_effect(
        power.holdout_cost(table, s.spec.unit_value, by), by
    ).select(
        F.col("specialty").alias("_specialty"),
        F.col("lift").alias("mde_lift"),
        F.col("n_change").alias("mde_n_change"),
        F.col("cost").alias("mde_cost"),
    )
    joined = noise.join(mde, F.col("specialty").eqNullSafe(F.col("_specialty")), "left")
    return joined.select(
        "specialty", "units", "mean", "sd_level", "sd_change", "mde_lift", "mde_n_change", "mde_cost"
    )


def state_holdout_sizing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdouts randomised by whole states, with cluster size and correlation as measured."""
    s = study(spark, source_dir)
    return power.territory_power(s.panel, *s.pre_post, s.spec.lifts, "state")


def holdout_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """An arm for every prescriber: whole states without promotion, drawn at random in pairs.

    Size and mean prescribing of the arms are stored beside the panel.
    """
    from effectpanel.operators.holdout import HOLDOUT_LIFT, arm_report, assign_territories

    s = study(spark, source_dir)
    sizes = power.territory_power(s.panel, *s.pre_post, [HOLDOUT_LIFT], "state")
    needed = sizes.where(F.col("measure") == "change").first()["n_per_arm"]
    last = s.pre_post[1]
    assigned = assign_territories(s.panel, last, needed, s.spec.seeds[0])
    arm_report(assigned, s.panel, last).write.mode("overwrite").parquet(s.workspace.scratch("holdout/arms"))
    return assigned


# -- propensity score matching ------------------------------------------------------


def propensity_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-scaled covariates and specialty indicators of the two-period sample."""
    from effectpanel.operators.features import propensity_features as encode

    s = study(spark, source_dir)
    return encode(s.two_period_cohort(), s.spec.top_k_specialties, s.spec.covariates)


def propensity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fitted L2 logistic propensity model, scored in sample."""
    from effectpanel.plans.studies import learned_propensity

    return learned_propensity(study(spark, source_dir))


def psm_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matching end to end on learned scores; the four effect estimates.

    Balance before and after matching and the match summary are stored
    beside the panel as reports.
    """
    from effectpanel.plans.studies import run_psm

    return run_psm(study(spark, source_dir)).effects


def propensity_weighting_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The effect by inverse propensity weighting where both arms overlap.

    Covariate balance before and after weighting is stored beside the panel.
    """
    from effectpanel.plans.studies import run_weighting

    return run_weighting(study(spark, source_dir))


def doubly_robust_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The effect from propensity and outcome models together, with a confidence interval."""
    from effectpanel.operators.doubly_robust import doubly_robust
    from effectpanel.operators.features import propensity_inputs

    s = study(spark, source_dir)
    sample = s.two_period_cohort()
    return doubly_robust(propensity_inputs(sample, s.spec.top_k_specialties, s.spec.covariates), sample)


# -- uplift ---------------------------------------------------------------------------


def trajectory_features(spark: SparkSession, source_dir: str) -> DataFrame:
    from effectpanel.operators.features import trajectory_features as encode

    s = study(spark, source_dir)
    return encode(s.panel, s.full_history_cohort(), s.years, s.spec.top_k_specialties, s.spec.covariates)


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    from effectpanel.operators.ranking import stratified_folds as deal

    s = study(spark, source_dir)
    cohort = s.full_history_cohort().select("npi", F.col("treated").alias("t"))
    return deal(cohort, "npi", "t", s.spec.folds, s.spec.seeds[0]).select("npi", "t", "fold")


def cross_fit_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-fitted T-learner uplift scores (boosted trees, seed 42)."""
    from effectpanel.plans.studies import learned_uplift

    s = study(spark, source_dir)
    return learned_uplift(s, s.spec.seeds[0])


def uplift_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features, cross-fitted scores, deciles, gain area, verdict, segments and
    gated targets, summarised in one row."""
    from effectpanel.plans.studies import run_uplift

    return run_uplift(study(spark, source_dir))


def reallocation_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The worth of moving promotion to the prescribers with most predicted uplift, by volume."""
    from effectpanel.plans.studies import run_reallocation

    return run_reallocation(study(spark, source_dir))


def uplift_cross_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the model's mean uplift lies within the average-effect estimates."""
    from effectpanel.plans.studies import cross_check_uplift

    return cross_check_uplift(study(spark, source_dir))


def pseudonymize(spark: SparkSession, source_dir: str) -> DataFrame:
    from effectpanel.operators.ranking import pseudonymize as number

    s = study(spark, source_dir)
    return number(s.full_history_cohort().select("npi"), "npi", "HCP")


def review_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit uplift scores for every seed and export the review bundle."""
    from effectpanel.plans.studies import export_review, learned_uplift_many

    s = study(spark, source_dir)
    return export_review(s, learned_uplift_many(s, s.spec.seeds))


# -- approximate answers for large inputs ------------------------------------------------


def approx_distinct_recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and approximately distinct recipients per file year.

    Recipients come from a HyperLogLog sketch with 2^16 buckets (relative
    standard error about 0.4%, so the two-percent bound is about five
    standard errors). The sketch is an object aggregate: each task keeps one
    small sketch per year and the shuffle merges them, whatever the number of
    lines or the share of one recipient.
    """
    events = study(spark, source_dir).events()
    return events.groupBy("year").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("npi", HLL_LG_BUCKETS)).alias("recipients"),
    ).select(F.col("year").cast("int"), "lines", "recipients")


# log2 of the number of HyperLogLog buckets used for distinct counts.
HLL_LG_BUCKETS = 16
