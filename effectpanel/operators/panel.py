"""The unit-by-period panel that every analysis reads.

Both sides are reduced to the (npi, year) grain before they meet: outcome
facts, few per key, are shuffled and then rolled up; exposure events are rolled
up with a hash aggregate (partial aggregation on the map side, so a prescriber
with a huge share of payment lines costs no more than any other key). Then both
are joined. The universe is the
outcome side: a prescriber-year without payments is a control, not missing
data, and payments without a prescribing row are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectpanel.functions.predicates import (
    MEAL_KEYWORDS,
    SPEAKER_KEYWORDS,
    TRAVEL_KEYWORDS,
    mentions_any,
    names_product,
)
from effectpanel.sources.payments import PRODUCT_COLUMNS
from effectpanel.spec import Catalog, StudySpec, class_slug, DEFAULT_SPEC

KEY = ["npi", "year"]


def _load_rank(catalog: Catalog) -> Column:
    expr = None
    for brand, order in catalog.load_order().items():
        expr = (F.when if expr is None else expr.when)(F.col("brand") == brand, F.lit(order))
    return expr.otherwise(F.lit(None).cast("int")) if expr is not None else F.lit(None).cast("int")


def _first_by_load_order(col: str, rank: Column) -> Column:
    """The value from the lowest-load-order brand with a non-NULL value; where
    that brand's records disagree, the smallest text."""
    key = F.struct(rank.alias("r"), F.col(col).alias("v"))
    return F.min(F.when(F.col(col).isNotNull(), key)).getField("v")


def outcome_columns(catalog: Catalog) -> list[str]:
    return [f"rx_{class_slug(c)}" for c in catalog.classes] + [
        f"rx_{b.slug}" for b in catalog.focus_brands
    ]


def rollup_outcomes(facts: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per (npi, year): totals, distinct brands, first specialty and state,
    and claims by product class and by focus brand (0 when none)."""
    rank = _load_rank(catalog)
    claims = F.col("claims")
    aggs = [
        F.coalesce(F.sum("claims"), F.lit(0.0)).alias("rx_total"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost_total"),
        F.coalesce(F.sum("beneficiaries"), F.lit(0.0)).alias("beneficiaries"),
        F.count_distinct("brand").alias("n_drugs"),
        _first_by_load_order("specialty", rank).alias("specialty"),
        _first_by_load_order("state", rank).alias("state"),
    ]
    for c in catalog.classes:
        members = catalog.class_brands(c)
        aggs.append(
            F.coalesce(F.sum(F.when(F.col("brand").isin(members), claims)), F.lit(0.0)).alias(
                f"rx_{class_slug(c)}"
            )
        )
    for b in catalog.focus_brands:
        aggs.append(
            F.coalesce(F.sum(F.when(F.col("brand") == b.brand, claims)), F.lit(0.0)).alias(f"rx_{b.slug}")
        )
    # A unit has few records a year, so these are brought together first and sorted once, for the text
    # and the distinct count; sorting them in the tasks that read them as well would save no shuffling.
    needed = facts.select(*KEY, "brand", "specialty", "state", "claims", "cost", "beneficiaries")
    return needed.repartition(*KEY).groupBy(*KEY).agg(*aggs)


def exposure_columns(catalog: Catalog) -> tuple[list[str], list[str], list[str]]:
    """(count columns, amount columns, date columns) of the exposure rollup."""
    focus = catalog.focus_brands
    counts = ["pay_n", "pay_n_meal", "pay_n_speaker", "pay_n_travel"] + [f"pay_n_{b.slug}" for b in focus]
    amounts = ["pay_usd", "pay_max"] + [f"pay_usd_{b.slug}" for b in focus]
    dates = ["first_pay_date"] + [f"first_pay_{b.slug}" for b in focus]
    return counts, amounts, dates


def rollup_exposures(events: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per (npi, year): line counts by channel and focus brand, amounts,
    earliest payment dates and distinct payers. Amount totals are 0 when every
    amount is NULL; dates stay NULL."""
    amount = F.col("amount")
    nature = F.col("nature")
    aggs = [
        F.count("*").alias("pay_n"),
        F.count_if(mentions_any(nature, MEAL_KEYWORDS)).alias("pay_n_meal"),
        F.count_if(mentions_any(nature, SPEAKER_KEYWORDS)).alias("pay_n_speaker"),
        F.count_if(mentions_any(nature, TRAVEL_KEYWORDS)).alias("pay_n_travel"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("pay_usd"),
        F.coalesce(F.max(amount), F.lit(0.0)).alias("pay_max"),
        F.min("paid_on").alias("first_pay_date"),
        F.count_distinct("manufacturer").alias("n_manufacturers"),
    ]
    for b in catalog.focus_brands:
        hit = names_product(PRODUCT_COLUMNS, [b.brand])
        aggs += [
            F.count_if(hit).alias(f"pay_n_{b.slug}"),
            F.coalesce(F.sum(F.when(hit, amount)), F.lit(0.0)).alias(f"pay_usd_{b.slug}"),
            F.min(F.when(hit, F.col("paid_on"))).alias(f"first_pay_{b.slug}"),
        ]
    return events.groupBy(*KEY).agg(*aggs)


def panel_columns(catalog: Catalog) -> list[str]:
    counts, amounts, dates = exposure_columns(catalog)
    focus = [b.slug for b in catalog.focus_brands]
    return (
        ["npi", "year", "rx_total", "cost_total", "beneficiaries", "n_drugs", "specialty", "state"]
        + outcome_columns(catalog)
        + ["pay_n", "pay_n_meal", "pay_n_speaker", "pay_n_travel"]
        + [f"pay_n_{s}" for s in focus]
        + ["pay_usd", "pay_max"]
        + [f"pay_usd_{s}" for s in focus]
        + dates
        + ["n_manufacturers", "promoted", "promoted_strict"]
        + ["rx_total_prior", "rx_glp1_prior", "pay_n_prior", "rx_trend_prior"]
    )


def flag_exposure(panel: DataFrame, thresholds: Sequence[int] = (1, 3)) -> DataFrame:
    """Flag exposure counts at or above each threshold."""
    loose, strict = thresholds
    return panel.withColumn("promoted", F.col("pay_n") >= F.lit(loose)).withColumn(
        "promoted_strict", F.col("pay_n") >= F.lit(strict)
    )


def lag_features(panel: DataFrame) -> DataFrame:
    """Previous-row values within each unit's history (a gap year is skipped over)."""
    w = Window.partitionBy("npi").orderBy("year")
    prior = F.lag("rx_total", 1).over(w)
    return (
        panel.withColumn("rx_total_prior", prior)
        .withColumn("rx_glp1_prior", F.lag("rx_glp1", 1).over(w))
        .withColumn("pay_n_prior", F.lag("pay_n", 1).over(w))
        .withColumn("rx_trend_prior", prior - F.lag("rx_total", 2).over(w))
    )


def join_rollups(outcomes: DataFrame, exposures: DataFrame, catalog: Catalog) -> DataFrame:
    """Left-join the exposure rollup onto the outcome rollup and fill gaps with 0."""
    counts, amounts, _ = exposure_columns(catalog)
    joined = outcomes.join(exposures, KEY, "left")
    fills = {c: 0 for c in counts} | {c: 0.0 for c in amounts}
    return joined.fillna(fills)


def build_panel(
    facts: DataFrame, events: DataFrame, catalog: Catalog, spec: StudySpec = DEFAULT_SPEC
) -> DataFrame:
    """Facts and cleaned events -> one row per (npi, year) with the 32 panel columns."""
    panel = join_rollups(rollup_outcomes(facts, catalog), rollup_exposures(events, catalog), catalog)
    panel = lag_features(flag_exposure(panel, spec.exposure_thresholds))
    return panel.select(*panel_columns(catalog))


def panel_summary(panel: DataFrame) -> DataFrame:
    """Per year and overall (year NULL): rows, distinct units, exposed rows and
    share, and mean outcome."""
    out = panel.rollup("year").agg(
        F.count("*").alias("rows"),
        F.count_distinct("npi").alias("units"),
        F.count_if(F.col("pay_n") >= 1).alias("exposed"),
        F.avg("rx_total").alias("mean_rx"),
    )
    return out.select(
        F.col("year").cast("int"),
        "rows",
        "units",
        "exposed",
        F.try_divide(F.col("exposed"), F.col("rows")).cast("double").alias("exposed_share"),
        "mean_rx",
    )


def pivot_periods(panel: DataFrame, measure: str, years: Sequence[int]) -> DataFrame:
    """Long to wide: one row per unit and a ``{measure}_{year}`` column per year.

    Cells are means of the rows that fall in them; absent cells are NULL.
    """
    return panel.groupBy("npi").agg(
        *[
            F.avg(F.when(F.col("year") == y, F.col(measure))).cast("double").alias(f"{measure}_{y}")
            for y in years
        ]
    )


def segment_trends(
    panel: DataFrame, years: Sequence[int], by: str = "specialty", missing: str = "UNKNOWN"
) -> DataFrame:
    """Per segment and year: rows, promoted rows and share, mean outcome, and
    the growth of the mean since the segment's previous panel year.

    Shows whether the segments that promotion reaches were already growing
    faster. A NULL segment is labelled ``missing``. The prior mean is the same
    segment's mean in the previous year of ``years`` (NULL when the segment
    has no rows then); growth is in percent and NULL when the prior mean is 0.
    The rollup is one hash aggregate; the prior-year lookup joins that small
    result (one row per segment and year) to itself.
    """
    steps = [v for prev, year in zip(years, years[1:]) for v in (F.lit(year), F.lit(prev))]
    previous = F.create_map(*steps) if steps else F.create_map().cast("map<int,int>")
    grouped = (
        panel.select(F.coalesce(F.col(by), F.lit(missing)).alias(by), "year", "pay_n", "rx_total")
        .groupBy(by, "year")
        .agg(
            F.count("*").alias("units"),
            F.count_if(F.col("pay_n") >= 1).alias("promoted_units"),
            F.avg("rx_total").alias("mean_rx"),
        )
    )
    prior = grouped.select(
        F.col(by).alias("_seg"), F.col("year").alias("_prev"), F.col("mean_rx").alias("prior_mean_rx")
    )
    current = grouped.withColumn("_prev", F.try_element_at(previous, F.col("year")))
    joined = current.join(
        prior, (current[by] == prior["_seg"]) & (current["_prev"] == prior["_prev"]), "left"
    )
    growth = F.when(
        F.col("prior_mean_rx") != 0,
        F.lit(100.0) * (F.col("mean_rx") - F.col("prior_mean_rx")) / F.col("prior_mean_rx"),
    )
    return joined.select(
        current[by],
        F.col("year").cast("int"),
        "units",
        "promoted_units",
        (F.col("promoted_units") / F.col("units")).cast("double").alias("promoted_share"),
        "mean_rx",
        "prior_mean_rx",
        growth.alias("growth_pct"),
    )
