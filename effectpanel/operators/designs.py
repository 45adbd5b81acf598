"""Comparisons of newly promoted units with never-promoted ones, year by year.

All units compared have a panel row in every year. Each is reduced to one row
first, with its outcome of every year beside each other, so the panel is
shuffled once however many designs and pairs of years are compared. The pair
that ends in the last year holds the effect; earlier pairs are placebos.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectpanel.functions.parsing import strip_edges


@dataclass(frozen=True)
class BrandDesign:
    """Units that ``exposure`` reaches in the last year, and never ``before`` it."""

    name: str
    exposure: str
    before: str
    outcome: str


def _kind(year_to: int, post: int) -> str:
    return "real" if year_to == post else "placebo"


def _outcome(column: str, year: int) -> Column:
    return F.max(F.when(F.col("year") == year, F.col(column)))


def brand_designs(panel: DataFrame, years: Sequence[int], designs: Sequence[BrandDesign]) -> DataFrame:
    """One row per design and adjacent pair of years: arm sizes, mean changes and their difference."""
    years = sorted(years)
    post = years[-1]
    earlier = F.col("year") < post
    columns = [F.count("*").alias("years"), F.max("pay_n").alias("ever")]
    for i, d in enumerate(designs):
        columns += [
            _outcome(d.exposure, post).alias(f"now{i}"),
            F.coalesce(F.max(F.when(earlier, F.col(d.before))), F.lit(0)).alias(f"before{i}"),
            *[_outcome(d.outcome, y).alias(f"y{i}_{y}") for y in years],
        ]
    units = panel.groupBy("npi").agg(*columns).where(F.col("years") == len(years))
    control = F.col("ever") == 0
    rows = []
    for i, d in enumerate(designs):
        treated = (F.col(f"now{i}") >= 1) & (F.col(f"before{i}") == 0)
        for a, b in zip(years, years[1:], strict=False):
            change = F.col(f"y{i}_{b}") - F.col(f"y{i}_{a}")
            rows.append(
                F.struct(
                    F.lit(d.name).alias("design"),
                    F.lit(a).alias("year_from"),
                    F.lit(b).alias("year_to"),
                    F.lit(_kind(b, post)).alias("kind"),
                    F.count_if(treated).alias("n_treated"),
                    F.count_if(control).alias("n_control"),
                    F.avg(F.when(treated, change)).alias("change_treated"),
                    F.avg(F.when(control, change)).alias("change_control"),
                )
            )
    table = units.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    return table.withColumn("did", F.col("change_treated") - F.col("change_control"))


def reach_event_study(
    events: DataFrame, panel: DataFrame, years: Sequence[int], outcome: str = "rx_total"
) -> DataFrame:
    """Per payer and adjacent pair of years: units it first reached in the last
    year against units that nobody promoted in any year.

    Payer text is compared upper-cased and edge-stripped.
    """
    payer = F.upper(strip_edges(F.col("manufacturer")))
    years = sorted(years)
    post = years[-1]
    units = (
        panel.groupBy("npi")
        .agg(
            F.count("*").alias("years"),
            F.max("pay_n").alias("ever"),
            *[_outcome(outcome, y).alias(f"y{y}") for y in years],
        )
        .where(F.col("years") == len(years))
    )
    changes = F.array(
        *[
            F.struct(
                F.lit(a).alias("year_from"),
                F.lit(b).alias("year_to"),
                F.lit(_kind(b, post)).alias("kind"),
                (F.col(f"y{b}") - F.col(f"y{a}")).alias("change"),
            )
            for a, b in zip(years, years[1:], strict=False)
        ]
    )
    reached = (
        events.where(F.col("year").isin(years))
        .groupBy(payer.alias("payer"), "npi")
        .agg(F.min("year").alias("first"))
        .where((F.col("first") == post) & (F.col("payer") != ""))
    )
    pair = ["year_from", "year_to", "kind"]
    treated = (
        reached.join(units.select("npi", changes.alias("changes")), "npi")
        .select("payer", F.inline("changes"))
        .groupBy("payer", *pair)
        .agg(F.count("*").alias("n_treated"), F.avg("change").alias("change_treated"))
    )
    # One row per pair of years, so it is broadcast.
    controls = (
        units.where("ever = 0")
        .select(F.inline(changes))
        .groupBy("year_from")
        .agg(F.count("*").alias("n_control"), F.avg("change").alias("change_control"))
    )
    return treated.join(F.broadcast(controls), "year_from", "left").select(
        "payer",
        *pair,
        "n_treated",
        F.coalesce("n_control", F.lit(0)).alias("n_control"),
        (F.col("change_treated") - F.col("change_control")).alias("did"),
    )


def staggered_adoption(panel: DataFrame, years: Sequence[int], min_exposure: int = 1) -> DataFrame:
    """The effect for every first-exposure year, against units exposed never or not yet.

    Units have a row in every year; those exposed in the first year have no year
    before exposure and are left out. ``effect`` is the change in mean outcome since the
    year before first exposure (``base``), minus that of the comparison units: those
    never exposed, or for ``not_yet`` also those first exposed after both years. Rows
    with a NULL ``start_year`` average the effects of one ``event_time``, weighted by
    treated units.

    Means of differences are differences of means here, so everything follows from one
    small table of outcome sums by start year and year.
    """
    years = sorted(set(years))
    first = F.min(F.when(F.col("pay_n") >= min_exposure, F.col("year")))
    outcomes = [F.sum(F.when(F.col("year") == y, F.col("rx_total"))).alias(f"y{y}") for y in years]
    units = (
        panel.where(F.col("year").isin(years))
        .groupBy("npi")
        .agg(F.count("*").alias("rows"), first.alias("start"), *outcomes)
        .where((F.col("rows") == len(years)) & (F.col("start").isNull() | (F.col("start") > years[0])))
    )
    pairs = [(y, base) for base in years[:-1] for y in years if y != base]
    if not pairs:
        return units.select(
            F.lit("never").alias("comparison"), F.col("start").cast("int").alias("start_year"),
            F.lit(0).alias("event_time"), F.lit(0).cast("long").alias("n_treated"),
            F.lit(0).cast("long").alias("n_comparison"), F.lit(0.0).alias("effect"),
        ).limit(0)
    sums = units.groupBy("start").agg(F.count("*").alias("n"), *[F.sum(f"y{y}").alias(f"y{y}") for y in years])
    change = F.array(
        *[F.struct(F.lit(y).alias("year"), F.lit(b).alias("base"), (F.col(f"y{y}") - F.col(f"y{b}")).alias("change")) for y, b in pairs]
    )
    # At most one row for each start year, year and base year from here on.
    changes = sums.select("start", "n", F.inline(change))
    before = F.create_map(*[F.lit(v) for pair in zip(years[1:], years) for v in pair])
    treated = changes.where(F.col("base") == before[F.col("start")]).select(
        F.explode(F.array(F.lit("never"), F.lit("not_yet"))).alias("comparison"), "start", "year", "base",
        F.col("n").alias("n_treated"), (F.col("change") / F.col("n")).alias("own"),
    )
    other = changes.toDF("other_start", "other_n", "other_year", "other_base", "other_change")
    later = (F.col("comparison") == "not_yet") & (F.col("other_start") > F.greatest("start", "year"))
    same = (F.col("year") == F.col("other_year")) & (F.col("base") == F.col("other_base"))
    compared = (
        treated.join(F.broadcast(other), same & (F.col("other_start").isNull() | later), "left")
        .groupBy("comparison", "start", "year", "n_treated", "own")
        .agg(F.coalesce(F.sum("other_n"), F.lit(0)).alias("n_comparison"), F.sum("other_change").alias("change"))
    )
    rows = compared.select(
        "comparison",
        F.col("start").cast("int").alias("start_year"),
        (F.col("year") - F.col("start")).cast("int").alias("event_time"),
        "n_treated",
        "n_comparison",
        (F.col("own") - F.try_divide("change", "n_comparison")).alias("effect"),
    )
    known = rows.where(F.col("effect").isNotNull())
    overall = known.groupBy("comparison", "event_time").agg(
        F.sum("n_treated").alias("total"), (F.sum(F.col("effect") * F.col("n_treated")) / F.sum("n_treated")).alias("effect")
    )
    return rows.unionByName(
        overall.select(
            "comparison", F.lit(None).cast("int").alias("start_year"), "event_time",
            F.col("total").alias("n_treated"), F.lit(None).cast("long").alias("n_comparison"), "effect",
        )
    )


def withdrawal_effects(panel: DataFrame, years: Sequence[int], outcome: str = "rx_total") -> DataFrame:
    """What the outcome does when promotion stops, for every year in which it stopped for someone.

    Units have a row in every year. Those promoted in the year before ``stop_year`` (the
    base) and in no year from then on have stopped; those promoted in the base and every
    later year are compared with them. Changes are taken from the base to every other year;
    years before it show whether both groups were moving apart already.
    """
    years = sorted(set(years))
    units = (
        panel.where(F.col("year").isin(years))
        .groupBy("npi")
        .agg(
            F.count("*").alias("rows"),
            *[_outcome(outcome, y).alias(f"y{y}") for y in years],
            *[_outcome("pay_n", y).alias(f"n{y}") for y in years],
        )
        .where(F.col("rows") == len(years))
    )
    rows = []
    for i, (base, stop) in enumerate(zip(years, years[1:], strict=False), start=1):
        later = [F.coalesce(F.col(f"n{y}"), F.lit(0)) for y in years[i:]]
        promoted = F.col(f"n{base}") >= 1
        stopped = promoted & (F.greatest(F.lit(0), *later) == 0)
        continued = promoted & (F.least(F.lit(1), *later) >= 1)
        for year in years:
            if year == base:
                continue
            change = F.col(f"y{year}") - F.col(f"y{base}")
            rows.append(
                F.struct(
                    F.lit(stop).alias("stop_year"),
                    F.lit(year).alias("year"),
                    F.count_if(stopped).alias("n_stopped"),
                    F.count_if(continued).alias("n_continued"),
                    F.avg(F.when(stopped, change)).alias("stopped_change"),
                    F.avg(F.when(continued, change)).alias("continued_change"),
                )
            )
    if not rows:
        raise ValueError("stopping needs at least two years")
    table = units.agg(F.array(*rows).alias("rows")).select(F.inline("rows")).where("n_stopped > 0")
    return table.withColumn("effect", F.col("stopped_change") - F.col("continued_change"))
