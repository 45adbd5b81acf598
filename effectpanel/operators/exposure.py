"""Descriptive views of promotion events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectpanel.functions.frames import beside
from effectpanel.functions.parsing import strip_edges

# Sub-groups per group for exact top-k selection; a hot group is spread over
# this many window tasks.
TOP_K_SALTS = 64


def payer_concentration(events: DataFrame, top: int = 10, salts: int = TOP_K_SALTS) -> DataFrame:
    """Per payer and year: lines, distinct recipients, and the share of lines
    that went to the ``top`` recipients with the most lines (ties by key).

    Payer text is compared upper-cased and edge-stripped, so spelling
    variants of one payer count together. Lines are first counted per
    (payer, year, recipient) with map-side partial aggregation, so a recipient
    holding a large share of all lines becomes one row per task. The top
    recipients are found in two exact steps: the best ``top`` of each
    (payer, year, hash of recipient) sub-group, then the best ``top`` of those
    candidates. A payer holding a third of all lines is thus spread over
    ``salts`` window tasks, and the second step reads at most ``top * salts``
    rows per payer and year.
    """
    payer = F.upper(strip_edges(F.col("manufacturer")))
    per_recipient = (
        events.select(payer.alias("payer"), "year", "npi")
        .where(F.col("payer").isNotNull() & (F.col("payer") != ""))
        .groupBy("payer", "year", "npi")
        .agg(F.count("*").alias("lines"))
    )
    order = [F.col("lines").desc(), F.col("npi").asc()]
    salt = F.pmod(F.xxhash64("npi"), F.lit(salts))
    in_sub_group = Window.partitionBy("payer", "year", "_salt").orderBy(*order)
    candidates = (
        per_recipient.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(in_sub_group))
        .where(F.col("_r") <= top)
    )
    in_group = Window.partitionBy("payer", "year").orderBy(*order)
    leaders = (
        candidates.withColumn("_r", F.row_number().over(in_group))
        .where(F.col("_r") <= top)
        .groupBy("payer", "year")
        .agg(F.sum("lines").alias("top_lines"))
    )
    groups = per_recipient.groupBy("payer", "year").agg(
        F.count("*").alias("recipients"), F.sum("lines").alias("lines")
    )
    return groups.join(leaders, ["payer", "year"]).select(
        "payer",
        F.col("year").cast("int"),
        "lines",
        "recipients",
        "top_lines",
        (F.col("top_lines") / F.col("lines")).alias("top_share"),
    )


def payer_reach(events: DataFrame, panel: DataFrame, by: str = "specialty", missing: str = "UNKNOWN") -> DataFrame:
    """Per payer and year: prescribers reached and their mean outcome, against
    the prescribers of the same segment that the payer did not reach.

    A panel row (npi, year) is reached by a payer when it received at least
    one line from that payer in that year. For each segment (NULL labelled
    ``missing``) the unreached mean is the segment's total minus the reached
    part, so no unreached set is ever materialised. ``expected_rx`` weights
    those unreached means by the payer's reached units per segment, over the
    segments that have unreached units (``matched_reached`` units), and
    ``reach_gap`` is the matched reached mean minus that expectation.

    Every step is an aggregate: reached units per (payer, year, npi) with
    map-side partial aggregation, then per (payer, year, segment) sums joined
    to per (year, segment) totals, both small.
    """
    payer = F.upper(strip_edges(F.col("manufacturer")))
    reached = (
        events.select(payer.alias("payer"), "npi", "year")
        .where(F.col("payer").isNotNull() & (F.col("payer") != ""))
        .groupBy("payer", "year", "npi")
        .agg(F.count("*").alias("_lines"))
    )
    units = panel.select("npi", "year", F.coalesce(F.col(by), F.lit(missing)).alias("_seg"), "rx_total")
    per_seg = (
        reached.join(units, ["npi", "year"])
        .groupBy("payer", "year", "_seg")
        .agg(F.count("*").alias("_nr"), F.sum("rx_total").alias("_sr"))
    )
    totals = units.groupBy("year", "_seg").agg(F.count("*").alias("_na"), F.sum("rx_total").alias("_sa"))
    nu = F.col("_na") - F.col("_nr")
    mean_u = (F.col("_sa") - F.col("_sr")) / nu
    matched = nu > 0
    out = (
        per_seg.join(totals, ["year", "_seg"])
        .groupBy("payer", "year")
        .agg(
            F.sum("_nr").alias("reached"),
            (F.sum("_sr") / F.sum("_nr")).alias("mean_rx_reached"),
            F.sum(F.when(matched, F.col("_nr"))).alias("_nm"),
            F.sum(F.when(matched, F.col("_sr"))).alias("_sm"),
            F.sum(F.when(matched, F.col("_nr") * mean_u)).alias("_em"),
        )
    )
    has = F.col("_nm") > 0
    return out.select(
        "payer",
        F.col("year").cast("int"),
        "reached",
        "mean_rx_reached",
        F.coalesce(F.col("_nm"), F.lit(0)).cast("long").alias("matched_reached"),
        F.when(has, F.col("_em") / F.col("_nm")).alias("expected_rx"),
        F.when(has, (F.col("_sm") - F.col("_em")) / F.col("_nm")).alias("reach_gap"),
    )


def reach_did(events: DataFrame, panel: DataFrame, pre: int, post: int) -> DataFrame:
    """Per payer: difference-in-differences of the prescribers it first reached
    in ``post`` against prescribers promoted by nobody in either year.

    Units are prescribers with panel rows in both years. A unit is newly
    reached by a payer when it had no line from that payer in ``pre`` and at
    least one in ``post`` (lines from other payers do not matter); the
    control group is shared by every payer. One row per payer with newly
    reached units: their count and mean change, the control count and mean
    change, and the difference.

    Lines are reduced to one row per (payer, prescriber) with map-side
    partial aggregation before meeting the per-prescriber change table, and
    the control means are one global aggregate placed beside every row.
    """
    both = (
        panel.where(F.col("year").isin(pre, post))
        .groupBy("npi")
        .agg(
            F.count("*").alias("_rows"),
            F.max(F.when(F.col("year") == pre, F.col("rx_total"))).alias("_y_pre"),
            F.max(F.when(F.col("year") == post, F.col("rx_total"))).alias("_y_post"),
            F.max(F.when(F.col("year") == pre, F.col("pay_n"))).alias("_p_pre"),
            F.max(F.when(F.col("year") == post, F.col("pay_n"))).alias("_p_post"),
        )
        .where(F.col("_rows") == 2)
        .select("npi", (F.col("_y_post") - F.col("_y_pre")).alias("_chg"), "_p_pre", "_p_post")
    )
    controls = both.where((F.col("_p_pre") == 0) & (F.col("_p_post") == 0)).agg(
        F.count("*").alias("n_control"), F.avg("_chg").alias("change_control")
    )
    payer = F.upper(strip_edges(F.col("manufacturer")))
    newly = (
        events.where(F.col("year").isin(pre, post))
        .select(payer.alias("payer"), "npi", "year")
        .where(F.col("payer").isNotNull() & (F.col("payer") != ""))
        .groupBy("payer", "npi")
        .agg(
            F.count_if(F.col("year") == pre).alias("_l_pre"),
            F.count_if(F.col("year") == post).alias("_l_post"),
        )
        .where((F.col("_l_pre") == 0) & (F.col("_l_post") > 0))
    )
    per_payer = (
        newly.join(both.select("npi", "_chg"), "npi")
        .groupBy("payer")
        .agg(F.count("*").alias("n_reached"), F.avg("_chg").alias("change_reached"))
    )
    return beside(per_payer, controls).select(
        "payer",
        "n_reached",
        "change_reached",
        "n_control",
        "change_control",
        (F.col("change_reached") - F.col("change_control")).alias("did"),
    )
