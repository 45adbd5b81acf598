"""Operators checked against brute-force versions on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectpanel.functions.parsing import strip_all_space, strip_edges, to_date_ntz, to_number
from effectpanel.functions.predicates import mentions_any, names_product
from effectpanel.operators import matching, uplift
from effectpanel.operators.ranking import (
    exact_quantiles,
    global_rank,
    pseudonymize,
    quantile_bins,
    stratified_folds,
)


# -- typing landed text ------------------------------------------------------------


def test_to_number_accepts_only_plain_decimals(spark):
    cases = [
        ("12", 12.0),
        ("12.50", 12.5),
        ("-3", -3.0),
        (".5", 0.5),
        ("1,234.00", None),
        ("NaN", None),
        ("NA", None),
        ("", None),
        (None, None),
        ("12 ", None),
        ("1e3", None),
        ("abc", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(to_number("v")).collect()]
    assert got == [e for _, e in cases]


def test_to_date_ntz_reads_both_layouts_and_rejects_impossible_dates(spark):
    cases = [
        ("03/07/2021", dt.datetime(2021, 3, 7)),
        ("3/7/2021", dt.datetime(2021, 3, 7)),
        ("2021-03-07", dt.datetime(2021, 3, 7)),
        ("02/30/2021", None),
        ("02/29/2020", dt.datetime(2020, 2, 29)),
        ("13/01/2021", None),
        ("", None),
        (None, None),
        ("March 7, 2021", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(to_date_ntz("v")).collect()]
    assert got == [e for _, e in cases]


def test_strip_all_space_removes_tabs_and_inner_space(spark):
    df = spark.createDataFrame([(" 123\t",), ("1 2 3",), ("  ",), (None,)], "v string")
    assert [r[0] for r in df.select(strip_all_space("v")).collect()] == ["123", "123", None, None]


def test_strip_edges_trims_every_white_space_kind_and_keeps_inner_space(spark):
    cases = [
        (" \t\n\x0b\f\rBrand Name \t", "Brand Name"),
        ("Brand", "Brand"),
        ("\t\t", ""),
        ("\u00a0Brand", "\u00a0Brand"),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    assert [r[0] for r in df.select(strip_edges("v")).collect()] == [e for _, e in cases]


def test_names_product_matches_whole_slot_in_any_case(spark):
    rows = [
        ("Semavira", None),
        ("  semavira\t", None),
        ("Semavira Pen Device", None),
        (None, "TIRZORA"),
        (None, None),
        ("Other", "Semaviraa"),
    ]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(names_product(["a", "b"], ["Semavira", "Tirzora"])).collect()]
    assert got == [True, True, False, True, False, False]


def test_mentions_any_is_case_blind_and_null_safe(spark):
    df = spark.createDataFrame([("Food and Beverage",), ("TRAVEL",), (None,), ("Gift",)], "v string")
    got = [r[0] for r in df.select(mentions_any(F.col("v"), ["food", "travel"])).collect()]
    assert got == [True, True, False, False]


# -- distributed ranks ----------------------------------------------------------------


def _skewed_scores(n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of all units share one score, the rest are spread out.
        v = 5.0 if i % 3 == 0 else round(rng.uniform(-10, 10), 3)
        rows.append((f"u{i:05d}", v))
    return rows


def test_global_rank_equals_sorted_position_under_a_hot_value(spark):
    rows = _skewed_scores()
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r["k"]: (r["rank"], r["_n"]) for r in global_rank(df, [F.col("v").asc(), F.col("k").asc()]).collect()}
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert {k: got[k][0] for k, _ in rows} == {k: i + 1 for i, (k, _) in enumerate(expected)}
    assert {n for _, n in got.values()} == {len(rows)}


def test_quantile_bins_follow_the_rank_rule(spark):
    rows = _skewed_scores(n=97)
    df = spark.createDataFrame(rows, "npi string, uplift double")
    got = {r["npi"]: r["bin"] for r in quantile_bins(df, "uplift", "npi", 10).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    n = len(order)
    expected = {k: max(1, math.ceil(10 * i / (n - 1))) for i, (k, _) in enumerate(order)}
    assert got == expected
    assert set(got.values()) <= set(range(1, 11))


def test_exact_quantiles_interpolate_like_numpy(spark):
    rows = _skewed_scores(n=250, seed=9)
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, "v", probs, "k").first()
    values = np.array([v for _, v in rows])
    for i, p in enumerate(probs):
        assert got[i] == pytest.approx(float(np.quantile(values, p)), abs=1e-9)


def test_stratified_folds_balance_each_arm(spark):
    rows = [(f"n{i:04d}", 1 if i % 7 == 0 else 0) for i in range(503)]
    df = spark.createDataFrame(rows, "npi string, t int")
    folds = stratified_folds(df, "npi", "t", 5, 42).collect()
    assert len(folds) == len(rows)
    for arm in (0, 1):
        sizes = [sum(1 for r in folds if r["t"] == arm and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = {r["npi"]: r["fold"] for r in stratified_folds(df.repartition(3), "npi", "t", 5, 42).collect()}
    assert again == {r["npi"]: r["fold"] for r in folds}
    other = {r["npi"]: r["fold"] for r in stratified_folds(df, "npi", "t", 5, 7).collect()}
    assert other != again


def test_pseudonyms_number_keys_in_order(spark):
    keys = ["0003", "0001", "0010", "0002"]
    df = spark.createDataFrame([(k,) for k in keys], "npi string")
    got = {r["npi"]: r["pseudonym"] for r in pseudonymize(df, "npi", "HCP").collect()}
    assert got == {"0001": "HCP-000001", "0002": "HCP-000002", "0003": "HCP-000003", "0010": "HCP-000004"}


# -- matching -------------------------------------------------------------------------


def _brute_nearest(treated, controls):
    """Nearest control by |logit difference|, ties to the smaller control key."""
    out = {}
    for tk, tl in treated:
        best = min(controls, key=lambda c: (abs(tl - c[1]), c[0]))
        out[tk] = (best[0], abs(tl - best[1]))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_controls_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        t = 1 if rng.random() < 0.3 else 0
        # Rounded logits create exact ties between controls and treated units.
        rows.append((f"p{i:04d}", t, round(rng.gauss(0, 1), 2)))
    df = spark.createDataFrame(rows, "npi string, t int, logit double").withColumn(
        "on_support", F.lit(True)
    )
    got = {r["treated_npi"]: (r["control_npi"], r["distance"]) for r in matching.nearest_controls(df).collect()}
    treated = [(k, lg) for k, t, lg in rows if t == 1]
    controls = [(k, lg) for k, t, lg in rows if t == 0]
    expected = _brute_nearest(treated, controls)
    assert set(got) == set(expected)
    for k, (ck, d) in expected.items():
        assert got[k][1] == pytest.approx(d, abs=1e-12)
        assert got[k][0] == ck


def test_caliper_keeps_pairs_within_a_fifth_of_the_logit_sd(spark):
    rows = [("a", 1, 0.0), ("b", 0, 0.05), ("c", 1, 3.0), ("d", 0, 1.0), ("e", 0, -1.0)]
    df = spark.createDataFrame(rows, "npi string, t int, logit double").withColumn("on_support", F.lit(True))
    sd = float(np.std([r[2] for r in rows]))
    got = {(r["treated_npi"], r["control_npi"]) for r in matching.caliper_match(df, 0.2).collect()}
    expected = {("a", "b")} if 0.05 <= 0.2 * sd else set()
    assert 2.0 > 0.2 * sd
    assert got == expected


def test_fit_logistic_reaches_the_penalised_optimum(spark):
    rng = np.random.default_rng(5)
    n, p = 300, 4
    x = rng.normal(size=(n, p))
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ np.array([1.0, -0.5, 0.0, 2.0]) - 0.3)))).astype(int)
    rows = [(f"u{i}", int(y[i]), *map(float, x[i])) for i in range(n)]
    cols = [f"x{j}" for j in range(p)]
    df = spark.createDataFrame(rows, "npi string, t int, " + ", ".join(f"{c} double" for c in cols))
    b0, w = matching.fit_logistic(df.repartition(4), cols, "t", c=1.0)
    beta = np.array([b0, *w])
    design = np.column_stack([np.ones(n), x])
    prob = 1 / (1 + np.exp(-(design @ beta)))
    # The gradient of 0.5|w|^2 + C * sum(log-loss) vanishes at the optimum.
    grad = design.T @ (prob - y) + np.concatenate([[0.0], beta[1:]])
    assert np.max(np.abs(grad)) < 1e-8


def test_matched_effects_weight_reused_controls(spark):
    sample = spark.createDataFrame(
        [("t1", 1, 10.0, 20.0), ("t2", 1, 12.0, 18.0), ("c1", 0, 10.0, 11.0), ("c2", 0, 9.0, 9.0)],
        "npi string, treated int, y_pre double, y_post double",
    )
    # Control c1 is reused by both treated units; c2 is unmatched.
    pairs = spark.createDataFrame([("t1", "c1", 0.0), ("t2", "c1", 0.1)], "treated_npi string, control_npi string, distance double")
    got = {r["estimate"]: r["value"] for r in matching.matched_effects(sample, pairs).collect()}
    assert got["naive"] == pytest.approx(19.0 - 10.0)
    assert got["psm"] == pytest.approx(((20 - 11) + (18 - 11)) / 2)
    assert got["did"] == pytest.approx(((10 + 6) / 2) - ((1 + 0) / 2))
    assert got["psm_did"] == pytest.approx(((10 - 1) + (6 - 1)) / 2)


# -- uplift evaluation -------------------------------------------------------------------


def _brute_qini(rows, points=20):
    order = sorted(rows, key=lambda r: (-r[3], r[0]))
    n = len(order)
    curve = []
    for i in range(1, points + 1):
        k = max(n * i // points, 2)
        top = order[:k]
        yt = [r[2] for r in top if r[1] == 1]
        yc = [r[2] for r in top if r[1] == 0]
        if yt and yc:
            curve.append((i, i / points, k, (sum(yt) / len(yt) - sum(yc) / len(yc)) * k))
    last = curve[-1][3]
    v = [(f, g - last * f) for _, f, _, g in curve]
    area = sum((v[j][0] - v[j - 1][0]) * (v[j][1] + v[j - 1][1]) / 2 for j in range(1, len(v)))
    return curve, area


def test_qini_curve_and_area_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(333):
        t = 1 if rng.random() < 0.4 else 0
        u = round(rng.uniform(-3, 3), 1)
        rows.append((f"q{i:04d}", t, float(rng.randint(0, 50) + (5 * u if t else 0)), u))
    df = spark.createDataFrame(rows, "npi string, t int, y double, uplift double")
    curve = uplift.qini_curve(df, 20)
    got = [(r["point"], r["fraction"], r["k"], r["gain"]) for r in curve.orderBy("point").collect()]
    expected, area = _brute_qini(rows)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    for g, e in zip(got, expected):
        assert g[3] == pytest.approx(e[3], rel=1e-9, abs=1e-9)
    assert uplift.qini_area(curve).first()["area"] == pytest.approx(area, rel=1e-9, abs=1e-9)


def test_response_segments_apply_rules_in_order(spark):
    rows = [("a", -1.0, 5.0), ("b", 4.0, 1.0), ("c", 1.0, 9.0), ("d", 1.0, 0.0), ("e", 0.0, 3.0)]
    df = spark.createDataFrame(rows, "npi string, uplift double, pred_control double")
    p75 = float(np.quantile([r[1] for r in rows], 0.75))
    med = float(np.median([r[2] for r in rows]))

    def label(u, pc):
        if u < 0:
            return "Sleeping Dog"
        if u > p75:
            return "Persuadable"
        if pc > med:
            return "Sure Thing"
        return "Lost Cause"

    got = {r["npi"]: r["segment"] for r in uplift.response_segments(df).collect()}
    assert got == {k: label(u, pc) for k, u, pc in rows}


# -- worked examples --------------------------------------------------------------------


def _eight_units(spark, sign=1.0):
    rows = [
        (f"e{i}", 1 if i % 2 == 0 else 0, float(y), sign * float(8 - i))
        for i, y in enumerate([20, 10, 16, 10, 12, 10, 8, 10])
    ]
    return spark.createDataFrame(rows, "npi string, t int, y double, uplift double")


def test_qini_worked_example(spark):
    # Four points over eight units: slices of 2, 4, 6 and 8.
    curve = uplift.qini_curve(_eight_units(spark), 4)
    assert [r["gain"] for r in curve.orderBy("point").collect()] == pytest.approx([20.0, 32.0, 36.0, 32.0])
    assert uplift.qini_area(curve).first()["area"] == pytest.approx(8.5)
    reversed_area = uplift.qini_area(uplift.qini_curve(_eight_units(spark, -1.0), 4)).first()["area"]
    assert reversed_area == pytest.approx(-8.5)


def test_outcome_noise_and_power_worked_example(spark):
    from effectpanel.operators import power

    last = [60, 88, 39, 55, 150, 56, 24, 14]
    rows = [(f"w{i}", 2022, float(y)) for i, y in enumerate(last)]
    panel = spark.createDataFrame(rows, "npi string, year int, rx_total double")
    noise = power.outcome_noise(panel, 2021, 2022).first()
    assert noise["units"] == 8
    assert noise["mean"] == pytest.approx(60.75)
    assert noise["sd_level"] == pytest.approx(42.7175, abs=1e-4)
    assert noise["sd_change"] is None
    grid = spark.createDataFrame(
        [(8, 60.75, 42.7175, 8.2664)], "units bigint, mean double, sd_level double, sd_change double"
    )
    table = {r["lift"]: r for r in power.power_table(grid, (0.20, 0.10), 8, 0.05).collect()}
    assert table[0.20]["n_change"] == pytest.approx(9.7985, abs=1e-4)
    assert table[0.20]["design_effect"] == pytest.approx(1.35)
    assert table[0.20]["feasible"] is False


def test_quantile_bin_sizes_for_a_large_cohort(spark):
    n = 18_528
    df = spark.range(n).select(
        F.format_string("%06d", F.col("id")).alias("npi"), (F.col("id") % 997).cast("double").alias("uplift")
    )
    sizes = {r["bin"]: r["count"] for r in quantile_bins(df, "uplift", "npi", 10).groupBy("bin").count().collect()}
    assert sizes == {b: (1852 if b in (4, 7) else 1853) for b in range(1, 11)}


def test_payer_concentration_top_k_is_exact_with_a_hot_payer_and_ties(spark):
    from collections import Counter

    from effectpanel.operators.exposure import payer_concentration

    # Made-up payment lines: one payer holds most lines, many recipients tie at
    # the top-10 boundary, and payer text varies in case and padding.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        npi = f"N{rng.randrange(400):04d}"
        payer = rng.choice([" Big Pharma ", "big pharma", "BIG PHARMA"]) if i % 4 else "Small Co"
        rows.append((payer, npi, 2021 + (i % 2)))
    rows += [("Small Co", f"T{j:02d}", 2021) for j in range(30) for _ in range(3)]
    rows += [(None, "N0001", 2021), ("  ", "N0002", 2021)]
    events = spark.createDataFrame(rows, "manufacturer string, npi string, year int")
    got = {(r["payer"], r["year"]): r for r in payer_concentration(events, top=10, salts=7).collect()}

    per = Counter()
    for payer, npi, year in rows:
        name = (payer or "").strip().upper()
        if name:
            per[(name, year, npi)] += 1
    groups = {}
    for (name, year, npi), n in per.items():
        groups.setdefault((name, year), []).append((-n, npi))
    assert set(got) == set(groups)
    for key, members in groups.items():
        members.sort()
        lines = sum(-n for n, _ in members)
        top = sum(-n for n, _ in members[:10])
        r = got[key]
        assert (r["lines"], r["recipients"], r["top_lines"]) == (lines, len(members), top)
        assert r["top_share"] == pytest.approx(top / lines)
