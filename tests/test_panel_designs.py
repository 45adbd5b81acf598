"""Panel regressions, staggered adoption, territory holdouts and weighting against plain calculations.

All units are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import statistics
import tempfile
from collections import Counter

import numpy as np
import pytest

from effectpanel.operators.designs import staggered_adoption
from effectpanel.operators.did import fixed_effects
from effectpanel.operators.features import Features
from effectpanel.operators.matching import common_support, propensity_scores, weighted_balance, weighted_effects
from effectpanel.operators.power import territory_power
from effectpanel.plans.studies import publish_review
from effectpanel.plans.study import Study
from effectpanel.sources import payments

YEARS = [2018, 2019, 2021, 2022]


@pytest.fixture(scope="module")
def panel_rows():
    """(npi, year, rx_total, pay_n, state); some units miss a year, one state holds a third of them."""
    rng = random.Random(3)
    rows = []
    for i in range(150):
        start = rng.choice([None, None, *YEARS])
        state = "AA" if i % 3 == 0 else rng.choice(["BB", "CC", "DD", None])
        for year in YEARS:
            if i % 10 == 0 and year == rng.choice(YEARS):
                continue
            paid = 0 if start is None or year < start else rng.randrange(1, 4)
            rows.append((f"n{i:03d}", year, float(rng.randrange(20, 90) + i + 5 * paid), paid, state))
    return rows


@pytest.fixture(scope="module")
def panel(spark, panel_rows):
    return spark.createDataFrame(panel_rows, "npi string, year int, rx_total double, pay_n long, state string").cache()


def _histories(panel_rows):
    units: dict[str, dict[int, tuple[float, int]]] = {}
    for npi, year, y, paid, _ in panel_rows:
        units.setdefault(npi, {})[year] = y, paid
    return {npi: h for npi, h in units.items() if len(h) == len(YEARS)}


def test_fixed_effects_equal_a_regression_on_dummy_variables(spark, panel, panel_rows):
    cohort = {
        npi: int(h[2022][1] > 0) for npi, h in _histories(panel_rows).items() if not any(h[y][1] for y in YEARS[:-1])
    }
    units = sorted(cohort)
    rows = [(i, t) for i in range(len(units)) for t in range(4)]
    history = _histories(panel_rows)
    y = np.array([history[units[i]][YEARS[t]][0] for i, t in rows])
    dummies = np.array([[*(i == j for j in range(len(units))), *(t == k for k in (1, 2, 3))] for i, t in rows], float)
    d = np.array([float(cohort[units[i]] and t == 3) for i, t in rows])
    v = d - dummies @ np.linalg.lstsq(dummies, d, rcond=None)[0]
    x = np.column_stack([dummies, d])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    scores = (v * (y - x @ beta)).reshape(-1, 4).sum(axis=1)
    error = math.sqrt((scores**2).sum()) / (v**2).sum()
    got = fixed_effects(panel, spark.createDataFrame(cohort.items(), "npi string, treated int"), YEARS).first()
    assert tuple(got)[:3] == (len(units), sum(cohort.values()), 4 * len(units))
    want = (beta[-1], error, beta[-1] - 1.96 * error, beta[-1] + 1.96 * error)
    assert tuple(got)[3:] == pytest.approx(want)


def test_fixed_effects_without_an_arm_or_a_second_year_are_null(spark, panel):
    one = spark.createDataFrame([("n001", 0), ("n002", 0)], "npi string, treated int")
    two = spark.createDataFrame([("n001", 0), ("n002", 1)], "npi string, treated int")
    assert tuple(fixed_effects(panel, one, YEARS).first())[3:] == (None,) * 4
    assert tuple(fixed_effects(panel, two, [2022]).first())[3:] == (None,) * 4


def test_staggered_adoption_equals_brute_force(panel, panel_rows):
    units = {
        npi: (min((y for y in YEARS if h[y][1]), default=None), {y: h[y][0] for y in YEARS})
        for npi, h in _histories(panel_rows).items()
    }
    want = {}
    for g, base in zip(YEARS[1:], YEARS):
        for t in YEARS:
            for kind in ("never", "not_yet") if t != base else ():
                own = [y[t] - y[base] for s, y in units.values() if s == g]
                other = [
                    y[t] - y[base]
                    for s, y in units.values()
                    if s is None or (kind == "not_yet" and s > max(g, t))
                ]
                want[kind, g, t - g] = len(own), len(other), statistics.mean(own) - statistics.mean(other)
    for kind, event in {(k, e) for k, _, e in want}:
        alike = [v for (k, g, e), v in want.items() if (k, e) == (kind, event) and g]
        n = sum(v[0] for v in alike)
        want[kind, None, event] = n, None, sum(v[0] * v[2] for v in alike) / n
    got = {tuple(r)[:3]: tuple(r)[3:] for r in staggered_adoption(panel, YEARS).select(
        "comparison", "start_year", "event_time", "n_treated", "n_comparison", "effect").collect()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value), key


def test_staggered_adoption_without_comparison_units(spark):
    rows = [("a", y, float(y), int(y >= 2021)) for y in YEARS]
    panel = spark.createDataFrame(rows, "npi string, year int, rx_total double, pay_n long")
    got = staggered_adoption(panel, YEARS).collect()
    assert len(got) == 6 and all(r.effect is None and r.n_comparison == 0 and r.start_year == 2021 for r in got)
    assert staggered_adoption(panel, [2022]).collect() == []


def test_territory_power_equals_a_plain_calculation(panel, panel_rows):
    last = {npi: (y, state) for npi, year, y, _, state in panel_rows if year == 2022 and state is not None}
    before = {npi: y for npi, year, y, _, _ in panel_rows if year == 2021}
    samples = {
        "level": [(s, y) for y, s in last.values()],
        "change": [(s, y - before[npi]) for npi, (y, s) in last.items() if npi in before],
    }
    got = {(r.measure, r.lift): r for r in territory_power(panel, 2021, 2022, [0.2, 0.01]).collect()}
    mean_level = statistics.mean(y for _, y in samples["level"])
    for name, sample in samples.items():
        groups: dict[str, list[float]] = {}
        for state, x in sample:
            groups.setdefault(state, []).append(x)
        n, k, mean = len(sample), len(groups), statistics.mean(x for _, x in sample)
        b = sum(len(g) * (statistics.mean(g) - mean) ** 2 for g in groups.values()) / (k - 1)
        w = sum((x - statistics.mean(g)) ** 2 for g in groups.values() for x in g) / (n - k)
        m = (n - sum(len(g) ** 2 for g in groups.values()) / n) / (k - 1)
        icc = (b - w) / (b + (m - 1) * w)
        effect = 1 + (n / k - 1) * max(icc, 0)
        for lift in (0.2, 0.01):
            size = 15.68 * statistics.variance(x for _, x in sample) / (lift * mean_level) ** 2 * effect
            want = (n, k, n / k, icc, effect, size, 2 * size <= n)
            assert tuple(got[name, lift])[2:] == pytest.approx(want)


def test_territory_power_is_undefined_for_one_territory(spark):
    rows = [(f"n{i}", 2022, float(i), "AA") for i in range(4)]
    panel = spark.createDataFrame(rows, "npi string, year int, rx_total double, state string")
    for r in territory_power(panel, 2021, 2022, [0.1]).collect():
        assert (r.icc, r.design_effect, r.n_per_arm, r.feasible) == (None, None, None, False)
        assert r.units == (4 if r.measure == "level" else 0)


def test_weighting_equals_a_plain_calculation(spark):
    rng = random.Random(2)
    units = []
    for i in range(300):
        x = rng.gauss(0, 1)
        t = int(rng.random() < 1 / (1 + math.exp(-x)))
        units.append((f"n{i}", t, 1 / (1 + math.exp(-x)), 10 + x, 12 + 3 * x + 2 * t, x))
    scored = common_support(spark.createDataFrame([u[:3] for u in units], "npi string, t int, ps double"))
    sample = spark.createDataFrame([(u[0], u[3], u[4]) for u in units], "npi string, y_pre double, y_post double")
    low = max(min(u[2] for u in units if u[1] == t) for t in (0, 1))
    high = min(max(u[2] for u in units if u[1] == t) for t in (0, 1))
    held = [u for u in units if low <= u[2] <= high]

    def mean(value, arm):
        weights = [(1 / (u[2] if arm else 1 - u[2]), value(u)) for u in held if u[1] == arm]
        return sum(w * v for w, v in weights) / sum(w for w, _ in weights)

    def gap(value):
        return mean(value, 1) - mean(value, 0)

    treated = sum(u[1] for u in held)
    want = (300, len(held), len(held) / 300, treated, len(held) - treated, gap(lambda u: u[4]), gap(lambda u: u[4] - u[3]))
    assert tuple(weighted_effects(sample, scored).first()) == pytest.approx(want)
    inputs = Features(["x"], spark.createDataFrame([(u[0], [u[5]]) for u in units], "npi string, x array<double>"))
    balance = weighted_balance(inputs, scored).first()
    spread = sum(mean(lambda u: u[5] ** 2, t) - mean(lambda u: u[5], t) ** 2 for t in (0, 1)) / 2
    assert balance.smd_after == pytest.approx(gap(lambda u: u[5]) / math.sqrt(spread))
    assert abs(balance.smd_after) < balance.smd_before / 3


def test_propensity_scores_solve_the_penalised_model(spark):
    rng = random.Random(4)
    units = [(f"n{i}", [rng.uniform(0, 5), 7.0, float(i % 3)], int(rng.random() < 0.2 + 0.2 * (i % 3))) for i in range(200)]
    inputs = Features(["a", "flat", "b"], spark.createDataFrame([u[:2] for u in units], "npi string, x array<double>"))
    arms = spark.createDataFrame([(u[0], u[2]) for u in units], "npi string, t int")
    got = {r.npi: r for r in propensity_scores(inputs, arms).collect()}
    x = np.array([u[1] for u in units])
    sd = x.std(axis=0)
    z = np.column_stack([np.ones(200), np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0)])
    ps = np.array([got[u[0]].ps for u in units])
    beta = np.linalg.lstsq(z, np.log(ps / (1 - ps)), rcond=None)[0]
    # At the optimum the gradient of penalty and log-loss is zero, the intercept being free.
    assert z.T @ (ps - np.array([u[2] for u in units])) + beta * [0, 1, 1, 1] == pytest.approx([0] * 4, abs=1e-6)
    assert all(r.logit == pytest.approx(math.log(r.ps / (1 - r.ps))) for r in got.values())


def test_published_rows_count_their_peers(spark, small_dir):
    names = "pseudonym string, specialty string, state string, treated string, uplift_42 double, spread double, shift int, npi string"
    groups = [("Onc", "MA"), ("Onc", "MA"), ("onc", "MA"), ("UNKNOWN", "--"), ("UNKNOWN", "--"), ("Onc", "NY")]
    review = spark.createDataFrame([(f"HCP-{i}", *g, "yes", 0.5, 0.1, 1, f"key{i}") for i, g in enumerate(groups)], names)
    verdict = spark.createDataFrame([(None,)], "passes boolean")
    rows = publish_review(Study(spark, small_dir), review, verdict).collect()
    assert {r.pseudonym: r.peers for r in rows} == {f"HCP-{i}": Counter(groups)[g] for i, g in enumerate(groups)}
    assert all(r.ranking_passes is False for r in rows) and "npi" not in rows[0].asDict()


def test_csv_text_arrives_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    slots = [f"Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_{i}" for i in (2, 1)]
    text = 'Covered_Recipient_NPI,' + ",".join(slots) + '\n" 007\t","a, ""b""\r\nc",NA\n008,,Ünï\n009\n'
    with open(os.path.join(folder, "lines.csv"), "w", newline="") as out:
        out.write(text)
    rows = payments.read_raw_csv(spark, folder, year=2020).select("Covered_Recipient_NPI", *slots).collect()
    assert [tuple(r) for r in rows] == [(" 007\t", 'a, "b"\r\nc', "NA"), ("008", None, "Ünï"), ("009", None, None)]
