"""Stopped promotion, brand persistency, omitted cells, doubly robust effects and drawn holdouts
against plain calculations. All units are made up for the tests."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectpanel.operators.bounds import suppression_bounds
from effectpanel.operators.designs import withdrawal_effects
from effectpanel.operators.doubly_robust import doubly_robust
from effectpanel.operators.features import Features
from effectpanel.operators.holdout import arm_report, assign_territories
from effectpanel.operators.matching import propensity_scores
from effectpanel.operators.persistency import persistency
from effectpanel.operators.reallocation import plan_promotion, price_plan
from effectpanel.operators.voice import share_of_voice
from effectpanel.sources.payments import PRODUCT_COLUMNS
from effectpanel.spec import Brand, Catalog

YEARS = [2019, 2020, 2021, 2022]
CATALOG = Catalog(tuple(Brand(b, b, c, True, i, False, "m") for i, (b, c) in enumerate(
    [("Alpha", "X"), ("Beta", "X"), ("Gamma", "X"), ("Delta", "Y")])))
EVENTS = "npi string, year int, " + ", ".join(f"{c} string" for c in PRODUCT_COLUMNS)


def mean(values):
    values = list(values)
    return statistics.mean(values) if values else None


def gap(a, b):
    return None if a is None or b is None else a - b


def test_withdrawal_equals_brute_force(spark):
    rng = random.Random(5)
    histories = {f"n{i}": {y: (float(rng.randrange(90)), rng.choice([0, 0, 2])) for y in YEARS} for i in range(200)}
    del histories["n0"][2020]
    rows = [(npi, y, *v) for npi, h in histories.items() for y, v in h.items()]
    panel = spark.createDataFrame(rows, "npi string, year int, rx_total double, pay_n long")
    whole = [h for h in histories.values() if len(h) == 4]
    want = {}
    for i, stop in enumerate(YEARS[1:], start=1):
        base = YEARS[i - 1]
        stopped = [h for h in whole if h[base][1] and not any(h[y][1] for y in YEARS[i:])]
        continued = [h for h in whole if h[base][1] and all(h[y][1] for y in YEARS[i:])]
        for y in YEARS:
            if y != base:
                a, b = (mean(h[y][0] - h[base][0] for h in group) for group in (stopped, continued))
                want[stop, y] = len(stopped), len(continued), a, b, a - b
    got = {tuple(r)[:2]: tuple(r)[2:] for r in withdrawal_effects(panel, YEARS).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_withdrawal_without_comparison_units_or_stopped_ones(spark):
    schema = "npi string, year int, rx_total double, pay_n long"
    [row] = withdrawal_effects(spark.createDataFrame([("a", 2019, 5.0, 1), ("a", 2020, 3.0, 0)], schema), [2019, 2020]).collect()
    assert tuple(row) == (2020, 2020, 1, 0, -2.0, None, None)
    assert withdrawal_effects(spark.createDataFrame([], schema), [2019, 2020]).collect() == []


def test_persistency_equals_brute_force(spark):
    rng = random.Random(6)
    brands = CATALOG.all_brands
    classes = {b.brand: b.drug_class for b in CATALOG.brands}
    had = {(f"n{rng.randrange(60)}", rng.choice(brands), rng.choice(YEARS)) for _ in range(500)}
    lines = [
        (f"n{rng.randrange(60)}", rng.choice(YEARS), *[rng.choice([None, " alpha ", "BETA", "Gamma", "Alpha XR"]) for _ in range(5)])
        for _ in range(120)
    ]
    facts = spark.createDataFrame([*had, *list(had)[:50]], "npi string, brand string, year int")
    events = spark.createDataFrame([*lines, *lines[:9]], EVENTS)
    named = {(npi, year, (s or "").strip().upper()) for npi, year, *slots in lines for s in slots}
    groups = defaultdict(list)
    for npi, brand in {(n, b) for n, b, _ in had}:
        start = min(y for n, b, y in had if (n, b) == (npi, brand))
        if start > YEARS[0]:
            groups[brand, start, (npi, start, brand.upper()) in named].append(npi)
    want = {}
    for (brand, start, promoted), units in groups.items():
        for year in [y for y in YEARS if y > start]:
            kept = sum((n, brand, year) in had for n in units)
            switched = sum(
                (n, brand, year) not in had and any((n, b, year) in had for b in brands if classes[b] == classes[brand])
                for n in units
            )
            want[brand, start, promoted, year] = len(units), kept, switched, kept / len(units)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in persistency(facts, events, CATALOG, YEARS).collect()}
    assert got == want and any(k[2] for k in want)


def test_suppression_bounds_equal_a_search_over_cells(spark):
    rng = random.Random(7)
    brands = CATALOG.all_brands[:3]
    claims = {(f"n{i}", b, y): rng.choice([11, 20, 35]) for i in range(40) for b in brands for y in (2021, 2022) if rng.random() < 0.5}
    claims = {k: v for k, v in claims.items() if k[1:] != ("Gamma", 2021)}
    paid = {(f"n{i}", rng.choice([2021, 2022, 2022])) for i in range(0, 40, 2)}
    facts = spark.createDataFrame([(*k, float(v)) for k, v in claims.items()], "npi string, brand string, year int, claims double")
    panel = facts.groupBy("npi", "year").agg(F.sum("claims").alias("rx_total"), F.count("brand").alias("n_drugs"))
    events = spark.createDataFrame(sorted(paid), "npi string, year int")
    got = {r.population: tuple(r)[1:] for r in suppression_bounds(panel, facts, events, 2021, 2022).collect()}
    sold = {(b, y) for _, b, y in claims}
    for population, least in (("both", 2), ("either", 1)):
        units = {n for n, _, _ in claims if len({y for m, _, y in claims if m == n}) >= least}
        arms = [[n for n in units if (n, 2021) not in paid and ((n, 2022) in paid) == t] for t in (True, False)]

        def did(fill):
            def change(npi, treated):
                return sum(
                    (1 if y == 2022 else -1) * claims.get((npi, b, y), fill(treated, y)) for b, y in sold
                )

            return mean(change(n, True) for n in arms[0]) - mean(change(n, False) for n in arms[1])

        want = (
            len(arms[0]), len(arms[1]), did(lambda t, y: 0), did(lambda t, y: 10),
            did(lambda t, y: 10 * (t == (y == 2021))), did(lambda t, y: 10 * (t == (y == 2022))),
        )
        assert got[population] == pytest.approx(want)


def test_doubly_robust_equals_a_plain_calculation_and_finds_the_effect(spark):
    rng = random.Random(8)
    units = []
    for i in range(600):
        x = rng.gauss(0, 1)
        t = int(rng.random() < 1 / (1 + math.exp(-x)))
        units.append((f"n{i}", t, 10.0, 10 + 3 * x + 2 * t + rng.gauss(0, 1), [x, 4.0]))
    sample = spark.createDataFrame([u[:4] for u in units], "npi string, treated int, y_pre double, y_post double")
    inputs = Features(["x", "flat"], spark.createDataFrame([(u[0], u[4]) for u in units], "npi string, x array<double>"))
    ps = {r.npi: r.ps for r in propensity_scores(inputs, sample.selectExpr("npi", "treated AS t")).collect()}
    x = np.array([u[4][0] for u in units])
    z = np.column_stack([np.ones(600), (x - x.mean()) / x.std()])
    t, d = np.array([u[1] for u in units]), np.array([u[3] - u[2] for u in units])
    p = np.array([ps[u[0]] for u in units])
    m0, m1 = (z @ np.linalg.solve(z[t == a].T @ z[t == a] + np.diag([0, 1]), z[t == a].T @ d[t == a]) for a in (0, 1))
    score = m1 - m0 + t * (d - m1) / p - (1 - t) * (d - m0) / (1 - p)
    error = score.std(ddof=1) / math.sqrt(600)
    got = doubly_robust(inputs, sample).first()
    want = (t.sum(), 600 - t.sum(), (m1 - m0).mean(), score.mean(), error, score.mean() - 1.96 * error, score.mean() + 1.96 * error)
    assert tuple(got) == pytest.approx(tuple(map(float, want)))
    assert got.ci_low < 2 < got.ci_high
    assert tuple(doubly_robust(inputs, sample.where("treated = 0")).first()) == (0, 600 - t.sum(), *[None] * 5)


def test_holdouts_are_whole_territories_in_pairs(spark):
    rng = random.Random(9)
    places = [f"S{i:02d}" for i in range(21)]
    rows = [(f"n{i}", 2022, rng.choice([*places, None]), float(rng.randrange(100))) for i in range(2000)]
    panel = spark.createDataFrame(rows, "npi string, year int, state string, rx_total double")
    by_place = defaultdict(list)
    for _, _, state, y in rows:
        if state:
            by_place[state].append(y)
    order = sorted(by_place, key=lambda s: (statistics.mean(by_place[s]), s))
    pairs = {s: i // 2 + 1 if i < 20 else None for i, s in enumerate(order)}
    draws = []
    for needed, seed in ((300, 1), (300, 2), (None, 1), (0.0, 1)):
        got = assign_territories(panel.repartition(3 + seed), 2022, needed, seed).collect()
        assert {r.npi for r in got} == {r[0] for r in rows if r[2]} and len(got) == len({r.npi for r in got})
        assert all(r.pair == pairs[r.state] for r in got)
        arm = {r.state: r.arm for r in got}
        assert len({(r.state, r.arm) for r in got}) == 21
        joined = [{arm[s] for s in places if pairs[s] == k} for k in range(1, 11)]
        assert all(j in ({"none"}, {"holdout", "promoted"}) for j in joined)
        sizes = [sum(len(by_place[s]) for s in places if arm[s] == a) for a in ("holdout", "promoted")]
        count = sum(j != {"none"} for j in joined)
        assert (count == 10) if needed is None else (count == 0) if not needed else (min(sizes) >= 300 and count < 6)
        draws.append(arm)
    assert draws[0] != draws[1]
    assert assign_territories(panel, 2022, 300, 1).select("state", "arm").distinct().count() == 21
    report = arm_report(assign_territories(panel, 2022, None, 1), panel, 2022).collect()
    assert sum(r.units for r in report) == sum(map(len, by_place.values())) and len(report) == 3


def test_share_of_voice_equals_brute_force(spark):
    rng = random.Random(10)
    makers = {"Alpha": " Acme ", "Beta": "acme", "Gamma": "Bolt", "Delta": None}
    catalog = Catalog(tuple(Brand(b, b, "X", True, i, False, m) for i, (b, m) in enumerate(makers.items())))
    claims = [
        (f"n{rng.randrange(50)}", rng.choice(list(makers)), rng.choice([2021, 2022]), rng.choice([None, 11.0, 40.0]))
        for _ in range(300)
    ]
    lines = [(f"n{rng.randrange(50)}", rng.choice([2021, 2022]), rng.choice(["ACME\t", "bolt", None, "Other"])) for _ in range(150)]
    facts = spark.createDataFrame(claims, "npi string, brand string, year int, claims double")
    events = spark.createDataFrame(lines, "npi string, year int, manufacturer string")
    panel = facts.select("npi", "year").distinct()
    units = {n for n, *_ in claims if len({y for m, _, y, _ in claims if m == n}) == 2}
    want = defaultdict(list)
    for maker, brands in (("ACME", {"Alpha", "Beta"}), ("BOLT", {"Gamma"})):
        for npi in units:
            share = {}
            for year in (2021, 2022):
                heard = [(p or "").strip().upper() for n, y, p in lines if (n, y) == (npi, year)]
                share[year] = heard.count(maker) / len(heard) if heard else 0.0
            change = [
                sum((c or 0) * (1 if y == 2022 else -1) for n, b, y, c in claims if n == npi and (b in brands) == own)
                for own in (True, False)
            ]
            moved = share[2022] - share[2021]
            want[maker, "rose" if moved > 0 else "fell" if moved < 0 else "same"].append((moved, *change))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in share_of_voice(facts, events, panel, catalog, 2021, 2022).collect()}
    assert got.keys() == want.keys() and len(want) == 6
    for key, rows in want.items():
        assert got[key] == pytest.approx((len(rows), *map(statistics.mean, zip(*rows, strict=True)))), key


def test_reallocation_equals_a_plain_calculation(spark):
    rng = random.Random(12)
    units = [(f"n{i:03d}", int(rng.random() < 0.3), float(rng.randrange(-5, 6)), float(rng.randrange(40)), rng.randrange(4)) for i in range(137)]
    scores = spark.createDataFrame([u[:3] for u in units], "npi string, t int, uplift double")
    volumes = spark.createDataFrame([(u[0], *u[3:]) for u in units], "npi string, volume double, contacts long")
    treated = sum(u[1] for u in units)
    planned = {u[0] for u in sorted(units, key=lambda u: (-u[2], u[0]))[:treated]}
    deciles = defaultdict(list)
    for rank, unit in enumerate(sorted(units, key=lambda u: (u[3], u[0]))):
        deciles[max(1, -(-10 * rank // (len(units) - 1)))].append(unit)
    got = {r.decile: tuple(r)[1:] for r in price_plan(plan_promotion(scores, volumes)).collect()}
    assert got.keys() == deciles.keys()
    for decile, own in deciles.items():
        extra = sum(u[2] * ((u[0] in planned) - u[1]) for u in own)
        want = (len(own), sum(u[1] for u in own), sum(u[4] for u in own), sum(u[0] in planned for u in own),
                statistics.mean(u[2] for u in own), extra, 900 * extra)
        assert got[decile] == pytest.approx(want)
    assert sum(r[3] for r in got.values()) == treated and sum(r[5] for r in got.values()) >= 0
