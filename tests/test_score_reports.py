"""Reports on propensity and uplift scores against plain Python.

All scores are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from effectpanel.operators import matching, stability, uplift

QUARTILES = [0, 0.25, 0.5, 0.75, 1]


def uplift_rows(seed: int, n: int = 47):
    draw = random.Random(seed)
    return [(f"n{i:02d}", draw.uniform(0, 9), draw.uniform(0, 9)) for i in range(n)]


def uplift_table(spark, rows):
    made = [(k, i % 2, a + b, a, b, a - b) for i, (k, a, b) in enumerate(rows)]
    columns = "npi string, t int, y double, pred_treated double, pred_control double, uplift double"
    return spark.createDataFrame(made, columns)


def test_score_distribution_and_support(spark):
    draw = random.Random(1)
    scores = {1: [draw.uniform(0.3, 0.9) for _ in range(21)], 0: [draw.uniform(0.1, 0.7) for _ in range(34)]}
    rows = [(f"{t}-{i}", t, p) for t, own in scores.items() for i, p in enumerate(own)]
    table = spark.createDataFrame(rows, "npi string, t int, ps double")
    for row in matching.score_distribution(table).collect():
        assert row.n == len(scores[row.t])
        assert list(row)[2:] == pytest.approx(np.quantile(scores[row.t], QUARTILES).tolist())
    low = max(min(own) for own in scores.values())
    high = min(max(own) for own in scores.values())
    flags = {r.npi: r.on_support for r in matching.common_support(table).collect()}
    assert flags == {k: low <= p <= high for k, _, p in rows}
    alone = matching.common_support(table.where("t = 1")).collect()
    assert not any(r.on_support for r in alone)


def test_uplift_summary(spark):
    rows = uplift_rows(2)
    got = {r.measure: (r["mean"], r["median"]) for r in uplift.uplift_summary(uplift_table(spark, rows)).collect()}
    treated, control = (np.array([r[i] for r in rows]) for i in (1, 2))
    for name, values in (("pred_treated", treated), ("pred_control", control), ("uplift", treated - control)):
        assert got[name] == pytest.approx((values.mean(), np.median(values)))


def test_stability_between_seeds(spark):
    by_seed = {seed: uplift_rows(seed) for seed in (3, 4, 5)}
    tables = [(seed, uplift_table(spark, rows)) for seed, rows in by_seed.items()]
    ups = {seed: {k: a - b for k, a, b in rows} for seed, rows in by_seed.items()}

    def bins(values: dict[str, float]) -> dict[str, int]:
        order = sorted(values, key=lambda k: (values[k], k))
        return {k: max(1, -(-10 * i // (len(order) - 1))) for i, k in enumerate(order)}

    first, second = bins(ups[3]), bins(ups[4])
    moved = stability.score_stability(tables).cache()
    shifts, spreads = {}, {}
    for r in moved.collect():
        own = [ups[seed][r.npi] for seed in ups]
        shifts[r.npi], spreads[r.npi] = r.shift, r.spread
        assert (r.bin_3, r.bin_4, r.shift) == (first[r.npi], second[r.npi], abs(first[r.npi] - second[r.npi]))
        assert r.spread == pytest.approx(max(own) - min(own))
    assert len(shifts) == 47

    verdicts = stability.seed_verdicts(tables).cache()
    areas = [r.area for r in verdicts.collect()]
    assert all(r.sign == ("positive" if r.area > 0 else "negative") for r in verdicts.collect())
    row = stability.stability_summary(moved, verdicts).first()
    far = [sum(s >= n for s in shifts.values()) for n in (3, 5)]
    assert (row.n_shift3, row.n_shift5) == tuple(far)
    assert (row.share_shift3, row.share_shift5) == pytest.approx((far[0] / 47, far[1] / 47))
    assert row.median_shift == np.median(list(shifts.values()))
    assert row.median_spread == pytest.approx(np.median(list(spreads.values())))
    assert (row.max_spread, row.area_min, row.area_max) == pytest.approx((max(spreads.values()), min(areas), max(areas)))
