"""Boosted trees of all folds and arms, compared with one model after the other in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from effectpanel.operators import boosting
from effectpanel.operators.boosting import BoostingSpec, cross_fit_trees
from effectpanel.operators.features import Features
from effectpanel.operators.uplift import boosted_uplift

SCHEMA = "key string, seed int, t int, fold int, label double, x array<double>"
SPEC = BoostingSpec(trees=6, depth=3, rate=0.3, row_share=1.0, feature_share=1.0, bins=8)


def _rows(n=120, seeds=(3,), spread=1.0):
    rng = random.Random(11)
    units = [(f"u{i:03d}", i % 2, [rng.uniform(0, 9), float(rng.randrange(3)), 1.0]) for i in range(n)]
    return [
        (key, seed, t, (i // 2 + seed) % 3, spread * (2 * x[0] + x[1] + t * x[0]), x)
        for seed in seeds
        for i, (key, t, x) in enumerate(units)
    ]


def _fit(spark, rows, spec=SPEC, parts=2):
    table = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    scores = cross_fit_trees(table, 3, sorted({r[1] for r in rows}), spec).collect()
    return {(r.seed, r.key): (r.pred_treated, r.pred_control) for r in scores}


class PlainTrees:
    """One boosted model with exact splits between the given edges."""

    def __init__(self, spec, edges, rows):
        self.spec, self.edges = spec, edges
        self.base = sum(y for _, y in rows) / len(rows)
        self.trees = []
        for _ in range(spec.trees):
            self.trees.append(self.grow([(x, y - self.predict(x)) for x, y in rows], spec.depth))

    def grow(self, rows, depth):
        def worth(side):
            return sum(r for _, r in side) ** 2 / (len(side) + self.spec.leaf_penalty)

        best = None
        for feature, edges in enumerate(self.edges if depth else []):
            for edge in edges:
                left = [r for r in rows if r[0][feature] <= edge]
                right = [r for r in rows if r[0][feature] > edge]
                gain = worth(left) + worth(right) - worth(rows)
                if left and right and gain > 1e-6 and (best is None or gain > best[0] + 1e-6):
                    best = gain, feature, edge, left, right
        if best is None:
            return self.spec.rate * sum(r for _, r in rows) / (len(rows) + self.spec.leaf_penalty)
        _, feature, edge, left, right = best
        return feature, edge, self.grow(left, depth - 1), self.grow(right, depth - 1)

    def predict(self, x):
        out = self.base
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if x[node[0]] <= node[1] else node[3]
            out += node
        return out


def test_models_equal_a_plain_trainer(spark):
    rows = _rows()
    got = _fit(spark, rows)
    edges = boosting.feature_edges(spark.createDataFrame(rows, SCHEMA), SPEC.bins)
    for fold in range(3):
        models = [
            PlainTrees(SPEC, edges, [(x, y) for _, _, t, f, y, x in rows if t == arm and f != fold]) for arm in (1, 0)
        ]
        for key, seed, _, own, _, x in rows:
            if own == fold:
                assert got[seed, key] == pytest.approx([m.predict(x) for m in models], abs=1e-5)


def test_models_do_not_depend_on_partitions_order_or_other_seeds(spark, monkeypatch):
    spec = BoostingSpec(trees=13, depth=3)
    rows = _rows(seeds=(3, 8))
    both = _fit(spark, rows, spec)
    monkeypatch.setattr(boosting, "TASK_ROWS", 40)
    monkeypatch.setattr(boosting, "RECENT_TREES", 4)
    monkeypatch.setattr(boosting, "FRESH_START", 8)
    again = _fit(spark, rows[::-1], spec, 5)
    assert again.keys() == both.keys()
    assert all(again[k] == pytest.approx(both[k], rel=1e-12) for k in both)
    one = _fit(spark, [r for r in rows if r[1] == 8], spec)
    assert all(one[k] == pytest.approx(both[k], rel=1e-6) for k in one)
    assert any(both[3, key] != both[8, key] for _, key in one)


def test_models_are_the_same_in_tasks_of_their_own_and_over_many_tasks(spark, monkeypatch):
    spec = BoostingSpec(trees=5, depth=4)
    rows = _rows(seeds=(3, 8))
    jobs = []
    monkeypatch.setattr(boosting, "_node_sums", lambda *a, plain=boosting._node_sums: jobs.append(1) or plain(*a))
    apart = _fit(spark, rows, spec)
    assert not jobs  # a job for every level would mostly wait
    monkeypatch.setattr(boosting, "TASK_ROWS", 10)
    assert _fit(spark, rows, spec) == apart
    assert len(jobs) == spec.trees * spec.depth


def test_models_of_two_million_units_grow_in_tasks_of_their_own(spark, monkeypatch):
    rows = _rows(200)
    jobs = []
    monkeypatch.setattr(boosting, "_node_sums", lambda *a, plain=boosting._node_sums: jobs.append(1) or plain(*a))
    # Each made-up unit stands for 10,000.
    monkeypatch.setattr(boosting, "TASK_ROWS", boosting.TASK_ROWS // 10_000)
    _fit(spark, rows, BoostingSpec(trees=2, depth=2))
    assert not jobs


def test_a_units_own_outcome_does_not_change_its_scores(spark):
    rows = _rows()
    before = _fit(spark, rows)
    key = rows[10][0]
    after = _fit(spark, [(*r[:4], 7.0, r[5]) if r[0] == key else r for r in rows])
    assert after[3, key] == before[3, key]
    assert after != before


def test_each_tree_sees_its_share_of_rows():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    first, second = (boosting._drawn(keys, 42, tree, 0.8) for tree in (0, 1))
    assert abs(first.mean() - 0.8) < 0.01 and abs((first & second).mean() - 0.64) < 0.01
    assert boosting._drawn(keys, 42, 0, 1.0).all()


def test_uplift_follows_a_planted_effect(spark):
    # Made-up units: treated ones gain as much as their first feature.
    rows = _rows(600)
    features = Features(["a", "label", "b"], spark.createDataFrame(
        [(key, [x[0], label, x[1]]) for key, _, _, _, label, x in rows], "npi string, x array<double>"))
    folds = spark.createDataFrame([(r[0], r[2], r[3], r[1]) for r in rows], "npi string, t int, fold int, seed int")
    scores = boosted_uplift(features, folds, [3], 3, BoostingSpec(trees=60, rate=0.2)).collect()
    truth = {r[0]: r[5][0] for r in rows}
    errors = [abs(s.uplift - truth[s.npi]) for s in scores]
    assert len(scores) == 600 and sum(errors) / 600 < 0.7
    assert all(s.y == next(r[4] for r in rows if r[0] == s.npi) for s in scores[:20])


def test_an_arm_without_rows_is_an_error(spark):
    with pytest.raises(ValueError, match="an arm has no rows"):
        _fit(spark, [r for r in _rows() if r[2] == 0])


def test_features_with_few_combinations_are_counted_together():
    rng = np.random.default_rng(5)
    level = rng.integers(0, 13, 5_000)
    codes = np.column_stack([rng.integers(0, 32, (5_000, 4)), level[:, None] == np.arange(13)]).astype(np.uint8)
    joint = boosting.joint_features(codes)
    assert [f for j in joint for f in j.features] == list(range(17))
    assert len(joint) <= 3  # passes over the rows, in place of 17
    for j in joint:
        sums = j.by_bin(np.bincount(j.codes, minlength=len(j.table))[None])[0]
        for own, feature in zip(sums, j.features, strict=True):
            assert own.tolist() == np.bincount(codes[:, feature], minlength=len(own)).tolist()
