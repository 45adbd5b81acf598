"""The cross-fitted two-model learner on made-up rows with a planted effect.

A linear learner stands in for boosted trees so the fits are quick; the
laws checked here hold for any regressor.
"""

from __future__ import annotations

import random

import pytest
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from effectpanel.operators import uplift
from effectpanel.operators.ranking import stratified_folds


def _linear(seed: int):
    return LinearRegression(featuresCol="_x", labelCol="_label", predictionCol="_pred")


class _FoldProbe(Model):
    """Predicts 1 for rows of a fold it was trained on, else 0."""

    def __init__(self, folds):
        super().__init__()
        self.folds = folds

    def _transform(self, dataset):
        return dataset.withColumn("_pred", F.col("fold").isin(self.folds).cast("double"))


class _FoldProbeLearner(Estimator):
    def _fit(self, dataset):
        return _FoldProbe(sorted(r[0] for r in dataset.select("fold").distinct().collect()))


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up units: outcome 3x plus noise, and treated units gain a further 2x.
    rng = random.Random(7)
    units, feats = [], []
    for i in range(400):
        npi = f"U{i:04d}"
        x = rng.uniform(0.0, 10.0)
        t = 1 if i % 3 == 0 else 0
        y = 3.0 * x + rng.gauss(0.0, 0.5) + (2.0 * x if t else 0.0)
        units.append((npi, t))
        feats += [(npi, "x", x), (npi, "label", y)]
    cohort = spark.createDataFrame(units, "npi string, t int")
    features = spark.createDataFrame(feats, "npi string, feature string, value double")
    folds = stratified_folds(cohort, "npi", "t", 5, 42)
    scores = uplift.cross_fit_uplift(features, folds, _linear, seed=42, k=5).cache()
    truth = {r[0]: r[2] for r in feats if r[1] == "x"}
    return scores, folds, truth


def test_no_unit_is_scored_by_a_model_trained_on_its_fold(spark, planted):
    _, folds, _ = planted
    cohort = folds.select("npi")
    features = cohort.select("npi", F.lit("x").alias("feature"), F.lit(1.0).alias("value")).unionByName(
        cohort.select("npi", F.lit("label").alias("feature"), F.lit(0.0).alias("value"))
    )
    probed = uplift.cross_fit_uplift(features, folds, lambda seed: _FoldProbeLearner(), seed=42, k=5)
    rows = probed.collect()
    assert len(rows) == 400
    assert all(r["pred_treated"] == 0.0 and r["pred_control"] == 0.0 for r in rows)


def test_every_unit_is_scored_once_in_its_fold(planted):
    scores, folds, _ = planted
    rows = scores.collect()
    assert len(rows) == 400
    assert len({r["npi"] for r in rows}) == 400
    fold_of = {r["npi"]: r["fold"] for r in folds.collect()}
    for r in rows:
        assert r["fold"] == fold_of[r["npi"]]
        assert r["uplift"] == pytest.approx(r["pred_treated"] - r["pred_control"])


def test_uplift_recovers_the_planted_effect(planted):
    scores, _, truth = planted
    for r in scores.collect():
        assert r["uplift"] == pytest.approx(2.0 * truth[r["npi"]], abs=0.5)


def test_ranking_gate_passes_the_planted_ranking_and_fails_its_reverse(planted):
    scores, _, _ = planted

    def verdict(s):
        return uplift.ranking_verdict(
            uplift.qini_area(uplift.qini_curve(s)), uplift.uplift_deciles(s)
        ).first()["passes"]

    assert verdict(scores)
    reversed_scores = scores.withColumn("uplift", -F.col("uplift"))
    assert not verdict(reversed_scores)
