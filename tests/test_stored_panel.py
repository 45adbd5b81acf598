"""Stored panels and scores: late payments, other parameters, constant features.

All rows are made up for the tests.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from effectpanel.operators import matching
from effectpanel.operators.panel import build_panel, panel_columns, rollup_outcomes
from effectpanel.plans.incremental import history_sources, update_panel
from effectpanel.plans.study import Study
from effectpanel.sources.landing import small_tasks
from effectpanel.spec import StudySpec


def rows_of(df):
    """Rows in order; amounts to six places, since sums depend on the order of their terms."""
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()]
    return sorted(rows, key=repr)


def test_payments_that_land_after_their_claims_are_merged(spark, small_dir):
    study = Study(spark, small_dir)
    facts, events = study.facts(), study.events(skip_missing=True)
    last = max(study.years)
    root = tempfile.mkdtemp(prefix="effectpanel-test-")
    claimed = {year: "claims" for year in study.years}
    unpaid = {year: "payments" for year in study.years if year < last}

    def update(paid, lines):
        return update_panel(spark, root, facts, lines, study.catalog, history_sources(claimed, paid))

    early = update(unpaid, events.where(f"year < {last}"))
    assert early.where(f"year = {last} AND pay_n > 0").isEmpty()
    merged = update({**unpaid, last: "payments"}, events)
    full = build_panel(facts, events, study.catalog).select(*panel_columns(study.catalog))
    assert rows_of(merged) == rows_of(full)
    files = sorted(map(str, Path(root).rglob("*")))
    update({**unpaid, last: "payments"}, events)
    assert sorted(map(str, Path(root).rglob("*"))) == files


def test_each_parameter_set_has_its_own_panel(spark, small_dir):
    usual, strict = Study(spark, small_dir), Study(spark, small_dir, StudySpec(exposure_thresholds=(2, 5)))
    assert usual.panel.where("pay_n = 1 AND promoted").count() > 0
    assert strict.panel.where("pay_n = 1 AND promoted").count() == 0


def test_constant_arms_have_no_difference(spark):
    units = [(f"u{i}", int(i < 5), 0.1 if i < 5 else 0.7, float(i)) for i in range(12)]
    features = spark.createDataFrame(
        [(u, name, v) for u, _, a, b in units for name, v in (("flat", a), ("slope", b))],
        "npi string, feature string, value double",
    )
    arms = spark.createDataFrame([(u, t) for u, t, _, _ in units], "npi string, t int")
    pairs = spark.createDataFrame(
        [(f"u{i}", f"u{5 + i % 3}") for i in range(5)], "treated_npi string, control_npi string"
    )
    got = {r.feature: r for r in matching.covariate_balance(features, arms, pairs).collect()}
    assert (got["flat"].smd_before, got["flat"].smd_after) == (0.0, 0.0)
    controls = [5.0, 6.0, 7.0, 5.0, 6.0]
    middle = sum(controls) / 5
    spread = (2.5 + sum((c - middle) ** 2 for c in controls) / 4) / 2
    assert got["slope"].smd_after == pytest.approx((2.0 - middle) / spread**0.5)


def test_outcomes_are_sorted_once_after_their_shuffle(spark, small_dir):
    study = Study(spark, small_dir)
    rollup = rollup_outcomes(study.facts(), study.catalog)
    assert rollup.count() == study.facts().select("npi", "year").distinct().count()
    plan = rollup._jdf.queryExecution().sparkPlan().toString()
    before_shuffle = plan[plan.index("Exchange") :]
    assert plan.count("Exchange") == 1 and "Aggregate" not in before_shuffle
    assert "ObjectHashAggregate" not in plan


def test_task_sizes_hold_within_their_block_only(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    before = [spark.conf.get(key) for key in keys]
    with pytest.raises(ValueError), small_tasks(spark):
        assert int(spark.conf.get(keys[0])) >= 200
        raise ValueError
    assert [spark.conf.get(key) for key in keys] == before
