"""Feature tables, review rows, landing checks and thresholds against plain Python.

All rows are made up for the tests, apart from the panel of the small tables.
"""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from effectpanel.operators import did, stability, trends, uplift
from effectpanel.operators.cohorts import full_history_cohort, two_period_cohort
from effectpanel.operators.features import propensity_features, trajectory_features
from effectpanel.plans.study import Study
from effectpanel.sources import claims, payments
from effectpanel.sources.quality import parse_failures

# Two specialties are kept; ties go to the first by text, and null joins the rest.
SPECIALTIES = ["Surgery", "Surgery", "Surgery", "Cardiology", "Cardiology", "Oncology", "Oncology", None]
GROUPS = ["Surgery"] * 3 + ["Cardiology"] * 2 + ["OTHER"] * 3


def by_unit(features) -> dict[str, dict[str, float]]:
    out: dict[str, dict[str, float]] = {}
    for r in features.collect():
        assert r.feature not in out.setdefault(r.npi, {})
        out[r.npi][r.feature] = r.value
    return out


def one_hot(group: str) -> dict[str, float]:
    return {f"specialty={g}": float(g == group) for g in set(GROUPS)}


def test_propensity_features(spark):
    rows = [(f"n{i}", s, 10.0 * i, float(i - 2)) for i, s in enumerate(SPECIALTIES)]
    sample = spark.createDataFrame(rows, "npi string, specialty string, a double, b double")
    got = by_unit(propensity_features(sample, 2, ("a", "b")))
    assert len(got) == len(rows)
    for (npi, _, a, b), group in zip(rows, GROUPS, strict=True):
        assert got[npi] == pytest.approx({"a": math.log1p(a), "b": math.log1p(max(b, 0)), **one_hot(group)})


def test_trajectory_features(spark):
    rows = []
    for i, specialty in enumerate(SPECIALTIES):
        for year, level in ((2019, 3 + i), (2020, 2 * i), (2021, 50 - i), (2022, i * i)):
            shown = specialty if year == 2021 else "Elsewhere"
            rows.append((f"n{i}", year, shown, float(level), float(level + 1)))
    rows.append(("outside", 2021, "Elsewhere", 1.0, 1.0))
    panel = spark.createDataFrame(rows, "npi string, year int, specialty string, rx_total double, a double")
    cohort = panel.where("npi <> 'outside'").select("npi").distinct()
    got = by_unit(trajectory_features(panel, cohort, [2019, 2020, 2021, 2022], 2, ("a",)))
    assert len(got) == len(SPECIALTIES)
    for i, group in enumerate(GROUPS):
        y = [3 + i, 2 * i, 50 - i]
        assert got[f"n{i}"] == pytest.approx(
            {
                "a": y[2] + 1,
                "growth_2019_2020": y[1] - y[0],
                "ratio_2019_2020": (y[1] + 1) / (y[0] + 1),
                "growth_2020_2021": y[2] - y[1],
                "ratio_2020_2021": (y[2] + 1) / (y[1] + 1),
                "first_rx": y[0],
                "label": i * i,
                **one_hot(group),
            }
        )


def test_targets_are_released_only_when_the_ranking_passes(spark):
    rows = [("a", 3.0, "Persuadable"), ("b", 1.0, "Sure Thing"), ("c", 2.0, "Persuadable")]
    segments = spark.createDataFrame(rows, "npi string, uplift double, segment string")
    for passes, expected in ((True, [("a", 3.0), ("c", 2.0)]), (False, [])):
        verdict = spark.createDataFrame([(passes,)], "passes boolean")
        assert sorted(map(tuple, uplift.gated_targets(segments, verdict).collect())) == expected


def test_review_rows(spark):
    rows = [
        ("k2", 2020, 5.0, "Surgery", "MA"),
        ("k2", 2021, 7.0, "Oncology", None),
        ("k1", 2020, 1.0, "Surgery", "NY"),
        ("k1", 2021, 2.0, None, "NY"),
        ("k3", 2021, 9.0, "Surgery", "NY"),
    ]
    panel = spark.createDataFrame(rows, "npi string, year int, rx_total double, specialty string, state string")
    cohort = spark.createDataFrame([("k1", 1), ("k2", 0)], "npi string, treated int")
    scores = spark.createDataFrame(
        [("k1", 0.5, 0.7, 0.2, 1, 4, 3), ("k2", -1.0, 1.0, 2.0, 9, 9, 0)],
        "npi string, uplift_8 double, uplift_9 double, spread double, bin_8 int, bin_9 int, shift int",
    )
    review = stability.review_table(panel, cohort, [2020, 2021], scores, [8, 9])
    assert "npi" not in review.columns
    got = sorted(tuple(r)[1:] for r in review.collect())
    assert got == [
        ("Oncology", "--", 5.0, 7.0, "no", -1.0, 1.0, 2.0, 9, 9, 0),
        ("UNKNOWN", "NY", 1.0, 2.0, "yes", 0.5, 0.7, 0.2, 1, 4, 3),
    ]
    assert review.select("pseudonym").distinct().count() == 2


def test_method_ladder(spark):
    effects = [("naive", 4.0), ("psm", 3.0), ("did", 2.0), ("psm_did", 1.0)]
    ladder = stability.method_ladder(
        spark.createDataFrame([(5.0,)], "gap double"),
        spark.createDataFrame(effects, "estimate string, value double"),
        spark.createDataFrame([(0.5,)], "adjusted double"),
        spark.createDataFrame([(False,)], "passes boolean"),
    )
    rows = ladder.collect()
    assert [r.estimate for r in sorted(rows, key=lambda r: -(r.estimate or 0))] == [5, 4, 3, 2, 1, 0.5, None]
    assert Counter(r.population for r in rows) == {
        "all post-year rows": 1,
        "two-period cohort": 4,
        "full-history cohort": 2,
    }
    assert [r.passes for r in rows if r.estimate is None] == [False]


def test_parse_failures(spark):
    def table(schema, column, texts):
        rows = [tuple(t if f.name == column else 2020 if f.name == "year" else None for f in schema) for t in texts]
        return spark.createDataFrame(rows, schema)

    facts = table(claims.RAW_SCHEMA, "Tot_Clms", ["12", "twelve", "", None, "twelve"])
    lines = table(payments.RAW_SCHEMA, "Date_of_Payment", ["03/01/2020", "someday", " "])
    got = {(r.table_name, r.column_name): (r.rows, r.failed, r.missing) for r in parse_failures(facts, lines).collect()}
    assert got.pop(("rx_claims", "Tot_Clms")) == (5, 2, 2)
    assert got.pop(("payments", "Date_of_Payment")) == (3, 1, 1)
    assert len(got) == 5
    assert all(failed == 0 and rows == missing for rows, failed, missing in got.values())


def test_thresholds_equal_a_study_of_each(spark, small_dir):
    study = Study(spark, small_dir)
    post = study.years[-1]
    got = {r.min_exposure: r for r in did.did_by_threshold(study.panel, study.years, (1, 3, 10**6)).collect()}
    for least, row in got.items():
        pair = two_period_cohort(study.panel, *study.pre_post, least)
        history = full_history_cohort(study.panel, study.years, least)
        sizes = [df.where(f"treated = {t}").count() for df in (pair, history) for t in (1, 0)]
        assert [row.n_treated, row.n_control, row.fh_treated, row.fh_control] == sizes
        placebos = trends.placebo_levels(trends.group_trends(study.panel, history), post)
        real = placebos.where(F.col("kind") == "real").first().did
        assert (row.did, row.real) == pytest.approx((did.diff_in_diff(pair).first().did, real), nan_ok=True)
    assert got[1].n_treated > got[3].n_treated > got[10**6].n_treated == 0
