"""Approximate answers stay within their stated bounds of the exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from effectpanel.plans import jobs
from effectpanel.sources.landing import read_manifest


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_distinct_recipients_within_two_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {r["year"]: r for r in jobs.approx_distinct_recipients(spark, folder).collect()}
    exact = {
        r["year"]: r
        for r in jobs.load_payments(spark, folder)
        .groupBy("year")
        .agg(F.count("*").alias("lines"), F.count_distinct("npi").alias("recipients"))
        .collect()
    }
    assert set(got) == set(exact)
    for year, row in exact.items():
        assert got[year]["lines"] == row["lines"]
        assert abs(got[year]["recipients"] - row["recipients"]) <= 0.02 * row["recipients"]


def test_landing_manifest_counts_equal_the_audit(spark, small_dir):
    s = jobs.study(spark, small_dir)
    s.ingest_payments()
    recorded = {
        r["year"]: (r["lines_read"], r["lines_kept"])
        for r in read_manifest(spark, s.workspace.events_manifest).collect()
    }
    audit = {r["year"]: (r["lines_read"], r["lines_kept"]) for r in jobs.ingest_audit(spark, small_dir).collect()}
    assert recorded == audit
