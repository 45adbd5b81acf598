"""The Spark jobs agree with the reference SQL on the small and the odd tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import same_rows
from effectpanel.plans import jobs
from effectpanel.plans.reference_sql import BY_QUERY

TABLES = ("rx_claims", "payments", "brand_catalog", "fetch_manifest")


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    expected = _duck(folder).execute(BY_QUERY[name]).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    ok, diff = same_rows(got, expected)
    assert ok, diff
