"""Studies over inputs that grow, and over inputs as they were fetched."""

from __future__ import annotations

import json
import os
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from effectpanel.plans.study import Study
from effectpanel.sources import claims, payments


def rows_of(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()]
    return sorted(rows, key=repr)


def new_folder(small_dir: str) -> str:
    folder = tempfile.mkdtemp(prefix="effectpanel-inputs-")
    shutil.copy(f"{small_dir}/brand_catalog.parquet", folder)
    return folder


def add_year(spark, small_dir: str, folder: str, year: int) -> None:
    for name in ("rx_claims", "payments"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet").where(F.col("year") == year)
        table.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def stored_files(*folders: str) -> dict[str, int]:
    files = [f for folder in folders for f in Path(folder).rglob("*.parquet")]
    return {str(f): os.stat(f).st_mtime_ns for f in files}


def test_a_new_year_lands_alone(spark, small_dir):
    folder = new_folder(small_dir)
    for year in (2019, 2020):
        add_year(spark, small_dir, folder, year)
    before = Study(spark, folder)
    old_panel = rows_of(before.panel)
    landed = before.workspace.facts, before.workspace.events, before.workspace.panel
    old_files = stored_files(*landed)

    add_year(spark, small_dir, folder, 2021)
    after = Study(spark, folder)
    new_panel = rows_of(after.panel)
    assert after.years == [2019, 2020, 2021]
    new_files = stored_files(*landed)
    assert {f: new_files.get(f) for f in old_files} == old_files
    added = [f for f in new_files.keys() - old_files.keys() if "/manifest/" not in f]
    assert added and all("year=2021" in f for f in added)
    assert rows_of(before.panel) == old_panel

    clean = new_folder(small_dir)
    for year in (2019, 2020, 2021):
        add_year(spark, small_dir, clean, year)
    assert new_panel == rows_of(Study(spark, clean).panel)


def test_a_changed_year_replaces_its_rows(spark, small_dir):
    folder = new_folder(small_dir)
    for year in (2019, 2020):
        add_year(spark, small_dir, folder, year)
    once = Study(spark, folder).facts().where("year = 2020").count()
    add_year(spark, small_dir, folder, 2020)
    facts = Study(spark, folder).facts()
    assert facts.where("year = 2020").count() == 2 * once


def test_json_pages_and_csv_layouts_give_the_same_panel(spark, small_dir):
    folder = new_folder(small_dir)
    records = spark.read.schema(claims.RAW_SCHEMA).parquet(f"{small_dir}/rx_claims.parquet")
    pages = Path(folder, "rx_claims.json")
    pages.mkdir()
    (pages / "page-0.json").write_text(json.dumps([r.asDict() for r in records.collect()]))
    lines = spark.read.schema(payments.RAW_SCHEMA).parquet(f"{small_dir}/payments.parquet")
    last = lines.agg(F.max("year")).first()[0]
    for columns, chosen in (
        (lines.columns, F.col("year") < last),
        (["year", *reversed(lines.columns[:-1])], F.col("year") == last),
    ):
        writer = lines.where(chosen).select(*columns).coalesce(1).write.mode("append")
        for side in ("Leading", "Trailing"):
            writer = writer.option(f"ignore{side}WhiteSpace", False)
        writer.csv(f"{folder}/payments.csv", header=True, escape='"', nullValue="NA")
    assert rows_of(Study(spark, folder).panel) == rows_of(Study(spark, small_dir).panel)


def test_a_folder_without_claims_is_refused(spark, small_dir):
    with pytest.raises(FileNotFoundError, match="rx_claims"):
        Study(spark, new_folder(small_dir)).facts()
