"""Landing readers and stores on small files written by the tests.

All records below are made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from effectpanel.sources import claims, payments
from effectpanel.sources.landing import FILE_STAMP, distinct_years
from effectpanel.sources.store import Workspace
from effectpanel.spec import Brand, Catalog


def _catalog():
    return Catalog(
        (
            Brand("Alpha", "alphatide", "GLP-1", True, 1, True, "Maker A"),
            Brand("Beta", "betaflozin", "SGLT2", True, 2, False, "Maker B"),
            Brand("Gamma", "gammatide", "GLP-1", False, 3, False, "Maker A"),
        )
    )


def test_json_pages_read_numbers_as_text(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    page = [
        {"Prscrbr_NPI": "123", "Brnd_Name": "Alpha", "Tot_Clms": 15, "Tot_Drug_Cst": "10.5", "extra": 1},
        {"Prscrbr_NPI": " 124\t", "Brnd_Name": "ALPHA", "Tot_Clms": "", "Tot_Benes": None},
    ]
    with open(os.path.join(folder, "page-0.json"), "w") as fh:
        json.dump(page, fh)
    raw = claims.read_raw_json(spark, folder, year=2021)
    rows = raw.orderBy("Prscrbr_NPI").collect()
    # " 124\t" sorts before "123".
    assert [r["Tot_Clms"] for r in rows] == ["", "15"]
    assert {r["year"] for r in rows} == {2021}
    typed = claims.type_facts(raw, ["Alpha"]).collect()
    assert len(typed) == 1 and typed[0]["claims"] == 15.0 and typed[0]["cost"] == 10.5


def test_csv_reader_tolerates_reordered_short_and_long_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = [
        "Date_of_Payment",
        "Covered_Recipient_NPI",
        "Total_Amount_of_Payment_USDollars",
        "Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_1",
        "Unused_Column",
    ]
    lines = [
        ",".join(header),
        '03/01/2021,111,"1,200.00",Alpha,x',
        "2021-04-02,222,35.5,beta ",
        "5/6/2021,333,NA,Gamma,y,overflow",
    ]
    with open(os.path.join(folder, "payments.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = payments.read_raw_csv(spark, folder, year=2021)
    assert raw.columns == [*payments.RENAMES, "year", FILE_STAMP]
    events = payments.type_events(raw).orderBy("npi").collect()
    assert [r["npi"] for r in events] == ["111", "222", "333"]
    assert [r["amount"] for r in events] == [None, 35.5, None]
    assert [r["paid_on"].day for r in events] == [1, 2, 6]
    assert events[0]["recipient_type"] is None


def test_claims_landing_resumes_without_duplicates(spark):
    rows = [
        ("1", "Cardiology", "MA", "Alpha", "a", "20", "1.0", "1", "30", "12", 2020),
        ("1", "Cardiology", "MA", "Alpha", "a", "20", "1.0", "1", "30", "12", 2020),
        ("2", None, "NY", "Beta", "b", "15", "2.0", "1", "30", "", 2021),
        ("3", "Oncology", "NY", "BETA", "b", "99", "2.0", "1", "30", "", 2021),
    ]
    raw = spark.createDataFrame(rows, claims.RAW_SCHEMA)
    ws = Workspace(tempfile.mkdtemp(prefix="ws-"))
    first = claims.ingest_claims(spark, raw, _catalog(), ws).collect()
    again = claims.ingest_claims(spark, raw, _catalog(), ws).collect()
    assert len(first) == 3
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    # Every wanted partition is recorded, empty ones included.
    manifest = spark.read.parquet(ws.facts_manifest)
    assert manifest.count() == 4
    assert manifest.where(F.col("status") == "empty").count() == 2
    assert distinct_years(claims.load_claims(spark, ws, catalog=_catalog())) == [2020, 2021]


def test_payments_are_stored_by_the_tasks_that_read_them(spark):
    line = {c: None for c in payments.RENAMES} | {payments.SLOT_COLUMNS[0]: "Alpha"}
    lines = [(*(line | {"Covered_Recipient_NPI": str(i)}).values(), 2020 + i % 2) for i in range(30)]
    raw = spark.createDataFrame(spark.sparkContext.parallelize(lines, 3), payments.RAW_SCHEMA)
    ws = Workspace(tempfile.mkdtemp(prefix="ws-"))
    events = payments.ingest_payments(spark, raw, _catalog(), ws)
    assert sorted(int(r.npi) for r in events.collect()) == list(range(30))
    # Lines weren't brought together by year, which would have shuffled all of them.
    assert events.select("year", F.input_file_name()).distinct().count() == 6


def test_only_csv_files_with_line_breaks_are_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="csv files-")
    header = "Covered_Recipient_NPI,Nature_of_Payment_or_Transfer_of_Value,Date_of_Payment"
    plain = [f'{i},"Food, and ""drink""",1/2/2021' for i in range(4000)]
    with open(os.path.join(folder, "plain.csv"), "w") as fh:
        fh.write("\n".join([header, *plain]) + "\n")
    with open(os.path.join(folder, "broken.csv"), "w") as fh:
        fh.write("\n".join([header, *(f'b{i},"two\nlines",1/2/2021' for i in range(4000))]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        raw = payments.read_raw_csv(spark, folder, year=2021)
        tasks = raw.select(
            F.col("Covered_Recipient_NPI").startswith("b").alias("broken"), F.spark_partition_id().alias("task")
        )
        used = {r.broken: r.n for r in tasks.groupBy("broken").agg(F.count_distinct("task").alias("n")).collect()}
        texts = raw.groupBy("Nature_of_Payment_or_Transfer_of_Value").count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert used[True] == 1 and used[False] > 4
    assert sorted(map(tuple, texts)) == [('Food, and "drink"', 4000), ("two\nlines", 4000)]
