"""Merging the versions of the streamed promotion totals. All payment lines are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from effectpanel.sources.payments import RAW_SCHEMA
from effectpanel.spec import Brand, Catalog
from effectpanel.streaming import payments as streams

CATALOG = Catalog((Brand("Alpha", "a", "X", True, 0, False, "m"),))
SLOT = "Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_1"


def arrive(spark, folder: str, batch: int) -> Counter:
    """One file of lines for some of ten prescribers."""
    npis = [f"n{(batch * k) % 10}" for k in range(1, 6)]
    lines = [{"Covered_Recipient_NPI": n, SLOT: "alpha", "Total_Amount_of_Payment_USDollars": "2.5", "year": 2020} for n in npis]
    rows = [tuple(line.get(c) for c in RAW_SCHEMA.names) for line in lines]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return Counter(npis)


def totals(rows) -> dict:
    return {r.npi: r.pay_n for r in rows.collect()}


def test_reads_open_the_merged_table_and_later_batches_only(spark):
    base = tempfile.mkdtemp(prefix="rollup-")
    landing, table = f"{base}/lines", f"{base}/totals"
    assert totals(streams.read_exposure_rollup(spark, table)) == {}
    assert streams.merge_exposure_rollup(spark, table) == 0
    want: Counter = Counter()

    def run(batch: int) -> None:
        want.update(arrive(spark, landing, batch))
        lines = streams.payment_lines(spark, landing)
        streams.start_exposure_rollup(lines, CATALOG, table, f"{base}/progress", merge_every=3).awaitTermination()

    for batch in range(4):
        run(batch)
        assert totals(streams.read_exposure_rollup(spark, table)) == want
    opened = streams.read_exposure_rollup(spark, table).inputFiles()
    assert not any(f"batch_id={n}/" in f for f in opened for n in range(3))
    assert any("through=2/" in f for f in opened) and any("batch_id=3/" in f for f in opened)

    # A reader that began before a merge finishes on its own files.
    began, before = streams.read_exposure_rollup(spark, table), dict(want)
    run(4)
    assert streams.merge_exposure_rollup(spark, table) == 2
    assert totals(began) == before
    # A merge that stopped before it was complete is not used, and is made again.
    os.remove(f"{table}/_merged/through=4/_SUCCESS")
    assert totals(streams.read_exposure_rollup(spark, table)) == want
    assert streams.merge_exposure_rollup(spark, table) == 2
    assert streams.merge_exposure_rollup(spark, table) == 0
    assert totals(streams.read_exposure_rollup(spark, table)) == want
