"""Structured Streaming jobs over payment lines arriving as files.

Two jobs read the same landing folder of payment files:

* :func:`start_events_ingest` types and filters lines exactly as the batch
  landing does and appends them to a file sink partitioned by file year. The
  file sink's commit log together with the query checkpoint gives
  exactly-once output across restarts.
* :func:`start_exposure_rollup` keeps per (npi, year) promotion totals in the
  state store and upserts each micro-batch's changed keys into a versioned
  table; :func:`read_exposure_rollup` serves the latest version of every key.
  Every so many batches :func:`merge_exposure_rollup` writes all latest versions
  together, so that reads open that table and the few batches after it only.

Periods are file years, not event time, so no watermark is set and no late
line is ever dropped: a line dated in an earlier year still counts in the
year of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from effectpanel.functions.predicates import (
    MEAL_KEYWORDS,
    SPEAKER_KEYWORDS,
    TRAVEL_KEYWORDS,
    mentions_any,
)
from effectpanel.sources import payments
from effectpanel.sources.store import folder_names, is_committed, path_exists
from effectpanel.spec import Catalog


def payment_lines(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed payment lines (Parquet files) with the all-text schema."""
    reader = spark.readStream.schema(payments.RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def studied_events(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Lines naming a studied brand, typed as stored events."""
    return payments.type_events(lines.where(payments.product_filter(catalog)))


def start_events_ingest(
    lines: DataFrame,
    catalog: Catalog,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append typed events of the studied brands, partitioned by file year."""
    writer = (
        studied_events(lines, catalog)
        .writeStream.format("parquet")
        .partitionBy("year")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested_events(spark: SparkSession, out_path: str) -> DataFrame:
    """Events committed by the streaming ingest (only files in its commit log)."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], payments.EVENTS_SCHEMA).select(*payments.EVENT_COLUMNS)
    return spark.read.parquet(out_path).withColumn("year", F.col("year").cast("int")).select(
        *payments.EVENT_COLUMNS
    )


#: Batches after which the rollup's versions are merged.
MERGE_EVERY = 20

ROLLUP_SCHEMA = (
    "npi string, year int, pay_n bigint, pay_usd double, pay_max double, "
    "pay_n_meal bigint, pay_n_speaker bigint, pay_n_travel bigint, "
    "first_pay_date timestamp_ntz, n_manufacturers bigint"
)
ROLLUP_COLUMNS = [
    "npi",
    "year",
    "pay_n",
    "pay_usd",
    "pay_max",
    "pay_n_meal",
    "pay_n_speaker",
    "pay_n_travel",
    "first_pay_date",
    "n_manufacturers",
]


def exposure_totals(events: DataFrame) -> DataFrame:
    """Running per (npi, year) totals of cleaned events (a streaming aggregate).

    Distinct payers are kept as a set per key, which is bounded by the number
    of payers, because distinct aggregates are not available on streams.
    """
    nature = F.col("nature")
    return events.groupBy("npi", "year").agg(
        F.count("*").alias("pay_n"),
        F.sum("amount").alias("_usd"),
        F.max("amount").alias("_max"),
        F.count_if(mentions_any(nature, MEAL_KEYWORDS)).alias("pay_n_meal"),
        F.count_if(mentions_any(nature, SPEAKER_KEYWORDS)).alias("pay_n_speaker"),
        F.count_if(mentions_any(nature, TRAVEL_KEYWORDS)).alias("pay_n_travel"),
        F.min("paid_on").alias("first_pay_date"),
        F.collect_set("manufacturer").alias("_makers"),
    )


def _finish(totals: DataFrame) -> DataFrame:
    return totals.select(
        "npi",
        F.col("year").cast("int").alias("year"),
        "pay_n",
        F.coalesce("_usd", F.lit(0.0)).alias("pay_usd"),
        F.coalesce("_max", F.lit(0.0)).alias("pay_max"),
        "pay_n_meal",
        "pay_n_speaker",
        "pay_n_travel",
        "first_pay_date",
        F.size("_makers").cast("long").alias("n_manufacturers"),
    )


def start_exposure_rollup(
    lines: DataFrame,
    catalog: Catalog,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keep per-prescriber, per-year promotion totals current as lines arrive.

    Each micro-batch writes the keys it changed to ``batch_id=<id>`` with
    overwrite, so a replayed batch after a restart rewrites the same folder
    instead of adding rows. After ``merge_every`` batches their versions are merged.
    """
    events = payments.clean_events(studied_events(lines, catalog))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (
            _finish(batch)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .parquet(f"{table_path}/batch_id={batch_id}")
        )
        if (batch_id + 1) % merge_every == 0:
            merge_exposure_rollup(batch.sparkSession, table_path)

    writer = (
        exposure_totals(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers of the folders ``<prefix>=<number>`` in ``path``, highest first."""
    names = [name.partition("=") for name in folder_names(spark, path)]
    return sorted((int(number) for key, _, number in names if key == prefix), reverse=True)


def _versions(spark: SparkSession, table_path: str) -> tuple[DataFrame, int, int]:
    """The last merged table with the batches after it, the last batch, and how many came after."""
    merged = f"{table_path}/_merged"
    finished = (n for n in _numbered(spark, merged, "through") if is_committed(spark, f"{merged}/through={n}"))
    through = next(finished, -1)
    batches = _numbered(spark, table_path, "batch_id")
    later = [n for n in batches if n > through]
    paths = [f"{table_path}/batch_id={n}" for n in later]
    schema = f"{ROLLUP_SCHEMA}, batch_id bigint"
    rows = spark.createDataFrame([], schema)
    if paths:
        rows = spark.read.schema(schema).option("basePath", table_path).parquet(*paths)
    if through >= 0:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{merged}/through={through}"))
    return rows, max([through, *later]), len(later)


def _latest(versions: DataFrame) -> DataFrame:
    value = F.struct(*[F.col(c) for c in ROLLUP_COLUMNS[2:]])
    latest = versions.groupBy("npi", "year").agg(F.max_by(value, "batch_id").alias("_v"))
    return latest.select("npi", "year", *[F.col(f"_v.{c}").alias(c) for c in ROLLUP_COLUMNS[2:]])


def merge_exposure_rollup(spark: SparkSession, table_path: str) -> int:
    """Write the latest version of every key together; returns how many batches were merged.

    Readers use a merged table once it is complete, so stopping at any point changes
    nothing, and a run after that merges again. Nothing is deleted: readers that began
    before finish on what they began with.
    """
    versions, last, later = _versions(spark, table_path)
    if later:
        merged = _latest(versions).withColumn("batch_id", F.lit(last).cast("long"))
        merged.write.mode("overwrite").parquet(f"{table_path}/_merged/through={last}")
    return later


def read_exposure_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of every (npi, year) key of the rollup table."""
    return _latest(_versions(spark, table_path)[0])
