"""Resumable landing of partitioned data with a manifest of stored partitions.

A landing job writes only the partitions that its manifest does not list yet,
with dynamic partition overwrite, and then appends one manifest row per
partition it wrote (empty partitions included). A job stopped at any point
leaves either untouched partitions or partitions that are rewritten whole on
the next run, so a rerun never duplicates rows.

Every stored partition is named after the files that hold its year, so a new or
changed file makes only its own years land again, and tables read before the
change keep their rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effectpanel.sources.store import is_committed, path_exists

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_stored", T.LongType()),
        T.StructField("lines_read", T.LongType()),
        T.StructField("lines_kept", T.LongType()),
        T.StructField("stored_at", T.TimestampNTZType()),
    ]
)

# Partition keys are small (brands times years); refuse runaway lists.
MAX_PARTITIONS = 100_000
MAX_YEARS = 10_000

#: Column of landed rows that stands for the file they were read from.
FILE_STAMP = "file_stamp"
YEARS_SCHEMA = "year int, source string"


def file_stamp() -> Column:
    """A number for the path, size and time of the file a row is read from."""
    parts = ("file_path", "file_size", "file_modification_time")
    return F.xxhash64(*[F.col(f"_metadata.{p}") for p in parts]).alias(FILE_STAMP)


def year_sources(raw: DataFrame) -> dict[int, str]:
    """Each year of the landed rows with a name for the set of files that hold it."""
    stamp = F.col(FILE_STAMP) if FILE_STAMP in raw.columns else F.lit(0)
    files = raw.where(F.col("year").isNotNull()).select(
        F.col("year").cast("int"), stamp.cast("decimal(20,0)").alias("stamp")
    )
    named = files.distinct().groupBy("year").agg(F.sum("stamp").alias("total"), F.count("*").alias("files"))
    name = F.concat(F.lit("v"), F.hex(F.xxhash64("total", "files")))
    rows = named.select("year", name.alias("source")).limit(MAX_YEARS + 1).collect()
    if len(rows) > MAX_YEARS:
        raise ValueError(f"more than {MAX_YEARS} years")
    return {r["year"]: r["source"] for r in rows}


def list_years(
    spark: SparkSession, raw: DataFrame, path: str, fixed: bool, years: Sequence[int] | None
) -> dict[int, str]:
    """The years to land with their sources, recorded at ``path``.

    ``fixed`` says that ``path`` belongs to one state of the inputs; what is
    recorded there then holds, and the landed rows aren't read again for it.
    Chosen ``years`` without rows have the source ``none``.
    """
    known = read_years(spark, path)
    if fixed and known is not None:
        landed = known
    else:
        landed = year_sources(raw)
        _write_years(spark, path, {**(known or {}), **landed})
    if years is None:
        return landed
    return {y: landed.get(y, "none") for y in years}


def read_years(spark: SparkSession, path: str) -> dict[int, str] | None:
    if not is_committed(spark, path):
        return None
    return {r["year"]: r["source"] for r in spark.read.schema(YEARS_SCHEMA).parquet(path).collect()}


def _write_years(spark: SparkSession, path: str, years: Mapping[int, str]) -> None:
    rows = spark.createDataFrame(sorted(years.items()), YEARS_SCHEMA)
    rows.coalesce(1).write.mode("overwrite").parquet(path)


def with_source(df: DataFrame, years: Mapping[int, str]) -> DataFrame:
    """Add each row's ``source``, by its year."""
    names = F.create_map(*[F.lit(v) for pair in years.items() for v in pair])
    return df.withColumn("source", names[F.col("year")])


def of_sources(stored: DataFrame, years: Mapping[int, str]) -> DataFrame:
    """The stored partitions that the given years and sources name."""
    chosen = F.lit(False)
    for year, source in years.items():
        chosen = chosen | ((F.col("year") == year) & (F.col("source") == source))
    return stored.where(chosen)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def stored_keys(spark: SparkSession, path: str) -> set[tuple[str | None, int, str]]:
    """Partitions the manifest records as stored (or stored empty)."""
    if not path_exists(spark, path):
        return set()
    rows = (
        read_manifest(spark, path)
        .where(F.col("status").isin("stored", "empty"))
        .select("product", "year", "source")
        .distinct()
        .limit(MAX_PARTITIONS + 1)
        .collect()
    )
    if len(rows) > MAX_PARTITIONS:
        raise ValueError("manifest lists too many partitions")
    return {(r["product"], int(r["year"]), r["source"]) for r in rows}


def append_manifest(spark: SparkSession, path: str, rows: Iterable[tuple]) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    data = [(*r, now) for r in rows]
    if data:
        spark.createDataFrame(data, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def key_predicate(keys: Sequence[tuple[str | None, int]], product_col: str | None) -> Column:
    """OR of equality tests selecting the given (product, year) partitions."""
    pred = F.lit(False)
    for product, year in keys:
        term = F.col("year") == F.lit(year)
        if product_col is not None:
            term = term & (F.col(product_col) == F.lit(product))
        pred = pred | term
    return pred


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Session settings that hold within the block only."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


#: Shuffle partitions of a rollup, at least. With more than 200, tasks would sort what they shuffle.
ROLLUP_PARTITIONS = 200
#: Bytes that a task of a rollup reads, from files or a shuffle. Landed rows take many times this in memory.
ROLLUP_BYTES = 32 << 20


def small_tasks(spark: SparkSession):
    """Within the block, jobs have tasks small enough to aggregate landed rows in memory.

    Adaptive execution merges the shuffle partitions that small inputs leave nearly empty.
    """
    partitions = "spark.sql.shuffle.partitions"
    return _settings(
        spark,
        {
            partitions: max(ROLLUP_PARTITIONS, int(spark.conf.get(partitions))),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": ROLLUP_BYTES,
            "spark.sql.files.maxPartitionBytes": ROLLUP_BYTES,
        },
    )


#: Partitions that one task writes side by side. A task with more sorts its further rows first.
OPEN_FILES = 100
_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitions(df: DataFrame, path: str, keys: list[str], gather: bool = True) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions it holds.

    With ``gather``, rows of a partition are brought together first, which keeps
    files few; the rebalance hint lets adaptive execution split a hot partition
    value across several writers instead of funnelling it through one task.
    Without it every task writes what it has read, so that wide rows of a few
    partitions aren't shuffled. Rows are not sorted by partition, as a task keeps
    the files of all its partitions open.
    """
    spark = df.sparkSession
    with _settings(spark, {_OPEN_FILES_KEY: max(OPEN_FILES, int(spark.conf.get(_OPEN_FILES_KEY)))}):
        (
            (df.hint("rebalance", *keys) if gather else df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .parquet(path)
        )


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType
) -> DataFrame | None:
    """Read a partitioned store, or None when nothing was ever written there.

    Dynamic partition overwrite moves finished partitions into place on job
    commit and keeps unfinished output in hidden staging folders, which
    readers skip.
    """
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def distinct_years(df: DataFrame, col: str = "year", limit: int = MAX_YEARS) -> list[int]:
    """The distinct values of a period column (a short list) on the driver."""
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} distinct values of {col}")
    return sorted(int(r[0]) for r in rows)
