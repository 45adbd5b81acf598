"""Which wanted partitions no fetch has stored yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effectpanel.spec import Catalog

WANTED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)


def wanted_partitions(spark: SparkSession, catalog: Catalog, years: Sequence[int]) -> DataFrame:
    """Claims partitions per outcome brand and year; payments partitions per year."""
    rows = [("claims", b, int(y)) for b in catalog.outcome_brands for y in years]
    rows += [("payments", None, int(y)) for y in years]
    return spark.createDataFrame(rows, WANTED_SCHEMA)


def pending_partitions(wanted: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Wanted partitions without any 'stored' or 'empty' fetch attempt.

    Failed attempts alone leave a partition pending; product NULL matches NULL.
    """
    done = (
        fetch_log.where(F.col("status").isin("stored", "empty"))
        .select(
            F.col("source").alias("_s"), F.col("product").alias("_p"), F.col("year").alias("_y")
        )
        .distinct()
    )
    cond = (
        (wanted["source"] == done["_s"])
        & wanted["product"].eqNullSafe(done["_p"])
        & (wanted["year"] == done["_y"])
    )
    return wanted.join(done, cond, "left_anti").select("source", "product", "year")
