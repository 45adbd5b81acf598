"""Prescribing facts: landing, typing and loading.

Raw records arrive as text, one per prescriber, brand and year. Landing keeps
the studied brands (exact, case-sensitive match), types the five measures and
stores the facts partitioned by brand and year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effectpanel.functions.parsing import strip_all_space, to_number
from effectpanel.sources import landing
from effectpanel.spec import Catalog
from effectpanel.sources.store import Workspace

RAW_TEXT_COLUMNS = [
    "Prscrbr_NPI",
    "Prscrbr_Type",
    "Prscrbr_State_Abrvtn",
    "Brnd_Name",
    "Gnrc_Name",
    "Tot_Clms",
    "Tot_Drug_Cst",
    "Tot_30day_Fills",
    "Tot_Day_Suply",
    "Tot_Benes",
]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("year", T.IntegerType())]
)

# Measure columns: landed name -> typed name.
MEASURES = {
    "Tot_Clms": "claims",
    "Tot_Drug_Cst": "cost",
    "Tot_30day_Fills": "fills",
    "Tot_Day_Suply": "day_supply",
    "Tot_Benes": "beneficiaries",
}

FACTS_SCHEMA = T.StructType(
    [
        T.StructField("npi", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("generic", T.StringType()),
        *[T.StructField(v, T.DoubleType()) for v in MEASURES.values()],
        T.StructField("brand", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

FACT_COLUMNS = [
    "npi",
    "specialty",
    "state",
    "brand",
    "generic",
    "claims",
    "cost",
    "fills",
    "day_supply",
    "beneficiaries",
    "year",
]


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Landed records with a declared all-text schema (absent columns are NULL)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select("*", landing.file_stamp())


def read_raw_json(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Landed pages of JSON records (each file one array of records).

    Every kept column is read as text, whether the page wrote it as a string
    or a number; other keys are ignored and absent keys are NULL. ``year``
    stamps the period of the pages when neither the records nor folders named
    ``year=...`` carry one.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS])
    if year is None:
        schema = schema.add("year", T.IntegerType())
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    year_col = F.lit(year).cast("int") if year is not None else F.col("year")
    return df.select(*RAW_TEXT_COLUMNS, year_col.alias("year"), landing.file_stamp())


def type_facts(raw: DataFrame, brands: Sequence[str]) -> DataFrame:
    """Keep records of the given brands (exact text) and type their measures."""
    return raw.where(F.col("Brnd_Name").isin(list(brands))).select(
        F.col("Prscrbr_NPI").alias("npi"),
        F.col("Prscrbr_Type").alias("specialty"),
        F.col("Prscrbr_State_Abrvtn").alias("state"),
        F.col("Brnd_Name").alias("brand"),
        F.col("Gnrc_Name").alias("generic"),
        *[to_number(src).alias(dst) for src, dst in MEASURES.items()],
        F.col("year"),
    )


def ingest_claims(
    spark: SparkSession,
    raw: DataFrame,
    catalog: Catalog,
    ws: Workspace,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Land typed facts by brand and year, writing only partitions not yet stored.

    Returns the stored facts. Wanted partitions are every outcome brand for
    every year (default: the years present in ``raw``); a wanted partition
    with no records is recorded as stored empty.
    """
    brands = catalog.outcome_brands
    sources = landing.list_years(spark, raw, ws.facts_years, ws.landed is not None, years)
    done = landing.stored_keys(spark, ws.facts_manifest)
    pending = [(b, y) for b in brands for y, source in sources.items() if (b, y, source) not in done]
    if pending:
        late = sorted({y for _, y in pending})
        typed = type_facts(raw.where(F.col("year").isin(late)), brands).where(
            landing.key_predicate(pending, "brand")
        )
        typed = landing.with_source(typed, sources)
        landing.write_partitions(typed, ws.facts, ["brand", "year", "source"])
        stored = landing.read_partitioned(spark, ws.facts, FACTS_SCHEMA)
        counts = {}
        if stored is not None:
            counts = {
                (r["brand"], int(r["year"])): int(r["n"])
                for r in landing.of_sources(stored, {y: sources[y] for y in late})
                .where(landing.key_predicate(pending, "brand"))
                .groupBy("brand", "year")
                .agg(F.count("*").alias("n"))
                .collect()
            }
        landing.append_manifest(
            spark,
            ws.facts_manifest,
            [
                (b, y, sources[y], "stored" if n else "empty", n, None, None)
                for b, y in pending
                for n in [counts.get((b, y), 0)]
            ],
        )
    stored = landing.read_partitioned(spark, ws.facts, FACTS_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], FACTS_SCHEMA).select(*FACT_COLUMNS)
    return landing.of_sources(stored, landing.read_years(spark, ws.facts_years) or {}).select(*FACT_COLUMNS)


def load_claims(
    spark: SparkSession,
    ws: Workspace,
    years: Sequence[int] | None = None,
    brands: Sequence[str] | None = None,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Stored facts of the chosen years and brands, with clean prescriber keys.

    Absent or empty partitions are skipped; the job fails when no requested
    partition holds any rows.
    """
    if brands is None:
        if catalog is None:
            raise ValueError("pass brands or a catalog")
        brands = catalog.outcome_brands
    stored = landing.read_partitioned(spark, ws.facts, FACTS_SCHEMA)
    if stored is None:
        raise FileNotFoundError(f"no facts are stored under {ws.facts}")
    landed = landing.of_sources(stored, landing.read_years(spark, ws.facts_years) or {})
    chosen = landed.where(F.col("brand").isin(list(brands)))
    if years is not None:
        chosen = chosen.where(F.col("year").isin(list(years)))
    if not chosen.select("year").head(1):
        raise FileNotFoundError("no stored facts for the requested years and brands")
    return (
        chosen.withColumn("npi", strip_all_space("npi"))
        .where(F.col("npi").isNotNull())
        .select(*FACT_COLUMNS)
    )
