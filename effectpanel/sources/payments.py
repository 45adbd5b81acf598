"""Promotion events: landing, typing, auditing and loading.

Raw payment lines arrive as text, one per payment, from yearly bulk files.
Landing keeps a line when any of its five product slots names a studied
brand, types the amount and the date, and stores the events by file year.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effectpanel.functions.parsing import strip_all_space, to_date_ntz, to_number
from effectpanel.functions.predicates import names_product, not_excluded_recipient
from effectpanel.sources import landing
from effectpanel.sources.store import Workspace, is_folder
from effectpanel.spec import Catalog

SLOT_COLUMNS = [f"Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_{i}" for i in range(1, 6)]

# Landed name -> event name, in stored column order (amount and date are typed).
RENAMES = {
    "Covered_Recipient_Type": "recipient_type",
    "Covered_Recipient_NPI": "npi",
    "Covered_Recipient_Specialty_1": "specialty",
    "Recipient_State": "state",
    "Total_Amount_of_Payment_USDollars": "amount",
    "Number_of_Payments_Included_in_Total_Amount": "n_payments",
    "Date_of_Payment": "paid_on",
    "Nature_of_Payment_or_Transfer_of_Value": "nature",
    "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name": "manufacturer",
    **{s: f"product_{i}" for i, s in enumerate(SLOT_COLUMNS, start=1)},
}

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RENAMES] + [T.StructField("year", T.IntegerType())]
)

EVENT_COLUMNS = [*RENAMES.values(), "year"]
PRODUCT_COLUMNS = [f"product_{i}" for i in range(1, 6)]

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.DoubleType()
            if name == "amount"
            else T.TimestampNTZType()
            if name == "paid_on"
            else T.StringType(),
        )
        for name in RENAMES.values()
    ]
    + [T.StructField("year", T.IntegerType()), T.StructField("source", T.StringType())]
)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Landed payment lines with a declared all-text schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select("*", landing.file_stamp())


def read_raw_csv(
    spark: SparkSession, path: str, year: int | None = None, line_breaks: bool = True
) -> DataFrame:
    """Yearly bulk CSV files, tolerating short and over-long lines.

    Columns are selected by header name, and files are read together only where
    their headers agree, so files that list the columns in another order, or
    carry extra columns, read the same way. A short line leaves its missing
    trailing columns NULL; extra fields of a long line are ignored. Text is kept
    as it is, except that an empty field is NULL. ``year`` stamps the lines when
    neither a column nor folders named ``year=...`` do.

    Quoted fields may hold line breaks. A file that has any is read from its start
    by one task; all others are split. Finding them takes a pass over the lines,
    which ``line_breaks=False`` spares where there are none.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("enforceSchema", False)
    )
    # Bulk files are few (a handful a year), and only their first lines are read here.
    files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    whole = _with_line_breaks(spark, files) if line_breaks and files else set()
    layouts: dict[tuple[bool, tuple[str, ...]], list[str]] = {}
    for file in sorted(files):
        at_once = file in whole
        layouts.setdefault((at_once, tuple(reader.csv(file, multiLine=at_once).columns)), []).append(file)
    if is_folder(spark, path):
        reader = reader.option("basePath", path)

    def lines(layout: tuple[bool, tuple[str, ...]]) -> DataFrame:
        df = reader.csv(layouts[layout], multiLine=layout[0])
        present = set(df.columns)
        cols = [
            (F.nullif(F.col(f"`{c}`"), F.lit("")) if c in present else F.lit(None).cast("string")).alias(c)
            for c in RENAMES
        ]
        year_col = F.lit(year) if year is not None else F.col("year")
        return df.select(*cols, year_col.cast("int").alias("year"), landing.file_stamp())

    if not layouts:
        raise FileNotFoundError(f"no CSV files in {path}")
    return reduce(DataFrame.unionByName, map(lines, layouts))


def _with_line_breaks(spark: SparkSession, files: list[str]) -> set[str]:
    """The files in which a line ends within quotes, or may end at a lone carriage return.

    If every line of a file has an even number of quotes, none begins within them.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    breaks = (quotes % 2 == 1) | F.rtrim("value", F.lit("\r")).contains("\r")
    lines = spark.read.option("lineSep", "\n").text(files).select("value", F.input_file_name().alias("file"))
    found = {r.file for r in lines.where(breaks).select("file").distinct().collect()}
    return {file for file in files if _plain(file) in set(map(_plain, found))}


def _plain(file: str) -> str:
    """A file's name however its path is written (``file:/`` or ``file:///``, escaped or not)."""
    return re.sub("^([a-z0-9]+:)/+", r"\1/", unquote(file))


def product_filter(catalog: Catalog):
    """The landing predicate: some slot names one of the catalog's brands."""
    return names_product(SLOT_COLUMNS, catalog.all_brands)


def type_events(raw: DataFrame) -> DataFrame:
    """Rename landed columns and type the amount and the payment date."""
    return raw.select(
        *[
            (
                to_number(src)
                if dst == "amount"
                else to_date_ntz(src)
                if dst == "paid_on"
                else F.col(src)
            ).alias(dst)
            for src, dst in RENAMES.items()
        ],
        F.col("year"),
    )


def ingest_audit(raw: DataFrame, catalog: Catalog) -> DataFrame:
    """Lines read and lines kept by the product filter, per file year."""
    return (
        raw.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("lines_read"),
            F.count_if(product_filter(catalog)).alias("lines_kept"),
        )
        .select(F.col("year").cast("int"), "lines_read", "lines_kept")
    )


def ingest_payments(
    spark: SparkSession,
    raw: DataFrame,
    catalog: Catalog,
    ws: Workspace,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Land typed events of the studied brands by file year, skipping stored years.

    Lines read and kept per year are counted during the same pass that writes
    the events (observed metrics), and recorded in the manifest.
    """
    sources = landing.list_years(spark, raw, ws.events_years, ws.landed is not None, years)
    done = landing.stored_keys(spark, ws.events_manifest)
    pending = [y for y, source in sources.items() if (None, y, source) not in done]
    if pending:
        # Lines read are counted before the product filter and lines kept
        # after it, so the five-slot test runs once per line.
        read_obs = Observation("payments_read")
        kept_obs = Observation("payments_kept")
        scoped = raw.where(F.col("year").isin(pending)).observe(
            read_obs, *[F.count_if(F.col("year") == y).alias(f"read_{y}") for y in pending]
        )
        kept = scoped.where(product_filter(catalog)).observe(
            kept_obs, *[F.count_if(F.col("year") == y).alias(f"kept_{y}") for y in pending]
        )
        typed = landing.with_source(type_events(kept), sources)
        # Lines are wide and years are few, so every task writes its own lines.
        landing.write_partitions(typed, ws.events, ["year", "source"], gather=False)
        metrics = {**read_obs.get, **kept_obs.get}
        landing.append_manifest(
            spark,
            ws.events_manifest,
            [
                (
                    None,
                    y,
                    sources[y],
                    "stored" if metrics[f"kept_{y}"] else "empty",
                    int(metrics[f"kept_{y}"]),
                    int(metrics[f"read_{y}"]),
                    int(metrics[f"kept_{y}"]),
                )
                for y in pending
            ],
        )
    stored = landing.read_partitioned(spark, ws.events, EVENTS_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], EVENTS_SCHEMA).select(*EVENT_COLUMNS)
    return landing.of_sources(stored, landing.read_years(spark, ws.events_years) or {}).select(*EVENT_COLUMNS)


def clean_events(events: DataFrame) -> DataFrame:
    """Drop teaching-hospital lines and lines without a usable recipient key."""
    return (
        events.where(not_excluded_recipient(F.col("recipient_type")))
        .withColumn("npi", strip_all_space("npi"))
        .where(F.col("npi").isNotNull())
        .select(*EVENT_COLUMNS)
    )


def load_payments(
    spark: SparkSession,
    ws: Workspace,
    years: Sequence[int] | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Stored events of the chosen years, cleaned for the panel.

    A requested year with no stored events fails the job unless
    ``skip_missing`` is set; a silently missing year would make every unit
    look unexposed in it.
    """
    stored = landing.read_partitioned(spark, ws.events, EVENTS_SCHEMA)
    if stored is None:
        if years and skip_missing:
            return spark.createDataFrame([], EVENTS_SCHEMA).select(*EVENT_COLUMNS)
        raise FileNotFoundError(f"no events are stored under {ws.events}")
    stored = landing.of_sources(stored, landing.read_years(spark, ws.events_years) or {})
    if years is not None:
        stored = stored.where(F.col("year").isin(list(years)))
        if not skip_missing:
            present = set(landing.distinct_years(stored))
            missing = sorted(set(years) - present)
            if missing:
                raise FileNotFoundError(f"no stored events for years {missing}")
    return clean_events(stored)
