"""Landing validation: how much text the typing rules turned into NULL.

Nothing is quarantined; the counts sit beside the landed data. Each table is
unpivoted to (year, column, raw, typed) with one ``explode`` and counted in a
single aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectpanel.functions.parsing import is_blank, to_date_ntz, to_number
from effectpanel.sources import claims

PAYMENT_TYPED = {
    "Total_Amount_of_Payment_USDollars": to_number,
    "Date_of_Payment": to_date_ntz,
}


def _failures(raw: DataFrame, table: str, typed: dict[str, object]) -> DataFrame:
    def entry(name: str, parse) -> Column:
        value = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            is_blank(value).alias("missing"),
            (~is_blank(value) & parse(value).isNull()).alias("failed"),
        )

    cells = raw.select("year", F.explode(F.array(*[entry(n, p) for n, p in typed.items()])).alias("c"))
    return cells.groupBy("year", "c.column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("c.failed")).alias("failed"),
        F.count_if(F.col("c.missing")).alias("missing"),
    ).select(
        F.lit(table).alias("table_name"),
        F.col("year").cast("int"),
        F.col("column_name"),
        "rows",
        "failed",
        "missing",
    )


def parse_failures(raw_claims: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Per table, year and typed column: rows, values that failed to type, and
    missing values (NULL or blank text), repeats included."""
    claim_cols = {name: to_number for name in claims.MEASURES}
    return _failures(raw_claims, "rx_claims", claim_cols).unionByName(
        _failures(raw_payments, "payments", PAYMENT_TYPED)
    )
