"""Small helpers for combining one-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def beside(one_row: DataFrame, other_one_row: DataFrame) -> DataFrame:
    """Put the columns of two single-row results side by side.

    Both inputs must be global aggregates (exactly one row each); the result
    then has one row, and the broadcast side is a single row by construction.
    """
    return one_row.join(F.broadcast(other_one_row), how="cross")


def beside_all(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row result beside every row."""
    return rows.join(F.broadcast(one_row), how="cross")
