"""Column expressions that type landed text and clean keys.

Landed files carry every value as text. These expressions type them
leniently: anything that is not a well-formed value becomes NULL instead of
failing the job (Spark's ANSI mode would otherwise raise on a bad cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. Thousands
# separators, 'NaN', 'NA' and any other text are rejected.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Accepted date layouts: month/day/year with optional leading zeros, and
# year-month-day.
MDY_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
YMD_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"

# The white-space characters of the regex class \s: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Plain decimal text as a double; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def to_date_ntz(c: Column | str) -> Column:
    """Date text as a midnight ``timestamp_ntz``; impossible dates give NULL."""
    c = _col(c)

    def field(sep: str, idx: int) -> Column:
        # The layout was checked by its pattern, so plain splitting is exact.
        head = F.substring_index(c, sep, idx)
        return F.substring_index(head, sep, -1).try_cast("int")

    zero = F.lit(0)
    mdy = F.try_make_timestamp_ntz(field("/", 3), field("/", 1), field("/", 2), zero, zero, zero)
    ymd = F.try_make_timestamp_ntz(field("-", 1), field("-", 2), field("-", 3), zero, zero, zero)
    return F.when(c.rlike(MDY_DATE), mdy).when(c.rlike(YMD_DATE), ymd)


def strip_all_space(c: Column | str) -> Column:
    """Remove every white-space character; empty results become NULL."""
    s = F.translate(_col(c), WHITE_SPACE, "")
    return F.when(s != "", s)


def strip_edges(c: Column | str) -> Column:
    """Remove surrounding white space (tabs included, unlike ``trim``)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after stripping its edges."""
    c = _col(c)
    return c.isNull() | (strip_edges(c) == "")
