"""Order-free comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, int):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _coarse(v):
    """A sort key that puts nearly equal rows of both sides in the same order."""
    v = _norm(v, 12)
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    return (2, str(v))


def _close(x, y, rel: float) -> bool:
    x, y = _norm(x, 12), _norm(y, 12)
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def same_rows(spark_rows, other_rows, digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """True when both row lists hold the same rows.

    Rows match when their numbers agree after rounding to ``digits``
    decimals, or, row by row in a common sort order, within a relative
    tolerance ``rel`` (so large sums that differ only in the last bits of
    the two engines' float arithmetic still match).
    """
    a, b = normalized(spark_rows, digits), normalized(other_rows, digits)
    if a == b:
        return True, ""
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_coarse(v) for v in r))
    right = sorted((tuple(r) for r in other_rows), key=lambda r: tuple(_coarse(v) for v in r))
    if len(left) == len(right) and all(
        len(x) == len(y) and all(_close(u, v, rel) for u, v in zip(x, y)) for x, y in zip(left, right)
    ):
        return True, ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return False, f"only in spark: {only_a}\nonly in reference: {only_b}"
