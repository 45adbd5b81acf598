"""Row predicates shared by ingest, panel and streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from effectpanel.functions.parsing import strip_edges

# Keywords that mark each promotion channel inside the lower-cased nature of
# payment text. Channels may overlap.
MEAL_KEYWORDS = ("food",)
SPEAKER_KEYWORDS = ("faculty", "speaker", "consulting")
TRAVEL_KEYWORDS = ("travel", "lodging")

# The recipient type that is excluded from exposure (no prescriber key).
TEACHING_HOSPITAL = "Covered Recipient Teaching Hospital"


def names_product(slots: Sequence[str], products: Iterable[str]) -> Column:
    """True when any slot, upper-cased and edge-stripped, equals a product.

    The match is on the whole value, so a brand followed by other words does
    not match. NULL slots never match, and the result is never NULL.
    """
    wanted = sorted({p.upper() for p in products})
    if not wanted or not slots:
        return F.lit(False)
    hit = F.lit(False)
    for s in slots:
        hit = hit | F.coalesce(F.upper(strip_edges(F.col(s))).isin(wanted), F.lit(False))
    return hit


def mentions_any(text: Column, keywords: Iterable[str]) -> Column:
    """True when the lower-cased text contains any keyword; NULL text is False."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | lowered.contains(k.lower())
    return hit


def not_excluded_recipient(recipient_type: Column) -> Column:
    """Keep every row except teaching hospitals; a NULL type is kept."""
    return ~F.coalesce(recipient_type == F.lit(TEACHING_HOSPITAL), F.lit(False))
