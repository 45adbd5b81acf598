"""Study design: the product catalog and the fixed parameters of the study.

The catalog is a small dimension table (one row per studied brand). It is
read once and held on the Spark driver as plain values, because its brands
become literal predicates and derived column names. Its size is checked.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# The catalog is a dimension table; refuse one large enough to be a mistake.
MAX_CATALOG_ROWS = 10_000


@dataclass(frozen=True)
class Brand:
    brand: str
    generic_name: str
    drug_class: str
    has_outcomes: bool
    load_order: int
    focus: bool
    maker: str

    @property
    def slug(self) -> str:
        """Lower-case identifier used in derived column names."""
        return re.sub(r"[^0-9a-z]+", "_", self.brand.lower()).strip("_")


@dataclass(frozen=True)
class Catalog:
    brands: tuple[Brand, ...]

    @classmethod
    def from_frame(cls, df: DataFrame) -> Catalog:
        rows = df.limit(MAX_CATALOG_ROWS + 1).collect()
        if len(rows) > MAX_CATALOG_ROWS:
            raise ValueError(f"brand catalog has more than {MAX_CATALOG_ROWS} rows")
        brands = tuple(
            sorted(
                (
                    Brand(
                        brand=r["brand"],
                        generic_name=r["generic_name"],
                        drug_class=r["drug_class"],
                        has_outcomes=bool(r["has_outcomes"]),
                        load_order=int(r["load_order"]),
                        focus=bool(r["focus"]),
                        maker=r["maker"],
                    )
                    for r in rows
                    if r["brand"] is not None
                ),
                key=lambda b: (b.load_order, b.brand),
            )
        )
        return cls(brands)

    @property
    def all_brands(self) -> list[str]:
        return [b.brand for b in self.brands]

    @property
    def outcome_brands(self) -> list[str]:
        """Brands with prescribing facts, in load order."""
        return [b.brand for b in self.brands if b.has_outcomes]

    @property
    def focus_brands(self) -> list[Brand]:
        return [b for b in self.brands if b.focus]

    @property
    def classes(self) -> list[str]:
        return sorted({b.drug_class for b in self.brands})

    def class_brands(self, drug_class: str) -> list[str]:
        return [b.brand for b in self.brands if b.drug_class == drug_class]

    def load_order(self) -> dict[str, int]:
        return {b.brand: b.load_order for b in self.brands}


def class_slug(drug_class: str) -> str:
    """'GLP-1' -> 'glp1', 'SGLT2' -> 'sglt2'."""
    return re.sub(r"[^0-9a-z]+", "", drug_class.lower())


@dataclass(frozen=True)
class StudySpec:
    """Fixed parameters of the study; defaults follow the published design."""

    exposure_thresholds: tuple[int, int] = (1, 3)
    min_exposure: int = 1
    top_k_specialties: int = 12
    caliper_sd: float = 0.2
    balance_limit: float = 0.10
    balance_top: int = 9
    folds: int = 5
    seeds: tuple[int, ...] = (42, 7, 2024)
    qini_points: int = 20
    bins: int = 10
    trends_tolerance: float = 0.25
    lifts: tuple[float, ...] = (0.20, 0.10, 0.05, 0.025, 0.01)
    cluster_size: int = 8
    icc: float = 0.05
    unit_value: float = 900.0
    landing_years: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)
    covariates: tuple[str, ...] = field(
        default=("rx_total", "rx_glp1", "rx_sglt2", "cost_total", "beneficiaries", "n_drugs")
    )


    @property
    def key(self) -> str:
        """A short name for these parameters, for what is stored under them."""
        return hashlib.sha1(repr(self).encode()).hexdigest()[:12]


DEFAULT_SPEC = StudySpec()
