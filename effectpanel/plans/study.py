"""A study over one folder of landed tables: landing, the stored panel and cohorts.

``Study`` ties the operators to storage. The landed tables are read from
``source_dir``, as Parquet or as fetched (JSON pages of claims, bulk CSV files
of payments). Everything the study stores lives under the cluster's shared
checkpoint folder: landed partitions and panel years by the files they came from,
so that new files cost only their own years, and scores by a fingerprint of all
inputs, so that a changed input is never served from an old store.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from effectpanel.operators import cohorts
from effectpanel.plans.incremental import history_sources, update_panel
from effectpanel.sources import claims, payments
from effectpanel.sources.landing import read_years
from effectpanel.sources.store import Workspace, path_exists
from effectpanel.spec import DEFAULT_SPEC, Catalog, StudySpec

#: Readers of the two large inputs by file type; the first type found is read.
CLAIMS_READERS = {"parquet": claims.read_raw, "json": claims.read_raw_json}
PAYMENTS_READERS = {"parquet": payments.read_raw, "csv": payments.read_raw_csv}


class Study:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        spec: StudySpec = DEFAULT_SPEC,
        workspace: Workspace | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.spec = spec
        self._workspace = workspace

    def table_path(self, name: str, file_type: str = "parquet") -> str:
        return f"{self.source_dir}/{name}.{file_type}"

    def _type_of(self, name: str, readers: dict) -> str:
        for file_type in readers:
            if path_exists(self.spark, self.table_path(name, file_type)):
                return file_type
        raise FileNotFoundError(f"{self.source_dir} holds no {name} as {' or '.join(readers)}")

    def _read_landed(self, name: str, readers: dict) -> DataFrame:
        file_type = self._type_of(name, readers)
        return readers[file_type](self.spark, self.table_path(name, file_type))

    @cached_property
    def workspace(self) -> Workspace:
        if self._workspace is not None:
            return self._workspace
        inputs = [
            self.table_path("rx_claims", self._type_of("rx_claims", CLAIMS_READERS)),
            self.table_path("payments", self._type_of("payments", PAYMENTS_READERS)),
        ]
        return Workspace.for_sources(self.spark, inputs, self.table_path("brand_catalog"))

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_frame(self.spark.read.parquet(self.table_path("brand_catalog")))

    # -- landed tables -----------------------------------------------------

    def raw_claims(self) -> DataFrame:
        return self._read_landed("rx_claims", CLAIMS_READERS)

    def raw_payments(self) -> DataFrame:
        return self._read_landed("payments", PAYMENTS_READERS)

    def fetch_manifest(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path("fetch_manifest"))

    def ingest_claims(self) -> DataFrame:
        return claims.ingest_claims(self.spark, self.raw_claims(), self.catalog, self.workspace)

    def ingest_payments(self) -> DataFrame:
        return payments.ingest_payments(
            self.spark, self.raw_payments(), self.catalog, self.workspace
        )

    def facts(self, years=None) -> DataFrame:
        self.ingest_claims()
        return claims.load_claims(self.spark, self.workspace, years=years, catalog=self.catalog)

    def events(self, years=None, skip_missing: bool = False) -> DataFrame:
        self.ingest_payments()
        return payments.load_payments(
            self.spark, self.workspace, years=years, skip_missing=skip_missing
        )

    # -- the stored panel --------------------------------------------------

    @cached_property
    def panel_sources(self) -> dict[int, str]:
        """The panel's years, each with a name for the files that its rows depend on."""
        self.ingest_claims()
        self.ingest_payments()
        return history_sources(
            read_years(self.spark, self.workspace.facts_years) or {},
            read_years(self.spark, self.workspace.events_years) or {},
        )

    @cached_property
    def panel(self) -> DataFrame:
        """The stored panel; years that aren't stored yet are computed and written."""
        sources = self.panel_sources
        return update_panel(
            self.spark,
            f"{self.workspace.panel}/spec={self.spec.key}",
            self.facts(),
            self.events(years=list(sources), skip_missing=True),
            self.catalog,
            sources,
            self.spec,
        )

    @cached_property
    def years(self) -> list[int]:
        return cohorts.panel_years(self.panel)

    @property
    def pre_post(self) -> tuple[int, int]:
        return cohorts.last_two_years(self.years)

    # -- cohorts -----------------------------------------------------------

    def two_period_cohort(self, min_exposure: int | None = None) -> DataFrame:
        pre, post = self.pre_post
        return cohorts.two_period_cohort(
            self.panel,
            pre,
            post,
            self.spec.min_exposure if min_exposure is None else min_exposure,
            self.spec.covariates,
        )

    def full_history_cohort(self, min_exposure: int | None = None) -> DataFrame:
        return cohorts.full_history_cohort(
            self.panel,
            self.years,
            self.spec.min_exposure if min_exposure is None else min_exposure,
        )
