"""The stored panel, of which only new and changed years are computed.

A year's rows depend on the files of that year and, through the prior-period
columns, on those of earlier years. Each stored year is therefore named after
all of them: a new last year adds one partition, and a late file of an earlier
year renews that year and the ones after it. Rows stored before stay as they
are, so a stopped run is simply redone and running jobs keep their input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectpanel.operators.panel import (
    flag_exposure,
    join_rollups,
    lag_features,
    panel_columns,
    rollup_exposures,
    rollup_outcomes,
)
from effectpanel.sources import landing
from effectpanel.spec import DEFAULT_SPEC, Catalog, StudySpec

#: What later rows take from a unit's earlier ones.
HISTORY = ["npi", "year", "rx_total", "rx_glp1", "pay_n"]


def history_sources(claims: Mapping[int, str], payments: Mapping[int, str]) -> dict[int, str]:
    """For each year with claims, a name for its files and those of all years before."""
    named, past = {}, hashlib.sha1()
    for year in sorted(claims):
        past.update(f"{year} {claims[year]} {payments.get(year)}\n".encode())
        named[year] = f"v{past.hexdigest()[:16]}"
    return named


def update_panel(
    spark: SparkSession,
    root: str,
    facts: DataFrame,
    events: DataFrame,
    catalog: Catalog,
    sources: Mapping[int, str],
    spec: StudySpec = DEFAULT_SPEC,
) -> DataFrame:
    """The panel of the years in ``sources``, stored below ``root``.

    Years stored under the same source are read; from the first other year on,
    rows are computed and stored. Claims and payments may arrive in any order.
    """
    table, manifest = f"{root}/rows", f"{root}/manifest"
    columns = panel_columns(catalog)
    stored = landing.stored_keys(spark, manifest)
    missing = [year for year, source in sources.items() if (None, year, source) not in stored]
    if missing:
        first = min(missing)
        late = {year: source for year, source in sources.items() if year >= first}
        earlier = {year: source for year, source in sources.items() if year < first}
        chosen = F.col("year").isin(list(late))
        rows = join_rollups(
            rollup_outcomes(facts.where(chosen), catalog), rollup_exposures(events.where(chosen), catalog), catalog
        )
        rows = flag_exposure(rows, spec.exposure_thresholds)
        if earlier:
            history = landing.of_sources(spark.read.parquet(table), earlier).select(*HISTORY)
            rows = rows.unionByName(history, allowMissingColumns=True)
        fresh = lag_features(rows).where(chosen).select(*columns)
        with landing.small_tasks(spark):
            landing.write_partitions(landing.with_source(fresh, late), table, ["year", "source"])
        landing.append_manifest(
            spark, manifest, [(None, year, source, "stored", None, None, None) for year, source in late.items()]
        )
    panel = landing.of_sources(spark.read.parquet(table), sources)
    return panel.withColumn("year", F.col("year").cast("int")).select(*columns)
