"""Refresh jobs: full rebuild of the marts, and the daily load.

The marts live under a caller-supplied warehouse folder, in ``<warehouse>/marts``, as versions that hold a
folder for each mart: ``mart_county_week`` partitioned by ``week_month``, ``mart_city`` and
``mart_lender`` ordered by county (``read_mart`` finds the live ones).

Each full rebuild writes a new version (see ``storage``); the previous marts
stay live until all the new ones are complete, then all switch at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodflow.operators.rollup import mart_rollup, split_rollup
from nodflow.operators.staging import publish_view
from nodflow.plans.raw_table import daily_append
from nodflow.plans.storage import (
    finish_version,
    new_version_path,
    read_current,
    write_clustered,
    write_monthly,
)
from nodflow.session import shared_root

MART_TABLES = {"county_week": "mart_county_week", "city": "mart_city", "lender": "mart_lender"}
MARTS = "marts"
STAGING_VIEW = "stg_filings"


def mart_summary(spark: SparkSession, versions: dict[str, str]) -> DataFrame:
    """One row per stored mart version: rows and the sum of nod_count (an empty one may have no file to tell its columns)."""
    parts = [
        spark.read.schema("nod_count bigint").parquet(path).agg(
            F.lit(mart).alias("mart"),
            F.count(F.lit(1)).alias("mart_rows"),
            F.coalesce(F.sum("nod_count"), F.lit(0)).cast("bigint").alias("nod_total"),
        )
        for mart, path in versions.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_models(
    spark: SparkSession,
    raw_paths: Sequence[str],
    warehouse: str,
    view_name: str = STAGING_VIEW,
) -> DataFrame:
    """Publish the staging view over the raw table and rebuild the three marts in full.

    The marts are computed in one pass (grouping sets), checkpointed to the
    shared checkpoint folder (mart-sized, and no rescan if an executor is
    lost), then written as one new version.  If any write fails, all three keep
    their previous contents.  Returns per-mart rows and nod_count totals.
    """
    shared_root(spark)
    staged = publish_view(spark, list(raw_paths), view_name)
    rollup = mart_rollup(staged).checkpoint(eager=True)
    marts = split_rollup(rollup)
    root = marts_root(warehouse)
    version = new_version_path(root)
    paths = {mart: f"{version}/{table}" for mart, table in MART_TABLES.items()}
    write_monthly(marts["county_week"], root, path=paths["county_week"])
    write_clustered(marts["city"], root, ("county_name", "property_city"), paths["city"])
    write_clustered(marts["lender"], root, ("county_name", "lender_name"), paths["lender"])
    finish_version(spark, version)
    return mart_summary(spark, paths)


def marts_root(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/{MARTS}"


def read_mart(spark: SparkSession, warehouse: str, mart: str) -> DataFrame:
    """A stored mart: ``county_week``, ``city`` or ``lender``."""
    return read_current(spark, marts_root(warehouse), MART_TABLES[mart])


def daily_refresh(
    spark: SparkSession,
    lines: DataFrame,
    folder: str,
    raw_paths: Sequence[str],
    append_dir: str,
    warehouse: str,
    day: dt.date | None = None,
    ingest_date: dt.date | None = None,
) -> DataFrame:
    """The scheduled weekday job: append the folder's file for ``day``, then rebuild everything.

    A missing or bad file fails before any table changes.  If the rebuild
    fails after the append, the append stays; run ``refresh_models`` alone
    over the same raw locations to finish without appending again.
    """
    daily_append(spark, lines, folder, append_dir, day=day, ingest_date=ingest_date)
    return refresh_models(spark, list(dict.fromkeys([*raw_paths, append_dir])), warehouse)
