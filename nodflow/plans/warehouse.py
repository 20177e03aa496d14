"""Jobs that store tables, over a tables folder holding ``nod_feed`` and ``feed_lines``.

The source tables are read-only; everything these jobs write goes to a new
run folder under the session's shared checkpoint folder.  The fixed days
below make runs repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodflow.operators import landing, marts, staging
from nodflow.operators.joins import join_small
from nodflow.plans import named_tables, raw_table, refresh, storage
from nodflow.plans.filings import RAW_TABLE, staged_filings
from nodflow.plans.landing import landed_lines
from nodflow.session import run_folder
from nodflow.sources.feed_lines import feed_file_date
from nodflow.schema import FEED_FIELDS
from nodflow.sources.tables import read_table, table_path

# Load day stamped on rows these jobs load.
LOAD_DAY = dt.date(2027, 1, 8)
# Date range of the weekly range read.
RANGE_FROM = dt.date(2025, 1, 1)
RANGE_TO = dt.date(2025, 6, 30)
# First file date that a new warehouse loads day by day.
CUTOVER = dt.date(2026, 10, 1)
# Load days after which the marts are rebuilt while the raw table grows.
GROWTH_DAYS = (dt.date(2025, 7, 1), dt.date(2025, 12, 31))


def pending_files(lines: DataFrame, raw: DataFrame, max_broadcast_files: int = 200_000) -> DataFrame:
    """Landed feed files that can load and are not in the raw table yet: path, folder, file date, data lines."""
    loaded = raw.select(F.col("source_file").alias("file_path")).distinct()
    verdicts = landing.validate_feed_files(lines).where("loadable")
    fresh = join_small(verdicts, loaded, "file_path", "left_anti", max_broadcast_files)
    return fresh.select(
        "file_path",
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("folder"),
        feed_file_date(F.col("file_path")).alias("file_date"),
        "data_lines",
    )


def latest_pending_day(spark: SparkSession, data_dir: str) -> tuple[str, dt.date]:
    """(folder, day) of the newest landed file with data that is not loaded yet.

    Files are ordered by the date in their name; only the newest ones are parsed, until one can load.
    """
    lines = landed_lines(spark, data_dir)
    loaded = read_table(spark, data_dir, RAW_TABLE).select(F.col("source_file").alias("file_path")).distinct()
    named = landing.file_audit(lines).where("file_date IS NOT NULL AND data_lines > 0")
    waiting = join_small(named, loaded, "file_path", "left_anti", 200_000).orderBy(F.desc("file_date"), "file_path")
    for row in waiting.select("file_path", "file_date").toLocalIterator():
        if landing.validate_feed_files(lines.where(F.col("file_path") == row.file_path)).first().loadable:
            return row.file_path.rpartition("/")[0], row.file_date
    raise FileNotFoundError("no landed feed file is waiting to load")


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staged filings as the view `stg_filings` over the raw table."""
    return staging.publish_view(spark, [table_path(data_dir, RAW_TABLE)])


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table read by name from the session catalog."""
    read_table(spark, data_dir, RAW_TABLE).createOrReplaceTempView("nod_raw")
    return spark.table("nod_raw")


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the city mart as a new version ordered by county, and read it back."""
    root = f"{run_folder(spark, 'write-clustered')}/mart_city"
    storage.write_clustered(marts.mart_city(staged_filings(spark, data_dir)), root, ("county_name", "property_city"))
    return storage.read_current(spark, root)


def write_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the weekly mart partitioned by week_month, and read it back."""
    root = f"{run_folder(spark, 'write-monthly')}/mart_county_week"
    storage.write_monthly(marts.mart_county_week(staged_filings(spark, data_dir)), root)
    return storage.read_current(spark, root)


def weekly_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored weekly mart for the first half of 2025, pruning other months."""
    root = f"{run_folder(spark, 'weekly-range')}/mart_county_week"
    storage.write_monthly(marts.mart_county_week(staged_filings(spark, data_dir)), root)
    return storage.read_weekly_range(spark, root, RANGE_FROM, RANGE_TO)


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging and rebuild all three marts; per-mart rows and totals."""
    warehouse = run_folder(spark, "refresh")
    return refresh.refresh_models(spark, [table_path(data_dir, RAW_TABLE)], warehouse)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newest waiting file, then rebuild everything; per-mart rows and totals."""
    folder, day = latest_pending_day(spark, data_dir)
    run = run_folder(spark, "daily")
    return refresh.daily_refresh(
        spark,
        landed_lines(spark, data_dir),
        folder,
        [table_path(data_dir, RAW_TABLE)],
        f"{run}/raw_appends",
        f"{run}/warehouse",
        day=day,
        ingest_date=LOAD_DAY,
    )


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newest waiting file to the raw table and return the raw rows of that load."""
    folder, day = latest_pending_day(spark, data_dir)
    warehouse = _over_history(spark, data_dir, "append")
    path = raw_table.day_file_path(folder, day)
    lines = landed_lines(spark, data_dir).where(F.col("file_path") == path)
    raw_table.check_day_file(lines, path)
    named_tables.append_records(spark, warehouse, landing.file_records(lines), LOAD_DAY)
    return named_tables.read(spark, warehouse, named_tables.RAW).where((F.col("source_file") == path) & (F.col("ingest_date") == F.lit(LOAD_DAY)))


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: replace the raw table with every loadable landed file, as one load day.

    The files that can't load are listed in ``rejected_files``.
    """
    warehouse = _over_history(spark, data_dir, "backfill")
    lines = landed_lines(spark, data_dir)
    verdicts = landing.validate_feed_files(lines).checkpoint(eager=True)
    named_tables.replace_records(spark, warehouse, landing.accepted_records(lines, verdicts=verdicts), LOAD_DAY)
    named_tables.report_rejected(spark, warehouse, verdicts, LOAD_DAY)
    return named_tables.read(spark, warehouse, named_tables.RAW)


def _over_history(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A new warehouse whose raw table is ``nod_feed``, read where it lies."""
    warehouse = run_folder(spark, purpose)
    named_tables.adopt_raw(spark, warehouse, table_path(data_dir, RAW_TABLE))
    return warehouse


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse from the landed files: backfill up to a day, then daily appends; rows by phase and relation."""
    return named_tables.bootstrap(spark, run_folder(spark, "bootstrap"), landed_lines(spark, data_dir), CUTOVER, LOAD_DAY)


def restate_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the records of loaded files that landed again, and return the corrected weekly mart."""
    warehouse = _over_history(spark, data_dir, "restate")
    return named_tables.restate_resent_files(spark, warehouse, landed_lines(spark, data_dir), LOAD_DAY)


def undo_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the copies that repeated loads left in the raw table; each file's rows and loads before and after."""
    return named_tables.undo_repeated_loads(spark, _over_history(spark, data_dir, "undo"))


def prune_mart_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts as the raw table grows, then delete all but the newest two versions; those still stored."""
    warehouse, raw = run_folder(spark, "prune"), read_table(spark, data_dir, RAW_TABLE)
    day, (first, second) = F.col("ingest_date"), map(F.lit, GROWTH_DAYS)
    for load in (day <= first, (day > first) & (day <= second), day > second):
        named_tables.append_raw(spark, warehouse, raw.where(load))
        named_tables.refresh_marts(spark, warehouse)
    return named_tables.prune_marts(spark, warehouse)


def ingest_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted landed records stamped with the load day in raw-table order."""
    return raw_table.ingest_layout(landing.accepted_records(landed_lines(spark, data_dir)), LOAD_DAY)


def incremental_week_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the marts, load what landed since, merge it into the weekly mart, and read that back."""
    warehouse = _over_history(spark, data_dir, "upsert")
    named_tables.refresh_marts(spark, warehouse)
    return named_tables.merge_new_files(spark, warehouse, landed_lines(spark, data_dir), LOAD_DAY)


# Reference SQL (DuckDB) for the jobs above, over nod_feed and feed_lines.

_RAW_SELECT = "source_file, file_line, ingest_date, " + ", ".join(f'"{f}"' for f in FEED_FIELDS)
_LOADED = f"SELECT source_file, file_line, DATE '{LOAD_DAY.isoformat()}' AS ingest_date, " + ", ".join(
    f'"{f}"' for f in FEED_FIELDS
)

# The newest landed feed file with data lines that loads whole and is not in nod_feed yet.
NEWEST_PENDING_FILE_SQL = (
    f"SELECT file_path FROM ({landing.VALIDATE_FEED_FILES_SQL}) WHERE loadable AND data_lines > 0 "
    "AND file_path NOT IN (SELECT source_file FROM nod_feed) "
    "ORDER BY regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1) DESC, "
    "regexp_extract(file_path, '^(.*)/[^/]*$', 1) LIMIT 1"
)

NEWEST_PENDING_RECORDS_SQL = (
    f"SELECT * FROM ({landing.ACCEPTED_RECORDS_SQL}) WHERE source_file IN ({NEWEST_PENDING_FILE_SQL})"
)

LOAD_APPEND_SQL = f"{_LOADED} FROM ({NEWEST_PENDING_RECORDS_SQL})"
INGEST_LAYOUT_SQL = f"{_LOADED} FROM ({landing.ACCEPTED_RECORDS_SQL})"
LOAD_REPLACE_SQL = INGEST_LAYOUT_SQL
PUBLISH_VIEW_SQL = staging.STAGED_FILINGS_SQL
WRITE_CLUSTERED_SQL = marts.CITY_MART_SQL
WRITE_MONTHLY_SQL = (
    f"SELECT *, CAST(date_trunc('month', week_start) AS DATE) AS week_month FROM ({marts.COUNTY_WEEK_MART_SQL})"
)
WEEKLY_RANGE_READ_SQL = (
    f"SELECT * FROM ({marts.COUNTY_WEEK_MART_SQL}) "
    f"WHERE week_start BETWEEN DATE '{RANGE_FROM.isoformat()}' AND DATE '{RANGE_TO.isoformat()}'"
)
REFRESH_MODELS_SQL = marts.mart_summary_sql()
DAILY_REFRESH_SQL = marts.mart_summary_sql(
    staging.staged_sql_over(f"(SELECT {_RAW_SELECT} FROM nod_feed UNION ALL {LOAD_APPEND_SQL})")
)
INCREMENTAL_WEEK_UPSERT_SQL = marts.county_week_mart_sql(
    staging.staged_sql_over(
        f"(SELECT {_RAW_SELECT} FROM nod_feed UNION ALL {_LOADED} FROM ({landing.ACCEPTED_RECORDS_SQL}) "
        "WHERE source_file NOT IN (SELECT source_file FROM nod_feed))"
    )
)
SCAN_TABLE_SQL = "SELECT * FROM nod_feed"

_RESENT = (
    f"SELECT file_path FROM ({landing.VALIDATE_FEED_FILES_SQL}) WHERE loadable AND file_path IN (SELECT source_file FROM nod_feed)"
)
RESTATE_RESENT_FILES_SQL = marts.county_week_mart_sql(
    staging.staged_sql_over(
        f"(SELECT {_RAW_SELECT} FROM nod_feed WHERE source_file NOT IN ({_RESENT}) UNION ALL "
        f"{_LOADED} FROM ({landing.ACCEPTED_RECORDS_SQL}) WHERE source_file IN ({_RESENT}))"
    )
)
_RECORD = "source_file, file_line, " + ", ".join(f'"{f}"' for f in FEED_FIELDS)
UNDO_REPEATED_LOADS_SQL = (
    f"WITH a AS (SELECT source_file, count(*) AS rows_after, count(DISTINCT day) AS loads_after FROM (SELECT {_RECORD}, min(ingest_date) AS day "
    f"FROM nod_feed GROUP BY {_RECORD}) GROUP BY 1), "
    "b AS (SELECT source_file, count(*) AS rows_before, count(DISTINCT ingest_date) AS loads_before FROM nod_feed GROUP BY 1) "
    "SELECT source_file, rows_before, rows_after, loads_before, loads_after FROM a JOIN b USING (source_file)"
)


def _phase_sql(phase: str, days: str) -> str:
    raw = f"(SELECT * FROM ({landing.ACCEPTED_RECORDS_SQL}) WHERE {days})"
    staged = staging.staged_sql_over(raw)
    built = (("mart_nods_by_county_week", marts.county_week_mart_sql), ("mart_nods_by_city", marts.city_mart_sql),
             ("mart_nods_by_lender", marts.lender_mart_sql))
    return " UNION ALL ".join([
        f"SELECT '{phase}' AS phase, 'nods' AS relation, count(*) AS row_count, CAST(NULL AS BIGINT) AS nod_total FROM {raw}",
        f"SELECT '{phase}', 'stg_nods', count(*), NULL FROM ({staged})",
        *(f"SELECT '{phase}', '{name}', count(*), CAST(sum(nod_count) AS BIGINT) FROM ({sql(staged)})" for name, sql in built),
    ])


_FILE_DAY = "regexp_extract(source_file, 'RETRAN_NODs_(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1)"
BOOTSTRAP_WAREHOUSE_SQL = f"{_phase_sql('backfill', f"{_FILE_DAY} < '{CUTOVER.isoformat()}'")} UNION ALL {_phase_sql('daily', 'true')}"


def _version_sql(version: int, loads: str) -> str:
    summary = marts.mart_summary_sql(staging.staged_sql_over(f"(SELECT * FROM nod_feed WHERE {loads})"))
    total = "CASE WHEN mart_rows > 0 THEN nod_total END"
    return f"SELECT mart, {version} AS version, mart_rows, {total} AS nod_total, {str(version == 3).lower()} AS current FROM ({summary})"


PRUNE_MART_VERSIONS_SQL = f"{_version_sql(2, f"ingest_date <= DATE '{GROWTH_DAYS[1].isoformat()}'")} UNION ALL {_version_sql(3, 'true')}"
