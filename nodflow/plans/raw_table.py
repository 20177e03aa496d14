"""Loads into the raw table.

The raw table is Parquet partitioned by ``ingest_date`` (the load day) with
rows ordered by ``county`` inside each file.  A daily load appends one
file's records (``named_tables`` holds backfills and corrections).
Nothing is deduplicated: loading a file twice doubles its rows, as the
vendor feed's loader does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nodflow.operators.landing import accepted_records, file_records, validate_feed_files
from nodflow.schema import FEED_FILE_GLOB, FEED_FILE_PREFIX
from nodflow.session import shared_root
from nodflow.sources.feed_lines import landed_lines
from nodflow.sources.tables import RAW_COLUMNS


def ingest_layout(records: DataFrame, ingest_date: dt.date) -> DataFrame:
    """Records stamped with their load day, in raw-table column order."""
    return records.withColumn("ingest_date", F.lit(ingest_date)).select(*RAW_COLUMNS)


def _write_raw(raw: DataFrame, writer_path: str, mode: str) -> int:
    obs = Observation("raw_load")
    observed = raw.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.sortWithinPartitions("ingest_date", "county")
        .write.mode(mode)
        .partitionBy("ingest_date")
        .parquet(writer_path)
    )
    return int(obs.get["rows"])


def load_append(records: DataFrame, raw_dir: str, ingest_date: dt.date) -> int:
    """Append records to the raw table as one load; returns the rows written.

    A load without rows leaves an empty file with the table's columns, so that
    the location can be read.
    """
    raw = ingest_layout(records, ingest_date)
    rows = _write_raw(raw, raw_dir, "append")
    if not rows:
        raw.drop("ingest_date").limit(0).write.mode("append").parquet(f"{raw_dir.rstrip('/')}/ingest_date={ingest_date}")
    return rows


def day_file_path(folder: str, day: dt.date) -> str:
    """Path of a drop folder's feed file for a day."""
    return f"{folder.rstrip('/')}/{FEED_FILE_PREFIX}{day.isoformat()}.csv"


def check_day_file(lines: DataFrame, path: str) -> None:
    """Fail unless the day's file landed and every data line can load."""
    verdict = validate_feed_files(lines.where(F.col("file_path") == path)).collect()
    if not verdict:
        raise FileNotFoundError(f"feed file {path} has not landed")
    v = verdict[0]
    if not v["loadable"]:
        raise ValueError(
            f"feed file {path} cannot load: {v['bad_lines']} bad data line(s), first at line {v['first_bad_line']}"
        )


def daily_append(
    spark: SparkSession,
    lines: DataFrame,
    folder: str,
    raw_dir: str,
    day: dt.date | None = None,
    ingest_date: dt.date | None = None,
) -> int:
    """Append one drop folder's file for ``day`` (default today, UTC) to the raw table.

    A missing or bad file raises before anything is written.  Returns the rows appended.
    """
    today = dt.datetime.now(dt.timezone.utc).date()
    day = day or today
    path = day_file_path(folder, day)
    lines = lines.where(F.col("file_path") == path)
    check_day_file(lines, path)
    return load_append(file_records(lines), raw_dir, ingest_date or today)


def checked_records(lines: DataFrame, on_rejected: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Typed records of all landed feed files, which must load whole.

    A file with a bad data line fails the call.  Given ``on_rejected``, such
    files are left out instead, and it receives the table of them (as
    ``validate_feed_files`` describes them) to store or report.
    """
    shared_root(lines.sparkSession)
    verdicts = validate_feed_files(lines).checkpoint(eager=True)
    rejected = verdicts.where(F.col("matches") & ~F.col("loadable"))
    if on_rejected:
        on_rejected(rejected)
    elif bad := rejected.limit(1).collect():
        raise ValueError(f"feed file {bad[0]['file_path']} has a bad line at {bad[0]['first_bad_line']}")
    return accepted_records(lines, verdicts=verdicts)


def scan_history(
    spark: SparkSession,
    root: str,
    name_glob: str = FEED_FILE_GLOB,
    on_rejected: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Typed records of every feed file under ``root/<folder>/`` matching ``name_glob`` (see checked_records)."""
    return checked_records(landed_lines(spark, root, name_glob), on_rejected)


def scan_day(spark: SparkSession, root: str, folder: str, day: dt.date) -> DataFrame:
    """Typed records of one drop folder's feed file for ``day``; a missing or bad file raises."""
    path = day_file_path(folder, day)
    folder_name, file_name = path.rsplit("/", 1)
    lines = landed_lines(spark, root, file_name, folder_name).where(F.col("file_path") == path)
    check_day_file(lines, path)
    return file_records(lines)
