"""Jobs over landed feed files: the lines table ``feed_lines`` and the listing ``landed_files``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from nodflow.operators import lake, landing
from nodflow.plans import storage
from nodflow.session import run_folder
from nodflow.sources.tables import read_table

LINES_TABLE = "feed_lines"
LISTING_TABLE = "landed_files"


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed files as numbered text lines."""
    return read_table(spark, data_dir, LINES_TABLE).select("file_path", "line_no", "line")


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: name, date, lines and data lines."""
    return landing.file_audit(landed_lines(spark, data_dir))


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: whether it matches the feed's name and can load whole."""
    return landing.validate_feed_files(landed_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad lines of landed feed files, written to a quarantine table and read back."""
    root = f"{run_folder(spark, 'quarantine')}/quarantined_lines"
    storage.replace_table(landing.quarantine_bad_lines(landed_lines(spark, data_dir)), root,
                          sort_by=("file_path", "line_no"))
    return storage.read_current(spark, root)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every landed feed file that loads whole."""
    return landing.accepted_records(landed_lines(spark, data_dir))


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed objects old enough for the 90-day retention rule."""
    as_of = dt.date.fromisoformat(landing.RETENTION_AS_OF)
    return landing.retention_report(read_table(spark, data_dir, LISTING_TABLE), as_of)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed feed file's header against the feed's layout."""
    return lake.header_drift(landed_lines(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake listing against the raw table: files waiting, loaded, loaded repeatedly or sent again."""
    return lake.load_reconciliation(read_table(spark, data_dir, LISTING_TABLE), read_table(spark, data_dir, "nod_feed"))
