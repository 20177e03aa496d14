"""Stored tables: versioned replacement, clustered and month-partitioned layouts.

A replaced table is a folder of versions.  Each rebuild writes a new version
folder; the live version is the newest one whose write finished (it holds
Spark's ``_SUCCESS`` marker).  Readers therefore keep the previous version
until a new one is complete, and a failed rebuild leaves it untouched.

Tables that change together share a root: a version then holds a folder for
each table rewritten in it, and gets its marker when all of them are written.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v-"
SUCCESS_MARKER = "_SUCCESS"


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_path(table_root: str) -> str:
    """A fresh version folder; names sort by creation time."""
    return f"{table_root.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def complete_folders(spark: SparkSession, table_root: str, prefix: str) -> list[str]:
    """Folders directly under ``table_root`` named ``prefix...`` whose write finished, by name."""
    fs, root = file_system(spark, table_root)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                out.append(st.getPath().toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def complete_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Finished versions of a table, oldest first."""
    return complete_folders(spark, table_root, VERSION_PREFIX)


def batch_folder(root: str, batch_id: int, prefix: str = "batch_id=") -> str:
    """The output folder of one stream micro-batch; names sort in batch order."""
    return f"{root.rstrip('/')}/{prefix}{batch_id:012d}"


def finish_version(spark: SparkSession, version: str) -> None:
    """Make a version with several tables the live one."""
    fs, marker = file_system(spark, f"{version}/{SUCCESS_MARKER}")
    fs.create(marker).close()


def current_version(spark: SparkSession, table_root: str, table: str = "") -> str:
    """The live version of a table: its newest finished version.

    ``table`` names one of several tables under a shared root; it lives in the
    newest finished version that holds it.
    """
    for version in reversed(complete_versions(spark, table_root)):
        path = f"{version}/{table}".rstrip("/")
        fs, folder = file_system(spark, path)
        if fs.exists(folder):
            return path
    raise FileNotFoundError(f"no complete version of table {table_root} {table}".rstrip())


def read_current(spark: SparkSession, table_root: str, table: str = "") -> DataFrame:
    return spark.read.parquet(current_version(spark, table_root, table))


def replace_table(
    df: DataFrame,
    table_root: str,
    *,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    distribute_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as the new version of a table and return that version's path.

    ``distribute_by`` hash-partitions rows first (one file per partition value
    instead of one per task); ``sort_by`` orders rows within each file so
    Parquet min/max statistics skip row groups on those columns.  ``path``
    places the rows in a version that is still being written.
    """
    path = path or new_version_path(table_root)
    out = df
    if distribute_by:
        out = out.repartition(*distribute_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_clustered(
    df: DataFrame, table_root: str, cluster_by: Sequence[str] = ("county_name",), path: str | None = None
) -> str:
    """Fully rebuild a table with rows range-distributed and ordered by ``cluster_by``.

    Name the table's whole key, so that the rows of one large county are dealt to several tasks.
    """
    clustered = df.repartitionByRange(*cluster_by)
    return replace_table(clustered, table_root, path=path, sort_by=cluster_by)


def with_week_month(weekly: DataFrame) -> DataFrame:
    return weekly.withColumn("week_month", F.trunc("week_start", "month"))


def write_monthly(
    weekly: DataFrame, table_root: str, cluster_by: Sequence[str] = ("county_name",), path: str | None = None
) -> str:
    """Fully rebuild the weekly mart partitioned by the month its week starts in.

    Rows are distributed by month so each month folder gets one file, and
    ordered by county inside it.
    """
    return replace_table(
        with_week_month(weekly),
        table_root,
        path=path,
        partition_by=("week_month",),
        distribute_by=("week_month",),
        sort_by=("week_month", *cluster_by),
    )


def read_weekly_range(
    spark: SparkSession,
    table_root: str,
    from_date: dt.date,
    to_date: dt.date,
    counties: Sequence[str] | None = None,
    table: str = "",
) -> DataFrame:
    """Rows of the stored weekly mart with week_start in [from_date, to_date] and a listed county.

    The range is first turned into a predicate on the month partition
    column, so folders of other months are never listed or read.
    """
    df = read_current(spark, table_root, table)
    first_month = dt.date(from_date.year, from_date.month, 1)
    last_month = dt.date(to_date.year, to_date.month, 1)
    df = df.where(F.col("week_month").between(F.lit(first_month), F.lit(last_month)))
    df = df.where(F.col("week_start").between(F.lit(from_date), F.lit(to_date)))
    if counties is not None:
        df = df.where(F.col("county_name").isin(list(counties)))
    return df.drop("week_month")
