"""Reading stored tables.

Tables live as Parquet under a caller-supplied folder, one ``<name>.parquet``
per table.  The raw table may span several locations (for example a
read-only history location plus an append location); it is read as their
union with the columns in raw-table order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from nodflow.schema import FEED_FIELDS, LOAD_COLUMNS, raw_schema


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a tables folder."""
    return spark.read.parquet(table_path(data_dir, name))


RAW_COLUMNS: tuple[str, ...] = LOAD_COLUMNS + FEED_FIELDS


def read_raw(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The raw table stored at one or more Parquet locations, as one relation.

    Each location is read on its own (a location partitioned by ingest_date
    and a flat one cannot share a scan) and the parts are unioned by name.
    A location that holds no rows yet reads as an empty part.
    """
    if isinstance(paths, str):
        paths = [paths]
    parts = [spark.read.schema(raw_schema()).parquet(p).select(*RAW_COLUMNS) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), parts)
