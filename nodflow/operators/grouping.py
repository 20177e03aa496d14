"""Grouping by a period of a parsed date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def dated_groups(groups: GroupedData, date: str, *measures: Column) -> DataFrame:
    """Keys and measures of the groups whose rows have a ``date``.

    For groups keyed by a period of that date, where a NULL period holds the
    undated rows.  The test uses an aggregate because Spark moves a test of the
    key below the grouping, where it parses every date once more.
    """
    return groups.agg(*measures, F.max(date).alias("latest_date")).where("latest_date IS NOT NULL").drop("latest_date")
