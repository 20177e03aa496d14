"""Small raw tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from nodflow.schema import FEED_FIELDS, raw_schema

GOLDEN_COLUMNS = ("APN", "county", "Situs_City", "beneficiary_name", "recording_date", "loan_amt", "ltv", "min_bid")

# Twelve raw rows covering every county branch, filter, quoting and rounding case.
GOLDEN_ROWS = [
    ("A-1", None, "LONG BEACH", "ALPHA", "03/23/26", 400000.0, 80.0, 410000.0),
    ("A-2", "", "LONG BEACH", "ALPHA", "03/28/2026", 500000.0, 70.25, None),
    ("A-3", None, "PASADENA", "", "03/29/26", None, None, None),
    ("A-4", "OC", "IRVINE", 'BANK "A", N.A.', "01/01/26", 750000.5, 65.0, 700000.0),
    ("A-4", "OC", "IRVINE", 'BANK "A", N.A.', "01/01/26", 750000.5, 65.0, 700000.0),
    ("A-5", "RI", "", "ALPHA", "06/15/99", 100000.0, 95.0, None),
    ("A-6", "SD", "VISTA", "BETA", "02/30/26", 300000.0, 50.0, None),
    ("A-7", "SR", None, "BETA", "3/24/26", 200000.0, 110.0, 190000.0),
    ("", "VE", "OXNARD", None, "03/25/26", 350000.0, 60.0, None),
    ("A-8", "KE", "VISTA", "BETA", "03/25/26", 150000.0, 40.0, None),
    (None, "OC", "IRVINE", "BETA", "03/25/26", 999999.0, 99.0, None),
    ("APN", "county", "Situs_City", "beneficiary_name", "recording_date", None, None, None),
]


def raw_frame(spark: SparkSession, rows: list[dict], source_file: str = "drop_00/RETRAN_NODs_2026-03-30.csv",
              ingest_date: dt.date = dt.date(2026, 3, 30)) -> DataFrame:
    """A raw table from partial rows; every field not given is NULL."""
    full = []
    for i, r in enumerate(rows):
        full.append(
            (r.get("source_file", source_file), r.get("file_line", i + 2), r.get("ingest_date", ingest_date))
            + tuple(r.get(f) for f in FEED_FIELDS)
        )
    return spark.createDataFrame(full, raw_schema())


def golden_raw(spark: SparkSession) -> DataFrame:
    return raw_frame(spark, [dict(zip(GOLDEN_COLUMNS, r)) for r in GOLDEN_ROWS])
