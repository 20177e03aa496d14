"""The cleaning model: raw feed rows to 26 typed staged filings.

Staging keeps every raw row whose parcel number (APN) is present and is not
a stray header line, renames the 25 fields the analysis uses, labels the
county and types numbers and dates.  Names, cities and lenders are copied
as delivered.  It is one filter and one projection, so it fuses with the
scan and with whatever aggregate reads it; it is never stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodflow.functions import parsing as P
from nodflow.schema import LOAD_COLUMNS, RENAMES

# Rows kept by staging: a present parcel number that is not a header line ('' is kept).
KEY_FILTER_EXPR = "`APN` IS NOT NULL AND `APN` <> 'APN'"


def _staged_exprs() -> list[tuple[str, str]]:
    typed = {
        "yr_built": P.safe_int_expr,
        "bedrooms": P.safe_int_expr,
        "sq_feet": P.safe_int_expr,
        "bathrooms": P.safe_double_expr,
        "recording_date": P.parse_date_either_expr,
        "sale_date": P.parse_date_either_expr,
        "loan_date": P.parse_date_short_expr,
    }
    out: list[tuple[str, str]] = []
    for raw_name, name in RENAMES:
        src = P.ref(raw_name)
        out.append((name, typed[name](src) if name in typed else src))
        if name == "county":
            out.append(("county_name", P.county_label_expr(src)))
    return out


# (staged column, Spark SQL expression over raw fields), in staged column order.
STAGED_EXPRS: tuple[tuple[str, str], ...] = tuple(_staged_exprs())

# Raw fields staging reads.
STAGING_INPUTS: tuple[str, ...] = tuple(dict.fromkeys(r for r, _ in RENAMES))


def filter_null_key(raw: DataFrame) -> DataFrame:
    """Drop rows with a NULL parcel number; an empty one passes."""
    return raw.where(F.col("APN").isNotNull())


def filter_header_rows(raw: DataFrame) -> DataFrame:
    """Drop stray header lines, recognised by a parcel number equal to 'APN'."""
    return raw.where(~F.col("APN").eqNullSafe("APN"))


def project_rename(raw: DataFrame) -> DataFrame:
    """The 25 analysed fields under their cleaned names, values untouched."""
    return raw.select(*[F.col(P.ref(r)).alias(n) for r, n in RENAMES])


def stage_filings(raw: DataFrame) -> DataFrame:
    """The full cleaning model: key filters, renames, county label, typing."""
    return raw.where(KEY_FILTER_EXPR).select(*[F.expr(e).alias(n) for n, e in STAGED_EXPRS])


def stage_loads(raw: DataFrame) -> DataFrame:
    """Staged filings with the load columns of their raw rows (source_file, file_line, ingest_date)."""
    return raw.where(KEY_FILTER_EXPR).select(*LOAD_COLUMNS, *[F.expr(e).alias(n) for n, e in STAGED_EXPRS])


def filter_dated(staged: DataFrame) -> DataFrame:
    """Filings whose recording date parsed."""
    return staged.where(F.col("recording_date").isNotNull())


def filter_city_present(staged: DataFrame) -> DataFrame:
    """Filings naming a property city (NULL and exactly '' are dropped; blanks pass)."""
    return staged.where(F.col("property_city").isNotNull() & (F.col("property_city") != ""))


def filter_lender_present(staged: DataFrame) -> DataFrame:
    """Filings naming a lender (NULL and exactly '' are dropped; blanks pass)."""
    return staged.where(F.col("lender_name").isNotNull() & (F.col("lender_name") != ""))


def staging_view_sql(raw_paths: Sequence[str]) -> str:
    """Spark SQL text of the staged relation over raw Parquet locations.

    The text names the locations rather than a resolved plan, so each read
    of a view built from it lists the files that exist at that moment.
    """
    fields = ", ".join(P.ref(r) for r in STAGING_INPUTS)
    branches = " UNION ALL ".join(
        f"SELECT {fields} FROM parquet.`{p}`" for p in raw_paths
    )
    select = ", ".join(f"{e} AS {P.ref(n)}" for n, e in STAGED_EXPRS)
    return f"SELECT {select} FROM ({branches}) raw WHERE {KEY_FILTER_EXPR}"


def publish_view(spark: SparkSession, raw_paths: str | Sequence[str], view_name: str = "stg_filings") -> DataFrame:
    """Publish staged filings as a temporary view over the raw table; store nothing.

    Rows appended to the raw locations later appear at the next read of the view.
    """
    if isinstance(raw_paths, str):
        raw_paths = [raw_paths]
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {P.ref(view_name)} AS {staging_view_sql(raw_paths)}")
    return spark.table(P.ref(view_name))


def staged_sql_over(source: str) -> str:
    """Reference SQL (DuckDB) of staged filings over any relation with the raw fields."""
    return _staged_sql(source)


def _staged_sql(source: str = "nod_feed") -> str:
    select = []
    for raw_name, name in RENAMES:
        src = raw_name
        if name in ("yr_built", "bedrooms", "sq_feet"):
            e = P.safe_int_sql(src)
        elif name == "bathrooms":
            e = P.safe_double_sql(src)
        elif name in ("recording_date", "sale_date"):
            e = P.parse_date_either_sql(src)
        elif name == "loan_date":
            e = P.parse_date_short_sql(src)
        else:
            e = src
        select.append(f"{e} AS {name}")
        if name == "county":
            select.append(f"{P.county_label_sql(src)} AS county_name")
    return "SELECT " + ", ".join(select) + f" FROM {source} WHERE APN IS NOT NULL AND APN <> 'APN'"


# Reference SQL (DuckDB) for the staged filings of the nod_feed raw table.
STAGED_FILINGS_SQL = _staged_sql()

# Reference SQL (DuckDB) for staged filings with their load columns.
STAGED_LOADS_SQL = STAGED_FILINGS_SQL.replace("SELECT ", "SELECT source_file, file_line, ingest_date, ", 1)

# Reference SQL (DuckDB) for the renamed projection of every raw row.
PROJECT_RENAME_SQL = "SELECT " + ", ".join(f'"{r}" AS {n}' for r, n in RENAMES) + " FROM nod_feed"


def with_staged(body: str, staged_sql: str = STAGED_FILINGS_SQL) -> str:
    """Reference SQL with the staged filings available as ``staged``."""
    return f"WITH staged AS ({staged_sql}) {body}"


# Reference SQL (DuckDB) for the raw-row filters.
FILTER_NULL_KEY_SQL = "SELECT * FROM nod_feed WHERE APN IS NOT NULL"
FILTER_HEADER_ROWS_SQL = "SELECT * FROM nod_feed WHERE APN IS DISTINCT FROM 'APN'"
FILTER_DATED_SQL = with_staged("SELECT * FROM staged WHERE recording_date IS NOT NULL")
FILTER_CITY_PRESENT_SQL = with_staged("SELECT * FROM staged WHERE property_city IS NOT NULL AND property_city <> ''")
FILTER_LENDER_PRESENT_SQL = with_staged("SELECT * FROM staged WHERE lender_name IS NOT NULL AND lender_name <> ''")
