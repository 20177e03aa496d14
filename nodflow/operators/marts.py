"""The three marts behind the dashboard, each rebuilt in full from staged filings.

* weekly: filings per (week_start, county_name), dated filings only;
* city: filings per (county_name, property_city), a city present;
* lender: filings per (county_name, lender_name), a lender present.

Counts are rows (repeats count).  Means and totals are exact over six
decimals and rounded half away from zero to two places.  Each mart is one
partial aggregate, one exchange and one final aggregate; partial
aggregation collapses a hot county before the shuffle.

Undated rows have no week: they form a group of their own, which is dropped
after grouping (see ``dated_groups``), so each date is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodflow.functions.measures import exact_mean, exact_mean_sql, exact_total, exact_total_sql
from nodflow.functions.parsing import week_start, week_start_sql
from nodflow.operators.grouping import dated_groups
from nodflow.operators.staging import (
    STAGED_FILINGS_SQL,
    filter_city_present,
    filter_lender_present,
    with_staged,
)

COUNTY_WEEK_COLUMNS = ("week_start", "county_name", "nod_count", "avg_loan_amt", "avg_ltv", "avg_min_bid")
CITY_COLUMNS = ("county_name", "property_city", "nod_count", "avg_loan_amt", "avg_ltv", "avg_min_bid",
                "first_nod_date", "last_nod_date")
LENDER_COLUMNS = ("county_name", "lender_name", "nod_count", "avg_loan_amt", "avg_ltv", "total_loan_amt")


def mart_county_week(staged: DataFrame) -> DataFrame:
    """Weekly filing counts and rounded means per county (weeks start on Sunday)."""
    return dated_groups(
        staged.groupBy(week_start("recording_date").alias("week_start"), "county_name"),
        "recording_date",
        F.count(F.lit(1)).alias("nod_count"),
        exact_mean("loan_amt").alias("avg_loan_amt"),
        exact_mean("ltv").alias("avg_ltv"),
        exact_mean("min_bid").alias("avg_min_bid"),
    )


def mart_city(staged: DataFrame) -> DataFrame:
    """Filing counts, rounded means and first/last recording date per county and city."""
    return (
        filter_city_present(staged)
        .groupBy("county_name", "property_city")
        .agg(
            F.count(F.lit(1)).alias("nod_count"),
            exact_mean("loan_amt").alias("avg_loan_amt"),
            exact_mean("ltv").alias("avg_ltv"),
            exact_mean("min_bid").alias("avg_min_bid"),
            F.min("recording_date").alias("first_nod_date"),
            F.max("recording_date").alias("last_nod_date"),
        )
    )


def mart_lender(staged: DataFrame) -> DataFrame:
    """Filing counts, rounded means and total loan exposure per county and lender."""
    return (
        filter_lender_present(staged)
        .groupBy("county_name", "lender_name")
        .agg(
            F.count(F.lit(1)).alias("nod_count"),
            exact_mean("loan_amt").alias("avg_loan_amt"),
            exact_mean("ltv").alias("avg_ltv"),
            exact_total("loan_amt").alias("total_loan_amt"),
        )
    )


def county_week_mart_sql(staged_sql: str = STAGED_FILINGS_SQL) -> str:
    """Reference SQL (DuckDB) for the weekly mart over a staged relation."""
    return with_staged(
        f"SELECT {week_start_sql('recording_date')} AS week_start, county_name, count(*) AS nod_count, "
        f"{exact_mean_sql('loan_amt')} AS avg_loan_amt, {exact_mean_sql('ltv')} AS avg_ltv, "
        f"{exact_mean_sql('min_bid')} AS avg_min_bid "
        "FROM staged WHERE recording_date IS NOT NULL GROUP BY 1, 2",
        staged_sql,
    )


def city_mart_sql(staged_sql: str = STAGED_FILINGS_SQL) -> str:
    """Reference SQL (DuckDB) for the city mart over a staged relation."""
    return with_staged(
        "SELECT county_name, property_city, count(*) AS nod_count, "
        f"{exact_mean_sql('loan_amt')} AS avg_loan_amt, {exact_mean_sql('ltv')} AS avg_ltv, "
        f"{exact_mean_sql('min_bid')} AS avg_min_bid, "
        "min(recording_date) AS first_nod_date, max(recording_date) AS last_nod_date "
        "FROM staged WHERE property_city IS NOT NULL AND property_city <> '' GROUP BY 1, 2",
        staged_sql,
    )


def lender_mart_sql(staged_sql: str = STAGED_FILINGS_SQL) -> str:
    """Reference SQL (DuckDB) for the lender mart over a staged relation."""
    return with_staged(
        "SELECT county_name, lender_name, count(*) AS nod_count, "
        f"{exact_mean_sql('loan_amt')} AS avg_loan_amt, {exact_mean_sql('ltv')} AS avg_ltv, "
        f"{exact_total_sql('loan_amt')} AS total_loan_amt "
        "FROM staged WHERE lender_name IS NOT NULL AND lender_name <> '' GROUP BY 1, 2",
        staged_sql,
    )


def mart_summary_sql(staged_sql: str = STAGED_FILINGS_SQL) -> str:
    """Reference SQL (DuckDB): rows and nod_count total of each mart over a staged relation."""
    parts = [("county_week", county_week_mart_sql(staged_sql)), ("city", city_mart_sql(staged_sql)),
             ("lender", lender_mart_sql(staged_sql))]
    return " UNION ALL ".join(
        f"SELECT '{m}' AS mart, count(*) AS mart_rows, CAST(coalesce(sum(nod_count), 0) AS BIGINT) AS nod_total "
        f"FROM ({sql})"
        for m, sql in parts
    )


# Reference SQL (DuckDB) for the three marts over nod_feed.
COUNTY_WEEK_MART_SQL = county_week_mart_sql()
CITY_MART_SQL = city_mart_sql()
LENDER_MART_SQL = lender_mart_sql()
