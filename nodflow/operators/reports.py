"""Dashboard reports built from staged filings or from the marts.

Reports that read a mart work on its already aggregated rows (bounded by
weeks x counties, cities or lenders), so their windows and sorts never see
raw rows.  Reports over staged filings are single grouped aggregates with
partial aggregation before the shuffle; like the marts, they drop the
NULL-date group after grouping rather than filtering parsed dates first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodflow.functions.measures import exact_mean, exact_mean_sql, exact_total, exact_total_sql
from nodflow.functions.parsing import week_start, week_start_sql
from nodflow.operators.grouping import dated_groups
from nodflow.operators.marts import CITY_MART_SQL, COUNTY_WEEK_MART_SQL, LENDER_MART_SQL
from nodflow.operators.ranking import rank_within
from nodflow.operators.staging import (
    filter_city_present,
    filter_lender_present,
    with_staged,
)

# Output column of the weekly series for each known county name.
SERIES_COUNTIES: tuple[tuple[str, str], ...] = (
    ("los_angeles", "Los Angeles"),
    ("orange", "Orange"),
    ("riverside", "Riverside"),
    ("san_bernardino", "San Bernardino"),
    ("san_diego", "San Diego"),
    ("ventura", "Ventura"),
)

# LTV bands: (label, inclusive lower bound); below the first bound is 'under_60'.
LTV_BANDS: tuple[tuple[str, float], ...] = (
    ("under_60", float("-inf")),
    ("60_to_80", 60.0),
    ("80_to_100", 80.0),
    ("100_to_120", 100.0),
    ("120_plus", 120.0),
)


def weekly_series(weekly: DataFrame) -> DataFrame:
    """One row per week with one filing count per known county (0 when absent)."""
    return weekly.groupBy("week_start").agg(
        *[
            F.sum(F.when(F.col("county_name") == name, F.col("nod_count")).otherwise(F.lit(0)))
            .cast("bigint").alias(col)
            for col, name in SERIES_COUNTIES
        ]
    )


def week_over_week(weekly: DataFrame) -> DataFrame:
    """Each mart row beside the same county's count exactly seven days earlier (0 if absent)."""
    prior = Window.partitionBy("county_name").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    prev = F.coalesce(F.sum("nod_count").over(prior), F.lit(0)).cast("bigint")
    return (
        weekly.select("week_start", "county_name", "nod_count", prev.alias("prev_count"))
        .withColumn("change", F.col("nod_count") - F.col("prev_count"))
        .withColumn(
            "pct_change",
            F.when(F.col("prev_count") != 0, F.col("change") * 100.0 / F.col("prev_count")),
        )
    )


def _top(mart: DataFrame, name: str, k: int) -> DataFrame:
    order = [F.desc("nod_count"), F.asc(name)]
    top = (
        mart.groupBy(name).agg(F.sum("nod_count").cast("bigint").alias("nod_count"))
        .orderBy(*order).limit(k)
    )
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), name, "nod_count")


def top_cities(city_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with most filings across counties; ties by name in binary order."""
    return _top(city_mart, "property_city", k)


def top_lenders(lender_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k lenders with most filings across counties; ties by name in binary order."""
    return _top(lender_mart, "lender_name", k)


def lender_share_by_county(lender_mart: DataFrame) -> DataFrame:
    """Each lender's percent of its county's filings and its rank there.

    Ranks come from range-partitioned slices (``rank_within``), so a county
    with any number of lenders is spread over many tasks; the county total
    comes from the same per-slice offset table.
    """
    order = [F.desc("nod_count"), F.asc("lender_name")]
    ranked = rank_within(lender_mart, "county_name", order, "county_rank", group_totals={"_total": F.col("nod_count")})
    return ranked.select(
        "county_name",
        "lender_name",
        "nod_count",
        (F.col("nod_count") * 100.0 / F.col("_total")).alias("county_share_pct"),
        "county_rank",
    )


def weekly_trend_slope(weekly: DataFrame) -> DataFrame:
    """Least-squares slope of weekly filings per county, missing weeks counting 0.

    With week number i = (week_start - first_week) / 7 over W weeks, the sums
    over i and i^2 have closed forms, so only present weeks are aggregated
    and no calendar of empty weeks is generated.
    """
    d = F.unix_date("week_start").cast("double")
    agg = weekly.groupBy("county_name").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.sum("nod_count").cast("double").alias("sy"),
        F.sum(d * F.col("nod_count")).alias("sdy"),
        F.min(d).alias("d0"),
    )
    w = (F.datediff("last_week", "first_week") / 7 + 1).cast("bigint")
    wd = w.cast("double")
    siy = (F.col("sdy") - F.col("d0") * F.col("sy")) / 7.0
    si = wd * (wd - 1) / 2.0
    denom = wd * wd * (wd * wd - 1) / 12.0
    slope = F.when(w >= 2, (wd * siy - si * F.col("sy")) / denom)
    return agg.select(
        "county_name",
        w.alias("weeks"),
        "first_week",
        "last_week",
        slope.alias("slope"),
        (F.col("sy") / wd).alias("mean_count"),
    )


def county_month_summary(staged: DataFrame) -> DataFrame:
    """Dated filings per county and month: rows, distinct parcels, rounded mean and total loan."""
    return dated_groups(
        staged.groupBy("county_name", F.trunc("recording_date", "month").alias("month")),
        "recording_date",
        F.count(F.lit(1)).alias("nod_count"),
        F.countDistinct("apn").alias("parcels"),
        exact_mean("loan_amt").alias("avg_loan_amt"),
        exact_total("loan_amt").alias("total_loan_amt"),
    )


def lender_week_trend(staged: DataFrame) -> DataFrame:
    """Dated filings per lender (across counties) and week, with rounded total loan."""
    return dated_groups(
        filter_lender_present(staged).groupBy("lender_name", week_start("recording_date").alias("week_start")),
        "recording_date",
        F.count(F.lit(1)).alias("nod_count"),
        exact_total("loan_amt").alias("total_loan_amt"),
    )


def city_week_counts(staged: DataFrame) -> DataFrame:
    """Dated filings per county, city and week."""
    return dated_groups(
        filter_city_present(staged).groupBy(
            "county_name", "property_city", week_start("recording_date").alias("week_start")
        ),
        "recording_date",
        F.count(F.lit(1)).alias("nod_count"),
    )


def ltv_band(name: str = "ltv"):
    c = F.col(name)
    out = F.when(c.isNull(), F.lit("missing"))
    for label, low in reversed(LTV_BANDS[1:]):
        out = out.when(c >= low, F.lit(label))
    return out.otherwise(F.lit(LTV_BANDS[0][0]))


def ltv_band_counts(staged: DataFrame) -> DataFrame:
    """Filings per county and LTV band, underwater loans (100 and above) included."""
    return staged.groupBy("county_name", ltv_band().alias("band")).agg(F.count(F.lit(1)).alias("nod_count"))


def sale_calendar(staged: DataFrame) -> DataFrame:
    """Scheduled trustee sales per county and sale week, with the rounded total of known minimum bids."""
    return dated_groups(
        staged.groupBy("county_name", week_start("sale_date").alias("sale_week")),
        "sale_date",
        F.count(F.lit(1)).alias("sales"),
        F.count("min_bid").alias("with_min_bid"),
        exact_total("min_bid").alias("total_min_bid"),
    )


def loan_vintage(staged: DataFrame) -> DataFrame:
    """Filings per county and loan origination year (NULL year its own group), with rounded means."""
    return staged.groupBy("county_name", F.year("loan_date").alias("loan_year")).agg(
        F.count(F.lit(1)).alias("nod_count"),
        exact_mean("ltv").alias("avg_ltv"),
        exact_mean("loan_amt").alias("avg_loan_amt"),
    )


def trustee_workload(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """Filings, counties, sales on or after ``as_of`` and latest filing per trustee."""
    present = F.col("trustee_name").isNotNull() & (F.col("trustee_name") != "")
    return staged.where(present).groupBy("trustee_name").agg(
        F.count(F.lit(1)).alias("filings"),
        F.countDistinct("county_name").alias("counties"),
        F.count(F.when(F.col("sale_date") >= F.lit(as_of), F.lit(1))).alias("pending_sales"),
        F.max("recording_date").alias("last_nod_date"),
    )


def _cell(name: str):
    return F.floor(F.col(name).try_cast("DECIMAL(28,6)") * 10).cast("bigint")


def geo_grid_counts(staged: DataFrame) -> DataFrame:
    """Filings per tenth-of-a-degree cell, with the rounded mean LTV."""
    located = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(_cell("latitude").alias("lat_cell"), _cell("longitude").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("nod_count"),
        exact_mean("ltv").alias("avg_ltv"),
    )


def repeat_parcels(staged: DataFrame) -> DataFrame:
    """Parcels with two or more distinct notices: filings, notices, lenders and date span."""
    lender = F.when(F.col("lender_name") != "", F.col("lender_name"))
    return (
        staged.where(F.col("apn").isNotNull() & (F.col("apn") != ""))
        .groupBy("apn")
        .agg(
            F.count(F.lit(1)).alias("filings"),
            F.countDistinct("document_number").alias("documents"),
            F.countDistinct(lender).alias("lenders"),
            F.min("recording_date").alias("first_nod_date"),
            F.max("recording_date").alias("last_nod_date"),
        )
        .where(F.col("documents") >= 2)
    )


# Reference SQL (DuckDB) for the reports over nod_feed.
WEEKLY_SERIES_SQL = (
    f"WITH m AS ({COUNTY_WEEK_MART_SQL}) SELECT week_start, "
    + ", ".join(
        f"CAST(sum(CASE WHEN county_name = '{name}' THEN nod_count ELSE 0 END) AS BIGINT) AS {col}"
        for col, name in SERIES_COUNTIES
    )
    + " FROM m GROUP BY 1"
)

WEEK_OVER_WEEK_SQL = (
    f"WITH m AS ({COUNTY_WEEK_MART_SQL}) "
    "SELECT a.week_start, a.county_name, a.nod_count, coalesce(b.nod_count, 0) AS prev_count, "
    "a.nod_count - coalesce(b.nod_count, 0) AS change, "
    "CASE WHEN coalesce(b.nod_count, 0) <> 0 THEN 100.0 * (a.nod_count - b.nod_count) / b.nod_count END AS pct_change "
    "FROM m a LEFT JOIN m b ON a.county_name = b.county_name AND b.week_start = a.week_start - INTERVAL 7 DAY"
)

TOP_CITIES_SQL = (
    f"WITH m AS ({CITY_MART_SQL}), s AS (SELECT property_city, CAST(sum(nod_count) AS BIGINT) AS nod_count "
    "FROM m GROUP BY 1) SELECT CAST(row_number() OVER (ORDER BY nod_count DESC, property_city) AS INTEGER) AS rank, "
    "property_city, nod_count FROM s ORDER BY nod_count DESC, property_city LIMIT 10"
)

TOP_LENDERS_SQL = (
    f"WITH m AS ({LENDER_MART_SQL}), s AS (SELECT lender_name, CAST(sum(nod_count) AS BIGINT) AS nod_count "
    "FROM m GROUP BY 1) SELECT CAST(row_number() OVER (ORDER BY nod_count DESC, lender_name) AS INTEGER) AS rank, "
    "lender_name, nod_count FROM s ORDER BY nod_count DESC, lender_name LIMIT 10"
)

LENDER_SHARE_BY_COUNTY_SQL = (
    f"WITH m AS ({LENDER_MART_SQL}) SELECT county_name, lender_name, nod_count, "
    "100.0 * nod_count / sum(nod_count) OVER (PARTITION BY county_name) AS county_share_pct, "
    "CAST(row_number() OVER (PARTITION BY county_name ORDER BY nod_count DESC, lender_name) AS INTEGER) AS county_rank "
    "FROM m"
)

WEEKLY_TREND_SLOPE_SQL = (
    f"WITH m AS ({COUNTY_WEEK_MART_SQL}), "
    "b AS (SELECT county_name, min(week_start) AS f, max(week_start) AS l FROM m GROUP BY 1), "
    "s AS (SELECT county_name, f, l, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS ws FROM b), "
    "j AS (SELECT s.county_name, f, l, ws, CAST(coalesce(m.nod_count, 0) AS DOUBLE) AS y, "
    "CAST((ws - f) / 7 AS DOUBLE) AS i FROM s LEFT JOIN m ON m.county_name = s.county_name AND m.week_start = s.ws) "
    "SELECT county_name, count(*) AS weeks, f AS first_week, l AS last_week, "
    "CASE WHEN count(*) >= 2 THEN regr_slope(y, i) END AS slope, avg(y) AS mean_count FROM j GROUP BY county_name, f, l"
)

COUNTY_MONTH_SUMMARY_SQL = with_staged(
    "SELECT county_name, CAST(date_trunc('month', recording_date) AS DATE) AS month, count(*) AS nod_count, "
    f"count(DISTINCT apn) AS parcels, {exact_mean_sql('loan_amt')} AS avg_loan_amt, "
    f"{exact_total_sql('loan_amt')} AS total_loan_amt FROM staged WHERE recording_date IS NOT NULL GROUP BY 1, 2"
)

LENDER_WEEK_TREND_SQL = with_staged(
    f"SELECT lender_name, {week_start_sql('recording_date')} AS week_start, count(*) AS nod_count, "
    f"{exact_total_sql('loan_amt')} AS total_loan_amt FROM staged "
    "WHERE recording_date IS NOT NULL AND lender_name IS NOT NULL AND lender_name <> '' GROUP BY 1, 2"
)

CITY_WEEK_COUNTS_SQL = with_staged(
    f"SELECT county_name, property_city, {week_start_sql('recording_date')} AS week_start, count(*) AS nod_count "
    "FROM staged WHERE recording_date IS NOT NULL AND property_city IS NOT NULL AND property_city <> '' "
    "GROUP BY 1, 2, 3"
)

LTV_BAND_COUNTS_SQL = with_staged(
    "SELECT county_name, CASE WHEN ltv IS NULL THEN 'missing' WHEN ltv >= 120 THEN '120_plus' "
    "WHEN ltv >= 100 THEN '100_to_120' WHEN ltv >= 80 THEN '80_to_100' WHEN ltv >= 60 THEN '60_to_80' "
    "ELSE 'under_60' END AS band, count(*) AS nod_count FROM staged GROUP BY 1, 2"
)

SALE_CALENDAR_SQL = with_staged(
    f"SELECT county_name, {week_start_sql('sale_date')} AS sale_week, count(*) AS sales, "
    f"count(min_bid) AS with_min_bid, {exact_total_sql('min_bid')} AS total_min_bid "
    "FROM staged WHERE sale_date IS NOT NULL GROUP BY 1, 2"
)

LOAN_VINTAGE_SQL = with_staged(
    "SELECT county_name, CAST(year(loan_date) AS INTEGER) AS loan_year, count(*) AS nod_count, "
    f"{exact_mean_sql('ltv')} AS avg_ltv, {exact_mean_sql('loan_amt')} AS avg_loan_amt FROM staged GROUP BY 1, 2"
)

# The as-of day the trustee report is computed for in tests and registered runs.
TRUSTEE_AS_OF = dt.date(2027, 1, 8)

TRUSTEE_WORKLOAD_SQL = with_staged(
    "SELECT trustee_name, count(*) AS filings, count(DISTINCT county_name) AS counties, "
    f"count(CASE WHEN sale_date >= DATE '{TRUSTEE_AS_OF.isoformat()}' THEN 1 END) AS pending_sales, "
    "max(recording_date) AS last_nod_date FROM staged "
    "WHERE trustee_name IS NOT NULL AND trustee_name <> '' GROUP BY 1"
)

GEO_GRID_COUNTS_SQL = with_staged(
    "SELECT CAST(floor(try_cast(latitude AS DECIMAL(28,6)) * 10) AS BIGINT) AS lat_cell, "
    "CAST(floor(try_cast(longitude AS DECIMAL(28,6)) * 10) AS BIGINT) AS lon_cell, count(*) AS nod_count, "
    f"{exact_mean_sql('ltv')} AS avg_ltv FROM staged WHERE latitude IS NOT NULL AND longitude IS NOT NULL "
    "GROUP BY 1, 2"
)

REPEAT_PARCELS_SQL = with_staged(
    "SELECT apn, count(*) AS filings, count(DISTINCT document_number) AS documents, "
    "count(DISTINCT CASE WHEN lender_name <> '' THEN lender_name END) AS lenders, "
    "min(recording_date) AS first_nod_date, max(recording_date) AS last_nod_date FROM staged "
    "WHERE apn IS NOT NULL AND apn <> '' GROUP BY 1 HAVING count(DISTINCT document_number) >= 2"
)
