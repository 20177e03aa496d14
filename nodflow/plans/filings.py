"""Jobs over the raw filings table ``nod_feed`` of a tables folder.

Each job takes ``(spark, data_dir)``, reads the raw table, stages it and
returns the operator's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nodflow.operators import aggregates, audits, lenders, marts, nowcast, parcels, profiles, reports, staging
from nodflow.plans import storage
from nodflow.session import run_folder
from nodflow.sources.tables import read_table

RAW_TABLE = "nod_feed"


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table of a tables folder."""
    return read_table(spark, data_dir, RAW_TABLE)


def staged_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged filings of the raw table (cleaned, typed, 26 columns)."""
    return staging.stage_filings(raw_rows(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's 25 analysed fields under their cleaned names."""
    return staging.project_rename(raw_rows(spark, data_dir))


def stage_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning model applied to the raw table."""
    return staged_filings(spark, data_dir)


def filter_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a parcel number."""
    return staging.filter_null_key(raw_rows(spark, data_dir))


def filter_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that are not stray header lines."""
    return staging.filter_header_rows(raw_rows(spark, data_dir))


def filter_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged filings whose recording date parsed."""
    return staging.filter_dated(staged_filings(spark, data_dir))


def filter_city_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged filings naming a property city."""
    return staging.filter_city_present(staged_filings(spark, data_dir))


def filter_lender_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged filings naming a lender."""
    return staging.filter_lender_present(staged_filings(spark, data_dir))


def mart_county_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly mart: filings and rounded means per week and county."""
    return marts.mart_county_week(staged_filings(spark, data_dir))


def mart_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city mart: filings, rounded means and date span per county and city."""
    return marts.mart_city(staged_filings(spark, data_dir))


def mart_lender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lender mart: filings, rounded means and total loan per county and lender."""
    return marts.mart_lender(staged_filings(spark, data_dir))


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings per county, counted as rows."""
    return aggregates.agg_count(staged_filings(spark, data_dir))


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded means of loan amount, LTV and minimum bid per county."""
    return aggregates.agg_avg(staged_filings(spark, data_dir))


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total loan exposure per county."""
    return aggregates.agg_sum(staged_filings(spark, data_dir))


def agg_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last recording date per county."""
    return aggregates.agg_date_range(staged_filings(spark, data_dir))


def average_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall mean LTV of staged filings."""
    return aggregates.average_ltv(staged_filings(spark, data_dir))


def round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, the raw mean LTV beside its exact two-decimal rounding."""
    return aggregates.round_measure_by_county(staged_filings(spark, data_dir))


def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts with one column per known county."""
    return reports.weekly_series(mart_county_week(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly mart row against the same county's previous calendar week."""
    return reports.week_over_week(mart_county_week(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities with most filings across counties."""
    return reports.top_cities(mart_city(spark, data_dir))


def top_lenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lenders with most filings across counties."""
    return reports.top_lenders(mart_lender(spark, data_dir))


def lender_share_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lender's share and rank within its county."""
    return reports.lender_share_by_county(mart_lender(spark, data_dir))


def weekly_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weekly trend of filings per county."""
    return reports.weekly_trend_slope(mart_county_week(spark, data_dir))


def county_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly filings, distinct parcels and loan exposure per county."""
    return reports.county_month_summary(staged_filings(spark, data_dir))


def lender_week_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly filings and loan exposure per lender."""
    return reports.lender_week_trend(staged_filings(spark, data_dir))


def city_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly filings per county and city."""
    return reports.city_week_counts(staged_filings(spark, data_dir))


def ltv_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings per county and LTV band."""
    return reports.ltv_band_counts(staged_filings(spark, data_dir))


def sale_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled trustee sales per county and week with known minimum bids."""
    return reports.sale_calendar(staged_filings(spark, data_dir))


def loan_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings per county and loan origination year."""
    return reports.loan_vintage(staged_filings(spark, data_dir))


def trustee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings, counties and pending sales per trustee."""
    return reports.trustee_workload(staged_filings(spark, data_dir), reports.TRUSTEE_AS_OF)


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings per tenth-of-a-degree map cell."""
    return reports.geo_grid_counts(staged_filings(spark, data_dir))


def repeat_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels with two or more distinct default notices."""
    return reports.repeat_parcels(staged_filings(spark, data_dir))


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, rooms and age of defaulting properties per county."""
    return profiles.property_profile(staged_filings(spark, data_dir))


def ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact LTV quartiles and 90th percentile per county."""
    return profiles.ltv_quantiles(staged_filings(spark, data_dir))


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based LTV quartiles and 90th percentile per county."""
    return profiles.approx_ltv_quantiles(staged_filings(spark, data_dir))


def approx_distinct_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct parcels per county and month."""
    return profiles.approx_distinct_parcels(staged_filings(spark, data_dir))


def approx_top_lenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter lenders with estimated filing counts."""
    return profiles.approx_top_lenders(staged_filings(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, empty strings and distinct values of every staged column."""
    return profiles.column_profile(staged_filings(spark, data_dir))


def county_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw county codes, their labels and whether they are known."""
    return audits.county_code_audit(raw_rows(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names differing only in case or spacing within a county."""
    return audits.city_name_variants(staged_filings(spark, data_dir))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document numbers on more than one raw row, and why."""
    return audits.duplicate_documents(raw_rows(spark, data_dir))


def late_filings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file, filings recorded long before the file's date."""
    return audits.late_filings_report(raw_rows(spark, data_dir))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of each file, days from file date to load."""
    return audits.ingest_lag_report(raw_rows(spark, data_dir))


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file and date field, texts that did not parse."""
    return audits.date_parse_failures(raw_rows(spark, data_dir))


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files written by each load day."""
    return audits.load_row_count(raw_rows(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mart's counts against the staged rows its filter admits."""
    return audits.mart_reconciliation(staged_filings(spark, data_dir))


def parse_date_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct loan_date text and its short-form date."""
    return audits.parse_date_short_values(raw_rows(spark, data_dir))


def parse_date_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct recording_date text and its full-year date."""
    return audits.parse_date_long_values(raw_rows(spark, data_dir))


def parse_date_either(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct recording or sale date text and its date."""
    return audits.parse_date_either_values(raw_rows(spark, data_dir))


def safe_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct year-built, bedroom or square-feet text and its number."""
    return audits.safe_int_values(raw_rows(spark, data_dir))


def safe_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct bathroom text and its number."""
    return audits.safe_double_values(raw_rows(spark, data_dir))


def county_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct county code and its county name."""
    return audits.county_label_values(raw_rows(spark, data_dir))


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct recording date and the Sunday starting its week."""
    return audits.week_start_values(staged_filings(spark, data_dir))


def parcel_latest_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel in default with its latest notice."""
    return parcels.latest_notices(staging.stage_loads(raw_rows(spark, data_dir)))


def default_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel's notices, joined into episodes of default."""
    return parcels.default_episodes(staged_filings(spark, data_dir))


def unify_lenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a lender with its one name, stored as a table that other jobs can join, and read back."""
    root = f"{run_folder(spark, 'lenders')}/lender_names"
    storage.replace_table(lenders.unify_lenders(staged_filings(spark, data_dir)), root)
    return storage.read_current(spark, root)


def weekly_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly filings by county, seen so far and expected in the end."""
    return nowcast.weekly_nowcast(staging.stage_loads(raw_rows(spark, data_dir)))
