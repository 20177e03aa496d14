"""The golden fixture: twelve hand-made rows through staging, the marts and the reports."""

import datetime as dt

from nodflow.operators import marts, reports, rollup, staging
from tests.fixtures import golden_raw

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_staging_keeps_ten_rows(spark):
    staged = staging.stage_filings(golden_raw(spark))
    assert staged.count() == 10
    assert staged.columns[:4] == ["apn", "document_number", "county", "county_name"]
    assert len(staged.columns) == 26


def test_weekly_mart(spark):
    got = rows(marts.mart_county_week(staging.stage_filings(golden_raw(spark))))
    assert got == rows(spark.createDataFrame([
        (D(1999, 6, 13), "Riverside", 1, 100000.0, 95.0, None),
        (D(2025, 12, 28), "Orange", 2, 750000.5, 65.0, 700000.0),
        (D(2026, 3, 22), "KE", 1, 150000.0, 40.0, None),
        (D(2026, 3, 22), "Los Angeles", 2, 450000.0, 75.13, 410000.0),
        (D(2026, 3, 22), "San Bernardino", 1, 200000.0, 110.0, 190000.0),
        (D(2026, 3, 22), "Ventura", 1, 350000.0, 60.0, None),
        (D(2026, 3, 29), "Los Angeles", 1, None, None, None),
    ], "week_start date, county_name string, nod_count long, avg_loan_amt double, avg_ltv double, avg_min_bid double"))


def test_city_mart(spark):
    got = rows(marts.mart_city(staging.stage_filings(golden_raw(spark))))
    assert got == [
        ("KE", "VISTA", 1, 150000.0, 40.0, None, D(2026, 3, 25), D(2026, 3, 25)),
        ("Los Angeles", "LONG BEACH", 2, 450000.0, 75.13, 410000.0, D(2026, 3, 23), D(2026, 3, 28)),
        ("Los Angeles", "PASADENA", 1, None, None, None, D(2026, 3, 29), D(2026, 3, 29)),
        ("Orange", "IRVINE", 2, 750000.5, 65.0, 700000.0, D(2026, 1, 1), D(2026, 1, 1)),
        ("San Diego", "VISTA", 1, 300000.0, 50.0, None, None, None),
        ("Ventura", "OXNARD", 1, 350000.0, 60.0, None, D(2026, 3, 25), D(2026, 3, 25)),
    ]


def test_lender_mart(spark):
    got = rows(marts.mart_lender(staging.stage_filings(golden_raw(spark))))
    assert got == [
        ("KE", "BETA", 1, 150000.0, 40.0, 150000.0),
        ("Los Angeles", "ALPHA", 2, 450000.0, 75.13, 900000.0),
        ("Orange", 'BANK "A", N.A.', 2, 750000.5, 65.0, 1500001.0),
        ("Riverside", "ALPHA", 1, 100000.0, 95.0, 100000.0),
        ("San Bernardino", "BETA", 1, 200000.0, 110.0, 200000.0),
        ("San Diego", "BETA", 1, 300000.0, 50.0, 300000.0),
    ]


def test_one_pass_rollup_equals_the_three_marts(spark):
    staged = staging.stage_filings(golden_raw(spark))
    parts = rollup.split_rollup(rollup.mart_rollup(staged))
    assert rows(parts["county_week"]) == rows(marts.mart_county_week(staged))
    assert rows(parts["city"]) == rows(marts.mart_city(staged))
    assert rows(parts["lender"]) == rows(marts.mart_lender(staged))


def test_weekly_series_fills_zero_and_keeps_unknown_weeks(spark):
    staged = staging.stage_filings(golden_raw(spark))
    series = {r["week_start"]: r for r in reports.weekly_series(marts.mart_county_week(staged)).collect()}
    w = series[D(2026, 3, 22)]
    assert (w["los_angeles"], w["orange"], w["san_bernardino"], w["ventura"]) == (2, 0, 1, 1)
    assert set(series) == {D(1999, 6, 13), D(2025, 12, 28), D(2026, 3, 22), D(2026, 3, 29)}


def test_reconciliation_of_golden_rows_and_of_a_mart_with_no_rows(spark):
    from nodflow.operators import audits
    from tests.fixtures import raw_frame

    staged = staging.stage_filings(golden_raw(spark))
    got = {r.mart: (r.nod_total, r.admitted, r.matches) for r in audits.mart_reconciliation(staged).collect()}
    assert got == {"county_week": (9, 9, True), "city": (8, 8, True), "lender": (8, 8, True)}
    # No row names a lender or a city, and no date parses: every mart is empty but still reported.
    bare = staging.stage_filings(raw_frame(spark, [{"APN": "B-1", "recording_date": "13/45/26"}, {"APN": "B-2"}]))
    got = {r.mart: (r.nod_total, r.admitted, r.matches) for r in audits.mart_reconciliation(bare).collect()}
    assert got == {m: (0, 0, True) for m in ("county_week", "city", "lender")}
