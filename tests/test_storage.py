"""Stored tables and refresh jobs: replacement, layout, appends and the daily job."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nodflow.operators import landing, marts, staging
from nodflow.plans import raw_table, refresh, storage
from nodflow.plans.landing import landed_lines
from nodflow.plans.warehouse import pending_files
from nodflow.sources.tables import RAW_COLUMNS, read_raw, table_path
from tests.compare import rows_equal
from tests.fixtures import golden_raw, raw_frame


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_failed_replace_keeps_previous_version(spark, tmp_path):
    root = str(tmp_path / "t")
    storage.replace_table(spark.range(3), root)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        storage.replace_table(broken, root)
    assert sorted(r.id for r in storage.read_current(spark, root).collect()) == [0, 1, 2]
    storage.replace_table(spark.range(7, 9), root)
    assert sorted(r.id for r in storage.read_current(spark, root).collect()) == [7, 8]


def test_monthly_layout_and_range_read(spark, tmp_path, sf001):
    staged = staging.stage_filings(spark.read.parquet(table_path(sf001, "nod_feed")))
    weekly = marts.mart_county_week(staged)
    root = str(tmp_path / "weekly")
    version = storage.write_monthly(weekly, root)
    months = {d.split("=")[1] for d in os.listdir(version.replace("file:", "")) if d.startswith("week_month=")}
    stored = storage.read_current(spark, root)
    assert months == {str(r.week_month) for r in stored.select("week_month").distinct().collect()}
    assert stored.where(F.col("week_month") != F.trunc("week_start", "month")).count() == 0
    got = storage.read_weekly_range(spark, root, dt.date(2025, 1, 1), dt.date(2025, 6, 30), ["Orange", "Riverside"])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "week_month" in plan
    want = weekly.where(F.col("week_start").between(F.lit(dt.date(2025, 1, 1)), F.lit(dt.date(2025, 6, 30))))
    want = want.where(F.col("county_name").isin("Orange", "Riverside"))
    assert got.columns == list(marts.COUNTY_WEEK_COLUMNS)
    assert rows_equal(rows(got), rows(want))[0]


def test_week_starting_in_march_is_stored_in_march(spark, tmp_path):
    raw = raw_frame(spark, [{"APN": "A", "recording_date": "04/01/26"}])
    version = storage.write_monthly(marts.mart_county_week(staging.stage_filings(raw)), str(tmp_path / "w"))
    r = spark.read.parquet(version).collect()[0]
    assert (r.week_start, r.week_month) == (dt.date(2026, 3, 29), dt.date(2026, 3, 1))


def test_clustered_write_orders_rows_within_files(spark, tmp_path, sf001):
    import pyarrow.parquet as pq

    city = marts.mart_city(staging.stage_filings(spark.read.parquet(table_path(sf001, "nod_feed"))))
    version = storage.write_clustered(city, str(tmp_path / "city"), ("county_name", "property_city"))
    path = version.replace("file:", "")
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            names = pq.read_table(os.path.join(path, f), columns=["county_name"]).column(0).to_pylist()
            assert names == sorted(names)
    assert rows_equal(rows(storage.read_current(spark, str(tmp_path / "city"))), rows(city))[0]


def test_view_reflects_appends(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    raw_table.load_append(golden_raw(spark).drop("ingest_date"), raw_dir, dt.date(2026, 3, 30))
    view = staging.publish_view(spark, [raw_dir], "stg_test_view")
    assert view.count() == 10
    raw_table.load_append(golden_raw(spark).drop("ingest_date"), raw_dir, dt.date(2026, 3, 31))
    assert spark.table("stg_test_view").count() == 20


def test_appending_twice_doubles_counts_not_means(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    records = golden_raw(spark).drop("ingest_date")
    assert raw_table.load_append(records, raw_dir, dt.date(2026, 3, 30)) == 12
    once = {r.county_name: r for r in marts.mart_lender(staging.stage_filings(read_raw(spark, [raw_dir]))).collect()}
    raw_table.load_append(records, raw_dir, dt.date(2026, 3, 30))
    twice = {r.county_name: r for r in marts.mart_lender(staging.stage_filings(read_raw(spark, [raw_dir]))).collect()}
    for k, r in once.items():
        assert twice[k].nod_count == 2 * r.nod_count and twice[k].avg_ltv == r.avg_ltv


def test_daily_append_refuses_missing_and_bad_files(spark, tmp_path):
    header = "ltv,APN" + ",x" * 107
    rows_ = [("drop_00/RETRAN_NODs_2026-04-02.csv", 1, header), ("drop_00/RETRAN_NODs_2026-04-02.csv", 2, "1,2")]
    lines = spark.createDataFrame(rows_, "file_path string, line_no int, line string")
    raw_dir = str(tmp_path / "raw")
    with pytest.raises(FileNotFoundError):
        raw_table.daily_append(spark, lines, "drop_00", raw_dir, day=dt.date(2026, 4, 3))
    with pytest.raises(ValueError):
        raw_table.daily_append(spark, lines, "drop_00", raw_dir, day=dt.date(2026, 4, 2))
    assert not os.path.exists(raw_dir)


def test_daily_refresh_and_retry(spark, tmp_path, sf001):
    lines = landed_lines(spark, sf001)
    nod = spark.read.parquet(table_path(sf001, "nod_feed"))
    pick = pending_files(lines, nod).where("data_lines > 0").orderBy(F.desc("file_date")).first()
    raw_paths = [table_path(sf001, "nod_feed")]
    summary = refresh.daily_refresh(
        spark, lines, pick.folder, raw_paths, str(tmp_path / "app"), str(tmp_path / "wh"), day=pick.file_date,
        ingest_date=dt.date(2027, 1, 8),
    )
    got = {r.mart: (r.mart_rows, r.nod_total) for r in summary.collect()}
    day_records = landing.accepted_records(lines.where(F.col("file_path") == pick.file_path))
    extra = raw_table.ingest_layout(day_records, dt.date(2027, 1, 8))
    staged = staging.stage_filings(nod.select(*RAW_COLUMNS).unionByName(extra))
    want = {
        "county_week": marts.mart_county_week(staged),
        "city": marts.mart_city(staged),
        "lender": marts.mart_lender(staged),
    }
    for m, df in want.items():
        assert got[m] == (df.count(), df.agg(F.sum("nod_count")).first()[0])
    retried = refresh.refresh_models(spark, [*raw_paths, str(tmp_path / "app")], str(tmp_path / "wh"))
    assert {r.mart: (r.mart_rows, r.nod_total) for r in retried.collect()} == got


def test_refresh_after_a_file_without_data_lines(spark, tmp_path, sf0001):
    header = spark.createDataFrame([("drop_00/RETRAN_NODs_2026-04-02.csv", 1, "ltv,APN" + ",x" * 107)], "file_path string, line_no int, line string")
    summary = refresh.daily_refresh(
        spark, header, "drop_00", [table_path(sf0001, "nod_feed")], str(tmp_path / "app"), str(tmp_path / "wh"),
        day=dt.date(2026, 4, 2), ingest_date=dt.date(2027, 1, 8),
    )
    assert summary.where("mart_rows > 0").count() == 3


def test_marts_stay_as_they_were_when_one_write_fails(spark, tmp_path, sf0001, monkeypatch):
    wh, raw_paths = str(tmp_path / "wh"), [table_path(sf0001, "nod_feed")]
    refresh.refresh_models(spark, raw_paths, wh)
    before = {m: rows(refresh.read_mart(spark, wh, m)) for m in refresh.MART_TABLES}
    raw_table.load_append(golden_raw(spark).drop("ingest_date"), str(tmp_path / "app"), dt.date(2026, 3, 30))
    write = storage.write_clustered

    def fail_on_lenders(df, *args):
        if "lender_name" in df.columns:
            raise OSError("disk full")
        return write(df, *args)

    monkeypatch.setattr(refresh, "write_clustered", fail_on_lenders)
    with pytest.raises(OSError):
        refresh.refresh_models(spark, [*raw_paths, str(tmp_path / "app")], wh)
    for mart, was in before.items():
        assert rows_equal(rows(refresh.read_mart(spark, wh, mart)), was)[0]
    monkeypatch.undo()
    refresh.refresh_models(spark, [*raw_paths, str(tmp_path / "app")], wh)
    for mart, was in before.items():
        assert not rows_equal(rows(refresh.read_mart(spark, wh, mart)), was)[0]
