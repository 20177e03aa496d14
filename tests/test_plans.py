"""Physical plans: pruned scans, pushed filters, no Python evaluation, one exchange per mart."""

from nodflow.operators import marts, reports, rollup, staging
from nodflow.plans import filings, landing


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_reads_only_the_columns_it_uses(spark, sf001):
    p = plan(filings.mart_county_week(spark, sf001))
    assert "ReadSchema" in p
    read_schema = p[p.index("ReadSchema"):].split("\n")[0]
    for unused in ("Legal_Description", "note", "Owner_First_Name", "beneficiary_name"):
        assert unused not in read_schema
    assert "PushedFilters: [IsNotNull(APN), Not(EqualTo(APN,APN))]" in p


def test_no_python_evaluation_in_any_job(spark, sf001):
    jobs = [
        filings.mart_city(spark, sf001),
        filings.column_profile(spark, sf001),
        filings.duplicate_documents(spark, sf001),
        filings.approx_top_lenders(spark, sf001),
        landing.validate_feed_files(spark, sf001),
        landing.scan_csv(spark, sf001),
    ]
    for df in jobs:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_rollup_scans_once_and_shuffles_once(spark, sf001):
    staged = filings.staged_filings(spark, sf001)
    p = plan(rollup.mart_rollup(staged))
    assert p.count("FileScan parquet") == 1
    assert p.count("Exchange hashpartitioning") == 1


def test_mart_aggregates_partially_before_the_shuffle(spark, sf001):
    df = marts.mart_lender(staging.stage_filings(spark.read.parquet(f"{sf001}/nod_feed.parquet")))
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in physical and "Exchange hashpartitioning(county_name" in physical


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/nod_feed.parquet")
    one = marts.mart_county_week(staging.stage_filings(raw.coalesce(1)))
    many = marts.mart_county_week(staging.stage_filings(raw.repartition(13)))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_each_date_is_parsed_once(spark, sf001):
    staged = filings.staged_filings(spark, sf001)
    for report in (marts.mart_county_week, reports.county_month_summary, reports.lender_week_trend,
                   reports.city_week_counts, reports.sale_calendar):
        optimized = report(staged)._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("try_to_date") == 1, report
