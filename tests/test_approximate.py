"""Sketch-based reports against exact brute force on the tables."""

from collections import Counter

from pyspark.sql import functions as F

from nodflow.operators import profiles, staging
from nodflow.plans import filings


def test_approx_quantiles_within_one_percent_rank(spark, sf001, odd):
    for d in (sf001, odd):
        staged = filings.staged_filings(spark, d)
        values = {}
        for r in staged.where(F.col("ltv").isNotNull()).select("county_name", "ltv").collect():
            values.setdefault(r.county_name, []).append(r.ltv)
        for r in filings.approx_ltv_quantiles(spark, d).collect():
            vals = sorted(values[r.county_name])
            n = len(vals)
            assert r.rows_with_ltv == n
            for name, q in profiles.QUANTILES:
                v = r[name]
                below = sum(1 for x in vals if x < v)
                at_most = sum(1 for x in vals if x <= v)
                assert v in vals and below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_exact_quantiles_match_brute_force(spark, odd):
    staged = filings.staged_filings(spark, odd)
    values = {}
    for r in staged.where(F.col("ltv").isNotNull()).select("county_name", "ltv").collect():
        values.setdefault(r.county_name, []).append(r.ltv)
    for r in filings.ltv_quantiles(spark, odd).collect():
        vals = sorted(values[r.county_name])
        n = len(vals)
        for name, q in profiles.QUANTILES:
            want = next(v for i, v in enumerate(vals) if (i + 1) * 100 >= round(q * 100) * n)
            assert r[name] == want


def test_approx_distinct_parcels_within_five_percent(spark, sf001):
    staged = staging.filter_dated(filings.staged_filings(spark, sf001))
    exact = {(r.county_name, r.month): r.n for r in staged.groupBy(
        "county_name", F.trunc("recording_date", "month").alias("month")).agg(F.countDistinct("apn").alias("n")).collect()}
    for r in filings.approx_distinct_parcels(spark, sf001).collect():
        assert abs(r.approx_parcels - exact[(r.county_name, r.month)]) <= 0.05 * exact[(r.county_name, r.month)]


def test_heavy_hitter_lenders_meet_their_bounds(spark, sf001, odd):
    for d in (sf001, odd):
        names = [r.lender_name for r in staging.filter_lender_present(filings.staged_filings(spark, d)).collect()]
        n, counts = len(names), Counter(names)
        got = {r.lender_name: r.approx_count for r in filings.approx_top_lenders(spark, d).collect()}
        for lender, c in counts.items():
            if c >= 0.02 * n:
                assert lender in got
            if c < 0.005 * n:
                assert lender not in got
        for lender, est in got.items():
            assert abs(est - counts[lender]) <= 0.005 * n
