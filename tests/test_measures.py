"""Means of very large values, and sketches of many small groups."""

import pytest
from pyspark.sql import functions as F

from nodflow.functions.measures import exact_mean
from nodflow.operators import profiles


def test_mean_beyond_64_bits(spark):
    df = spark.createDataFrame([(1e20,), (5.0,)], "x double")
    assert df.agg(exact_mean("x")).first()[0] == pytest.approx(5e19)


def test_small_groups_stay_within_five_percent(spark):
    staged = spark.range(15 * 3000).select(
        (F.col("id") % 3000).cast("string").alias("county_name"), F.lit("2025-01-01").cast("date").alias("recording_date"),
        F.when(F.col("id") < 3000, "").otherwise(F.col("id").cast("string")).alias("apn"))
    assert profiles.approx_distinct_parcels(staged).where("abs(approx_parcels - 15) > 0.75").count() == 0


def test_every_lender_above_the_share_is_reported(spark):
    staged = spark.range(15000).select((F.col("id") % 150).cast("string").alias("lender_name"))
    assert profiles.approx_top_lenders(staged, report_share=0.005).count() == 150
