"""All three marts from one scan of staged filings.

The weekly, city and lender marts group the same rows three ways with
different filters.  Each filter is folded into its grouping key (a key is
NULL when the row is not admitted, for example an undated row has no
week_start), and the three groupings run as grouping sets of one
aggregate: one scan, one expansion, one partial aggregate and one shuffle,
instead of three scans.  The NULL-key group of each set is the rows that
set's filter rejects and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodflow.functions.measures import exact_count_expr, exact_mean, exact_sum_expr, exact_total
from nodflow.functions.parsing import week_start
from nodflow.operators.marts import CITY_COLUMNS, COUNTY_WEEK_COLUMNS, LENDER_COLUMNS

# grouping_id() of each grouping set over (week_start, county_name, property_city, lender_name):
# a bit is set for every column absent from the set.
_SET_IDS = {"county_week": 0b0011, "city": 0b1001, "lender": 0b1010}


MEASURES = ("loan_amt", "ltv", "min_bid")


def mean_parts(measures=MEASURES) -> list[Column]:
    """Aggregates: the exact sum and count behind each mean, which can be added up."""
    parts = []
    for m in measures:
        parts += [F.expr(exact_sum_expr(m)).alias(f"{m}_sum"), F.expr(exact_count_expr(m)).alias(f"{m}_n")]
    return parts


def _present(name: str):
    return F.when(F.col(name).isNotNull() & (F.col(name) != ""), F.col(name))


def mart_rollup(staged: DataFrame) -> DataFrame:
    """The rows of all three marts in one relation, tagged by ``mart``."""
    keyed = staged.select(
        week_start("recording_date").alias("week_start"),
        "county_name",
        _present("property_city").alias("property_city"),
        _present("lender_name").alias("lender_name"),
        "recording_date",
        "loan_amt",
        "ltv",
        "min_bid",
    )
    agg = keyed.groupingSets(
        [["week_start", "county_name"], ["county_name", "property_city"], ["county_name", "lender_name"]],
        "week_start", "county_name", "property_city", "lender_name",
    ).agg(
        F.count(F.lit(1)).alias("nod_count"),
        exact_mean("loan_amt").alias("avg_loan_amt"),
        exact_mean("ltv").alias("avg_ltv"),
        exact_mean("min_bid").alias("avg_min_bid"),
        F.min("recording_date").alias("first_nod_date"),
        F.max("recording_date").alias("last_nod_date"),
        exact_total("loan_amt").alias("total_loan_amt"),
        *mean_parts(),
        F.grouping_id().alias("gid"),
    )
    mart = F.when(F.col("gid") == _SET_IDS["county_week"], F.lit("county_week")).when(
        F.col("gid") == _SET_IDS["city"], F.lit("city")
    ).when(F.col("gid") == _SET_IDS["lender"], F.lit("lender"))
    admitted = (
        F.when(F.col("gid") == _SET_IDS["county_week"], F.col("week_start").isNotNull())
        .when(F.col("gid") == _SET_IDS["city"], F.col("property_city").isNotNull())
        .otherwise(F.col("lender_name").isNotNull())
    )
    return agg.where(admitted).withColumn("mart", mart).drop("gid")


def split_rollup(rollup: DataFrame) -> dict[str, DataFrame]:
    """The three marts, with their own columns, from a rollup."""
    return {
        "county_week": rollup.where(F.col("mart") == "county_week").select(*COUNTY_WEEK_COLUMNS),
        "city": rollup.where(F.col("mart") == "city").select(*CITY_COLUMNS),
        "lender": rollup.where(F.col("mart") == "lender").select(*LENDER_COLUMNS),
    }
