"""Distribution profiles of staged filings: quantiles, sketches and column statistics.

Exact quantiles come from running counts over range partitions (see
``quantiles``), so no group's values are ever gathered in one task.  The approximate variants
use mergeable sketches (Greenwald-Khanna quantiles, HyperLogLog, a
frequent-items sketch) so their memory is fixed regardless of group size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodflow.functions.measures import exact_mean, exact_mean_sql
from nodflow.operators.grouping import dated_groups
from nodflow.operators.quantiles import exact_quantiles
from nodflow.operators.staging import filter_lender_present, with_staged
from nodflow.schema import STAGED_SCHEMA_DDL

QUANTILES: tuple[tuple[str, float], ...] = (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9))

PROFILE_MEASURES: tuple[str, ...] = ("sq_feet", "bedrooms", "bathrooms", "yr_built")


def property_profile(staged: DataFrame) -> DataFrame:
    """Per county: filings, and for size, rooms and age how many are known and their rounded mean."""
    aggs = [F.count(F.lit(1)).alias("nod_count")]
    for m in PROFILE_MEASURES:
        aggs += [F.count(m).alias(f"known_{m}"), exact_mean(m).alias(f"avg_{m}")]
    return staged.groupBy("county_name").agg(*aggs)


def ltv_quantiles(staged: DataFrame) -> DataFrame:
    """Exact LTV quartiles and 90th percentile per county: the smallest value with at least q*n at or below."""
    return exact_quantiles(staged, "county_name", "ltv", QUANTILES, count_name="rows_with_ltv")


def approx_ltv_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based LTV quantiles per county; rank error about 1/accuracy of the group size."""
    qs = F.percentile_approx("ltv", [q for _, q in QUANTILES], accuracy).alias("qs")
    return (
        staged.where(F.col("ltv").isNotNull())
        .groupBy("county_name")
        .agg(F.count(F.lit(1)).alias("rows_with_ltv"), qs)
        .select("county_name", "rows_with_ltv", *[F.col("qs")[i].alias(n) for i, (n, _) in enumerate(QUANTILES)])
    )


def approx_distinct_parcels(staged: DataFrame, size: int = 14) -> DataFrame:
    """Dated filings per county and month with a HyperLogLog estimate of distinct parcels.

    The sketch has 2 ** ``size`` registers, enough for 5% in groups of any size.
    It ignores empty text, so every parcel number gets a prefix.
    """
    return dated_groups(
        staged.groupBy("county_name", F.trunc("recording_date", "month").alias("month")),
        "recording_date",
        F.count(F.lit(1)).alias("nod_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), "apn"), size)).cast("double").alias("approx_parcels"),
    )


def approx_top_lenders(
    staged: DataFrame,
    report_share: float = 0.0125,
    tracked: int = 10000,
) -> DataFrame:
    """Heavy-hitter lenders across counties with estimated filing counts.

    One frequent-items sketch per partition, merged into one, tracks
    ``tracked`` lenders; its count error is a small fraction of N (about
    3.5 / tracked).  Lenders whose estimate reaches ``report_share`` of N are
    reported, so every lender above 2% of N appears and none below 0.5% does.
    """
    named = filter_lender_present(staged)
    # No more lenders than this can have an estimate of report_share of N.
    most = min(tracked, math.ceil(1 / max(report_share - 3.5 / tracked, 1 / tracked)))
    sketch = named.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(lender_name, {most}, {tracked})").alias("top"),
    )
    return (
        sketch.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("lender_name"), F.col("t.count").cast("double").alias("approx_count"), "n")
        .where(F.col("approx_count") >= F.col("n") * report_share)
        .drop("n")
    )


def _profile_value(name: str, dtype: str):
    c = F.col(name)
    if dtype == "double":
        # Equal numbers are one value: -0.0 and 0.0 share a key; the text of a double round-trips.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def column_profile(staged: DataFrame) -> DataFrame:
    """Per staged column: NULL rows, exact '' rows (text only) and distinct non-NULL values.

    Columns are unpivoted to (column, value) and counted per distinct value
    first, so the distinct counting is a two-level aggregate rather than 26
    separate distinct aggregates over the raw rows.
    """
    cols = [c.split() for c in STAGED_SCHEMA_DDL.split(", ")]
    text = [n for n, t in cols if t == "string"]
    stacked = staged.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(n).alias("column_name"), _profile_value(n, t).alias("value"))
                for n, t in cols
            ])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    is_text = F.col("column_name").isin(text)
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(is_text & (F.col("value") == ""), F.col("rows")).otherwise(0)).cast("bigint").alias("empties"),
        F.count("value").alias("distinct_values"),
    )


# Reference SQL (DuckDB) for the profiles over nod_feed.
PROPERTY_PROFILE_SQL = with_staged(
    "SELECT county_name, count(*) AS nod_count, "
    + ", ".join(f"count({m}) AS known_{m}, {exact_mean_sql(m)} AS avg_{m}" for m in PROFILE_MEASURES)
    + " FROM staged GROUP BY 1"
)

# Brute force: the smallest value whose running count reaches q * n.
LTV_QUANTILES_SQL = with_staged(
    "SELECT county_name, rows_with_ltv, "
    + ", ".join(f"min(CASE WHEN le * 100 >= {int(q * 100)} * rows_with_ltv THEN ltv END) AS {n}" for n, q in QUANTILES)
    + " FROM (SELECT county_name, ltv, count(*) OVER (PARTITION BY county_name) AS rows_with_ltv, "
    "count(*) OVER (PARTITION BY county_name ORDER BY ltv RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le "
    "FROM staged WHERE ltv IS NOT NULL) GROUP BY county_name, rows_with_ltv"
)

COLUMN_PROFILE_SQL = with_staged(
    "SELECT column_name, CAST(sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulls, "
    "CAST(sum(CASE WHEN is_text AND value = '' THEN 1 ELSE 0 END) AS BIGINT) AS empties, "
    "count(DISTINCT value) AS distinct_values FROM ("
    + " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, "
        + (f"CAST(CASE WHEN {n} = 0 THEN 0.0 ELSE {n} END AS VARCHAR)" if t == "double" else f"CAST({n} AS VARCHAR)")
        + f" AS value, {'true' if t == 'string' else 'false'} AS is_text FROM staged"
        for n, t in (c.split() for c in STAGED_SCHEMA_DDL.split(", "))
    )
    + ") GROUP BY 1"
)
