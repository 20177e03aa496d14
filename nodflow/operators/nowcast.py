"""Final filing counts of recent weeks, estimated from how late earlier filings arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodflow.functions.parsing import week_start, week_start_sql
from nodflow.operators.audits import file_date_of
from nodflow.operators.staging import STAGED_LOADS_SQL


def weekly_nowcast(staged: DataFrame) -> DataFrame:
    """Each week's filings by county so far, and how many are to be expected in the end.

    ``staged`` has the load columns too.  A filing belongs to the week of its recording date and arrives in
    the week of its file's date; copies from repeated loads count once.  For each delay in weeks, the growth factor is the
    filings that arrived up to one week later over those that arrived up to then, over all weeks that can
    know both.  A week's count is multiplied by the factors of the delays still ahead of it.
    """
    weeks = staged.select(
        "source_file", "file_line", "county_name", "recording_date", week_start("recording_date").alias("week_start"),
        F.date_sub(file_date_of(), F.dayofweek(file_date_of()) - 1).alias("arrived"),
    ).where("recording_date IS NOT NULL AND arrived IS NOT NULL")
    once = weeks.groupBy("source_file", "file_line", "county_name", "recording_date").agg(*(F.first(c).alias(c) for c in ("week_start", "arrived")))
    counts = once.groupBy("week_start", "county_name", "arrived").agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("arrived").alias("first"), F.max("arrived").alias("last"))  # one row
    held = counts.join(F.broadcast(span)).where("week_start BETWEEN first AND last")
    # Weeks that a filing took to arrive, and weeks that its own week could be watched for.
    delay, watched = F.floor(F.datediff("arrived", "week_start") / 7), F.floor(F.datediff("last", "week_start") / 7)
    by_delay = held.groupBy("week_start", "last", "arrived").agg(F.sum("n").alias("n"))
    start = F.greatest(delay - 1, F.lit(0))
    steps = by_delay.where(start < watched).select("n", delay.alias("delay"), F.explode(F.sequence(start, watched - 1)).alias("k"))
    sums = steps.groupBy("k").agg(F.sum("n").alias("after"), F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n")).otherwise(0)).alias("before"))
    growth = F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0)
    # One row: the factors by delay, as many as there are weeks at most.
    factors = sums.agg(F.map_from_entries(F.collect_list(F.struct("k", growth))).alias("factors"))
    seen = held.groupBy("week_start", "county_name", "first", "last").agg(F.sum("n").alias("seen"))
    all_weeks = F.floor(F.datediff("last", "first") / 7)
    ahead = F.filter(F.sequence(F.lit(0).cast("long"), all_weeks), lambda k: (k >= watched) & (k < all_weeks))
    product = F.aggregate(ahead, F.lit(1.0), lambda total, k: total * F.coalesce(F.try_element_at("factors", k), F.lit(1.0)))
    return seen.join(F.broadcast(factors)).select("week_start", "county_name", "seen", (F.col("seen") * product).alias("expected"))


# Reference SQL (DuckDB): cumulative counts of every week and delay, then products of their ratios.
_ARRIVED = week_start_sql("try_cast(regexp_extract(source_file, 'RETRAN_NODs_(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1) AS DATE)")
WEEKLY_NOWCAST_SQL = (
    f"WITH o AS (SELECT DISTINCT source_file, file_line, county_name, recording_date, {week_start_sql('recording_date')} AS w, {_ARRIVED} AS v "
    f"FROM ({STAGED_LOADS_SQL}) WHERE recording_date IS NOT NULL), "
    "x AS (SELECT min(v) AS s, max(v) AS l FROM o), f AS (SELECT o.*, s, l FROM o, x WHERE v IS NOT NULL AND w BETWEEN s AND l), "
    "ks AS (SELECT unnest(range(0, (SELECT (l - s) // 7 FROM x))) AS k), "
    "r AS (SELECT k, count(*) FILTER (WHERE v <= w + CAST(7 * (k + 1) AS INTEGER)) / nullif(count(*) FILTER (WHERE v <= w + CAST(7 * k AS INTEGER)), 0) AS g "
    "FROM ks LEFT JOIN f ON w <= l - CAST(7 * (k + 1) AS INTEGER) GROUP BY k), "
    "c AS (SELECT w, county_name, any_value((l - w) // 7) AS a, count(*) AS seen FROM f GROUP BY 1, 2) "
    "SELECT w AS week_start, county_name, seen, seen * coalesce((SELECT product(coalesce(g, 1)) FROM r WHERE k >= a), 1) AS expected FROM c"
)
