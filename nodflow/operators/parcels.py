"""Parcels in default: their latest notice, and their notices joined into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodflow.operators.staging import STAGED_LOADS_SQL

NOTICE_ORDER = ("recording_date", "ingest_date", "source_file", "file_line")
NOTICE_COLUMNS = (*NOTICE_ORDER, "document_number", "county_name", "property_city", "lender_name", "trustee_name", "ltv", "loan_amt",
                  "min_bid", "sale_date", "latitude", "longitude")

#: Days without a notice after which a parcel's next one starts a new episode.
EPISODE_GAP = 365


def with_parcel(staged: DataFrame) -> DataFrame:
    """Filings that name a parcel (NULL and exactly '' are dropped)."""
    return staged.where("apn IS NOT NULL AND apn <> ''")


def latest_notices(staged: DataFrame) -> DataFrame:
    """One row for each parcel: how many filings it has, and its latest notice, whole.

    ``staged`` has the load columns too.  The latest notice has the greatest recording date (NULL
    lowest), then load day, file and line.  It is the maximum of one ordered struct, so partial
    aggregation leaves one row for each parcel and task, and values of different rows never mix.
    """
    notice = F.max(F.struct(*NOTICE_COLUMNS)).alias("notice")
    parcels = with_parcel(staged).groupBy("apn").agg(F.count(F.lit(1)).alias("filings"), notice)
    return parcels.select("apn", "filings", "notice.*")


def default_episodes(staged: DataFrame, gap: int = EPISODE_GAP) -> DataFrame:
    """Each parcel's dated notices, joined into episodes: a notice more than ``gap`` days after the last starts a new one.

    Filings are first counted for each parcel, date and document, so repeated loads don't add rows to the windows,
    which run over the dates of one parcel.
    """
    days = (
        with_parcel(staged).where("recording_date IS NOT NULL").groupBy("apn", "recording_date", "document_number")
        .agg(F.count(F.lit(1)).alias("filings"), F.max("sale_date").alias("sale_date"))
    )
    by_date = Window.partitionBy("apn").orderBy("recording_date")
    starts = F.coalesce(F.datediff("recording_date", F.lag("recording_date").over(by_date)) > gap, F.lit(True))
    # Rows of one date are peers, so all of them get the same episode.
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(by_date).cast("int"))
    episodes = numbered.groupBy("apn", "episode").agg(
        F.min("recording_date").alias("first_notice"),
        F.max("recording_date").alias("last_notice"),
        F.sum("filings").alias("filings"),
        F.count_distinct("document_number").alias("documents"),
        F.max("sale_date").alias("last_sale_date"),
    )
    earlier = F.lag("last_notice").over(Window.partitionBy("apn").orderBy("episode"))
    return episodes.withColumn("pause_days", F.datediff("first_notice", earlier))


# Reference SQL (DuckDB).
LATEST_NOTICES_SQL = (
    f"WITH s AS ({STAGED_LOADS_SQL}) SELECT apn, filings, {', '.join(NOTICE_COLUMNS)} FROM (SELECT *, count(*) OVER (PARTITION BY apn) AS filings, "
    f"row_number() OVER (PARTITION BY apn ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in NOTICE_COLUMNS)}) AS k "
    "FROM s WHERE apn <> '') WHERE k = 1"
)

DEFAULT_EPISODES_SQL = (
    f"WITH s AS ({STAGED_LOADS_SQL}), d AS (SELECT *, recording_date - lag(recording_date) OVER w > {EPISODE_GAP} AS late FROM s "
    "WHERE apn <> '' AND recording_date IS NOT NULL WINDOW w AS (PARTITION BY apn ORDER BY recording_date, source_file, file_line, ingest_date)), "
    "e AS (SELECT *, 1 + CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) OVER (PARTITION BY apn ORDER BY recording_date) AS INTEGER) AS episode FROM d), "
    "g AS (SELECT apn, episode, min(recording_date) AS first_notice, max(recording_date) AS last_notice, count(*) AS filings, "
    "count(DISTINCT document_number) AS documents, max(sale_date) AS last_sale_date FROM e GROUP BY 1, 2) "
    "SELECT *, CAST(first_notice - lag(last_notice) OVER (PARTITION BY apn ORDER BY episode) AS INTEGER) AS pause_days FROM g"
)
