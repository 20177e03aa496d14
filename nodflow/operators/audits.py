"""Data-quality audits of the raw table and value tables of the cleaning rules.

Audits that count raw lines treat a (source_file, file_line) pair as one
line, so a file loaded twice is not counted twice; they first reduce to one
row per line (a well spread key) and then aggregate per file with partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodflow.functions import parsing as P
from nodflow.operators import marts
from nodflow.operators.rollup import mart_rollup
from nodflow.operators.staging import (
    KEY_FILTER_EXPR,
    filter_city_present,
    with_staged,
)
from nodflow.schema import FEED_FIELDS, FEED_FILE_REGEX

# Codes the county label recognises besides NULL and ''.
KNOWN_CODES: tuple[str, ...] = tuple(k for k, _ in P.COUNTY_NAMES if k)

# Runs of white space (no-break space included) fold to one space in city keys.
CITY_SPACE_REGEX = r"[\s\p{Z}]+"

# Days before its file's date after which a filing counts as late.
LATENESS_DAYS = 30


def file_date_of(path_col: str = "source_file"):
    """The date in a feed file name RETRAN_NODs_yyyy-MM-dd.csv (last path part), else NULL."""
    name = F.substring_index(F.col(path_col), "/", -1)
    return F.try_to_date(F.regexp_extract(name, FEED_FILE_REGEX, 1), "yyyy-MM-dd")


def county_code_audit(raw: DataFrame) -> DataFrame:
    """Rows per raw county code (NULL included) with its label and whether it is a known code."""
    c = F.col("county")
    return (
        raw.where(KEY_FILTER_EXPR)
        .groupBy("county")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "county",
            P.county_label("county").alias("county_name"),
            "rows",
            (c.isNull() | (c == "") | c.isin(*KNOWN_CODES)).alias("known"),
        )
    )


def city_key(name: str = "property_city"):
    collapsed = F.regexp_replace(F.col(name), CITY_SPACE_REGEX, " ")
    return F.trim(F.upper(collapsed))


def city_name_variants(staged: DataFrame) -> DataFrame:
    """City spellings that differ only in case or spacing within a county."""
    return (
        filter_city_present(staged)
        .groupBy("county_name", city_key().alias("city_key"))
        .agg(F.countDistinct("property_city").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def record_fingerprint():
    """A 96-bit fingerprint of the 109 feed fields, NULL-aware and position-aware.

    Spark's hashes skip NULL values, so an array of per-field NULL flags is
    hashed with the fields: NULL and '' differ, and a NULL cannot shift into
    a neighbouring field.
    """
    fields = [F.col(P.ref(f)) for f in FEED_FIELDS]
    nulls = F.array(*[c.isNull() for c in fields])
    return F.struct(F.xxhash64(*fields, nulls).alias("h1"), F.hash(*fields, nulls).alias("h2"))


def duplicate_documents(raw: DataFrame) -> DataFrame:
    """Document numbers on two or more raw rows: rows, distinct records, files and loads.

    Only narrow columns are shuffled: the document number, a fingerprint of
    the full record and the load identity.
    """
    narrow = raw.where(F.col("document_number").isNotNull()).select(
        "document_number", record_fingerprint().alias("fp"), "source_file", "ingest_date"
    )
    return (
        narrow.groupBy("document_number")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.countDistinct("fp").alias("distinct_records"),
            F.countDistinct("source_file").alias("files"),
            F.countDistinct("source_file", "ingest_date").alias("loads"),
        )
        .where(F.col("raw_rows") >= 2)
    )


def _distinct_lines(raw: DataFrame, fields: list[str]) -> DataFrame:
    return (
        raw.where(KEY_FILTER_EXPR)
        .groupBy("source_file", "file_line")
        .agg(*[F.max(P.ref(f)).alias(f) for f in fields])
    )


def late_filings_report(raw: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per loaded file: distinct lines, dated lines, lines recorded over ``lateness_days`` before the file date, largest lag."""
    lines = _distinct_lines(raw, ["recording_date"]).select(
        "source_file", P.parse_date_either("recording_date").alias("rd"), file_date_of().alias("file_date")
    )
    lag = F.datediff("file_date", "rd")
    return lines.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("rd").alias("dated"),
        F.count(F.when(lag > lateness_days, F.lit(1))).alias("late"),
        F.max(lag).alias("max_lag_days"),
    )


def ingest_lag_report(raw: DataFrame) -> DataFrame:
    """Per load of each file: days from file date to load, rows loaded, and how often the file was loaded."""
    loads = raw.groupBy("source_file", "ingest_date").agg(F.count(F.lit(1)).alias("rows"))
    per_file = Window.partitionBy("source_file")
    return loads.select(
        "source_file",
        "ingest_date",
        file_date_of().alias("file_date"),
        F.datediff("ingest_date", file_date_of()).alias("lag_days"),
        "rows",
        F.count(F.lit(1)).over(per_file).alias("loads_of_file"),
    )


DATE_FIELDS: tuple[tuple[str, str], ...] = (
    ("recording_date", "either"),
    ("sale_date", "either"),
    ("loan_date", "short"),
)


def date_parse_failures(raw: DataFrame) -> DataFrame:
    """Per loaded file and date field: texts present and texts that did not parse."""
    lines = _distinct_lines(raw, [f for f, _ in DATE_FIELDS])
    parsed = {
        "either": P.parse_date_either_expr,
        "short": P.parse_date_short_expr,
    }
    cells = lines.select(
        "source_file",
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f).alias("text"),
                    F.expr(parsed[kind](P.ref(f))).isNull().alias("unparsed"),
                )
                for f, kind in DATE_FIELDS
            ])
        ).alias("c"),
    ).select("source_file", "c.*")
    present = F.col("text").isNotNull() & (F.col("text") != "")
    return (
        cells.where(present)
        .groupBy("source_file", "field")
        .agg(F.count(F.lit(1)).alias("present"), F.count(F.when(F.col("unparsed"), F.lit(1))).alias("failed"))
    )


def load_row_count(raw: DataFrame) -> DataFrame:
    """Rows and files written by each load day."""
    return raw.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows_written"),
        F.countDistinct("source_file").alias("files"),
    )


def mart_reconciliation(staged: DataFrame) -> DataFrame:
    """For each mart: sum of its counts, staged rows its filter admits, and whether they agree.

    The marts come from the one-pass rollup that the refresh stores, and the
    admitted rows from a separate count of each filter, so the check reads
    the staged rows twice rather than once per mart.
    """
    totals = mart_rollup(staged).groupBy("mart").agg(F.sum("nod_count").alias("nod_total"))
    admitted = staged.agg(
        F.count(F.when(F.col("recording_date").isNotNull(), F.lit(1))).alias("county_week"),
        F.count(F.when(F.col("property_city").isNotNull() & (F.col("property_city") != ""), F.lit(1))).alias("city"),
        F.count(F.when(F.col("lender_name").isNotNull() & (F.col("lender_name") != ""), F.lit(1))).alias("lender"),
    )
    admitted_rows = admitted.select(
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("mart"), F.col(m).alias("admitted")) for m in ("county_week", "city", "lender")
        ])).alias("a")
    ).select("a.*")
    return (
        admitted_rows.join(totals, "mart", "left")
        .select(
            "mart",
            F.coalesce(F.col("nod_total"), F.lit(0)).cast("bigint").alias("nod_total"),
            F.col("admitted").cast("bigint").alias("admitted"),
        )
        .withColumn("matches", F.col("nod_total") == F.col("admitted"))
    )


# Value tables: each cleaning rule applied to every distinct raw text it meets.

def _distinct_texts(raw: DataFrame, fields: list[str]) -> DataFrame:
    if len(fields) == 1:
        return raw.select(F.col(P.ref(fields[0])).alias("text")).distinct()
    return raw.select(F.explode(F.array(*[F.col(P.ref(f)) for f in fields])).alias("text")).distinct()


def parse_date_short_values(raw: DataFrame) -> DataFrame:
    """Every distinct loan_date text and its short-form date."""
    return _distinct_texts(raw, ["loan_date"]).select("text", P.parse_date_short("text").alias("value"))


def parse_date_long_values(raw: DataFrame) -> DataFrame:
    """Every distinct recording_date text and its full-year date."""
    return _distinct_texts(raw, ["recording_date"]).select("text", P.parse_date_long("text").alias("value"))


def parse_date_either_values(raw: DataFrame) -> DataFrame:
    """Every distinct recording or sale date text and its date in either form."""
    return _distinct_texts(raw, ["recording_date", "sale_date"]).select(
        "text", P.parse_date_either("text").alias("value")
    )


def safe_int_values(raw: DataFrame) -> DataFrame:
    """Every distinct year-built, bedroom or square-feet text and its whole number."""
    return _distinct_texts(raw, ["yr_built", "bed", "sq_feet"]).select("text", P.safe_int("text").alias("value"))


def safe_double_values(raw: DataFrame) -> DataFrame:
    """Every distinct bathroom text and its decimal number."""
    return _distinct_texts(raw, ["bath"]).select("text", P.safe_double("text").alias("value"))


def county_label_values(raw: DataFrame) -> DataFrame:
    """Every distinct county code (NULL included) and its county name."""
    return _distinct_texts(raw, ["county"]).select(
        F.col("text").alias("county"), P.county_label("text").alias("county_name")
    )


def week_start_values(staged: DataFrame) -> DataFrame:
    """Every distinct parsed recording date and the Sunday starting its week."""
    return (
        staged.select("recording_date").distinct()
        .where(F.col("recording_date").isNotNull())
        .select("recording_date", P.week_start("recording_date").alias("week_start"))
    )


# Reference SQL (DuckDB) for the audits over nod_feed.
_KEYED = "FROM nod_feed WHERE APN IS NOT NULL AND APN <> 'APN'"
_FILE_DATE_SQL = (
    "try_cast(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^RETRAN_NODs_(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1) AS DATE)"
)

COUNTY_CODE_AUDIT_SQL = (
    f"SELECT county, {P.county_label_sql('county')} AS county_name, count(*) AS rows, "
    "coalesce(county IN ('', " + ", ".join(f"'{k}'" for k in KNOWN_CODES) + "), true) AS known "
    f"{_KEYED} GROUP BY county"
)

CITY_NAME_VARIANTS_SQL = with_staged(
    "SELECT county_name, trim(upper(regexp_replace(property_city, '[\\s\\p{Z}]+', ' ', 'g')), ' ') AS city_key, "
    "count(DISTINCT property_city) AS spellings, count(*) AS rows FROM staged "
    "WHERE property_city IS NOT NULL AND property_city <> '' GROUP BY 1, 2 HAVING count(DISTINCT property_city) >= 2"
)

DUPLICATE_DOCUMENTS_SQL = (
    "SELECT document_number, count(*) AS raw_rows, "
    "count(DISTINCT (" + ", ".join(f'"{f}"' for f in FEED_FIELDS) + ")) AS distinct_records, "
    "count(DISTINCT source_file) AS files, count(DISTINCT (source_file, ingest_date)) AS loads "
    "FROM nod_feed WHERE document_number IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"
)

LATE_FILINGS_REPORT_SQL = (
    f"WITH l AS (SELECT source_file, file_line, max(recording_date) AS rd_text {_KEYED} GROUP BY 1, 2), "
    f"p AS (SELECT source_file, {_FILE_DATE_SQL} AS file_date, {P.parse_date_either_sql('rd_text')} AS rd FROM l) "
    "SELECT source_file, file_date, count(*) AS records, count(rd) AS dated, "
    f"count(CASE WHEN file_date - rd > {LATENESS_DAYS} THEN 1 END) AS late, "
    "CAST(max(file_date - rd) AS INTEGER) AS max_lag_days FROM p GROUP BY 1, 2"
)

INGEST_LAG_REPORT_SQL = (
    f"SELECT source_file, ingest_date, {_FILE_DATE_SQL} AS file_date, "
    f"CAST(ingest_date - {_FILE_DATE_SQL} AS INTEGER) AS lag_days, count(*) AS rows, "
    "count(*) OVER (PARTITION BY source_file) AS loads_of_file FROM nod_feed GROUP BY source_file, ingest_date"
)

DATE_PARSE_FAILURES_SQL = (
    "WITH l AS (SELECT source_file, file_line, max(recording_date) AS recording_date, max(sale_date) AS sale_date, "
    f"max(loan_date) AS loan_date {_KEYED} GROUP BY 1, 2), c AS ("
    f"SELECT source_file, 'recording_date' AS field, recording_date AS text, {P.parse_date_either_sql('recording_date')} AS v FROM l "
    f"UNION ALL SELECT source_file, 'sale_date', sale_date, {P.parse_date_either_sql('sale_date')} FROM l "
    f"UNION ALL SELECT source_file, 'loan_date', loan_date, {P.parse_date_short_sql('loan_date')} FROM l) "
    "SELECT source_file, field, count(*) AS present, count(CASE WHEN v IS NULL THEN 1 END) AS failed "
    "FROM c WHERE text IS NOT NULL AND text <> '' GROUP BY 1, 2"
)

LOAD_ROW_COUNT_SQL = (
    "SELECT ingest_date, count(*) AS rows_written, count(DISTINCT source_file) AS files FROM nod_feed GROUP BY 1"
)

MART_RECONCILIATION_SQL = with_staged(
    f"SELECT 'county_week' AS mart, CAST((SELECT coalesce(sum(nod_count), 0) FROM ({marts.COUNTY_WEEK_MART_SQL})) AS BIGINT) AS nod_total, "
    "(SELECT count(*) FROM staged WHERE recording_date IS NOT NULL) AS admitted UNION ALL "
    f"SELECT 'city', CAST((SELECT coalesce(sum(nod_count), 0) FROM ({marts.CITY_MART_SQL})) AS BIGINT), "
    "(SELECT count(*) FROM staged WHERE property_city IS NOT NULL AND property_city <> '') UNION ALL "
    f"SELECT 'lender', CAST((SELECT coalesce(sum(nod_count), 0) FROM ({marts.LENDER_MART_SQL})) AS BIGINT), "
    "(SELECT count(*) FROM staged WHERE lender_name IS NOT NULL AND lender_name <> '')"
)
MART_RECONCILIATION_SQL = (
    f"SELECT mart, nod_total, admitted, nod_total = admitted AS matches FROM ({MART_RECONCILIATION_SQL})"
)

PARSE_DATE_SHORT_SQL = f"SELECT text, {P.parse_date_short_sql('text')} AS value FROM (SELECT DISTINCT loan_date AS text FROM nod_feed)"
PARSE_DATE_LONG_SQL = f"SELECT text, {P.parse_date_long_sql('text')} AS value FROM (SELECT DISTINCT recording_date AS text FROM nod_feed)"
PARSE_DATE_EITHER_SQL = (
    f"SELECT text, {P.parse_date_either_sql('text')} AS value FROM (SELECT recording_date AS text FROM nod_feed "
    "UNION SELECT sale_date FROM nod_feed)"
)
SAFE_INT_SQL = (
    f"SELECT text, {P.safe_int_sql('text')} AS value FROM (SELECT yr_built AS text FROM nod_feed "
    "UNION SELECT bed FROM nod_feed UNION SELECT sq_feet FROM nod_feed)"
)
SAFE_DOUBLE_SQL = f"SELECT text, {P.safe_double_sql('text')} AS value FROM (SELECT DISTINCT bath AS text FROM nod_feed)"
COUNTY_LABEL_SQL = f"SELECT county, {P.county_label_sql('county')} AS county_name FROM (SELECT DISTINCT county FROM nod_feed)"
WEEK_START_SQL = with_staged(
    f"SELECT recording_date, {P.week_start_sql('recording_date')} AS week_start "
    "FROM (SELECT DISTINCT recording_date FROM staged WHERE recording_date IS NOT NULL)"
)

