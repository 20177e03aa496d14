"""Checks and loads of landed feed files, over a relation of their lines.

A file loads only whole: its name must match the feed and none of its data
lines may be bad.  Verdicts are one row per file, computed with a partial
aggregate (a file holding a third of all lines is collapsed map-side), and
joined back to the lines by broadcast only after their row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodflow.operators.joins import join_small
from nodflow.schema import FEED_FIELDS, FLOAT_FIELDS
from nodflow.sources.feed_lines import (
    bad_reason,
    feed_file_date,
    file_name,
    matches_feed_name,
    parse_record,
    typed_fields,
)

FILE_AUDIT_COLUMNS = ("file_path", "file_name", "file_date", "line_count", "data_lines")


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: name, date in the name, lines (header included) and data lines."""
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count")).select(
        "file_path",
        file_name(F.col("file_path")).alias("file_name"),
        feed_file_date(F.col("file_path")).alias("file_date"),
        "line_count",
        F.greatest(F.col("line_count") - 1, F.lit(0)).alias("data_lines"),
    )


def with_reasons(lines: DataFrame) -> DataFrame:
    """Data lines (line 1 excluded) with their bad-line reason, NULL when good."""
    return lines.where(F.col("line_no") > 1).withColumn("reason", bad_reason(F.col("line")))


def validate_feed_files(lines: DataFrame) -> DataFrame:
    """Per landed file: name match, data lines, bad lines, first bad line and whether it can load."""
    flagged = lines.select(
        "file_path",
        "line_no",
        ((F.col("line_no") > 1) & bad_reason(F.col("line")).isNotNull()).alias("bad"),
    )
    per_file = flagged.groupBy("file_path").agg(
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("data_lines"),
        F.count(F.when(F.col("bad"), F.lit(1))).alias("bad_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    )
    matches = matches_feed_name(F.col("file_path"))
    return per_file.select(
        "file_path",
        matches.alias("matches"),
        "data_lines",
        "bad_lines",
        "first_bad_line",
        (matches & (F.col("bad_lines") == 0)).alias("loadable"),
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every bad data line of files named like the feed, with its reason and text as stored."""
    return (
        with_reasons(lines.where(matches_feed_name(F.col("file_path"))))
        .where(F.col("reason").isNotNull())
        .select("file_path", "line_no", "reason", "line")
    )


def file_records(lines: DataFrame) -> DataFrame:
    """Typed records of the data lines of files already known to load whole."""
    data = lines.where(F.col("line_no") > 1).withColumn("rec", parse_record(F.col("line")))
    return data.select(
        F.col("file_path").alias("source_file"),
        F.col("line_no").alias("file_line"),
        *typed_fields(F.col("rec")),
    )


def accepted_records(lines: DataFrame, max_broadcast_files: int = 200_000, verdicts: DataFrame | None = None) -> DataFrame:
    """Typed records of every loadable file: source_file, file_line and the 109 feed fields.

    Verdicts parse every line.  A job that has them already, stored, passes them on
    (``verdicts``, as ``validate_feed_files`` returns them; other files in them play no part).
    """
    loadable = (validate_feed_files(lines) if verdicts is None else verdicts).where("loadable").select("file_path")
    data = lines.where((F.col("line_no") > 1) & matches_feed_name(F.col("file_path")))
    return file_records(join_small(data, loadable, "file_path", "left_semi", max_broadcast_files))


def retention_report(landed: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Per landed object: its UTC landing day, age on ``as_of`` and whether it reached ``days``.

    Reports only; nothing is deleted and no table row changes.
    """
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("landed_at")) / 86400).cast("int"))
    age = F.datediff(F.lit(as_of), landed_day)
    return landed.select(
        "file_path",
        landed_day.alias("landed_day"),
        age.alias("age_days"),
        (age >= days).alias("expired"),
    )


# Reference SQL (DuckDB) for the file listing reports.
FILE_AUDIT_SQL = (
    "SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, "
    "try_cast(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^RETRAN_NODs_(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1) AS DATE) AS file_date, "
    "count(*) AS line_count, greatest(count(*) - 1, 0) AS data_lines FROM feed_lines GROUP BY 1"
)

# The as-of day used for the retention report in tests and registered runs.
RETENTION_AS_OF = "2027-01-08"

RETENTION_REPORT_SQL = (
    "SELECT file_path, CAST(timezone('UTC', landed_at) AS DATE) AS landed_day, "
    f"CAST(DATE '{RETENTION_AS_OF}' - CAST(timezone('UTC', landed_at) AS DATE) AS INTEGER) AS age_days, "
    f"DATE '{RETENTION_AS_OF}' - CAST(timezone('UTC', landed_at) AS DATE) >= 90 AS expired FROM landed_files"
)


def _landed_fields_sql() -> str:
    # Each line split into raw field texts by a regular expression over the line plus a final comma.
    number = "[+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?"
    float_bad = " OR ".join(
        f"(raw[{FEED_FIELDS.index(f) + 1}] NOT IN ('', '\"\"') AND NOT regexp_full_match("
        f"{_unquote_sql(f'raw[{FEED_FIELDS.index(f) + 1}]')}, '\\s*{number}\\s*'))"
        for f in FLOAT_FIELDS
    )
    return (
        "SELECT file_path, line_no, line, raw, "
        "regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'RETRAN_NODs_.*\\.csv') AS matches, "
        f"CASE WHEN line_no = 1 THEN NULL WHEN len(raw) <> {len(FEED_FIELDS)} THEN 'field_count' "
        f"WHEN {float_bad} THEN 'float_text' END AS reason "
        "FROM (SELECT file_path, line_no, line, regexp_extract_all(regexp_replace(line, '\\r$', '') || ',', "
        "'(\"(?:[^\"]|\"\")*\"|[^,\"]*),', 1) AS raw FROM feed_lines)"
    )


def _unquote_sql(v: str) -> str:
    return (f"(CASE WHEN {v} = '' THEN NULL WHEN starts_with({v}, '\"') "
            f"THEN replace(substring({v}, 2, length({v}) - 2), '\"\"', '\"') ELSE {v} END)")


# Reference SQL (DuckDB): landed lines split into fields, with each data line's bad-line reason.
LANDED_FIELDS_SQL = _landed_fields_sql()

VALIDATE_FEED_FILES_SQL = (
    f"SELECT file_path, bool_or(matches) AS matches, count(*) FILTER (WHERE line_no > 1) AS data_lines, "
    "count(reason) AS bad_lines, CAST(min(line_no) FILTER (WHERE reason IS NOT NULL) AS INTEGER) AS first_bad_line, "
    f"bool_or(matches) AND count(reason) = 0 AS loadable FROM ({LANDED_FIELDS_SQL}) GROUP BY file_path"
)

QUARANTINE_BAD_LINES_SQL = (
    f"SELECT file_path, line_no, reason, line FROM ({LANDED_FIELDS_SQL}) WHERE matches AND reason IS NOT NULL"
)


def _typed_sql() -> str:
    cols = []
    for i, f in enumerate(FEED_FIELDS, start=1):
        text = _unquote_sql(f"raw[{i}]")
        if f in FLOAT_FIELDS:
            cols.append(f'try_cast(trim({text}) AS DOUBLE) AS "{f}"')
        else:
            cols.append(f'{text} AS "{f}"')
    return ", ".join(cols)


# Reference SQL (DuckDB): typed records of every landed feed file that loads whole.
ACCEPTED_RECORDS_SQL = (
    f"WITH f AS ({LANDED_FIELDS_SQL}), ok AS (SELECT file_path FROM f GROUP BY file_path "
    "HAVING bool_or(matches) AND count(reason) = 0) "
    f"SELECT file_path AS source_file, line_no AS file_line, {_typed_sql()} FROM f "
    "WHERE line_no > 1 AND file_path IN (SELECT file_path FROM ok)"
)
