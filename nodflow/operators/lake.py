"""Landed files against the layout they should have and against the raw table they should be in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodflow.schema import FEED_FIELDS
from nodflow.sources.feed_lines import QUOTED_FIELD, matches_feed_name, record_text


def header_drift(lines: DataFrame) -> DataFrame:
    """How each landed feed file's header differs from the feed's layout, position by position.

    Loads bind fields by position, so a moved column fills the wrong field.  ``differing``
    counts the positions without the very name expected there; ``misplaced`` those with
    the name of another position, in any case.  A header that only changes case or renames a field
    misplaces nothing.
    """
    header = F.regexp_replace(record_text(F.col("line")), "^﻿", "")
    fields = F.regexp_extract_all(F.concat(header, F.lit(",")), F.lit(f"({QUOTED_FIELD}|[^,]*),"), F.lit(1))
    bare = F.transform(fields, lambda f: F.when(f.rlike("^\".*\"$"), F.regexp_replace(F.regexp_replace(f, "^\"|\"$", ""), '""', '"')).otherwise(f))
    expected = F.lit(list(FEED_FIELDS))
    folded = F.lit([f.lower() for f in FEED_FIELDS])
    places = F.sequence(F.lit(0), F.lit(len(FEED_FIELDS) - 1))

    def differs(i):
        return ~F.get("names", i).eqNullSafe(F.get(expected, i))

    def moved(i):
        return F.coalesce(F.array_position(folded, F.lower(F.get("names", i))), F.lit(0)).isin(0, i + 1) == F.lit(False)

    headers = lines.where((F.col("line_no") == 1) & matches_feed_name(F.col("file_path"))).select("file_path", bare.alias("names"))
    return headers.select(
        "file_path",
        F.size("names").alias("header_fields"),
        F.size(F.filter(places, differs)).alias("differing"),
        F.size(F.filter(places, moved)).alias("misplaced"),
    )


def load_reconciliation(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Every feed file of the lake listing or the raw table, with what was loaded of it and when.

    ``repeated`` tells whether a line of the file is in the raw table more than once.  States: waiting (no rows; a
    loaded file without data lines looks the same), not_landed, resent (landed after the day of its last load),
    loaded.
    """
    listed = landed.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    loads = raw.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingest_date").alias("days"),
        F.max("ingest_date").alias("last_load"),
        F.count_distinct("file_line").alias("lines"),
    )
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    state = (
        F.when(F.col("rows").isNull(), "waiting").when(F.col("landed_at").isNull(), "not_landed")
        .when(landed_day > F.col("last_load"), "resent").otherwise("loaded")
    )
    return listed.join(loads, "file_path", "full_outer").where(matches_feed_name(F.col("file_path"))).select(
        "file_path", "landed_at",
        F.coalesce("rows", F.lit(0)).alias("raw_rows"),
        F.coalesce("days", F.lit(0)).alias("load_days"),
        "last_load",
        F.coalesce(F.col("rows") > F.col("lines"), F.lit(False)).alias("repeated"),
        state.alias("state"),
    )


# Reference SQL (DuckDB): header names are unquoted and numbered, then compared with the layout.
HEADER_DRIFT_SQL = (
    "WITH layout AS (SELECT unnest([" + ", ".join(f"'{f}'" for f in FEED_FIELDS) + "]) AS name, "
    f"unnest(range(1, {len(FEED_FIELDS) + 1})) AS place), "
    "headers AS (SELECT file_path, regexp_extract_all(regexp_replace(regexp_replace(line, '\\r$', ''), '^﻿', '') || ',', "
    "'(\"(?:[^\"]|\"\")*\"|[^,\"]*),', 1) AS names FROM feed_lines WHERE line_no = 1 "
    "AND regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'RETRAN_NODs_.*\\.csv')), "
    "named AS (SELECT file_path, names, l.place, l.name AS expected, trim(names[l.place], '\"') AS found FROM headers, layout l) "
    "SELECT file_path, CAST(any_value(len(names)) AS INTEGER) AS header_fields, "
    "CAST(count(*) FILTER (WHERE found IS DISTINCT FROM expected) AS INTEGER) AS differing, "
    "CAST(count(*) FILTER (WHERE lower(found) <> lower(expected) AND lower(found) IN (SELECT lower(name) FROM layout)) AS INTEGER) AS misplaced "
    "FROM named GROUP BY file_path"
)

LOAD_RECONCILIATION_SQL = (
    "WITH l AS (SELECT file_path, max(landed_at) AS landed_at FROM landed_files GROUP BY 1), "
    "r AS (SELECT source_file AS file_path, sum(n) AS n, bool_or(n > 1) AS repeated FROM "
    "(SELECT source_file, file_line, count(*) AS n FROM nod_feed GROUP BY 1, 2) GROUP BY 1), "
    "d AS (SELECT source_file AS file_path, count(DISTINCT ingest_date) AS days, max(ingest_date) AS last_load FROM nod_feed GROUP BY 1) "
    "SELECT file_path, landed_at, CAST(coalesce(n, 0) AS BIGINT) AS raw_rows, coalesce(days, 0) AS load_days, last_load, "
    "coalesce(repeated, false) AS repeated, CASE WHEN n IS NULL THEN 'waiting' WHEN landed_at IS NULL THEN 'not_landed' "
    "WHEN CAST(timezone('UTC', landed_at) AS DATE) > last_load THEN 'resent' ELSE 'loaded' END AS state "
    "FROM l FULL JOIN (r JOIN d USING (file_path)) USING (file_path) "
    "WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'RETRAN_NODs_.*\\.csv')"
)
