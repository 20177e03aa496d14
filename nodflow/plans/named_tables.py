"""A warehouse whose tables have names that outlast a session.

One folder holds the raw table, the three marts and the list of rejected files,
as ``snapshots`` describes; staging is computed from the raw table at each read.
Any session that knows the folder reads a relation by name (``read``), or names
all of them for SQL (``register``).

Backfills, appends and corrections all write the one raw table.  The weekly mart
keeps the exact sums behind its means and the parts of the raw table that it
covers, so later loads are merged into the months that they touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodflow.functions.measures import mean_from_parts
from nodflow.functions.parsing import week_start
from nodflow.operators.grouping import dated_groups
from nodflow.operators.joins import join_small
from nodflow.operators.landing import accepted_records, file_records, validate_feed_files
from nodflow.operators.marts import CITY_COLUMNS, COUNTY_WEEK_COLUMNS, LENDER_COLUMNS
from nodflow.operators.rollup import MEASURES, mart_rollup, mean_parts
from nodflow.operators.staging import stage_filings
from nodflow.plans.raw_table import ingest_layout
from nodflow.plans.snapshots import Table, is_outside, live, prune, publish, read_parts, versions, write_parts
from nodflow.plans.storage import with_week_month
from nodflow.schema import FEED_FIELDS, raw_schema
from nodflow.session import shared_root
from nodflow.sources.feed_lines import feed_file_date, matches_feed_name
from nodflow.sources.tables import RAW_COLUMNS

RAW, STAGED, REJECTED = "nods", "stg_nods", "rejected_files"
WEEK, CITY, LENDER = "mart_nods_by_county_week", "mart_nods_by_city", "mart_nods_by_lender"
RELATIONS = (RAW, STAGED, WEEK, CITY, LENDER)
MARTS = {"county_week": WEEK, "city": CITY, "lender": LENDER}

_SUMS = ", ".join(f"{m}_sum decimal(38,6), {m}_n bigint" for m in MEASURES)
SCHEMAS = {
    RAW: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in raw_schema()),
    WEEK: f"week_start date, county_name string, nod_count bigint, avg_loan_amt double, avg_ltv double, avg_min_bid double, {_SUMS}, week_month date",
    CITY: "county_name string, property_city string, nod_count bigint, avg_loan_amt double, avg_ltv double, avg_min_bid double, "
    "first_nod_date date, last_nod_date date",
    LENDER: "county_name string, lender_name string, nod_count bigint, avg_loan_amt double, avg_ltv double, total_loan_amt double",
    REJECTED: "file_path string, bad_lines bigint, first_bad_line int, load_day date",
}


def read(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A relation as it is now, by name; one that nothing was stored for yet is empty."""
    if name == STAGED:
        return stage_filings(read(spark, warehouse, RAW))
    rows = read_parts(spark, warehouse, live(spark, warehouse).get(name, Table()).parts, SCHEMAS[name]).drop("part")
    return rows.select(*COUNTY_WEEK_COLUMNS) if name == WEEK else rows


def register(spark: SparkSession, warehouse: str) -> None:
    """Name all relations for SQL in this session; repeat it after a load or refresh."""
    for name in (*RELATIONS, REJECTED):
        read(spark, warehouse, name).createOrReplaceTempView(name)


def adopt_raw(spark: SparkSession, warehouse: str, *places: str) -> None:
    """Make Parquet tables kept elsewhere the raw table, without a copy; they are read where they lie."""
    publish(spark, warehouse, {RAW: Table(tuple(p if is_outside(p) else f"/{p}" for p in places))})


def _write_raw(rows: DataFrame, warehouse: str) -> tuple[str, ...]:
    return write_parts(rows.sortWithinPartitions("ingest_date", "county"), warehouse, RAW, "ingest_date")


def append_raw(spark: SparkSession, warehouse: str, rows: DataFrame) -> None:
    """Add rows that have their load day already, such as those of another raw table."""
    parts = _write_raw(rows.select(*RAW_COLUMNS), warehouse)
    publish(spark, warehouse, {RAW: Table(live(spark, warehouse).get(RAW, Table()).parts + parts)})


def append_records(spark: SparkSession, warehouse: str, records: DataFrame, ingest_date: dt.date) -> None:
    """Add records to the raw table as one load.  Nothing is deduplicated."""
    append_raw(spark, warehouse, ingest_layout(records, ingest_date))


def replace_records(spark: SparkSession, warehouse: str, records: DataFrame, ingest_date: dt.date) -> None:
    """Make records, as one load, the whole raw table; the rejected files of earlier loads are forgotten."""
    publish(spark, warehouse, {RAW: Table(_write_raw(ingest_layout(records, ingest_date), warehouse)), REJECTED: Table()})


def report_rejected(spark: SparkSession, warehouse: str, verdicts: DataFrame, load_day: dt.date) -> None:
    """Add the landed feed files that can't load, by the verdicts of ``validate_feed_files``, to ``rejected_files``."""
    bad = verdicts.where("matches AND NOT loadable")
    rows = bad.select("file_path", "bad_lines", "first_bad_line", F.lit(load_day).alias("load_day"))
    parts = write_parts(rows, warehouse, REJECTED)
    publish(spark, warehouse, {REJECTED: Table(live(spark, warehouse).get(REJECTED, Table()).parts + parts)})


def _write_weeks(weeks: DataFrame, warehouse: str) -> tuple[str, ...]:
    months = with_week_month(weeks).repartition("week_month").sortWithinPartitions("week_month", "county_name")
    return write_parts(months, warehouse, WEEK, "week_month")


def refresh_marts(spark: SparkSession, warehouse: str) -> None:
    """Rebuild the three marts from the whole raw table in one pass; they switch together."""
    shared_root(spark)
    raw = live(spark, warehouse).get(RAW, Table()).parts
    staged = stage_filings(read_parts(spark, warehouse, raw, SCHEMAS[RAW]))
    rollup = mart_rollup(staged).checkpoint(eager=True)
    sums = [c for m in MEASURES for c in (f"{m}_sum", f"{m}_n")]
    written = {WEEK: _write_weeks(rollup.where("mart = 'county_week'").select(*COUNTY_WEEK_COLUMNS, *sums), warehouse)}
    for mart, columns in (("city", CITY_COLUMNS), ("lender", LENDER_COLUMNS)):
        rows = rollup.where(F.col("mart") == mart).select(*columns)
        written[MARTS[mart]] = write_parts(rows.repartitionByRange(*columns[:2]).sortWithinPartitions(*columns[:2]), warehouse, MARTS[mart])
    publish(spark, warehouse, {name: Table(parts, raw) for name, parts in written.items()})


def week_sums(staged: DataFrame) -> DataFrame:
    """Filings of each week and county, with the sums and counts behind the means."""
    weeks = staged.groupBy(week_start("recording_date").alias("week_start"), "county_name")
    return dated_groups(weeks, "recording_date", F.count(F.lit(1)).alias("nod_count"), *mean_parts())


def merge_weeks(spark: SparkSession, warehouse: str) -> None:
    """Bring the weekly mart up to date with the raw table, rewriting only months whose filings changed.

    Parts of the raw table that the mart doesn't cover yet are added, and parts that it
    covers but that were replaced are taken off; both sums are exact.  Without such parts nothing is written.
    """
    shared_root(spark)
    tables = live(spark, warehouse)
    raw, week = tables.get(RAW, Table()).parts, tables.get(WEEK, Table())
    added, dropped = ([p for p in a if p not in set(b)] for a, b in ((raw, week.sources), (week.sources, raw)))
    if not added and not dropped:
        return
    keys, sums = ["week_start", "county_name"], ["nod_count", *(c for m in MEASURES for c in (f"{m}_sum", f"{m}_n"))]
    changes = []
    for parts, sign in ((added, 1), (dropped, -1)):
        if parts:
            part = week_sums(stage_filings(read_parts(spark, warehouse, parts, SCHEMAS[RAW])))
            changes.append(part.select(*keys, *((F.col(c) * sign).alias(c) for c in sums)))
    change = with_week_month(changes[0].union(changes[1]) if len(changes) > 1 else changes[0]).checkpoint(eager=True)
    months = {f"week_month={r.week_month}" for r in change.select("week_month").distinct().collect()}
    touched = [p for p in week.parts if p.rsplit("/", 1)[-1] in months]
    before = read_parts(spark, warehouse, touched, SCHEMAS[WEEK])
    total = before.select(*keys, *sums).union(change.select(*keys, *sums)).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums))
    typed = total.where("nod_count > 0").select(
        *keys, "nod_count",
        *(c for m in MEASURES for c in (F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_sum")).cast("decimal(38,6)").alias(f"{m}_sum"), f"{m}_n")),
    )
    means = typed.select("*", *(mean_from_parts(f"{m}_sum", f"{m}_n").alias(f"avg_{m}") for m in MEASURES))
    parts = tuple(p for p in week.parts if p not in set(touched)) + _write_weeks(means, warehouse)
    publish(spark, warehouse, {WEEK: Table(parts, raw)})


def new_lines(spark: SparkSession, warehouse: str, lines: DataFrame, max_files: int = 200_000) -> DataFrame:
    """Lines of landed files that the raw table holds no row of."""
    loaded = read(spark, warehouse, RAW).select(F.col("source_file").alias("file_path")).distinct()
    return join_small(lines, loaded, "file_path", "left_anti", max_files)


def merge_new_files(spark: SparkSession, warehouse: str, lines: DataFrame, ingest_date: dt.date) -> DataFrame:
    """Append the landed files that aren't loaded yet and merge them into the weekly mart; returns that mart.

    A repeated run changes nothing, and a run after one that stopped between the two steps completes it.
    """
    fresh = new_lines(spark, warehouse, lines)
    records = accepted_records(fresh)
    if not records.isEmpty():
        append_records(spark, warehouse, records, ingest_date)
    merge_weeks(spark, warehouse)
    return read(spark, warehouse, WEEK)


def bootstrap(spark: SparkSession, warehouse: str, lines: DataFrame, cutover: dt.date, ingest_date: dt.date) -> DataFrame:
    """Set the warehouse up: backfill files dated before ``cutover``, then append the later ones day by day.

    Files without a date in their name belong to the backfill, which replaces all that an
    earlier run stored.  After either phase all marts are rebuilt; returns what each
    relation then held, one row for each phase and relation.  Rejected files are in ``rejected_files``.
    """
    shared_root(spark)
    verdicts = validate_feed_files(lines).checkpoint(eager=True)
    dated = lines.withColumn("day", feed_file_date(F.col("file_path")))
    early = dated.where(F.col("day").isNull() | (F.col("day") < F.lit(cutover))).select(*lines.columns)
    replace_records(spark, warehouse, accepted_records(early, verdicts=verdicts), ingest_date)
    report_rejected(spark, warehouse, verdicts, ingest_date)
    refresh_marts(spark, warehouse)
    counts = summary(spark, warehouse, "backfill")
    late = dated.where(F.col("day") >= F.lit(cutover))
    for row in late.select("day").distinct().orderBy("day").collect():
        landed = late.where(F.col("day") == F.lit(row.day)).select(*lines.columns)
        append_records(spark, warehouse, accepted_records(landed, verdicts=verdicts), ingest_date)
    refresh_marts(spark, warehouse)
    return counts.union(summary(spark, warehouse, "daily"))


def summary(spark: SparkSession, warehouse: str, phase: str) -> DataFrame:
    """Rows of each relation, read by name, and the sum of its ``nod_count``."""
    rows = []
    for name in RELATIONS:
        relation = read(spark, warehouse, name)
        total = F.sum("nod_count") if "nod_count" in relation.columns else F.lit(None)
        rows.append((phase, name, *relation.agg(F.count(F.lit(1)), total.cast("bigint")).first()))
    return spark.createDataFrame(rows, "phase string, relation string, row_count bigint, nod_total bigint")


def replace_files(spark: SparkSession, warehouse: str, files: DataFrame, rows: DataFrame, max_files: int = 200_000) -> None:
    """Put ``rows`` in the place of all raw rows of ``files`` (source_file), rewriting only parts that hold some."""
    raw = live(spark, warehouse)[RAW].parts
    held = read_parts(spark, warehouse, raw, SCHEMAS[RAW])
    touched = [r.part for r in join_small(held.select("source_file", "part"), files, "source_file", "left_semi", max_files).select("part").distinct().collect()]
    rest = join_small(read_parts(spark, warehouse, touched, SCHEMAS[RAW]).drop("part"), files, "source_file", "left_anti", max_files)
    parts = _write_raw(rest, warehouse) + _write_raw(rows, warehouse)
    publish(spark, warehouse, {RAW: Table(tuple(p for p in raw if p not in set(touched)) + parts)})


def _fingerprints(rows: DataFrame, name: str) -> DataFrame:
    """Number and checksum of each file's records, whatever day they were loaded on."""
    record = F.to_json(F.struct("file_line", *(f"`{f}`" for f in FEED_FIELDS)))
    return rows.groupBy("source_file").agg(F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(record).cast("decimal(20,0)"))).alias(name))


def restate_resent_files(spark: SparkSession, warehouse: str, lines: DataFrame, ingest_date: dt.date, max_files: int = 200_000) -> DataFrame:
    """Replace the records of files that were sent again by their new version, and correct the marts.

    Only files that the raw table holds take part.  One with a bad line changes nothing and is
    listed in ``rejected_files``; one whose records are those held already changes nothing either.
    Returns the weekly mart.
    """
    held = read(spark, warehouse, RAW)
    named = lines.where(matches_feed_name(F.col("file_path")))
    resent = join_small(named, held.select(F.col("source_file").alias("file_path")).distinct(), "file_path", "left_semi", max_files)
    verdicts = validate_feed_files(resent).checkpoint(eager=True)
    good = verdicts.where("loadable").select("file_path")
    records = file_records(join_small(resent, good, "file_path", "left_semi", max_files))
    files = good.withColumnRenamed("file_path", "source_file")
    before = _fingerprints(join_small(held, files, "source_file", "left_semi", max_files), "before")
    after = _fingerprints(records, "after")
    changed = files.join(before, "source_file", "left").join(after, "source_file", "left").where("NOT before <=> after").select("source_file").checkpoint(eager=True)
    if not verdicts.where("NOT loadable").isEmpty():
        report_rejected(spark, warehouse, verdicts, ingest_date)
    if not changed.isEmpty():
        replace_files(spark, warehouse, changed, ingest_layout(join_small(records, changed, "source_file", "left_semi", max_files), ingest_date))
    if live(spark, warehouse).get(CITY, Table()).sources != live(spark, warehouse)[RAW].parts:
        refresh_marts(spark, warehouse)
    return read(spark, warehouse, WEEK)


def undo_repeated_loads(spark: SparkSession, warehouse: str, max_files: int = 200_000) -> DataFrame:
    """Leave one of each set of equal records of a file's line, with its earliest load day, and correct the marts.

    Records are equal if all feed fields are.  Only files with a line that occurs more than once are read in
    full, and only those that lose a row are written.  Returns each file's rows and load days before and after.
    """
    before = _loads(read(spark, warehouse, RAW), "before").checkpoint(eager=True)
    held = read(spark, warehouse, RAW)
    twice = held.groupBy("source_file", "file_line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("source_file").distinct()
    record = ["source_file", "file_line", *(f"`{f}`" for f in FEED_FIELDS)]
    single = join_small(held, twice, "source_file", "left_semi", max_files).groupBy(*record).agg(F.min("ingest_date").alias("ingest_date"))
    left = single.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_left"))
    repeated = left.join(before, "source_file").where("rows_left < rows_before").select("source_file").checkpoint(eager=True)
    if not repeated.isEmpty():
        replace_files(spark, warehouse, repeated, join_small(single, repeated, "source_file", "left_semi", max_files).select(*RAW_COLUMNS))
        refresh_marts(spark, warehouse)
    after = _loads(read(spark, warehouse, RAW), "after")
    return before.join(after, "source_file").select("source_file", "rows_before", "rows_after", "loads_before", "loads_after")


def _loads(raw: DataFrame, when: str) -> DataFrame:
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias(f"rows_{when}"), F.count_distinct("ingest_date").alias(f"loads_{when}"))


def prune_marts(spark: SparkSession, warehouse: str, keep: int = 2) -> DataFrame:
    """Delete replaced versions of the marts beyond the newest ``keep``; returns those still stored.

    The live version always stays, and raw rows are never deleted.  Versions that an earlier
    run wrote are left alone (see ``snapshots.prune``).
    """
    prune(spark, warehouse, MARTS.values(), keep)
    rows = []
    for mart, name in MARTS.items():
        current = live(spark, warehouse)[name]
        for version, table in versions(spark, warehouse, name).items():
            stored = read_parts(spark, warehouse, table.parts, SCHEMAS[name])
            rows.append((mart, version, *stored.agg(F.count(F.lit(1)), F.sum("nod_count")).first(), table == current))
    return spark.createDataFrame(rows, "mart string, version int, mart_rows bigint, nod_total bigint, current boolean")
