"""Streams over feed files as they land in the drop folders.

The landing folders are read as a stream of text lines: a file is split
over many tasks like any text read, never held whole in one row.  The file
source takes each new file whole into exactly one micro-batch and records
it in its checkpoint log, so a restart picks up only new files and never
takes a file twice.  Each micro-batch is numbered and checked with the same
batch operators as a backfill (a file with a bad line is rejected whole).

Every micro-batch writes to a folder named by its batch id, replacing it,
so a batch that is run again after a failure overwrites its own output
instead of adding it twice.

No watermark is set anywhere: a filing recorded long before its file
arrives still counts in its own week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodflow.functions.parsing import week_start
from nodflow.operators.grouping import dated_groups
from nodflow.operators.landing import accepted_records, validate_feed_files
from nodflow.operators.staging import stage_filings
from nodflow.plans.raw_table import ingest_layout
from nodflow.plans.refresh import refresh_models
from nodflow.plans.storage import batch_folder, complete_folders, file_system
from nodflow.schema import raw_schema
from nodflow.sources.feed_lines import keep_splits, number_lines, text_split_columns

AUDIT_SCHEMA = "file_path string, line_count bigint, data_lines bigint, bad_lines bigint, accepted boolean"
COUNTS_PREFIX = "through-"


def landed_text_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files landing in ``root/<folder>/``, unnumbered (see ``text_split_columns``)."""
    keep_splits(spark)
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{root.rstrip('/')}/*/").select(*text_split_columns())


def file_audit_rows(lines: DataFrame) -> DataFrame:
    """Audit row of each landed feed file in a relation of numbered lines; other names give no row."""
    return validate_feed_files(lines).where("matches").select(
        "file_path",
        (F.col("data_lines") + 1).alias("line_count"),
        "data_lines",
        "bad_lines",
        (F.col("bad_lines") == 0).alias("accepted"),
    )


def weekly_counts(records: DataFrame, ingest_date: dt.date) -> DataFrame:
    """Dated staged filings per (week_start, county_name), from typed records."""
    staged = stage_filings(ingest_layout(records, ingest_date))
    return dated_groups(
        staged.groupBy(week_start("recording_date").alias("week_start"), "county_name"),
        "recording_date",
        F.count(F.lit(1)).alias("nod_count"),
    )


def _run_available(stream: DataFrame, batch_fn, checkpoint_dir: str) -> None:
    query = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_file_audit(spark: SparkSession, root: str, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Audit every file landed under ``root`` not audited before; returns all audit rows so far."""

    def audit(batch: DataFrame, batch_id: int) -> None:
        rows = file_audit_rows(number_lines(batch, root))
        rows.write.mode("overwrite").parquet(batch_folder(output_dir, batch_id))

    _run_available(landed_text_stream(spark, root), audit, checkpoint_dir)
    try:
        return spark.read.schema(AUDIT_SCHEMA).parquet(output_dir).select(*[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])
    except AnalysisException:
        return spark.createDataFrame([], AUDIT_SCHEMA)


def stream_weekly_counts(
    spark: SparkSession,
    root: str,
    table_root: str,
    checkpoint_dir: str,
    ingest_date: dt.date | None = None,
) -> DataFrame:
    """Keep weekly filing counts per county current as files land; returns the stored counts.

    Each micro-batch adds its counts to the counts stored through the
    previous batch and stores the sum as ``through-<batch id>`` (one row per
    week and county, however many files have landed).  A batch run again
    after a failure finds its own folder finished and adds nothing.
    """
    day = ingest_date or dt.datetime.now(dt.timezone.utc).date()
    keys = ["week_start", "county_name"]

    def add(batch: DataFrame, batch_id: int) -> None:
        target = batch_folder(table_root, batch_id, COUNTS_PREFIX)
        name = target.rsplit("/", 1)[-1]
        done = {f.rsplit("/", 1)[-1]: f for f in complete_folders(spark, table_root, COUNTS_PREFIX)}
        if name in done:
            return
        delta = weekly_counts(accepted_records(number_lines(batch, root)), day)
        earlier = sorted(n for n in done if n < name)
        if earlier:
            delta = spark.read.parquet(done[earlier[-1]]).unionByName(delta)
        total = delta.groupBy(*keys).agg(F.sum("nod_count").cast("bigint").alias("nod_count"))
        total.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(target)

    _run_available(landed_text_stream(spark, root), add, checkpoint_dir)
    done = complete_folders(spark, table_root, COUNTS_PREFIX)
    if not done:
        return spark.createDataFrame([], "week_start date, county_name string, nod_count bigint")
    return spark.read.parquet(done[-1])


def stream_ingest(
    spark: SparkSession,
    root: str,
    raw_dir: str,
    checkpoint_dir: str,
    warehouse: str,
    history_paths: tuple[str, ...] = (),
    ingest_date: dt.date | None = None,
) -> DataFrame:
    """Load each newly landed file once into a raw table of its own, then rebuild the marts.

    Each micro-batch's accepted records are written under ``raw_dir`` in a
    folder of their own (``batch_id=<n>``), partitioned by ingest_date and
    ordered by county like every raw load.  The marts are rebuilt from the
    history locations plus this table, which is empty until something lands; returns
    per-mart rows and totals.
    """
    day = ingest_date or dt.datetime.now(dt.timezone.utc).date()

    def load(batch: DataFrame, batch_id: int) -> None:
        raw = ingest_layout(accepted_records(number_lines(batch, root)), day)
        (
            raw.sortWithinPartitions("ingest_date", "county")
            .write.mode("overwrite")
            .partitionBy("ingest_date")
            .parquet(batch_folder(raw_dir, batch_id))
        )

    _run_available(landed_text_stream(spark, root), load, checkpoint_dir)
    fs, folder = file_system(spark, raw_dir)
    if not fs.exists(folder):  # nothing has landed yet: an empty table, which the first batch replaces
        empty = spark.createDataFrame([], raw_schema()).drop("ingest_date")
        empty.write.parquet(f"{batch_folder(raw_dir, 0)}/ingest_date={day}")
    return refresh_models(spark, [*history_paths, raw_dir], warehouse)
