"""The feed's CSV text, one line at a time.

Landed feed files are handled as a relation of lines ``(file_path, line_no,
line)``: line 1 is the header, the rest are data lines.  This module holds
the per-line rules that decide whether a data line can load and how it is
typed, written as Column expressions over a line so the same rules run
over the lines table, over files read from the drop folders, and over the
lines of each streamed micro-batch.

CSV rules: fields are comma separated; a quoted field may hold commas and
doubled quotes; a record never spans lines; an empty unquoted field is
NULL, a quoted empty field is ''.  A trailing carriage return (CRLF files)
is not part of the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodflow.functions.parsing import DECIMAL_NUMBER
from nodflow.operators.joins import join_small
from nodflow.schema import FEED_FIELDS, FEED_FILE_REGEX, FEED_NAME_REGEX, FLOAT_FIELDS, feed_text_schema

LINE_COLUMNS = ("file_path", "line_no", "line")

SPLITS_SETTING = "spark.sql.files.minPartitionNum"

# Field of the parsed struct holding the line when its field count is wrong.
MALFORMED_FIELD = "_malformed_line"

# Options of the CSV parser: doubled quotes escape; an unused NULL marker keeps '' apart from NULL;
# a line with the wrong number of fields is kept whole in MALFORMED_FIELD.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED_FIELD,
}

# A quoted field, with doubled quotes inside (written so it never backtracks deeply).
QUOTED_FIELD = r'"[^"]*(?:""[^"]*)*"'

FIELD_COUNT_REASON = "field_count"
FLOAT_TEXT_REASON = "float_text"


def record_text(line: Column) -> Column:
    """The record of a line: its text without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def field_count(line: Column) -> Column:
    """Number of comma separated fields of a line, quoted commas excluded (a diagnostic)."""
    unquoted = F.regexp_replace(record_text(line), QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def parse_record(line: Column) -> Column:
    """The 109 fields of a line as text (a struct), by position, plus MALFORMED_FIELD."""
    schema = feed_text_schema().add(MALFORMED_FIELD, "string")
    return F.from_csv(record_text(line), schema.simpleString(), CSV_OPTIONS)


def _is_number(text: Column) -> Column:
    return text.rlike(DECIMAL_NUMBER)


def _reason_of(line: Column, rec: Column) -> Column:
    float_bad = None
    for f in FLOAT_FIELDS:
        v = rec.getField(f)
        cond = v.isNotNull() & (v != "") & ~_is_number(v)
        float_bad = cond if float_bad is None else (float_bad | cond)
    # The parser flags too few or too many fields; a blank line (one empty field) it skips.
    wrong_count = rec.getField(MALFORMED_FIELD).isNotNull() | (record_text(line) == "")
    return F.when(wrong_count, F.lit(FIELD_COUNT_REASON)).when(float_bad, F.lit(FLOAT_TEXT_REASON))


def bad_reason(line: Column) -> Column:
    """Why a data line cannot load, or NULL when it can.

    'field_count' when it does not hold exactly 109 fields, else 'float_text'
    when a float field is neither empty nor a number.  The parsed record is
    bound once through a lambda, so a copy of this expression (for example a
    filter pushed below a projection) still parses the line only once.
    """
    bound = F.transform(F.array(parse_record(line)), lambda rec: _reason_of(line, rec))
    return F.element_at(bound, 1)


def with_parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with their parsed struct ``rec`` and bad-line ``reason``."""
    return lines.withColumn("rec", parse_record(F.col(line_col))).withColumn(
        "reason", bad_reason(F.col(line_col))
    )


def typed_fields(record: Column) -> list[Column]:
    """The 109 feed fields of a good data line's parsed struct, with their stored types.

    Float fields become doubles (empty is NULL); text fields are kept as parsed.
    """
    out = []
    for f in FEED_FIELDS:
        v = record.getField(f)
        if f in FLOAT_FIELDS:
            v = F.regexp_extract(v, DECIMAL_NUMBER, 1).try_cast("double")
        out.append(v.alias(f))
    return out


def file_name(path: Column) -> Column:
    """Last part of a path."""
    return F.substring_index(path, "/", -1)


def matches_feed_name(path: Column) -> Column:
    """Whether a file is named like the feed: RETRAN_NODs_*.csv."""
    return file_name(path).rlike(FEED_NAME_REGEX)


def feed_file_date(path: Column) -> Column:
    """The date in a feed file name, NULL for any other name."""
    return F.try_to_date(F.regexp_extract(file_name(path), FEED_FILE_REGEX, 1), "yyyy-MM-dd")


def read_landed_text(spark: SparkSession, root: str, name_glob: str = "*", folder_glob: str = "*") -> DataFrame:
    """Text lines of the files in the drop folders under ``root`` (``root/<folder>/<file>``), unnumbered.

    Files are read as plain splittable text: a large file is spread over
    many tasks, never held whole.  Only a newline ends a line, so a carriage
    return stays in the line text.  Columns: ``abs_path``, ``block_start`` and
    ``block_length`` (offset and bytes of the split the line was read in) and ``line``.
    """
    keep_splits(spark)
    base = root.rstrip("/")
    return (
        spark.read.format("text").option("lineSep", "\n").option("pathGlobFilter", name_glob)
        .load(f"{base}/{folder_glob}/")
        .select(*text_split_columns())
    )


def landed_lines(spark: SparkSession, root: str, name_glob: str = "*", folder_glob: str = "*") -> DataFrame:
    """Numbered lines ``(file_path, line_no, line)`` of the files in the drop folders under ``root``.

    ``file_path`` is relative to ``root``; line 1 of each file is its header.
    """
    return number_lines(read_landed_text(spark, root, name_glob, folder_glob), root)


def keep_splits(spark: SparkSession) -> None:
    """Let two reads of the same files split them alike, in the rest of the session.

    By default the size of splits follows the cores at hand, which change when
    executors come and go.  A setting made by the user stays.
    """
    if spark.conf.get(SPLITS_SETTING, None) is None:
        wanted = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        spark.conf.set(SPLITS_SETTING, str(wanted))


def text_split_columns() -> list[Column]:
    """Columns of a text read that number_lines needs: file, split and the line."""
    return [
        F.col("_metadata.file_path").alias("abs_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_block_length").alias("block_length"),
        F.col("value").alias("line"),
    ]


def number_lines(text: DataFrame, root: str, max_splits: int = 2_000_000) -> DataFrame:
    """Give each line of a text read its line number within its file.

    ``text`` must be a text read with ``text_split_columns()`` and no
    shuffle in between, so rows keep the order they were read in.  A split
    of a file is read in order by one task, so a line's number is the number
    of lines in the file's earlier splits plus its position in its own
    split.

    The text is read twice and never stored: a first read only counts the lines
    of each split.  These counts are stored, and broadcast when there are at most
    ``max_splits`` splits.  Both reads must split the files alike (see
    ``keep_splits``).  If they don't, because a setting or a file changed in
    between, some line falls outside its split's count and the query fails
    rather than return a wrong number.
    """
    split = ["abs_path", "block_start", "block_length"]
    read = text.select(*split, "line", F.monotonically_increasing_id().alias("_id"))
    counts = read.groupBy(*split).agg(F.count(F.lit(1)).alias("_lines"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("abs_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    placed = join_small(read, offsets, split, "left", max_splits)
    position = F.col("_id") - F.col("_first")
    number = F.when(position.between(0, F.col("_lines") - 1), F.col("_before") + position + 1).otherwise(
        F.raise_error(F.concat(F.lit("read again with other splits: "), "abs_path")).cast("long"))
    return placed.select(relative_path(F.col("abs_path"), root).alias("file_path"), number.cast("int").alias("line_no"), "line")


def relative_path(abs_path: Column, root: str) -> Column:
    """The part of a file URI after the landing root folder."""
    import re

    return F.regexp_extract(abs_path, "^.*?" + re.escape(root.rstrip("/")) + "/(.*)$", 1)
