"""One name for all spellings of a lender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodflow.operators.ranking import rank_within
from nodflow.operators.staging import filter_lender_present, with_staged

#: Characters that tell lenders apart: letters, the marks on them, and digits.
NAME_CHARACTERS = r"\p{L}\p{M}\p{Nd}"


def unify_lenders(staged: DataFrame) -> DataFrame:
    """Every spelling of a lender with the lender's one name, filings and rank.

    Spellings that differ only in case, white space and punctuation are one lender, named by the spelling
    with the most filings (the smallest on a tie).  Filings are counted for each spelling first, so a lender
    with a large share of them is a few rows from then on.  Ranks are positions in range slices, not in one task.
    """
    key = F.regexp_replace(F.upper("lender_name"), f"[^{NAME_CHARACTERS}]", "")
    spellings = filter_lender_present(staged).groupBy("lender_name").agg(F.count(F.lit(1)).alias("filings")).withColumn("key", key)
    lenders = spellings.groupBy("key").agg(
        F.min(F.struct(-F.col("filings"), F.col("lender_name").alias("name")))["name"].alias("lender"), F.sum("filings").alias("lender_filings")
    )
    ranked = rank_within(lenders.withColumn("all", F.lit(0)), "all", [F.desc("lender_filings"), F.asc("lender")], "lender_rank")
    return spellings.join(ranked, "key").select("lender_name", "filings", "lender", "lender_filings", "lender_rank")


# Reference SQL (DuckDB).
UNIFY_LENDERS_SQL = with_staged(
    "SELECT lender_name, filings, lender, lender_filings, CAST(dense_rank() OVER (ORDER BY lender_filings DESC, lender) AS INTEGER) AS lender_rank FROM ("
    "SELECT lender_name, filings, first_value(lender_name) OVER (PARTITION BY key ORDER BY filings DESC, lender_name) AS lender, "
    "CAST(sum(filings) OVER (PARTITION BY key) AS BIGINT) AS lender_filings FROM ("
    f"SELECT lender_name, regexp_replace(upper(lender_name), '[^{NAME_CHARACTERS}]', '', 'g') AS key, count(*) AS filings "
    "FROM staged WHERE lender_name <> '' GROUP BY 1, 2))"
)
