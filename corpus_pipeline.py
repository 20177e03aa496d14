"""Turn raw documents into packed training batches.

Documents pass the STAGES in order: junk goes, toxic documents go, one document
of each group of near copies stays, credentials are masked, and the rest is
packed into batches.  Every stage but the last returns the columns of
``documents``; each result is written as Parquet and read again for the next stage.

Columns beyond ``doc_id``, ``text`` and ``source`` may have any name: they travel in a
struct, out of the way of the operations' own columns, and come out as they went in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodflow.llm import packing, quality_rules, secret_scan, similar_texts, toxicity
from nodflow.llm.text import quoted
from nodflow.session import run_folder
from nodflow.sources.tables import read_table

READ = ("doc_id", "text", "source")
OTHERS = "_other_columns"


def folded(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in a struct."""
    others = [quoted(c) for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(F.lit(0).alias("_"), *others).alias(OTHERS))


def unfolded(df: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again, without what a stage added."""
    return df.select(*(F.col(c) if c in READ else F.col(f"{OTHERS}.{quoted(c)}").alias(c) for c in columns))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a sound host."""
    return unfolded(quality_rules.judge_documents(folded(docs)).where("kept"), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half, learnt from the labels of all ``documents``."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out("doc_id"))
    model = toxicity.learn(read_table(spark, sf_dir, "documents"), labels)
    return unfolded(toxicity.score_documents(folded(docs), model).where("score < 0.5"), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies one row: that with the smallest id, or any if all ids are NULL.

    Ids may be repeated or NULL, so rows are told apart by a number that is stored with them first.
    """
    path = run_folder(spark, "rows")
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")).write.parquet(path)
    rows = spark.read.parquet(path)
    key = F.struct(F.col("document.doc_id").isNull().alias("last"), F.col("document.doc_id"), F.col("number"))
    groups = similar_texts.similar_texts(rows.select(key.alias("key"), "document.text"), key="key")
    copies = groups.where("component_id <> key").select("key.number")
    return rows.join(copies, "number", "left_anti").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark; ``n_chars`` is counted again."""
    masked = unfolded(secret_scan.mask_secrets(folded(docs)), docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its text, number of tokens, bucket and batch, and its other columns in ``document``."""
    others = [quoted(c) for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("document"))
    packed = packing.pack_documents(rows, kept=["doc_id", "text", "document"])
    return packed.withColumn("document", F.col("document").dropFields("_")) if others else packed.drop("document")


STAGES = [
    ("quality rules", keep_quality),
    ("toxicity", drop_toxic),
    ("similar texts", keep_one_of_similar),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the STAGES to ``documents``; results go to a new folder under the session's shared one."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
