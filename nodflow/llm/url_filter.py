"""Allow or block web addresses: rules first, a learnt classifier for the rest.

A rule names a host (its subdomains included) and the start of a path; the
longest fitting rule decides.  Addresses that no rule covers are judged by a
logistic regression on hashed character n-grams of host and path, trained on
a small table of labelled addresses.  Everything is a DataFrame operation.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodflow.llm.text import quoted
from nodflow.sources.tables import read_table

#: Host and start of path -> verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BUCKETS = 1 << 14

#: Labelled addresses: gambling, pills, adult sites, advertising, loans, fakes, phishing and spam against ordinary sites.
LABELLED_FILE = Path(__file__).with_name("labelled_addresses.csv")

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty for NULL or an address without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits (of equally long ones the last by name) as (length, rule, verdict), else NULL."""
    def fit(rule: str, verdict: str) -> Column:
        of, slash, start = rule.partition("/")
        on_host = (host == of) | host.endswith(f".{of}")
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        return F.when(on_host & path.startswith(slash + start), found)

    fits = F.array(*(fit(r, v) for r, v in rules.items()))
    return F.array_max(fits.cast("array<struct<length: int, rule: string, verdict: string>>"))  # typed without rules, too


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams (3 and 5 long) of host and path, marked by part; digits count as one."""
    def of(part: Column, mark: str) -> list[Column]:
        plain = F.concat(F.lit("^"), F.regexp_replace(part, "[0-9]+", "0"), F.lit("$"))
        return [F.transform(F.regexp_extract_all(plain, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)), lambda g: F.concat(F.lit(mark), g)) for n in (3, 5)]

    return F.concat(*of(host, "h"), *of(path, "p"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Mapping[str, str] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    ``labelled`` holds ``url`` and ``blocked`` (0 or 1); it should be small.
    Without labelled rows, addresses that no rule covers are allowed.  Input
    columns named like a result are replaced.
    """
    host, path = host_and_path(F.col(quoted(url)))
    results = ("host", "path", "rule", "verdict")
    rows = F.struct(F.lit(0).alias("_"), *(quoted(c) for c in pages.columns if c.lower() not in results)).alias("row")
    parts = pages.select(rows, host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))

    host, path = host_and_path(F.col("url"))
    known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(ngrams(host, path).alias("grams"), F.col("blocked").cast("double").alias("label"))
    if known.isEmpty():
        judged = ruled.withColumn("blocked", F.lit(0.0))
    else:
        hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
        learner = LogisticRegression(maxIter=30, regParam=0.01, predictionCol="blocked")
        model = Pipeline(stages=[hashing, learner]).fit(known)
        judged = model.transform(ruled.withColumn("grams", ngrams(F.col("host"), F.col("path"))))
    learnt = F.when(F.col("blocked") == 1, "block").otherwise("allow")
    return judged.select(
        *(F.col(f"row.{quoted(c)}").alias(c) for c in pages.columns if c.lower() not in results),
        "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learnt).alias("verdict"),
    )


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The addresses of LABELLED_FILE with their labels."""
    with LABELLED_FILE.open(encoding="utf-8", newline="") as file:
        rows = [(r["url"], int(r["blocked"])) for r in csv.DictReader(file)]
    return spark.createDataFrame(rows, "url string, blocked int")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, labelled_addresses(spark)).select("page_id", "host", "path", "rule", "verdict")
