"""How filters that are applied one after the other interact, for every order of them.

A document fails some of the filters, and the first of these in an order removes
it.  So all orders that begin with filters it passes, followed by one that
it fails, remove it at the same step.  Ranked by their letters, such orders are
one interval of ranks.  Documents are counted by their set of failed filters;
each count is added where its intervals begin and taken off behind their ends, and one
running sum over the ranks gives the counts of every order and step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodflow.llm.text import quoted
from nodflow.sources.tables import read_table

WORDS = "[^\\x20\\x09-\\x0D]+"
SPACES = "[\\x20\\x09-\\x0D]+"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
#: Rows of parts that a task works on together.
PARTS = 256


def removal_intervals(filters: int) -> np.ndarray:
    """Rows (failed set as bits, step, first rank, rank behind the last) of the orders that remove at a step.

    The order that names the filters by falling preference has the rank that its
    Lehmer code spells in factorials.
    """
    rows = []
    for step in range(filters):
        size = math.factorial(filters - 1 - step)
        for prefix in permutations(range(filters), step + 1):
            left = list(range(filters))
            rank = 0
            for place, f in enumerate(prefix):
                rank += left.index(f) * math.factorial(filters - 1 - place)
                left.remove(f)
            passed = sum(1 << f for f in prefix[:-1])
            rows += [(m, step, rank, rank + size) for m in range(1 << filters) if m >> prefix[-1] & 1 and not m & passed]
    return np.array(rows, np.int64).reshape(-1, 4)


def _orders(letters: str):
    """Count every order and step of a batch of parts, from their counts by failed set."""
    n = len(letters)
    ranks, full = math.factorial(n), 1 << n
    failed, step, first, behind = removal_intervals(n).T
    orders = list(permutations(range(n)))
    filter_at = np.array(orders).reshape(ranks, n)
    names = ["".join(letters[f] for f in order) for order in orders]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PARTS) for b in batches for at in range(0, b.num_rows, PARTS)):
            parts = batch.num_rows
            counts = np.zeros((3, parts, full), np.int64)  # all, good, toxic documents
            for i, entries in enumerate(batch.column("counts").to_pylist()):
                for e in entries:
                    counts[:, i, e["failed"]] = e["docs"], e["good"], e["toxic"]
            change = np.zeros((3, parts, n, ranks + 1), np.int64)
            np.add.at(change, (slice(None), slice(None), step, first), counts[..., failed])
            np.add.at(change, (slice(None), slice(None), step, behind), -counts[..., failed])
            removed, good, toxic = change.cumsum(axis=3)[..., :ranks].transpose(0, 1, 3, 2)  # part, rank, step
            total = counts[0].sum(axis=1)[:, None, None]
            has = np.arange(full)[None, :] >> np.arange(n)[:, None] & 1
            fails = (counts[0] @ has.T)[:, filter_at]
            alone = counts[0][:, 1 << np.arange(n)][:, filter_at]
            share = np.stack([(removed * (filter_at == f)).sum(axis=(1, 2)) for f in range(n)], axis=1)[:, filter_at]
            values = (total - removed.cumsum(axis=2), removed, fails - removed, alone, good, toxic, share)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("part").take(pa.array(np.repeat(np.arange(parts), ranks * n))),
                    pa.array(names, pa.string()).take(pa.array(np.tile(np.repeat(np.arange(ranks), n), parts))),
                    pa.array(np.tile(np.arange(1, n + 1), parts * ranks), pa.int32()),
                    *(pa.array(v.ravel(), pa.int64()) for v in values),
                ],
                ["part", "filter_order", "step", *MEASURES],
            )

    return run


def audit_filters(docs: DataFrame, fails: Mapping[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """Counts of every order of the filters and every step, for each part.

    ``fails`` maps a filter's letter to the condition under which a row fails it;
    ``part``, ``good`` and ``toxic`` are columns of ``docs`` as well.  A NULL condition
    is not met; a NULL part is a part of its own.  Rows count singly, repeated ones too, and no rows give no
    counts.  Columns: part, filter_order, step (from 1) and MEASURES, each about the step's filter:
    documents left after it; removed by it; failing it, but gone before; failing nothing else;
    removed ones that are good or toxic; removed ones summed over all orders.
    """
    def met(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    bits = [F.when(met(c), 1 << i).otherwise(0) for i, c in enumerate(fails.values())]
    sets = docs.groupBy(part.cast("string").alias("part"), reduce(lambda a, b: a + b, bits).alias("failed")).agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(met(good)).alias("good"), F.count_if(met(toxic)).alias("toxic")
    )
    # One row for each part, with at most 2 ** filters counts.
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("counts"))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{m} bigint" for m in MEASURES)
    return parts.mapInArrow(_orders("".join(fails)), schema)


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions over a text: few words, repeated words, capitals, symbols."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def with_failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", kept: tuple[str, ...] = ()) -> DataFrame:
    """``id``, the ``kept`` columns, and a flag for each filter: those of ``text_failures`` and E, a copy.

    A copy has the very text (NULL: empty) of a row with a smaller id.  Rows are
    held against the smallest id of their text by text and id together, so a widespread
    text is spread over tasks.  A row without an id is no copy and makes none.
    """
    text_column = F.coalesce(F.col(quoted(text)).cast("string"), F.lit(""))
    flags = text_failures(F.col("text"))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    own = [F.col(quoted(c)).alias(f"kept {c}") for c in kept]
    rows = docs.select(F.col(quoted(doc_id)).alias("id"), text_column.alias("text"), *own).select(
        "id", digest, *(c.alias(name) for name, c in flags.items()), *(quoted(f"kept {c}") for c in kept)
    )
    firsts = rows.where("id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marked = rows.join(firsts, ["digest", "id"], "left")
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return marked.select("id", *flags, copy.alias("E"), *(F.col(quoted(f"kept {c}")).alias(c) for c in kept))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of five filters over ``documents``, by source, with the labels of good and toxic texts."""
    docs = with_failures(read_table(spark, data_dir, "documents"), kept=("source",))
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1)).alias("good"), F.max((F.col("toxic") == 1)).alias("toxic")
    )
    labelled = docs.join(labels, "id", "left")
    fails = {f: F.col(f) for f in "ABCDE"}
    return audit_filters(labelled, fails, F.coalesce("source", F.lit("")), F.col("good"), F.col("toxic"))
