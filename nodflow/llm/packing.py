"""Pack documents of like length into batches with little padding.

Every batch is padded to the length of its bucket.  The bucket lengths come
from dynamic programming over the histogram of all lengths and are those that
need the least padding.  Inside each bucket, batches are filled up to a
budget of padded tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from nodflow.llm.byte_pairs import encode_texts, encoder_of, read_specification
from nodflow.llm.text import annotate
from nodflow.session import shared_root
from nodflow.sources.tables import read_table

BUCKETS = 16
TOKEN_BUDGET = 65_536
#: Candidate bucket lengths: multiples of STEP, farther apart (about 1 %) for long documents.
STEP = 8
#: Documents of a bucket whose batches are formed by one task.
SLICE_ROWS = 200_000


def _counter(specification: str):
    def start():
        encoder = encoder_of(specification)
        return lambda texts: [pc.list_value_length(encode_texts(texts, encoder)).cast(pa.int64())]

    return start


def candidate_lengths(longest: int) -> np.ndarray:
    """Ascending candidates, the last at least ``longest``; about a hundred more for each time longest grows by e."""
    ends = [STEP]
    while ends[-1] < longest:
        ends.append(ends[-1] + max(STEP, ends[-1] // 100 // STEP * STEP))
    return np.array(ends, np.int64)


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``lengths`` such that padding each document up is cheapest."""
    n = len(lengths)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = np.concatenate([[0.0], before[1:] * lengths])  # one bucket for all
    cuts = []
    for _ in range(min(buckets, n) - 1):
        # total[i, j]: the best for the first i lengths, then one bucket from i to j
        total = cost[:n, None] + lengths[None, :] * (before[None, 1:] - before[:n, None])
        total[np.tril_indices(n, -1)] = np.inf
        start = total.argmin(axis=0)
        cuts.append(start)
        cost = np.concatenate([[0.0], total[start, np.arange(n)]])
    ends, j = [], n - 1
    for start in [*reversed(cuts), np.zeros(n, int)]:
        ends.append(int(lengths[j]))
        j = int(start[j]) - 1
        if j < 0:
            break
    return sorted(ends)


def pack(lengths: DataFrame, length: str = "n_tokens", buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Add ``bucket_length`` and ``batch`` (bucket, slice and number, as text) to every row.

    A batch has at most ``budget`` padded tokens, or one document that is
    longer.  Rows with length 0 or NULL go to the shortest bucket.  Every
    row is packed; repeated rows are packed each on its own.
    """
    shared_root(lengths.sparkSession)
    held = lengths.select(*(c for c in lengths.columns if c.lower() not in ("bucket_length", "batch"))).checkpoint()
    size = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(1))
    longest = held.agg(F.max(size)).first()[0]
    if longest is None:
        return held.withColumns({"bucket_length": F.lit(0).cast("long"), "batch": F.lit("")})
    ends = candidate_lengths(longest)

    def up(candidates: Sequence[int]):
        """The first candidate that is long enough."""
        return F.get(F.filter(F.lit([int(e) for e in candidates]), lambda e: e >= size), F.lit(0)).cast("long")

    sizes = held.groupBy(up(ends).alias("end")).count().collect()  # a row for each candidate at most
    counts = np.zeros(len(ends), np.int64)
    for row in sizes:
        counts[np.searchsorted(ends, row.end)] = row["count"]
    used = np.flatnonzero(counts)
    chosen = best_lengths(ends[used], counts[used], buckets)
    rows = {end: int(counts[(ends > low) & (ends <= end)].sum()) for low, end in zip([0, *chosen], chosen)}

    slices = F.element_at(F.create_map(*(F.lit(x) for e in chosen for x in (e, -(-rows[e] // SLICE_ROWS)))), F.col("bucket_length").cast("int"))
    dealt = held.withColumn("bucket_length", up(chosen)).withColumn("_id", F.monotonically_increasing_id())
    dealt = dealt.withColumn("_slice", F.pmod(F.xxhash64("_id"), slices))
    place = F.row_number().over(Window.partitionBy("bucket_length", "_slice").orderBy("_id")) - 1
    each = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket_length")))
    batch = F.concat_ws("-", "bucket_length", "_slice", F.floor(place / each))
    return dealt.withColumn("batch", batch).drop("_id", "_slice")


def pack_documents(docs: DataFrame, text: str = "text", kept: Sequence[str] = ("doc_id",), specification: str | None = None) -> DataFrame:
    """Columns ``kept``, ``n_tokens`` and the bucket and batch of every document.

    Tokens are those of the ``byte_pairs`` vocabulary in ``specification`` (by default the one in TOKENIZER_DIR).
    Kept columns named like a result are replaced.
    """
    return pack(annotate(docs, text, list(kept), {"n_tokens": LongType()}, _counter(specification or read_specification())))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with its bucket and batch."""
    return pack_documents(read_table(spark, data_dir, "documents"))
