"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodflow.session import shared_root

#: Largest side that is sent to every executor.
MAX_BROADCAST_BYTES = 64 << 20


def join_small(big: DataFrame, small: DataFrame, on, how: str, max_rows: int) -> DataFrame:
    """Join ``big`` with a side expected to be small, broadcasting it only after counting it.

    The small side is checkpointed to the session's shared checkpoint folder
    (computed once, no lineage back to the big input if an executor is
    lost), measured, and broadcast when it holds at most ``max_rows`` rows and
    MAX_BROADCAST_BYTES; otherwise the join is left to the planner (a shuffle join that adaptive
    execution can split when a key is skewed).
    """
    shared_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in small.dtypes if kind == "string"]
    width = sum(texts, F.lit(16 * len(small.columns)))
    rows, size = small.agg(F.count(F.lit(1)), F.sum(width.cast("long"))).first()
    if rows <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES:
        small = F.broadcast(small)
    return big.join(small, on, how)
