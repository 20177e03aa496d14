"""Exact discrete quantiles per group, computed without gathering a group in one task.

A group's values are first counted per distinct value (map-side combined,
so repeated values cost nothing), then range-partitioned by (group, value).
Each range partition holds a contiguous slice of every group it touches, so
running counts are computed inside the partition and shifted by the counts
of the slices before it.  The only per-group state outside the partitions is
one offset row per (group, partition) pair, which is checked in size before
it is broadcast.  No task ever holds more than one range partition, however
large a group or however many distinct values it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodflow.operators.ranking import range_slices, with_slice_offsets


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[tuple[str, float]],
    count_name: str = "n",
    max_offset_rows: int = 1_000_000,
) -> DataFrame:
    """Per ``group``: the row count and, per (name, q), the smallest ``value`` with at least q * n values at or below it.

    NULL values are ignored (filter them first to count only valued rows).
    The result is always a value that occurs in the group, never an
    interpolation.  ``max_offset_rows`` bounds the (group, partition) offset
    table that is broadcast; beyond it the offsets are joined by shuffle.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = range_slices(counts, group, [F.col(value)])
    placed = with_slice_offsets(ranged, group, F.col("_c"), max_offset_rows)
    running = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.select(group, value, "_n", (F.sum("_c").over(running) + F.col("_before")).alias("_cum"))
    aggs = [F.max("_n").alias(count_name)]
    for name, q in quantiles:
        reached = F.col("_cum") >= F.col("_n") * F.lit(Decimal(str(q)))
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return ranked.groupBy(group).agg(*aggs)
