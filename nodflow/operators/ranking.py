"""Positions within groups, computed without gathering a group in one task.

Rows are range-partitioned by (group, order), so each range partition holds
a contiguous slice of every group it touches.  A row's position is its
position inside its slice plus the weight of the group's earlier slices.
The only per-group state outside the partitions is one offset row per
(group, partition) pair, which is checked in size before it is broadcast.
No task ever holds more than one range partition, however large a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodflow.operators.joins import join_small
from nodflow.session import shared_root


def range_slices(df: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """``df`` range-partitioned by (group, order), each row tagged with its partition as ``_part``.

    Stored in the shared checkpoint folder, so the partition numbers stay
    fixed for every later read and lineage ends here.
    """
    shared_root(df.sparkSession)
    return (
        df.repartitionByRange(F.col(group), *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def with_slice_offsets(
    ranged: DataFrame,
    group: str,
    weight: Column,
    max_offset_rows: int = 1_000_000,
    group_totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``ranged`` (from ``range_slices``) with ``_before``, the weight of its group's earlier slices, and ``_n``, the group's total weight.

    ``group_totals`` adds, per output name, the sum of a column over the
    whole group, taken from the same offset table.  The offset table has one
    row per (group, partition) pair; it is broadcast when it holds at most
    ``max_offset_rows`` rows and joined by shuffle otherwise.
    """
    totals = dict(group_totals or {})
    slices = ranged.groupBy(group, "_part").agg(
        F.sum(weight).alias("_t"), *[F.sum(c).alias(f"_t_{n}") for n, c in totals.items()]
    )
    in_group = Window.partitionBy(group)
    earlier = in_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col(group).alias("_g"),
        F.col("_part").alias("_p"),
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_t").over(in_group).alias("_n"),
        *[F.sum(f"_t_{n}").over(in_group).alias(n) for n in totals],
    )
    on = F.col(group).eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p"))
    return join_small(ranged, offsets, on, "inner", max_offset_rows).drop("_g", "_p")


def rank_within(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    name: str = "rank",
    max_offset_rows: int = 1_000_000,
    group_totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``df`` with ``name``: each row's 1-based position within its ``group`` in ``order``.

    Positions are distinct within a group; ``order`` should be total within
    a group (end it with a key) so that they are also deterministic.
    ``group_totals`` adds group-wide sums as in ``with_slice_offsets``.
    """
    totals = dict(group_totals or {})
    ranged = range_slices(df, group, order)
    placed = with_slice_offsets(ranged, group, F.lit(1), max_offset_rows, totals)
    in_slice = Window.partitionBy(group, "_part").orderBy(*order)
    position = (F.row_number().over(in_slice) + F.col("_before")).cast("int")
    return placed.select(*df.columns, *totals, position.alias(name))
