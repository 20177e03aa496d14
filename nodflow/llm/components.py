"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodflow.session import shared_root


def connected(links: DataFrame) -> DataFrame:
    """From links (a, b) the table (a, b): every linked node but the smallest of its component, with that smallest one.

    Each round points the neighbours of every node at the smallest of them,
    first the larger neighbours, then the smaller ones, until only stars are
    left.  The number of rounds grows with the logarithm of a component's size.
    """
    shared_root(links.sparkSession)

    def lowest(df: DataFrame) -> DataFrame:
        return df.withColumn("low", F.least("a", F.min("b").over(Window.partitionBy("a"))))

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = lowest(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        edges = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = lowest(edges)
        edges = down.select("a", F.col("low").alias("b")).union(down.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
