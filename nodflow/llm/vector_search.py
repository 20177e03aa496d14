"""Nearest vectors by inner product: inverted lists, scanned dimension by dimension.

Vectors are dealt to lists by their nearest centroid, and a query looks at the
most promising lists.  Neighbouring lists share a shelf, which one task holds at
a time: a query brings its best score so far from list to list and returns one
short result for each shelf.

Vectors are held in a randomly rotated basis and read in blocks of columns.  After
each block the partial distance, scaled up to all dimensions, is a sound estimate
of the whole.  Once the candidates for which it isn't significantly too large are
few, the others are given up.  What is left at the end is scored exactly on the
original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from nodflow.llm.text import quoted
from nodflow.session import shared_root
from nodflow.sources.tables import read_table

#: Vectors for each list, on average.
LIST_SIZE = 1000
#: Vectors that centroids and the number of lists to probe are fitted on; each list needs ten of them.
SAMPLE_ROWS = 20_000
#: Share of the sample's true neighbours that the probed lists must hold.
COVERAGE = 0.98
#: Bytes of vectors (as doubles) on a shelf, and of queries that visit it together at most.
SHELF_BYTES = 1 << 25
#: Queries that are worth a task of their own.
FEWEST_QUERIES = 256
#: Queries and vectors compared in one matrix; bounds a task's intermediate arrays.
TILE_QUERIES, TILE_ROWS = 256, 4096
COLUMNS = 16
#: Standard errors by which an estimate must miss before a candidate is given up.
CONFIDENCE = 2.1
#: Share of candidates below which they are followed one by one.
FEW = 0.05


class Index(NamedTuple):
    """Lists lie side by side on one long board, cut into shelves; list ``i`` takes ``starts[i]`` to ``starts[i + 1]``."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int
    starts: np.ndarray

    def shelves(self) -> int:
        return int(np.ceil(self.starts[-1]))

    def shelves_of(self, number: int) -> np.ndarray:
        return np.arange(int(self.starts[number]), max(int(np.ceil(self.starts[number + 1])), int(self.starts[number]) + 1))

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """For each query whether it looks at each list."""
        places = np.argsort(np.argsort(-(queries @ self.centroids.T), axis=1, kind="stable"), axis=1)
        return places < self.probes


def fit_index(sample: np.ndarray, rows: int, k: int) -> Index:
    """Centroids by k-means, a random rotation, how many lists hold COVERAGE of the neighbours, and the shelves.

    The shares of the lists in the sample say how much room they take.
    """
    random = np.random.default_rng(11)
    width = sample.shape[1]
    rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
    lists = max(1, min(rows // LIST_SIZE, len(sample) // 10))
    centroids = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        near = nearest_list(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, sample)
        filled = np.bincount(near, minlength=lists)
        centroids = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], centroids)
    main_axis = np.linalg.svd(centroids - centroids.mean(0), full_matrices=False)[2][0]
    centroids = centroids[np.argsort(centroids @ main_axis)]  # so that neighbours tend to share a shelf
    near = nearest_list(sample, centroids)
    asked = sample[random.choice(len(sample), min(300, len(sample)), replace=False)]
    best = np.argsort(-(asked @ sample.T), axis=1)[:, 1 : k + 1]
    places = np.argsort(np.argsort(-(asked @ centroids.T), axis=1), axis=1)
    needed = np.take_along_axis(places, near[best], axis=1)
    probes = int(np.quantile(needed, COVERAGE, method="higher")) + 1 if needed.size else lists
    room = np.bincount(near, minlength=lists) / len(sample) * rows * width * 8 / SHELF_BYTES
    return Index(centroids, rotation, probes, np.concatenate([[0.0], np.cumsum(room)]))


def nearest_list(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * vectors @ centroids.T, axis=1)


def survivors(asked: np.ndarray, turned: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) of rotated vectors whose inner product may reach the query's floor."""
    width = turned.shape[1]
    squares = (asked**2).sum(1)[:, None] + (turned**2).sum(1)
    # An inner product of at least the floor means a squared distance of at most this:
    allowed = np.maximum(squares - 2 * floors[:, None], 0) + 1e-9 * squares
    partial = np.zeros_like(allowed)
    pairs = None
    for start in range(0, width, COLUMNS):
        q, v = asked[:, start : start + COLUMNS], turned[:, start : start + COLUMNS]
        done = min(start + COLUMNS, width)
        slack = (1 + CONFIDENCE / np.sqrt(done)) ** 2 * done / width if done < width else 1.0
        if pairs is None:
            partial += (q**2).sum(1)[:, None] + (v**2).sum(1) - 2 * q @ v.T
            stays = partial <= allowed * slack
            if done == width or np.count_nonzero(stays) < FEW * stays.size:
                pairs = np.nonzero(stays)
                partial, allowed = partial[pairs], allowed[pairs]
        else:
            partial = partial + ((q[pairs[0]] - v[pairs[1]]) ** 2).sum(1)
            stays = partial <= allowed * slack
            pairs, partial, allowed = (pairs[0][stays], pairs[1][stays]), partial[stays], allowed[stays]
    return pairs


def scan_shelf(asked: np.ndarray, vectors: np.ndarray, lists: np.ndarray, firsts: np.ndarray, index: Index, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a shelf for each query (ties: smaller ``firsts``), as arrays query, place and exact score."""
    probed = index.probed(asked)
    turned, asked_turned = vectors @ index.rotation, asked @ index.rotation
    order = np.argsort(lists, kind="stable")
    here, heads = np.unique(lists[order], return_index=True)
    tiles = [
        (number, rows[at : at + TILE_ROWS], who[i : i + TILE_QUERIES])
        for number, rows in zip(here, np.split(order, heads[1:]))
        for who in [np.flatnonzero(probed[:, number])]
        for at in range(0, len(rows), TILE_ROWS)
        for i in range(0, len(who), TILE_QUERIES)
    ]
    floors = np.full(len(asked), -np.inf)
    favourite = here[np.argmax(asked @ index.centroids[here].T, axis=1)]
    for number, rows, who in tiles:
        who = who[favourite[who] == number]
        if len(rows) >= k and len(who):
            products = np.partition(asked[who] @ vectors[rows].T, len(rows) - k, axis=1)[:, len(rows) - k]
            floors[who] = np.maximum(floors[who], products)
    query, place, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    for _, rows, who in tiles:
        q, at = survivors(asked_turned[who], turned[rows], floors[who])
        q, at = who[q], rows[at]
        query, place = np.concatenate([query, q]), np.concatenate([place, at])
        score = np.concatenate([score, *((asked[q[i : i + TILE_ROWS]] * vectors[at[i : i + TILE_ROWS]]).sum(1) for i in range(0, len(q), TILE_ROWS))])
        best = np.lexsort((firsts[place], -score, query))
        rank = np.arange(len(best)) - np.searchsorted(query[best], query[best])
        query, place, score = (column[best[rank < k]] for column in (query, place, score))
        last = rank[rank < k] == k - 1
        floors[query[last]] = np.maximum(floors[query[last]], score[last])
    return query, place, score


def usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, vector) whose vector takes part: no NULL, NaN or infinite component, not all zero.

    Vectors of floats stay floats, which are half as long and lose nothing.
    """
    column = F.col(quoted(vector))
    of = df.select(column).schema[0].dataType
    kind = "float" if isinstance(of, ArrayType) and isinstance(of.elementType, FloatType) else "double"
    components = F.transform(column.cast(f"array<{kind}>"), lambda x: x + F.lit(0.0).cast(kind))  # makes -0.0 equal 0.0
    rows = df.select(F.col(quoted(key)).cast("long").alias("id"), components.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def top(df: DataFrame, by: str, tie, n: int) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), tie))).where(F.col("rank") <= n)


def search(vectors: DataFrame, asked: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``asked``: query_id, rank, vec_id, score.

    Nearest first; equal scores go by the smaller id.  A row is no neighbour of
    the query with its own id.  Equal vectors are compared once, whatever their
    number, and each keeps the ids that can be among the nearest.  Repeated rows
    count once; fewer rows than ``k`` give all of them, and an empty table gives
    none.  Unusable vectors (see :func:`usable`) take no part, and vectors are
    compared with those of their own length.  Other columns are not read.
    """
    shared_root(vectors.sparkSession)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    held = usable(vectors, key, vector).dropDuplicates(["vector", "id"]).withColumn("_n", place).where(F.col("_n") <= k + 1)
    distinct = held.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()  # k + 1 ids at most
    queries = usable(asked, key, vector).dropDuplicates(["vector", "id"]).checkpoint()
    sizes = {r.n: r["count"] for r in distinct.groupBy(F.size("vector").alias("n")).count().collect()}
    found = [
        _search_length(distinct.where(F.size("vector") == n), rows, queries.where(F.size("vector") == n), k) for n, rows in sorted(sizes.items())
    ]
    nothing = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionAll, found) if found else nothing


def _search_length(distinct: DataFrame, rows: int, queries: DataFrame, k: int) -> DataFrame:
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toPandas()
    index = fit_index(np.stack(sample["vector"].to_numpy()).astype(float), rows, k)
    kind = np.float32 if isinstance(distinct.schema["vector"].dataType.elementType, FloatType) else np.float64

    def packed(all_: np.ndarray) -> list[bytes]:
        return [v.tobytes() for v in all_.astype(kind)]

    def unpacked(column: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(column), kind).reshape(len(column), -1).astype(float)

    def shelved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                all_ = np.stack(batch["vector"].to_numpy()).astype(float)
                lists = nearest_list(all_, index.centroids)
                at = index.starts[lists] + batch["part"].to_numpy() * (index.starts[lists + 1] - index.starts[lists])
                shelf = np.minimum(at.astype(int), index.shelves() - 1)
                yield pd.DataFrame({"shelf": shelf, "list": lists, "packed": packed(all_), "ids": batch["ids"]})

    def visiting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_list = [index.shelves_of(i) for i in range(len(index.centroids))]
        for batch in batches:
            if len(batch):
                all_ = np.stack(batch["vector"].to_numpy()).astype(float)
                shelves = [np.unique(np.concatenate([of_list[i] for i in np.flatnonzero(row)])) for row in index.probed(all_)]
                yield pd.DataFrame({"shelves": shelves, "packed": packed(all_), "query": batch["query"]})

    # A vector's place within its list is a hash, so that a list of any size spreads evenly over its shelves.
    part = (F.pmod(F.xxhash64(F.lit("part"), "vector"), F.lit(1 << 20)) / (1 << 20)).alias("part")
    stored = distinct.select("vector", "ids", part).mapInPandas(shelved, "shelf int, list int, packed binary, ids array<long>")
    one_each = queries.groupBy("vector").agg(F.min("id").alias("query"))
    visits = one_each.mapInPandas(visiting, "shelves array<int>, packed binary, query long")

    # Queries visit in groups: as many as memory allows, or fewer where cores would have nothing to do.
    count = one_each.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    groups = max(1, -(-count * index.centroids.shape[1] * 8 // SHELF_BYTES), min(count // FEWEST_QUERIES, -(-2 * cores // index.shelves())))
    left = visits.select(F.explode("shelves").alias("shelf"), F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("group"), "query", "packed")
    right = stored.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def compare(asked_part: pd.DataFrame, data_part: pd.DataFrame) -> pd.DataFrame:
        if not len(asked_part) or not len(data_part):
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        ids = data_part["ids"].to_numpy()
        firsts = np.array([i[0] for i in ids])
        query, at, score = scan_shelf(unpacked(asked_part["packed"]), unpacked(data_part["packed"]), data_part["list"].to_numpy(), firsts, index, k + 1)
        return pd.DataFrame({"query": asked_part["query"].to_numpy()[query], "ids": ids[at], "score": score})

    near = left.groupBy("shelf", "group").cogroup(right.groupBy("shelf", "group")).applyInPandas(compare, "query long, ids array<long>, score double")
    best = top(near, "query", F.col("ids")[0], k + 1).drop("rank").select("query", "score", F.explode("ids").alias("vec_id"))
    best = top(best, "query", F.col("vec_id"), k + 1).drop("rank")
    twins = queries.join(one_each, "vector").select("query", F.col("id").alias("query_id"))
    every = twins.join(best, "query").where("query_id <> vec_id")
    return top(every, "query_id", F.col("vec_id"), k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
