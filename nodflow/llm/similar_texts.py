"""Texts whose sets of word sequences are nearly equal (Jaccard similarity), by parity sketches.

A text's shingles (sequences of words) are dealt to parts by hash, and the hashes in a
part are joined by exclusive or.  A shingle that only one of two texts has
changes one part at most, so the number of parts that differ is a lower bound
of how many shingles differ.  Two similar texts can differ in ``t`` shingles
at most; with ``t + m`` parts they agree in ``m`` or more.  Texts of like size
are therefore joined on equal parts, after each text has put aside its
``m - 1`` commonest ones: blank parts and parts of widespread passages.

Texts with the same set are one node from the start.  First each node is
compared with the most typical one that shares a part, which joins groups of
copies with few comparisons; then nodes that share a part but are still in
different components are compared with each other.  All comparisons are made on the
whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from nodflow.llm.components import connected
from nodflow.llm.text import FOLDED_BYTES, annotate, mix, quoted, span_hashes, text_slices, words_of
from nodflow.session import shared_root
from nodflow.sources.tables import read_table

#: Nodes (16 bytes each) that are broadcast at most; more are joined by a shuffle.
BROADCAST_NODES = 1_000_000
#: Length of the sketches that rule out pairs before their sets are read.
BITS = 512


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each text's distinct shingles, by text.

    Words are compared with A-Z in lower case.  A text with fewer words than a
    shingle has its whole sequence as the only one; a text without words none.
    """
    starts, ends, of = words_of(data, offsets)
    tokens = span_hashes(data, starts, ends, FOLDED_BYTES)
    counts = np.bincount(of, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    left = (first + counts)[of] - np.arange(len(of))  # words from here to the text's end
    at = np.flatnonzero((left >= words) | ((counts[of] < words) & (left == counts[of])))
    length = np.minimum(left[at], words)
    hashes = np.zeros(len(at), np.uint64)
    for k in range(words):
        more = k < length
        hashes[more] = mix(hashes[more] + tokens[at[more] + k])
    of = of[at]
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return of[new], hashes[new]


def nodes_of(of: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and fingerprint of each text's set."""
    sizes = np.bincount(of, minlength=texts)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
    ends = np.cumsum(sizes)
    return sizes, mix(running[ends] - running[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def parity_bits(of: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """A sketch of BITS for each text in which every shingle flips one.

    Two sketches differ in no more bits than the sets in shingles.
    """
    sketch = np.zeros(texts * BITS // 64, np.uint64)
    bit = hashes % np.uint64(BITS)
    np.bitwise_xor.at(sketch, of * (BITS // 64) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return sketch.view(np.int64)


def bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower size bounds of the bands, and for each its number of parts and how many of them similar texts share."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    above = np.array([*edges[1:], edges[-1] * 3 // 2 + 1])
    differ = (100 - percent) * 2 * (above - 1) // (100 + percent)
    shared = 2 + differ // 6
    return np.array(edges), differ + shared, shared


def sketch_rows(of: np.ndarray, hashes: np.ndarray, texts: int, percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows (part, node, band, spare): the parts of each distinct set, in its own band and, if it can have a partner there, the next."""
    sizes, nodes = nodes_of(of, hashes, texts)
    edges, parts, shared = bands(percent, int(sizes.max(initial=1)) * 2)
    own = np.searchsorted(edges, sizes, side="right") - 1
    chosen = np.zeros(texts, bool)
    chosen[np.unique(nodes, return_index=True)[1]] = True
    partner = sizes * 100 // percent
    chosen &= (100 - percent) * (sizes + partner) >= 100 + percent  # else only equal sets are similar
    for step in (0, 1):
        band = own + step
        if step:
            chosen = chosen & (partner >= edges[band])
        width = np.where(chosen, parts[band], 0)
        ends = np.cumsum(width)
        if not len(ends) or not ends[-1]:
            continue
        mine = chosen[of]
        h, t = hashes[mine], of[mine]
        place = (ends - width)[t] + ((h >> np.uint64(33)) % width[t].astype(np.uint64)).astype(np.int64)
        sketch = np.zeros(ends[-1], np.uint64)
        order = np.argsort(place, kind="stable")
        firsts = np.flatnonzero(np.diff(place[order], prepend=-1))
        sketch[place[order][firsts]] = np.bitwise_xor.reduceat(mix(h[order] + np.uint64(1)), firsts)
        text = np.repeat(np.arange(texts), width)
        number = np.arange(ends[-1]) - (ends - width)[text]
        salt = mix((band[text] * 1_000_003 + number).astype(np.uint64) + np.uint64(77))
        yield mix(sketch + salt).view(np.int64), nodes[text], band[text].astype(np.int32), (shared[band[text]] - 1).astype(np.int32)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose sets are similar."""
    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = with_a.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    common, total = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return both.where((100 + percent) * common >= percent * total).select("a", "b")


def similar_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """For each row its key, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets of distinct shingles have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the smallest
    key reachable over links, the row's own included.  NULL, empty and blank
    texts are linked with nothing.  Rows with a NULL key get a NULL component
    unless their text is linked with others.
    """
    spark = docs.sparkSession
    shared_root(spark)
    rows = docs.select(F.col(quoted(key)).alias("doc_id"), F.col(quoted(text)).cast("string").alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("text"))  # finds a text again where the key is NULL

    def measure():
        def run(texts: pa.Array) -> list[pa.Array]:
            sizes, nodes, bits = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, _, data, offsets in text_slices(texts):
                sets = shingle_sets(data, offsets, words)
                size, node = nodes_of(*sets, len(offsets) - 1)
                sizes.append(size), nodes.append(node), bits.append(parity_bits(*sets, len(offsets) - 1))
            ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * (BITS // 64), pa.int32())
            return [*(pa.array(np.concatenate(x)) for x in (sizes, nodes)), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(bits)))]

        return run

    def collect():
        def run(texts: pa.Array) -> list[pa.Array]:
            nodes, lengths, values = [], [], []
            for _, _, data, offsets in text_slices(texts):
                of, hashes = shingle_sets(data, offsets, words)
                sizes, found = nodes_of(of, hashes, len(offsets) - 1)
                nodes.append(found), lengths.append(sizes), values.append(hashes.view(np.int64))
            if not nodes:
                return [pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64()))]
            ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
            return [pa.array(np.concatenate(nodes)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))]

        return run

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                for columns in sketch_rows(*shingle_sets(data, offsets, words), len(offsets) - 1, percent):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "node", "band", "spare"])

    measured = annotate(rows, "text", ["doc_id", "mark"], {"n_shingles": LongType(), "node": LongType(), "bits": ArrayType(LongType())}, measure).checkpoint()
    parts = rows.select("text").mapInArrow(sketch, "part long, node long, band int, spare int")
    same = Window.partitionBy("part")
    shared = parts.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same), "n": F.count("*").over(same)})
    shared = shared.where("low < high").select("part", "node", "band", "spare", "n").distinct()
    of_node = Window.partitionBy("node", "band")
    common = F.row_number().over(of_node.orderBy(F.desc("n"), "part"))
    shared = shared.withColumns({"place": common, "weight": F.sum("n").over(of_node)})
    kept = shared.where("place > spare").select("part", "node", "weight").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct().checkpoint()
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        # One text for each node is read again for its set.
        wanted = measured.join(wanted, "node", "left_semi").groupBy("node").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.col("mark").alias("of"))).alias("row")).select("row.id", "row.of").checkpoint()
        held = F.broadcast(wanted) if wanted.count() <= BROADCAST_NODES else wanted
        again = rows.join(held, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("of")), "left_semi")
        sets = annotate(again, "text", [], {"node": LongType(), "shingles": ArrayType(LongType())}, collect).dropDuplicates(["node"])
        return similar_pairs(pairs, sets, percent)

    # The original of many copies has the commonest parts, so it is the one that they are compared with.
    centre = F.max(F.struct("weight", "node")).over(same)["node"]
    near = kept.withColumn("centre", centre).where("centre <> node").select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b"))
    first = linked(near).checkpoint()
    stars = connected(first)
    placed = kept.join(stars.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    mixed = placed.withColumns({"low": F.min("root").over(same), "high": F.max("root").over(same)}).where("low < high")
    mixed = mixed.select("part", "node", "root").checkpoint()
    # The join itself holds two sketches against each other: too many differing bits rule a pair out.
    sketches = measured.select("node", F.col("n_shingles").alias("size"), "bits").dropDuplicates(["node"])
    one = mixed.join(sketches, "node").checkpoint()
    two = one.select("part", *(F.col(c).alias(f"{c}_b") for c in ("node", "root", "size", "bits")))
    apart_bits = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(BITS // 64)), F.lit(0))
    able = apart_bits * (100 + percent) <= (100 - percent) * (F.col("size") + F.col("size_b"))
    apart = one.join(two, (one.part == two.part) & (F.col("node") < F.col("node_b")) & (F.col("root") != F.col("root_b")) & able)
    # Like texts share many parts; each pair goes on once.
    apart = apart.select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()
    roots = connected(first.union(linked(apart.join(near, ["a", "b"], "left_anti"))))

    placed = measured.join(roots.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = placed.join(smallest, "root", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(F.col("doc_id").alias(key), "n_shingles", component.alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar rows of ``documents``: four-word shingles, similarity 0.85."""
    return similar_texts(read_table(spark, data_dir, "documents"), words=4, percent=85)
