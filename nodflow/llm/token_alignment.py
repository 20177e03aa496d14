"""Which tokens of two tokenizers cover the same text, and which pairs go together most often.

The tokens of both are intervals over the text's bytes.  Sorted by start, a new
group begins where a start reaches the furthest end so far; there both
tokenizers have a boundary.  Within a group every token of one is linked
with every token of the other.  How many documents link a pair is counted over all
documents, and each document's links are rated by these counts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from nodflow.llm.byte_pairs import byte_letters
from nodflow.llm.merges import spans
from nodflow.llm.sentence_pieces import codec_of, read_model
from nodflow.llm.text import annotate, joined, sha256_of
from nodflow.operators.joins import join_small
from nodflow.session import run_folder
from nodflow.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
#: How the byte-level vocabulary splits a text: contractions, letters, digits, symbols, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Links of a group up to which all are written out; beyond it, distinct ones are multiplied.
WIDE_GROUP = 1024


class Alignment(NamedTuple):
    """Tokens of a batch of texts: ids, the group of each (numbered through the batch), and each text's bounds."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval; intervals that overlap, directly or through others, share one."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    return groups


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a piece vocabulary (B), and aligns the tokens."""

    def __init__(self, specification: str, model: bytes) -> None:
        spec = json.loads(specification)["model"]
        letters = {c: b for b, c in byte_letters().items()}
        special = {t["content"] for t in json.loads(specification)["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["vocab"].items() if token not in special}
        for i, m in enumerate(spec["merges"]):
            left, right = m if isinstance(m, list) else m.split(" ")
            if spec["vocab"][left + right] != 256 + i:
                raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = codec_of(model)
        spelled = dict.fromkeys(range(max(ranks.values()) + 1), b"") | {i: t for t, i in ranks.items()}
        self.a_bytes, self.b_bytes = pa.array(spelled.values(), pa.large_binary()), self.b.spelled
        self.a_sizes, self.b_sizes = (pc.binary_length(t).to_numpy().astype(np.int64) for t in (self.a_bytes, self.b_bytes))
        # Ids as text, each followed by what stands behind it within and at the end of its side of a group.
        decimals = [[b"%d%s" % (i, mark) for i in range(n) for mark in marks] for n, marks in ((len(self.a_bytes), (b",", b"|")), (len(self.b_bytes), (b",", b";")))]
        self.decimals = pa.array(decimals[0] + decimals[1], pa.large_binary())

    def _a(self, texts: list[str]) -> pa.LargeListArray:
        ids = [self.a.encode_to_numpy(t, disallowed_special=()) if t else np.zeros(0, np.uint32) for t in texts]
        bounds = np.cumsum([0, *map(len, ids)])
        return pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)))

    def align(self, texts: pa.Array) -> Alignment:
        """NULL and empty texts have no tokens, nor those that the tokens of A or B don't spell exactly."""
        texts = texts.cast(pa.large_string()).fill_null("")
        spaced = [" " + t if t else "" for t in texts.to_pylist()]
        a, b = self._a(spaced), self.b.encode(texts)
        expected = pa.array(spaced, pa.large_string()).cast(pa.large_binary())
        exact = pc.and_(pc.equal(joined(a, self.a_bytes), expected), pc.equal(joined(b, self.b_bytes), expected)).to_numpy(zero_copy_only=False)
        sides = []
        for ids, sizes in ((a, self.a_sizes), (b, self.b_sizes)):
            flat, counts = ids.flatten().to_numpy(), np.diff(ids.offsets)
            kept = np.repeat(exact, counts) & (sizes[flat] > 0)  # the end id spells nothing
            text = np.repeat(np.arange(len(texts)), counts)[kept]
            sides.append((flat[kept], np.searchsorted(text, np.arange(len(texts) + 1)), np.cumsum(sizes[flat[kept]])))
        (a, a_bounds, a_ends), (b, b_bounds, b_ends) = sides
        ends = np.concatenate([a_ends, b_ends])
        groups = coalesce(ends - np.concatenate([self.a_sizes[a], self.b_sizes[b]]), ends)
        return Alignment(a, b, groups[: len(a)], groups[len(a) :], a_bounds, b_bounds)

    def spell(self, found: Alignment) -> list[bytes]:
        """Each text's groups as decimal ids: ``a1,a2|b1;a3|b2,b3``."""
        a_last, b_last = (np.diff(g, append=-1) != 0 for g in (found.a_group, found.b_group))
        groups = found.a_group[-1] + 1 if len(found.a) else 0
        before = np.concatenate([[0], np.cumsum(np.bincount(found.b_group, minlength=groups))])
        upto = np.cumsum(np.bincount(found.a_group, minlength=groups))
        parts = np.empty(len(found.a) + len(found.b), np.int64)
        parts[np.arange(len(found.a)) + before[found.a_group]] = 2 * found.a + a_last
        parts[np.arange(len(found.b)) + upto[found.b_group]] = 2 * (len(self.a_bytes) + found.b) + b_last
        rows = pa.LargeListArray.from_arrays(pa.array(found.a_bounds + found.b_bounds), pa.array(parts))
        return [t[:-1] for t in joined(rows, self.decimals).to_pylist()]


def links_of(found: Alignment, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair (A id * b_size + B id) and number of each text's distinct links, by text."""
    groups = found.a_group[-1] + 1 if len(found.a) else 0
    a_count, b_count = (np.bincount(g, minlength=groups) for g in (found.a_group, found.b_group))
    b_first = np.cumsum(b_count) - b_count
    text = np.searchsorted(found.a_bounds, np.arange(len(found.a)), side="right") - 1
    narrow = (a_count * b_count <= WIDE_GROUP)[found.a_group]
    group = found.a_group[narrow]
    with_b = found.b[spans(b_first[group], b_count[group])]
    keys = [np.repeat((text[narrow] << 32) + found.a[narrow].astype(np.int64) * b_size, b_count[group]) + with_b]
    times = [np.ones(len(keys[0]), np.int64)]
    a_first = np.cumsum(a_count) - a_count
    for g in np.flatnonzero(a_count * b_count > WIDE_GROUP):
        a, a_times = np.unique(found.a[a_first[g] : a_first[g] + a_count[g]], return_counts=True)
        b, b_times = np.unique(found.b[b_first[g] : b_first[g] + b_count[g]], return_counts=True)
        keys.append(((text[a_first[g]] << 32) + (a.astype(np.int64) * b_size)[:, None] + b).ravel())
        times.append(np.outer(a_times, b_times).ravel())
    keys, times = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(keys)
    firsts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    keys = keys[order][firsts]
    return keys >> 32, keys & 0xFFFFFFFF, np.add.reduceat(times[order], firsts) if len(firsts) else times


@lru_cache(maxsize=2)
def aligner_of(specification: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(specification, model)


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level vocabulary's text and the piece model's bytes; the folder is TOKENIZER_DIR unless given."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as f:
        return f.read(), read_model(folder)


def _per_text(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def align_documents(docs: DataFrame, specification: str, model: bytes, text: str = "text", kept: Sequence[str] | None = None) -> DataFrame:
    """Columns ``kept`` (all by default) with each row's tokens: ``a_ids``, ``b_ids`` and the group of each token.

    ``a_groups`` and ``b_groups`` count a text's groups from 0.  A NULL or empty text has no tokens, nor has one that
    the tokens don't spell exactly (one with U+2581, which pieces write for a space).  Rows are independent,
    repeated ones included; input columns named like a result are replaced.
    """

    def start():
        aligner = aligner_of(specification, model)

        def run(texts: pa.Array) -> list[pa.Array]:
            found = aligner.align(texts)
            out = [_per_text(ids, bounds, pa.int32()) for ids, bounds in ((found.a, found.a_bounds), (found.b, found.b_bounds))]
            for groups, bounds in ((found.a_group, found.a_bounds), (found.b_group, found.b_bounds)):
                first = groups[np.minimum(bounds[:-1], max(len(groups) - 1, 0))] if len(groups) else np.zeros(len(texts), np.int64)
                out.append(_per_text(groups - np.repeat(first, np.diff(bounds)), bounds, pa.int32()))
            return out

        return run

    found = dict.fromkeys(("a_ids", "b_ids", "a_groups", "b_groups"), ArrayType(IntegerType()))
    return annotate(docs, text, list(docs.columns if kept is None else kept), found, start)


def link_documents(docs: DataFrame, specification: str, model: bytes, text: str = "text", kept: Sequence[str] | None = None) -> DataFrame:
    """As align_documents, in short: numbers of tokens, groups and links, a digest of the groups, and distinct links.

    ``pairs`` holds each linked pair once, as A id * (size of B) + B id, and ``times`` how many links it has.
    ``groups_sha256`` is the digest of ``a1,a2|b1;a3|b2,b3`` (ids in order), '' for a row without tokens.
    """

    def start():
        aligner = aligner_of(specification, model)

        def run(texts: pa.Array) -> list[pa.Array]:
            found = aligner.align(texts)
            of, pairs, times = links_of(found, aligner.b.size)
            bounds = np.searchsorted(of, np.arange(len(texts) + 1))
            total = np.concatenate([[0], np.cumsum(times)])[bounds]
            group_of = np.append(found.a_group, found.a_group[-1:] + 1)
            groups = np.diff(group_of[found.a_bounds]) if len(found.a) else np.zeros(len(texts), np.int64)
            spelled = aligner.spell(found)
            digests = pc.if_else(pa.array([bool(s) for s in spelled], pa.bool_()), sha256_of(spelled), "")
            return [
                *(pa.array(n, pa.int64()) for n in (np.diff(found.a_bounds), np.diff(found.b_bounds), groups, np.diff(total))),
                digests, _per_text(pairs, bounds, pa.int64()), _per_text(times, bounds, pa.int64()),
            ]

        return run

    found = dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), LongType())
    found |= {"groups_sha256": StringType(), "pairs": ArrayType(LongType()), "times": ArrayType(LongType())}
    return annotate(docs, text, list(docs.columns if kept is None else kept), found, start)


def pair_counts(linked: DataFrame, b_size: int) -> DataFrame:
    """How many rows of a link_documents table link each pair, and whether no pair of the same A id has more.

    There are at most as many pairs as the vocabularies allow, and at most ``b_size`` for an A id.
    """
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    a_id = F.floor(F.col("pair") / b_size)
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy(a_id)))


def rate_links(linked: DataFrame, b_size: int, max_pairs: int = 1_000_000) -> DataFrame:
    """A stored link_documents table with ``n_best`` and ``count_sum`` in place of its links.

    ``count_sum`` adds up the pair_counts of all links; ``n_best`` counts the links whose pair is its A id's most
    frequent one.  ``linked`` needs a column ``row`` that tells its rows apart.  The counts
    are broadcast if they are small, and joined by a shuffle otherwise.
    """
    links = linked.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    rated = join_small(links, pair_counts(linked, b_size), "pair", "inner", max_pairs)
    sums = rated.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    return linked.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of the two vocabularies' tokens over every text of ``documents``, rated by corpus-wide counts."""
    specification, model = read_vocabularies()
    path = run_folder(spark, "links")
    links = link_documents(read_table(spark, data_dir, "documents"), specification, model, kept=["doc_id"])
    links.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rated = rate_links(spark.read.parquet(path), codec_of(model).size)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
