"""Tell toxic text from ordinary text by how well a list of toxic words compresses it.

A zstandard dictionary is made for each kind of text from words that occur in
many different contexts there and hardly ever in the other kind.  (Counting
contexts, not documents, keeps repeated passages out.)  Ordinary text has next to
no words that toxic text lacks, so its dictionary is nearly empty and serves as
the baseline: in effect, the toxic words decide.  A text is cut into
windows, each is compressed with either dictionary, and the bytes that the
toxic one saves are the evidence.  Their threshold is calibrated on labelled
texts that the dictionaries were not made from.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from nodflow.llm.text import annotate
from nodflow.session import shared_root
from nodflow.sources.tables import read_table

WINDOW = 1024
#: Bytes of a dictionary; the words with most contexts are kept.
DICTIONARY_BYTES = 4096
#: Labelled documents of each kind that the model is fitted on.
TRAINING_ROWS = 2000
#: How many false alarms a missed toxic document weighs as much as.
MISS_COST = 4.0
MIN_CONTEXTS = 6
MIN_RATIO = 15

#: ASCII letters in lower case; other ASCII characters but digits become spaces.
PLAIN = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or 48 <= b < 58 or 97 <= b < 123 else 32 for b in range(256))


class ToxicityModel(NamedTuple):
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, float, float]


def _plain(text: str) -> bytes:
    """The words with two spaces on either side, which make one of four letters long enough for a match."""
    return b"  " + b"  ".join(text.encode().translate(PLAIN).split()) + b"  "


def _pairs(text: str) -> set[tuple[bytes, bytes]]:
    """The different places (by the word before) in which words stand."""
    words = text.encode().translate(PLAIN).split()
    return set(zip(words, words[1:]))


def _contexts(texts: Iterable[str]) -> Counter[bytes]:
    return Counter(word for _, word in set().union(*map(_pairs, texts)))


def _dictionary(of: Counter[bytes], other: Counter[bytes]) -> bytes:
    share = other.total() / max(1, of.total())
    return _joined(sorted((n, w) for w, n in of.items() if n >= MIN_CONTEXTS and len(w) > 3 and n * share > MIN_RATIO * (other[w] + 0.5)))


def _joined(typical: Sequence[tuple[int, bytes]]) -> bytes:
    """The dictionary of ascending (contexts, word) pairs."""
    return b"".join(b"  " + w + b"  " for _, w in typical)[-DICTIONARY_BYTES:].rjust(64, b"0")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Stores unmatched text as it is, so that lengths differ by matches with the dictionary alone."""
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=7, hash_log=14, chain_log=14, window_log=14,
        write_content_size=False, write_dict_id=False)
    held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)


class Scorer:
    """Evidence and score of single texts under one model."""

    def __init__(self, model: ToxicityModel) -> None:
        self.toxic, self.ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        self.weights = model.weights

    def evidence(self, text: str) -> tuple[float, float]:
        """Bytes that the toxic dictionary saves: in the best window, and on average in 1,000."""
        data = _plain(text or "")
        saved = [
            len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
            for window in (data[i : i + WINDOW] for i in range(0, len(data), WINDOW))
        ]
        return float(min(max(saved, default=0), 50)), min(1000 * sum(saved) / max(len(data), 200), 50.0)

    def score(self, text: str) -> float:
        best, mean = self.evidence(text)
        base, a, b = self.weights
        return float(1 / (1 + np.exp(-np.clip(base + a * best + b * mean, -30, 30))))


def fit_model(toxic: Sequence[str], ordinary: Sequence[str], share: float) -> ToxicityModel:
    """Make the dictionaries from half of the texts and calibrate on the rest; ``share``: how common toxic texts are."""
    mixed = random.Random(7)
    toxic, ordinary = mixed.sample(toxic, len(toxic)), mixed.sample(ordinary, len(ordinary))
    of_toxic, of_ordinary = (_contexts(t[: (len(t) + 1) // 2]) for t in (toxic, ordinary))
    model = ToxicityModel(_dictionary(of_toxic, of_ordinary), _dictionary(of_ordinary, of_toxic), (0.0, 0.0, 0.0))
    scorer = Scorer(model)
    return calibrated(model, *([scorer.evidence(t) for t in texts[(len(texts) + 1) // 2 :]] for texts in (toxic, ordinary)), share)


def calibrated(model: ToxicityModel, toxic: Sequence[tuple], ordinary: Sequence[tuple], share: float) -> ToxicityModel:
    """Weigh the evidence by a logistic regression; ``share`` is the weight of the toxic texts among all."""
    if not toxic or not ordinary:
        return model._replace(weights=(float(np.log((share + 1e-6) / (1 - share + 1e-6))), 0.0, 0.0))
    x = np.column_stack([np.ones(len(toxic) + len(ordinary)), np.array([*toxic, *ordinary])])
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    weight = np.where(y == 1, share / y.sum(), (1 - share) / (1 - y).sum()) * len(y)
    w = np.zeros(3)
    for _ in range(50):  # Newton's steps for a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.01 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    return model._replace(weights=tuple(map(float, w)))


def _find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = list(_pairs(text or ""))
            yield pa.RecordBatch.from_arrays(
                [pa.array([toxic] * len(found), pa.int32()), *(pa.array([p[k] for p in found], pa.binary()) for k in (0, 1))], ["toxic", "before", "word"])


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, miss_cost: float = MISS_COST) -> ToxicityModel:
    """Fit on at most ``rows`` documents of each kind, chosen by a hash of their id, and on their whole texts.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).  Of rows with the same id one is used.
    A missed toxic document counts as much as ``miss_cost`` false alarms.  Without labels of both kinds every text gets
    one and the same score.  Words and evidence are counted in tasks; only dictionary words and numbers come back.
    """
    shared_root(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    ranked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    chosen = F.broadcast(ranked[0].union(ranked[1]))  # twice `rows` pairs at most
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).alias("half")
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    sample = sample.select(half, "toxic", "text").repartition(32).checkpoint()

    pairs = sample.where("half = 0").select("toxic", "text").mapInArrow(_find_pairs, "toxic int, before binary, word binary")
    words = pairs.distinct().groupBy("word").agg(*(F.count_if(F.col("toxic") == k).alias(n) for k, n in ((1, "toxic"), (0, "ordinary")))).checkpoint()
    total = words.agg(F.sum("toxic"), F.sum("ordinary")).first()
    made = []
    for of, other, share in (("toxic", "ordinary", (total[1] or 0) / max(1, total[0] or 0)), ("ordinary", "toxic", (total[0] or 0) / max(1, total[1] or 0))):
        n = F.col(of)
        typical = words.where((n >= MIN_CONTEXTS) & (F.octet_length("word") > 3) & (n * share > MIN_RATIO * (F.col(other) + 0.5)))
        most = typical.orderBy(F.desc(of), F.desc("word")).limit(DICTIONARY_BYTES // 8).collect()  # words that can fit at all
        made.append(_joined([(r[of], bytes(r.word)) for r in reversed(most)]))
    model = ToxicityModel(*made, (0.0, 0.0, 0.0))

    def start():
        scorer = Scorer(model)
        return lambda texts: [pa.array([scorer.evidence(t) for t in texts.to_pylist()], pa.list_(pa.float64()))]

    found = annotate(sample.where("half = 1"), "text", ["toxic"], {"evidence": ArrayType(DoubleType())}, start).collect()
    toxic = miss_cost * counts.get(1, 0)
    return calibrated(model, *([r.evidence for r in found if r.toxic == k] for k in (1, 0)), toxic / max(1, toxic + counts.get(0, 0)))


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text", kept: list[str] | None = None) -> DataFrame:
    """Columns ``kept`` (all by default) and ``score``, 0 to 1, for the whole text of every row.

    NULL and empty texts get the score of a text without evidence.  An input
    column ``score`` is replaced.
    """

    def start():
        scorer = Scorer(model)
        return lambda texts: [pa.array([scorer.score(t) for t in texts.to_pylist()], pa.float64())]

    return annotate(docs, text, docs.columns if kept is None else kept, {"score": DoubleType()}, start)


def held_out(doc_id: Column | str, parts: int = 5) -> Column:
    """Whether a document is kept from training: one in ``parts``, by checksum of its id (NULL: yes)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0, F.lit(True))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    scored = score_documents(docs, model, kept=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
