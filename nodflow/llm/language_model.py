"""A word-pair language model with interpolated, modified Kneser-Ney smoothing.

Tasks count the word pairs of their texts and send them, packed as arrays of
hashes, to the shard of the pair's first word.  Shards are merged into sorted
arrays in the session's shared folder.  To score texts, workers map these
files into memory and look hashes up by binary search, so that a model larger
than a worker's memory can be used.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from nodflow.llm.text import FOLDED_BYTES, annotate, mix, quoted, span_hashes, text_slices, words_of
from nodflow.session import run_folder
from nodflow.sources.tables import read_table

#: Text bytes whose pairs one shard gathers, on average.
SHARD_BYTES = 12 << 20
#: Pairs that a counting task holds before it packs them.
HELD_PAIRS = 2_000_000
START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
_LOW = np.uint64((1 << 40) - 1)
PACKED = "shard int, a binary, b binary, c binary, d binary, note string"


class Model(NamedTuple):
    """Files of each kind by shard, discounts of pairs and of words, and the corpus's totals."""

    pairs: list[str]
    contexts: list[str]
    words: list[str]
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    tokens: int
    vocabulary: int
    distinct_pairs: int
    word_classes: tuple[int, int, int]


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each token (the words, then one end for each text), of the one before it, and its text."""
    starts, ends, of = words_of(data, offsets)
    last = np.searchsorted(of, np.arange(len(offsets) - 1), side="right")
    tokens = np.insert(span_hashes(data, starts, ends, FOLDED_BYTES), last, END)
    of = np.insert(of, last, np.arange(len(offsets) - 1))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.flatnonzero(np.diff(of, prepend=-1))] = START
    return tokens, before, of


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A pair's key: it sorts by the first word, whose leading bits also choose the shard."""
    return (before & ~_LOW) | (mix(mix(before) + tokens) & _LOW)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)).astype(np.int64)


def grouped(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def summed(firsts: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    return [np.add.reduceat(c.astype(np.int64), firsts) if len(firsts) else np.zeros(0, np.int64) for c in counts]


def _merge_pairs(before: np.ndarray, tokens: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = pair_keys(before, tokens)
    order = np.argsort(keys)
    firsts = grouped(keys[order])
    at = order[firsts]
    return before[at], tokens[at], summed(firsts, n[order])[0]


def _rows(rows: list[tuple]) -> pa.Table:
    types = [pa.int32(), *[pa.binary()] * 4, pa.string()]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["shard", "a", "b", "c", "d", "note"])


def _packed(shard: int, *arrays: np.ndarray) -> tuple:
    return shard, *(a.tobytes() for a in arrays), *[None] * (4 - len(arrays)), None


def _arrays(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in table[column].to_pylist()])


def _count(shards: int):
    """Pack the pairs of a task's texts by shard: first words with run lengths, second words, counts."""
    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        before, tokens = (np.concatenate(x) for x in zip(*held))
        before, tokens, n = _merge_pairs(before, tokens, np.ones(len(before), np.uint32))
        order = np.argsort(before, kind="stable")
        before, tokens, n = before[order], tokens[order], n[order].astype(np.uint32)
        edges = np.searchsorted(shard_of(before, shards), np.arange(shards + 1))
        for k in np.flatnonzero(np.diff(edges)):
            part = slice(edges[k], edges[k + 1])
            firsts = grouped(before[part])
            runs = np.diff(firsts, append=edges[k + 1] - edges[k]).astype(np.uint32)
            yield from _rows([_packed(int(k), before[part][firsts], runs, tokens[part], n[part])]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                tokens, before, _ = tokens_of(data, offsets)
                held.append((before, tokens))
                size += len(tokens)
                if size >= HELD_PAIRS:
                    yield from packed(held)
                    held, size = [], 0
        if held:
            yield from packed(held)

    return run


def store(folder: str, kind: str, shard: int, **columns: np.ndarray) -> str:
    """Write sorted arrays as a file that can be mapped into memory; each attempt has a name of its own."""
    fs, path = pafs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    name = f"{kind}-{shard:06d}-{uuid.uuid4().hex}.arrow"
    table = pa.table(columns)
    with fs.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    return f"{folder}/{name}"


def opened(uri: str) -> dict[str, np.ndarray]:
    """Map a stored file into memory, from an unnamed local copy if it is in a remote store."""
    fs, path = pafs.FileSystem.from_uri(uri)
    if not isinstance(fs, pafs.LocalFileSystem):
        local, path = tempfile.mkstemp()
        with fs.open_input_stream(uri.split("://", 1)[-1]) as source, os.fdopen(local, "wb") as copy:
            while block := source.read(1 << 22):
                copy.write(block)
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
        os.unlink(path)  # made above; the mapping stays
    else:
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
    # A file holds one batch, whose columns are used where they lie: joining chunks would copy them.
    return {c: table[c].chunk(0).to_numpy() if table.num_rows else np.zeros(0, np.uint64) for c in table.column_names}


def _classes(counts: np.ndarray) -> str:
    """How many counts are 1, 2, 3, 4, and how many there are, as text."""
    return " ".join(str(int((counts == k).sum())) for k in (1, 2, 3, 4)) + f" {len(counts)}"


def _merge_contexts(folder: str, shards: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        before = np.repeat(_arrays(table, "a", np.uint64), _arrays(table, "b", np.uint32))
        before, tokens, n = _merge_pairs(before, _arrays(table, "c", np.uint64), _arrays(table, "d", np.uint32))
        large = np.flatnonzero(n >= 255)
        files = [
            store(folder, "pairs", shard, key=pair_keys(before, tokens), n=np.minimum(n, 255).astype(np.uint8)),
            store(folder, "large", shard, key=pair_keys(before, tokens)[large], n=n[large]),
        ]
        order = np.argsort(before, kind="stable")
        firsts = grouped(before[order])
        sums = summed(firsts, n[order], *(test[order] for test in (n == 1, n == 2, n > 2)))
        files.append(store(folder, "contexts", shard, key=before[order][firsts], total=sums[0], **{f"n{k}": s.astype(np.uint32) for k, s in enumerate(sums[1:], 1)}))
        order = np.argsort(tokens, kind="stable")
        firsts = grouped(tokens[order])
        words, count = tokens[order][firsts], summed(firsts, n[order])[0]
        places = np.diff(firsts, append=len(tokens)).astype(np.uint32)
        edges = np.searchsorted(shard_of(words, shards), np.arange(shards + 1))
        parts = [slice(a, b) for a, b in zip(edges, edges[1:])]
        rows = [_packed(k, words[p], places[p], count[p]) for k, p in enumerate(parts) if p.stop > p.start]
        return _rows([*rows, (-1 - shard, None, None, None, None, "\n".join(["pairs", _classes(n), *files]))])

    return run


def _merge_words(folder: str):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        if shard < 0:
            return table
        words = _arrays(table, "a", np.uint64)
        order = np.argsort(words, kind="stable")
        firsts = grouped(words[order])
        places, count = summed(firsts, _arrays(table, "b", np.uint32)[order], _arrays(table, "c", np.int64)[order])
        file = store(folder, "words", shard, key=words[order][firsts], places=places.astype(np.uint32), n=count)
        return _rows([(shard, None, None, None, None, "\n".join(["words", f"{_classes(places)} {count.sum()} {places.sum()}", file]))])

    return run


def discounts(n: np.ndarray) -> tuple[float, float, float, float]:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, from how many counts are 1 to 4."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    raw = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k * 0.5 for k in (1, 2, 3)]
    return 0.0, *(float(min(max(d, 0.1), k - 0.1)) for k, d in enumerate(raw, 1))


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count the texts of all rows (NULL: empty) and store the model in the session's shared folder."""
    folder = run_folder(docs.sparkSession, "language-model")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    texts = docs.select(F.col(quoted(text)).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // SHARD_BYTES) or 1
    pairs = texts.mapInArrow(_count(shards), PACKED).groupBy("shard").applyInArrow(_merge_contexts(folder, shards), PACKED)
    notes = [r.note.split("\n") for r in pairs.groupBy("shard").applyInArrow(_merge_words(folder), PACKED).select("note").collect()]
    of = {kind: [(np.array(n[1].split(), np.int64), n[2:]) for n in notes if n[0] == kind] for kind in ("pairs", "words")}
    pair_counts = sum((n for n, _ in of["pairs"]), np.zeros(5, np.int64))
    word_counts = sum((n for n, _ in of["words"]), np.zeros(7, np.int64))
    more = int(word_counts[4] - word_counts[0] - word_counts[1])
    return Model(
        sorted(f for _, fs in of["pairs"] for f in fs[:2]), sorted(fs[2] for _, fs in of["pairs"]), sorted(f for _, fs in of["words"] for f in fs),
        discounts(pair_counts), discounts(word_counts), int(word_counts[5]), int(word_counts[4]), int(word_counts[6]),
        (int(word_counts[0]), int(word_counts[1]), more))


class Lookup:
    """Sorted arrays in files whose keys follow one another."""

    def __init__(self, files: list[str]) -> None:
        self.parts = [p for p in map(opened, files) if len(p["key"])]
        self.firsts = np.array([p["key"][0] for p in self.parts], np.uint64)

    def find(self, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
        """The columns' values for ascending ``keys``, 0 where a key is not known."""
        out = [np.zeros(len(keys), np.int64) for _ in columns]
        edges = [*np.searchsorted(keys, self.firsts), len(keys)]
        for part, start, end in zip(self.parts, edges, edges[1:]):
            if end > start:
                at = np.minimum(np.searchsorted(part["key"], keys[start:end]), len(part["key"]) - 1)
                known = part["key"][at] == keys[start:end]
                for values, column in zip(out, columns):
                    values[start:end] = np.where(known, part[column][at], 0)
        return out


class Scorer:
    def __init__(self, model: Model) -> None:
        self.model = model
        self.pairs, self.large = (Lookup([f for f in model.pairs if f"/{kind}-" in f]) for kind in ("pairs", "large"))
        self.contexts, self.words = Lookup(model.contexts), Lookup(model.words)

    def measure(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Tokens, known tokens, base score and log10 probability of each text."""
        m, n = self.model, len(offsets) - 1
        tokens, before, of = tokens_of(data, offsets)
        known, spot = np.unique(tokens, return_inverse=True)
        places, count = self.words.find(known, "places", "n")
        base = np.log10((count + 1) / (m.tokens + m.vocabulary + 1))
        total = max(1, m.distinct_pairs)
        cut = np.array(m.word_discounts)
        spare = float(np.dot(cut[1:], m.word_classes)) / total if m.vocabulary else 1.0
        word = np.maximum(places - cut[np.minimum(places, 3)], 0) / total + spare / (m.vocabulary + 1)

        first, context = np.unique(before, return_inverse=True)
        seen, *classes = self.contexts.find(first, "total", "n1", "n2", "n3")
        cut = np.array(m.pair_discounts)
        rest = np.where(seen > 0, sum(d * c for d, c in zip(cut[1:], classes)) / np.maximum(seen, 1), 1.0)
        keys, pair = np.unique(pair_keys(before, tokens), return_inverse=True)
        pairs = self.pairs.find(keys, "n")[0]
        many = np.flatnonzero(pairs == 255)
        pairs[many] = self.large.find(keys[many], "n")[0]
        pairs = pairs[pair]
        direct = np.maximum(pairs - cut[np.minimum(pairs, 3)], 0) / np.maximum(seen, 1)[context]
        score = np.log10(direct + rest[context] * word[spot])
        return [np.bincount(of, minlength=n), np.bincount(of, count[spot] > 0, n).astype(np.int64), np.bincount(of, base[spot], n), np.bincount(of, score, n)]


_scorers: dict[str, Scorer] = {}


def score_documents(docs: DataFrame, model: Model, text: str = "text", kept: list[str] | None = None) -> DataFrame:
    """Columns ``kept`` (all by default), ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

    A NULL or empty text has one token, its end.  ``score`` is the log10
    probability of the whole text; its perplexity is 10 ** (-score / n_tokens).
    Input columns named like a result are replaced.
    """
    found = {"n_tokens": LongType(), "n_known": LongType(), "base_score": DoubleType(), "score": DoubleType()}

    def start():
        name = "".join(model.pairs[:1])
        if name not in _scorers:
            _scorers.clear()
            _scorers[name] = Scorer(model)
        scorer = _scorers[name]

        def run(texts: pa.Array) -> list[pa.Array]:
            parts = [scorer.measure(data, offsets) for _, _, data, offsets in text_slices(texts)]
            return [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.int64() if k < 2 else pa.float64()) for k in range(4)]

        return run

    return annotate(docs, text, docs.columns if kept is None else kept, found, start)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``documents`` with a model of those not held out (one in seven is, by checksum of its id)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    scored = score_documents(docs, model, kept=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
