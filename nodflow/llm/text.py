"""Shared helpers: Arrow passes over a text column, and vectorised word hashing.

A word is a maximal run of bytes other than ASCII white space, so texts are
handled as UTF-8 bytes.  Each word, line or other span gets a 64-bit hash from
one running sum over the bytes; nothing loops over words in Python.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

#: Bytes of text hashed at once; bounds the memory of a task's intermediate arrays.
SLICE_BYTES = 1 << 20

#: Bytes of text whose results go back to Spark together.
BATCH_BYTES = 1 << 22

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.Generator(np.random.PCG64(20250101))
RAW_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: As RAW_BYTES, with A-Z equal to a-z.
FOLDED_BYTES = RAW_BYTES.copy()
FOLDED_BYTES[65:91] = RAW_BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``; equal bytes give equal hashes."""
    up, down = _powers_to(len(data))
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[: len(data)], out=running[1:])
    return mix((running[ends] - running[starts]) * down[starts])


def words_of(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; ``offsets`` bound the texts in ``data``.

    ``cuts`` flags bytes inside words at which a new word is to start.
    """
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    if cuts is not None:
        first |= cuts
        last[:-1] |= cuts[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, side="right") - 1


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    running = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=running[1:])
    return running[offsets[1:]] - running[offsets[:-1]]


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``size`` bytes.

    Yields the first and last+1 text number, their bytes, and the offsets of
    the texts in those bytes.  NULL counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        to = min(to, len(texts))
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def annotate(
    df: DataFrame,
    text: str,
    kept: list[str],
    found: Mapping[str, DataType],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """Columns ``kept`` of every row plus columns ``found`` that a function derives from its text.

    ``make()`` runs once in each task and returns the function, which takes an
    Arrow array of texts and returns one array for each entry of ``found``.
    A kept column with the name of a found one (in any case) is replaced.
    """
    names = {n.lower() for n in found}
    kept = [c for c in kept if c.lower() not in names]
    wide = df.select(F.col(quoted(text)).cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *map(quoted, kept)).alias("row"))
    fields = [StructField(n, t) for n, t in found.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at, to, _, _ in text_slices(batch.column(0), BATCH_BYTES):
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([part.column(1), *work(part.column(0))], ["row", *found])
        free_memory()

    out = wide.mapInArrow(run, StructType([wide.schema["row"], *fields]))
    return out.select(*(F.col(f"row.{quoted(c)}").alias(c) for c in kept), *map(quoted, found))


def free_memory() -> None:
    """Hand unused memory back, so that a worker that waits for its next task holds little."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def joined(ids: pa.Array, spelled: pa.Array) -> pa.Array:
    """The spellings (a large binary array) of each row's ids, put one after the other."""
    parts = spelled.take(ids.flatten())
    edges = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset : parts.offset + len(parts) + 1]
    rows = ids.offsets.to_numpy().astype(np.int64)
    bounds = edges[rows - rows[0]] if len(parts) else np.zeros(len(rows), np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), parts.buffers()[2] or pa.py_buffer(b"")])


def sha256_of(texts: Iterable[bytes]) -> pa.Array:
    """SHA-256 of each byte string, in lower-case hexadecimal."""
    return pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())


def id_digests(ids: pa.Array, size: int) -> pa.Array:
    """SHA-256 of each row's ids (all below ``size``), written as decimals with a space between them."""
    spaced = joined(ids, pa.array([b"%d " % i for i in range(size)], pa.large_binary()))
    return sha256_of(t[:-1] for t in spaced.to_pylist())


def quoted(name: str) -> str:
    """A column name that Spark takes as it is, dots included."""
    return "`" + name.replace("`", "``") + "`"
