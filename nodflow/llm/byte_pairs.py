"""Byte-pair encoding of text with a published vocabulary, and decoding.

Two bytes that stand side by side in no token of the vocabulary can never be
joined by a merge.  Such a pair marks a certain cut: the fragments between
cuts are encoded on their own and their ids put one after the other.  White
space is a cut as well, and so is the change between an ASCII letter or digit
and an ASCII symbol.  Texts are split there first, the fragments of all distinct
words of a batch are merged side by side (see ``merges``), and the ids are dealt
back to the texts as arrays.

The vocabulary is a ``tokenizers`` JSON file whose pipeline is: composed form
(NFC), lower case, split into contractions, letter runs, single digits and
symbol runs, bytes as printable characters, merges with an end-of-word mark.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from nodflow.llm.merges import MergeTable, merge, spans
from nodflow.llm.text import IS_SPACE, annotate, id_digests, joined, sha256_of, text_slices, words_of
from nodflow.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END = "</w>"
#: Stands for a special token among the bytes of words; no UTF-8 text holds it.
SPECIAL = b"\xff"
#: Bytes of text whose distinct words are looked up together.
SLICE_BYTES = 1 << 22

_KIND = np.full(256, 3, np.uint8)
_KIND[:128] = [1 if chr(b).isalnum() else 3 if chr(b) == "'" or b <= 32 else 2 for b in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Unicode white space (the control characters 1C-1F are none).
SPACES = r"\t-\r \x85\xa0  -     　"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {b: chr(b if b in shown else next(spare)) for b in range(256)}


class PairEncoder:
    """Encodes words by merges inside fragments between forced boundaries."""

    def __init__(self, specification: str) -> None:
        spec = json.loads(specification)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters = byte_letters()
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = MergeTable({(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(merges)})
        self.inner = np.array([self.ids[letters[b]] for b in range(256)], np.int32)
        self.last = np.array([self.ids[letters[b] + END] for b in range(256)], np.int32)
        byte_of = {c: b for b, c in letters.items()}
        self.together = np.zeros((256, 256), bool)
        for token in self.ids:
            spelled = [byte_of[c] for c in token.removesuffix(END) if c in byte_of]
            self.together[spelled[:-1], spelled[1:]] = True

    def tokens(self) -> list[str]:
        """Token strings by id."""
        by_id = {i: t for t, i in chain(self.ids.items(), self.special.items())}
        return [by_id.get(i, "") for i in range(max(by_id) + 1)]

    def has_special(self, data: np.ndarray) -> bool:
        """Whether a special token is spelled out somewhere in the bytes."""
        spelled = data.tobytes()
        return any(s.encode() in spelled for s in self.special)

    def _pieces(self, word: str) -> Iterable[bytes]:
        parts = self.at_special.split(word) if self.at_special and "<" in word else [word]
        for part in parts:
            if part in self.special:
                yield SPECIAL
                continue
            # Each letter is lowered on its own: a last sigma stays a common one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            yield from [part.encode()] if part.isalpha() else map(str.encode, PIECES.findall(part))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        pieces, counts = [], np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            before = len(pieces)
            pieces += [word.encode()] if word.isascii() and word.isalpha() and word.islower() else self._pieces(word)
            counts[i] = len(pieces) - before
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        special = data == SPECIAL[0]
        if special.any():
            symbols[special] = [self.special[s] for w in words if "<" in w for s in self.at_special.findall(w)]
        opens = np.ones(len(data), bool)
        opens[1:] = ~self.together[data[:-1], data[1:]]
        opens[ends[:-1]] = True
        starts = np.flatnonzero(opens)
        ids, sizes = merge(symbols, np.diff(starts, append=len(data)), self.merges)
        word = np.repeat(np.arange(len(words)), counts)[np.searchsorted(ends, starts, side="right")]
        return ids, np.bincount(word, weights=sizes, minlength=len(words)).astype(np.int64)


@lru_cache(maxsize=2)
def encoder_of(specification: str) -> PairEncoder:
    """One encoder for all tasks of a worker."""
    return PairEncoder(specification)


def encode_texts(texts: pa.Array, encoder: PairEncoder) -> pa.ListArray:
    """Token ids of each text."""
    offsets, ids = [np.zeros(1, np.int64)], []
    total = 0
    for _, _, data, bounds in text_slices(texts, SLICE_BYTES):
        cuts = None
        if not encoder.has_special(data):
            data, kind = _LOWER[data], _KIND[data]
            cuts = np.zeros(len(data), bool)
            cuts[1:] = kind[1:] * kind[:-1] == 2
        starts, ends, of = words_of(data, bounds, cuts)
        widths = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = data[~IS_SPACE[data]]
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(widths.astype(np.int64)), pa.py_buffer(letters.tobytes()))
        coded = words.dictionary_encode()
        flat, sizes = encoder.encode_words(coded.dictionary.to_pylist())
        word = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[word]
        ids.append(flat[spans((np.cumsum(sizes) - sizes)[word], lengths)])
        counts = np.bincount(of, weights=lengths, minlength=len(bounds) - 1).astype(np.int64)
        offsets.append(total + np.cumsum(counts))
        total += int(counts.sum())
    values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets), pa.int32()), pa.array(values, pa.int32()))


def read_specification(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's text; the folder is TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, specification: str, text: str = "text", kept: list[str] | None = None) -> DataFrame:
    """Columns ``kept`` (all by default) and ``token_ids``, the ids of each row's whole text.

    NULL, empty and blank texts have no ids.  Rows are independent, repeated
    ones included.  An input column ``token_ids`` is replaced.
    """

    def start():
        encoder = encoder_of(specification)
        return lambda texts: [encode_texts(texts, encoder)]

    return annotate(docs, text, docs.columns if kept is None else kept, {"token_ids": ArrayType(IntegerType())}, start)


def decode_documents(encoded: DataFrame, specification: str) -> DataFrame:
    """Add ``decoded``, the tokens of ``token_ids`` joined by spaces (the vocabulary names no decoder)."""
    tokens = PairEncoder(specification).tokens()

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return join_tokens(ids, pa.array(tokens))

    return encoded.withColumn("decoded", decode("token_ids"))


def join_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    words = tokens.take(ids.flatten())
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, words), " ")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of their decoded text."""
    specification = read_specification()

    def start():
        encoder = encoder_of(specification)
        tokens = encoder.tokens()
        spelled = pa.array([f"{t} ".encode() for t in tokens], pa.large_binary())

        def run(texts: pa.Array) -> list[pa.Array]:
            ids = encode_texts(texts, encoder)
            decoded = (t[:-1] for t in joined(ids, spelled).to_pylist())
            return [pc.list_value_length(ids).cast(pa.int64()), id_digests(ids, len(tokens)), sha256_of(decoded)]

        return run

    found = {"n_tokens": LongType(), "ids_sha256": StringType(), "decoded_sha256": StringType()}
    return annotate(read_table(spark, data_dir, "documents"), "text", ["doc_id"], found, start)
