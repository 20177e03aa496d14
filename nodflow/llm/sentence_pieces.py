"""Encoding and decoding with a merge-type SentencePiece vocabulary.

A text becomes characters, with a space put before it.  An agenda orders the
adjacent pairs that form a piece of the vocabulary by the piece's score, and
they are joined from the best on (see ``merges``).  Characters without a piece
are spelled as bytes.  No piece holds a space after another character, so a
text is cut before its spaces and each distinct fragment of a batch is encoded once.

Every Arrow batch is checked against the ``sentencepiece`` library, which
encodes and decodes the same texts; a difference stops the job.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType
from sentencepiece import sentencepiece_model_pb2

from nodflow.llm.merges import MergeTable, merge, spans
from nodflow.llm.text import BATCH_BYTES, annotate, id_digests, joined, sha256_of, text_slices
from nodflow.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces


class PieceCodec:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        kind, norm, trainer = type(spec.pieces[0]), spec.normalizer_spec, spec.trainer_spec
        normal = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL}
        odd = [p for p in spec.pieces if p.type in (kind.USER_DEFINED, kind.UNUSED)]
        plain = norm.escape_whitespaces and norm.add_dummy_prefix and not (norm.remove_extra_whitespaces or norm.precompiled_charsmap)
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or odd or not plain or any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("only merge-type models with byte fallback, unchanged text and spaces that start pieces are known")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = self.library.eos_id()
        self.size = len(spec.pieces)
        scores = np.array([-p.score for p in spec.pieces])
        ranks = np.unique(scores, return_inverse=True)[1]

        def symbol(text: str) -> int | None:
            return normal.get(text, self.size + ord(text) if len(text) == 1 else None)

        pairs = {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = int(ranks[i]), i
        self.merges = MergeTable(pairs)
        singles = sorted((ord(p), i) for p, i in normal.items() if len(p) == 1)
        self.chars, self.char_ids = (np.array([s[k] for s in singles], np.int64) for k in (0, 1))
        self.bytes = np.zeros(256, np.int32)
        spelled = []
        for i, p in enumerate(spec.pieces):
            if p.type == kind.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                spelled.append(bytes([int(p.piece[1:-1], 16)]))
            else:
                known = {kind.CONTROL: "", kind.UNKNOWN: trainer.unk_surface}
                spelled.append(known.get(p.type, p.piece.replace(SPACE, " ")).encode())
        self.spelled = pa.array(spelled, pa.large_binary())

    def _symbols(self, text: bytes) -> np.ndarray:
        """The piece of each character, or a number beyond the pieces if it has none."""
        points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        points[points == 32] = ord(SPACE)
        at = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        return np.where(self.chars[at] == points, self.char_ids[at], self.size + points)

    def _spell(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their bytes."""
        points = symbols - self.size
        width = np.where(points < 0, 1, 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))
        ids = np.repeat(symbols, width)
        strange = np.flatnonzero(ids >= self.size)
        if len(strange):
            text = "".join(map(chr, points[points >= 0].tolist())).encode()
            ids[strange] = self.bytes[np.frombuffer(text, np.uint8)]
        total = np.concatenate([[0], np.cumsum(width)])
        ends = np.cumsum(sizes)
        return ids, total[ends] - total[ends - sizes]

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Ids of each text, an end last; NULL counts as empty."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        values, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_slices(texts, BATCH_BYTES):
            space = data == 32
            first = space.copy()
            first[1:] &= ~space[:-1]
            first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
            starts = np.flatnonzero(first)
            bounds = np.append(starts, len(data)).astype(np.int64)
            coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
            distinct = coded.dictionary
            sizes = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
            ids, sizes = self._spell(*merge(self._symbols(b"".join(distinct.cast(pa.large_binary()).to_pylist())), sizes, self.merges))
            firsts, which = np.cumsum(sizes) - sizes, coded.indices.to_numpy(zero_copy_only=False)
            # An end follows the last fragment of each text.
            ids, firsts, sizes = np.append(ids, np.int32(self.end)), np.append(firsts, len(ids)), np.append(sizes, 1)
            last = np.searchsorted(starts, offsets[1:])
            which = np.insert(which, last, len(sizes) - 1)
            values.append(ids[spans(firsts[which], sizes[which])])
            total = np.concatenate([[0], np.cumsum(sizes[which])])
            ends = total[last + np.arange(1, len(offsets))]
            counts.append(np.diff(ends, prepend=0))
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)
        return pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(values)))

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """The text of each row of ids, without the space that was put before it."""
        texts = [t.removeprefix(b" ") for t in joined(ids, self.spelled).to_pylist()]
        try:
            return pa.array(texts, pa.large_binary()).cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts], pa.large_string())

    def check(self, texts: pa.Array, ids: pa.LargeListArray, decoded: pa.Array) -> None:
        """Raise ValueError unless the library gives the same ids and the same texts for them."""
        for at, to, _, _ in text_slices(texts):
            expected = self.library.encode(["" if t is None else t for t in texts.slice(at, to - at).to_pylist()], add_eos=True, num_threads=1)
            part = ids.slice(at, to - at)
            flat = np.fromiter(chain.from_iterable(expected), np.int32)
            same = np.array_equal(np.diff(part.offsets), [len(e) for e in expected]) and np.array_equal(part.flatten(), flat)
            if not same or self.library.decode(expected) != decoded.slice(at, to - at).to_pylist():
                raise ValueError("the sentencepiece library gives other ids or other text for a batch")


@lru_cache(maxsize=2)
def codec_of(model: bytes) -> PieceCodec:
    """One codec for all tasks of a worker."""
    return PieceCodec(model)


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """The model file's bytes; the folder is TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", kept: Sequence[str] | None = None) -> DataFrame:
    """Columns ``kept`` (all by default), ``piece_ids`` and ``decoded`` for the whole text of every row.

    ``piece_ids`` closes with the end id, which is all that a NULL or empty text
    has.  ``decoded`` is the text of these ids: the input, with U+2581 as a space.  Rows are
    independent, repeated ones included; no rows give no rows.  Input columns named like a
    result are replaced.
    """

    def start():
        codec = codec_of(model)

        def run(texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            decoded = codec.decode(ids)
            codec.check(texts, ids, decoded)
            return [ids.cast(pa.list_(pa.int32())), decoded.cast(pa.string())]

        return run

    found = {"piece_ids": ArrayType(IntegerType()), "decoded": StringType()}
    return annotate(docs, text, list(docs.columns if kept is None else kept), found, start)


def decode_documents(encoded: DataFrame, model: bytes, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids.

    Bytes that form no character become U+FFFD; NULL ids give NULL.
    """

    @F.arrow_udf(StringType())
    def decode(values: pa.Array) -> pa.Array:
        rows = values.cast(pa.large_list(pa.int32()))
        filled = pc.if_else(rows.is_valid(), rows, pa.scalar([], rows.type))
        return pc.if_else(rows.is_valid(), codec_of(model).decode(filled), None).cast(pa.string())

    return encoded.withColumn("decoded", decode(F.col(ids)))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids of every document, with digests of its ids and of their decoded text."""
    model = read_model()

    def start():
        codec = codec_of(model)

        def run(texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            decoded = codec.decode(ids)
            codec.check(texts, ids, decoded)
            return [pc.list_value_length(ids), id_digests(ids, codec.size), sha256_of(decoded.cast(pa.large_binary()).to_pylist())]

        return run

    found = {"n_tokens": LongType(), "ids_sha256": StringType(), "decoded_sha256": StringType()}
    return annotate(read_table(spark, data_dir, "documents"), "text", ["doc_id"], found, start)
