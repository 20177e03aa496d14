"""Piece encoding, against the sentencepiece library and exact round trips."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from nodflow.llm import sentence_pieces

# Made up for the test: pieces of text that meet in odd ways, among them controls, a space mark and unknown characters.
BITS = [" ", "  ", "a", "e", "th", "in", "ing", "The", "▁", "\n", "\t", "é", "́", "漢", "字", "😀", "=", "-", "1", "23", "\x00", "ก", "</s>", "<0x0A>"]
TEXTS = [None, "", " ", "a  ", "  a", "▁▁ ▁x", "=" * 300, " " * 900 + "x", "漢字仮名" * 200, "same", "same"]


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.read_model()


def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(model):
    chance = random.Random(3)
    texts = TEXTS + ["".join(chance.choices(BITS, k=chance.randint(0, 90))) for _ in range(1500)]
    codec = sentence_pieces.PieceCodec(model)
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = library().encode([t or "" for t in texts], add_eos=True)
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [(t or "").replace("▁", " ") for t in texts]


def test_a_difference_from_the_library_stops_the_job(model):
    codec, texts = sentence_pieces.PieceCodec(model), pa.array(["one", "two"])
    ids = codec.encode(texts)
    with pytest.raises(ValueError):
        codec.check(texts, codec.encode(pa.array(["one", "too"])), codec.decode(ids))
    with pytest.raises(ValueError):
        codec.check(texts, ids, pa.array(["one", "too"]))


def test_digests_of_a_table(spark, tmp_path):
    rows = [(i, t, "kept out") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, sentence_pieces.piece_digests(spark, str(tmp_path)).collect()))
    lib, expected = library(), []
    for i, text in enumerate(TEXTS):
        ids = lib.encode(text or "", add_eos=True)
        digests = (hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), lib.decode(ids)))
        expected.append((i, len(ids), *digests))
    assert found == expected


def test_rows_keep_their_columns_and_decode_again(spark, model):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "`doc.id` long, text string, decoded string")
    encoded = sentence_pieces.encode_documents(docs, model)
    assert encoded.columns == ["doc.id", "text", "piece_ids", "decoded"]
    again = sentence_pieces.decode_documents(encoded.drop("decoded"), model)
    assert sorted(map(str, again.collect())) == sorted(map(str, encoded.collect()))
    odd = spark.createDataFrame([([3 + 0xFF],), (None,), ([],)], "piece_ids array<int>")
    assert [r.decoded for r in sentence_pieces.decode_documents(odd, model).collect()] == ["�", None, ""]
    assert sentence_pieces.encode_documents(docs.limit(0), model).count() == 0
