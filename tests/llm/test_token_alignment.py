"""Alignment of two tokenizers, against a plain loop over byte offsets."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from nodflow.llm import token_alignment
from nodflow.llm.byte_pairs import byte_letters

# Made up for the test: empty, blank, repeated, many scripts, a space mark, special tokens as text, long runs.
TEXTS = [
    None, "", " ", "the cat sat on the mat", "the cat sat on the mat", "  two  spaces\n\tand a tab ", "naïve café, 漢字 and ไทย 😀",
    "with ▁ inside", "<|endoftext|> </s>", "x" * 700, "=" * 3001 + " " * 40, "The dog sat on the log.", "12345 67 l'été",
]


def brute(texts):
    """Per text: A tokens, B tokens, groups and links, each from the definitions."""
    folder = os.environ["TOKENIZER_DIR"]
    a_lib = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_lib.encode_special_tokens = True
    b_lib = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {c: b for b, c in byte_letters().items()}
    rows = []
    for text in texts:
        a, b = (a_lib.encode(" " + text, add_special_tokens=False).ids, b_lib.encode(text)) if text else ([], [])
        a_spelled = [bytes(letters[c] for c in a_lib.id_to_token(i)) for i in a]
        b_spelled = [bytes([int(p[3:-1], 16)]) if b_lib.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_lib.id_to_piece(i)) for i in b)]
        if not text or not b"".join(a_spelled) == b"".join(b_spelled) == (" " + text).encode():
            rows.append(([], [], [], Counter()))
            continue
        groups, i, j, a_end, b_end, part = [], 0, 0, 0, 0, ([], [])
        while i < len(a) or j < len(b):
            if a_end <= b_end and i < len(a):
                part[0].append(a[i])
                a_end += len(a_spelled[i])
                i += 1
            else:
                part[1].append(b[j])
                b_end += len(b_spelled[j])
                j += 1
            if a_end == b_end:
                groups.append(part)
                part = ([], [])
        links = Counter()
        for g in groups:
            one, other = Counter(g[0]), Counter(g[1])
            links.update({(x, y): n * m for x, n in one.items() for y, m in other.items()})
        rows.append((a, b, groups, links))
    return rows


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("alignment"))
    rows = [(i, t, -i) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_links long").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_every_column_equals_the_plain_loop(spark, documents):
    found = {r.doc_id: r for r in token_alignment.document_alignment(spark, documents).collect()}
    expected = brute(TEXTS)
    counts = Counter(pair for *_, links in expected for pair in links)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    assert len(found) == len(TEXTS)
    for i, (a, b, groups, links) in enumerate(expected):
        spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert tuple(found[i]) == (
            i, len(a), len(b), len(groups), links.total(), sum(n for p, n in links.items() if counts[p] == best[p[0]]),
            sum(n * counts[p] for p, n in links.items()), hashlib.sha256(spelled.encode()).hexdigest() if a else "",
        ), TEXTS[i]


def test_tokens_and_groups_of_each_row(spark, documents):
    docs = spark.read.parquet(f"{documents}/documents.parquet")
    rows = token_alignment.align_documents(docs, *token_alignment.read_vocabularies()).orderBy("doc_id").collect()
    for row, (a, b, groups, _) in zip(rows, brute(TEXTS)):
        assert (row.a_ids, row.b_ids, row.n_links) == (a, b, -row.doc_id)
        assert row.a_groups == [k for k, g in enumerate(groups) for _ in g[0]]
        assert row.b_groups == [k for k, g in enumerate(groups) for _ in g[1]]


def test_counts_are_the_same_when_joined_by_a_shuffle(spark, documents, tmp_path):
    specification, model = token_alignment.read_vocabularies()
    docs = spark.read.parquet(f"{documents}/documents.parquet")
    token_alignment.link_documents(docs, specification, model, kept=["doc_id"]).selectExpr("*", "doc_id AS row").write.parquet(f"{tmp_path}/links")
    linked = spark.read.parquet(f"{tmp_path}/links")
    one, other = (token_alignment.rate_links(linked, 32000, n).orderBy("doc_id").collect() for n in (0, 1_000_000))
    assert one == other


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.document_alignment(spark, str(tmp_path)).count() == 0
