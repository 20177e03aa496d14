"""The pipeline from documents to batches, with columns that clash and with no rows."""

import random

import corpus_pipeline
from nodflow.llm import byte_pairs, toxicity

WORDS = [f"{a}{b}" for a in ("riv", "brid", "tow", "hom", "wal", "mor", "fal", "gar") for b in ("er", "ge", "ns", "ely", "king", "ning", "ling", "den")]
# Made-up credentials, and names that the operations use for their own columns.
SECRET = 'password = "abcd1234efgh"'
NAMES = ["secrets", "kept", "score", "n_words", "host_rate", "n_tokens", "batch", "document", "row", "number", "_other_columns", "a.b"]


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def tables(spark, folder, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` int" for n in NAMES)
    docs = [(i, t, "en", s, len(t or ""), *range(len(NAMES))) for i, t, s in rows]
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, _, _ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_batches_hold_the_text_and_every_column(spark, tmp_path):
    rows = [(i, prose(i), "a") for i in range(40)] + [(90, prose(3), "b"), (None, prose(4), None), (91, None, "a"), (92, prose(92) + " " + SECRET, "a"), (93, "short", "a")]
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, tables(spark, tmp_path, rows)).collect()}
    assert sorted(got) == [*range(40), 92]
    assert got[5].text == prose(5) and got[92].text == prose(92) + ' [secret]"'
    encoder = byte_pairs.encoder_of(byte_pairs.read_specification())
    assert got[5].n_tokens == len(encoder.encode_words(prose(5).split())[0])
    for row in got.values():
        assert row.batch and row.bucket_length >= row.n_tokens
        assert row.document.asDict() == {"lang": "en", "source": "a", "n_chars": len(row.text)} | {n: k for k, n in enumerate(NAMES)}


def test_no_documents_give_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).count() == 0


def test_insults_far_into_a_text_are_learnt(spark):
    # "grumblefink" and "snotwaddle" stand for insults; they come after 20,000 characters.
    def rude(i):
        words = prose(i, 3400).split()
        return " ".join([*words, "grumblefink", words[i], "snotwaddle", words[i + 1]])

    docs = spark.createDataFrame([(i, rude(i) if i % 2 else prose(i)) for i in range(120)], "doc_id long, text string").repartition(8)
    labels = docs.selectExpr("doc_id", "1 AS quality", "CAST(doc_id % 2 AS int) AS toxic")
    scorer = toxicity.Scorer(toxicity.learn(docs, labels))
    assert scorer.score("you grumblefink and snotwaddle") > scorer.score("you walking garden and river")
