"""The audit of filter orders, against filters applied one after the other."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from nodflow.llm import filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i}" for i in range(60))
# Made up for the test: each filter alone and together, copies, NULLs, repeated ids, a part that is empty or NULL.
DOCS = [
    (1, LONG, "a"), (2, LONG, "a"), (3, LONG, None), (None, LONG, ""), (1, LONG, "b"), (4, "short", "a"), (5, None, "a"), (6, "", "b"),
    (7, "same " * 80, "a"), (8, LONG.upper(), "a"), (9, LONG + " #", "b"), (10, "SHORT & SHORT", "b"), (11, "SHORT & SHORT", "b"),
    (12, LONG + "\x0b\x1c", "b"), (13, "A b" * 40, None),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (4, 1, None), (8, 1, 0), (9, None, 1), (99, 1, 1)]


def brute(docs, labels):
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    rows = []
    for i, text, source in docs:
        text = text or ""
        words = WORDS.findall(text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs),
        }
        rows.append((source or "", {f for f in failed if failed[f]}, i in good, i in toxic))
    out = set()
    for part in {r[0] for r in rows}:
        mine, steps, share = [r for r in rows if r[0] == part], [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                share[f] += len(gone)
                failing, alone = sum(f in r[1] for r in mine), sum(r[1] == {f} for r in mine)
                lost = sum(r[2] for r in gone), sum(r[3] for r in gone)
                steps.append((f, (part, "".join(order), step, len(left), len(gone), failing - len(gone), alone, *lost)))
        out |= {(*row, share[f]) for f, row in steps}
    return out


def test_counts_equal_filters_applied_in_turn(spark, tmp_path):
    spark.createDataFrame(DOCS, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = filter_audit.filter_interactions(spark, str(tmp_path)).collect()
    assert len(rows) == 3 * 120 * 5
    assert set(map(tuple, rows)) == brute(DOCS, LABELS)


def test_an_empty_table_gives_no_counts(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_audit.filter_interactions(spark, str(tmp_path)).count() == 0


def test_other_filters_and_clashing_columns(spark):
    docs = spark.createDataFrame([(True, None, "p"), (True, True, "p"), (False, False, "p")], "failed boolean, docs boolean, part string")
    rows = filter_audit.audit_filters(docs, {"X": F.col("failed"), "Y": F.col("docs")}, F.col("part"), F.lit(True), F.lit(None)).collect()
    assert {tuple(r)[1:] for r in rows} == {
        ("XY", 1, 1, 2, 0, 1, 2, 0, 3), ("XY", 2, 1, 0, 1, 0, 0, 0, 1), ("YX", 1, 2, 1, 0, 0, 1, 0, 1), ("YX", 2, 1, 1, 1, 1, 1, 0, 3),
    }


def test_intervals_cover_every_order_once():
    for failed in range(1, 32):
        covered = sorted(r for m, _, a, b in filter_audit.removal_intervals(5) if m == failed for r in range(a, b))
        assert covered == list(range(120))
