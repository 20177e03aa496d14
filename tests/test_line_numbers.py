"""Line numbers of landed files read as splittable text, against Python's own split."""

import pytest

from nodflow.session import shared_root
from nodflow.sources.feed_lines import landed_lines


def expected_lines(text):
    parts = text.split("\n")
    return parts[:-1] if text.endswith("\n") else parts


def test_lines_keep_their_numbers_across_many_splits(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "drop_00").mkdir(parents=True)
    (root / "drop_01").mkdir(parents=True)
    files = {
        "drop_00/big.csv": "".join(
            f"row {i}," + "x" * (i % 23) + ("\r" if i % 7 == 0 else "") + "\n" + ("\n" if i % 50 == 0 else "")
            for i in range(1, 2001)
        ),
        "drop_00/no_end.csv": "header\nfirst\n\nlast without newline",
        "drop_01/one.csv": "only line\n",
        "drop_01/empty.csv": "",
    }
    for name, text in files.items():
        (root / name).write_text(text)
    # Small splits so the big file is read by many tasks.
    settings = {"spark.sql.files.maxPartitionBytes": "1024", "spark.sql.files.openCostInBytes": "0"}
    prior = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = sorted((r.file_path, r.line_no, r.line) for r in landed_lines(spark, str(root)).collect())
    finally:
        for k, v in prior.items():
            spark.conf.set(k, v)
    want = sorted(
        (name, i, line)
        for name, text in files.items()
        for i, line in enumerate(expected_lines(text), start=1)
        if text
    )
    assert got == want


def test_text_is_not_stored_and_other_splits_are_noticed(spark, tmp_path):
    (tmp_path / "landing" / "drop_00").mkdir(parents=True)
    (tmp_path / "landing" / "drop_00" / "long.csv").write_text("".join(f"{i}," + "x" * 1000 + "\n" for i in range(5000)))
    shared_root(spark)
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    fs = stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = fs.getContentSummary(stored).getLength()
    lines = landed_lines(spark, str(tmp_path / "landing"))
    assert lines.selectExpr("max(line_no)").first()[0] == 5000
    assert fs.getContentSummary(stored).getLength() - before < 100_000  # the file has 5 MB

    prior = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        with pytest.raises(Exception, match="other splits"):
            lines.selectExpr("max(line_no)").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prior)
