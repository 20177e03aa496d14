"""Landed feed lines: the CSV rules against Python's csv module, and whole-file verdicts."""

import csv
import io
import re

from pyspark.sql import functions as F

from nodflow.operators import landing, staging
from nodflow.schema import FEED_FIELDS, FLOAT_FIELDS
from nodflow.sources.feed_lines import bad_reason, field_count
from tests.fixtures import golden_raw

NUMBER = re.compile(r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$")


def csv_line(values):
    """One feed line: NULL as an empty field, '' as a quoted empty field."""
    out = []
    for v in values:
        if v is None:
            out.append("")
        else:
            text = repr(v) if isinstance(v, float) else str(v)
            if text == "" or any(c in text for c in ',"') or text != text.strip():
                text = '"' + text.replace('"', '""') + '"'
            out.append(text)
    return ",".join(out)


def brute_reason(line):
    body = line[:-1] if line.endswith("\r") else line
    fields = next(csv.reader(io.StringIO(body)), [""])
    if len(fields) != len(FEED_FIELDS):
        return "field_count"
    for f, v in zip(FEED_FIELDS, fields):
        if f in FLOAT_FIELDS and v != "" and not NUMBER.match(v):
            return "float_text"
    return None


def sample_lines():
    good = [None] * 109
    good[1] = "0001-002-003"
    good[0] = "92.5"
    quoted = list(good)
    quoted[71] = 'BANK "A", N.A.'
    quoted[15] = "  PADDED  "
    header = ",".join(FEED_FIELDS)
    na_ltv = list(good)
    na_ltv[0] = "N/A"
    return [
        csv_line(good),
        csv_line(good) + "\r",
        csv_line(quoted),
        csv_line(good[:-1]),
        csv_line(good + ["x"]),
        csv_line(na_ltv),
        header,
        "",
        csv_line([""] * 109),
    ]


def test_line_rules_match_python_csv(spark):
    lines = sample_lines()
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = df.select("i", field_count(F.col("line")).alias("n"), bad_reason(F.col("line")).alias("r")).collect()
    for row in sorted(got):
        line = lines[row.i]
        body = line[:-1] if line.endswith("\r") else line
        assert row.n == len(next(csv.reader(io.StringIO(body)), [""])), line
        assert row.r == brute_reason(line), line


def test_golden_rows_survive_a_csv_round_trip(spark):
    raw = golden_raw(spark)
    src = raw.collect()
    header = ",".join(FEED_FIELDS)
    lines = [("drop_00/RETRAN_NODs_2026-03-30.csv", 1, header)]
    lines += [("drop_00/RETRAN_NODs_2026-03-30.csv", i + 2, csv_line([r[f] for f in FEED_FIELDS]))
              for i, r in enumerate(src) if r["APN"] != "APN"]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    back = landing.accepted_records(df).collect()
    want = [tuple(r[f] for f in FEED_FIELDS) for r in src if r["APN"] != "APN"]
    assert sorted(map(repr, (tuple(r[f] for f in FEED_FIELDS) for r in back))) == sorted(map(repr, want))
    staged = staging.stage_filings(raw).count()
    assert staged == 10


def test_whole_file_verdicts(spark):
    header = ",".join(FEED_FIELDS)
    good = sample_lines()[0]
    files = {
        "drop_00/RETRAN_NODs_2026-04-01.csv": [header, good, good],
        "drop_00/RETRAN_NODs_2026-04-02.csv": [header, good, header, good],
        "drop_00/RETRAN_NODs_2026-04-03.csv": [header],
        "drop_00/notes.csv": ["file,comment", "a,b"],
        "drop_01/RETRAN_NODs_2026-04-02.csv": ["﻿" + header.lower(), good + "\r"],
    }
    rows = [(p, i + 1, l) for p, ls in files.items() for i, l in enumerate(ls)]
    df = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    v = {r.file_path: r for r in landing.validate_feed_files(df).collect()}
    assert (v["drop_00/RETRAN_NODs_2026-04-01.csv"].loadable, v["drop_00/RETRAN_NODs_2026-04-01.csv"].data_lines) == (True, 2)
    bad = v["drop_00/RETRAN_NODs_2026-04-02.csv"]
    assert (bad.loadable, bad.bad_lines, bad.first_bad_line) == (False, 1, 3)
    assert (v["drop_00/RETRAN_NODs_2026-04-03.csv"].loadable, v["drop_00/RETRAN_NODs_2026-04-03.csv"].data_lines) == (True, 0)
    assert (v["drop_00/notes.csv"].matches, v["drop_00/notes.csv"].loadable) == (False, False)
    assert v["drop_01/RETRAN_NODs_2026-04-02.csv"].loadable
    q = landing.quarantine_bad_lines(df).collect()
    assert [(r.file_path, r.line_no, r.reason) for r in q] == [("drop_00/RETRAN_NODs_2026-04-02.csv", 3, "float_text")]
    recs = landing.accepted_records(df)
    assert sorted(r.source_file for r in recs.select("source_file").collect()) == [
        "drop_00/RETRAN_NODs_2026-04-01.csv", "drop_00/RETRAN_NODs_2026-04-01.csv",
        "drop_01/RETRAN_NODs_2026-04-02.csv"]
    assert all(r.marks is None for r in recs.select("marks").collect())


def test_quarantine_matches_brute_force_on_tables(spark, sf001, odd):
    import duckdb

    from nodflow.plans import landing as jobs

    for d in (sf001, odd):
        got = {(r.file_path, r.line_no): r.reason for r in jobs.quarantine_bad_lines(spark, d).collect()}
        rows = duckdb.connect().execute(f"SELECT file_path, line_no, line FROM '{d}/feed_lines.parquet'").fetchall()
        want = {}
        for p, n, line in rows:
            if n > 1 and re.match(r"^RETRAN_NODs_\d{4}-\d{2}-\d{2}\.csv$", p.rsplit("/", 1)[-1]):
                r = brute_reason(line)
                if r:
                    want[(p, n)] = r
        assert got == want


def test_retention_flags_from_ninety_days(spark):
    import datetime as dt

    as_of = dt.date(2027, 1, 8)
    rows = [(f"drop_00/f{d}.csv", dt.datetime(2027, 1, 8, 12, 0) - dt.timedelta(days=d)) for d in (89, 90, 91)]
    df = spark.createDataFrame(rows, "file_path string, landed_at timestamp")
    got = {r.file_path: (r.age_days, r.expired) for r in landing.retention_report(df, as_of).collect()}
    assert got == {"drop_00/f89.csv": (89, False), "drop_00/f90.csv": (90, True), "drop_00/f91.csv": (91, True)}
