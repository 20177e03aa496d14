"""The warehouse with lasting names: loads, corrections, merges and clean-up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nodflow.operators import landing, marts, staging
from nodflow.plans import named_tables, raw_table, snapshots
from nodflow.plans.landing import landed_lines
from nodflow.schema import FEED_FIELDS
from nodflow.sources.tables import RAW_COLUMNS, table_path
from tests.compare import rows_equal
from tests.fixtures import golden_raw, raw_frame
from tests.test_landing import csv_line

DAY = dt.date(2027, 1, 8)
FILE = "drop_00/RETRAN_NODs_2026-03-30.csv"
OTHER = "drop_00/RETRAN_NODs_2026-04-01.csv"


def rows(df):
    return sorted(map(str, df.collect()))


def landed(spark, files):
    """Landed lines of made-up files: path to (parcel, recording date, ltv) of each data line."""
    out = []
    for path, records in files.items():
        out.append((path, 1, ",".join(FEED_FIELDS)))
        for n, (apn, recorded, ltv) in enumerate(records, 2):
            fields = dict.fromkeys(FEED_FIELDS) | {"APN": apn, "recording_date": recorded, "ltv": ltv, "county": "OC", "Situs_City": "IRVINE"}
            out.append((path, n, csv_line(fields.values())))
    return spark.createDataFrame(out, "file_path string, line_no int, line string")


def expected_weeks(raw):
    return marts.mart_county_week(staging.stage_filings(raw))


def test_a_second_session_reads_every_name_after_replace_and_append(spark, tmp_path):
    wh, records = str(tmp_path / "wh"), golden_raw(spark).drop("ingest_date")
    named_tables.replace_records(spark, wh, records, DAY)
    named_tables.replace_records(spark, wh, records.where("file_line < 8"), DAY)
    named_tables.append_records(spark, wh, records.where("file_line >= 8"), dt.date(2027, 1, 9))
    named_tables.refresh_marts(spark, wh)
    later = spark.newSession()
    named_tables.register(later, wh)
    raw = golden_raw(spark)
    want = {"nods": 12, "stg_nods": 10, "mart_nods_by_county_week": expected_weeks(raw).count(),
            "mart_nods_by_city": marts.mart_city(staging.stage_filings(raw)).count(), "mart_nods_by_lender": marts.mart_lender(staging.stage_filings(raw)).count()}
    assert {name: later.table(name).count() for name in named_tables.RELATIONS} == want
    assert {r.ingest_date for r in later.table("nods").select("ingest_date").collect()} == {DAY, dt.date(2027, 1, 9)}
    named_tables.append_records(spark, wh, records, DAY)
    assert named_tables.read(later, wh, "stg_nods").count() == 20


def test_merge_rebuild_merge_gives_the_same_mart(spark, tmp_path, data_root):
    sf, wh = f"{data_root}/sf0.001", str(tmp_path / "wh")
    lines = landed_lines(spark, sf)
    named_tables.adopt_raw(spark, wh, table_path(sf, "nod_feed"))
    named_tables.refresh_marts(spark, wh)
    first = rows(named_tables.merge_new_files(spark, wh, lines, DAY))
    history = spark.read.parquet(table_path(sf, "nod_feed")).select(*RAW_COLUMNS)
    assert named_tables.read(spark, wh, "nods").count() > history.count()
    assert first == rows(expected_weeks(named_tables.read(spark, wh, "nods")))
    named_tables.refresh_marts(spark, wh)
    before = snapshots.live(spark, wh)
    assert rows(named_tables.merge_new_files(spark, wh, lines, DAY)) == first
    assert snapshots.live(spark, wh) == before


def test_a_merge_leaves_other_months_alone_and_completes_a_stopped_run(spark, tmp_path):
    wh = str(tmp_path / "wh")
    named_tables.append_raw(spark, wh, raw_frame(spark, [{"APN": "A", "recording_date": "01/05/26", "ltv": 50.0}, {"APN": "B", "recording_date": "03/05/26", "ltv": 70.0}]))
    named_tables.refresh_marts(spark, wh)
    months = {p.rsplit("=")[-1]: p for p in snapshots.live(spark, wh)[named_tables.WEEK].parts}
    lines = landed(spark, {OTHER: [("C", "03/06/26", "90"), ("D", "05/01/26", None)]})
    # The append of a run that stopped before its merge.
    named_tables.append_records(spark, wh, landing.accepted_records(lines), DAY)
    weeks = {(r.week_start, r.nod_count, r.avg_ltv) for r in named_tables.merge_new_files(spark, wh, lines, DAY).collect()}
    assert weeks == {(dt.date(2026, 1, 4), 1, 50.0), (dt.date(2026, 3, 1), 1, 70.0), (dt.date(2026, 3, 1), 1, 90.0), (dt.date(2026, 4, 26), 1, None)}
    after = {p.rsplit("=")[-1]: p for p in snapshots.live(spark, wh)[named_tables.WEEK].parts}
    assert after["2026-01-01"] == months["2026-01-01"] and after["2026-03-01"] != months["2026-03-01"] and "2026-04-01" in after


def test_resent_files_replace_their_records_once(spark, tmp_path):
    wh = str(tmp_path / "wh")
    start = [{"APN": "A", "recording_date": "01/05/26"}, {"APN": "B", "recording_date": "01/06/26"}]
    named_tables.append_raw(spark, wh, raw_frame(spark, start, FILE))
    named_tables.append_raw(spark, wh, raw_frame(spark, start, FILE, dt.date(2026, 4, 2)))
    named_tables.append_raw(spark, wh, raw_frame(spark, start, OTHER, dt.date(2026, 4, 2)))
    named_tables.refresh_marts(spark, wh)
    lines = landed(spark, {FILE: [("A", "02/02/26", "80")], OTHER: [("X", "02/02/26", "N/A")], "drop_00/RETRAN_NODs_2026-04-05.csv": [("N", "02/02/26", "1")]})
    got = named_tables.restate_resent_files(spark, wh, lines, DAY)
    assert {(r.week_start, r.nod_count) for r in got.collect()} == {(dt.date(2026, 1, 4), 2), (dt.date(2026, 2, 1), 1)}
    assert {(r.source_file, r.APN) for r in named_tables.read(spark, wh, "nods").collect()} == {(FILE, "A"), (OTHER, "A"), (OTHER, "B")}
    assert [r.file_path for r in named_tables.read(spark, wh, "rejected_files").collect()] == [OTHER]
    assert {r.nod_count for r in named_tables.read(spark, wh, "mart_nods_by_city").collect()} == {1}
    before = snapshots.live(spark, wh)
    assert rows(named_tables.restate_resent_files(spark, wh, lines, DAY)) == rows(got)
    after = snapshots.live(spark, wh)
    assert {n: t for n, t in after.items() if n != "rejected_files"} == {n: t for n, t in before.items() if n != "rejected_files"}
    # A version without data lines leaves no record of the file.
    named_tables.restate_resent_files(spark, wh, landed(spark, {FILE: []}), DAY)
    assert {r.source_file for r in named_tables.read(spark, wh, "nods").collect()} == {OTHER}


def test_a_failed_load_or_repair_keeps_the_earlier_tables(spark, tmp_path, monkeypatch):
    wh = str(tmp_path / "wh")
    named_tables.append_raw(spark, wh, raw_frame(spark, [{"APN": "A"}, {"APN": "B"}]))
    named_tables.append_raw(spark, wh, raw_frame(spark, [{"APN": "A"}], ingest_date=dt.date(2026, 4, 2)))
    before = rows(named_tables.read(spark, wh, "nods"))
    broken = golden_raw(spark).drop("ingest_date").withColumn("APN", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        named_tables.replace_records(spark, wh, broken, DAY)
    monkeypatch.setattr(named_tables, "_write_raw", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError):
        named_tables.undo_repeated_loads(spark, wh)
    assert rows(named_tables.read(spark, wh, "nods")) == before


def test_repeated_loads_are_undone_but_changed_lines_stay(spark, tmp_path):
    wh = str(tmp_path / "wh")
    one = [{"APN": "A", "note": None, "marks": "x"}, {"APN": "A", "note": None, "marks": "x"}, {"APN": "B", "ltv": 1.0}]
    named_tables.append_raw(spark, wh, raw_frame(spark, one, FILE))
    named_tables.append_raw(spark, wh, raw_frame(spark, [*one[:2], {"APN": "B", "ltv": 2.0}], FILE, dt.date(2026, 4, 2)))
    named_tables.append_raw(spark, wh, raw_frame(spark, one, OTHER))
    got = {tuple(r) for r in named_tables.undo_repeated_loads(spark, wh).collect()}
    assert got == {(FILE, 6, 4, 2, 2), (OTHER, 3, 3, 1, 1)}
    left = named_tables.read(spark, wh, "nods").where(F.col("source_file") == FILE)
    assert {(r.file_line, r.ltv, str(r.ingest_date)) for r in left.collect()} == {(2, None, "2026-03-30"), (3, None, "2026-03-30"), (4, 1.0, "2026-03-30"), (4, 2.0, "2026-04-02")}
    before = snapshots.live(spark, wh)
    assert {tuple(r)[1:3] for r in named_tables.undo_repeated_loads(spark, wh).collect()} == {(4, 4), (3, 3)}
    assert snapshots.live(spark, wh) == before


def test_pruning_keeps_the_newest_versions_and_never_the_live_one_less(spark, tmp_path):
    wh = str(tmp_path / "wh")
    for apn in "ABC":
        named_tables.append_raw(spark, wh, raw_frame(spark, [{"APN": apn, "Situs_City": "IRVINE", "recording_date": "01/05/26"}]))
        named_tables.refresh_marts(spark, wh)
    raw = named_tables.read(spark, wh, "nods").count()
    kept = {tuple(r) for r in named_tables.prune_marts(spark, wh).collect()}
    assert {r for r in kept if r[0] == "city"} == {("city", 2, 1, 2, False), ("city", 3, 1, 3, True)}
    assert {r for r in kept if r[0] == "lender"} == {("lender", 2, 0, None, False), ("lender", 3, 0, None, True)}
    assert len(os.listdir(f"{wh}/mart_nods_by_city")) == 2
    assert snapshots.prune(spark, wh, named_tables.MARTS.values()) == 0
    assert {r.version for r in named_tables.prune_marts(spark, wh, keep=0).collect()} == {3}
    assert named_tables.read(spark, wh, "nods").count() == raw


def test_bootstrap_reports_rejected_files_and_forgets_earlier_runs(spark, tmp_path):
    wh = str(tmp_path / "wh")
    bad, undated = "drop_00/RETRAN_NODs_2026-10-05.csv", "drop_00/RETRAN_NODs_extra.csv"
    lines = landed(spark, {FILE: [("A", "01/05/26", "1")], undated: [("U", "01/05/26", "1")], bad: [("X", "01/05/26", "N/A")],
                           "drop_00/RETRAN_NODs_2026-10-02.csv": [("B", "01/06/26", "2")], "drop_00/notes.csv": []})
    first = named_tables.bootstrap(spark, wh, lines, dt.date(2026, 10, 1), DAY)
    found = {(r.phase, r.relation): (r.row_count, r.nod_total) for r in first.collect()}
    assert found["backfill", "nods"] == (2, None) and found["daily", "nods"] == (3, None)
    assert found["daily", "mart_nods_by_county_week"] == (1, 3) and found["daily", "mart_nods_by_lender"] == (0, None)
    assert [r.file_path for r in named_tables.read(spark, wh, "rejected_files").collect()] == [bad]
    assert rows(named_tables.bootstrap(spark, wh, lines, dt.date(2026, 10, 1), DAY)) == rows(first)


def test_weeks_equal_the_mart_over_the_raw_table(spark, tmp_path):
    wh = str(tmp_path / "wh")
    named_tables.append_raw(spark, wh, golden_raw(spark))
    named_tables.merge_weeks(spark, wh)
    got = [tuple(r) for r in named_tables.read(spark, wh, "mart_nods_by_county_week").collect()]
    assert rows_equal(got, [tuple(r) for r in expected_weeks(golden_raw(spark)).collect()])[0]


def test_loads_judge_the_landed_files_once(spark, tmp_path, monkeypatch):
    judged, validate = [], landing.validate_feed_files
    for module in (landing, named_tables, raw_table):
        monkeypatch.setattr(module, "validate_feed_files", lambda lines: judged.append(lines) or validate(lines))
    lines = landed(spark, {FILE: [("1", "03/30/26", 50)], OTHER: [("2", "04/01/26", "N/A")], "drop_01/RETRAN_NODs_2026-04-01.csv": [("3", "04/01/26", 60)]})
    named_tables.bootstrap(spark, str(tmp_path / "wh"), lines, dt.date(2026, 4, 1), DAY)
    assert len(judged) == 1
    assert sorted(r.APN for r in named_tables.read(spark, str(tmp_path / "wh"), named_tables.RAW).collect()) == ["1", "3"]
    rejected = []
    records = raw_table.checked_records(lines, lambda bad: rejected.extend(bad.collect()))
    assert len(judged) == 2 and [r.file_path for r in rejected] == [OTHER]
    assert sorted(r.APN for r in records.collect()) == ["1", "3"]
