"""Landed-file reads and streams: exactly-once per file across restarts, late filings counted in their week."""

import datetime as dt

import pytest

from nodflow.schema import FEED_FIELDS
from nodflow.streaming import ingest
from tests.test_landing import csv_line

HEADER = ",".join(FEED_FIELDS)


def filing(apn, county, recording_date, ltv="80.0"):
    values = [None] * len(FEED_FIELDS)
    values[FEED_FIELDS.index("APN")] = apn
    values[FEED_FIELDS.index("county")] = county
    values[FEED_FIELDS.index("recording_date")] = recording_date
    values[FEED_FIELDS.index("ltv")] = ltv
    return csv_line(values)


def land(root, name, lines, folder="drop_00"):
    d = root / folder
    d.mkdir(parents=True, exist_ok=True)
    (d / name).write_text("\n".join(lines) + "\n")


def test_file_audit_restarts_without_repeating(spark, tmp_path):
    root = tmp_path / "landing"
    land(root, "RETRAN_NODs_2026-04-01.csv", [HEADER, filing("A-1", "OC", "03/30/26"), filing("A-2", "", "03/31/26")])
    land(root, "RETRAN_NODs_2026-04-02.csv", [HEADER, filing("A-3", "RI", "04/01/26"), filing("A-4", "RI", "04/01/26", "N/A")])
    land(root, "notes.csv", ["file,comment", "a,b"])
    out, cp = str(tmp_path / "audit"), str(tmp_path / "cp")
    first = {r.file_path: tuple(r)[1:] for r in ingest.stream_file_audit(spark, str(root), out, cp).collect()}
    assert first == {
        "drop_00/RETRAN_NODs_2026-04-01.csv": (3, 2, 0, True),
        "drop_00/RETRAN_NODs_2026-04-02.csv": (3, 2, 1, False),
    }
    again = ingest.stream_file_audit(spark, str(root), out, cp).collect()
    assert len(again) == 2
    land(root, "RETRAN_NODs_2026-04-03.csv", [HEADER])
    third = {r.file_path: tuple(r)[1:] for r in ingest.stream_file_audit(spark, str(root), out, cp).collect()}
    assert len(third) == 3 and third["drop_00/RETRAN_NODs_2026-04-03.csv"] == (1, 0, 0, True)


def test_weekly_counts_take_late_filings_once(spark, tmp_path):
    root = tmp_path / "landing"
    land(root, "RETRAN_NODs_2026-04-01.csv", [HEADER, filing("A-1", "OC", "03/30/26"), filing("A-2", "OC", "03/31/26")])
    table, cp = str(tmp_path / "counts"), str(tmp_path / "cp")
    day = dt.date(2027, 1, 8)
    counts = {(r.week_start, r.county_name): r.nod_count for r in ingest.stream_weekly_counts(spark, str(root), table, cp, day).collect()}
    assert counts == {(dt.date(2026, 3, 29), "Orange"): 2}
    # A file landing much later with a filing recorded a year earlier, and a rejected file.
    land(root, "RETRAN_NODs_2026-06-01.csv", [HEADER, filing("A-9", "OC", "03/31/25"), filing("A-1", "OC", "03/30/26")])
    land(root, "RETRAN_NODs_2026-06-02.csv", [HEADER, filing("A-5", "OC", "03/30/26"), "1,2"])
    counts = {(r.week_start, r.county_name): r.nod_count for r in ingest.stream_weekly_counts(spark, str(root), table, cp, day).collect()}
    assert counts == {(dt.date(2026, 3, 29), "Orange"): 3, (dt.date(2025, 3, 30), "Orange"): 1}
    again = {(r.week_start, r.county_name): r.nod_count for r in ingest.stream_weekly_counts(spark, str(root), table, cp, day).collect()}
    assert again == counts


def test_stream_ingest_equals_a_backfill(spark, tmp_path):
    from nodflow.operators import marts, staging
    from nodflow.plans import raw_table
    from nodflow.sources.tables import read_raw

    root = tmp_path / "landing"
    land(root, "RETRAN_NODs_2026-04-01.csv", [HEADER, filing("A-1", "OC", "03/30/26"), filing("A-2", "", "03/31/26")])
    land(root, "RETRAN_NODs_2026-04-02.csv", [HEADER, filing("A-3", "RI", "04/01/26")], folder="drop_01")
    day = dt.date(2027, 1, 8)
    summary = ingest.stream_ingest(spark, str(root), str(tmp_path / "raw"), str(tmp_path / "cp"), str(tmp_path / "wh"), (), day)
    got = {r.mart: (r.mart_rows, r.nod_total) for r in summary.collect()}
    land(root, "RETRAN_NODs_2026-04-03.csv", [HEADER, "1,2"])
    rejected = []
    with pytest.raises(ValueError):
        raw_table.scan_history(spark, str(root))
    backfill = raw_table.ingest_layout(raw_table.scan_history(spark, str(root), on_rejected=lambda bad: rejected.extend(bad.collect())), day)
    assert [r.file_path for r in rejected] == ["drop_00/RETRAN_NODs_2026-04-03.csv"]
    weekly = marts.mart_county_week(staging.stage_filings(backfill))
    assert got["county_week"] == (weekly.count(), 3)
    streamed = read_raw(spark, [str(tmp_path / "raw")])
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, backfill.collect()))


def test_stream_ingest_before_anything_has_landed(spark, tmp_path):
    root, day = tmp_path / "landing", dt.date(2027, 1, 8)
    (root / "drop_00").mkdir(parents=True)
    places = [str(tmp_path / p) for p in ("raw", "cp", "wh")]
    summary = ingest.stream_ingest(spark, str(root), *places, (), day)
    assert {r.mart: r.nod_total for r in summary.collect()} == {"county_week": 0, "city": 0, "lender": 0}
    land(root, "RETRAN_NODs_2026-04-01.csv", [HEADER, filing("A-1", "OC", "03/30/26")])
    summary = ingest.stream_ingest(spark, str(root), *places, (), day)
    assert {r.mart: r.nod_total for r in summary.collect()}["county_week"] == 1


def forget_last_commit(cp):
    # Simulates a crash after a batch wrote its output but before the stream recorded the batch
    # as done: on restart the same batch runs again over the same files.
    commits = sorted((cp / "commits").iterdir(), key=lambda p: int(p.name) if p.name.isdigit() else -1)
    last = [p for p in commits if p.name.isdigit()][-1]
    last.unlink()
    crc = cp / "commits" / f".{last.name}.crc"
    if crc.exists():
        crc.unlink()


def test_replayed_batches_do_not_double_count(spark, tmp_path):
    root = tmp_path / "landing"
    land(root, "RETRAN_NODs_2026-04-01.csv", [HEADER, filing("A-1", "OC", "03/30/26"), filing("A-2", "OC", "03/31/26")])
    day = dt.date(2027, 1, 8)
    table, cp = str(tmp_path / "counts"), tmp_path / "cp"
    first = {(r.week_start, r.county_name): r.nod_count for r in ingest.stream_weekly_counts(spark, str(root), table, str(cp), day).collect()}
    forget_last_commit(cp)
    again = {(r.week_start, r.county_name): r.nod_count for r in ingest.stream_weekly_counts(spark, str(root), table, str(cp), day).collect()}
    assert again == first == {(dt.date(2026, 3, 29), "Orange"): 2}

    out, acp = str(tmp_path / "audit"), tmp_path / "audit_cp"
    audited = sorted(map(tuple, ingest.stream_file_audit(spark, str(root), out, str(acp)).collect()))
    forget_last_commit(acp)
    assert sorted(map(tuple, ingest.stream_file_audit(spark, str(root), out, str(acp)).collect())) == audited

    from nodflow.sources.tables import read_raw

    raw, rcp = str(tmp_path / "raw"), tmp_path / "raw_cp"
    ingest.stream_ingest(spark, str(root), raw, str(rcp), str(tmp_path / "wh"), (), day)
    loaded = read_raw(spark, [raw]).count()
    forget_last_commit(rcp)
    summary = ingest.stream_ingest(spark, str(root), raw, str(rcp), str(tmp_path / "wh"), (), day)
    assert loaded == read_raw(spark, [raw]).count() == 2
    assert {r.mart: r.nod_total for r in summary.collect()}["county_week"] == 2


def test_scan_day_reads_only_its_folder(spark, tmp_path):
    from nodflow.plans import raw_table

    root = tmp_path / "landing"
    land(root, "RETRAN_NODs_2026-04-01.csv", [HEADER, filing("A-1", "OC", "03/30/26")], folder="drop_00")
    land(root, "RETRAN_NODs_2026-04-01.csv", [HEADER, filing("B-1", "RI", "03/30/26"), "1,2"], folder="drop_01")
    got = raw_table.scan_day(spark, str(root), "drop_00", dt.date(2026, 4, 1)).select("source_file", "file_line", "APN")
    assert [tuple(r) for r in got.collect()] == [("drop_00/RETRAN_NODs_2026-04-01.csv", 2, "A-1")]
    with pytest.raises(ValueError):
        raw_table.scan_day(spark, str(root), "drop_01", dt.date(2026, 4, 1))
    with pytest.raises(FileNotFoundError):
        raw_table.scan_day(spark, str(root), "drop_00", dt.date(2026, 4, 2))
    with pytest.raises(Exception):
        raw_table.scan_day(spark, str(root), "drop_09", dt.date(2026, 4, 1))
