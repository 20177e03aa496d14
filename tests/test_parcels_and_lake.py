"""Parcel and lake reports over hand-made rows, with results worked out from their definitions."""

import datetime as dt

from nodflow.operators import lake, lenders, nowcast, parcels, staging
from nodflow.schema import FEED_FIELDS
from tests.fixtures import raw_frame

FILE = "drop_00/RETRAN_NODs_2026-03-30.csv"


def test_the_latest_notice_is_one_whole_row(spark):
    raw = raw_frame(spark, [
        {"APN": "A", "recording_date": "03/01/26", "beneficiary_name": "OLD", "ltv": 80.0, "file_line": 2},
        {"APN": "A", "recording_date": "03/02/26", "beneficiary_name": None, "ltv": None, "file_line": 3},
        {"APN": "A", "recording_date": None, "beneficiary_name": "UNDATED", "ingest_date": dt.date(2027, 1, 1), "file_line": 4},
        {"APN": "B", "recording_date": "03/02/26", "beneficiary_name": "FIRST", "file_line": 9},
        {"APN": "B", "recording_date": "03/02/26", "beneficiary_name": "LATER FILE", "source_file": "drop_01/x.csv", "file_line": 5},
        {"APN": ""}, {"APN": None},
    ])
    got = {r.apn: (r.filings, r.lender_name, r.ltv, r.file_line) for r in parcels.latest_notices(staging.stage_loads(raw)).collect()}
    assert got == {"A": (3, None, None, 3), "B": (2, "LATER FILE", None, 5)}


def test_notices_join_into_episodes_by_the_gap_between_them(spark):
    days = ["01/01/20", "12/31/20", "12/31/20", "12/31/21", "01/01/23", None]
    rows = [{"APN": "A", "recording_date": d, "document_number": n, "sale_date": "02/01/23" if d == "01/01/23" else None} for d, n in zip(days, "1223 5")]
    got = sorted(map(tuple, parcels.default_episodes(staging.stage_filings(raw_frame(spark, rows))).collect()))
    assert got == [
        ("A", 1, dt.date(2020, 1, 1), dt.date(2021, 12, 31), 4, 3, None, None),
        ("A", 2, dt.date(2023, 1, 1), dt.date(2023, 1, 1), 1, 1, dt.date(2023, 2, 1), 366),
    ]


def test_headers_that_rename_or_recase_misplace_nothing(spark):
    names = list(FEED_FIELDS)
    swapped = [names[1], names[0], *names[2:]]
    headers = {
        "same": "﻿" + ",".join(names) + "\r", "case": ",".join(names).lower(), "renamed": ",".join(["loan_to_value", *names[1:]]),
        "swapped": ",".join(swapped), "quoted": '"ltv",' + ",".join(names[1:]), "short": ",".join(names[:-1]), "long": ",".join([*names, "x"]), "empty": "",
    }
    lines = [(f"drop_00/RETRAN_NODs_{k}.csv", n, h if n == 1 else "x") for k, h in headers.items() for n in (1, 2)] + [("drop_00/notes.csv", 1, "a")]
    got = {r.file_path[20:-4]: tuple(r)[1:] for r in lake.header_drift(spark.createDataFrame(lines, "file_path string, line_no int, line string")).collect()}
    lowered = sum(n != n.lower() for n in names)
    assert got == {
        "same": (109, 0, 0), "case": (109, lowered, 0), "renamed": (109, 1, 0), "swapped": (109, 2, 2), "quoted": (109, 0, 0),
        "short": (108, 1, 0), "long": (110, 0, 0), "empty": (1, 109, 0),
    }


def test_states_of_landed_and_loaded_files(spark):
    def path(day):
        return f"drop_00/RETRAN_NODs_{day}.csv"

    at = dt.datetime(2026, 3, 30, 12, tzinfo=dt.timezone.utc)
    landed = spark.createDataFrame([(path(d), at if d != "resent" else at + dt.timedelta(days=3)) for d in ("waiting", "loaded", "resent")] + [("drop_00/notes.csv", at)], "file_path string, landed_at timestamp")
    raw = raw_frame(spark, [
        {"source_file": path("loaded"), "file_line": 2}, {"source_file": path("loaded"), "file_line": 3},
        {"source_file": path("resent"), "file_line": 2}, {"source_file": path("resent"), "file_line": 2, "ingest_date": dt.date(2026, 4, 1)},
        {"source_file": path("gone"), "file_line": 2}, {"source_file": "drop_00/other.csv", "file_line": 2},
    ])
    got = {r.file_path[20:-4]: (r.raw_rows, r.load_days, r.last_load, r.repeated, r.state) for r in lake.load_reconciliation(landed, raw).collect()}
    first = dt.date(2026, 3, 30)
    assert got == {
        "waiting": (0, 0, None, False, "waiting"), "loaded": (2, 1, first, False, "loaded"),
        "resent": (2, 2, dt.date(2026, 4, 1), True, "resent"), "gone": (1, 1, first, False, "not_landed"),
    }


def test_spellings_of_a_lender_share_its_commonest_name(spark):
    names = ["Acme Bank, N.A."] * 2 + ["ACME BANK NA", "acme-bank na", "Société 1", "SOCIÉTÉ 1", "Societe 1", "--", "..", "", None]
    raw = raw_frame(spark, [{"APN": "A", "beneficiary_name": n} for n in names])
    got = {r.lender_name: tuple(r)[1:] for r in lenders.unify_lenders(staging.stage_filings(raw)).collect()}
    acme = ("Acme Bank, N.A.", 4, 1)
    assert got == {
        "Acme Bank, N.A.": (2, *acme), "ACME BANK NA": (1, *acme), "acme-bank na": (1, *acme), "--": (1, "--", 2, 2), "..": (1, "--", 2, 2),
        "SOCIÉTÉ 1": (1, "SOCIÉTÉ 1", 2, 3), "Société 1": (1, "SOCIÉTÉ 1", 2, 3), "Societe 1": (1, "Societe 1", 1, 4),
    }


def test_recent_weeks_are_scaled_by_the_delays_of_earlier_ones(spark):
    def filings(recorded, arrived, n, first=2, **more):
        file = f"drop_00/RETRAN_NODs_{arrived}.csv"
        return [{"APN": "A", "county": "OC", "recording_date": recorded, "source_file": file, "file_line": first + i, **more} for i in range(n)]

    # Weeks of 4, 11 and 18 January: half of the first week's filings came a week late.
    rows = filings("01/05/26", "2026-01-06", 2) + filings("01/05/26", "2026-01-13", 2) + filings("01/12/26", "2026-01-13", 3, 10)
    rows += filings("01/12/26", "2026-01-20", 3) + filings("01/19/26", "2026-01-20", 5, 10)
    rows += filings("01/19/26", "2026-01-20", 5, 10, ingest_date=dt.date(2026, 2, 1)) + filings("12/01/25", "2026-01-20", 1, 50) + filings(None, "2026-01-20", 1, 51)
    got = {r.week_start.day: (r.seen, r.expected) for r in nowcast.weekly_nowcast(staging.stage_loads(raw_frame(spark, rows))).collect()}
    assert got == {4: (4, 4.0), 11: (6, 6.0), 18: (5, 10.0)}
