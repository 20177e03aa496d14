"""Cleaning rules: the documented cases plus brute-force properties."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from nodflow.functions import measures, parsing

D = dt.date

DATE_CASES = [
    ("03/28/26", D(2026, 3, 28), D(2026, 3, 28), D(2026, 3, 22)),
    ("03/29/26", D(2026, 3, 29), D(2026, 3, 29), D(2026, 3, 29)),
    ("03/28/2026", None, D(2026, 3, 28), D(2026, 3, 22)),
    ("3/8/26", D(2026, 3, 8), D(2026, 3, 8), D(2026, 3, 8)),
    ("01/01/26", D(2026, 1, 1), D(2026, 1, 1), D(2025, 12, 28)),
    ("12/31/68", D(2068, 12, 31), D(2068, 12, 31), D(2068, 12, 30)),
    ("01/01/69", D(1969, 1, 1), D(1969, 1, 1), D(1968, 12, 29)),
    ("02/29/00", D(2000, 2, 29), D(2000, 2, 29), D(2000, 2, 27)),
    ("02/30/26", None, None, None),
    ("00/00/00", None, None, None),
    ("2026-03-28", None, None, None),
    ("03/28/26 10:00", None, None, None),
    (" 12/28/23 ", D(2023, 12, 28), D(2023, 12, 28), D(2023, 12, 24)),
    ("N/A", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]

NUMBER_CASES = [
    ("3", 3, 3.0), ("+3", 3, 3.0), ("3.0", None, 3.0), ("2.5", None, 2.5), ("1e3", None, 1000.0),
    ("1,200", None, None), ("2d", None, None), ("1f", None, None), ("N/A", None, None), ("", None, None),
    ("1 1/2", None, None), ("1600 SF", None, None), (" 7 ", 7, 7.0), ("99999999999999999999", None, 1e20),
    (None, None, None),
]


def test_date_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in DATE_CASES], "t string")
    got = df.select(
        "t",
        parsing.parse_date_short("t").alias("s"),
        parsing.parse_date_either("t").alias("e"),
    ).withColumn("w", parsing.week_start("e")).collect()
    assert [(r.t, r.s, r.e, r.w) for r in got] == DATE_CASES


def test_either_form_equals_short_then_long(spark):
    from pyspark.sql import functions as F

    years = ["0", "00", "1", "01", "4", "04", "68", "69", "96", "100", "0100", "1900", "2000", "2100", "9999", "0000"]
    texts = [f"{m}/{d}/{y}" for m in (0, 1, 2, 4, 12, 13) for d in (0, 1, 28, 29, 30, 31, 32) for y in years]
    texts += [" 2/29/00 ", "\t3/4/05", "3/4/05\n", "1/1/10000", "1//20", "/1/20", "1/1/", "+1/1/20", "1/1/-5"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    stepwise = F.coalesce(parsing.parse_date_short("t"), parsing.parse_date_long("t"))
    got = df.select("t", parsing.parse_date_either("t").alias("e"), stepwise.alias("s")).collect()
    assert [r.t for r in got if r.e != r.s] == []
    assert sum(r.e is not None for r in got) > 200  # the grid holds many real dates


def test_long_form_takes_year_as_written(spark):
    df = spark.createDataFrame([("03/28/26",), ("1/2/0026",), ("1/2/0",), ("03/28/2026",)], "t string")
    got = [r.v for r in df.select(parsing.parse_date_long("t").alias("v")).collect()]
    assert got == [D(26, 3, 28), D(26, 1, 2), None, D(2026, 3, 28)]


def test_number_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in NUMBER_CASES], "t string")
    got = df.select("t", parsing.safe_int("t").alias("i"), parsing.safe_double("t").alias("d")).collect()
    assert [(r.t, r.i, r.d) for r in got] == NUMBER_CASES


def test_county_labels(spark):
    codes = [None, "", "OC", "RI", "SD", "SR", "VE", "KE", "oc", "LA", " ", "SD "]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r.n for r in df.select(parsing.county_label("c").alias("n")).collect()]
    assert got == ["Los Angeles", "Los Angeles", "Orange", "Riverside", "San Diego", "San Bernardino",
                   "Ventura", "KE", "oc", "LA", " ", "SD "]


def test_rounding_ties_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (1.005,), (None,)], "x double")
    got = [r.r for r in df.select(measures.round_measure("x").alias("r")).collect()]
    assert got == [0.13, -0.13, 1.01, None]


def test_exact_mean_of_a_large_group_rounds_once(spark):
    # n = 40001 values whose true mean is just below a tie: 1.004999975...
    n = 40001
    df = spark.range(n).selectExpr("CASE WHEN id = 0 THEN 1.004 ELSE 1.005 END AS x")
    got = df.agg(measures.exact_mean("x").alias("m")).collect()[0]["m"]
    assert got == 1.0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(0, 120)), min_size=1, max_size=30))
def test_short_dates_match_a_brute_force(spark, parts):
    texts = [f"{m}/{d}/{y:02d}" if y < 100 else f"{m}/{d}/{y}" for m, d, y in parts]

    def expected(m, d, y):
        if y >= 100:
            return None
        year = 2000 + y if y <= 68 else 1900 + y
        try:
            return D(year, m, d)
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parsing.parse_date_short("t").alias("v")).collect()]
    assert got == [expected(*p) for p in parts]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.dates(D(1900, 1, 1), D(2100, 12, 31)), min_size=1, max_size=30))
def test_week_start_is_the_sunday_on_or_before(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(parsing.week_start("d").alias("w")).collect()]
    for d, w in zip(days, got):
        assert w.weekday() == 6 and 0 <= (d - w).days <= 6
