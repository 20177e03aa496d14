"""Scalar cleaning rules.

Each rule is written once as Spark SQL expression text (``*_expr``) and
exposed as a Column (``F.expr`` of that text), so the same definition serves
DataFrame code and the SQL text of the published staging view.  All rules
are built-in expressions and stay inside whole-stage code generation.

The ``*_sql`` twins state the same rules in DuckDB's dialect; they are used
only to build reference SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recorder county codes and their names; a NULL or empty code is Los Angeles.
COUNTY_NAMES: tuple[tuple[str, str], ...] = (
    ("", "Los Angeles"),
    ("OC", "Orange"),
    ("RI", "Riverside"),
    ("SD", "San Diego"),
    ("SR", "San Bernardino"),
    ("VE", "Ventura"),
)

# Two-digit years up to this value are 20xx, later ones 19xx (window 1969-2068).
CENTURY_PIVOT = 68

SHORT_DATE = r"^\s*(\d{1,2})/(\d{1,2})/(\d{1,2})\s*$"
LONG_DATE = r"^\s*(\d{1,2})/(\d{1,2})/(\d{1,4})\s*$"
WHOLE_NUMBER = r"^\s*([+-]?\d+)\s*$"
DECIMAL_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def ref(name: str) -> str:
    """SQL reference to a column name."""
    return "`" + name.replace("`", "``") + "`"


def _lit(pattern: str) -> str:
    # Spark SQL string literal; backslashes are escaped for the SQL parser.
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def county_label_expr(x: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in COUNTY_NAMES)
    return f"(CASE coalesce({x}, '') {whens} ELSE {x} END)"


def safe_int_expr(x: str) -> str:
    return f"try_cast(regexp_extract({x}, {_lit(WHOLE_NUMBER)}, 1) AS BIGINT)"


def safe_double_expr(x: str) -> str:
    return f"try_cast(regexp_extract({x}, {_lit(DECIMAL_NUMBER)}, 1) AS DOUBLE)"


def _mdy_expr(x: str, pattern: str, window: str) -> str:
    # One regular expression picks out the M/D/Y text; its parts come from a split.  No branch
    # is conditional, so the shared parts are computed once per row.  ``window`` says which
    # years take the century window: "all", "none", or "short" (years of one or two digits).
    mdy = pattern.replace("(", "").replace(")", "")
    mdy = mdy.replace(r"^\s*", r"^\s*(").replace(r"\s*$", r")\s*$")
    parts = f"split(regexp_extract({x}, {_lit(mdy)}, 1), '/')"
    year_text = f"try_element_at({parts}, 3)"
    year = f"try_cast({year_text} AS INT)"
    century = f"(1900 + 100 * CAST({year} <= {CENTURY_PIVOT} AS INT))"
    if window == "all":
        year = f"({year} + {century})"
    elif window == "short":
        year = f"({year} + CAST(length({year_text}) <= 2 AS INT) * {century})"
    iso = (f"concat(lpad(CAST(nullif({year}, 0) AS STRING), 4, '0'), '-', "
           f"lpad(try_element_at({parts}, 1), 2, '0'), '-', "
           f"lpad(try_element_at({parts}, 2), 2, '0'))")
    return f"try_to_date({iso}, 'yyyy-MM-dd')"


def parse_date_short_expr(x: str) -> str:
    return _mdy_expr(x, SHORT_DATE, "all")


def parse_date_long_expr(x: str) -> str:
    return _mdy_expr(x, LONG_DATE, "none")


def parse_date_either_expr(x: str) -> str:
    # The short form, then the long one, in one pass: a text whose year has one or two digits
    # and fails the short form fails the long form too (both calendars agree on leap days for
    # such years, and year 0 is never a date), so the long pattern with the window applied to
    # short years gives the same dates.
    return _mdy_expr(x, LONG_DATE, "short")


def week_start_expr(d: str) -> str:
    return f"date_sub(next_day({d}, 'SUN'), 7)"


def county_label(name: str) -> Column:
    """County name for a feed code: NULL or '' is Los Angeles, known codes are
    named, anything else passes through with no trimming or case folding."""
    return F.expr(county_label_expr(ref(name)))


def safe_int(name: str) -> Column:
    """Whole number from text (optional sign, digits, surrounding blanks) within
    the 64-bit range; anything else is NULL."""
    return F.expr(safe_int_expr(ref(name)))


def safe_double(name: str) -> Column:
    """Decimal number from text (sign, digits, optional point and fraction,
    optional exponent); anything else, such as '2d' or '1,200', is NULL."""
    return F.expr(safe_double_expr(ref(name)))


def parse_date_short(name: str) -> Column:
    """M/D/YY with the 1969-2068 century window; every other form is NULL."""
    return F.expr(parse_date_short_expr(ref(name)))


def parse_date_long(name: str) -> Column:
    """M/D/Y with the year taken as written (one to four digits); else NULL."""
    return F.expr(parse_date_long_expr(ref(name)))


def parse_date_either(name: str) -> Column:
    """The two-digit-year form first, then the full-year form."""
    return F.expr(parse_date_either_expr(ref(name)))


def week_start(name: str) -> Column:
    """The Sunday on or before a date."""
    return F.expr(week_start_expr(ref(name)))


# DuckDB twins, used to write reference SQL.

def county_label_sql(x: str) -> str:
    return county_label_expr(x)


def safe_int_sql(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?\\d+\\s*') "
            f"THEN try_cast(regexp_extract({x}, '[+-]?\\d+') AS BIGINT) END)")


def safe_double_sql(x: str) -> str:
    num = "[+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?"
    return (f"(CASE WHEN regexp_full_match({x}, '\\s*{num}\\s*') "
            f"THEN try_cast(regexp_extract({x}, '{num}') AS DOUBLE) END)")


def _mdy_sql(x: str, pattern: str, pivot: bool) -> str:
    y = f"try_cast(regexp_extract({x}, '{pattern}', 3) AS INTEGER)"
    if pivot:
        y = f"(CASE WHEN {y} <= {CENTURY_PIVOT} THEN {y} + 2000 ELSE {y} + 1900 END)"
    m = f"lpad(regexp_extract({x}, '{pattern}', 1), 2, '0')"
    d = f"lpad(regexp_extract({x}, '{pattern}', 2), 2, '0')"
    return (f"(CASE WHEN regexp_matches({x}, '{pattern}') AND {y} >= 1 THEN "
            f"try_cast(lpad(CAST({y} AS VARCHAR), 4, '0') || '-' || {m} || '-' || {d} AS DATE) END)")


def parse_date_short_sql(x: str) -> str:
    return _mdy_sql(x, SHORT_DATE, True)


def parse_date_long_sql(x: str) -> str:
    return _mdy_sql(x, LONG_DATE, False)


def parse_date_either_sql(x: str) -> str:
    return f"coalesce({parse_date_short_sql(x)}, {parse_date_long_sql(x)})"


def week_start_sql(d: str) -> str:
    return f"CAST({d} - CAST(dayofweek({d}) AS INTEGER) AS DATE)"
