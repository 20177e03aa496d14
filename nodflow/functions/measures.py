"""Exact aggregate measures.

Means and totals are taken over each value rounded to six decimals, in
decimal arithmetic, and then rounded to two decimals with ties away from
zero.  Floating-point means depend on summation order and differ between
engines near ties; exact arithmetic does not.  The rounding division is done
on integers so a very large group cannot round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "DECIMAL(28,6)"


def _exact(name: str) -> str:
    return f"try_cast(`{name}` AS {EXACT_TYPE})"


def rounded_mean_expr(s: str, n: str) -> str:
    """Spark SQL: the mean ``s / n`` of an exact six-decimal sum, rounded half away from zero to 2 places.

    Computed as an integer division of ``s * 10^6 + n / 2 * 10^4`` by
    ``n * 10^4``, so the result is exact however large ``n`` is; NULL when
    ``n`` is 0.  Means too large for a 64-bit quotient are divided as decimals.
    """
    whole = f"CAST(sign({s}) * ((abs({s}) * 1000000 + 5000 * {n}) div nullif(10000 * {n}, 0)) AS DOUBLE) / 100"
    return f"CASE WHEN abs({s}) < 90000000000000000BD * {n} THEN {whole} ELSE CAST({s} / nullif({n}, 0) AS DOUBLE) END"


def exact_sum_expr(name: str) -> str:
    """Spark SQL aggregate: exact six-decimal sum of a column (DECIMAL(38,6))."""
    return f"sum({_exact(name)})"


def exact_count_expr(name: str) -> str:
    """Spark SQL aggregate: number of values that take part in the exact sum."""
    return f"count({_exact(name)})"


def exact_mean(name: str) -> Column:
    """Aggregate: mean of a column, exact over six decimals, rounded half away from zero to 2 places.

    NULL when the group has no value.  Must be used inside ``agg``.
    """
    return F.expr(rounded_mean_expr(exact_sum_expr(name), exact_count_expr(name)))


def mean_from_parts(sum_col: str, count_col: str) -> Column:
    """Rounded mean from stored exact-sum and count columns (no aggregation)."""
    return F.expr(rounded_mean_expr(f"`{sum_col}`", f"`{count_col}`"))


def exact_total(name: str) -> Column:
    """Aggregate: sum of a column, exact over six decimals, rounded to 2 places; NULL if no value."""
    return F.expr(f"CAST(round(sum({_exact(name)}), 2) AS DOUBLE)")


def round_measure(value: Column | str) -> Column:
    """Round a single number to 2 places, ties away from zero, after six-decimal exactness."""
    c = F.col(value) if isinstance(value, str) else value
    return F.round(c.try_cast(EXACT_TYPE), 2).cast("double")


# DuckDB twins for reference SQL.

def exact_mean_sql(x: str) -> str:
    s = f"sum(CAST(try_cast({x} AS {EXACT_TYPE}) * 1000000 AS HUGEINT))"
    n = f"count(try_cast({x} AS {EXACT_TYPE}))"
    return (f"(CAST(sign({s}) * ((abs({s}) + 5000 * {n}) // nullif(10000 * {n}, 0)) AS DOUBLE) / 100)")


def exact_total_sql(x: str) -> str:
    s = f"sum(CAST(try_cast({x} AS {EXACT_TYPE}) * 1000000 AS HUGEINT))"
    return f"(CAST(sign({s}) * ((abs({s}) + 5000) // 10000) AS DOUBLE) / 100)"
