"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

OWN_TABLES = ("nod_feed", "feed_lines", "landed_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in OWN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} vs reference {b}"
    return True, ""


def check(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> tuple[bool, str]:
    con = duck(data_dir)
    ref = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    if list(spark_df.columns) != names:
        return False, f"columns differ: {spark_df.columns} vs {names}"
    return rows_equal([tuple(r) for r in spark_df.collect()], ref, rel)
