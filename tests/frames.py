"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["order_lines", "order_feed", "order_export"]


def duckdb_rows(tables_dir: str, sql: str, tables: list[str] = TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int, Decimal)) and isinstance(b, (float, int, Decimal)) and not (
        isinstance(a, bool) or isinstance(b, bool)
    ):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected_names: list[str], expected_rows: list[tuple], float_cols=()):
    """Assert the Spark result holds the same multiset of rows as the expected ones."""
    assert spark_df.columns == expected_names, (spark_df.columns, expected_names)
    got = sorted([tuple(_canon(v) for v in r) for r in spark_df.collect()], key=_sort_key)
    exp = sorted([tuple(_canon(v) for v in r) for r in expected_rows], key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        if not all(_close(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"row {i} differs:\n got {g}\n exp {e}")


def assert_matches_sql(spark_df, tables_dir: str, sql: str):
    names, rows = duckdb_rows(tables_dir, sql)
    assert_same_rows(spark_df, names, rows)
