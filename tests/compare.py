"""Helpers to compare a Spark result with a DuckDB statement over the same feeds."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

FEEDS = ["order_lines", "order_lines_legacy", "customer_feed", "product_feed", "ship_locations", "order_status", "price_list"]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v) if not isinstance(v, (int, float)) else v)
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=0, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, source_dir: str, sql: str, ordered: bool = False, tol: float = 1e-9):
    """Spark rows equal DuckDB rows (as multisets unless ``ordered``), column names included."""
    cols, expected = duck_rows(source_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), (g, w)
