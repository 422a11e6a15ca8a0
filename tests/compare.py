"""Bag comparison of a Spark DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from storepulse.sources import SCHEMAS


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, Decimal)):
        return Decimal(v).normalize() if isinstance(v, Decimal) else Decimal(v)
    if isinstance(v, float):
        return Decimal(repr(v)).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(df, source_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = bag(df.collect())
    want = bag(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"bags differ ({sum(got.values())} vs {sum(want.values())} rows); "
                             f"only in Spark: {extra}; only in DuckDB: {missing}")
