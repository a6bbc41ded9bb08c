"""Compare a Spark DataFrame with a DuckDB statement over the same feed tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

FEED_TABLES = ["source_buyers", "source_sales", "source_transactions", "landing_lines"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, folder: str, sql: str):
    cols, expected = duck_rows(folder, sql)
    assert df.columns == list(cols), f"columns {df.columns} != {list(cols)}"
    got = bag(tuple(r) for r in df.collect())
    want = bag(expected)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"first differing row: {g} != {w}"
