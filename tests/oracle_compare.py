"""Run a reference SQL statement in DuckDB and compare its rows with a DataFrame."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["search_feeds", "result_pages", "batch_files", "batch_records", "listings",
          "listing_history", "sighting_log", "load_ledger"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def rows_of_sql(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def rows_of_df(df):
    return df.columns, [tuple(norm(v) for v in r) for r in df.collect()]


def compare(df, con, sql: str):
    got_cols, got = rows_of_df(df)
    want_cols, want = rows_of_sql(con, sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    key = repr
    got_s, want_s = sorted(got, key=key), sorted(want, key=key)
    if got_s != want_s:
        gs, ws = set(got_s), set(want_s)
        extra = [r for r in got_s if r not in ws][:3]
        missing = [r for r in want_s if r not in gs][:3]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}")
