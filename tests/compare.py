"""Compare a Spark result with the rows a DuckDB query gives over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("change_lines", "source_files", "call_traces", "connectors", "job_configs")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def same_rows(df, tables_dir: str, sql: str) -> tuple[bool, str]:
    cols, drows = duck(tables_dir, sql)
    assert cols == df.columns, (cols, df.columns)
    got = rows_of(df)
    want = sorted((tuple(_norm(x) for x in r) for r in drows), key=repr)
    if got == want:
        return True, ""
    gs, ws = set(got), set(want)
    return False, f"{len(got)} vs {len(want)} rows; only spark: {list(gs - ws)[:3]}; only sql: {list(ws - gs)[:3]}"
