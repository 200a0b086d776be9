"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["flights", "airports", "states", "airlines", "ontime_csv_lines"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return ("", "")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", f"{v:.6g}")
    if isinstance(v, bool):
        return ("b", str(v))
    if isinstance(v, int):
        return ("f", f"{float(v):.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def canonical(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False):
    names, expected = duckdb_rows(folder, sql)
    actual = [tuple(r) for r in df.collect()]
    assert df.columns == names, (df.columns, names)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in actual] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, e = canonical(actual), canonical(expected)
        if a != e:
            diff = [(x, y) for x, y in zip(a, e) if x != y][:5]
            raise AssertionError(f"rows differ, first differences: {diff}")
