"""Run a job in Spark and its SQL statement in DuckDB and compare the rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def compare(df, sql: str, data_dir: str) -> list[str]:
    """Differences between a Spark result and the SQL result (empty when equal)."""
    cols, expected = duck(sql, data_dir)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns {df.columns} != {cols}")
    got = rows_of(df.collect())
    want = rows_of(expected)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        lost = [r for r in want if r not in got][:5]
        problems.append(f"rows differ: {len(got)} vs {len(want)}; only spark {extra}; only sql {lost}")
    return problems
