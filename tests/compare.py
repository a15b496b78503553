"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{round(float(v), 4):.4f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same_rows(spark_df, duck_con, sql: str, rel: float = 1e-6) -> None:
    """The Spark DataFrame and the SQL result hold the same rows (as a bag)."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    res = duck_con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    assert [n.lower() for n in names] == [c.lower() for c in columns], (names, columns)
    want = [tuple(_norm(v) for v in r) for r in want_raw]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    got_s, want_s = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got_s, want_s):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
