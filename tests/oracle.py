"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in records]


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 3)))
        elif isinstance(v, tuple):
            out.append((2, str(tuple(round(x, 3) if isinstance(x, float) else x for x in v))))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        if not (isinstance(a, tuple) and isinstance(b, tuple)) or len(a) != len(b):
            return False
        return all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    return a == b


def assert_same(spark_df, con, sql: str, rtol: float = 1e-6, atol: float = 1e-8,
                key: list[str] | None = None) -> int:
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows.

    Rows are matched by ``key`` columns when given, else by sorting all
    values (floats rounded for the sort only); values are then compared with
    a relative tolerance.  Returns the row count.
    """
    got_cols = spark_df.columns
    got = _rows([tuple(r) for r in spark_df.collect()])
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = _rows(res.fetchall())
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key:
        idx = [got_cols.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in got}
        wk = {tuple(r[i] for i in idx): r for r in want}
        assert len(gk) == len(got), "key not unique in result"
        assert gk.keys() == wk.keys(), "keys differ"
        pairs = [(gk[k], wk[k]) for k in wk]
    else:
        pairs = list(zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)))
    for g, w in pairs:
        for c, x, y in zip(got_cols, g, w):
            assert _close(x, y, rtol, atol), f"column {c}: {x!r} != {y!r} in row {g} vs {w}"
    return len(got)
