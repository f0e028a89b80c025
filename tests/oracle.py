"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    for path in glob.glob(f"{base_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return v.tolist()
    if isinstance(v, tuple):
        return list(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)) if v is None else "", v if not isinstance(v, list) else str(v)) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "__float__") and hasattr(b, "__float__") and not isinstance(a, (str, bool)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(df, sql: str, base_dir: str, key_cols=None, rel=1e-6):
    """Rows of ``df`` equal the rows of ``sql`` (order-free, floats within ``rel``)."""
    cols, expected = duck_rows(sql, base_dir)
    got_rows = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    assert len(got_rows) == len(expected), f"row counts differ: {len(got_rows)} vs {len(expected)}"
    if key_cols:
        idx = [cols.index(k) for k in key_cols]
        sort = lambda r: tuple((v is None, _norm(v) if v is not None else 0) for v in (r[i] for i in idx))
    else:
        sort = lambda r: _key([_norm(v) for v in r])
    g = sorted(got_rows, key=sort)
    e = sorted(expected, key=sort)
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel), f"column {c}: {x!r} != {y!r} in {a} vs {b}"
