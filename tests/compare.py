"""Compare a Spark result with a plain-SQL query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

from clinlake.sources.landing import TABLES

_EXTRA_TABLES = ["customer", "orders", "lineitem"]


def duckdb_rows(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(v)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, columns=None):
    out = []
    for r in rows:
        vals = list(r) if columns is None else [r[c] for c in columns]
        out.append(tuple(_norm(v) for v in vals))
    return out


def assert_same(df, sql: str, root: str, ordered: bool = False, skip_columns=()):
    """Row multisets (or sequences) of the Spark DataFrame and the DuckDB query must match."""
    cols, ref = duckdb_rows(sql, root)
    assert [c for c in df.columns] == cols, f"columns differ: {df.columns} vs {cols}"
    keep = [c for c in cols if c not in skip_columns]
    got = normalized([r.asDict() for r in df.collect()], keep)
    idx = [cols.index(c) for c in keep]
    exp = normalized([tuple(r[i] for i in idx) for r in ref])
    if ordered:
        assert len(got) == len(exp), f"{len(got)} vs {len(exp)} rows"
        for g, e in zip(got, exp):
            assert _close(g, e), f"row differs: {g} vs {e}"
        return
    got_sorted = sorted(got, key=_sort_key)
    exp_sorted = sorted(exp, key=_sort_key)
    if len(got_sorted) == len(exp_sorted) and all(_close(g, e) for g, e in zip(got_sorted, exp_sorted)):
        return
    missing = Counter(map(_coarse, exp)) - Counter(map(_coarse, got))
    extra = Counter(map(_coarse, got)) - Counter(map(_coarse, exp))
    raise AssertionError(
        f"{len(got)} vs {len(exp)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )


def _coarse(row):
    return tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in _coarse(row))


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
