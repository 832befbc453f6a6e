"""Compares a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def spark_rows(df, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(rel, columns) -> list[tuple]:
    names = [d[0] for d in rel.description] if hasattr(rel, "description") else rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_df, duck_rel, columns=None, float_tol: float = 0.0):
    """Asserts equal multisets of rows. Doubles must match exactly unless a tolerance is given."""
    columns = list(columns or spark_df.columns)
    a = sorted(spark_rows(spark_df, columns), key=_key)
    b = sorted(duck_rows(duck_rel, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and float_tol:
                assert math.isclose(x, y, rel_tol=float_tol, abs_tol=float_tol), (c, ra, rb)
            else:
                assert x == y, f"column {c}: spark {ra} vs duckdb {rb}"
