"""Order-insensitive comparison of a Spark result with the result of its SQL statement."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, cols):
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-9,
                     tolerances: dict | None = None):
    """Same columns, same keys, values equal (floats within tolerance)."""
    tolerances = tolerances or {}
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    g = {tuple(r[cols.index(k)] for k in keys): r for r in rows_of(got, cols)}
    e = {tuple(r[cols.index(k)] for k in keys): r for r in rows_of(expected, cols)}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(e), (sorted(set(g) - set(e), key=str)[:5], sorted(set(e) - set(g), key=str)[:5])
    for k, gr in g.items():
        er = e[k]
        for c, a, b in zip(cols, gr, er):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (k, c, a, b)
                    continue
                tol = tolerances.get(c, abs_tol)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=tol), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)
