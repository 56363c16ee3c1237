"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows, ncols):
    out = [tuple(_norm(v) for v in r[:ncols]) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9, label=""):
    """Compare two row lists as multisets, floats within a tolerance."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows vs {len(expected)} expected"
    for i, (a, e) in enumerate(zip(actual, expected)):
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{label} row {i} col {j}: {a} vs {e}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), f"{label} row {i} col {j}: {a} vs {e}"
            else:
                assert x == y, f"{label} row {i} col {j}: {a} vs {e}"
