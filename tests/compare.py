"""Row-set comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, float(v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, float_cols=None, rel=1e-9, abs_=1e-6):
    """Compare two row lists as multisets; float columns within a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    float_cols = set(float_cols or [])
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_)
        for j, (x, y) in enumerate(zip(ra, re_)):
            if j in float_cols or isinstance(x, float) or isinstance(y, float):
                assert _close(x, y, rel, abs_), f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
