"""Row-set comparison of Spark results with DuckDB equivalent SQL."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(got, expected, rel: float = 1e-9, ordered: bool = False) -> None:
    """Equal as multisets (or lists), floats within ``rel``, NaN equal to NaN."""
    got = [tuple(_norm(v) for v in r) for r in got]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
