"""Comparing Spark results with expected rows as bags (or in order)."""

from __future__ import annotations

import datetime as dt
import math


def norm(value):
    """A comparable, hashable form of a collected value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def _key(row):
    return repr(row)


def rows_of(result) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in result]


def same_bag(actual, expected) -> tuple[bool, str]:
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    if a == e:
        return True, ""
    extra = [r for r in a if r not in set(e)][:5]
    missing = [r for r in e if r not in set(a)][:5]
    return False, f"{len(a)} vs {len(e)} rows; extra {extra}; missing {missing}"


def assert_same_bag(actual, expected) -> None:
    ok, why = same_bag(actual, expected)
    assert ok, why


def assert_same_list(actual, expected) -> None:
    assert rows_of(actual) == rows_of(expected)
