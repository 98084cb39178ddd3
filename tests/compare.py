"""Multiset comparison of result rows with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(obj) -> list[tuple]:
    if isinstance(obj, pd.DataFrame):
        return [tuple(_plain(v) for v in r) for r in obj.itertuples(index=False)]
    return [tuple(_plain(v) for v in r) for r in obj]


def _sort_key(t):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else x) for x in t)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int, decimal.Decimal)) and isinstance(b, (float, int, decimal.Decimal)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want, msg: str = "") -> None:
    a, b = sorted(rows_of(got), key=_sort_key), sorted(rows_of(want), key=_sort_key)
    assert len(a) == len(b), f"{msg}: {len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{msg}: {x} != {y}"
