"""Comparing query results as multisets of rows, with a tolerance for doubles.

Used to check a Spark result against a reference result (for example SQL run
by another engine over the same tables). Small results only: both sides are
brought to the local process.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (bool,)):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes, dt.date)):
        return _norm(v.item())
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, tolerance: float):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) if tolerance else a == b
    return a == b


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def diff_multisets(left: list[tuple], right: list[tuple], ordered: bool = False,
                   limit: int = 5, tolerance: float = 1e-9) -> list[str]:
    """Differences between two row lists ([] when equal); doubles may differ
    by ``tolerance`` (relative or absolute), 0 asks for identical values."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    a = left if ordered else sorted(left, key=_key)
    b = right if ordered else sorted(right, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, tolerance) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems
