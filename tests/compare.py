"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, v)
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (5, v.isoformat())
    return (6, str(v))


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == 2:
            out.append((kind, round(v, 6)))
        else:
            out.append((kind, v))
    return tuple(out)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if a[0] == 4:
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """True when the two row lists hold the same rows, in any order."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} != {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"row {i} differs: {x} != {y}"
    return True, ""
