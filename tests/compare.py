"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "n":
        x, y = a[1], b[1]
        return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    """True when both hold the same rows (as multisets), numbers compared with a
    tiny relative tolerance. Returns a short description of the first difference."""
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} duckdb {b}"
    return True, ""
