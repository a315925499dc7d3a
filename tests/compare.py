"""Order-insensitive comparison of two result tables with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((0 if v is not None else 2, str(v)))
    return tuple(out)


def rows_of(records) -> list[tuple]:
    return sorted([tuple(_norm(v) for v in r) for r in records], key=_key)


def same(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff(left, right, limit: int = 5) -> list[str]:
    """Differences between two row lists (already normalised and sorted)."""
    msgs = []
    if len(left) != len(right):
        msgs.append(f"row count {len(left)} != {len(right)}")
    for i, (x, y) in enumerate(zip(left, right)):
        if len(x) != len(y) or not all(same(a, b) for a, b in zip(x, y)):
            msgs.append(f"row {i}: {x} != {y}")
            if len(msgs) >= limit:
                break
    return msgs
