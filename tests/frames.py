"""Comparison of result frames from Spark and DuckDB, as sorted canonical text rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def canonical(v) -> str:
    if v is None or v is pd.NA or v is pd.NaT:
        return "null"
    if isinstance(v, float):
        if math.isnan(v):
            return "null"
        return repr(float(v))
    if isinstance(v, bool):
        return str(v).lower()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) >= 1):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return "[" + ",".join(canonical(x) for x in seq) + "]"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return canonical(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, int):
        return repr(float(v))
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return "[" + ",".join(canonical(x) for x in seq) + "]"
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(canonical(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        try:
            key.append(f"{round(float(v), 3):.3f}")
        except ValueError:
            key.append(v)
    return tuple(key)


def _decimals(text: str) -> int:
    return len(text.split(".")[1]) if "." in text and "e" not in text else 99


def _close(a: str, b: str) -> bool:
    """Equal up to float noise. KPI values are rounded to 4 decimals and a
    half-way case can round either way depending on the order of a
    floating-point sum, so a last-place flip (and what is derived from it,
    such as trends over those values) is tolerated."""
    if a == b:
        return True
    try:
        x, y = float(a), float(b)
    except ValueError:
        return False
    if math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6):
        return True
    return max(_decimals(a), _decimals(b)) <= 4 and abs(x - y) <= 1.0001e-4


def diff(a: pd.DataFrame, b: pd.DataFrame, limit: int = 5) -> list:
    """The first pairs of rows (in sorted order) that differ beyond tolerance."""
    if len(a) != len(b):
        ra, rb = rows(a), rows(b)
        sa, sb = set(ra), set(rb)
        return [("spark_only", r) for r in ra if r not in sb][:limit] + [("sql_only", r) for r in rb if r not in sa][:limit]
    out = []
    for ra, rb in zip(rows(a), rows(b)):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            out.append((ra, rb))
            if len(out) >= limit:
                break
    return out


def same(a: pd.DataFrame, b: pd.DataFrame) -> bool:
    if list(a.columns) != list(b.columns) or len(a) != len(b):
        return False
    return all(all(_close(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(rows(a), rows(b)))
