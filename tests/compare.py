"""Compare a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df, digits: int = 6) -> list[tuple]:
    """Rows of a Spark DataFrame, collected and normalized (timestamps as naive UTC text)."""
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    """Column names and normalized rows of a DuckDB query."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v, digits) for v in r) for r in cur.fetchall()]


def assert_same_rows(left: list[tuple], right: list[tuple], show: int = 5) -> None:
    a, b = Counter(left), Counter(right)
    if a == b:
        return
    only_left = list((a - b).elements())[:show]
    only_right = list((b - a).elements())[:show]
    raise AssertionError(
        f"row multisets differ: {len(left)} vs {len(right)} rows\nonly in spark: {only_left}\nonly in sql: {only_right}"
    )
