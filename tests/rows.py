"""Builders for small raw-export and stream rows made up inside the tests."""

from __future__ import annotations

import datetime as dt

from clickcredit.sources import schemas

DAY_US = 86_400 * 1_000_000
HOUR_US = 3_600 * 1_000_000
BASE_US = 1_775_000_000 * 1_000_000  # 2026-03-31 23:33:20 UTC


def date_of(us: int) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).strftime("%Y%m%d")


def params(session=None, source=None, medium=None, campaign=None, extra=()):
    out = []
    if session is not None:
        out.append(("ga_session_id", (None, session, None, None)))
    for key, value in (("source", source), ("medium", medium), ("campaign", campaign)):
        if value is not None:
            out.append((key, (value, None, None, None)))
    out.extend(extra)
    return out


def event(
    ts: int,
    name: str,
    user: str | None = "u1",
    *,
    seq: int | None = None,
    session: int | None = 1,
    source=None,
    medium=None,
    campaign=None,
    txn=None,
    revenue=None,
    qty=None,
    traffic=None,
    event_params=None,
    date: str | None = None,
):
    """One raw export row; `event_params` overrides the parameters built from the tags."""
    p = event_params if event_params is not None else params(session, source, medium, campaign)
    ecommerce = (txn, revenue, qty) if (txn, revenue, qty) != (None, None, None) else None
    return (date or date_of(ts), ts, name, user, None, seq, traffic, ecommerce, p)


def touch(ts: int, medium=None, source=None, campaign=None, user="u1", session=1, seq=None):
    return event(ts, "page_view", user, seq=seq, session=session, source=source, medium=medium, campaign=campaign)


def purchase(ts: int, user="u1", revenue=10.0, txn="T1", seq=None, session=1):
    return event(ts, "purchase", user, seq=seq, session=session, txn=txn, revenue=revenue, qty=1)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)
