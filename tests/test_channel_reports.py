"""Weekly, purchase-number, session-path and late-arrival reports on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from clickcredit import jobs
from clickcredit.plans import audits
from clickcredit.sources import schemas
from rows import BASE_US, DAY_US, HOUR_US, purchase, raw_frame, touch


def _export(spark, scratch):
    # Tuesday 2026-03-31 UTC; the second purchase falls in the week after.
    rows = [
        touch(BASE_US, "cpc"),
        purchase(BASE_US + 1_000_000, txn="A", revenue=10.0),
        touch(BASE_US + 7 * DAY_US, "organic", session=2),
        purchase(BASE_US + 7 * DAY_US + 1_000_000, txn="B", revenue=None, session=2),
        purchase(BASE_US + 7 * DAY_US + 2_000_000, user=None, txn="C", revenue=5.0, session=None),
    ]
    raw_frame(spark, rows).write.parquet(f"{scratch}/web_events.parquet")


def test_weekly_channels(spark, scratch):
    _export(spark, scratch)
    rows = sorted(tuple(r) for r in jobs.weekly_channel_report(spark, scratch).collect())
    first, second = dt.date(2026, 3, 30), dt.date(2026, 4, 6)
    assert rows == [
        (first, "paid_search", 1, 10.0, 1, 10.0),
        (second, "organic_search", 0, 0.0, 1, 0.0),
        (second, "paid_search", 1, 0.0, 0, 0.0),
        (second, "unattributed", 1, 5.0, 1, 5.0),
    ]


def test_channel_mix_by_purchase_number(spark, scratch):
    _export(spark, scratch)
    rows = sorted(tuple(r) for r in jobs.attribution_by_user_purchase_number(spark, scratch).collect())
    assert rows == [
        ("first", "paid_search", 1, 10.0, 50.0, 1, 10.0, 50.0),
        ("first", "unattributed", 1, 5.0, 50.0, 1, 5.0, 50.0),
        ("repeat", "organic_search", 0, 0.0, 0.0, 1, 0.0, 100.0),
        ("repeat", "paid_search", 1, 0.0, 100.0, 0, 0.0, 0.0),
    ]


def test_session_paths(spark):
    rows = [
        touch(BASE_US, "cpc"),
        touch(BASE_US + 1, "cpc"),
        touch(BASE_US + 2 * HOUR_US, "organic"),
        touch(BASE_US + 2 * HOUR_US, "cpc"),  # tied: paid search follows organic search by name
        purchase(BASE_US + HOUR_US),
        touch(BASE_US, session=2),
        touch(BASE_US, "referral", user=None, session=3),
        touch(BASE_US, "cpc", session=None),
    ]
    frame = raw_frame(spark, rows)
    paths = {(r[0], r[1]): tuple(r[2:]) for r in audits.session_channel_paths(frame).collect()}
    assert paths == {
        ("u1", 1): (["paid_search", "organic_search", "paid_search"], 1, True),
        ("u1", 2): ([], 0, False),
        (None, 3): (["referral"], 0, False),
    }
    twice = {(r[0], r[1]): r[2] for r in audits.session_channel_paths(frame.union(frame)).collect()}
    assert twice == {key: path[0] for key, path in paths.items()}


def test_late_arrivals(spark):
    arrived = dt.datetime(2026, 4, 1, 12, 0)
    minutes = [-30, -31, 0, 1, None]
    times = [None if m is None else arrived + dt.timedelta(minutes=m) for m in minutes]
    inbox = spark.createDataFrame([("e", t, None, None, "scroll", None, None, None, None, arrived) for t in times], schemas.STREAM_INBOX)
    assert [tuple(r) for r in audits.stream_late_arrivals(inbox).collect()] == [(arrived, 5, 1, 1)]
