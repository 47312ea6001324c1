"""Publishing attribution from tested rows, with what fails set aside."""

from __future__ import annotations

from collections import Counter

from clickcredit import publish
from clickcredit.sources import schemas
from rows import BASE_US, purchase, raw_frame, touch


def test_failing_rows_are_set_aside(spark, scratch):
    rows = [
        touch(BASE_US, "cpc"),
        touch(BASE_US + 1, "other-medium", session=2),
        purchase(BASE_US + 2),
        purchase(BASE_US + 2),
        purchase(BASE_US + 3, user=None),
        purchase(BASE_US + 4, session=None),
    ]
    tests = [
        ("user", "staged_events", "user_pseudo_id", "not_null", None),
        ("session", "purchases", "ga_session_id", "not_null", None),
        ("id", "purchases", "purchase_event_id", "unique", None),
        ("channel", "touchpoints", "channel", "accepted_values", ["paid_search"]),
        ("elsewhere", "streamed_events", "event_id", "not_null", None),
    ]
    declared = spark.createDataFrame(tests, schemas.COLUMN_TESTS)
    got = publish.publish_tested_attribution(raw_frame(spark, rows), declared, scratch).collect()
    assert [(r["purchase_session_id"], r["last_click_channel"]) for r in got] == [(1, "paid_search")]
    aside = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert Counter((r["relation"], r["test_name"]) for r in aside) == {
        ("staged_events", "user"): 1,
        ("purchases", "session"): 1,
        ("purchases", "id"): 1,
        ("touchpoints", "channel"): 1,
    }
