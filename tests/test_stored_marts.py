"""Reports and checks that read the marts as they are stored. All events are made up here."""

from __future__ import annotations

import pytest

from clickcredit import marts
from clickcredit.plans import attribution as A
from clickcredit.plans import reports
from clickcredit.sources import schemas
from rows import BASE_US, DAY_US, HOUR_US, purchase, raw_frame, touch

ROWS = [
    touch(BASE_US, "cpc", "ads", user="a"),
    purchase(BASE_US + HOUR_US, user="a", revenue=5.0),
    purchase(BASE_US + 40 * DAY_US, user="a", revenue=None),
    touch(BASE_US, "organic", "web", "spring", user="b"),
    touch(BASE_US + HOUR_US, "cpc", "ads", user="b", session=2),
    purchase(BASE_US + 2 * HOUR_US, user="b", revenue=7.0),
]


def test_each_level_adds_up_the_one_below(spark):
    stored = A.purchase_attribution_from_raw(raw_frame(spark, ROWS))
    got = [tuple(r) for r in reports.attribution_drilldown(stored).collect()]
    assert [r[6:] for r in got if r[0] == 0] == [(3, 12.0, 3, 12.0)]
    months = sorted({r[1] for r in got if r[0] == 1})
    assert sorted((r[2], *r[6:]) for r in got if r[0] == 2) == [
        ("organic_search", 1, 7.0, 0, 0.0),
        ("paid_search", 1, 5.0, 2, 12.0),
        ("unattributed", 1, 0.0, 1, 0.0),
    ]
    assert len(months) == 2 and len({r[:6] for r in got}) == len(got)
    for level in range(4):
        assert [sum(r[k] for r in got if r[0] == level) for k in range(6, 10)] == [3, 12.0, 3, 12.0]
    assert reports.attribution_drilldown(stored.limit(0)).count() == 0


def test_marts_out_of_step_are_found(spark, scratch):
    test = ("revenue_known", "purchase_attribution", "purchase_revenue", "not_null", None)
    tests = spark.createDataFrame([test, ("other", "purchases", "event_date", "not_null", None)], schemas.COLUMN_TESTS)
    marts.build_marts(raw_frame(spark, ROWS), scratch)
    whole = {r.check_name: (r.mart, r.failures, r.status) for r in marts.check_stored(spark, scratch, tests).collect()}
    assert whole == {"revenue_known": ("attribution", 1, "fail"), "daily_in_step": ("daily", 0, "pass"), "channels_in_step": ("channel", 0, "pass")}
    more = A.purchase_attribution_from_raw(raw_frame(spark, [*ROWS, purchase(BASE_US + 3 * HOUR_US, user="a", revenue=1.0)]))
    more.write.mode("overwrite").partitionBy("purchase_date").parquet(f"{scratch}/{marts.ATTRIBUTION_TABLE}")
    broken = {r.check_name: r.failures for r in marts.check_stored(spark, scratch, tests).collect()}
    assert broken == {"revenue_known": 1, "daily_in_step": 1, "channels_in_step": 1}
    with pytest.raises(ValueError, match="channels_in_step, daily_in_step"):
        marts.check_stored(spark, scratch, tests, stop=True)
