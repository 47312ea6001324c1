"""Multi-touch shares and removal effects on journeys worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickcredit import jobs
from clickcredit.plans import attribution as A
from clickcredit.plans import events as ev
from clickcredit.plans import journeys
from rows import BASE_US, DAY_US, purchase, raw_frame, touch


def _shares(spark, rows):
    purchases, candidates = ev.purchases_and_candidates(raw_frame(spark, rows))
    got = journeys.multi_touch_attribution(purchases, ev.touchpoints(candidates, order=journeys.BY_CHANNEL))
    return {r[0]: list(r[1:]) for r in got.collect()}


def test_three_touches_and_none(spark):
    rows = [
        touch(BASE_US - 20 * DAY_US, "referral", session=9),  # before the window
        touch(BASE_US - 14 * DAY_US, "cpc", session=1),  # weight 1/4
        touch(BASE_US - 7 * DAY_US, "organic", session=2),  # weight 1/2
        touch(BASE_US - 7 * DAY_US, "cpc", session=3),  # tied: after organic search by name
        purchase(BASE_US, revenue=90.0, session=3),
        purchase(BASE_US, user=None, revenue=None, session=None),
    ]
    got = _shares(spark, rows)
    assert got["unattributed"] == [1, 0, 1, 0, 1, 0]
    assert got["paid_search"] == pytest.approx([2 / 3, 60, 0.8, 72, 0.6, 54])
    assert got["organic_search"] == pytest.approx([1 / 3, 30, 0.2, 18, 0.4, 36])
    assert len(got) == 3
    assert _shares(spark, rows[:2] + rows[4:5])["paid_search"] == pytest.approx([1, 90, 1, 90, 1, 90])


def test_shares_equal_those_of_all_pairs(spark, data_root):
    """Credit from running sums equals credit worked out from every pair."""
    root = f"{data_root}/odd"
    purchases, candidates = ev.purchases_and_candidates(jobs.read_raw_events(spark, root))
    tps = ev.touchpoints(candidates, order=journeys.BY_CHANNEL)
    pairs = A.eligible_touchpoints(purchases.dropDuplicates(["user_pseudo_id", "event_timestamp"]).where("user_pseudo_id is not null"), tps)
    age = (F.unix_micros("purchase_timestamp") - F.unix_micros("touchpoint_timestamp")) / (7 * DAY_US)
    weighed = pairs.where("channel is not null").withColumn("w", F.pow(F.lit(2.0), -age)).toPandas()
    key = ["user_pseudo_id", "purchase_timestamp"]
    count = purchases.where("user_pseudo_id is not null").groupBy("user_pseudo_id", F.col("event_timestamp").alias("purchase_timestamp"))
    weighed = weighed.merge(count.agg(F.count("*").alias("n")).toPandas(), on=key)
    group = weighed.groupby(key)
    weighed["linear"] = weighed["n"] / group["w"].transform("size")
    weighed["decay"] = weighed["n"] * weighed["w"] / group["w"].transform("sum")
    want = weighed.groupby("channel")[["linear", "decay"]].sum()
    got = jobs.multi_touch_attribution(spark, root).toPandas().set_index("channel")
    totals = got[[f"{m}_purchases" for m in journeys.MODELS]].sum().tolist()
    assert totals == pytest.approx([purchases.count()] * 3)
    assert got.drop("unattributed")["linear_purchases"].to_dict() == pytest.approx(want["linear"].to_dict())
    assert got.drop("unattributed")["decay_purchases"].to_dict() == pytest.approx(want["decay"].to_dict())


def _effects(spark, rows):
    got = journeys.channel_removal_effect(*ev.purchases_and_candidates(raw_frame(spark, rows))).collect()
    return {r[0]: (r[1], r[2]) for r in got}


def test_removal_effects(spark):
    rows = [
        touch(BASE_US, "cpc", user="a"),
        touch(BASE_US + DAY_US, "organic", user="a"),
        purchase(BASE_US + 2 * DAY_US, user="a"),  # cpc, organic, converted
        purchase(BASE_US + 3 * DAY_US, user="a"),  # without a journey
        touch(BASE_US, "cpc", user="b"),
        touch(BASE_US + 15 * DAY_US, "organic", user="b"),  # the journey before it is lost
        purchase(BASE_US + 15 * DAY_US, user="b"),  # comes before the touch of its instant
        touch(BASE_US, "referral", user=None),
    ]
    # Starts: cpc 2, organic 1. From cpc: organic 1/2, lost 1/2. From organic: converted 1/2.
    # All: 2 * 1/4 + 1/2 = 1. Without cpc: 1/2. Without organic: 0.
    want = {"paid_search": (0.5, 1 / 3), "organic_search": (1.0, 2 / 3)}
    for export in (rows, rows + rows):
        got = _effects(spark, export)
        assert got.keys() == want.keys()
        scale = sum(credit for _, credit in got.values())
        assert scale == pytest.approx(1)
        assert all(got[c] == pytest.approx(want[c]) for c in want)


def test_without_conversions_or_journeys(spark):
    assert _effects(spark, [touch(BASE_US, "cpc")]) == {"paid_search": (0, 0)}
    assert _effects(spark, [purchase(BASE_US)]) == {}
    assert _shares(spark, []) == {}
