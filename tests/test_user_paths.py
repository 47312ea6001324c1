"""Funnel, journey paths, causes of missing credit and active users against plain Python over all rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import groupby

import pytest

from clickcredit import audience, jobs
from clickcredit.functions import expressions as E
from clickcredit.plans import audits, journeys
from clickcredit.plans import events as ev
from pyspark.sql import functions as F
from rows import BASE_US, DAY_US, event, purchase, raw_frame, touch

LOOKBACK = 14 * DAY_US
STEPS = ["view_item", "add_to_cart", "begin_checkout", "purchase"]


@pytest.fixture(scope="module", params=["odd", "sf0.001", "built"])
def export(request, spark, data_root):
    """The export with parameters looked up, as a DataFrame and as plain rows."""
    raw = raw_frame(spark, _built()) if request.param == "built" else jobs.read_raw_events(spark, f"{data_root}/{request.param}")
    tags = E.traffic_tags()
    rows = raw.select(
        F.col("event_date").alias("date"),
        F.col("event_timestamp").alias("t"),
        F.col("event_name").alias("name"),
        F.col("user_pseudo_id").alias("user"),
        F.coalesce("event_bundle_sequence_id", F.lit(-1)).alias("seq"),
        E.session_id().alias("session"),
        F.coalesce(*tags.values()).isNotNull().alias("tagged"),
        E.channel(tags["source"], tags["medium"]).alias("channel"),
        F.coalesce("ecommerce.purchase_revenue", F.lit(0.0)).alias("revenue"),
    )
    return raw, rows.collect()


def _built():
    """Two users whose touches, steps and purchases share instants and lie at window edges."""
    at = [BASE_US, BASE_US + DAY_US, BASE_US + 15 * DAY_US, BASE_US + 15 * DAY_US + 1, BASE_US + 40 * DAY_US]
    rows = [touch(t, m, user=u, session=s) for u, s in (("a", 1), ("b", 2)) for t in at for m in ("cpc", "organic", "cpc")]
    rows += [event(at[2], name, "a") for name in reversed(STEPS)] + [event(at[0], STEPS[1], "b", session=2), event(at[1], STEPS[0], "b", session=2)]
    rows += [purchase(t, user=u, revenue=r) for t, u, r in ((at[0], "a", 5.0), (at[2], "a", None), (at[2], "a", 7.0), (at[4] + LOOKBACK, "b", 9.0))]
    rows += [touch(at[0], "cpc", user="c", session=None), purchase(at[1], user="c"), purchase(at[4], user="c"), purchase(at[0], user=None)]
    return rows + [touch(at[0], "cpc", user="d", session=4), touch(at[2], "cpc", user="d", session=4), purchase(at[3], user="d"), purchase(at[4], user="d")]


def _candidates(rows):
    found = {(r.user, r.session, r.t, r.seq, r.channel) for r in rows if r.name == "page_view" and r.session is not None and r.tagged}
    return sorted(found, key=lambda c: (c[0] or "", c[2:]))


def test_checkout_funnel(export):
    raw, rows = export
    sessions, first = defaultdict(list), {}
    for r in rows:
        if r.session is not None:
            sessions[r.user, r.session].append(r)
    for user, session, *touch_ in _candidates(rows):
        first.setdefault((user, session), touch_[-1])
    want = defaultdict(lambda: [0] * 5)
    for key, events in sessions.items():
        reached, after = 0, 0
        while reached < 4 and (times := [r.t for r in events if r.name == STEPS[reached] and r.t >= after]):
            reached, after = reached + 1, min(times)
        for k in range(reached + 1):
            want[first.get(key, "unattributed")][k] += 1
    assert {r[0]: list(r[1:]) for r in audits.checkout_funnel(raw).collect()} == want


def test_journey_paths(export):
    raw, rows = export
    steps = defaultdict(set)
    revenue = defaultdict(float)
    for user, _, t, seq, channel in _candidates(rows):
        steps[user].add((t, 1, seq, channel))
    for r in rows:
        if r.name == "purchase":
            steps[r.user].add((r.t, 0, 0, ""))
            revenue[r.user, r.t] = max(revenue[r.user, r.t], r.revenue)
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])

    def end(journey, user=None, bought=None):
        if journey:
            found = want[" > ".join(c for c, _ in groupby(step[3] for step in journey))]
            found[0] += 1
            if bought is not None:
                found[1] += 1
                found[2] += revenue[user, bought]
                found[3] += (bought - journey[0][0]) / DAY_US

    for user in steps.keys() - {None}:
        journey = []
        for step in sorted(steps[user]):
            if journey and step[0] - journey[-1][0] > LOOKBACK:
                end(journey)
                journey = []
            if step[1]:
                journey.append(step)
            else:
                end(journey, user, step[0])
                journey = []
        end(journey)
    got = {r[0]: r for r in journeys.journey_paths(*ev.purchases_and_candidates(raw)).collect()}
    assert got.keys() == want.keys()
    for path, (n, converted, earned, days) in want.items():
        assert list(got[path][1:5]) == pytest.approx([n, converted, converted / n, earned])
        assert got[path][5] == (pytest.approx(days / converted) if converted else None)


def test_unattributed_causes(export):
    raw, rows = export
    starts, candidates, last = defaultdict(list), defaultdict(list), {}
    for user, session, t, _, channel in _candidates(rows):
        candidates[user].append(t)
        if last.get((user, session)) != channel:
            starts[user].append(t)
        last[user, session] = channel
    want = defaultdict(lambda: [0, 0.0])
    for p in (r for r in rows if r.name == "purchase"):
        inside = lambda t: p.t - LOOKBACK <= t < p.t
        others = [r for r in rows if r.user == p.user and r.tagged and inside(r.t)]
        causes = {
            "no_user": p.user is None,
            None: any(map(inside, starts[p.user])),
            "run_began_earlier": any(map(inside, candidates[p.user])),
            "no_session": any(r.name == "page_view" and r.session is None for r in others),
            "other_event_tagged": any(r.name != "page_view" for r in others),
            "touch_too_old": any(t < p.t - LOOKBACK for t in candidates[p.user]),
            "never_tagged": True,
        }
        cause = next(c for c, holds in causes.items() if holds)
        if cause:
            want[p.date, cause][0] += 1
            want[p.date, cause][1] += p.revenue
    got = {(r[0], r[1]): [r[2], pytest.approx(r[3])] for r in audits.unattributed_causes(raw).collect()}
    assert want == got


def test_active_users(export, scratch):
    raw, rows = export
    seen = defaultdict(set)
    for r in rows:
        seen[dt.datetime.strptime(r.date, "%Y%m%d").date()].add(r.user)
    want = {day: [len(set().union(*(seen.get(day - dt.timedelta(k), set()) for k in range(n))) - {None}) for n in (1, 7, 28)] for day in seen}
    later = sorted(seen)[len(seen) // 2].strftime("%Y%m%d")
    audience.add_shards(raw.where(F.col("event_date") >= later), f"{scratch}/users")
    audience.add_shards(raw, f"{scratch}/users")  # the earlier half
    audience.add_shards(raw, f"{scratch}/users")  # nothing
    stored = audience.read(raw.sparkSession, f"{scratch}/users")
    assert stored.count() == len(seen)
    assert {r[0]: list(r[1:]) for r in audience.active_users(stored).collect()} == want


def test_users_of_odd_dates(spark, scratch):
    """Texts that are no date count nowhere, a day without known users has none."""
    rows = [event(BASE_US, "scroll", "a", date=d) for d in ("20260230", "2026031", "x", "20260301")] + [event(BASE_US, "scroll", None, date="20260501")]
    audience.add_shards(raw_frame(spark, rows), f"{scratch}/users")
    audience.add_shards(raw_frame(spark, [event(BASE_US, "scroll", "", date="20260301")]), f"{scratch}/users", load="late")
    got = {str(r[0]): list(r[1:]) for r in audience.active_users(audience.read(spark, f"{scratch}/users")).collect()}
    assert got == {"2026-03-01": [2, 2, 2], "2026-05-01": [0, 0, 0]}
