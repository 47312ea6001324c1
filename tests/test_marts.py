"""Incremental builds and refreshes leave the marts equal to a full rebuild."""

from __future__ import annotations

import glob
import os

from clickcredit import jobs, ledger, marts
from clickcredit.plans import attribution as A
from clickcredit.plans import reports
from compare import assert_same_rows, spark_rows
from rows import BASE_US, DAY_US, HOUR_US, date_of, purchase, raw_frame, touch


def _export():
    rows = []
    for day in range(8):
        t = BASE_US + day * DAY_US
        rows += [touch(t, "cpc", user="a", session=day), touch(t + HOUR_US, "(none)", "(direct)", user="b", session=day)]
        rows += [purchase(t + 2 * HOUR_US, user="a", txn=f"A{day}", session=day), purchase(t + 3 * HOUR_US, user="b", txn=f"B{day}", session=day)]
    # A late upload: a touch that sits in a later shard than its own time, inside a
    # session that already has a later touch of another channel.
    late = touch(BASE_US + 2 * DAY_US + 30 * 60 * 1_000_000, "organic", user="a", session=2)
    rows.append(late[:0] + (date_of(BASE_US + 5 * DAY_US),) + late[1:])
    return rows


def _same(a, b):
    assert_same_rows(spark_rows(a.select(sorted(a.columns))), spark_rows(b.select(sorted(b.columns))))


def test_incremental_build_equals_full_build_and_resumes(spark, scratch):
    raw = raw_frame(spark, _export())
    full = A.purchase_attribution_from_raw(raw)
    dates = sorted(r[0] for r in raw.select("event_date").distinct().collect())
    half = raw.where(raw.event_date <= dates[3])
    first = marts.incremental_build(spark, half, scratch)
    _same(first, A.purchase_attribution_from_raw(half))
    final = marts.incremental_build(spark, raw, scratch)
    _same(final, full)
    _same(marts.read_table(spark, scratch, marts.DAILY_TABLE), reports.attribution_daily(full))
    _same(marts.read_table(spark, scratch, marts.CHANNEL_TABLE), reports.channel_summary(full))


def test_refresh_rewrites_only_affected_dates(spark, scratch):
    rows = _export()
    before, late = rows[:-1], rows[-1:]
    marts.build_marts(raw_frame(spark, before), scratch)
    untouched = glob.glob(f"{scratch}/{marts.ATTRIBUTION_TABLE}/purchase_date={date_of(BASE_US + 2 * HOUR_US)}/*.parquet")
    stamps = {p: os.path.getmtime(p) for p in untouched}
    combined = raw_frame(spark, rows)
    out = marts.refresh_marts(spark, combined, raw_frame(spark, late), scratch)
    full = A.purchase_attribution_from_raw(combined)
    _same(out, full)
    _same(marts.read_table(spark, scratch, marts.DAILY_TABLE), reports.attribution_daily(full))
    assert stamps and all(os.path.getmtime(p) == t for p, t in stamps.items())
    changed = marts.affected_purchase_dates(raw_frame(spark, before), raw_frame(spark, late)).collect()
    assert [r["purchase_date"] for r in changed] == [date_of(BASE_US + 2 * DAY_US + 2 * HOUR_US)]


def test_refresh_credits_a_touch_stamped_before_its_session_id(spark, scratch):
    bought = purchase(BASE_US + 2 * HOUR_US, user="a", txn="A", session=0)
    early = touch(BASE_US + HOUR_US, "cpc", user="a", session=3)  # its session id lies days after its time
    marts.build_marts(raw_frame(spark, [bought]), scratch)
    out = marts.refresh_marts(spark, raw_frame(spark, [bought, early]), raw_frame(spark, [early]), scratch)
    assert [r["first_click_channel"] for r in out.collect()] == ["paid_search"]


def test_refresh_empties_a_date_whose_only_purchase_is_gone(spark, scratch):
    stays, goes = purchase(BASE_US, user="a", txn="A"), purchase(BASE_US + 3 * DAY_US, user="b", txn="B")
    marts.build_marts(raw_frame(spark, [stays, goes]), scratch)
    out = marts.refresh_marts(spark, raw_frame(spark, [stays]), raw_frame(spark, [goes]), scratch)
    assert [r["transaction_id"] for r in out.collect()] == ["A"]
    assert marts.read_table(spark, scratch, marts.DAILY_TABLE).count() == 1


def test_a_job_sees_shards_added_since_its_last_run(spark, scratch):
    for day in range(2):
        raw_frame(spark, [purchase(BASE_US + day * DAY_US, user="a", txn=str(day))]).write.mode("append").parquet(f"{scratch}/web_events.parquet")
        assert jobs.purchase_attribution(spark, scratch).count() == day + 1
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_a_range_credits_touches_uploaded_late_and_sessions_begun_long_before(spark, scratch):
    bought = purchase(BASE_US + 40 * DAY_US, txn="A")
    late = touch(BASE_US + 39 * DAY_US, "organic", session=2)
    late = (date_of(BASE_US + 60 * DAY_US), *late[1:])
    # The paid view after it continues a run that began 39 days earlier, so it is no touchpoint.
    rows = [touch(BASE_US, "cpc"), touch(BASE_US + 39 * DAY_US + HOUR_US, "cpc"), late, bought, purchase(BASE_US, txn="B")]
    # Shards that cannot matter: another user's, and one after the range.
    rows += [touch(BASE_US + 20 * DAY_US, "cpc", user="u2"), touch(BASE_US + 50 * DAY_US, "cpc"), touch(BASE_US + 2 * DAY_US, "cpc", session=3)]
    day = date_of(BASE_US + 40 * DAY_US)
    ledger.note(raw_frame(spark, rows), scratch)
    (row,) = marts.range_attribution(spark, scratch, day, day).collect()
    assert (row["transaction_id"], row["first_click_channel"], row["last_click_channel"]) == ("A", "organic_search", "organic_search")
    needed = [date_of(BASE_US), date_of(BASE_US + 39 * DAY_US + HOUR_US), date_of(BASE_US + 60 * DAY_US)]
    dates = spark.createDataFrame([(ledger.ALL, day)], "step string, event_date string")
    matter = ledger.spans_that_matter(ledger.read(spark, scratch, "spans"), dates).select("event_date").distinct()
    assert sorted(r[0] for r in matter.collect()) == needed
    assert marts.range_attribution(spark, scratch, "20200101", "20200102").count() == 0
