"""Hand-made crediting cases: window edges, channel rules, run collapse, ties, NULLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickcredit import jobs
from clickcredit.plans import attribution as A
from clickcredit.plans import events as ev
from clickcredit.plans import reports
from rows import BASE_US, DAY_US, HOUR_US, event, purchase, raw_frame, touch

P = BASE_US


def credit(spark, rows, lookback_days=14):
    out = A.purchase_attribution_from_raw(raw_frame(spark, rows), lookback_days)
    return [r.asDict() for r in out.orderBy("purchase_timestamp", "purchase_event_id").collect()]


def channels(spark, rows):
    r = credit(spark, rows)
    assert len(r) == 1
    return r[0]["first_click_channel"], r[0]["last_click_channel"]


def test_touch_exactly_at_window_start_counts(spark):
    assert channels(spark, [touch(P - 14 * DAY_US, "cpc"), purchase(P)]) == ("paid_search", "paid_search")


def test_touch_one_microsecond_before_window_does_not(spark):
    rows = [touch(P - 14 * DAY_US - 1, "cpc"), purchase(P)]
    assert channels(spark, rows) == ("unattributed", "unattributed")


def test_touch_at_purchase_instant_does_not_count(spark):
    rows = [touch(P, "cpc", session=2, seq=1), purchase(P, seq=0)]
    assert channels(spark, rows) == ("unattributed", "unattributed")


def test_last_click_prefers_non_direct(spark):
    rows = [
        touch(P - 3 * DAY_US, "organic", session=1),
        touch(P - 2 * DAY_US, "referral", session=2),
        touch(P - DAY_US, "(none)", "(direct)", session=3),
        purchase(P, session=4),
    ]
    assert channels(spark, rows) == ("organic_search", "referral")


def test_direct_only_falls_back_to_latest_direct(spark):
    rows = [touch(P - 2 * DAY_US, "(none)", "(direct)", session=1), touch(P - DAY_US, "(none)", "(direct)", session=2)]
    r = credit(spark, rows + [purchase(P, session=3)])[0]
    assert (r["first_click_channel"], r["last_click_channel"]) == ("direct", "direct")
    assert r["first_click_timestamp"] < r["last_click_timestamp"]


def test_run_starting_before_window_earns_nothing(spark):
    start = P - 14 * DAY_US
    rows = [touch(start - HOUR_US, "cpc", session=7), touch(start + HOUR_US, "cpc", session=7), purchase(P, session=8)]
    assert channels(spark, rows) == ("unattributed", "unattributed")


def test_ties_on_time_break_by_sequence(spark):
    t = P - DAY_US
    rows = [touch(t, "cpc", session=1, seq=None), touch(t, "referral", session=2, seq=5), purchase(P, session=3)]
    assert channels(spark, rows) == ("paid_search", "referral")


def test_other_beats_later_direct(spark):
    rows = [touch(P - 15 * DAY_US, "referral", session=1), touch(P - DAY_US, "(none)", "(direct)", session=2)]
    assert channels(spark, rows + [purchase(P, session=3)]) == ("direct", "direct")
    rows = [touch(P - 2 * DAY_US, "email", "mail", session=1), touch(P - DAY_US, "(none)", "(direct)", session=2)]
    assert channels(spark, rows + [purchase(P, session=3)]) == ("other", "other")


def test_no_touch_gives_sentinels(spark):
    r = credit(spark, [purchase(P)])[0]
    assert r["first_click_channel"] == "unattributed" and r["last_click_source"] == "(unattributed)"
    assert r["first_click_timestamp"] is None


def test_parameter_lookup_never_coerces(spark):
    as_text = [("ga_session_id", ("17", None, None, None)), ("medium", ("cpc", None, None, None))]
    twice = [("medium", ("cpc", None, None, None)), ("medium", ("organic", None, None, None)), ("ga_session_id", (None, 3, None, None))]
    rows = [
        event(P, "page_view", event_params=None),
        event(P + 1, "page_view", event_params=[]),
        event(P + 2, "page_view", event_params=as_text),
        event(P + 3, "page_view", event_params=twice),
    ]
    rows[0] = rows[0][:8] + (None,)
    looked = ev.event_param_lookup(raw_frame(spark, rows)).orderBy("event_timestamp").collect()
    assert [r["ga_session_id"] for r in looked] == [None, None, None, 3]
    assert [r["medium"] for r in looked] == [None, None, "cpc", "cpc"]


def test_channel_rules_are_case_insensitive_and_untrimmed(spark):
    rows = [
        touch(P, "CPC", session=1),
        touch(P + 1, " cpc", session=2),
        touch(P + 2, "cpc", "(direct)", session=3),
        touch(P + 3, None, "(direct)", session=4),
        touch(P + 4, "(NONE)", "(Direct)", session=5),
    ]
    got = [r["channel"] for r in ev.candidate_touchpoints(ev.stage_events(raw_frame(spark, rows))).orderBy("event_timestamp").collect()]
    assert got == ["paid_search", "other", "paid_search", "other", "direct"]


def test_untagged_views_do_not_split_runs(spark):
    rows = [
        touch(P, "cpc", campaign="a"),
        event(P + 1, "page_view"),
        touch(P + 2, "cpc", campaign="b"),
        touch(P + 3, "organic"),
        touch(P + 4, "cpc"),
    ]
    tps = ev.touchpoints(ev.candidate_touchpoints(ev.stage_events(raw_frame(spark, rows)))).orderBy("event_timestamp").collect()
    assert [(r["channel"], r["campaign"]) for r in tps] == [("paid_search", "a"), ("organic_search", None), ("paid_search", None)]


def test_null_user_purchase_is_unattributed_with_null_id(spark):
    r = credit(spark, [touch(P - DAY_US, "cpc", user=None), purchase(P, user=None)])[0]
    assert r["purchase_event_id"] is None and r["first_click_channel"] == "unattributed"


def test_one_touch_serves_many_purchases(spark):
    rows = [touch(P - DAY_US, "cpc", session=1), purchase(P, session=2), purchase(P + HOUR_US, txn="T2", session=3)]
    assert [r["last_click_channel"] for r in credit(spark, rows)] == ["paid_search", "paid_search"]


def test_missing_campaign_defaults_on_its_own(spark):
    r = credit(spark, [touch(P - DAY_US, "cpc", "search"), purchase(P, session=2)])[0]
    assert (r["first_click_channel"], r["first_click_source"], r["first_click_campaign"]) == ("paid_search", "search", "(unattributed)")


def test_repeated_purchase_rows_each_kept(spark):
    rows = [touch(P - DAY_US, "cpc", session=1), purchase(P, session=2), purchase(P, session=2)]
    out = credit(spark, rows)
    assert len(out) == 2 and out[0] == out[1]


def test_null_revenue_is_zero_in_marts_and_null_in_totals(spark):
    rows = [touch(P - DAY_US, "cpc", session=1), purchase(P, revenue=None, session=2)]
    attribution = A.purchase_attribution_from_raw(raw_frame(spark, rows))
    daily = reports.attribution_daily(attribution).first()
    assert daily["first_click_revenue"] == 0.0 and daily["total_revenue"] == 0.0
    totals = {r["attribution_model"]: r for r in reports.attribution_totals(attribution).collect()}
    assert totals["First Click"]["purchases"] == 1 and totals["First Click"]["revenue"] is None


def test_no_purchases_gives_one_row_of_zeros(spark):
    attribution = A.purchase_attribution_from_raw(raw_frame(spark, [touch(P, "cpc")]))
    kpi = reports.kpi_overview(reports.attribution_daily(attribution)).collect()
    assert len(kpi) == 1 and all(v == 0 for v in kpi[0].asDict().values())


def test_first_click_only_campaign_shows_zero_last_click(spark):
    rows = [touch(P - 2 * DAY_US, "cpc", campaign="early", session=1), touch(P - DAY_US, "referral", session=2), purchase(P, session=3)]
    summary = {r["campaign"]: r for r in reports.channel_summary(A.purchase_attribution_from_raw(raw_frame(spark, rows))).collect()}
    assert summary["early"]["first_click_purchases"] == 1 and summary["early"]["last_click_purchases"] == 0


def test_lookback_sweep_is_monotone(spark):
    rows = [touch(P - d * DAY_US, "cpc", session=d) for d in (2, 10, 20, 60)]
    rows += [purchase(P + i * HOUR_US, txn=f"T{i}", session=100 + i) for i in range(3)]
    credited = A.attribute_events(raw_frame(spark, rows), reports.SWEEP_LOOKBACKS)
    sweep = {r["lookback_days"]: r["attributed_purchases"] for r in reports.lookback_sweep(credited).collect()}
    assert sweep == {1: 0, 7: 3, 14: 3, 30: 3, 90: 3}


def test_laws_hold_on_export(spark, data_root):
    from clickcredit import jobs

    attribution = jobs.purchase_attribution(spark, f"{data_root}/odd")
    bad = attribution.where(
        (F.col("first_click_timestamp").isNull() != F.col("last_click_timestamp").isNull())
        | (F.col("first_click_timestamp") > F.col("last_click_timestamp"))
    )
    assert bad.count() == 0
    purchases = ev.purchase_events(ev.stage_events(jobs.read_raw_events(spark, f"{data_root}/odd")), numbered=False)
    assert attribution.count() == purchases.count()


def test_fused_and_general_forms_agree(spark, data_root):
    from clickcredit import jobs
    from compare import assert_same_rows, spark_rows

    raw = jobs.read_raw_events(spark, f"{data_root}/odd")
    staged = ev.stage_events(raw)
    general = A.purchase_attribution(ev.purchase_events(staged, numbered=False), ev.touchpoints(ev.candidate_touchpoints(staged)))
    assert_same_rows(spark_rows(A.purchase_attribution_from_raw(raw)), spark_rows(general))


def test_input_order_does_not_matter(spark, data_root):
    from clickcredit import jobs
    from compare import assert_same_rows, spark_rows

    raw = jobs.read_raw_events(spark, f"{data_root}/sf0.001")
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert_same_rows(spark_rows(A.purchase_attribution_from_raw(shuffled)), spark_rows(A.purchase_attribution_from_raw(raw)))


def test_crediting_reads_the_export_once(spark, scratch):
    raw_frame(spark, [touch(BASE_US, "cpc"), purchase(BASE_US + HOUR_US)]).write.parquet(f"{scratch}/web_events.parquet")
    credited = jobs.purchase_attribution(spark, scratch)
    assert credited.count() == 1
    credited.collect()
    plan = credited._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
    assert sum("REPARTITION_BY_COL" in line and "Reused" not in line for line in plan.splitlines()) == 1
