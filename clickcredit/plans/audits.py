"""Audit queries over the export, touchpoints and attribution: sessions, collapse, pairing
size, repeated transactions, last-click choices and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions import expressions as E
from clickcredit.operators import timeline
from clickcredit.plans import attribution as A
from clickcredit.plans import events as ev


def _session_key(df: DataFrame) -> DataFrame:
    return df.withColumn("ga_session_id", E.session_id())


def session_source_fallback(raw: DataFrame) -> DataFrame:
    """Sessions without event-level tags, split by whether user-level traffic could stand in.

    Rows without a session id are dropped first; sessions group all event types by
    (user, session), NULL users as one. Two chained aggregates; the first is partial, so a
    very long session is pre-aggregated before its shuffle.
    """
    tags = E.traffic_tags()
    x = raw.select(
        "user_pseudo_id",
        E.session_id().alias("ga_session_id"),
        (tags["source"].isNotNull() | tags["medium"].isNotNull() | tags["campaign"].isNotNull()).alias("tagged"),
        (
            F.col("traffic_source.source").isNotNull()
            | F.col("traffic_source.medium").isNotNull()
            | F.col("traffic_source.name").isNotNull()
        ).alias("has_user_traffic"),
    ).where(F.col("ga_session_id").isNotNull())
    sessions = x.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.bool_or("tagged").alias("tagged"), F.bool_or(F.coalesce("has_user_traffic", F.lit(False))).alias("fallback")
    )
    return sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(~F.col("tagged")).alias("sessions_without_event_attribution"),
        F.count_if(~F.col("tagged") & F.col("fallback")).alias("sessions_with_user_source_fallback"),
        F.count_if(~F.col("tagged") & ~F.col("fallback")).alias("sessions_without_any_source"),
    )


def session_touchpoint_counts(touchpoints: DataFrame) -> DataFrame:
    """Touchpoint rows, distinct (user, session) pairs with both non-NULL, NULL session ids."""
    both = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    return touchpoints.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.when(both, F.struct("user_pseudo_id", "ga_session_id"))).alias("distinct_user_sessions"),
        F.count_if(F.col("ga_session_id").isNull()).alias("null_session_ids"),
    )


def approx_session_touchpoint_counts(touchpoints: DataFrame) -> DataFrame:
    """As `session_touchpoint_counts`, with an estimate of distinct sessions (exact when
    small), so that sessions are not shuffled."""
    both = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    key = F.when(both, F.concat_ws("\u0001", "user_pseudo_id", F.col("ga_session_id").cast("string")))
    return touchpoints.agg(
        F.count(F.lit(1)).alias("total_rows"),
        E.estimated_distinct(key).alias("distinct_user_sessions"),
        F.count_if(F.col("ga_session_id").isNull()).alias("null_session_ids"),
    )


def touchpoint_collapse_counts(candidates: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per channel: candidate page views, touchpoints kept, and views the run collapse removed."""
    c = candidates.groupBy("channel").agg(F.count(F.lit(1)).alias("candidates"))
    t = touchpoints.groupBy("channel").agg(F.count(F.lit(1)).alias("touchpoints"))
    return (
        c.join(t, on="channel", how="left")
        .select("channel", "candidates", F.coalesce("touchpoints", F.lit(0)).cast("long").alias("touchpoints"))
        .withColumn("collapsed", F.col("candidates") - F.col("touchpoints"))
    )


def session_traffic_consistency(staged: DataFrame) -> DataFrame:
    """Sessions whose user-level source, medium or campaign takes more than one value.

    Staged traffic is never NULL ('(unknown)' counts as a value), so "more than one
    distinct value" is min != max, which needs no distinct-aggregate expansion.
    """
    x = _session_key(staged)
    per = x.groupBy("user_pseudo_id", "ga_session_id").agg(
        *[
            (F.min(c) != F.max(c)).alias(f"multi_{c}")
            for c in ("traffic_source", "traffic_medium", "traffic_campaign")
        ]
    )
    per = per.where(F.col("ga_session_id").isNotNull())
    any_multi = F.col("multi_traffic_source") | F.col("multi_traffic_medium") | F.col("multi_traffic_campaign")
    return per.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(any_multi).alias("sessions_with_multiple_traffic_values"),
        F.count_if(F.col("multi_traffic_source")).alias("sessions_multiple_sources"),
        F.count_if(F.col("multi_traffic_medium")).alias("sessions_multiple_mediums"),
        F.count_if(F.col("multi_traffic_campaign")).alias("sessions_multiple_campaigns"),
    )


def repeated_transactions(purchases: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more purchase rows, with their spread and revenue."""
    return (
        purchases.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("user_pseudo_id").alias("users"),
            F.min("event_timestamp").alias("first_purchase_at"),
            F.max("event_timestamp").alias("last_purchase_at"),
            F.sum(E.coalesce_zero("purchase_revenue")).alias("total_revenue"),
        )
        .where(F.col("purchases") >= F.lit(2))
    )


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """The earliest purchase row per transaction id, or per purchase id when it has none.

    One grouped `min` over a struct ordered by time, sequence (NULL first) and then the
    rest of the row: partial aggregation collapses a hot key such as '(not set)' before
    the shuffle, where a window would sort all of its rows in one task.
    """
    key = F.coalesce("transaction_id", "purchase_event_id")
    rest = [c for c in ev.PURCHASE_COLUMNS if c not in ("event_timestamp", "event_bundle_sequence_id")]
    row = F.struct(
        F.col("event_timestamp").alias("event_timestamp"),
        F.col("event_bundle_sequence_id").alias("event_bundle_sequence_id"),
        *[F.col(c).alias(c) for c in rest],
    )
    kept = purchases.groupBy(key.alias("_key")).agg(F.min(row).alias("r"))
    return kept.select(*[F.col(f"r.{c}").alias(c) for c in ev.PURCHASE_COLUMNS])


def last_click_direct_choices(credited: DataFrame, lookback_days: float = 14) -> DataFrame:
    """Purchases whose last click falls back to direct, and those where it passes over a
    later direct touch, from the latest touch and latest non-direct touch before each
    purchase (no pairs are formed)."""
    lb = int(round(lookback_days * E.MICROS_PER_DAY))
    start = F.col("_p") - F.lit(lb)
    any_in = F.coalesce(F.col("_la.t") >= start, F.lit(False))
    nondirect_in = F.coalesce(F.col("_ln.t") >= start, F.lit(False))
    latest_direct = F.col("_la.channel") == F.lit(E.DIRECT_CHANNEL)
    return credited.agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.count_if(any_in).alias("attributed_purchases"),
        F.count_if(any_in & ~nondirect_in).alias("direct_fallback_purchases"),
        F.count_if(any_in & nondirect_in & latest_direct).alias("skipped_direct_purchases"),
    )


def eligible_pair_counts(credited: DataFrame) -> DataFrame:
    """Size of the purchase-touchpoint pairing from running touch counts, without pairs.

    `credited` comes from `attribute_events(..., count_pairs=True)`: each purchase row's
    eligible-touch count is the number of the user's touches before the purchase minus
    those before its window start.
    """
    pairs = F.coalesce(F.col("_pairs_0"), F.lit(0))
    x = credited.select(F.col("_pay.user_pseudo_id").alias("user_pseudo_id"), pairs.alias("pairs"))
    per_user = x.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(F.sum("pairs").alias("p"))
    totals = x.agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("matched_pairs"),
        F.count_if(F.col("pairs") == F.lit(0)).alias("unmatched_purchases"),
        F.coalesce(F.max("pairs"), F.lit(0)).cast("long").alias("max_pairs_per_purchase"),
    )
    busiest = per_user.agg(F.coalesce(F.max("p"), F.lit(0)).cast("long").alias("pairs_of_busiest_user"))
    # Two single-row aggregates side by side.
    return totals.crossJoin(busiest)


def session_channel_paths(raw: DataFrame) -> DataFrame:
    """Per session: the channels of its touchpoints in time order, its purchases and whether
    it had any.

    Runs of one channel collapse before a session's touchpoints are gathered, so a path is
    as long as its channel changes, not its page views.
    """
    order = ["event_timestamp", "event_bundle_sequence_id", "channel"]
    touches = ev.touchpoints(ev.candidate_touchpoints(ev.stage_events(raw)), order=order)
    bought = F.col("event_name") == F.lit(ev.PURCHASE_EVENT)
    events = raw.select("user_pseudo_id", E.session_id().alias("ga_session_id"), bought.alias("bought"))
    steps = touches.select("user_pseudo_id", "ga_session_id", F.struct(*order).alias("step"))
    rows = events.where(F.col("ga_session_id").isNotNull()).unionByName(steps, allowMissingColumns=True)
    sessions = rows.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.transform(F.sort_array(F.collect_list("step")), lambda step: step["channel"]).alias("channels"),
        F.count_if("bought").alias("purchases"),
    )
    return sessions.withColumn("converted", F.col("purchases") > F.lit(0))


FUNNEL = {"view_item": "viewed", "add_to_cart": "added", "begin_checkout": "checked_out", "purchase": "purchased"}


def checkout_funnel(raw: DataFrame) -> DataFrame:
    """Per channel of a session's first tagged page view: sessions, and how many reach each
    step of FUNNEL after all earlier ones.

    What an hour of a session does is noted as the step it leads to from each earlier one.
    These notes are then followed through the session, so no task holds all events of a
    long session.
    """
    tags, t, steps = E.traffic_tags(), F.col("event_timestamp"), list(FUNNEL)
    tagged = F.coalesce(*tags.values()).isNotNull() & (F.col("event_name") == F.lit(ev.PAGE_VIEW_EVENT))
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("event_name")).cast("int")
    events = raw.select(
        "user_pseudo_id",
        E.session_id().alias("ga_session_id"),
        E.time_bucket(t, ev.DEFAULT_BUCKET_SECONDS * 1_000_000).alias("hour"),
        F.when(tagged, E.sort_struct(t, "event_bundle_sequence_id", E.channel(tags["source"], tags["medium"]).alias("channel"))).alias("touch"),
        F.when(step > 0, F.struct(t.alias("t"), step.alias("step"))).alias("event"),
    ).where(F.col("ga_session_id").isNotNull())

    def led_to(start: int) -> Column:
        return F.aggregate("events", F.lit(start), lambda at, event: F.when(event["step"] == at + 1, event["step"]).otherwise(at))

    session = ["user_pseudo_id", "ga_session_id"]
    hours = events.groupBy(*session, "hour").agg(F.min("touch").alias("touch"), F.sort_array(F.collect_set("event")).alias("events"))
    hours = hours.select(*session, "touch", F.when(F.size("events") > 0, F.struct("hour", F.array(*map(led_to, range(len(steps) + 1))).alias("to"))).alias("moves"))
    sessions = hours.groupBy(*session).agg(F.min("touch").alias("touch"), F.sort_array(F.collect_list("moves")).alias("moves"))
    sessions = sessions.select(
        F.coalesce("touch.channel", F.lit(E.UNATTRIBUTED_CHANNEL)).alias("channel"),
        F.aggregate("moves", F.lit(0), lambda at, move: F.get(move["to"], at)).alias("reached"),
    )
    counts = [F.count_if(F.col("reached") > F.lit(k)).alias(name) for k, name in enumerate(FUNNEL.values())]
    return sessions.groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"), *counts)


def unattributed_causes(raw: DataFrame, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per purchase date, why purchases have no touchpoint in the lookback: the first of these.

    no_user: the purchase has no user. run_began_earlier: tagged page views in the lookback
    only continue runs of their channel. no_session: a tagged page view lacks its session.
    other_event_tagged: only events of other names have tags. touch_too_old: all
    touches came before the lookback. never_tagged: there were none.

    The latest event of each kind before a purchase decides, so no pairs are formed.
    """
    tags, t = E.traffic_tags(), F.col("event_timestamp")
    bought, viewed = (F.col("event_name") == F.lit(name) for name in (ev.PURCHASE_EVENT, ev.PAGE_VIEW_EVENT))
    rows = raw.select(
        F.col("event_date").alias("purchase_date"),
        t.alias("t"),
        F.col("event_bundle_sequence_id").alias("seq"),
        F.col("user_pseudo_id").alias("user"),
        E.session_id().alias("session"),
        bought.alias("bought"),
        viewed.alias("viewed"),
        F.coalesce(*tags.values()).isNotNull().alias("tagged"),
        E.channel(tags["source"], tags["medium"]).alias("channel"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        # Keys that are never NULL, so that joins on them filter no rows before the shuffle.
        F.coalesce(F.concat(F.lit("u"), "user_pseudo_id"), F.lit("")).alias("user_key"),
        F.coalesce(E.time_bucket(t, ev.DEFAULT_BUCKET_SECONDS * 1_000_000), F.lit(0)).alias("hour"),
    ).where(F.col("bought") | (F.col("tagged") & F.col("user").isNotNull()))
    rows = rows.withColumn("candidate", F.col("tagged") & F.col("viewed") & F.col("session").isNotNull())
    rows = timeline.shuffled_once(rows, "user_key", "hour").withColumn("session_key", F.coalesce("session", F.lit(0)))
    rows = timeline.mark_run_starts(rows, ["user_key", "session_key"], "hour", ["t", "seq", "channel"], "channel", "starts", active="candidate", shuffle=False)
    kinds = {
        "touchpoint": F.col("starts"),
        "run_began_earlier": F.col("candidate"),
        "no_session": F.col("tagged") & F.col("viewed") & F.col("session").isNull(),
        "other_event_tagged": F.col("tagged") & ~F.col("viewed"),
    }
    latest = {kind: F.when(holds, F.col("t")) for kind, holds in kinds.items()}
    rows = timeline.asof_extremes(rows, ["user_key"], "hour", "t", latest, {}, shuffle=False).where("bought")
    cause = F.when(F.col("user").isNull(), "no_user")
    for kind in kinds:
        cause = cause.when(F.col(kind) >= F.col("t") - F.lit(round(lookback_days * E.MICROS_PER_DAY)), kind)
    cause = cause.when(F.col("run_began_earlier").isNotNull(), "touch_too_old").otherwise("never_tagged")
    causes = rows.withColumn("cause", cause).where("cause != 'touchpoint'").groupBy("purchase_date", "cause")
    return causes.agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def source_freshness(raw: DataFrame, as_of: dt.datetime, max_lag_hours: float = 24) -> DataFrame:
    """Age of the newest raw event at `as_of` (UTC) and a stale flag."""
    newest = raw.agg(F.max("event_timestamp").alias("us"), F.max("event_date").alias("newest_event_date"))
    as_of_us = _epoch_micros(as_of)
    lag = F.floor((F.lit(as_of_us) - F.col("us")) / F.lit(1_000_000)).cast("long")
    return newest.select(
        F.timestamp_micros("us").alias("newest_event_at"),
        "newest_event_date",
        lag.alias("lag_seconds"),
        (lag > F.lit(int(max_lag_hours * 3600))).alias("stale"),
    )


def daily_mart_freshness(purchases: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Whether the latest purchase date, which is the daily mart's latest row, is more than
    one day behind `as_of_date`."""
    latest = purchases.agg(F.max("purchase_date").alias("latest_purchase_date"))
    behind = F.datediff(F.lit(as_of_date), F.to_date("latest_purchase_date", "yyyyMMdd"))
    return latest.select(
        "latest_purchase_date",
        behind.cast("int").alias("days_behind"),
        F.coalesce(behind > F.lit(1), F.lit(True)).alias("stale"),
    )


def stream_lag(stream: DataFrame, as_of: dt.datetime, max_lag_minutes: float = 30) -> DataFrame:
    """Whether loads into the stream table stopped advancing, from the newest load time."""
    newest = stream.agg(F.max("ingested_at").alias("newest_ingested_at"))
    lag = F.floor((F.lit(_epoch_micros(as_of)) - F.unix_micros("newest_ingested_at")) / F.lit(1_000_000)).cast("long")
    return newest.select("newest_ingested_at", lag.alias("lag_seconds"), (lag > F.lit(int(max_lag_minutes * 60))).alias("stale"))


def stream_late_arrivals(inbox: DataFrame, threshold_minutes: float = 30) -> DataFrame:
    """Per delivery: its events, those older than the threshold when it arrived, and those
    stamped after its arrival (a device clock running ahead)."""
    age = F.unix_micros("arrived_at") - F.unix_micros("event_timestamp")
    return inbox.groupBy("arrived_at").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(age > F.lit(round(threshold_minutes * 60_000_000))).alias("late_events"),
        F.count_if(age < F.lit(0)).alias("ahead_events"),
    )


def _epoch_micros(moment: dt.datetime) -> int:
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
