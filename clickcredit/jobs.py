"""Runnable jobs: each takes a session and the folder holding the input tables (one
`<table>.parquet` per table: `web_events`, `web_events_late`, `stream_store`,
`stream_inbox`, `column_tests`) and returns its result as a DataFrame.

Jobs that write tables put them in a fresh folder under the session's checkpoint
folder unless given `out_dir`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit import session as S
from clickcredit.plans import attribution as A
from clickcredit.plans import audits, journeys, quality, reports
from clickcredit.plans import events as ev
from clickcredit.sources import export, schemas
from clickcredit.streaming import ingest


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _raw(spark: SparkSession, root: str, schema=schemas.RAW_EVENTS) -> DataFrame:
    S.configure(spark)
    return export.read_events(spark, table_path(root, "web_events"), schema)


def _stream(spark: SparkSession, root: str) -> DataFrame:
    S.configure(spark)
    return export.read_stream_table(spark, table_path(root, "stream_store"))


def _attribution(spark: SparkSession, root: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return A.purchase_attribution_from_raw(_raw(spark, root, schemas.ATTRIBUTION_EVENTS), lookback_days)


def _purchases_and_touchpoints(spark: SparkSession, root: str, numbered: bool = False) -> tuple[DataFrame, DataFrame]:
    purchases, candidates = ev.purchases_and_candidates(_raw(spark, root), numbered=numbered)
    return purchases, ev.touchpoints(candidates)


# --- preparation -------------------------------------------------------------------


def read_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Every shard of the raw export with its declared nested schema, rows as delivered."""
    return _raw(spark, root)


def read_event_range(spark: SparkSession, root: str, start_date: str = "20260401", end_date: str = "20260430") -> DataFrame:
    """Only the export shards whose date lies in [start_date, end_date]."""
    S.configure(spark)
    return export.read_event_range(spark, table_path(root, "web_events"), start_date, end_date)


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen flat staged columns per raw event."""
    return ev.stage_events(_raw(spark, root))


def event_param_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Session id, source, medium and campaign looked up in every event's parameters."""
    return ev.event_param_lookup(_raw(spark, root))


def purchase_events(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events with built ids and per-user purchase numbers."""
    return ev.purchase_events(ev.stage_events(_raw(spark, root)))


def candidate_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    """Tagged page views inside a session, classified into channels."""
    return ev.candidate_touchpoints(ev.stage_events(_raw(spark, root)))


def touchpoints(spark: SparkSession, root: str) -> DataFrame:
    """Touchpoints: the first page view of each same-channel run in a session."""
    return ev.touchpoints(ev.candidate_touchpoints(ev.stage_events(_raw(spark, root))))


def dedup_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The earliest purchase per transaction id (or per purchase id without one)."""
    return audits.dedup_purchases(purchase_events(spark, root))


def repeated_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids carried by more than one purchase event."""
    return audits.repeated_transactions(ev.purchase_events(ev.stage_events(_raw(spark, root)), numbered=False))


def touchpoint_collapse_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: candidate page views and how many the run collapse removes."""
    candidates = ev.candidate_touchpoints(ev.stage_events(_raw(spark, root)))
    return audits.touchpoint_collapse_counts(candidates, ev.touchpoints(candidates))


# --- attribution -------------------------------------------------------------------


def purchase_attribution(spark: SparkSession, root: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Every purchase credited to a first and a last-non-direct click, or unattributed."""
    return _attribution(spark, root, lookback_days)


def eligible_touchpoints(spark: SparkSession, root: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Every purchase paired with each eligible touchpoint; unmatched purchases kept."""
    purchases, tps = _purchases_and_touchpoints(spark, root)
    return A.eligible_touchpoints(purchases, tps, lookback_days)


def ranked_touchpoints(spark: SparkSession, root: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Matched pairs with their first, chronological-last and last-click ranks."""
    purchases, tps = _purchases_and_touchpoints(spark, root)
    return A.ranked_touchpoints(purchases, tps, lookback_days)


def first_click(spark: SparkSession, root: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The first-click winner of each purchase id with an eligible touch."""
    credited = A.attribute_events(_raw(spark, root, schemas.ATTRIBUTION_EVENTS), [lookback_days])
    return A.click_winners(credited, "first_click")


def last_click(spark: SparkSession, root: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The last-non-direct-click winner of each purchase id with an eligible touch."""
    credited = A.attribute_events(_raw(spark, root, schemas.ATTRIBUTION_EVENTS), [lookback_days])
    return A.click_winners(credited, "last_click")


def attribution_lookback_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Coverage, shifts and attributed revenue for lookbacks of 1, 7, 14, 30 and 90 days."""
    credited = A.attribute_events(_raw(spark, root, schemas.ATTRIBUTION_EVENTS), reports.SWEEP_LOOKBACKS)
    return reports.lookback_sweep(credited, reports.SWEEP_LOOKBACKS)


def channel_shift_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per (first-click channel, last-click channel)."""
    return reports.channel_shift_matrix(_attribution(spark, root))


def dedup_attribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart over deduplicated purchases (same touchpoints and rules)."""
    purchases, touchpoints_ = _purchases_and_touchpoints(spark, root, numbered=True)
    attribution = A.purchase_attribution(audits.dedup_purchases(purchases), touchpoints_)
    return reports.attribution_daily(attribution)


def last_click_direct_choices(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose last click falls back to direct, or skips a later direct touch."""
    credited = A.attribute_events(_raw(spark, root, schemas.ATTRIBUTION_EVENTS), [A.DEFAULT_LOOKBACK_DAYS])
    return audits.last_click_direct_choices(credited, A.DEFAULT_LOOKBACK_DAYS)


def eligible_pair_counts(spark: SparkSession, root: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Matched pairs, unmatched purchases and the heaviest purchase and user, counted
    without forming pairs."""
    credited = A.attribute_events(_raw(spark, root, schemas.ATTRIBUTION_EVENTS), [lookback_days], count_pairs=True)
    return audits.eligible_pair_counts(credited)


def multi_touch_attribution(spark: SparkSession, root: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Purchases and revenue per channel, shared among all touches under three models."""
    purchases, candidates = ev.purchases_and_candidates(_raw(spark, root))
    return journeys.multi_touch_attribution(purchases, ev.touchpoints(candidates, order=journeys.BY_CHANNEL), lookback_days)


def channel_removal_effect(spark: SparkSession, root: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Share of conversions that would be lost without each channel, from all journeys."""
    return journeys.channel_removal_effect(*ev.purchases_and_candidates(_raw(spark, root)), lookback_days)


def journey_paths(spark: SparkSession, root: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Channel paths of users across sessions, and what they lead to."""
    return journeys.journey_paths(*ev.purchases_and_candidates(_raw(spark, root)), lookback_days)


# --- reports -----------------------------------------------------------------------


def attribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mart of purchases, revenue and both models' measures."""
    return reports.attribution_daily(_attribution(spark, root))


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Channel mart: both models per channel, source, medium and campaign."""
    return reports.channel_summary(_attribution(spark, root))


def kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline totals and rates."""
    return reports.kpi_overview(attribution_daily(spark, root))


def daily_trend(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """The latest `n` daily rows, oldest first."""
    return reports.daily_trend(attribution_daily(spark, root), n)


def channel_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """The channel mart by descending last-click revenue."""
    return reports.channel_breakdown(channel_summary(spark, root))


def attribution_totals(spark: SparkSession, root: str) -> DataFrame:
    """Attributed purchases and revenue under each model."""
    return reports.attribution_totals(_attribution(spark, root))


def top_campaigns(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Top source/medium/campaign combinations by last- then first-click revenue."""
    return reports.top_campaigns(_attribution(spark, root), n)


def first_last_difference(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose first and last credits differ, or share an instant."""
    return reports.first_last_difference(_attribution(spark, root))


def attribution_health(spark: SparkSession, root: str, threshold: float = 0.10) -> DataFrame:
    """Daily unattributed share, its change and a spike flag."""
    return reports.attribution_health(attribution_daily(spark, root), threshold)


def reconcile_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Whether daily-mart revenue balances and the channel mart holds the attributed part."""
    attribution = _attribution(spark, root)
    return reports.reconcile_revenue(reports.attribution_daily(attribution), reports.channel_summary(attribution))


def headline_totals(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, attributed counts, channel shifts and revenue totals."""
    return reports.headline_totals(_attribution(spark, root))


# --- audits ------------------------------------------------------------------------


def session_source_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Sessions without event-level tags, by whether user-level traffic could stand in."""
    return audits.session_source_fallback(_raw(spark, root))


def session_touchpoint_counts(spark: SparkSession, root: str) -> DataFrame:
    """Touchpoint rows, distinct user sessions and NULL session ids."""
    return audits.session_touchpoint_counts(touchpoints(spark, root))


def approx_session_touchpoint_counts(spark: SparkSession, root: str) -> DataFrame:
    """As `session_touchpoint_counts`, with an estimated distinct session count."""
    return audits.approx_session_touchpoint_counts(touchpoints(spark, root))


def session_traffic_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose user-level source, medium or campaign takes several values."""
    return audits.session_traffic_consistency(ev.stage_events(_raw(spark, root)))


def source_freshness(
    spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 6, 1, 12, 0, 0), max_lag_hours: float = 24
) -> DataFrame:
    """Age of the newest raw event at `as_of` (UTC) and a stale flag."""
    return audits.source_freshness(_raw(spark, root), as_of, max_lag_hours)


def daily_mart_freshness(spark: SparkSession, root: str, as_of_date: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Whether the daily mart lags more than one day behind `as_of_date`."""
    raw = _raw(spark, root, schemas.ATTRIBUTION_EVENTS).where(F.col("event_name") == F.lit(ev.PURCHASE_EVENT))
    return audits.daily_mart_freshness(raw.select(F.col("event_date").alias("purchase_date")), as_of_date)


def stream_lag(
    spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 4, 1, 0, 0, 0), max_lag_minutes: float = 30
) -> DataFrame:
    """Whether loads into the stream table stopped advancing."""
    return audits.stream_lag(_stream(spark, root), as_of, max_lag_minutes)


# --- stream table ------------------------------------------------------------------


def new_events(spark: SparkSession, root: str) -> DataFrame:
    """Inbox rows (taken as one delivery) whose event id is not stored yet."""
    S.configure(spark)
    inbox = export.read_inbox(spark, table_path(root, "stream_inbox"))
    return ingest.new_events(inbox, _stream(spark, root))


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    """The most recently ingested row per event id."""
    return ingest.latest_events(_stream(spark, root))


def recent_events(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The `n` most recently ingested deduplicated events."""
    return ingest.recent_events(latest_events(spark, root), n)


def stream_dedup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw versus deduplicated size of the stream table."""
    return ingest.stream_dedup_counts(_stream(spark, root))


def approx_stream_dedup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count and estimated distinct event ids of the stream table."""
    return ingest.approx_stream_dedup_counts(_stream(spark, root))


# --- data quality ------------------------------------------------------------------


def built_relations(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The relations the declared tests name, built from the input tables."""
    raw = _raw(spark, root)
    purchases, candidates = ev.purchases_and_candidates(raw)
    return {
        "staged_events": ev.stage_events(raw),
        "purchases": purchases,
        "touchpoints": ev.touchpoints(candidates),
        "streamed_events": ingest.latest_events(_stream(spark, root)),
        "purchase_attribution": A.purchase_attribution_from_raw(_raw(spark, root, schemas.ATTRIBUTION_EVENTS)),
    }


def _tests(spark: SparkSession, root: str) -> DataFrame:
    return export.read_column_tests(spark, table_path(root, "column_tests"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL rows found by every declared not-null test."""
    return quality.check_not_null(built_relations(spark, root), _tests(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values found by every declared uniqueness test."""
    return quality.check_unique(built_relations(spark, root), _tests(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the list of every declared accepted-values test."""
    return quality.check_accepted_values(built_relations(spark, root), _tests(spark, root))


def declared_tests_report(spark: SparkSession, root: str) -> DataFrame:
    """Every declared test with its failures and status."""
    return quality.declared_tests_report(built_relations(spark, root), _tests(spark, root))


# --- marts -------------------------------------------------------------------------


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or S.scratch_dir(spark, label)


def build_marts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Full rebuild of the attribution, daily and channel marts; returns the stored
    attribution table."""
    from clickcredit import marts

    return marts.build_marts(_raw(spark, root, schemas.ATTRIBUTION_EVENTS), _out(spark, out_dir, "marts"))


def range_attribution(
    spark: SparkSession, root: str, start_date: str = "20260401", end_date: str = "20260430", notes: str | None = None
) -> DataFrame:
    """Attribution of purchases dated in a range, from the shards that can matter alone.

    `notes` is the folder of a ledger kept while shards arrived. Without one, the shards are
    noted first.
    """
    from clickcredit import ledger, marts

    S.configure(spark)
    if notes is None:
        notes = S.scratch_dir(spark, "ledger")
        ledger.note(_raw(spark, root, schemas.ATTRIBUTION_EVENTS), notes)
    return marts.range_attribution(spark, notes, start_date, end_date)


def attribution_drilldown(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Purchases and revenue from the total down to single campaigns, from the stored attribution
    table in `out_dir`. Without one it is built first, tied touches ordered by channel."""
    from clickcredit import marts

    if out_dir is None:
        out_dir = S.scratch_dir(spark, "marts")
        journeys = A.journey_rows(_raw(spark, root, schemas.ATTRIBUTION_EVENTS))
        marts.write_marts(A.finish(A.credit_journeys(journeys, ties=("channel", "source", "medium", "campaign"))), out_dir)
    return reports.attribution_drilldown(marts.read_table(spark, out_dir, marts.ATTRIBUTION_TABLE))


def check_stored_marts(spark: SparkSession, root: str, out_dir: str, stop: bool = False) -> DataFrame:
    """Whether the marts stored in `out_dir` pass their declared tests and belong together; with
    `stop`, a failing check raises, so that a scheduler goes no further."""
    from clickcredit import marts

    S.configure(spark)
    return marts.check_stored(spark, out_dir, _tests(spark, root), stop)


def affected_purchase_dates(spark: SparkSession, root: str) -> DataFrame:
    """Purchase dates whose daily-mart row changes once the late export rows are added."""
    from clickcredit import marts

    late = export.read_events(spark, table_path(root, "web_events_late"), schemas.ATTRIBUTION_EVENTS)
    return marts.affected_purchase_dates(_raw(spark, root, schemas.ATTRIBUTION_EVENTS), late)


def refresh_marts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the marts from the export, then replace only the purchase dates that the late rows
    can affect; returns the refreshed attribution table."""
    from clickcredit import ledger, marts

    out = _out(spark, out_dir, "marts")
    notes = f"{out}/_ledger"
    ledger.note(_raw(spark, root, schemas.ATTRIBUTION_EVENTS), notes)
    marts.build_from_ledger(spark, notes, out)
    ledger.note(export.read_events(spark, table_path(root, "web_events_late"), schemas.ATTRIBUTION_EVENTS), notes, load="late")
    marts.add_load(spark, out, notes, "late")
    return marts.read_table(spark, out, marts.ATTRIBUTION_TABLE)


def incremental_daily_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the marts shard by shard in date order; returns the final attribution table."""
    from clickcredit import marts

    return marts.incremental_build(spark, _raw(spark, root, schemas.ATTRIBUTION_EVENTS), _out(spark, out_dir, "marts-inc"))


def schema_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Export fields missing, retyped or undeclared against the declared schema."""
    from clickcredit import marts

    S.configure(spark)
    return marts.schema_drift(spark, table_path(root, "web_events"))


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Define the four named views for SQL users, and list their columns and sizes."""
    from clickcredit.plans import views

    S.configure(spark)
    views.register_views(spark, table_path(root, "web_events"), table_path(root, "stream_store"))
    return views.catalogue(spark)


def publish_tested_attribution(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the attribution table from rows that pass the declared tests; the others go to
    a quarantine table."""
    from clickcredit import publish

    return publish.publish_tested_attribution(_raw(spark, root), _tests(spark, root), _out(spark, out_dir, "published"))


# --- ingestion ---------------------------------------------------------------------


def _sink(spark: SparkSession, root: str, sink: str, exclude: str | None = None) -> DataFrame:
    """The stored stream table with the loads that a job put beside it."""
    return ingest.read_sink(spark, sink, exclude=exclude, stored=table_path(root, "stream_store"))


def _run_ingestion(spark: SparkSession, root: str, work: str, on_load=None) -> tuple[str, str]:
    """Drain the inbox into a sink beside the stored stream table."""
    S.configure(spark)
    sink, metrics = f"{work}/sink", f"{work}/metrics"
    inbox = ingest.read_inbox_stream(spark, table_path(root, "stream_inbox"))
    stored = table_path(root, "stream_store")
    query = ingest.ingest_stream(spark, inbox, sink, f"{work}/checkpoint", metrics, stored=stored, on_load=on_load)
    query.awaitTermination()
    return sink, metrics


def ingest_event_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Drain the inbox into the stream table, first delivery of an id winning; returns the
    final stream table."""
    sink, _ = _run_ingestion(spark, root, _out(spark, out_dir, "ingest"))
    return _sink(spark, root, sink)


def ingest_metrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per delivery of the first ingestion run: rows received, loaded, skipped, latency."""
    _, metrics = _run_ingestion(spark, root, _out(spark, out_dir, "ingest"))
    return ingest.read_metrics(spark, metrics)


def replay_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the inbox, then replay every delivery; per delivery of the replay: rows
    received, loaded (only NULL ids can load again) and skipped."""
    work = _out(spark, out_dir, "replay")
    sink, _ = _run_ingestion(spark, root, work)
    inbox = ingest.read_inbox_stream(spark, table_path(root, "stream_inbox"))
    replay_metrics = f"{work}/replay-metrics"
    query = ingest.ingest_stream(spark, inbox, sink, f"{work}/replay-checkpoint", replay_metrics, stored=table_path(root, "stream_store"))
    query.awaitTermination()
    return ingest.read_metrics(spark, replay_metrics).select("arrived_at", "batch_rows", "loaded_rows", "skipped_rows")


def live_recent_events(spark: SparkSession, root: str, n: int = 20, out_dir: str | None = None) -> DataFrame:
    """The stream panel after the inbox has been ingested."""
    sink, _ = _run_ingestion(spark, root, _out(spark, out_dir, "ingest"))
    return ingest.recent_events(ingest.latest_events(_sink(spark, root, sink)), n)


def run_live_ingestion(
    spark: SparkSession, root: str, out_dir: str | None = None, keep_running: Callable[[], bool] | None = None
) -> DataFrame:
    """Load deliveries as they arrive and keep hourly figures current; returns these figures.

    Runs while `keep_running()` holds. Without it, the job ends when all waiting deliveries are loaded.
    """
    from clickcredit.streaming import hourly

    S.configure(spark)
    work = _out(spark, out_dir, "live")
    inbox = ingest.read_inbox_stream(spark, table_path(root, "stream_inbox"))
    hourly.run(hourly.start(spark, inbox, work, table_path(root, "stream_store")), keep_running)
    return hourly.read_figures(spark, work)


def upsert_latest_events(spark: SparkSession, root: str, out_dir: str | None = None, id_buckets: int = 64) -> DataFrame:
    """Keep a stored deduplicated stream table current by upserting each load's rows."""
    from clickcredit.streaming import upsert

    work = _out(spark, out_dir, "upsert")
    table = f"{work}/latest"
    if not export.path_exists(spark, f"{table}/_SUCCESS"):  # else a stopped run goes on
        upsert.initialize(_stream(spark, root), table, id_buckets)

    def on_load(spark_: SparkSession, load_name: str) -> None:
        upsert.upsert_load(spark_, f"{work}/sink", load_name, table, id_buckets)

    _run_ingestion(spark, root, work, on_load=on_load)
    return upsert.read_latest(spark, table)


def merge_stream_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply each delivery as an insert-if-absent merge committed per delivery; returns
    the final stream table."""
    from clickcredit.streaming import upsert

    S.configure(spark)
    work = _out(spark, out_dir, "merge")
    sink = f"{work}/sink"
    inbox = export.read_inbox(spark, table_path(root, "stream_inbox"))
    upsert.merge_deliveries(spark, inbox, sink, table_path(root, "stream_store"))
    return _sink(spark, root, sink)


def refresh_on_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep the attribution of streamed events current while the inbox is ingested;
    returns the final attribution table."""
    from clickcredit import marts

    work = _out(spark, out_dir, "stream-marts")
    out = f"{work}/marts"
    sink = f"{work}/sink"

    def latest(spark_: SparkSession, exclude: str | None = None) -> DataFrame:
        return ingest.latest_events(_sink(spark_, root, sink, exclude))

    def on_load(spark_: SparkSession, load_name: str) -> None:
        before, after = latest(spark_, exclude=load_name), latest(spark_)
        # A load can change the deduplicated rows of its own ids only (a new id, or the
        # one row standing for all NULL ids), so the difference is taken over those ids.
        load_path = f"{sink}/{load_name}"
        if not export.path_exists(spark_, load_path):
            return
        ids = spark_.read.schema(schemas.STREAM_STORE).parquet(load_path).select("event_id").distinct()

        def own(df: DataFrame) -> DataFrame:
            return df.join(ids, on=df["event_id"].eqNullSafe(ids["event_id"]), how="left_semi")

        old_rows, new_rows = own(before), own(after)
        changed = old_rows.exceptAll(new_rows).unionByName(new_rows.exceptAll(old_rows))
        delta = ingest.as_export_events(changed)
        marts.refresh_marts(spark_, ingest.as_export_events(after), delta, out)

    S.configure(spark)
    marts.build_marts(ingest.as_export_events(latest(spark)), out)
    inbox = ingest.read_inbox_stream(spark, table_path(root, "stream_inbox"))
    stored = table_path(root, "stream_store")
    ingest.ingest_stream(spark, inbox, sink, f"{work}/checkpoint", stored=stored, on_load=on_load).awaitTermination()
    return marts.read_table(spark, out, marts.ATTRIBUTION_TABLE)


def ingest_json_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the second sender's JSON deliveries into the stream table and put bodies without
    a valid event into a quarantine table; returns the final stream table."""
    from clickcredit.streaming import json_events

    S.configure(spark)
    work = _out(spark, out_dir, "ingest-json")
    inbox = ingest.read_inbox_stream(spark, table_path(root, "stream_json"), schema=schemas.STREAM_JSON)
    parsed = json_events.parse(inbox)
    bad = json_events.rejected(parsed).writeStream.option("checkpointLocation", f"{work}/quarantine-checkpoint")
    bad.trigger(availableNow=True).start(f"{work}/quarantine", format="parquet").awaitTermination()
    stored = table_path(root, "stream_store")
    ingest.ingest_stream(spark, json_events.events(parsed), f"{work}/sink", f"{work}/checkpoint", stored=stored).awaitTermination()
    return _sink(spark, root, f"{work}/sink")


def stream_late_arrivals(spark: SparkSession, root: str, threshold_minutes: float = 30) -> DataFrame:
    """Per delivery: events, late ones and ones stamped after their arrival."""
    S.configure(spark)
    return audits.stream_late_arrivals(export.read_inbox(spark, table_path(root, "stream_inbox")), threshold_minutes)


def session_channel_paths(spark: SparkSession, root: str) -> DataFrame:
    """Per session: its channels in order and whether it led to a purchase."""
    return audits.session_channel_paths(_raw(spark, root))


def weekly_channel_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Purchases and revenue per week and channel, read from the stored attribution table."""
    return reports.weekly_channel_report(build_marts(spark, root, out_dir))


def attribution_by_user_purchase_number(spark: SparkSession, root: str) -> DataFrame:
    """Channel mix of first purchases against repeat purchases."""
    purchases, touchpoints_ = _purchases_and_touchpoints(spark, root, numbered=True)
    credited = A.attribute(purchases, touchpoints_, [A.DEFAULT_LOOKBACK_DAYS])
    return reports.attribution_by_purchase_number(A.finish(credited, also=["user_purchase_number"]))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's panels (KPIs, trend, channel table, live stream) as rows."""
    from clickcredit.plans import dashboard

    return dashboard.dashboard_panels(_attribution(spark, root), _stream(spark, root))


def time_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Hours from the credited click to the purchase, per model and channel."""
    return reports.time_to_purchase(_attribution(spark, root))


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the sessions that get from viewing an item to cart, checkout and purchase."""
    return audits.checkout_funnel(_raw(spark, root))


def unattributed_causes(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase date, why purchases stay unattributed."""
    return audits.unattributed_causes(_raw(spark, root))


def active_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Users active in the 1, 7 and 28 days up to each date, from stored summaries per shard.

    With the `out_dir` of an earlier run, only shards that are new since then are read.
    """
    from clickcredit import audience

    raw, folder = _raw(spark, root), f"{_out(spark, out_dir, 'audience')}/active_users"
    audience.add_shards(raw, folder)
    return audience.active_users(audience.read(spark, folder))
