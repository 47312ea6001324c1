"""Ingestion keeps the first delivery of an id, survives restarts and replays, and the
deduplicated view keeps the latest stored row."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickcredit import jobs
from clickcredit.sources import schemas
from clickcredit.streaming import ingest, upsert

T0 = dt.datetime(2026, 4, 1, 0, 0, 0)


def _row(event_id, minutes, value=None, arrived=0, user="u1", name="page_view"):
    return (event_id, T0 + dt.timedelta(minutes=minutes), user, 1, name, "s", "cpc", "c", value, T0 + dt.timedelta(minutes=arrived))


def _inbox(spark, folder, deliveries):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schemas.STREAM_INBOX).coalesce(1).write.parquet(f"{folder}/d{i}")


def _store(spark, rows, path):
    spark.createDataFrame(rows, schemas.STREAM_STORE).write.parquet(path)


def _drain(spark, inbox_folder, sink, ckpt, metrics=None):
    stream = spark.readStream.schema(schemas.STREAM_INBOX).option("recursiveFileLookup", "true").parquet(inbox_folder)
    ingest.ingest_stream(spark, stream, sink, ckpt, metrics).awaitTermination()


def test_first_delivery_wins_and_replays_add_nothing(spark, scratch):
    stored = [("e1", T0, "u1", 1, "page_view", "s", "cpc", "c", None, T0)]
    # Made-up deliveries: a stored id again, a repeat inside one delivery, a later
    # correction of a new id, and rows without an id.
    deliveries = [
        [_row("e1", 1, arrived=5), _row("e2", 2, arrived=5), _row("e2", 2, arrived=5), _row(None, 3, arrived=5)],
        [_row("e2", 2, value=9.0, arrived=10), _row("e3", 4, arrived=10), _row(None, 4, arrived=10)],
    ]
    inbox, sink = f"{scratch}/inbox", f"{scratch}/sink"
    _inbox(spark, inbox, deliveries)
    _store(spark, stored, f"{sink}/base")
    _drain(spark, inbox, sink, f"{scratch}/ckpt", f"{scratch}/metrics")
    got = sorted((r["event_id"] or "", r["event_value"], r["ingested_at"].minute) for r in ingest.read_sink(spark, sink).collect())
    assert got == sorted([("e1", None, 0), ("e2", None, 5), ("e2", None, 5), ("", None, 5), ("e3", None, 10), ("", None, 10)])
    first_run = {r["arrived_at"].minute: r for r in ingest.read_metrics(spark, f"{scratch}/metrics").collect()}
    assert {m: (r["batch_rows"], r["loaded_rows"], r["skipped_rows"]) for m, r in first_run.items()} == {5: (4, 3, 1), 10: (3, 2, 1)}
    assert all(r["load_latency_ms"] > 0 for r in first_run.values())

    # A restart on the same checkpoint finds nothing new.
    _drain(spark, inbox, sink, f"{scratch}/ckpt")
    assert ingest.read_sink(spark, sink).count() == 6

    # A replay under a new checkpoint loads only rows without an id.
    _drain(spark, inbox, sink, f"{scratch}/ckpt-replay", f"{scratch}/replay-metrics")
    assert ingest.read_sink(spark, sink).count() == 8
    replay = {r["arrived_at"].minute: (r["batch_rows"], r["loaded_rows"], r["skipped_rows"]) for r in ingest.read_metrics(spark, f"{scratch}/replay-metrics").collect()}
    assert replay == {5: (4, 1, 3), 10: (3, 1, 2)}

    latest = {r["event_id"]: r for r in ingest.latest_events(ingest.read_sink(spark, sink)).collect()}
    assert set(latest) == {"e1", "e2", "e3", None}


def test_missing_sink_reads_as_empty(spark, scratch):
    assert ingest.read_sink(spark, f"{scratch}/nothing-here").count() == 0


def test_reloading_a_batch_rewrites_only_itself(spark, scratch):
    sink = f"{scratch}/sink"
    batch = spark.createDataFrame([_row("e1", 1, arrived=5), _row(None, 2, arrived=5)], schemas.STREAM_INBOX)
    ingest.load_batch(spark, batch, sink, "batch-x-1")
    ingest.load_batch(spark, batch, sink, "batch-x-1")
    assert ingest.read_sink(spark, sink).count() == 2


def test_latest_wins_on_read_and_upsert_matches(spark, scratch):
    rows = [_row("e1", 1, value=1.0, arrived=5), _row("e1", 1, value=2.0, arrived=10), _row(None, 2, arrived=5), _row(None, 3, arrived=10)]
    stream = spark.createDataFrame(rows, schemas.STREAM_INBOX).withColumnRenamed("arrived_at", "ingested_at")
    latest = {r["event_id"]: r["event_value"] for r in ingest.latest_events(stream).collect()}
    assert latest == {"e1": 2.0, None: None}
    table = f"{scratch}/latest"
    upsert.initialize(stream.limit(0), table, 4)
    sink = f"{scratch}/sink"
    stream.select(schemas.STREAM_COLUMNS).write.parquet(f"{sink}/base")
    upsert.upsert_load(spark, sink, "base", table, 4)
    assert sorted((r["event_id"] or "", r["event_value"] or 0) for r in upsert.read_latest(spark, table).collect()) == [("", 0), ("e1", 2.0)]


STORED = [("e1", T0, "u1", 1, "page_view", "s", "cpc", "c", None, T0)]
# Made-up deliveries, including a stored id, a repeat, a later correction and rows without an id.
DELIVERIES = [
    [_row("e1", 1, arrived=5), _row("e2", 2, arrived=5), _row("e2", 2, arrived=5), _row(None, 3, arrived=5)],
    [_row("e2", 2, value=3.0, arrived=10), _row("e3", 3, arrived=10), _row(None, 3, arrived=10)],
    [_row("e3", 3, arrived=15)],
]
MERGED = [("", 5), ("", 10), ("e1", 0), ("e2", 5), ("e2", 5), ("e3", 10)]


def _merge(spark, scratch, deliveries):
    inbox = spark.createDataFrame([row for rows in deliveries for row in rows], schemas.STREAM_INBOX)
    upsert.merge_deliveries(spark, inbox, f"{scratch}/sink", f"{scratch}/stored")


def _merged(spark, scratch):
    rows = ingest.read_sink(spark, f"{scratch}/sink", stored=f"{scratch}/stored").collect()
    return sorted((r["event_id"] or "", r["ingested_at"].minute) for r in rows)


def test_merges_one_at_a_time_together_and_again_store_the_same(spark, scratch):
    _store(spark, STORED, f"{scratch}/one/stored")
    _store(spark, STORED, f"{scratch}/all/stored")
    for delivery in DELIVERIES:
        _merge(spark, f"{scratch}/one", [delivery])
    for _ in range(2):
        _merge(spark, f"{scratch}/all", DELIVERIES)
        assert _merged(spark, f"{scratch}/all") == MERGED
    assert _merged(spark, f"{scratch}/one") == MERGED


def test_a_merge_that_fails_before_publishing_can_be_repeated(spark, scratch, monkeypatch):
    _store(spark, STORED, f"{scratch}/stored")
    publish = upsert._publish

    def fail_on_second(spark_, folder, sink, delivery):
        if delivery.startswith("20260401T001"):
            raise OSError("made-up failure")
        publish(spark_, folder, sink, delivery)

    monkeypatch.setattr(upsert, "_publish", fail_on_second)
    with pytest.raises(OSError):
        _merge(spark, scratch, DELIVERIES)
    assert _merged(spark, scratch) == [("", 5), ("e1", 0), ("e2", 5), ("e2", 5)]
    monkeypatch.undo()
    _merge(spark, scratch, DELIVERIES)
    assert _merged(spark, scratch) == MERGED


def test_two_writers_of_the_same_deliveries_store_them_once(spark, scratch):
    _store(spark, STORED, f"{scratch}/stored")
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda _: _merge(spark, scratch, DELIVERIES), range(2)))
    assert _merged(spark, scratch) == MERGED


def test_a_delivery_published_in_between_is_not_stored_again(spark, scratch, monkeypatch):
    _store(spark, STORED, f"{scratch}/stored")
    publish = upsert._publish

    def after_another_writer(spark_, folder, sink, delivery):
        monkeypatch.setattr(upsert, "_publish", publish)
        _merge(spark, scratch, DELIVERIES)
        publish(spark_, folder, sink, delivery)

    monkeypatch.setattr(upsert, "_publish", after_another_writer)
    _merge(spark, scratch, DELIVERIES)
    assert _merged(spark, scratch) == MERGED


@pytest.mark.parametrize("n", [0, 900, 100_000])
def test_estimated_ids_are_exact_when_few_and_close_when_many(spark, n):
    ids = spark.range(n).selectExpr("if(id = 0, '', string(id)) event_id").union(spark.sql("select string(null)"))
    row = ingest.approx_stream_dedup_counts(ids.union(ids)).first()
    assert row["raw_rows"] == 2 * n + 2
    assert abs(row["distinct_event_ids"] - n) <= (0 if n < 1000 else 0.02 * n)


# Made-up bodies: valid ones first, then ones that hold no valid event.
BODIES = [
    '{"event_id": "j1", "event_timestamp": "2026-04-01T02:00:00+02:00", "event_value": 3, "ga_session_id": 7, "odd": [1]}',
    '{"event_timestamp":"2026-04-01T00:00:00.5Z","event_id":"\\u00e9","event_value":1.5,"source":null}',
    None, "", "[]", "3", '{"event_id": "j2"', '{"event_id": "j2"}', '{"event_timestamp": null}',
    '{"event_timestamp": "2026-04-01T00:00:00"}', '{"event_timestamp": "2026-02-31T00:00:00Z"}', '{"event_timestamp": 1775000000}',
    '{"event_timestamp": "2026-04-01T00:00:00Z", "event_value": "3"}', '{"event_timestamp": "2026-04-01T00:00:00Z", "ga_session_id": 7.5}',
    '{"event_timestamp": "2026-04-01T00:00:00Z", "source": 3}', '{"event_timestamp": "2026-04-01T00:00:00Z"} {',
    '{"event_timestamp": "2026-04-01T00:00:00Z"}} {', '{"event_timestamp": "2026-04-01T00:00:00Z"}] [', '{"event_timestamp": "2026-04-01T00:00:00Z"}, 3',
]


def test_json_bodies_load_or_are_set_aside(spark, scratch):
    _store(spark, STORED, f"{scratch}/stream_store.parquet")
    spark.createDataFrame([(T0, body) for body in BODIES], schemas.STREAM_JSON).write.parquet(f"{scratch}/stream_json.parquet")
    for _ in range(2):  # the second run resumes and finds nothing new
        out = jobs.ingest_json_events(spark, scratch, f"{scratch}/out")
        rows = {r["event_id"]: r for r in out.collect()}
        assert out.count() == 3 and set(rows) == {"e1", "j1", "\u00e9"}
        aside = [r["body"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()]
        assert sorted(aside, key=str) == sorted(BODIES[2:], key=str)
    assert (rows["j1"]["event_timestamp"], rows["j1"]["event_value"], rows["j1"]["ga_session_id"], rows["j1"]["source"]) == (T0, 3.0, 7, None)
    assert rows["\u00e9"]["event_timestamp"] == T0 + dt.timedelta(milliseconds=500)
