"""Hourly figures kept by continuous ingestion, through stops and failed loads."""

from __future__ import annotations

import datetime as dt

import pytest

from clickcredit import jobs
from clickcredit.sources import schemas
from clickcredit.streaming import hourly, ingest
from compare import assert_same_rows, duck_rows, spark_rows

#: The figures, from the rows of the sink.
FIGURES = """
SELECT date_trunc('hour', event_timestamp), count(*), count(DISTINCT user_pseudo_id), count(*) FILTER (event_name = 'purchase'),
       coalesce(sum(event_value) FILTER (event_name = 'purchase'), 0)
FROM (SELECT * FROM sink QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, event_timestamp DESC NULLS LAST,
      user_pseudo_id DESC NULLS LAST, event_name DESC NULLS LAST, event_value DESC NULLS LAST) = 1)
WHERE event_timestamp IS NOT NULL GROUP BY 1
"""


def _expected(sink):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("sink", sink.toPandas())
    return duck_rows(con, FIGURES)[1]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_figures_after_all_deliveries(spark, data_root, scratch, folder):
    root = f"{data_root}/{folder}"
    got = spark_rows(jobs.run_live_ingestion(spark, root, scratch))
    sink = ingest.read_sink(spark, f"{scratch}/sink", stored=f"{root}/stream_store.parquet")
    assert_same_rows(got, _expected(sink))
    assert sink.count() == jobs.ingest_event_stream(spark, root).count()
    assert_same_rows(got, spark_rows(jobs.run_live_ingestion(spark, root, scratch, keep_running=lambda: False)))


def test_failed_load_and_late_delivery(spark, scratch, monkeypatch):
    """Made-up deliveries; the second load fails after its rows are stored."""
    at = lambda day, hour=0: dt.datetime(2026, 4, day, hour)
    event = lambda id_, t, value=None: (id_, t, "u", 1, "purchase" if value else "scroll", None, None, None, value)
    stored, inbox = f"{scratch}/stored", f"{scratch}/inbox"
    spark.createDataFrame([(*event("a", at(1)), at(1, 5)), (*event(None, at(2)), at(2, 5))], schemas.STREAM_STORE).write.parquet(stored)

    def deliver(*events, when):
        spark.createDataFrame([(*e, when) for e in events], schemas.STREAM_INBOX).coalesce(1).write.mode("append").parquet(inbox)

    def ingest_all():
        hourly.run(hourly.start(spark, ingest.read_inbox_stream(spark, inbox), f"{scratch}/live", stored, poll="0 seconds"))
        return {r[0]: list(r[1:]) for r in hourly.read_figures(spark, f"{scratch}/live").collect()}

    deliver(event("a", at(1), 5.0), event("b", at(1), 7.0), event("c", None), when=at(3))
    first = {at(1): [2, 1, 1, 7.0], at(2): [1, 1, 0, 0.0]}
    assert ingest_all() == first
    deliver(event(None, at(4)), event("d", at(1, 1)), when=at(5))
    with monkeypatch.context() as broken:
        broken.setattr(hourly, "count_load", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            ingest_all()
    # The event without an id replaces the one of the second day, which is left without events.
    assert ingest_all() == {at(1): [2, 1, 1, 7.0], at(1, 1): [1, 1, 0, 0.0], at(4): [1, 1, 0, 0.0]}
