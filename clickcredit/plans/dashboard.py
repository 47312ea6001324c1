"""The dashboard's read path: KPI totals, the latest-days trend, the channel table and the
live stream panel, as rows a front end can render, re-read on a short cache interval."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.plans import reports
from clickcredit.streaming import ingest

PANEL_SCHEMA = "panel string, position bigint, content string"


def _panel(name: str, df: DataFrame, order: list) -> DataFrame:
    """One output row per panel row: the panel name, an ordering key and the row as JSON.

    The ordering key comes from a global sort (range partitioned), so no panel is pulled
    into a single task to number its rows.
    """
    ordered = df.orderBy(*order)
    return ordered.select(
        F.lit(name).alias("panel"),
        F.monotonically_increasing_id().alias("position"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("content"),
    )


def dashboard_panels(attribution: DataFrame, stream: DataFrame, trend_days: int = 14, recent: int = 20) -> DataFrame:
    """The four panels from the attribution table and the stream table."""
    daily = reports.attribution_daily(attribution)
    kpi = reports.kpi_overview(daily)
    trend = reports.daily_trend(daily, trend_days)
    channels = reports.channel_summary(attribution)
    live = ingest.recent_events(ingest.latest_events(stream), recent)
    return (
        _panel("kpi", kpi, [F.lit(1)])
        .unionByName(_panel("trend", trend, [F.col("purchase_date").asc()]))
        .unionByName(
            _panel("channels", channels, [F.col("last_click_revenue").desc(), "channel", "source", "medium", "campaign"])
        )
        .unionByName(_panel("stream", live, [F.col("ingested_at").desc(), F.col("event_id").asc_nulls_last()]))
    )


class CachedPanels:
    """Panels computed by `build()` and kept for `ttl_seconds`; reading after that rebuilds
    them from the stored tables. The clock is injectable for tests."""

    def __init__(self, build: Callable[[], DataFrame], ttl_seconds: float = 30.0, clock: Callable[[], float] = time.monotonic):
        self._build, self._ttl, self._clock = build, ttl_seconds, clock
        self._panels: DataFrame | None = None
        self._at = 0.0

    def read(self) -> DataFrame:
        now = self._clock()
        if self._panels is None or now - self._at >= self._ttl:
            if self._panels is not None:
                self._panels.unpersist()
            self._panels = self._build().persist(StorageLevel.MEMORY_AND_DISK)
            self._at = now
        return self._panels
