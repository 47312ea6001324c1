"""Dashboard panels and their cache interval."""

from __future__ import annotations

import json

from clickcredit import jobs
from clickcredit.plans import dashboard


def test_panels_cover_the_four_views(spark, data_root):
    rows = jobs.dashboard_refresh(spark, f"{data_root}/sf0.001").collect()
    by_panel = {}
    for r in rows:
        by_panel.setdefault(r["panel"], []).append(r)
    assert set(by_panel) == {"kpi", "trend", "channels", "stream"}
    assert len(by_panel["kpi"]) == 1 and len(by_panel["stream"]) == 20
    trend = [json.loads(r["content"])["purchase_date"] for r in sorted(by_panel["trend"], key=lambda r: r["position"])]
    assert trend == sorted(trend) and len(trend) <= 14


def test_cache_rebuilds_after_interval(spark):
    built = []
    now = [0.0]

    def build():
        built.append(now[0])
        return spark.createDataFrame([("kpi", 0, "{}")], dashboard.PANEL_SCHEMA)

    cache = dashboard.CachedPanels(build, ttl_seconds=30, clock=lambda: now[0])
    cache.read()
    now[0] = 10.0
    cache.read()
    now[0] = 31.0
    cache.read()
    assert built == [0.0, 31.0]
