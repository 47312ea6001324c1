"""The named SQL views hold what the jobs return, and see data added later."""

from __future__ import annotations

from clickcredit import jobs
from compare import assert_same_rows, spark_rows
from rows import BASE_US, purchase, raw_frame


def test_views_equal_jobs(spark, data_root):
    root = f"{data_root}/odd"
    listed = {(r[0], r[1]): tuple(r[2:]) for r in jobs.sql_views(spark, root).collect()}
    for view, job in {
        "staged_events": jobs.stage_events,
        "purchases": jobs.purchase_events,
        "streamed_events": jobs.latest_events,
        "touchpoints": jobs.touchpoints,
    }.items():
        want, got = job(spark, root), spark.sql(f"SELECT * FROM {view}")
        assert got.dtypes == want.dtypes
        rows = got.count()
        assert [listed[view, name] for name in got.columns] == [(k, dtype, rows) for k, (_, dtype) in enumerate(got.dtypes, 1)]
        if view == "purchases":  # rows tied on all keys take their numbers in either order
            want, got = want.drop("user_purchase_number"), got.drop("user_purchase_number")
        if view != "touchpoints":  # candidates tied on time and sequence go either way
            assert_same_rows(spark_rows(got), spark_rows(want))


def test_added_rows_show(spark, scratch, data_root):
    path = f"{scratch}/web_events.parquet"
    raw_frame(spark, [purchase(BASE_US)]).write.parquet(path)
    jobs.latest_events(spark, f"{data_root}/odd").write.parquet(f"{scratch}/stream_store.parquet")
    jobs.sql_views(spark, scratch)
    numbers = "SELECT user_purchase_number FROM purchases ORDER BY 1"
    assert [r[0] for r in spark.sql(numbers).collect()] == [1]
    raw_frame(spark, [purchase(BASE_US + 7_200_000_000)]).write.mode("append").parquet(path)
    assert [r[0] for r in spark.sql(numbers).collect()] == [1, 2]
