"""Continuous ingestion that keeps hourly figures of the deduplicated events current.

Beside the sink lie two tables. `latest` holds the latest row of each event id, by day and
load; as an id loads only once, a load adds rows and changes none. Only events without an id
stand for each other: the latest of all loads counts. `hourly` holds the figures, by day. After a
load, the days of its events are counted again from `latest`, and no other day is read.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickcredit.plans.events import PURCHASE_EVENT
from clickcredit.sources import export, schemas
from clickcredit.streaming import ingest

POLL = "2 seconds"
#: What decides between rows of one id that were loaded at the same time.
TIES = ["event_timestamp", "user_pseudo_id", "event_name", "event_value"]
LATEST = T.StructType([*schemas.STREAM_STORE.fields, T.StructField("day", T.StringType()), T.StructField("load", T.StringType())])
FIGURES = "hour_start timestamp, events bigint, users bigint, purchases bigint, revenue double"


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def read_figures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per UTC hour that has events."""
    stored = spark.read.schema(f"{FIGURES}, day string").parquet(f"{folder}/hourly")
    return stored.where("hour_start is not null").drop("day")


def count_load(loaded: DataFrame, folder: str, load: str) -> None:
    """Bring the figures up to date with the rows of one load. Repeating it changes nothing."""
    spark = loaded.sparkSession
    day = F.coalesce(F.date_format("event_timestamp", "yyyyMMdd"), F.lit("none"))
    fresh = ingest.latest_events(loaded, TIES).withColumn("day", day).withColumn("load", F.lit(load))
    _overwrite(fresh, f"{folder}/latest", "day", "load")

    latest = spark.read.schema(LATEST).parquet(f"{folder}/latest")
    own = F.col("load") == F.lit(load)
    nameless = latest.where("event_id is null")
    replaced = ingest.latest_events(nameless.where(~own), TIES).select(day.alias("day"))
    days = [r[0] for r in latest.where(own).select("day").union(replaced).distinct().collect()]  # bounded by the calendar
    counted = latest.where(F.col("event_id").isNotNull() & F.col("day").isin(days)).select(*schemas.STREAM_COLUMNS, "day")
    counted = counted.union(ingest.latest_events(nameless, TIES).withColumn("day", day)).where(F.col("day").isin(days))
    figures = counted.where("event_timestamp is not null").groupBy("day", F.date_trunc("hour", "event_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if(F.col("event_name") == F.lit(PURCHASE_EVENT)).alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("event_name") == F.lit(PURCHASE_EVENT), F.col("event_value"))), F.lit(0.0)).alias("revenue"),
    )
    # A day that lost its only event keeps a row without an hour, which replaces its figures.
    _overwrite(figures.join(spark.createDataFrame([(d,) for d in days], "day string"), "day", "right"), f"{folder}/hourly", "day")


def start(spark: SparkSession, inbox: DataFrame, folder: str, stored: str, poll: str = POLL) -> StreamingQuery:
    """Start loading deliveries into `<folder>/sink`, beside the table `stored`, as they arrive.

    Deliveries found at once are loaded together. After a stop at any point, another start
    with the same folder goes on, and repeats a load that was broken off.
    """
    if not export.path_exists(spark, f"{folder}/begun/_SUCCESS"):
        count_load(export.read_stream_table(spark, stored), folder, "stored")
        spark.createDataFrame([(stored,)], "stored string").write.mode("overwrite").parquet(f"{folder}/begun")

    def on_load(spark_: SparkSession, name: str) -> None:
        path = f"{folder}/sink/{name}"
        if export.path_exists(spark_, path):
            count_load(export.read_stream_table(spark_, path), folder, name)

    return ingest.ingest_stream(spark, inbox, f"{folder}/sink", f"{folder}/checkpoint", processing_time=poll, stored=stored, on_load=on_load)


def run(query: StreamingQuery, keep_running: Callable[[], bool] | None = None) -> None:
    """Let the query run while `keep_running()` holds, or until all waiting deliveries are loaded.

    Deliveries in hand are finished before it stops. A failed load raises its error.
    """
    if keep_running is None:
        query.processAllAvailable()
    else:
        while query.isActive and keep_running():
            query.awaitTermination(1)
    while query.isActive and query.status["isTriggerActive"]:
        time.sleep(0.1)
    query.stop()
    if query.exception():
        raise query.exception()
