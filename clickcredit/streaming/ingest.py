"""Idempotent micro-batch ingestion of streamed events and the deduplicated stream view.

The stream table is append-only: a folder holding one sub-folder per load
(`batch-<query>-<n>` for micro-batch n of a query), beside the table stored before this
writer, whose files stay as they are. Loading keeps the first
delivery of an event id over all history; reading keeps the latest stored row per id.

A micro-batch may hold several deliveries (rows sharing `arrived_at`). Instead of looping
over them on the driver, one set-based pass decides every row: a row loads when its id is
NULL, or when the id is not stored yet and this is the id's earliest delivery in the
batch (all repeats inside that delivery load). That equals handling the deliveries one by
one in `arrived_at` order.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickcredit.functions import expressions as E
from clickcredit.sources import export, schemas

METRICS_SCHEMA = "arrived_at timestamp, batch_rows bigint, loaded_rows bigint, skipped_rows bigint, load_latency_ms double"


def latest_events(stream: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """One row per event id (all NULL ids as one): the row with the greatest `ingested_at`.

    A grouped `max` over a struct led by `ingested_at` replaces a window, so a hot id is
    pre-aggregated before the shuffle. Ties on `ingested_at` resolve by
    the columns `ties`, then by the others.
    """
    rest = [c for c in schemas.STREAM_COLUMNS if c not in ("event_id", "ingested_at")]
    order = [*ties, *(c for c in rest if c not in ties)]
    row = F.struct(F.col("ingested_at").alias("ingested_at"), *[F.col(c).alias(c) for c in order])
    latest = stream.groupBy("event_id").agg(F.max(row).alias("r"))
    return latest.select("event_id", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.ingested_at").alias("ingested_at"))


def recent_events(latest: DataFrame, n: int = 20) -> DataFrame:
    """The `n` most recently ingested deduplicated events, newest first (a bounded top-k)."""
    return latest.orderBy(F.col("ingested_at").desc(), F.col("event_id").asc_nulls_last()).limit(n)


def stream_dedup_counts(stream: DataFrame) -> DataFrame:
    """Raw versus deduplicated size of the stream table."""
    per_id = stream.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("deduplicated_rows"),
        F.count_if(F.col("event_id").isNotNull() & (F.col("n") > F.lit(1))).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(F.col("event_id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_id_rows"),
    )


def approx_stream_dedup_counts(stream: DataFrame) -> DataFrame:
    """Exact row count and an estimate of distinct non-NULL event ids (exact when small)."""
    # An id may be empty text, which a sketch would skip, so every id gets a prefix.
    ids = E.estimated_distinct(F.concat(F.lit("#"), F.col("event_id")))
    return stream.agg(F.count(F.lit(1)).alias("raw_rows"), ids.alias("distinct_event_ids"))


def _unstored(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of `batch` that have an event id which is not stored in `existing`."""
    with_id = batch.where(F.col("event_id").isNotNull())
    ids = with_id.select("event_id").distinct()
    found = existing.select("event_id").join(ids, on="event_id", how="left_semi").distinct()
    return with_id.join(found, on="event_id", how="left_anti")


def new_events(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of `batch` whose event id is NULL or not stored in `existing` (repeats kept).

    Rows without an id always load, so they skip the joins, where they would share a task.
    """
    return _unstored(batch, existing).unionByName(batch.where(F.col("event_id").isNull()))


def rows_to_load(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """The rows of one or more deliveries that an in-order, first-wins load would append,
    each stamped with its delivery's `arrived_at` as `ingested_at`."""
    fresh = _unstored(batch, existing)
    first = fresh.groupBy("event_id").agg(F.min("arrived_at").alias("arrived_at"))
    loaded = fresh.join(first, on=["event_id", "arrived_at"], how="left_semi")
    loaded = loaded.unionByName(batch.where(F.col("event_id").isNull()))
    return loaded.select(*schemas.INCOMING_COLUMNS, F.col("arrived_at").alias("ingested_at"), "arrived_at")


def delivery_metrics(batch: DataFrame, loaded: DataFrame, latency_ms: float) -> DataFrame:
    """Rows received, loaded and skipped per delivery; the append's latency where it loaded."""
    got = batch.groupBy("arrived_at").agg(F.count(F.lit(1)).alias("batch_rows"))
    put = loaded.groupBy("arrived_at").agg(F.count(F.lit(1)).alias("loaded_rows"))
    m = got.join(put, on="arrived_at", how="left").select(
        "arrived_at", "batch_rows", F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows")
    )
    m = m.withColumn("skipped_rows", F.col("batch_rows") - F.col("loaded_rows"))
    return m.withColumn(
        "load_latency_ms", F.when(F.col("loaded_rows") > F.lit(0), F.lit(float(latency_ms))).otherwise(F.lit(0.0))
    )


def list_loads(spark: SparkSession, sink_path: str) -> list[str]:
    """Paths of the load folders in a sink, in name order."""
    if not export.path_exists(spark, sink_path):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(path) if s.isDirectory() and not s.getPath().getName().startswith("_"))


def read_sink(spark: SparkSession, sink_path: str, exclude: str | None = None, stored: str | None = None) -> DataFrame:
    """All loads stored in the sink folder (optionally without one load's folder), together
    with the rows of the table `stored`, which predates the sink and is read in place."""
    loads = [p for p in list_loads(spark, sink_path) if exclude is None or not p.rstrip("/").endswith("/" + exclude)]
    if stored is not None and export.path_exists(spark, stored):
        loads.insert(0, stored)
    if not loads:
        return spark.createDataFrame([], schemas.STREAM_STORE)
    return spark.read.schema(schemas.STREAM_STORE).parquet(*loads)


def load_batch(
    spark: SparkSession,
    batch: DataFrame,
    sink_path: str,
    load_name: str,
    metrics_path: str | None = None,
    stored: str | None = None,
    clock: Callable[[], float] = time.time,
) -> None:
    """Append the new rows of `batch` to the sink as the load `load_name`.

    Existing ids are read from every other load, so re-running the same load after a
    failure rewrites exactly the same rows instead of adding repeats; a load with nothing
    new writes nothing. Metrics go to `metrics_path/<load_name>` when given.
    """
    existing = read_sink(spark, sink_path, exclude=load_name, stored=stored)
    loaded = rows_to_load(batch, existing).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        latency = 0.0
        if not loaded.isEmpty():
            started = clock()
            loaded.select(schemas.STREAM_COLUMNS).write.mode("overwrite").parquet(f"{sink_path.rstrip('/')}/{load_name}")
            latency = (clock() - started) * 1000.0
        if metrics_path:
            delivery_metrics(batch, loaded, latency).write.mode("overwrite").parquet(f"{metrics_path.rstrip('/')}/{load_name}")
    finally:
        loaded.unpersist()


def read_inbox_stream(
    spark: SparkSession, inbox_path: str, max_files_per_trigger: int | None = None, schema: T.StructType = schemas.STREAM_INBOX
) -> DataFrame:
    """The inbox as a streaming source with its declared schema.

    `inbox_path` is a folder that deliveries land in, or one file; for a file the source
    watches its folder for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(inbox_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(str(path.getParent().toString()))
    return reader.parquet(inbox_path)


def ingest_stream(
    spark: SparkSession,
    inbox: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    metrics_path: str | None = None,
    processing_time: str | None = None,
    stored: str | None = None,
    on_load: Callable[[SparkSession, str], None] | None = None,
) -> StreamingQuery:
    """Start the ingestion query: each micro-batch of the inbox stream is loaded with
    `load_batch` under the name `batch-<query>-<id>`.

    The streaming checkpoint records finished batches, so a restart resumes after the last
    one; a batch interrupted mid-write is replayed and rewrites its own folder only.
    Without `processing_time` the query drains what is available and stops.
    `on_load(spark, load_name)` runs after each load, e.g. to refresh attribution.
    """

    # Load folders are named by the query's checkpoint and batch id: a restart of the same
    # query replaces its own folders, while a new query (a replay) never touches them.
    query_tag = hashlib.sha1(checkpoint_path.encode("utf-8")).hexdigest()[:10]

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{query_tag}-{batch_id:012d}"
        load_batch(spark, batch, sink_path, name, metrics_path, stored)
        if on_load is not None:
            on_load(spark, name)

    writer = inbox.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    loads = list_loads(spark, metrics_path)
    if not loads:
        return spark.createDataFrame([], METRICS_SCHEMA)
    return spark.read.schema(METRICS_SCHEMA).parquet(*loads)


def as_export_events(latest: DataFrame) -> DataFrame:
    """Stream rows in the shape of raw export events, for crediting streamed purchases.

    The shard date is the UTC date of the event; sequence, transaction and quantity are
    unknown; revenue is the event value; session id and tags become parameters, left out
    when NULL; user-level traffic is unknown.
    """
    def param(key: str, column: str, slot: str):
        value = F.struct(
            (F.col(column) if slot == "string_value" else F.lit(None).cast("string")).alias("string_value"),
            (F.col(column) if slot == "int_value" else F.lit(None).cast("long")).alias("int_value"),
            F.lit(None).cast("double").alias("float_value"),
            F.lit(None).cast("double").alias("double_value"),
        )
        return F.when(F.col(column).isNotNull(), F.struct(F.lit(key).alias("key"), value.alias("value")))

    params = F.array_compact(
        F.array(
            param("ga_session_id", "ga_session_id", "int_value"),
            param("source", "source", "string_value"),
            param("medium", "medium", "string_value"),
            param("campaign", "campaign", "string_value"),
        )
    )
    return latest.select(
        F.date_format("event_timestamp", "yyyyMMdd").alias("event_date"),
        F.unix_micros("event_timestamp").alias("event_timestamp"),
        "event_name",
        "user_pseudo_id",
        F.lit(None).cast("long").alias("user_first_touch_timestamp"),
        F.lit(None).cast("long").alias("event_bundle_sequence_id"),
        F.lit(None).cast(schemas.TRAFFIC_SOURCE).alias("traffic_source"),
        F.struct(
            F.lit(None).cast("string").alias("transaction_id"),
            F.col("event_value").alias("purchase_revenue"),
            F.lit(None).cast("long").alias("total_item_quantity"),
        ).alias("ecommerce"),
        params.cast(schemas.EVENT_PARAMS).alias("event_params"),
    )
