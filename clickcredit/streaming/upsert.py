"""Keeping the deduplicated stream table by upsert, and loading deliveries as idempotent
insert-if-absent merges, with plain Parquet folders.

There is no transactional table format here, so the
deduplicated table is partitioned by a hash bucket of the event id and each load rewrites
only the buckets its ids fall in; a merged delivery becomes one folder of the stream table,
published by a rename.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit import session as S
from clickcredit.sources import export, schemas
from clickcredit.streaming import ingest


def _bucket(n: int):
    return F.pmod(F.xxhash64("event_id"), F.lit(n)).cast("int")


def _dynamic_overwrite(df: DataFrame, path: str, partition: str) -> None:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(partition).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def initialize(stream: DataFrame, table: str, id_buckets: int) -> None:
    """Create the deduplicated table from the stream table as it stands."""
    latest = ingest.latest_events(stream).withColumn("id_bucket", _bucket(id_buckets))
    latest.write.mode("overwrite").partitionBy("id_bucket").parquet(table)


LATEST_TABLE = T.StructType(schemas.STREAM_STORE.fields + [T.StructField("id_bucket", T.IntegerType())])


def _read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LATEST_TABLE).parquet(table)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    return _read_table(spark, table).select(schemas.STREAM_COLUMNS)


def upsert_load(spark: SparkSession, sink_path: str, load_name: str, table: str, id_buckets: int) -> None:
    """Upsert the rows of one load into the deduplicated table, rewriting only the id
    buckets that load touches. The new bucket contents are checkpointed before the
    rewrite, because they are computed from the partitions being replaced."""
    load_path = f"{sink_path.rstrip('/')}/{load_name}"
    if not export.path_exists(spark, load_path):
        return
    loaded = spark.read.schema(schemas.STREAM_STORE).parquet(load_path).withColumn("id_bucket", _bucket(id_buckets))
    touched = loaded.select("id_bucket").distinct()
    current = _read_table(spark, table).join(F.broadcast(touched), on="id_bucket", how="left_semi")
    merged = ingest.latest_events(current.select(schemas.STREAM_COLUMNS).unionByName(loaded.select(schemas.STREAM_COLUMNS)))
    S.checkpoint_root(spark)
    fresh = merged.withColumn("id_bucket", _bucket(id_buckets)).checkpoint(eager=True)
    _dynamic_overwrite(fresh, table, "id_bucket")


def merge_deliveries(spark: SparkSession, inbox: DataFrame, sink_path: str, stored: str | None = None) -> None:
    """Apply deliveries in order as insert-if-absent merges keyed on event id.

    The rows that each delivery adds are written aside, then published as the load
    `delivery-<arrived_at>` by one rename. A delivery that is published already is left
    alone, so retries and other writers of the same deliveries add nothing, and a failure
    leaves only whole deliveries behind.
    """
    sink = sink_path.rstrip("/")
    name = F.date_format("arrived_at", "yyyyMMdd'T'HHmmssSSSSSS")
    done = [(load.rsplit("/delivery-", 1)[1],) for load in ingest.list_loads(spark, sink) if "/delivery-" in load]
    waiting = inbox.withColumn("delivery", name).join(spark.createDataFrame(done, "delivery string"), "delivery", "left_anti")
    rows = ingest.rows_to_load(waiting, ingest.read_sink(spark, sink, stored=stored)).withColumn("delivery", name)
    aside = f"{sink}/_merge-{uuid.uuid4().hex}"
    rows.select(*schemas.STREAM_COLUMNS, "delivery").repartition("delivery").write.partitionBy("delivery").parquet(aside)
    for folder in ingest.list_loads(spark, aside):
        _publish(spark, folder, sink, folder.rsplit("=", 1)[1])


def _publish(spark: SparkSession, folder: str, sink: str, delivery: str) -> None:
    """Rename a written delivery into the sink unless it is there.

    When another writer publishes it in between, file systems move the folder into the
    existing one; readers skip it there, because its name starts with an underscore.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    source, hidden = path(folder), path(f"{folder.rsplit('/', 1)[0]}/_{uuid.uuid4().hex}")
    target = path(f"{sink}/delivery-{delivery}")
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    if not (fs.rename(source, hidden) and fs.rename(hidden, target)) and not fs.exists(target):
        raise OSError(f"cannot publish delivery {delivery} in {sink}")
