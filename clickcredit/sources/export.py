"""Readers for the raw event export and the stream tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.sources import schemas


def read_events(spark: SparkSession, path: str, schema: T.StructType = schemas.RAW_EVENTS) -> DataFrame:
    """All shards of the raw export as one nested relation, read with a declared schema.

    Every row is kept as delivered. `path` may be one Parquet file or a folder of shards,
    including a folder partitioned by `event_date`. A declared column whose stored type is
    incompatible makes the read fail rather than return NULLs.
    """
    return spark.read.schema(schema).parquet(path)


def read_event_range(
    spark: SparkSession,
    path: str,
    start_date: str,
    end_date: str,
    schema: T.StructType = schemas.RAW_EVENTS,
) -> DataFrame:
    """Only the shards whose `event_date` text lies in [start_date, end_date].

    The shard date decides, not the timestamp. The predicate reaches the Parquet scan, so
    a date-partitioned folder is pruned to the matching shards and a single file skips the
    row groups whose date statistics fall outside the range.
    """
    date = F.col("event_date")
    return read_events(spark, path, schema).where((date >= F.lit(start_date)) & (date <= F.lit(end_date)))


def read_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """The append-only stream table; a sink that does not exist yet reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.STREAM_STORE)
    return spark.read.schema(schemas.STREAM_STORE).parquet(path)


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries waiting to be loaded, as a batch relation."""
    return spark.read.schema(schemas.STREAM_INBOX).parquet(path)


def read_column_tests(spark: SparkSession, path: str) -> DataFrame:
    """The declared column tests."""
    return spark.read.schema(schemas.COLUMN_TESTS).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark resolves it to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
