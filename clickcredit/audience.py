"""Active users from a stored summary of each export shard.

A summary is a sketch of the users seen in a shard, far smaller than its events. Sketches
merge, so any span of days is counted from them, in whatever order shards were added.
They are exact for up to 65,536 users and have a standard error of 0.4% beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.sources import export

SUMMARIES = "users binary, event_date string, load string"
LG_ENTRIES = 16
SPANS = (1, 7, 28)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summaries. Nothing stored yet reads as empty."""
    if not export.path_exists(spark, folder):
        return spark.createDataFrame([], SUMMARIES)
    return spark.read.schema(SUMMARIES).parquet(folder)


def add_shards(raw: DataFrame, folder: str, load: str = "export") -> None:
    """Summarise the shards of an export that this load has not stored yet; others are not read.

    Rows that come later for a stored shard belong to a load of their own name.
    """
    stored = read(raw.sparkSession, folder).where(F.col("load") == F.lit(load)).select("event_date").distinct()
    known = [r[0] for r in stored.collect()]  # bounded by the calendar
    # An id may be empty text, which a sketch would skip, so every id gets a prefix.
    users = F.theta_sketch_agg(F.concat(F.lit("#"), F.col("user_pseudo_id")), LG_ENTRIES)
    summaries = raw.where(~F.col("event_date").isin(known)).groupBy("event_date").agg(users.alias("users"))
    writer = summaries.withColumn("load", F.lit(load)).write.mode("append")
    writer.partitionBy("event_date", "load").parquet(folder)


def active_users(summaries: DataFrame) -> DataFrame:
    """Per shard date: distinct users of the 1, 7 and 28 days that end on it.

    Shards whose date text is no date are left out.
    """
    day = F.when(F.col("event_date").rlike("^[0-9]{8}$"), F.expr("try_to_date(event_date, 'yyyyMMdd')"))
    shards = summaries.select(day.alias("day"), "users").where(F.col("day").isNotNull())
    ends = F.explode(F.sequence(F.lit(0), F.lit(max(SPANS) - 1))).alias("age")
    reach = shards.select("day", "users", ends).select(F.date_add("day", F.col("age")).alias("event_date"), "age", "users")

    def users(days: int) -> Column:
        merged = F.theta_union_agg(F.when(F.col("age") < F.lit(days), F.col("users")), LG_ENTRIES)
        return F.theta_sketch_estimate(merged).cast("double").alias(f"users_{days}_day{'s' if days > 1 else ''}")

    # Only dates with a shard of their own have a row.
    return reach.groupBy("event_date").agg(F.min("age").alias("age"), *map(users, SPANS)).where("age = 0").drop("age")
