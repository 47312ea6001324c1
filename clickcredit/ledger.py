"""The ledger: what crediting needs of each export shard, noted once when the shard arrives.

`rows` holds a shard's purchases and tagged page views with their parameters looked up, a
small part of the export. `spans` says of every user's purchases and of every session in a
shard when they begin and end. Both are partitioned by shard date and load, so noting a shard
again replaces it.

The spans tell which shards can matter to given purchases: those with a session that overlaps
the lookback before one of them, and those in which such a session began. All others stay
unread, however many there are. As nothing is assumed about when rows are uploaded, a touch
counts in whatever shard it came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.functions import expressions as E
from clickcredit.plans import attribution as A
from clickcredit.plans import events as ev
from clickcredit.session import checkpoint_root
from clickcredit.sources import export

EXPORT = "export"
#: The step that comes after every shard.
ALL = "99999999"
TABLES = {
    "rows": "event_timestamp bigint, event_name string, user_pseudo_id string, event_bundle_sequence_id bigint, "
    "ga_session_id bigint, source string, medium string, campaign string, transaction_id string, "
    "purchase_revenue double, total_item_quantity bigint, event_date string, load string",
    "spans": "bought boolean, user_pseudo_id string, ga_session_id bigint, first bigint, last bigint, event_date string, load string",
}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the ledger. Nothing noted yet reads as empty."""
    path = f"{folder}/{table}"
    if not export.path_exists(spark, path):
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(path)


def note(raw: DataFrame, folder: str, load: str = EXPORT, after: str = "") -> None:
    """Note the shards of an export that are dated after `after`.

    Rows that come later for shards noted before belong to a load of their own name.
    """
    spark = raw.sparkSession
    new = A.journey_rows(raw.where(F.col("event_date") > F.lit(after)))
    _write(new.withColumn("load", F.lit(load)), f"{folder}/rows")
    rows = read(spark, folder, "rows").where((F.col("load") == F.lit(load)) & (F.col("event_date") > F.lit(after)))
    bought = F.col("event_name") == F.lit(ev.PURCHASE_EVENT)
    session = F.when(~bought, F.col("ga_session_id")).alias("ga_session_id")
    spans = rows.groupBy(bought.alias("bought"), "user_pseudo_id", session, "event_date", "load")
    _write(spans.agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")), f"{folder}/spans")


def _write(df: DataFrame, path: str) -> None:
    # Rebalancing keeps a shard's files few, and splits a large shard over several tasks.
    writer = df.hint("rebalance", F.col("event_date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date", "load").parquet(path)


def changed_dates(spans: DataFrame, new: Column, step: Column, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Purchase dates whose credit can differ because of `new` spans: (step, event_date).

    `step` says when a new span comes: with the shard of that date, or ALL for the last of all.
    What is dated after a step doesn't exist for it yet.

    Changed are the dates of new purchases, and those of others that follow a new touch. A
    touch can change whether the next one of its session starts a run, so its reach is the
    lookback after the session's end.
    """
    key, exists = ["user_pseudo_id", "ga_session_id"], F.col("event_date") <= F.col("step")
    came = spans.where(new).withColumn("step", step)
    touches = spans.where("not bought").drop("bought")
    touched = came.where("not bought").groupBy("step", *key).agg(F.min("first").alias("since"))
    ends = touches.join(touched, key).where(exists).groupBy("step", *key, "since").agg(F.max("last").alias("end"))
    # A row per user and day, so that a user with very many sessions stays small.
    reach = ends.groupBy("step", "user_pseudo_id", F.floor(F.col("since") / E.MICROS_PER_DAY)).agg(
        F.min("since").alias("since"), (F.max("end") + F.lit(int(lookback_days * E.MICROS_PER_DAY))).alias("until")
    )
    follow = spans.where("bought").join(reach, "user_pseudo_id").where(exists & F.expr("last > since and first <= until"))
    return follow.select("step", "event_date").union(came.where("bought").select("step", "event_date")).distinct()


def spans_that_matter(spans: DataFrame, dates: DataFrame, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Sessions and shards with touches that can earn credit for purchases of (step, event_date), or
    decide which ones can: (step, user_pseudo_id, ga_session_id, event_date)."""
    exists = F.col("event_date") <= F.col("step")
    lookback = F.lit(int(lookback_days * E.MICROS_PER_DAY))
    bought = spans.where("bought").join(F.broadcast(dates), "event_date").groupBy("step", "user_pseudo_id")  # bounded by the calendar
    window = bought.agg((F.min("first") - lookback).alias("begin"), F.max("last").alias("end"))
    touches = spans.where("not bought").select("user_pseudo_id", "ga_session_id", "first", "last", "event_date")
    inside = touches.join(window, "user_pseudo_id").where(exists & F.expr("first < end and last >= begin"))
    sessions = inside.select("step", "user_pseudo_id", "ga_session_id", "end").distinct()
    found = touches.join(sessions, ["user_pseudo_id", "ga_session_id"]).where(exists & F.expr("first < end"))
    return found.select("step", "user_pseudo_id", "ga_session_id", "event_date").distinct()


def credited(spark: SparkSession, folder: str, dates: DataFrame, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Attribution rows, with their step, of all noted purchases of the dates (step, event_date).

    Each step credits from what exists for it. Only shards that can matter are read, and a
    touch is copied only to the steps for which it can.
    """
    rows, date, bought = read(spark, folder, "rows").drop("load"), F.col("event_date"), F.col("event_name") == F.lit(ev.PURCHASE_EVENT)
    checkpoint_root(spark)
    matter = spans_that_matter(read(spark, folder, "spans"), dates, lookback_days).checkpoint()
    shards = [r[0] for r in matter.select("event_date").distinct().collect()]  # bounded by the calendar
    touches = rows.where(~bought & date.isin(shards)).join(matter, ["user_pseudo_id", "ga_session_id", "event_date"])
    purchases = rows.where(bought).join(F.broadcast(dates), "event_date")
    return A.finish(A.credit_journeys(purchases.unionByName(touches), [lookback_days], within=["step"]), also=["step"])
