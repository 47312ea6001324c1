"""Publish purchase attribution built only from rows that pass the declared column tests.

Each relation is tested before the next is built from it. Rows that fail are set aside in a
quarantine table with the relation, a test that they failed and the row as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit import session as S
from clickcredit.plans import attribution as A
from clickcredit.plans import events as ev
from clickcredit.plans import quality

QUARANTINE_TABLE, PUBLISHED_TABLE = "quarantine", "purchase_attribution"


def let_through(rows: DataFrame, relation: str, tests: DataFrame, quarantine: str) -> DataFrame:
    """The rows that pass all tests of their relation; the others replace its rows in the quarantine.

    Of rows that share a value which should be unique, one passes.
    """
    own = quality.declared(tests.where(F.col("relation") == F.lit(relation)))
    failed = F.lit(None).cast("string")
    for test in own:
        column, name = F.col(test["column_name"]), F.lit(test["test_name"])
        if test["test"] == quality.NOT_NULL:
            failed = F.coalesce(failed, F.when(column.isNull(), name))
        elif test["test"] == quality.ACCEPTED:
            known = column.cast("string").isin(list(test["accepted_values"] or []))
            failed = F.coalesce(failed, F.when(column.isNotNull() & ~known, name))
    tested = rows.withColumn("_failed", failed)
    for test in own:
        if test["test"] == quality.UNIQUE:
            tested = _one_per_value(tested, test["column_name"], test["test_name"])
    row = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    aside = tested.where(F.col("_failed").isNotNull())
    aside.select(F.col("_failed").alias("test_name"), row.alias("row")).write.mode("overwrite").parquet(f"{quarantine}/relation={relation}")
    return tested.where(F.col("_failed").isNull()).drop("_failed")


def _one_per_value(tested: DataFrame, column: str, test_name: str) -> DataFrame:
    """Mark all but one of the passing rows that share a value.

    Rows are stored with a number first, so that it stays the same whenever they are read,
    and joined on it alone, so that a value of very many rows is spread out.
    """
    spark, path = tested.sparkSession, S.scratch_dir(tested.sparkSession, "tested")
    tested.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    passing = stored.where(F.col("_failed").isNull() & F.col(column).isNotNull())
    first = passing.groupBy(column).agg(F.min("_row").alias("_row")).select("_row", F.lit(True).alias("_first"))
    repeated = F.col(column).isNotNull() & F.col("_first").isNull()
    marked = stored.join(first, on="_row", how="left")
    return marked.withColumn("_failed", F.coalesce("_failed", F.when(repeated, F.lit(test_name)))).drop("_row", "_first")


def publish_tested_attribution(
    raw: DataFrame, tests: DataFrame, out_dir: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Build, test and publish the attribution table in `out_dir`; returns it as stored.

    The published table is replaced only once the new one has passed its tests.
    """
    spark, quarantine = raw.sparkSession, f"{out_dir}/{QUARANTINE_TABLE}"
    staged = let_through(ev.stage_events(raw), "staged_events", tests, quarantine)
    purchases = let_through(ev.purchase_events(staged), "purchases", tests, quarantine)
    touchpoints = let_through(ev.touchpoints(ev.candidate_touchpoints(staged)), "touchpoints", tests, quarantine)
    credited = A.purchase_attribution(purchases, touchpoints, lookback_days)
    ready = S.scratch_dir(spark, "tested-attribution")
    let_through(credited, "purchase_attribution", tests, quarantine).write.parquet(ready)
    checked = spark.read.parquet(ready)
    own = tests.where(F.col("relation") == F.lit("purchase_attribution"))
    failing = quality.declared_tests_report({"purchase_attribution": checked}, own).where(F.col("status") == F.lit("fail"))
    if names := [r["test_name"] for r in failing.collect()]:
        raise ValueError(f"the attribution table fails {', '.join(names)} and was not published")
    checked.write.mode("overwrite").parquet(f"{out_dir}/{PUBLISHED_TABLE}")
    return spark.read.parquet(f"{out_dir}/{PUBLISHED_TABLE}")
