"""Building and refreshing the three marts: the attribution table, the daily mart and the
channel mart.

The attribution table and the daily mart are partitioned by purchase date, so a refresh
rewrites only the dates that can change (dynamic partition overwrite) and leaves every
other date's files untouched. The channel mart has no date and is small (one row per
channel and tag combination), so it is rebuilt from the attribution table, which holds
one row per purchase and is far smaller than the export.

Which dates can change when rows are added to the export: a new purchase changes its own
date; a new or removed touch candidate can change the touchpoints of its session from its
own time to the session's end, and so the credit of that user's purchases up to the
lookback after that. Those purchases' dates are the affected dates.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit import ledger
from clickcredit import session as S
from clickcredit.plans import attribution as A
from clickcredit.plans import events as ev
from clickcredit.plans import quality, reports
from clickcredit.sources import export, schemas

ATTRIBUTION_TABLE, DAILY_TABLE, CHANNEL_TABLE = "purchase_attribution", "attribution_daily", "channel_summary"


def _table(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


_CLICK_DDL = "{m}_source string, {m}_medium string, {m}_campaign string, {m}_channel string, {m}_timestamp timestamp"
TABLE_SCHEMAS = {
    ATTRIBUTION_TABLE: "purchase_event_id string, purchase_date string, purchase_timestamp timestamp, "
    "user_pseudo_id string, purchase_session_id bigint, transaction_id string, purchase_revenue double, "
    "total_item_quantity bigint, " + _CLICK_DDL.format(m="first_click") + ", " + _CLICK_DDL.format(m="last_click"),
    DAILY_TABLE: "purchase_date string, total_purchases bigint, total_revenue double, first_click_purchases bigint, "
    "first_click_revenue double, last_click_purchases bigint, last_click_revenue double, "
    "channel_shift_purchases bigint, unattributed_purchases bigint, unattributed_revenue double",
    CHANNEL_TABLE: "channel string, source string, medium string, campaign string, first_click_purchases bigint, "
    "first_click_revenue double, last_click_purchases bigint, last_click_revenue double",
}


def read_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A mart as stored, read with its declared schema (the date partition stays text); a
    mart not written yet reads as empty."""
    path = _table(out_dir, name)
    if not export.path_exists(spark, path):
        return spark.createDataFrame([], TABLE_SCHEMAS[name])
    df = spark.read.schema(TABLE_SCHEMAS[name]).option("basePath", path).parquet(path)
    cols = A.ATTRIBUTION_COLUMNS if name == ATTRIBUTION_TABLE else reports.DAILY_COLUMNS if name == DAILY_TABLE else reports.SUMMARY_COLUMNS
    return df.select(cols)


def _on_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of `df` whose purchase date is one of `dates` (a NULL date matches NULL)."""
    d = F.broadcast(dates.select(F.col("purchase_date").alias("_d")))
    return df.join(d, on=df["purchase_date"].eqNullSafe(d["_d"]), how="left_semi")


def _replace_dates(df: DataFrame, path: str) -> None:
    """Write the purchase dates that `df` has rows of, leaving all others as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("purchase_date").parquet(path)


def _write_dated(df: DataFrame, path: str, dates: list[str | None] | None) -> None:
    """Write a purchase-date partitioned table: all of it, or only the dates in `dates`.

    A listed date without rows is left with an empty file.
    """
    if dates is None:
        df.repartition("purchase_date").write.mode("overwrite").partitionBy("purchase_date").parquet(path)
        return
    _replace_dates(df.repartition("purchase_date"), path)
    filled = {r[0] for r in df.select("purchase_date").distinct().collect()}
    for date in set(dates) - filled:
        folder = f"{path}/purchase_date={'__HIVE_DEFAULT_PARTITION__' if date is None else date}"
        df.drop("purchase_date").limit(0).coalesce(1).write.mode("overwrite").parquet(folder)


def write_marts(attribution: DataFrame, out_dir: str, dates: list[str | None] | None = None) -> DataFrame:
    """Write the attribution table, then the daily and channel marts from what was written.

    Tables are written in dependency order, so a failure leaves the tables that depend on
    the failed step with their previous contents. With `dates`, `attribution` holds stored
    rows of those purchase dates alone, and only these are rewritten in the two dated tables.
    Returns the stored attribution table.
    """
    spark = attribution.sparkSession
    _write_dated(attribution, _table(out_dir, ATTRIBUTION_TABLE), dates)
    stored = read_table(spark, out_dir, ATTRIBUTION_TABLE)
    changed = stored if dates is None else attribution
    _write_dated(reports.attribution_daily(changed), _table(out_dir, DAILY_TABLE), dates)
    reports.channel_summary(stored).write.mode("overwrite").parquet(_table(out_dir, CHANNEL_TABLE))
    return read_table(spark, out_dir, ATTRIBUTION_TABLE)


def build_marts(raw: DataFrame, out_dir: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Full rebuild of the three marts from the whole export."""
    return write_marts(A.purchase_attribution_from_raw(raw, lookback_days), out_dir)


def check_stored(spark: SparkSession, out_dir: str, tests: DataFrame, stop: bool = False) -> DataFrame:
    """Test the marts as they are stored: check_name, mart, failures, status ('pass' or 'fail').

    The declared tests of the attribution table come with two checks of whether the other
    marts were built from it: purchase dates on which the daily mart differs, and whether the
    channel mart holds as many attributed purchases. With `stop`, a failing check raises.
    """
    stored, daily, channels = (read_table(spark, out_dir, name) for name in (ATTRIBUTION_TABLE, DAILY_TABLE, CHANNEL_TABLE))
    own = tests.where(F.col("relation") == F.lit(ATTRIBUTION_TABLE))
    declared = quality.declared_tests_report({ATTRIBUTION_TABLE: stored}, own)

    def totals(table: DataFrame, purchases: Column, revenue: Column) -> DataFrame:
        return table.groupBy("purchase_date").agg(purchases.alias("n"), F.round(F.coalesce(revenue, F.lit(0.0)), 2).alias("revenue"))

    credited = totals(stored, F.count("*"), F.sum("purchase_revenue")).withColumn("side", F.lit(1))
    summed = totals(daily, F.sum("total_purchases"), F.sum("total_revenue")).withColumn("side", F.lit(-1))
    # A date, count and revenue that both have adds up to nothing.
    differing = credited.union(summed).groupBy("purchase_date", "n", "revenue").agg(F.sum("side").alias("side")).where("side != 0")
    days = differing.agg(F.count_distinct(F.coalesce("purchase_date", F.lit(""))).alias("failures"))
    attributed = stored.agg(F.count_if(F.col("first_click_timestamp").isNotNull()).alias("n"))
    held = channels.agg(F.coalesce(F.sum("first_click_purchases"), F.lit(0)).alias("n"))
    uneven = attributed.union(held).agg((F.min("n") != F.max("n")).cast("long").alias("failures"))
    parts = [declared.select("test_name", F.lit("attribution"), "failures")]
    for name, mart, failures in (("daily_in_step", "daily", days), ("channels_in_step", "channel", uneven)):
        parts.append(failures.select(F.lit(name), F.lit(mart), "failures"))
    report = reduce(DataFrame.union, parts).toDF("check_name", "mart", "failures")
    report = report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
    if stop and (failing := [r[0] for r in report.where("status = 'fail'").select("check_name").collect()]):
        raise ValueError(f"the stored marts fail {', '.join(sorted(failing))}")
    return report


def build_from_ledger(spark: SparkSession, notes: str, out_dir: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Full rebuild of the three marts from the shards noted in a ledger."""
    journeys = ledger.read(spark, notes, "rows").drop("load")
    return write_marts(A.finish(A.credit_journeys(journeys, [lookback_days])), out_dir)


# --- date ranges -------------------------------------------------------------------


def range_attribution(
    spark: SparkSession, notes: str, start_date: str, end_date: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Attribution rows of purchases dated in [start, end], from the ledger in the folder `notes`.

    Only shards that can change these rows are read.
    """
    spans = ledger.read(spark, notes, "spans").where(F.col("bought") & F.col("event_date").between(start_date, end_date))
    dates = spans.select(F.lit(ledger.ALL).alias("step"), "event_date").distinct()
    return ledger.credited(spark, notes, dates, lookback_days).drop("step")


# --- affected users and refresh ----------------------------------------------------


def touched_users(delta: DataFrame) -> DataFrame:
    """Users whose credit can change when the raw rows `delta` join or leave the export.

    Touches and purchases only ever concern their own user, however late they arrive.
    """
    name, user = F.col("event_name"), F.col("user_pseudo_id")
    counts = (name == F.lit(ev.PURCHASE_EVENT)) | ((name == F.lit(ev.PAGE_VIEW_EVENT)) & user.isNotNull())
    return delta.where(counts).select(user.alias("_user")).distinct()


def _of_users(rows: DataFrame, users: DataFrame, how: str = "left_semi") -> DataFrame:
    return rows.join(users, on=rows["user_pseudo_id"].eqNullSafe(users["_user"]), how=how)


def _raw_columns(df: DataFrame) -> DataFrame:
    return df.select([f.name for f in schemas.ATTRIBUTION_EVENTS.fields])


def _stored(df: DataFrame, label: str) -> DataFrame:
    """The rows, written to scratch storage and read back."""
    path = S.scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_marts(
    spark: SparkSession, after: DataFrame, delta: DataFrame, out_dir: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Bring stored marts up to date with the export `after`, which differs from the one they
    were built from by the raw rows `delta` (added, or removed).

    Only users that `delta` touches are credited again. Purchase dates on which their rows
    differ from the stored ones are rewritten, with the stored rows of all other users; the
    channel mart is rebuilt from the attribution table. Returns the stored attribution table.
    """
    users = touched_users(_raw_columns(delta))
    stored = read_table(spark, out_dir, ATTRIBUTION_TABLE)
    fresh = _of_users(_raw_columns(after), users)
    fresh = _stored(A.purchase_attribution_from_raw(fresh, lookback_days).select(A.ATTRIBUTION_COLUMNS), "credited")
    old = _of_users(stored, users)
    differing = old.exceptAll(fresh).union(fresh.exceptAll(old)).select("purchase_date").distinct()
    dates = [r[0] for r in differing.collect()]  # bounded by the calendar
    if not dates:
        return stored
    changed = spark.createDataFrame([(d,) for d in dates], "purchase_date string")
    rows = _on_dates(_of_users(stored, users, "left_anti"), changed).unionByName(_on_dates(fresh, changed))
    return write_marts(_stored(rows, "refreshed"), out_dir, dates)


def affected_purchase_dates(before: DataFrame, late: DataFrame, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Purchase dates whose daily-mart row changes when `late` rows join the export
    `before`: 'added' dates that only exist after, 'changed' dates whose measures differ
    (revenue compared in cents). Only users with late rows are credited, on both sides."""
    before, late = _raw_columns(before), _raw_columns(late)
    users = touched_users(late)
    measures = reports.DAILY_COLUMNS[1:]

    def daily(raw: DataFrame, suffix: str) -> DataFrame:
        rows = reports.attribution_daily(A.purchase_attribution_from_raw(_of_users(raw, users), lookback_days))
        return rows.select(F.col("purchase_date").alias(f"date{suffix}"), *(F.col(c).alias(f"{c}{suffix}") for c in measures))

    def purchases(raw: DataFrame, name: str) -> DataFrame:
        bought = raw.where(F.col("event_name") == F.lit(ev.PURCHASE_EVENT))
        return bought.groupBy(F.col("event_date").alias(f"{name}_date")).agg(F.count("*").alias(name))

    old, new = daily(before, "_b"), daily(before.unionByName(late), "_a")
    differs = F.lit(False)
    for c in measures:
        differs = differs | (F.round(F.coalesce(f"{c}_a", F.lit(0)) - F.coalesce(f"{c}_b", F.lit(0)), 2) != 0)
    both = new.join(old, on=F.col("date_a").eqNullSafe(F.col("date_b")), how="left")
    prior, added = purchases(before, "prior"), purchases(late, "added")
    joined = both.join(F.broadcast(prior), on=F.col("date_a").eqNullSafe(F.col("prior_date")), how="left").join(
        F.broadcast(added), on=F.col("date_a").eqNullSafe(F.col("added_date")), how="left"
    )
    return joined.where(F.col("prior").isNull() | differs).select(
        F.col("date_a").alias("purchase_date"),
        F.when(F.col("prior").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change_kind"),
        F.col("prior").alias("total_purchases_before"),
        (F.coalesce("prior", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("total_purchases_after"),
    )


# --- growing marts -----------------------------------------------------------------


def _replace_credit(spark: SparkSession, rows: DataFrame, out_dir: str) -> None:
    """Replace the purchase dates that the stored attribution rows hold, and bring the other marts in line."""
    _replace_dates(reports.attribution_daily(rows), _table(out_dir, DAILY_TABLE))
    _replace_dates(rows, _table(out_dir, ATTRIBUTION_TABLE))
    stored = read_table(spark, out_dir, ATTRIBUTION_TABLE)
    reports.channel_summary(stored).write.mode("overwrite").parquet(_table(out_dir, CHANNEL_TABLE))


def add_load(spark: SparkSession, out_dir: str, notes: str, load: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> None:
    """Bring stored marts up to date with a load that was noted in the ledger since.

    Whole purchase dates are credited anew and replaced, those alone on which a row can
    change. Doing it again gives the same tables, so a stopped run may start over.
    """
    spans = ledger.read(spark, notes, "spans")
    dates = ledger.changed_dates(spans, F.col("load") == F.lit(load), F.lit(ledger.ALL), lookback_days)
    dates = _stored(dates.coalesce(1), "dates")
    if not dates.isEmpty():
        _replace_credit(spark, _stored(ledger.credited(spark, notes, dates, lookback_days).drop("step"), "credited"), out_dir)


def incremental_build(
    spark: SparkSession, raw: DataFrame, out_dir: str, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Add export shards one at a time in date order, keeping the marts equal to a full
    rebuild of the shards added so far after every step.

    The shards that wait are noted in a ledger beside the marts; no earlier shard of the
    export is read. The dates that each of them changes are credited in one pass, and adding a
    shard replaces these. Progress is recorded after each shard (`_progress`), and a stopped
    build resumes after the last completed one.
    """
    progress, notes = _table(out_dir, "_progress"), _table(out_dir, "_ledger")
    done = _read_progress(spark, progress) or ""
    is_new = F.col("event_date") > F.lit(done)
    shards = sorted(r[0] for r in raw.where(is_new).select("event_date").distinct().collect())
    if shards:
        ledger.note(raw, notes, after=done)
        dates = ledger.changed_dates(ledger.read(spark, notes, "spans"), is_new, F.col("event_date"), lookback_days)
        credit = ledger.credited(spark, notes, _stored(dates.coalesce(1), "dates"), lookback_days)
        changes = S.scratch_dir(spark, "changes")
        credit.hint("rebalance", F.col("step")).write.partitionBy("step").parquet(changes)
    for shard in shards:
        changed = f"{changes}/step={shard}"
        if export.path_exists(spark, changed):
            _replace_credit(spark, spark.read.schema(TABLE_SCHEMAS[ATTRIBUTION_TABLE]).parquet(changed), out_dir)
        elif not export.path_exists(spark, _table(out_dir, CHANNEL_TABLE)):
            write_marts(read_table(spark, out_dir, ATTRIBUTION_TABLE), out_dir)  # no purchase so far
        _write_progress(spark, progress, shard)
    return read_table(spark, out_dir, ATTRIBUTION_TABLE)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _read_progress(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        data = bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()
    return json.loads(data.decode("utf-8"))["last_shard"]


def _write_progress(spark: SparkSession, path: str, shard: str) -> None:
    """Record the last completed shard: written beside, then renamed over the old record."""
    p, fs = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(json.dumps({"last_shard": shard}).encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


# --- schema drift ------------------------------------------------------------------


def _leaves(dtype: T.DataType, prefix: str) -> dict[str, T.DataType]:
    out: dict[str, T.DataType] = {}
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            out[path] = f.dataType
            out.update(_leaves(f.dataType, path))
    return out


def _type_name(dtype: T.DataType) -> str:
    if isinstance(dtype, T.ArrayType):
        return f"array<{_type_name(dtype.elementType)}>"
    return dtype.simpleString() if not isinstance(dtype, T.StructType) else "struct"


def schema_drift(spark: SparkSession, path: str, declared: T.StructType = schemas.RAW_EVENTS) -> DataFrame:
    """Fields of the stored files that are missing, retyped or undeclared against a schema.

    Every file's footer is read, but no data. A field that drifts in several files is
    reported once, as in the first of them.
    """
    want, found = _leaves(declared, ""), {}
    for file in sorted(spark.read.parquet(path).inputFiles()):
        have = _leaves(spark.read.parquet(file).schema, "")
        for field, dtype in want.items():
            if field not in have:
                found.setdefault(field, ("missing", _type_name(dtype), None))
            elif _type_name(have[field]) != _type_name(dtype):
                found.setdefault(field, ("retyped", _type_name(dtype), _type_name(have[field])))
        for field, dtype in have.items():
            if field not in want:
                found.setdefault(field, ("undeclared", None, _type_name(dtype)))
    rows = [(field, *issue) for field, issue in found.items()]
    return spark.createDataFrame(rows, "field string, issue string, declared_type string, actual_type string")


def read_checked_events(spark: SparkSession, path: str) -> DataFrame:
    """The export, read only when no declared field is missing or retyped."""
    issues = [r for r in schema_drift(spark, path).collect() if r["issue"] in ("missing", "retyped")]
    if issues:
        raise ValueError("raw export does not match its declared schema: " + json.dumps([r.asDict() for r in issues]))
    return export.read_events(spark, path)
