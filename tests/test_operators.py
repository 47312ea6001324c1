"""The bucketed operators equal their plain (one-partition-per-group) forms.

Random rows with one heavy group spanning many small buckets exercise the per-bucket
summaries that carry values across bucket boundaries.
"""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickcredit.operators import timeline


def _rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "heavy" if rnd.random() < 0.5 else f"k{rnd.randint(0, 20)}"
        t = rnd.randint(0, 10_000)
        if rnd.random() < 0.1:
            t = 5_000  # many exact ties
        value = rnd.choice(["a", "b", "c", None])
        point = rnd.random() < 0.6
        out.append((key, t, rnd.choice([None, 1, 2]), value, point, i))
    return out


SCHEMA = "key string, t long, seq int, value string, point boolean, id int"


def test_run_starts_match_lag(spark):
    df = spark.createDataFrame(_rows(1), SCHEMA).withColumn("b", F.floor(F.col("t") / 97).cast("long"))
    order = ["t", "seq", "value", "id"]
    got = timeline.mark_run_starts(df, ["key"], "b", order, "value", "start")
    w = Window.partitionBy("key").orderBy(*order)
    prev = F.lag(F.struct("value")).over(w)
    want = df.withColumn("start", prev.isNull() | ~prev["value"].eqNullSafe(F.col("value")))
    assert sorted(got.select("id", "start").collect()) == sorted(want.select("id", "start").collect())


def test_bucketed_row_number_matches_row_number(spark):
    df = spark.createDataFrame(_rows(2), SCHEMA).withColumn("b", F.floor(F.col("t") / 53).cast("long"))
    order = [F.col("t"), F.col("seq").asc_nulls_first(), F.col("id")]
    got = timeline.bucketed_row_number(df, ["key"], "b", order, "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", F.col("rn").cast("long")).collect())


def test_running_sums_match_one_window(spark):
    df = spark.createDataFrame(_rows(5), SCHEMA).withColumn("b", F.floor(F.col("t") / 53).cast("long"))
    order = [F.col("t"), F.col("seq").asc_nulls_first(), F.col("id")]
    sums = {"ids": F.col("id"), "points": F.col("point").cast("long")}
    got = timeline.running_sums(df, ["key"], "b", order, sums)
    w = Window.partitionBy("key").orderBy(*order)
    want = df.select("id", *[F.sum(c).over(w).alias(n) for n, c in sums.items()])
    assert sorted(got.select("id", *sums).collect()) == sorted(want.collect())


def test_asof_extremes_match_brute_force(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("b", F.floor(F.col("t") / 71).cast("long"))
    pt = F.when(F.col("point"), F.struct("t", "seq", "id"))
    got = timeline.asof_extremes(df, ["key"], "b", "t", {"latest": pt}, {"earliest": pt}, sum_before={"n": F.when(pt.isNotNull(), 1)})
    res = {r["id"]: r for r in got.collect()}

    def key(p):
        return (p[1], -1 if p[2] is None else p[2], p[5])

    for r in rows:
        pts = [p for p in rows if p[0] == r[0] and p[4]]
        before = [p for p in pts if p[1] < r[1]]
        after = [p for p in pts if p[1] >= r[1]]
        latest, earliest = res[r[5]]["latest"], res[r[5]]["earliest"]
        want_latest = max(before, key=key) if before else None
        want_earliest = min(after, key=key) if after else None
        assert (latest["id"] if latest else None) == (want_latest[5] if want_latest else None)
        assert (earliest["id"] if earliest else None) == (want_earliest[5] if want_earliest else None)
        assert res[r[5]]["n"] == len(before)


def test_lookback_pairs_match_naive_join(spark):
    rows = _rows(4)
    left = spark.createDataFrame([(r[0], r[1], r[5]) for r in rows if r[4]], "key string, lt long, lid int")
    right = spark.createDataFrame([(r[0], r[1], r[5]) for r in rows if not r[4]], "key string, rt long, rid int")
    got = timeline.lookback_pairs(left, right, ["key"], "lt", "rt", 700, 50).select("lid", "rid")
    want = left.join(right, "key").where((F.col("rt") >= F.col("lt") - 700) & (F.col("rt") < F.col("lt"))).select("lid", "rid")
    assert sorted(got.collect()) == sorted(want.collect())
