"""Skew-safe ordered operators over time-bucketed partitions.

Windows partitioned by a user or a session put the whole group in one task, and one user
or session may hold a third of all rows. These operators partition by the group key
*and* a fixed-width time bucket instead, and carry what a window would see from earlier
or later buckets through a small per-bucket summary (one row per group and bucket) that
is windowed per group and joined back. Each task then holds one bucket of one group,
and the results equal those of the unbucketed window.

All operators expect `bucket` to be monotone in the first ordering column (it is the
time bucket of that column). When `shuffle` is True the operator repartitions its input by
`keys + [bucket]`, and Spark reuses that exchange where the windowed branch and the summary
branch read the same columns. When `shuffle` is False the caller guarantees the input is
already hash-partitioned by a subset of `keys + [bucket]`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _part(keys: Sequence[str], bucket: str) -> list[str]:
    return [*keys, bucket]


def shuffled_once(df: DataFrame, *by: str) -> DataFrame:
    """Repartition by `by` so that several branches of a plan share one read and one shuffle.

    Spark reuses a shuffle only where all branches take the same columns from it, but it
    drops those that a branch doesn't need before the shuffle. Packed into one value that it
    doesn't look into, the columns stay together.
    """
    rest = [c for c in df.columns if c not in by]
    packed = df.select(*by, F.array(F.struct(*rest)).alias("_packed")).repartition(*by)
    return packed.select(*by, *[F.element_at("_packed", 1)[c].alias(c) for c in rest])


def mark_run_starts(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    flag: str = "is_run_start",
    active: str | None = None,
    shuffle: bool = True,
) -> DataFrame:
    """Flag each row whose `value` differs from the previous row's in its group.

    The first row of a group is always a start. Rows are ordered by `order`, which should
    be total (ties broken by payload) so the choice is deterministic. When `active` names a
    boolean column, only active rows take part and inactive rows get a NULL flag.
    """
    part = _part(keys, bucket)
    x = df.repartition(*part) if shuffle else df
    act = F.col(active) if active else F.lit(True)
    x = x.withColumn("_rs_active", act)
    local_part = [*part, "_rs_active"]
    w_local = Window.partitionBy(*local_part).orderBy(*order)
    x = x.withColumn("_rs_prev", F.lag(F.struct(F.col(value).alias("v"))).over(w_local))

    # A condition in the aggregate, not a filter: Spark would move a filter before the shuffle.
    last = F.when(F.col("_rs_active"), F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    last_in_bucket = x.groupBy(*part).agg(F.max(last).alias("_rs_last"))
    w_before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    context = last_in_bucket.select(
        *part,
        F.lit(True).alias("_rs_active"),
        F.max("_rs_last").over(w_before).alias("_rs_ctx"),
    )
    joined = x.join(context, on=local_part, how="left")
    prev_exists = F.col("_rs_prev").isNotNull() | F.col("_rs_ctx").isNotNull()
    prev_value = F.when(F.col("_rs_prev").isNotNull(), F.col("_rs_prev.v")).otherwise(F.col("_rs_ctx._v"))
    is_start = ~prev_exists | ~prev_value.eqNullSafe(F.col(value))
    return joined.withColumn(flag, F.when(F.col("_rs_active"), is_start)).drop("_rs_prev", "_rs_ctx", "_rs_active")


def asof_extremes(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    time: str,
    latest_before: Mapping[str, Column | str],
    earliest_from: Mapping[str, Column | str],
    shuffle: bool = True,
    sum_before: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """For every row, pick points of the same group by time, across all buckets.

    `latest_before[name]` is a struct column that is NULL on rows that are not points; the
    output column `name` is the greatest such struct among rows with `time` strictly below
    this row's time. `earliest_from[name]` likewise gives the least struct among rows with
    `time` at or above this row's. Structs lead with the point's time and then its
    tie-breaks, so greatest/least mean latest/earliest. `sum_before[name]` adds up
    the given column over rows with `time` strictly below this row's, NULL counting as 0.
    `time` must be a long.

    Within a bucket a running max (ascending) and running min (descending) give the answer
    in one sorted pass each, with O(1) work per row; the per-bucket summary supplies the
    value from earlier (or later) buckets when the bucket itself has none.
    """
    part = _part(keys, bucket)
    x = df.repartition(*part) if shuffle else df
    latest = {n: (F.col(c) if isinstance(c, str) else c) for n, c in latest_before.items()}
    earliest = {n: (F.col(c) if isinstance(c, str) else c) for n, c in earliest_from.items()}
    summed = {n: (F.col(c) if isinstance(c, str) else c) for n, c in (sum_before or {}).items()}
    x = x.select(
        "*",
        *[c.alias(f"_ap_{n}") for n, c in latest.items()],
        *[c.alias(f"_ep_{n}") for n, c in earliest.items()],
        *[c.alias(f"_cp_{n}") for n, c in summed.items()],
    )

    summary = x.groupBy(*part).agg(
        *[F.max(f"_ap_{n}").alias(f"_as_{n}") for n in latest],
        *[F.min(f"_ep_{n}").alias(f"_es_{n}") for n in earliest],
        *[F.sum(f"_cp_{n}").alias(f"_cs_{n}") for n in summed],
    )
    w_before = Window.partitionBy(*keys).orderBy(F.col(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    context = summary.select(
        *part,
        *[F.max(f"_as_{n}").over(w_before).alias(f"_ac_{n}") for n in latest],
        *[F.min(f"_es_{n}").over(w_after).alias(f"_ec_{n}") for n in earliest],
        *[F.coalesce(F.sum(f"_cs_{n}").over(w_before), F.lit(0)).alias(f"_cc_{n}") for n in summed],
    )

    w_asc = Window.partitionBy(*part).orderBy(F.col(time)).rangeBetween(Window.unboundedPreceding, -1)
    w_desc = Window.partitionBy(*part).orderBy(F.col(time).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.select(
        "*",
        *[F.max(f"_ap_{n}").over(w_asc).alias(f"_al_{n}") for n in latest],
        *[F.min(f"_ep_{n}").over(w_desc).alias(f"_el_{n}") for n in earliest],
        *[F.sum(f"_cp_{n}").over(w_asc).alias(f"_cl_{n}") for n in summed],
    )
    joined = x.join(context, on=part, how="left")
    out = joined.select(
        *[c for c in df.columns],
        *[F.coalesce(f"_al_{n}", f"_ac_{n}").alias(n) for n in latest],
        *[F.coalesce(f"_el_{n}", f"_ec_{n}").alias(n) for n in earliest],
        *[(F.coalesce(f"_cl_{n}", F.lit(0)) + F.coalesce(f"_cc_{n}", F.lit(0))).alias(n) for n in summed],
    )
    return out


def previous_row(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], name: str) -> DataFrame:
    """Add the `order` columns of the row before each row in its group, as the struct `name`.

    It is NULL for the first row of a group.
    """
    part = _part(keys, bucket)
    x = df.repartition(*part).withColumn("_pr_row", F.struct(*order))
    latest = x.groupBy(*part).agg(F.max("_pr_row").alias("_pr_latest"))
    w_before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    earlier = latest.select(*part, F.max("_pr_latest").over(w_before).alias("_pr_earlier"))
    inside = F.lag("_pr_row").over(Window.partitionBy(*part).orderBy("_pr_row"))
    joined = x.withColumn("_pr_inside", inside).join(earlier, on=part, how="left")
    return joined.withColumn(name, F.coalesce("_pr_inside", "_pr_earlier")).drop("_pr_row", "_pr_inside", "_pr_earlier")


def bucketed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column | str],
    name: str,
    shuffle: bool = True,
) -> DataFrame:
    """`row_number()` over `keys` ordered by `order`, computed per time bucket plus an offset.

    The offset of a bucket is the number of rows of the group in earlier buckets, from a
    per-bucket count that is pre-aggregated before its shuffle.
    """
    part = _part(keys, bucket)
    x = df.repartition(*part) if shuffle else df
    x = x.withColumn("_rn_local", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    counts = x.groupBy(*part).agg(F.count(F.lit(1)).alias("_rn_n"))
    w_before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("_rn_n").over(w_before), F.lit(0)).alias("_rn_off"))
    return (
        x.join(offsets, on=part, how="left")
        .withColumn(name, (F.col("_rn_local") + F.col("_rn_off")).cast("long"))
        .drop("_rn_local", "_rn_off")
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    shuffle: bool = True,
) -> DataFrame:
    """For every row, each of `sums` added up over its group's rows up to and including it.

    Values must not be NULL. Totals of earlier buckets come from a per-bucket summary.
    """
    part = _part(keys, bucket)
    x = df.repartition(*part) if shuffle else df
    x = x.select("*", *[c.alias(f"_su_{n}") for n, c in sums.items()])
    totals = x.groupBy(*part).agg(*[F.sum(f"_su_{n}").alias(f"_st_{n}") for n in sums])
    w_before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*part, *[F.coalesce(F.sum(f"_st_{n}").over(w_before), F.lit(0)).alias(f"_se_{n}") for n in sums])
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.select(*df.columns, *[F.sum(f"_su_{n}").over(inside).alias(f"_sl_{n}") for n in sums])
    joined = x.join(earlier, on=part, how="left")
    return joined.select(*df.columns, *[(F.col(f"_sl_{n}") + F.col(f"_se_{n}")).alias(n) for n in sums])


def lookback_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lookback_micros: int,
    bucket_micros: int,
) -> DataFrame:
    """Inner pairs with equal `keys` and left_time - lookback <= right_time < left_time.

    The range condition becomes an equi-join on (keys, time bucket): each left row is
    copied to the few buckets its window overlaps, each right row sits in one. No pair
    outside the window is formed, and a heavy key is spread over its buckets. Pairs of one
    right row tend to follow each other, which stores well where left rows are fewer.
    """
    lb = F.floor((F.col(left_time) - F.lit(lookback_micros)) / F.lit(bucket_micros)).cast("long")
    ub = F.floor((F.col(left_time) - F.lit(1)) / F.lit(bucket_micros)).cast("long")
    lx = left.withColumn("_pair_bucket", F.explode(F.sequence(lb, ub)))
    rx = right.withColumn("_pair_bucket", F.floor(F.col(right_time) / F.lit(bucket_micros)).cast("long"))
    cond = [lx[k] == rx[k] for k in keys] + [lx["_pair_bucket"] == rx["_pair_bucket"]]
    cond += [rx[right_time] >= lx[left_time] - F.lit(lookback_micros), rx[right_time] < lx[left_time]]
    return rx.join(lx, on=cond, how="inner").drop(lx["_pair_bucket"]).drop(rx["_pair_bucket"])


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    bucket_micros: int,
) -> DataFrame:
    """Points paired with the intervals of the same keys that contain them (start < time <= end).

    Intervals are copied into the fixed-width time buckets they overlap and points sit in
    one bucket, so the range condition becomes an equi-join on (keys, bucket): a key with
    many points and many intervals never forms the product of the two.
    """
    first = F.floor(F.col(start) / F.lit(bucket_micros)).cast("long")
    last = F.floor(F.col(end) / F.lit(bucket_micros)).cast("long")
    iv = intervals.withColumn("_ij_bucket", F.explode(F.sequence(first, last)))
    pt = points.withColumn("_ij_bucket", F.floor(F.col(time) / F.lit(bucket_micros)).cast("long"))
    cond = [pt[k] == iv[k] for k in keys] + [pt["_ij_bucket"] == iv["_ij_bucket"]]
    cond += [pt[time] > iv[start], pt[time] <= iv[end]]
    return pt.join(iv, on=cond, how="inner").drop(pt["_ij_bucket"]).drop(iv["_ij_bucket"])
