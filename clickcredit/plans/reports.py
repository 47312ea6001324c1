"""Marts and dashboard reports computed from the purchase attribution table.

All are single aggregations with partial (map-side) aggregation, so a hot date or channel
never concentrates raw rows in one task; sorting happens only on the small results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions import expressions as E

DAILY_COLUMNS = [
    "purchase_date",
    "total_purchases",
    "total_revenue",
    "first_click_purchases",
    "first_click_revenue",
    "last_click_purchases",
    "last_click_revenue",
    "channel_shift_purchases",
    "unattributed_purchases",
    "unattributed_revenue",
]

SUMMARY_COLUMNS = [
    "channel",
    "source",
    "medium",
    "campaign",
    "first_click_purchases",
    "first_click_revenue",
    "last_click_purchases",
    "last_click_revenue",
]

SWEEP_LOOKBACKS = (1, 7, 14, 30, 90)


def _revenue() -> Column:
    return E.coalesce_zero("purchase_revenue")


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0.0)))


def _is_shift() -> Column:
    fc, lc = F.col("first_click_channel"), F.col("last_click_channel")
    unattributed = F.lit(E.UNATTRIBUTED_CHANNEL)
    return (fc != unattributed) & (lc != unattributed) & (fc != lc)


def attribution_daily(attribution: DataFrame) -> DataFrame:
    """Daily mart: one row per purchase date that has purchases.

    Counts include repeated rows; NULL revenue counts as 0. Unattributed rows are those
    whose first-click channel is 'unattributed'.
    """
    first = F.col("first_click_timestamp").isNotNull()
    last = F.col("last_click_timestamp").isNotNull()
    unattributed = F.col("first_click_channel") == F.lit(E.UNATTRIBUTED_CHANNEL)
    return attribution.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum(_revenue()).alias("total_revenue"),
        F.count_if(first).alias("first_click_purchases"),
        _sum_if(first, _revenue()).alias("first_click_revenue"),
        F.count_if(last).alias("last_click_purchases"),
        _sum_if(last, _revenue()).alias("last_click_revenue"),
        F.count_if(_is_shift()).alias("channel_shift_purchases"),
        F.count_if(unattributed).alias("unattributed_purchases"),
        _sum_if(unattributed, _revenue()).alias("unattributed_revenue"),
    )


def _model_credits(attribution: DataFrame, keys: Sequence[str], where_attributed: bool) -> DataFrame:
    """Rows of (model, keys..., revenue): each purchase row once per model.

    Both models' credits come out of one pass (`inline` of two role structs), so the two
    per-model aggregates and their full outer join become a single grouped aggregate.
    """
    roles = []
    for model in ("first_click", "last_click"):
        fields = [F.lit(model).alias("model")] + [F.col(f"{model}_{k}").alias(k) for k in keys]
        fields += [F.col(f"{model}_timestamp").alias("ts"), F.col("purchase_revenue").alias("revenue")]
        roles.append(F.struct(*fields))
    rows = attribution.select(F.inline(F.array(*roles)))
    if where_attributed:
        rows = rows.where(F.col("ts").isNotNull())
    return rows


def channel_summary(attribution: DataFrame) -> DataFrame:
    """Channel mart: both models' purchases and revenue per (channel, source, medium,
    campaign), attributed purchases only; a combination that wins one model only shows 0
    for the other."""
    keys = ["channel", "source", "medium", "campaign"]
    rows = _model_credits(attribution, keys, where_attributed=True)
    is_first = F.col("model") == F.lit("first_click")
    rev = E.coalesce_zero("revenue")
    return rows.groupBy(*keys).agg(
        F.count_if(is_first).alias("first_click_purchases"),
        _sum_if(is_first, rev).alias("first_click_revenue"),
        F.count_if(~is_first).alias("last_click_purchases"),
        _sum_if(~is_first, rev).alias("last_click_revenue"),
    )


def kpi_overview(daily: DataFrame) -> DataFrame:
    """One row of dashboard totals and rates from the daily mart (zeros when it is empty)."""
    totals = daily.agg(
        F.coalesce(F.sum("total_purchases"), F.lit(0)).cast("long").alias("total_purchases"),
        F.coalesce(F.sum("first_click_purchases"), F.lit(0)).cast("long").alias("attributed_purchases"),
        F.coalesce(F.sum("channel_shift_purchases"), F.lit(0)).cast("long").alias("channel_shift_purchases"),
        F.coalesce(F.sum("unattributed_purchases"), F.lit(0)).cast("long").alias("unattributed_purchases"),
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).cast("double").alias("total_revenue"),
        F.coalesce(F.sum("unattributed_revenue"), F.lit(0.0)).cast("double").alias("unattributed_revenue"),
    )
    return totals.select(
        "*",
        E.safe_pct("attributed_purchases", "total_purchases").alias("attribution_rate"),
        E.safe_pct("channel_shift_purchases", "attributed_purchases").alias("channel_shift_rate"),
        E.safe_pct("unattributed_purchases", "total_purchases").alias("unattributed_rate"),
    )


def daily_trend(daily: DataFrame, n: int = 14) -> DataFrame:
    """The latest `n` rows of the daily mart, oldest first, with a real date.

    Days without purchases are not filled in. The top-n runs as a bounded top-k
    (`TakeOrderedAndProject`); only `n` rows are sorted at the end.
    """
    latest = daily.orderBy(F.col("purchase_date").desc()).limit(n)
    return latest.select(
        F.to_date("purchase_date", "yyyyMMdd").alias("purchase_date"),
        *DAILY_COLUMNS[1:],
        F.col("first_click_purchases").alias("attributed_purchases"),
    ).orderBy("purchase_date")


def channel_breakdown(summary: DataFrame) -> DataFrame:
    """The channel mart ordered for display by descending last-click revenue."""
    return summary.orderBy(F.col("last_click_revenue").desc(), *[F.col(c).asc() for c in ("channel", "source", "medium", "campaign")])


def attribution_totals(attribution: DataFrame) -> DataFrame:
    """Two labelled rows with each model's attributed purchases and raw revenue sum.

    Revenue sums skip NULLs and stay NULL when nothing non-NULL is summed.
    """
    rows = []
    for label, ts in (("First Click", "first_click_timestamp"), ("Last Click", "last_click_timestamp")):
        rows.append(F.struct(F.lit(label).alias("attribution_model"), F.col(ts).isNotNull().alias("hit")))
    x = attribution.select(F.explode(F.array(*rows)).alias("r"), "purchase_revenue")
    return (
        x.where(F.col("r.hit"))
        .groupBy(F.col("r.attribution_model").alias("attribution_model"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("purchase_revenue").alias("revenue"))
        .join(
            attribution.sparkSession.createDataFrame([("First Click",), ("Last Click",)], "attribution_model string"),
            on="attribution_model",
            how="right",
        )
        .select("attribution_model", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"), "revenue")
    )


def top_campaigns(attribution: DataFrame, n: int = 25) -> DataFrame:
    """Both models per (source, medium, campaign), unattributed included, channel ignored;
    the top `n` by last-click then first-click revenue."""
    keys = ["source", "medium", "campaign"]
    rows = _model_credits(attribution, keys, where_attributed=False)
    is_first = F.col("model") == F.lit("first_click")
    merged = rows.groupBy(*keys).agg(
        F.count_if(is_first).alias("first_click_purchases"),
        F.coalesce(F.sum(F.when(is_first, F.col("revenue"))), F.lit(0.0)).alias("first_click_revenue"),
        F.count_if(~is_first).alias("last_click_purchases"),
        F.coalesce(F.sum(F.when(~is_first, F.col("revenue"))), F.lit(0.0)).alias("last_click_revenue"),
    )
    return merged.orderBy(
        F.col("last_click_revenue").desc(), F.col("first_click_revenue").desc(), *[F.col(k).asc() for k in keys]
    ).limit(n)


def first_last_difference(attribution: DataFrame) -> DataFrame:
    """Purchases, those whose two credits differ in source, medium or campaign, and those
    whose two credits share a non-NULL timestamp."""
    differs = F.lit(False)
    for k in ("source", "medium", "campaign"):
        differs = differs | (F.col(f"first_click_{k}") != F.col(f"last_click_{k}"))
    same_ts = F.col("first_click_timestamp") == F.col("last_click_timestamp")
    return attribution.agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.count_if(differs).alias("purchases_with_different_first_last"),
        F.count_if(F.coalesce(same_ts, F.lit(False))).alias("purchases_with_same_timestamp"),
    )


def headline_totals(attribution: DataFrame) -> DataFrame:
    """The published headline numbers over the attribution table."""
    unattributed = F.col("first_click_channel") == F.lit(E.UNATTRIBUTED_CHANNEL)
    return attribution.agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("first_click_timestamp").isNotNull()).alias("first_click_attributed"),
        F.count_if(F.col("last_click_timestamp").isNotNull()).alias("last_click_attributed"),
        F.count_if(unattributed).alias("unattributed"),
        F.count_if(_is_shift()).alias("channel_shifts"),
        F.coalesce(F.sum(_revenue()), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(_sum_if(unattributed, _revenue()), F.lit(0.0)).alias("unattributed_revenue"),
    )


def channel_shift_matrix(attribution: DataFrame) -> DataFrame:
    """Purchases and revenue per (first-click channel, last-click channel) pair."""
    return attribution.groupBy("first_click_channel", "last_click_channel").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(_revenue()).alias("revenue")
    )


def attribution_health(daily: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Daily unattributed share, its change from the previous purchase date, and a spike flag.

    The previous date comes from a window over the daily mart, which has one row per date,
    so the single-partition window sorts a few hundred rows a year.
    """
    share = F.try_divide(F.col("unattributed_purchases").cast("double"), F.col("total_purchases"))
    x = daily.select("purchase_date", "total_purchases", "unattributed_purchases", share.alias("unattributed_share"))
    prev = F.lag("unattributed_share").over(Window.orderBy("purchase_date"))
    x = x.withColumn("share_change", F.col("unattributed_share") - prev)
    return x.withColumn("spike", F.col("share_change") > F.lit(threshold))


def reconcile_revenue(daily: DataFrame, summary: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Check that the daily mart balances and the channel mart holds the attributed part."""
    d = daily.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("daily_total_revenue"),
        F.coalesce(F.sum("first_click_revenue"), F.lit(0.0)).alias("daily_first_click_revenue"),
        F.coalesce(F.sum("unattributed_revenue"), F.lit(0.0)).alias("daily_unattributed_revenue"),
    )
    s = summary.agg(
        F.coalesce(F.sum("first_click_revenue"), F.lit(0.0)).alias("summary_first_click_revenue"),
        F.coalesce(F.sum("last_click_revenue"), F.lit(0.0)).alias("summary_last_click_revenue"),
    )

    def close(a: Column, b: Column) -> Column:
        scale = F.greatest(F.abs(a), F.abs(b))
        return (F.abs(a - b) <= F.lit(tolerance) * scale) | ((a == F.lit(0.0)) & (b == F.lit(0.0)))

    # Both sides are single-row aggregates, so this cross join pairs one row with one row.
    x = d.crossJoin(s)
    return x.select(
        "*",
        close(F.col("daily_total_revenue"), F.col("daily_first_click_revenue") + F.col("daily_unattributed_revenue")).alias(
            "daily_balanced"
        ),
        (
            close(F.col("summary_first_click_revenue"), F.col("daily_first_click_revenue"))
            & close(F.col("summary_last_click_revenue"), F.col("daily_first_click_revenue"))
        ).alias("summary_balanced"),
    )


def lookback_sweep(credited: DataFrame, lookback_days: Sequence[int] = SWEEP_LOOKBACKS) -> DataFrame:
    """Coverage, channel shifts and attributed revenue for each lookback, from one crediting
    pass that carried one window-start marker per lookback."""
    per_lookback = []
    for i, days in enumerate(lookback_days):
        first, last = F.col(f"_first_{i}"), F.col(f"_last_{i}")
        per_lookback.append(
            F.struct(
                F.lit(days).alias("lookback_days"),
                first.isNotNull().alias("attributed"),
                (first.isNotNull() & (first["channel"] != last["channel"])).alias("shift"),
            )
        )
    x = credited.select(F.explode(F.array(*per_lookback)).alias("l"), F.col("_pay.purchase_revenue").alias("rev"))
    return (
        x.groupBy(F.col("l.lookback_days").alias("lookback_days"))
        .agg(
            F.count(F.lit(1)).alias("total_purchases"),
            F.count_if(F.col("l.attributed")).alias("attributed_purchases"),
            F.count_if(~F.col("l.attributed")).alias("unattributed_purchases"),
            F.count_if(F.col("l.shift")).alias("channel_shift_purchases"),
            _sum_if(F.col("l.attributed"), E.coalesce_zero("rev")).alias("attributed_revenue"),
        )
        .withColumn("lookback_days", F.col("lookback_days").cast("int"))
    )


def time_to_purchase(attribution: DataFrame) -> DataFrame:
    """How long after the credited click purchases happen, per model and channel.

    Over attributed rows (repeats counted): purchases, the mean hours from the click to
    the purchase, and how many fell within 1, 7 and 14 days of the click. Set beside the
    lookback sweep, it shows how much credit a shorter window would drop.
    """
    roles = []
    for label, model in (("First Click", "first_click"), ("Last Click", "last_click")):
        roles.append(
            F.struct(
                F.lit(label).alias("attribution_model"),
                F.col(f"{model}_channel").alias("channel"),
                ((F.unix_micros("purchase_timestamp") - F.unix_micros(f"{model}_timestamp")) / F.lit(3_600_000_000.0)).alias("h"),
            )
        )
    x = attribution.select(F.inline(F.array(*roles))).where(F.col("h").isNotNull())
    return x.groupBy("attribution_model", "channel").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.avg("h").alias("avg_hours_to_purchase"),
        F.count_if(F.col("h") <= F.lit(24.0)).alias("within_1_day"),
        F.count_if(F.col("h") <= F.lit(7 * 24.0)).alias("within_7_days"),
        F.count_if(F.col("h") <= F.lit(14 * 24.0)).alias("within_14_days"),
    )


def _channel_credit(attribution: DataFrame, by: str) -> DataFrame:
    """Purchases and revenue per `by` and channel under both models, 'unattributed' included."""
    roles = [F.struct(F.lit(m).alias("model"), F.col(f"{m}_channel").alias("channel")) for m in ("first_click", "last_click")]
    rows = attribution.select(by, _revenue().alias("revenue"), F.inline(F.array(*roles)))
    is_first, revenue = F.col("model") == F.lit("first_click"), F.col("revenue")
    return rows.groupBy(by, "channel").agg(
        F.count_if(is_first).alias("first_click_purchases"),
        _sum_if(is_first, revenue).alias("first_click_revenue"),
        F.count_if(~is_first).alias("last_click_purchases"),
        _sum_if(~is_first, revenue).alias("last_click_revenue"),
    )


def weekly_channel_report(attribution: DataFrame) -> DataFrame:
    """Both models' purchases and revenue per channel and week, weeks starting on Monday."""
    week = F.date_trunc("week", F.to_date("purchase_date", "yyyyMMdd")).cast("date")
    return _channel_credit(attribution.withColumn("week_start", week), "week_start")


def attribution_by_purchase_number(attribution: DataFrame) -> DataFrame:
    """Channel mix of users' first purchases and of their repeat purchases.

    Takes attribution rows with `user_purchase_number`; shares are percentages of all
    purchases of the kind.
    """
    kind = F.when(F.col("user_purchase_number") == F.lit(1), F.lit("first")).otherwise(F.lit("repeat"))
    mix = _channel_credit(attribution.withColumn("purchase_kind", kind), "purchase_kind")
    whole = Window.partitionBy("purchase_kind")

    def share(model: str) -> Column:
        count = F.col(f"{model}_purchases")
        return (F.lit(100.0) * count / F.sum(count).over(whole)).alias(f"{model}_share")

    first, last = (["first_click_purchases", "first_click_revenue"], ["last_click_purchases", "last_click_revenue"])
    return mix.select("purchase_kind", "channel", *first, share("first_click"), *last, share("last_click"))


#: The columns that each level of the drill-down adds.
DRILL_LEVELS = [[], ["month"], ["channel"], ["source", "medium"], ["campaign"]]


def attribution_drilldown(attribution: DataFrame) -> DataFrame:
    """Both models' purchases and revenue from all purchases down to single campaigns.

    `level` counts from 0, everything, over month, channel, source with medium, to campaign;
    columns finer than a row's level are NULL. Unattributed purchases are a channel of their
    own. One pass adds up all levels; an empty table gives no rows.
    """
    fields = ["channel", "source", "medium", "campaign"]

    def credit(model: str) -> Column:
        return F.struct(F.lit(model).alias("model"), *[F.col(f"{model}_{c}").alias(c) for c in fields])

    rows = attribution.select(
        F.substring("purchase_date", 1, 6).alias("month"),
        F.coalesce("purchase_revenue", F.lit(0.0)).alias("revenue"),
        F.explode(F.array(credit("first_click"), credit("last_click"))).alias("credit"),
    ).select("month", "revenue", "credit.*")
    sets = [[F.col(c) for names in DRILL_LEVELS[: k + 1] for c in names] for k in range(len(DRILL_LEVELS))]
    measures = []
    for model in ("first_click", "last_click"):
        own = F.col("model") == F.lit(model)
        measures.append(F.count_if(own).alias(f"{model}_purchases"))
        measures.append(F.sum(F.when(own, F.col("revenue")).otherwise(0.0)).alias(f"{model}_revenue"))
    summed = rows.groupingSets(sets, *sets[-1]).agg(F.grouping_id().alias("finer"), *measures)
    level = F.lit(None).cast("int")
    for k, columns in enumerate(sets):
        level = F.when(F.col("finer") == F.lit((1 << len(sets[-1]) - len(columns)) - 1), k).otherwise(level)
    return summed.select(level.alias("level"), "month", *fields, *[f"{m}_{x}" for m in ("first_click", "last_click") for x in ("purchases", "revenue")])
