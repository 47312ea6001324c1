"""Credit from whole journeys: shares for every touch of a purchase, and what a channel's
removal would cost.

Touches at the same instant and sequence are ordered by channel name in both.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions import expressions as E
from clickcredit.operators import timeline
from clickcredit.plans import attribution as A
from clickcredit.plans import events as ev

#: Order of candidates within a session, for `events.touchpoints`.
BY_CHANNEL = ["event_timestamp", "event_bundle_sequence_id", "channel", "source", "medium", "campaign", "event_date"]
MODELS = ("linear", "position", "decay")
HALF_LIFE_DAYS = 7
#: Decaying weights are relative to 2020-01-01; with a half-life of a week, a double holds
#: them for touches up to 19 years away from it.
WEIGHT_ORIGIN_MICROS = 1_577_836_800_000_000
BUCKET_MICROS = ev.DEFAULT_BUCKET_SECONDS * 1_000_000


def multi_touch_attribution(
    purchases: DataFrame,
    touchpoints: DataFrame,
    lookback_days: float = A.DEFAULT_LOOKBACK_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Purchases and revenue per channel, shared among all touches in the lookback.

    `linear` gives each touch the same share; `position` gives 40% each to the earliest and
    the latest and splits the rest among the others; `decay` halves a touch's weight with
    every half-life before the purchase. Purchases without a touch go to 'unattributed'.

    No pairs of purchases and touches are formed: the touches in a window are the running
    sums of each channel at the purchase less those at the window's start.
    """
    lookback, half_life = (round(days * E.MICROS_PER_DAY) for days in (lookback_days, half_life_days))
    touches = touchpoints.where(F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("_uk"),
        E.micros("event_timestamp").alias("_t"),
        F.struct(E.micros("event_timestamp").alias("t"), F.col("event_bundle_sequence_id").alias("seq"), "channel").alias("_touch"),
    )
    bought = purchases.groupBy(F.col("user_pseudo_id").alias("_uk"), E.micros("event_timestamp").alias("_p")).agg(
        F.count(F.lit(1)).alias("_purchases"), E.coalesce_zero(F.sum("purchase_revenue")).alias("_revenue")
    )
    markers = bought.withColumn("_back", F.explode(F.array(F.lit(0).cast("long"), F.lit(lookback).cast("long"))))
    markers = markers.withColumn("_t", F.col("_p") - F.col("_back"))
    rows = touches.unionByName(markers, allowMissingColumns=True).withColumn("_b", E.time_bucket("_t", BUCKET_MICROS))

    halvings = (F.col("_touch.t") - F.lit(WEIGHT_ORIGIN_MICROS)) / F.lit(half_life)
    weight = F.pow(F.lit(2.0), F.greatest(F.lit(-1000.0), F.least(F.lit(1000.0), halvings)))
    sums = {}
    for k, channel in enumerate(E.CHANNELS):
        of_channel = F.col("_touch.channel") == F.lit(channel)
        sums |= {f"_n{k}": F.when(of_channel, 1), f"_w{k}": F.when(of_channel, weight)}
    picked = timeline.asof_extremes(
        rows, ["_uk"], "_b", "_t", latest_before={"_latest": "_touch"}, earliest_from={"_earliest": "_touch"}, sum_before=sums
    ).where(F.col("_p").isNotNull())

    at_purchase = F.col("_back") == F.lit(0)
    windows = picked.groupBy("_uk", "_p").agg(
        F.max("_purchases").alias("_purchases"),
        F.max("_revenue").alias("_revenue"),
        F.max(F.when(at_purchase, F.col("_latest.channel"))).alias("_latest"),
        F.max(F.when(~at_purchase, F.col("_earliest.channel"))).alias("_earliest"),
        *[(F.max(F.when(at_purchase, F.col(s))) - F.max(F.when(~at_purchase, F.col(s)))).alias(s) for s in sums],
    )
    touched = sum((F.col(f"_n{k}") for k in range(len(E.CHANNELS))), F.lit(0))
    weights = sum((F.when(F.col(f"_n{k}") > 0, F.col(f"_w{k}")).otherwise(0.0) for k in range(len(E.CHANNELS))), F.lit(0.0))
    windows = windows.withColumn("_n", touched).withColumn("_w", weights)

    shares = [F.struct(F.lit(E.UNATTRIBUTED_CHANNEL).alias("channel"), *[(F.col("_n") == 0).cast("double").alias(m) for m in MODELS])]
    for k, channel in enumerate(E.CHANNELS):
        n, some = F.col(f"_n{k}"), F.col(f"_n{k}") > 0
        ends = (F.col("_earliest") == F.lit(channel)).cast("int") + (F.col("_latest") == F.lit(channel)).cast("int")
        position = F.when(F.col("_n") <= 2, ends * 0.5).otherwise(ends * 0.4 + (n - ends) * 0.2 / (F.col("_n") - 2))
        by_model = (n / F.col("_n"), position, F.col(f"_w{k}") / F.col("_w"))
        shares.append(F.struct(F.lit(channel).alias("channel"), *[F.when(some, x).otherwise(0.0).alias(m) for m, x in zip(MODELS, by_model)]))
    credited = windows.select("_purchases", "_revenue", F.inline(F.array(*shares))).where(F.col("linear") > 0)
    totals = [
        F.sum(F.col(model) * F.col(f"_{measure}")).alias(f"{model}_{measure}") for model in MODELS for measure in ("purchases", "revenue")
    ]
    return credited.groupBy("channel").agg(*totals)


def journey_steps(purchases: DataFrame, candidates: DataFrame, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """How often journeys step from one channel to the next: (origin, target, steps).

    A journey is a run of a user's touches with no purchase and no gap above the lookback
    between them. A NULL origin is a journey's start, and a NULL target its purchase.
    """
    touches = candidates.select(
        "user_pseudo_id", E.micros("event_timestamp").alias("t"), F.lit(1).alias("touch"), F.col("event_bundle_sequence_id").alias("seq"), "channel"
    )
    bought = purchases.select("user_pseudo_id", E.micros("event_timestamp").alias("t"), F.lit(0).alias("touch"))
    rows = touches.unionByName(bought, allowMissingColumns=True).where(F.col("user_pseudo_id").isNotNull())
    rows = rows.withColumn("_b", E.time_bucket("t", BUCKET_MICROS))
    rows = timeline.previous_row(rows, ["user_pseudo_id"], "_b", ["t", "touch", "seq", "channel"], "before")
    in_time = F.col("t") - F.col("before.t") <= F.lit(round(lookback_days * E.MICROS_PER_DAY))
    steps = rows.select(F.when(in_time, F.col("before.channel")).alias("origin"), F.col("channel").alias("target"))
    return steps.where("origin is not null or target is not null").groupBy("origin", "target").agg(F.count(F.lit(1)).alias("steps"))


def channel_removal_effect(purchases: DataFrame, candidates: DataFrame, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per channel of any journey: the share of conversions lost without it, and its credit.

    Journeys form a Markov chain from their start through channels to a purchase or nowhere.
    A channel's effect is how much the chance of a purchase falls when each step into it
    leads nowhere; converted journeys are shared out in proportion. The chain has a state per
    channel, so it is solved on the driver.
    """
    steps = {(r["origin"], r["target"]): r["steps"] for r in journey_steps(purchases, candidates, lookback_days).collect()}
    channels = sorted({target for _, target in steps if target is not None})
    count = lambda origin, target: float(steps.get((origin, target), 0))
    visits = np.array([sum(n for (_, target), n in steps.items() if target == c) for c in channels], float)
    begin = np.array([count(None, c) for c in channels])
    moves = np.array([[count(a, b) for b in channels] for a in channels]).reshape(len(channels), len(channels)) / visits[:, None]
    bought = np.array([count(c, None) for c in channels]) / visits

    def conversions(kept: np.ndarray) -> float:
        """Journeys that convert when only these channels lead on."""
        inner = moves[np.ix_(kept, kept)]
        return float(begin[kept] @ np.linalg.solve(np.eye(len(kept)) - inner, bought[kept]))

    everyone = np.arange(len(channels))
    converted = sum(n for (_, target), n in steps.items() if target is None)
    effects = [1 - conversions(np.delete(everyone, k)) / conversions(everyone) if converted else 0.0 for k in everyone]
    rows = [(c, effect, converted * effect / sum(effects) if converted else 0.0) for c, effect in zip(channels, effects)]
    return purchases.sparkSession.createDataFrame(rows, "channel string, removal_effect double, credited_purchases double")


def journeys_taken(purchases: DataFrame, candidates: DataFrame, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """One row per journey (as in `journey_steps`): user_pseudo_id, number, channels, first, bought, revenue.

    `channels` has each run of equal channels once, so it is as long as the journey's channel
    changes. `first` and `bought` are epoch microseconds; a lost journey has no `bought`.
    """
    touches = candidates.select(
        "user_pseudo_id", E.micros("event_timestamp").alias("t"), F.struct(F.col("event_bundle_sequence_id").alias("seq"), "channel").alias("touch")
    )
    bought = purchases.select(
        "user_pseudo_id", E.micros("event_timestamp").alias("t"), F.lit(True).alias("buys"), E.coalesce_zero("purchase_revenue").alias("revenue")
    )
    rows = touches.unionByName(bought, allowMissingColumns=True).where(F.col("user_pseudo_id").isNotNull())
    instants = rows.groupBy("user_pseudo_id", "t").agg(
        F.transform(F.sort_array(F.collect_set("touch")), lambda touch: touch["channel"]).alias("all"),
        F.coalesce(F.max("buys"), F.lit(False)).alias("buys"),
        F.max("revenue").alias("revenue"),
    )
    changes = F.filter("all", lambda channel, k: (k == 0) | (channel != F.get("all", k - 1)))
    instants = instants.withColumn("channels", changes).drop("all").withColumn("_b", E.time_bucket("t", BUCKET_MICROS))
    instants = timeline.previous_row(instants, ["user_pseudo_id"], "_b", ["t", "channels"], "before")

    # A purchase ends the journey before it, and touches of its instant begin the next one.
    touched = F.size("channels") > 0
    in_time = F.coalesce((F.size("before.channels") > 0) & (F.col("t") - F.col("before.t") <= F.lit(round(lookback_days * E.MICROS_PER_DAY))), F.lit(False))
    goes_on = in_time & ~F.col("buys")
    instants = instants.withColumn("begins", (touched & ~goes_on).cast("long")).withColumn("ends", F.col("buys") & in_time)
    repeats = goes_on & (F.get("channels", F.lit(0)) == F.element_at("before.channels", -1))
    instants = instants.withColumn("added", F.when(repeats, F.slice("channels", 2, F.greatest(F.size("channels"), F.lit(1)))).otherwise(F.col("channels")))
    instants = timeline.asof_extremes(instants, ["user_pseudo_id"], "_b", "t", {}, {}, shuffle=False, sum_before={"begun": "begins"})

    def part(number, first, step, bought, revenue):
        return F.struct(
            number.alias("number"), first.cast("long").alias("first"), step.alias("step"), bought.cast("long").alias("bought"), revenue.cast("double").alias("revenue")
        )

    nothing, step = F.lit(None), F.when(F.size("added") > 0, F.struct("t", "added"))
    touch = F.when(touched, part(F.col("begun") + F.col("begins"), F.col("t"), step, nothing, nothing))
    purchase = F.when(F.col("ends"), part(F.col("begun"), nothing, F.when(F.lit(False), F.struct("t", "added")), F.col("t"), F.col("revenue")))
    parts = instants.select("user_pseudo_id", F.inline(F.array_compact(F.array(touch, purchase))))
    return parts.groupBy("user_pseudo_id", "number").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list("step")), lambda step: step["added"])).alias("channels"),
        *[F.max(c).alias(c) if c != "first" else F.min(c).alias(c) for c in ("first", "bought", "revenue")],
    )


def journey_paths(purchases: DataFrame, candidates: DataFrame, lookback_days: float = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per channel path: how many journeys took it, how many of them led to a purchase, what
    these earned and how many days they took on average (NULL without any)."""
    journeys = journeys_taken(purchases, candidates, lookback_days).withColumn("path", F.array_join("channels", " > "))
    paths = journeys.groupBy("path").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count("bought").alias("converted"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.avg((F.col("bought") - F.col("first")) / F.lit(E.MICROS_PER_DAY)).alias("average_days"),
    )
    return paths.select("path", "journeys", "converted", (F.col("converted") / F.col("journeys")).alias("conversion_rate"), "revenue", "average_days")
