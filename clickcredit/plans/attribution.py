"""Crediting purchases to marketing touchpoints: first click and last non-direct click.

A purchase at time p may be credited to touchpoints of the same (non-NULL) user with
p - lookback <= t < p. First click is the earliest such touch (time, then sequence with
NULL first); last click is the latest non-direct one (time, then sequence with NULL last),
or the latest direct one when every eligible touch is direct.

The crediting never forms purchase x touchpoint pairs. Purchases and touchpoints are laid
on one per-user timeline partitioned by (user, hour): each purchase contributes a marker
at p and one at p - lookback. A running max before the purchase marker gives the latest
touch and the latest non-direct touch; a running min from the window-start marker gives
the earliest touch; hour summaries carry both across hour boundaries
(`operators.timeline.asof_extremes`). `attribute_events` reads the export once and runs
the session run-collapse inside the same partitions, so the whole build shuffles the
large input once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions import expressions as E
from clickcredit.operators import timeline
from clickcredit.plans import events as ev

DEFAULT_LOOKBACK_DAYS = 14

PURCHASE_PAYLOAD = [
    "purchase_event_id",
    "purchase_date",
    "purchase_timestamp",
    "user_pseudo_id",
    "purchase_session_id",
    "transaction_id",
    "purchase_revenue",
    "total_item_quantity",
]

CLICK_FIELDS = ["source", "medium", "campaign", "channel", "timestamp"]

ATTRIBUTION_COLUMNS = [
    *PURCHASE_PAYLOAD,
    *[f"first_click_{f}" for f in CLICK_FIELDS],
    *[f"last_click_{f}" for f in CLICK_FIELDS],
]

PAIR_COLUMNS = [
    *PURCHASE_PAYLOAD,
    "touchpoint_id",
    "touchpoint_session_id",
    "touchpoint_timestamp",
    "event_bundle_sequence_id",
    "source",
    "medium",
    "campaign",
    "channel",
]

_KIND_TOUCH, _KIND_PURCHASE, _KIND_START = 0, 1, 2


def _lookback_micros(days: int | float) -> int:
    return int(round(days * E.MICROS_PER_DAY))


#: What decides between touches of one time and sequence, NULL first.
TIES = ("source", "medium", "campaign", "channel")


def _touch_struct(t: str, seq: str, date: str, session: str, ties: Sequence[str] = TIES) -> Column:
    """A touchpoint as a struct ordered by time, sequence (NULL first), then payload."""
    return F.struct(
        F.col(t).alias("t"),
        F.col(seq).alias("seq"),
        *[F.col(c).alias(c) for c in ties],
        F.col(date).alias("date"),
        F.col(session).alias("session"),
    )


def _probe_kinds(is_purchase: Column, has_user: Column, lookbacks: Sequence[int]) -> Column:
    """Timeline rows to emit for one input row: (kind, time) pairs.

    A touch row emits itself; a purchase emits a marker at p and, when it has a user, one
    window-start marker per lookback at p - lookback.
    """
    t = F.col("_ts")
    touch = F.array(F.struct(F.lit(_KIND_TOUCH).alias("k"), t.alias("t")))
    markers = [F.struct(F.lit(_KIND_PURCHASE).alias("k"), t.alias("t"))]
    starts = [F.struct(F.lit(_KIND_START + i).alias("k"), (t - F.lit(lb)).alias("t")) for i, lb in enumerate(lookbacks)]
    purchase = F.when(has_user, F.array(*markers, *starts)).otherwise(F.array(*markers))
    return F.when(is_purchase, purchase).otherwise(touch)


def _credit(x: DataFrame, lookbacks: Sequence[int], shuffle: bool, count_pairs: bool = False) -> DataFrame:
    """Pick first and last click for every purchase row of a prepared timeline.

    `x` holds rows of kind touch (with `_tp`/`_nd` structs), purchase (with payload) and
    window start, keyed by `_uk` and bucketed by `_b` over time `_t`, plus `_p`, the
    purchase time of marker rows. Returns the purchase rows with `_first_i`/`_last_i`,
    plus `_la`/`_ln`, the latest touch and latest non-direct touch before the purchase at
    any distance. With `count_pairs`, `_pairs_i` is the number of eligible touches,
    counted from running touch counts without forming pairs.
    """
    picked = timeline.asof_extremes(
        x,
        keys=["_uk"],
        bucket="_b",
        time="_t",
        latest_before={"_la": "_tp", "_ln": "_nd"},
        earliest_from={"_ef": "_tp"},
        shuffle=shuffle,
        sum_before={"_cb": F.when(F.col("_tp").isNotNull(), 1)} if count_pairs else None,
    )
    markers = picked.where(F.col("_kind") >= F.lit(_KIND_PURCHASE))
    cols = []
    for i, lb in enumerate(lookbacks):
        start = F.col("_p") - F.lit(lb)
        last = F.when(F.col("_ln.t") >= start, F.col("_ln")).when(F.col("_la.t") >= start, F.col("_la"))
        first = F.when((F.col("_kind") == F.lit(_KIND_START + i)) & (F.col("_ef.t") < F.col("_p")), F.col("_ef"))
        cols += [last.alias(f"_last_{i}"), first.alias(f"_first_{i}")]
        if count_pairs:
            before_start = F.when(F.col("_kind") == F.lit(_KIND_START + i), F.col("_cb"))
            cols += [before_start.alias(f"_cs_{i}")]
    if count_pairs:
        cols += [F.when(F.col("_kind") == F.lit(_KIND_PURCHASE), F.col("_cb")).alias("_cp")]
    markers = markers.select("_uk", "_p", "_kind", "_pay", "_la", "_ln", *cols)
    # Bring each window-start result to its purchase rows: one exchange of marker rows by
    # (user, purchase time), no join and no second pass over the timeline.
    same_purchase = Window.partitionBy("_uk", "_p")
    pair_counts = []
    if count_pairs:
        pair_counts = [
            (F.col("_cp") - F.coalesce(F.max(f"_cs_{i}").over(same_purchase), F.col("_cp"))).alias(f"_pairs_{i}")
            for i in range(len(lookbacks))
        ]
    markers = markers.select(
        "_uk",
        "_p",
        "_kind",
        "_pay",
        "_la",
        "_ln",
        *[F.col(f"_last_{i}") for i in range(len(lookbacks))],
        *[F.max(f"_first_{i}").over(same_purchase).alias(f"_first_{i}") for i in range(len(lookbacks))],
        *pair_counts,
    )
    return markers.where(F.col("_kind") == F.lit(_KIND_PURCHASE))


def journey_rows(raw: DataFrame) -> DataFrame:
    """All that crediting needs of an export: its purchases and tagged page views, parameters looked up."""
    tags = E.traffic_tags()
    rows = raw.where(F.col("event_name").isin(ev.PURCHASE_EVENT, ev.PAGE_VIEW_EVENT)).select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "event_bundle_sequence_id",
        E.session_id().alias("ga_session_id"),
        tags["source"].alias("source"),
        tags["medium"].alias("medium"),
        tags["campaign"].alias("campaign"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
    )
    is_candidate = (
        (F.col("event_name") == F.lit(ev.PAGE_VIEW_EVENT))
        & F.col("user_pseudo_id").isNotNull()
        & F.col("ga_session_id").isNotNull()
        & (F.col("source").isNotNull() | F.col("medium").isNotNull() | F.col("campaign").isNotNull())
    )
    return rows.where((F.col("event_name") == F.lit(ev.PURCHASE_EVENT)) | is_candidate)


def attribute_events(
    raw: DataFrame,
    lookback_days: Sequence[float] = (DEFAULT_LOOKBACK_DAYS,),
    bucket_seconds: int = ev.DEFAULT_BUCKET_SECONDS,
    rules=E.CHANNEL_RULES,
    count_pairs: bool = False,
) -> DataFrame:
    """Purchase rows of a raw export with first/last click structs for each lookback."""
    return credit_journeys(journey_rows(raw), lookback_days, bucket_seconds, rules, count_pairs)


def credit_journeys(
    journeys: DataFrame,
    lookback_days: Sequence[float] = (DEFAULT_LOOKBACK_DAYS,),
    bucket_seconds: int = ev.DEFAULT_BUCKET_SECONDS,
    rules=E.CHANNEL_RULES,
    count_pairs: bool = False,
    within: Sequence[str] = (),
    ties: Sequence[str] = TIES,
) -> DataFrame:
    """The purchases among `journey_rows` with first/last click structs for each lookback.

    Rows that differ in a column of `within` never credit each other; purchases keep these.

    One read of the rows feeds one exchange by (user, hour). Candidates are collapsed
    into touchpoints (same rules as `events.touchpoints`) and credited inside the same
    partitions; only the small window-start results move again.
    """
    lookbacks = [_lookback_micros(d) for d in lookback_days]
    bucket_micros = bucket_seconds * 1_000_000
    base = journeys.withColumnRenamed("event_timestamp", "_ts")
    is_purchase = F.col("event_name") == F.lit(ev.PURCHASE_EVENT)
    rows = base.withColumn("_probe", F.explode(_probe_kinds(is_purchase, F.col("user_pseudo_id").isNotNull(), lookbacks)))
    rows = rows.select(
        "*",
        F.col("_probe.k").alias("_kind"),
        F.col("_probe.t").alias("_t"),
        F.concat_ws("|", *within, _user_key("user_pseudo_id", "_ts")).alias("_uk"),
        F.coalesce(E.time_bucket(F.col("_probe.t"), bucket_micros), F.lit(0)).alias("_b"),
        F.when(is_purchase, F.col("_ts")).alias("_p"),
        F.when(~is_purchase, E.channel("source", "medium", rules)).alias("channel"),
    ).drop("_probe")
    rows = timeline.shuffled_once(rows, "_uk", "_b")

    marked = _mark_touch_runs(rows, ties)

    is_touch = (F.col("_kind") == F.lit(_KIND_TOUCH)) & F.col("_start")
    tp = _touch_struct("_ts", "event_bundle_sequence_id", "event_date", "ga_session_id", ties)
    x = marked.select(
        "_uk",
        "_b",
        "_t",
        "_kind",
        "_p",
        F.when(is_touch, tp).alias("_tp"),
        F.when(is_touch & (F.col("channel") != F.lit(E.DIRECT_CHANNEL)), tp).alias("_nd"),
        F.when(F.col("_kind") == F.lit(_KIND_PURCHASE), F.struct(*_payload_from_raw(), *within)).alias("_pay"),
    )
    # The collapsed timeline feeds both the in-bucket windows and the bucket summaries.
    return _credit(x, lookbacks, shuffle=False, count_pairs=count_pairs)


def _user_key(user: str, time: str) -> Column:
    """The user as a key that is never NULL, so that joins on it filter no rows before the shuffle.

    Purchases without a user earn no credit; they are spread by their time.
    """
    return F.coalesce(F.concat(F.lit("u"), user), F.xxhash64(time).cast("string"))


def _mark_touch_runs(rows: DataFrame, ties: Sequence[str]) -> DataFrame:
    rows = rows.withColumn("_session", F.coalesce("ga_session_id", F.lit(0)))  # touches always have one
    return timeline.mark_run_starts(
        rows.withColumn("_is_touch", F.col("_kind") == F.lit(_KIND_TOUCH)),
        keys=["_uk", "_session"],
        bucket="_b",
        order=["_ts", "event_bundle_sequence_id", *ties, "event_date"],
        value="channel",
        flag="_start",
        active="_is_touch",
        shuffle=False,
    )


def _payload_from_raw() -> list[Column]:
    ts = F.timestamp_micros("_ts")
    return [
        E.event_key("user_pseudo_id", ts, "event_bundle_sequence_id").alias("purchase_event_id"),
        F.col("event_date").alias("purchase_date"),
        ts.alias("purchase_timestamp"),
        F.col("user_pseudo_id").alias("user_pseudo_id"),
        F.col("ga_session_id").alias("purchase_session_id"),
        F.col("transaction_id").alias("transaction_id"),
        F.col("purchase_revenue").alias("purchase_revenue"),
        F.col("total_item_quantity").alias("total_item_quantity"),
    ]


def attribute(
    purchases: DataFrame,
    touchpoints: DataFrame,
    lookback_days: Sequence[float] = (DEFAULT_LOOKBACK_DAYS,),
    bucket_seconds: int = ev.DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Purchase rows (columns of `events.purchase_events`) credited from given touchpoints.

    The general form behind `attribute_events`, for purchase sets other than the raw
    purchase events (deduplicated purchases, streamed events).
    """
    lookbacks = [_lookback_micros(d) for d in lookback_days]
    bucket_micros = bucket_seconds * 1_000_000
    tp = touchpoints.where(F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("_uk"),
        E.micros("event_timestamp").alias("_ts"),
        "event_bundle_sequence_id",
        "event_date",
        "ga_session_id",
        "source",
        "medium",
        "campaign",
        "channel",
    )
    touch_struct = _touch_struct("_ts", "event_bundle_sequence_id", "event_date", "ga_session_id")
    touches = tp.select(
        "_uk",
        F.col("_ts").alias("_t"),
        F.lit(_KIND_TOUCH).alias("_kind"),
        F.lit(None).cast("long").alias("_p"),
        touch_struct.alias("_tp"),
        F.when(F.col("channel") != F.lit(E.DIRECT_CHANNEL), touch_struct).alias("_nd"),
    )
    p = purchases.select(
        F.col("user_pseudo_id").alias("_uk"),
        E.micros("event_timestamp").alias("_ts"),
        F.struct(
            "purchase_event_id",
            F.col("event_date").alias("purchase_date"),
            F.col("event_timestamp").alias("purchase_timestamp"),
            "user_pseudo_id",
            F.col("ga_session_id").alias("purchase_session_id"),
            "transaction_id",
            "purchase_revenue",
            "total_item_quantity",
            "user_purchase_number",
        ).alias("_pay"),
    )
    p = p.withColumn("_probe", F.explode(_probe_kinds(F.lit(True), F.col("_uk").isNotNull(), lookbacks)))
    markers = p.select(
        "_uk",
        F.col("_probe.t").alias("_t"),
        F.col("_probe.k").alias("_kind"),
        F.col("_ts").alias("_p"),
        F.when(F.col("_probe.k") == F.lit(_KIND_PURCHASE), F.col("_pay")).alias("_pay"),
    )
    x = touches.unionByName(markers, allowMissingColumns=True).withColumn("_b", E.time_bucket(F.col("_t"), bucket_micros))
    return _credit(x.repartition("_uk", "_b"), lookbacks, shuffle=False)


def finish(credited: DataFrame, index: int = 0, also: Sequence[str] = ()) -> DataFrame:
    """The eighteen attribution columns for one lookback, sentinels filled in, and those
    that `also` names of the purchase.

    Without a winner the channel is 'unattributed', the time NULL and source, medium and
    campaign '(unattributed)'; each is defaulted on its own, so an attributed row may show
    '(unattributed)' beside a real channel.
    """
    out = [F.col(f"_pay.{c}").alias(c) for c in PURCHASE_PAYLOAD]
    for model, col in (("first_click", f"_first_{index}"), ("last_click", f"_last_{index}")):
        w = F.col(col)
        tag = F.lit(E.UNATTRIBUTED_TAG)
        out += [
            F.coalesce(w["source"], tag).alias(f"{model}_source"),
            F.coalesce(w["medium"], tag).alias(f"{model}_medium"),
            F.coalesce(w["campaign"], tag).alias(f"{model}_campaign"),
            F.coalesce(w["channel"], F.lit(E.UNATTRIBUTED_CHANNEL)).alias(f"{model}_channel"),
            F.timestamp_micros(w["t"]).alias(f"{model}_timestamp"),
        ]
    return credited.select(*out, *[F.col(f"_pay.{c}").alias(c) for c in also])


def purchase_attribution_from_raw(
    raw: DataFrame, lookback_days: float = DEFAULT_LOOKBACK_DAYS, bucket_seconds: int = ev.DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Every purchase row of the export with both credits or the unattributed sentinels."""
    return finish(attribute_events(raw, [lookback_days], bucket_seconds))


def purchase_attribution(
    purchases: DataFrame,
    touchpoints: DataFrame,
    lookback_days: float = DEFAULT_LOOKBACK_DAYS,
    bucket_seconds: int = ev.DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every given purchase row credited from the given touchpoints (see `finish`)."""
    return finish(attribute(purchases, touchpoints, [lookback_days], bucket_seconds))


def click_winners(credited: DataFrame, model: str, index: int = 0) -> DataFrame:
    """One row per purchase id that has an eligible touch: that model's winner, tags as they are."""
    w = F.col(f"_{'first' if model == 'first_click' else 'last'}_{index}")
    rows = credited.where(w.isNotNull()).select(
        F.col("_pay.purchase_event_id").alias("purchase_event_id"),
        w["source"].alias(f"{model}_source"),
        w["medium"].alias(f"{model}_medium"),
        w["campaign"].alias(f"{model}_campaign"),
        w["channel"].alias(f"{model}_channel"),
        F.timestamp_micros(w["t"]).alias(f"{model}_timestamp"),
    )
    # Copies of one purchase id share their user and time, hence their winner.
    return rows.dropDuplicates(["purchase_event_id"])


def eligible_touchpoints(
    purchases: DataFrame,
    touchpoints: DataFrame,
    lookback_days: float = DEFAULT_LOOKBACK_DAYS,
    bucket_seconds: int = 86_400,
    purchase_also: Sequence[str] = (),
    touch_also: Sequence[str] = (),
) -> DataFrame:
    """Every purchase row paired with each eligible touchpoint of its user; a purchase with
    none gives one row with NULL touch columns. Repeated purchase rows each pair. Columns
    that `purchase_also` and `touch_also` name of either side come last.

    Pairs come from an equi-join on (user, day bucket) plus the range condition, so no pair
    outside the window is ever formed. Unmatched purchases are those whose (user, time)
    has no pair, found with an anti join against the distinct matched (user, time) keys.
    """
    lb = _lookback_micros(lookback_days)
    p = purchases.where(F.col("user_pseudo_id").isNotNull()).select(
        *_purchase_payload_cols(purchases), *purchase_also, E.micros("event_timestamp").alias("_pt")
    )
    t = touchpoints.where(F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("_tu"),
        "touchpoint_id",
        F.col("ga_session_id").alias("touchpoint_session_id"),
        F.col("event_timestamp").alias("touchpoint_timestamp"),
        "event_bundle_sequence_id",
        "source",
        "medium",
        "campaign",
        "channel",
        *touch_also,
        E.micros("event_timestamp").alias("_tt"),
    )
    p = p.withColumn("_tu", F.col("user_pseudo_id"))
    pairs = timeline.lookback_pairs(p, t, ["_tu"], "_pt", "_tt", lb, bucket_seconds * 1_000_000)
    # Whether a purchase has an eligible touch depends only on its user and time.
    matched = pairs.select(F.col("user_pseudo_id").alias("_mu"), F.col("_pt").alias("_mt")).distinct()
    all_p = purchases.select(*_purchase_payload_cols(purchases), *purchase_also, E.micros("event_timestamp").alias("_pt"))
    unmatched = all_p.join(
        matched, on=(all_p["user_pseudo_id"] == matched["_mu"]) & (all_p["_pt"] == matched["_mt"]), how="left_anti"
    ).select(
        *PURCHASE_PAYLOAD,
        *[F.lit(None).cast(t.schema[c].dataType).alias(c) for c in PAIR_COLUMNS[len(PURCHASE_PAYLOAD) :]],
        *purchase_also,
        *[F.lit(None).cast(t.schema[c].dataType).alias(c) for c in touch_also],
    )
    return pairs.select(*PAIR_COLUMNS, *purchase_also, *touch_also).unionByName(unmatched)


def _purchase_payload_cols(purchases: DataFrame) -> list[Column]:
    return [
        F.col("purchase_event_id"),
        F.col("event_date").alias("purchase_date"),
        F.col("event_timestamp").alias("purchase_timestamp"),
        F.col("user_pseudo_id"),
        F.col("ga_session_id").alias("purchase_session_id"),
        F.col("transaction_id"),
        F.col("purchase_revenue"),
        F.col("total_item_quantity"),
    ]


def ranked_touchpoints(
    purchases: DataFrame,
    touchpoints: DataFrame,
    lookback_days: float = DEFAULT_LOOKBACK_DAYS,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Matched pairs with first-click, chronological-last-click and last-click ranks.

    Ranks number from 1 within a purchase id, so copies of a repeated purchase share one
    numbering. First click orders by time then sequence ascending (NULL first);
    chronological last click is its reverse; last click puts every non-direct pair before
    the direct ones, then latest first.

    A touch has the same place among its user's touches in all its pairs. So touches are
    counted before pairing, and a pair's ranks are differences between the counts at its
    touch and at both ends of its purchase's window. Pairs, which outgrow the events where a
    user has many purchases, are never sorted or moved.
    """
    purchases, touchpoints = _count_touches(purchases, touchpoints, _lookback_micros(lookback_days), bucket_seconds)
    pairs = eligible_touchpoints(
        purchases,
        touchpoints,
        lookback_days,
        bucket_seconds,
        purchase_also=["_copy", "_copies", "_start", "_start_nd", "_end", "_end_nd"],
        touch_also=["_nth", "_nth_nd"],
    ).where(F.col("touchpoint_id").isNotNull())

    def pairs_up_to(nth: Column, before: Column) -> Column:
        """Pairs of the purchase id up to this one, where its touch is the `nth` and `before` lie before the window."""
        return (nth - before - F.lit(1)) * F.col("_copies") + F.col("_copy")

    n = (F.col("_end") - F.col("_start")) * F.col("_copies")
    n_nd = (F.col("_end_nd") - F.col("_start_nd")) * F.col("_copies")
    first = pairs_up_to(F.col("_nth"), F.col("_start"))
    first_nd = pairs_up_to(F.col("_nth_nd"), F.col("_start_nd"))
    first_direct = pairs_up_to(F.col("_nth") - F.col("_nth_nd"), F.col("_start") - F.col("_start_nd"))
    last = F.when(F.col("channel") == F.lit(E.DIRECT_CHANNEL), n - first_direct).otherwise(n_nd - first_nd)
    return pairs.select(
        *PAIR_COLUMNS,
        first.alias("first_click_rank"),
        (n - first + F.lit(1)).alias("chronological_last_click_rank"),
        (last + F.lit(1)).alias("last_click_rank"),
    )


def _count_touches(
    purchases: DataFrame, touchpoints: DataFrame, lookback_micros: int, bucket_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Purchases and touchpoints that have a user and an id, with running counts of the user's touches.

    Touchpoints get `_nth`, their place among all touches of the user, and `_nth_nd`, the
    non-direct touches up to them. Purchases get the touches before their window (`_start`,
    `_start_nd`) and before themselves (`_end`, `_end_nd`), and their place among the
    `_copies` of their id (`_copy`).
    """
    p = purchases.where(F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("_uk"), E.micros("event_timestamp").alias("_p"), F.struct(*purchases.columns).alias("_pay")
    )
    # Each purchase is laid on the timeline twice, and only its end carries its columns.
    times = F.array(F.struct((F.col("_p") - F.lit(lookback_micros)).alias("t")), F.struct(F.col("_p").alias("t")))
    markers = p.select("*", F.posexplode(times).alias("_side", "_at")).select(
        "_uk", F.col("_at.t").alias("_t"), "_p", F.when(F.col("_side") == F.lit(1), F.col("_pay")).alias("_pay")
    )
    touches = touchpoints.where(F.col("user_pseudo_id").isNotNull() & F.col("touchpoint_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("_uk"), E.micros("event_timestamp").alias("_t"), F.struct(*touchpoints.columns).alias("_touch")
    )
    x = touches.unionByName(markers, allowMissingColumns=True)
    x = x.withColumn("_b", F.coalesce(E.time_bucket("_t", bucket_seconds * 1_000_000), F.lit(0)))
    is_touch = F.col("_touch").isNotNull()
    tie_breaks = ["event_bundle_sequence_id", "source", "medium", "campaign", "ga_session_id"]
    x = timeline.running_sums(
        timeline.shuffled_once(x, "_uk", "_b"),
        keys=["_uk"],
        bucket="_b",
        # A purchase comes before the touches of its time, which its window leaves out at its end and takes in at its start.
        order=["_t", is_touch, *[F.col(f"_touch.{c}") for c in tie_breaks]],
        sums={
            "_n": is_touch.cast("long"),
            "_n_nd": F.when(is_touch & (F.col("_touch.channel") != F.lit(E.DIRECT_CHANNEL)), 1).otherwise(0),
        },
        shuffle=False,
    )
    same_purchase = Window.partitionBy("_uk", "_p")
    same_id = Window.partitionBy("_uk", "_p", "_pay.purchase_event_id")
    payload = ["transaction_id", "purchase_revenue", "total_item_quantity", "ga_session_id", "event_date"]
    counted = (
        x.where(~is_touch)
        .select("*", F.min("_n").over(same_purchase).alias("_start"), F.min("_n_nd").over(same_purchase).alias("_start_nd"))
        .where(F.col("_pay").isNotNull())
        .select(
            "_pay.*",
            "_start",
            "_start_nd",
            F.col("_n").alias("_end"),
            F.col("_n_nd").alias("_end_nd"),
            F.row_number().over(same_id.orderBy(*[F.col(f"_pay.{c}") for c in payload])).alias("_copy"),
            F.count(F.lit(1)).over(same_id).alias("_copies"),
        )
    )
    return counted, x.where(is_touch).select("_touch.*", F.col("_n").alias("_nth"), F.col("_n_nd").alias("_nth_nd"))
