"""From raw export rows to staged events, purchases and marketing touchpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions import expressions as E
from clickcredit.operators import timeline

PURCHASE_EVENT = "purchase"
PAGE_VIEW_EVENT = "page_view"
DEFAULT_BUCKET_SECONDS = 3600

STAGED_COLUMNS = [
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "user_first_touch_timestamp",
    "event_bundle_sequence_id",
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
    "transaction_id",
    "purchase_revenue",
    "total_item_quantity",
    "event_params",
]

PURCHASE_COLUMNS = [
    "purchase_event_id",
    "event_date",
    "event_timestamp",
    "user_pseudo_id",
    "ga_session_id",
    "event_bundle_sequence_id",
    "transaction_id",
    "purchase_revenue",
    "total_item_quantity",
    "user_purchase_number",
]

CANDIDATE_COLUMNS = [
    "event_date",
    "event_timestamp",
    "user_pseudo_id",
    "ga_session_id",
    "event_bundle_sequence_id",
    "source",
    "medium",
    "campaign",
    "channel",
]

TOUCHPOINT_COLUMNS = ["touchpoint_id", *CANDIDATE_COLUMNS]


def stage_events(raw: DataFrame) -> DataFrame:
    """Flatten the export into thirteen columns; every row is kept.

    Microsecond counts become UTC timestamps, user-level traffic fields default to
    '(unknown)' (also when the whole struct is NULL), and ecommerce fields are lifted.
    """
    unknown = F.lit(E.UNKNOWN_TRAFFIC)
    return raw.select(
        "event_date",
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        "event_name",
        "user_pseudo_id",
        F.timestamp_micros("user_first_touch_timestamp").alias("user_first_touch_timestamp"),
        "event_bundle_sequence_id",
        F.coalesce(F.col("traffic_source.source"), unknown).alias("traffic_source"),
        F.coalesce(F.col("traffic_source.medium"), unknown).alias("traffic_medium"),
        F.coalesce(F.col("traffic_source.name"), unknown).alias("traffic_campaign"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
        "event_params",
    )


def event_param_lookup(raw: DataFrame) -> DataFrame:
    """Session id, source, medium and campaign of every raw event, typed by slot."""
    tags = E.traffic_tags()
    return raw.select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        E.session_id().alias("ga_session_id"),
        tags["source"].alias("source"),
        tags["medium"].alias("medium"),
        tags["campaign"].alias("campaign"),
    )


def _user_key(df: DataFrame, user: str = "user_pseudo_id") -> DataFrame:
    """Add `_uk`/`_un`: a NULL-safe user key, so NULL users group as one user."""
    key, is_null = E.null_safe_key(user)
    return df.withColumn("_uk", key).withColumn("_un", is_null)


def purchase_events(
    staged: DataFrame,
    numbered: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Purchase events (name exactly 'purchase') with a built id and per-user numbering.

    `user_purchase_number` counts each user's purchases from 1 by time, sequence (NULL
    first) and transaction id (NULL as ''); NULL users form one group. The numbering is
    computed per (user, hour) and offset by earlier hours, so a heavy user is spread over
    many tasks. Pass `numbered=False` when the number is not needed.
    """
    p = staged.where(F.col("event_name") == F.lit(PURCHASE_EVENT)).select(
        E.event_key("user_pseudo_id", "event_timestamp", "event_bundle_sequence_id").alias("purchase_event_id"),
        "event_date",
        "event_timestamp",
        "user_pseudo_id",
        E.session_id().alias("ga_session_id"),
        "event_bundle_sequence_id",
        "transaction_id",
        "purchase_revenue",
        "total_item_quantity",
    )
    if not numbered:
        return p.withColumn("user_purchase_number", F.lit(None).cast("long")).select(PURCHASE_COLUMNS)
    return _number_purchases(p, bucket_seconds).select(PURCHASE_COLUMNS)


def _number_purchases(p: DataFrame, bucket_seconds: int) -> DataFrame:
    p = _user_key(p).withColumn("_b", E.time_bucket(E.micros("event_timestamp"), bucket_seconds * 1_000_000))
    order = [
        F.col("event_timestamp").asc_nulls_first(),
        F.col("event_bundle_sequence_id").asc_nulls_first(),
        F.coalesce("transaction_id", F.lit("")).asc(),
        # Further keys only make ties between different rows deterministic.
        F.col("event_date").asc_nulls_first(),
        F.col("ga_session_id").asc_nulls_first(),
        F.col("purchase_revenue").asc_nulls_first(),
        F.col("total_item_quantity").asc_nulls_first(),
    ]
    return timeline.bucketed_row_number(p, ["_uk", "_un"], "_b", order, "user_purchase_number")


def candidate_touchpoints(staged: DataFrame, rules=E.CHANNEL_RULES) -> DataFrame:
    """Page views (name exactly 'page_view') with a session id and at least one event-level
    tag, each classified into a channel. Tags keep their original text and NULLs; the
    user-level traffic fields are never used."""
    tags = E.traffic_tags()
    c = staged.where(F.col("event_name") == F.lit(PAGE_VIEW_EVENT)).select(
        "event_date",
        "event_timestamp",
        "user_pseudo_id",
        E.session_id().alias("ga_session_id"),
        "event_bundle_sequence_id",
        tags["source"].alias("source"),
        tags["medium"].alias("medium"),
        tags["campaign"].alias("campaign"),
    )
    c = c.where(
        F.col("ga_session_id").isNotNull()
        & (F.col("source").isNotNull() | F.col("medium").isNotNull() | F.col("campaign").isNotNull())
    )
    return c.withColumn("channel", E.channel("source", "medium", rules)).select(CANDIDATE_COLUMNS)


# Order of candidates inside a session: time, sequence (NULL first), then payload so that
# ties resolve the same way everywhere.
CANDIDATE_ORDER = ["event_timestamp", "event_bundle_sequence_id", "source", "medium", "campaign", "event_date"]


def touchpoints(
    candidates: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, order: Sequence[str] = CANDIDATE_ORDER
) -> DataFrame:
    """Collapse each same-channel run of candidates within a session to its first row.

    A candidate is kept when it is the first of its (user, session), NULL users forming
    one user, or its channel differs from the previous candidate's. Runs are found per
    (user, session, hour) with the last channel of earlier hours carried in, so a very
    long session is spread over many tasks.
    """
    c = _user_key(candidates).withColumn("_b", E.time_bucket(E.micros("event_timestamp"), bucket_seconds * 1_000_000))
    marked = timeline.mark_run_starts(
        c, keys=["_uk", "_un", "ga_session_id"], bucket="_b", order=order, value="channel", flag="_start"
    )
    return marked.where(F.col("_start")).select(
        E.event_key("user_pseudo_id", "event_timestamp", "event_bundle_sequence_id").alias("touchpoint_id"),
        *CANDIDATE_COLUMNS,
    )


def purchases_and_candidates(raw: DataFrame, numbered: bool = False, rules=E.CHANNEL_RULES) -> tuple[DataFrame, DataFrame]:
    """Purchase events and candidate touchpoints of the export from one read of it.

    Both come from one projection of the purchase and page-view rows with their parameters
    already looked up.
    """
    narrow = (
        stage_events(raw)
        .where(F.col("event_name").isin(PURCHASE_EVENT, PAGE_VIEW_EVENT))
        .select(
            "event_date",
            "event_timestamp",
            "event_name",
            "user_pseudo_id",
            "event_bundle_sequence_id",
            "transaction_id",
            "purchase_revenue",
            "total_item_quantity",
            E.session_id().alias("ga_session_id"),
            *[c.alias(n) for n, c in E.traffic_tags().items()],
        )
    )
    purchases = narrow.where(F.col("event_name") == F.lit(PURCHASE_EVENT)).select(
        E.event_key("user_pseudo_id", "event_timestamp", "event_bundle_sequence_id").alias("purchase_event_id"),
        *[c for c in PURCHASE_COLUMNS[1:-1]],
    )
    if numbered:
        purchases = _number_purchases(purchases, DEFAULT_BUCKET_SECONDS)
    else:
        purchases = purchases.withColumn("user_purchase_number", F.lit(None).cast("long"))
    candidates = narrow.where(
        (F.col("event_name") == F.lit(PAGE_VIEW_EVENT))
        & F.col("ga_session_id").isNotNull()
        & (F.col("source").isNotNull() | F.col("medium").isNotNull() | F.col("campaign").isNotNull())
    ).withColumn("channel", E.channel("source", "medium", rules))
    return purchases.select(PURCHASE_COLUMNS), candidates.select(CANDIDATE_COLUMNS)
