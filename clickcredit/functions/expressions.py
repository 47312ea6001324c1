"""Column expressions shared by the jobs. All are built-in Spark functions, so they run
inside whole-stage code generation with no Python in the data path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel rules as (channel, medium, source): the first rule whose lower-cased medium
# (and, when given, lower-cased source) match wins; anything else is 'other'.
CHANNEL_RULES: tuple[tuple[str, str, str | None], ...] = (
    ("paid_search", "cpc", None),
    ("organic_search", "organic", None),
    ("referral", "referral", None),
    ("direct", "(none)", "(direct)"),
)
OTHER_CHANNEL = "other"
DIRECT_CHANNEL = "direct"
CHANNELS = ("paid_search", "organic_search", "referral", "direct", "other")
UNATTRIBUTED_CHANNEL = "unattributed"
UNATTRIBUTED_TAG = "(unattributed)"
UNKNOWN_TRAFFIC = "(unknown)"

# Text form of a timestamp inside purchase and touchpoint ids, always in UTC.
ID_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

MICROS_PER_DAY = 86_400 * 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_param(params: Column | str, key: str, slot: str) -> Column:
    """Value of the first parameter whose key equals `key` exactly, read from one typed slot.

    NULL when the array is NULL or empty, the key is absent, or that slot is NULL; a value
    held in another slot is never converted. Later elements with the same key are ignored.
    Uses a higher-order filter instead of exploding, so no rows are multiplied.
    """
    matches = F.filter(_col(params), lambda p: p["key"] == F.lit(key))
    return F.get(matches, 0)["value"][slot]


def session_id(params: Column | str = "event_params") -> Column:
    return event_param(params, "ga_session_id", "int_value")


def traffic_tags(params: Column | str = "event_params") -> dict[str, Column]:
    """Event-level source, medium and campaign, read from the string slot."""
    return {tag: event_param(params, tag, "string_value") for tag in ("source", "medium", "campaign")}


def channel(source: Column | str, medium: Column | str, rules=CHANNEL_RULES) -> Column:
    """Marketing channel of a tagged event: first matching rule, compared lower-cased and untrimmed.

    NULL tags fail every comparison, so an untagged medium falls through to 'other'.
    """
    src, med = F.lower(_col(source)), F.lower(_col(medium))
    expr = None
    for name, want_medium, want_source in rules:
        cond = med == F.lit(want_medium)
        if want_source is not None:
            cond = cond & (src == F.lit(want_source))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_CHANNEL))


def event_key(user: Column | str, ts: Column | str, seq: Column | str) -> Column:
    """`user::yyyy-MM-dd HH:mm:ss.SSSSSS::sequence`, sequence 0 when NULL, NULL for a NULL user.

    `concat` (not `concat_ws`) so that a NULL user gives a NULL id.
    """
    return F.concat(
        _col(user),
        F.lit("::"),
        F.date_format(_col(ts), ID_TIMESTAMP_FORMAT),
        F.lit("::"),
        F.coalesce(_col(seq), F.lit(0)).cast("string"),
    )


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(_col(ts))


def time_bucket(micros_col: Column | str, bucket_micros: int) -> Column:
    """Index of the fixed-width time bucket holding an epoch-microsecond instant."""
    return F.floor(_col(micros_col) / F.lit(bucket_micros)).cast("long")


def sort_struct(*cols: Column | str) -> Column:
    """A struct whose natural order is the order of `cols`, NULL fields first.

    `max`/`min` of such a struct pick the latest/earliest row by those keys, which is how
    the jobs choose one row per group without a window or a second pass.
    """
    return F.struct(*[_col(c) for c in cols])


def null_safe_key(c: Column | str) -> list[Column]:
    """Two non-NULL columns that group like `c` with NULL as one value.

    Joins on these stay plain equi-joins, so Spark can reuse an existing partitioning.
    """
    col = _col(c)
    return [F.coalesce(col.cast("string"), F.lit("")), col.isNull()]


def coalesce_zero(c: Column | str, dtype: str = "double") -> Column:
    return F.coalesce(_col(c), F.lit(0).cast(dtype))


def safe_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(_col(numerator).cast("double"), _col(denominator)) * F.lit(100.0), F.lit(0.0))


def columns(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def estimated_distinct(column: Column, lg_entries: int = 16) -> Column:
    """Aggregate: the number of distinct non-NULL values, exact below 2^lg_entries values.

    Beyond that the standard error is 2^(-lg_entries / 2), 0.4% by default.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_entries))
