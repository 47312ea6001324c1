"""Named views for SQL users: staged_events, purchases, touchpoints and streamed_events.

They are defined by SQL text over the stored files, so each query lists the files anew and
sees what was added since. Long sessions and busy users are numbered hour by hour, with
what earlier hours hold carried in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.functions import expressions as E

STAGED_EVENTS = """
SELECT event_date, timestamp_micros(event_timestamp) AS event_timestamp, event_name, user_pseudo_id,
       timestamp_micros(user_first_touch_timestamp) AS user_first_touch_timestamp, event_bundle_sequence_id,
       coalesce(traffic_source.source, '(unknown)') AS traffic_source,
       coalesce(traffic_source.medium, '(unknown)') AS traffic_medium,
       coalesce(traffic_source.name, '(unknown)') AS traffic_campaign,
       ecommerce.transaction_id, ecommerce.purchase_revenue, ecommerce.total_item_quantity, event_params
FROM parquet.`{events}`
"""

PURCHASES = """
WITH bought AS (
  SELECT {event_key} AS purchase_event_id, event_date, event_timestamp, user_pseudo_id, {session} AS ga_session_id,
         event_bundle_sequence_id, transaction_id, purchase_revenue, total_item_quantity,
         date_trunc('HOUR', event_timestamp) AS hour
  FROM staged_events WHERE event_name = 'purchase'
), hours AS (
  SELECT user_pseudo_id AS user, hour AS since,
         sum(count(*)) OVER (PARTITION BY user_pseudo_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM bought GROUP BY user_pseudo_id, hour
)
SELECT purchase_event_id, event_date, event_timestamp, user_pseudo_id, ga_session_id, event_bundle_sequence_id,
       transaction_id, purchase_revenue, total_item_quantity,
       coalesce(earlier, 0) + row_number() OVER (
         PARTITION BY user_pseudo_id, hour
         ORDER BY event_timestamp, event_bundle_sequence_id NULLS FIRST, coalesce(transaction_id, '')) AS user_purchase_number
FROM bought LEFT JOIN hours ON user_pseudo_id <=> user AND hour <=> since
"""

TOUCHPOINTS = """
WITH views AS (
  SELECT event_date, event_timestamp, user_pseudo_id, {session} AS ga_session_id, event_bundle_sequence_id,
         {source} AS source, {medium} AS medium, {campaign} AS campaign, date_trunc('HOUR', event_timestamp) AS hour
  FROM staged_events WHERE event_name = 'page_view'
), candidates AS (
  SELECT *, {channel} AS channel
  FROM views WHERE ga_session_id IS NOT NULL AND coalesce(source, medium, campaign) IS NOT NULL
), hours AS (
  SELECT user_pseudo_id AS user, ga_session_id AS session, hour AS since,
         lag(max_by(channel, struct(event_timestamp, event_bundle_sequence_id, channel)))
           OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY hour) AS earlier
  FROM candidates GROUP BY user_pseudo_id, ga_session_id, hour
), runs AS (
  SELECT *, coalesce(lag(channel) OVER (
              PARTITION BY user_pseudo_id, ga_session_id, hour
              ORDER BY event_timestamp, event_bundle_sequence_id NULLS FIRST, channel), earlier) AS previous
  FROM candidates JOIN hours ON user_pseudo_id <=> user AND ga_session_id = session AND hour <=> since
)
SELECT {event_key} AS touchpoint_id, event_date, event_timestamp, user_pseudo_id, ga_session_id,
       event_bundle_sequence_id, source, medium, campaign, channel
FROM runs WHERE NOT channel <=> previous
"""

STREAMED_EVENTS = """
SELECT event_id, latest.event_timestamp, latest.user_pseudo_id, latest.ga_session_id, latest.event_name, latest.source,
       latest.medium, latest.campaign, latest.event_value, latest.ingested_at
FROM (SELECT event_id, max(struct(ingested_at, event_timestamp, user_pseudo_id, ga_session_id, event_name, source,
                                  medium, campaign, event_value)) AS latest
      FROM parquet.`{stream}` GROUP BY event_id)
"""

VIEWS = {"staged_events": STAGED_EVENTS, "purchases": PURCHASES, "touchpoints": TOUCHPOINTS, "streamed_events": STREAMED_EVENTS}


def _parameter(key: str, slot: str = "string_value") -> str:
    return f"get(filter(event_params, p -> p.key = '{key}'), 0).value.{slot}"


def _channel(rules=E.CHANNEL_RULES) -> str:
    whens = [
        f"WHEN lower(medium) = '{medium}'" + (f" AND lower(source) = '{source}'" if source else "") + f" THEN '{channel}'"
        for channel, medium, source in rules
    ]
    return f"CASE {' '.join(whens)} ELSE '{E.OTHER_CHANNEL}' END"


def register_views(spark: SparkSession, events: str, stream: str) -> None:
    """Define the views in the session over the export and the stream table at these paths."""
    parts = {tag: _parameter(tag) for tag in ("source", "medium", "campaign")} | {
        "events": events,
        "stream": stream,
        "session": _parameter("ga_session_id", "int_value"),
        "channel": _channel(),
        "event_key": f"concat(user_pseudo_id, '::', date_format(event_timestamp, '{E.ID_TIMESTAMP_FORMAT}'), '::', "
        "coalesce(event_bundle_sequence_id, 0))",
    }
    for name, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text.format(**parts)}")


def catalogue(spark: SparkSession) -> DataFrame:
    """One row per view and column: its place, its type, and the rows of the view."""

    def columns(view: str) -> DataFrame:
        rows = spark.table(view)
        fields = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(k).cast("long").alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"))
            for k, f in enumerate(rows.schema.fields, 1)
        ]
        counted = rows.agg(F.count(F.lit(1)).alias("row_count"))
        return counted.select(F.lit(view).alias("view_name"), F.inline(F.array(*fields)), "row_count")

    return reduce(DataFrame.unionByName, map(columns, VIEWS))
