"""Declared schemas of every input and stored table.

Reading with a declared schema (never inference) keeps the job's types fixed when a
new shard arrives, lets Parquet skip the nested fields a job does not name, and makes a
file with an incompatible column type fail the read instead of yielding NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Typed value slots of one event parameter, in the export's order.
PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAMS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
)

TRAFFIC_SOURCE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

ECOMMERCE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
    ]
)

# The nine columns of the raw web-analytics export, one nested row per event.
RAW_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("traffic_source", TRAFFIC_SOURCE),
        T.StructField("ecommerce", ECOMMERCE),
        T.StructField("event_params", EVENT_PARAMS),
    ]
)

# The subset of the export that attribution reads. Parameter values are only ever read
# from the string and integer slots, so the two floating slots are never fetched.
ATTRIBUTION_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("ecommerce", ECOMMERCE),
        T.StructField(
            "event_params",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField(
                            "value",
                            T.StructType(
                                [
                                    T.StructField("string_value", T.StringType()),
                                    T.StructField("int_value", T.LongType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

# The nine columns a sender delivers for one streamed event.
STREAM_EVENT_FIELDS = [
    T.StructField("event_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("ga_session_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("event_value", T.DoubleType()),
]

# The append-only stream table: incoming columns plus the load time of their delivery.
STREAM_STORE = T.StructType(STREAM_EVENT_FIELDS + [T.StructField("ingested_at", T.TimestampType())])

# Deliveries waiting to be loaded: incoming columns plus the delivery's arrival time.
STREAM_JSON = T.StructType([T.StructField("arrived_at", T.TimestampType()), T.StructField("body", T.StringType())])

STREAM_INBOX = T.StructType(STREAM_EVENT_FIELDS + [T.StructField("arrived_at", T.TimestampType())])

STREAM_COLUMNS = [f.name for f in STREAM_STORE.fields]
INCOMING_COLUMNS = [f.name for f in STREAM_EVENT_FIELDS]

# Declared column tests: one row per test of a built relation.
COLUMN_TESTS = T.StructType(
    [
        T.StructField("test_name", T.StringType()),
        T.StructField("relation", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("accepted_values", T.ArrayType(T.StringType())),
    ]
)
