"""Deliveries that arrive as JSON text, one event per body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.sources import schemas

# Types that a value may have as written; nothing is converted, so a number in quotes is no number.
TEXT, WHOLE, NUMBER = "STRING", "BIGINT", "BIGINT|DOUBLE|FLOAT|DECIMAL.*"
TYPES = {"ga_session_id": WHOLE, "event_value": NUMBER}
TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def _get(field: str, dtype: str) -> Column:
    return F.try_variant_get("_event", f"$.body.{field}", dtype)


def parse(deliveries: DataFrame) -> DataFrame:
    """`arrived_at` and `body` with the event's fields and `valid`.

    A valid body is an object whose `event_timestamp` is an ISO time with an offset and whose
    other fields have their type, are null or are absent. Other fields are ignored.
    """
    # The parser ignores what follows a whole value. No such rest fits both an object and a list.
    in_object, in_list = F.concat(F.lit('{"body":'), "body", F.lit("}")), F.concat(F.lit("["), "body", F.lit("]"))
    rows = deliveries.withColumn("_event", F.try_parse_json(in_object))
    valid, fields = F.try_parse_json(in_list).isNotNull(), []
    for field in schemas.STREAM_INBOX.fields:
        if field.name == "arrived_at":
            continue
        if field.name == "event_timestamp":
            text = _get(field.name, "string")
            value = F.when(text.rlike(TIME), text.try_cast("timestamp"))
            valid = valid & value.isNotNull()
            allowed = TEXT
        else:
            value = _get(field.name, field.dataType.simpleString())
            allowed = f"{TYPES.get(field.name, TEXT)}|VOID"
        written = F.schema_of_variant(_get(field.name, "variant"))
        valid = valid & F.coalesce(written.rlike(f"^({allowed})$"), F.lit(True))
        fields.append(value.alias(field.name))
    return rows.select("arrived_at", "body", *fields, valid.alias("valid"))


def events(parsed: DataFrame) -> DataFrame:
    """The valid events, as the inbox holds them."""
    return parsed.where("valid").select([f.name for f in schemas.STREAM_INBOX.fields])


def rejected(parsed: DataFrame) -> DataFrame:
    """Bodies that hold no valid event, as delivered."""
    return parsed.where("not valid").select("arrived_at", "body")
