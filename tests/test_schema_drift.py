"""Schema drift is reported per field, and staging refuses missing or retyped fields."""

from __future__ import annotations

import pytest

from clickcredit import marts


def test_drift_is_reported_and_blocks_staging(spark, scratch):
    # A made-up export: revenue stored as text, the quantity and user columns absent,
    # and an extra top-level column.
    ddl = (
        "event_date string, event_timestamp bigint, event_name string, user_first_touch_timestamp bigint, "
        "event_bundle_sequence_id bigint, traffic_source struct<source:string,medium:string,name:string>, "
        "ecommerce struct<transaction_id:string,purchase_revenue:string>, "
        "event_params array<struct<key:string,value:struct<string_value:string,int_value:bigint,"
        "float_value:double,double_value:double>>>, platform string"
    )
    path = f"{scratch}/export"
    spark.createDataFrame([], ddl).write.parquet(path)
    found = {(r["field"], r["issue"]): (r["declared_type"], r["actual_type"]) for r in marts.schema_drift(spark, path).collect()}
    assert found == {
        ("user_pseudo_id", "missing"): ("string", None),
        ("ecommerce.total_item_quantity", "missing"): ("bigint", None),
        ("ecommerce.purchase_revenue", "retyped"): ("double", "string"),
        ("platform", "undeclared"): (None, "string"),
    }
    with pytest.raises(ValueError):
        marts.read_checked_events(spark, path)
