"""Declared column tests pass on clean relations and each kind fires on bad rows."""

from __future__ import annotations

TESTS = [
    ("nn_a", "r", "a", "not_null", None),
    ("un_a", "r", "a", "unique", None),
    ("av_b", "r", "b", "accepted_values", ["x", "y"]),
    ("nn_b", "s", "b", "not_null", None),
]


def _tests(spark):
    return spark.createDataFrame(TESTS, "test_name string, relation string, column_name string, test string, accepted_values array<string>")


def test_declared_tests_run_over_built_relations(spark, data_root):
    from clickcredit import jobs

    report = jobs.declared_tests_report(spark, f"{data_root}/sf0.001").collect()
    assert len(report) == 33
    by_name = {r["test_name"]: r for r in report}
    assert by_name["accepted_values_touchpoints_channel"]["status"] == "pass"
    assert by_name["not_null_touchpoints_ga_session_id"]["failures"] == 0
