"""Each job equals its reference SQL (DuckDB) on the small and the dirty test tables."""

from __future__ import annotations

import pytest

from clickcredit import jobs
from clickcredit.plans import sql
from compare import assert_same_rows, duck_rows, spark_rows
from conftest import duck_for

# The shard-by-shard build runs once per shard; it is checked on built rows in test_marts.
SLOW = {"incremental_daily_build"}
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(n for n in sql.ORACLE if n not in SLOW))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, root)
    names, expected = duck_rows(duck_for(root), sql.ORACLE[name])
    assert names == df.columns
    assert_same_rows(spark_rows(df), expected)
