"""Crediting over a made-up, heavily skewed export equals the reference SQL.

One user holds most rows, in long sessions that cross many hour buckets, with tied
timestamps and missing sequences, so every cross-bucket path of the crediting plan is
used.
"""

from __future__ import annotations

import random

import duckdb

from clickcredit import jobs
from clickcredit.plans import attribution as A
from clickcredit.plans import sql
from compare import assert_same_rows, duck_rows, spark_rows
from rows import BASE_US, DAY_US, HOUR_US, event, purchase, raw_frame

TAGS = [("cpc", "search"), ("organic", "search"), ("referral", "site"), ("(none)", "(direct)"), ("email", "mail"), (None, None)]


def _skewed_rows(seed: int = 11):
    rnd = random.Random(seed)
    out = []
    for i in range(1500):
        user = "heavy" if rnd.random() < 0.7 else f"u{rnd.randint(0, 30)}"
        session = rnd.randint(0, 12) if user == "heavy" else rnd.randint(0, 200)
        # Sessions of the heavy user run for days, crossing many hour buckets.
        t = BASE_US + session * 3 * DAY_US // 2 + rnd.randint(0, 72) * HOUR_US + rnd.choice([0, 0, rnd.randint(0, HOUR_US)])
        seq = rnd.choice([None, rnd.randint(1, 5)])
        if rnd.random() < 0.15:
            out.append(purchase(t, user=user, txn=f"T{i % 40}", seq=seq, session=session, revenue=rnd.choice([None, 5.0, 12.5])))
        else:
            medium, source = rnd.choice(TAGS)
            campaign = rnd.choice([None, "a", "b"])
            out.append(event(t, "page_view", user, seq=seq, session=session, source=source, medium=medium, campaign=campaign))
    return out


def test_skewed_export_matches_reference_sql(spark, scratch):
    raw = raw_frame(spark, _skewed_rows())
    path = f"{scratch}/web_events.parquet"
    raw.coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW web_events AS SELECT * FROM '{path}/*.parquet'")
    names, expected = duck_rows(con, sql.PURCHASE_ATTRIBUTION_SQL)
    got = A.purchase_attribution_from_raw(spark.read.parquet(path))
    assert names == got.columns
    assert_same_rows(spark_rows(got), expected)


def test_skewed_pairs_are_ranked_as_in_reference_sql_without_moving_them(spark, scratch):
    rows = _skewed_rows(12)
    copies = [(*r[:7], ("again", 7.0, 2), r[8]) for r in rows if r[2] == "purchase"][::3]
    path = f"{scratch}/web_events.parquet"
    raw_frame(spark, rows + copies).coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW web_events AS SELECT * FROM '{path}/*.parquet'")
    names, expected = duck_rows(con, sql.RANKED_TOUCHPOINTS_SQL)
    got = jobs.ranked_touchpoints(spark, scratch)
    assert len(expected) > 10 * len(rows)  # a user with many purchases has more pairs than events
    above_pairing = got._jdf.queryExecution().executedPlan().toString().split("_pair_bucket")[0]
    assert "Exchange" not in above_pairing
    assert sorted(names) == sorted(got.columns)
    assert_same_rows(spark_rows(got.select(names)), expected)
