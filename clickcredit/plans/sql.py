"""Reference SQL (DuckDB dialect) stating what each job returns, over tables registered as
views under their own names (`web_events`, `stream_store`, `column_tests`, ...).

These are deliberately naive formulations (explicit purchase x touchpoint pairs, plain
windows per user and session) used by the test suite to check the Spark jobs. Ties that
the jobs resolve by payload are resolved the same way here: after time and sequence,
by source, medium, campaign, channel, shard date and session, NULLs lowest.
"""

from __future__ import annotations

LOOKBACK_MICROS_14D = 14 * 86_400 * 1_000_000

# Parameter lookup, staging and the two event relations, shared by most statements.
EVENTS_CTE = """
ev AS (
  SELECT
    event_date,
    event_timestamp AS ts_us,
    make_timestamp(event_timestamp) AS ts,
    event_name,
    user_pseudo_id,
    event_bundle_sequence_id AS seq,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
    list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source,
    list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium,
    list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign,
    ecommerce.transaction_id AS transaction_id,
    ecommerce.purchase_revenue AS purchase_revenue,
    ecommerce.total_item_quantity AS total_item_quantity
  FROM {events}
),
purchases AS (
  SELECT
    user_pseudo_id || '::' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f') || '::' || CAST(coalesce(seq, 0) AS VARCHAR)
      AS purchase_event_id,
    event_date, ts AS event_timestamp, ts_us, user_pseudo_id, ga_session_id, seq AS event_bundle_sequence_id,
    transaction_id, purchase_revenue, total_item_quantity
  FROM ev WHERE event_name = 'purchase'
),
candidates AS (
  SELECT
    event_date, ts AS event_timestamp, ts_us, user_pseudo_id, ga_session_id, seq AS event_bundle_sequence_id,
    source, medium, campaign,
    CASE
      WHEN lower(medium) = 'cpc' THEN 'paid_search'
      WHEN lower(medium) = 'organic' THEN 'organic_search'
      WHEN lower(medium) = 'referral' THEN 'referral'
      WHEN lower(source) = '(direct)' AND lower(medium) = '(none)' THEN 'direct'
      ELSE 'other'
    END AS channel
  FROM ev
  WHERE event_name = 'page_view' AND ga_session_id IS NOT NULL
    AND (source IS NOT NULL OR medium IS NOT NULL OR campaign IS NOT NULL)
),
runs AS (
  SELECT *, lag(channel) OVER (
      PARTITION BY user_pseudo_id, ga_session_id
      ORDER BY ts_us, event_bundle_sequence_id NULLS FIRST, source NULLS FIRST, medium NULLS FIRST,
               campaign NULLS FIRST, event_date NULLS FIRST) AS prev_channel
  FROM candidates
),
touchpoints AS (
  SELECT
    user_pseudo_id || '::' || strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%f') || '::'
      || CAST(coalesce(event_bundle_sequence_id, 0) AS VARCHAR) AS touchpoint_id,
    event_date, event_timestamp, ts_us, user_pseudo_id, ga_session_id, event_bundle_sequence_id,
    source, medium, campaign, channel
  FROM runs WHERE prev_channel IS NULL OR prev_channel <> channel
)"""


def attribution_ctes(lookback_micros: int = LOOKBACK_MICROS_14D, events: str = "web_events") -> str:
    """CTEs up to `attribution`, the eighteen-column purchase attribution."""
    return (
        "WITH "
        + EVENTS_CTE.format(events=events)
        + f""",
pairs AS (
  SELECT p.purchase_event_id, t.ts_us AS t_us, t.event_bundle_sequence_id AS seq, t.source, t.medium,
         t.campaign, t.channel, t.event_date, t.ga_session_id
  FROM (SELECT DISTINCT purchase_event_id, user_pseudo_id, ts_us FROM purchases) p
  JOIN touchpoints t
    ON t.user_pseudo_id = p.user_pseudo_id
   AND t.ts_us >= p.ts_us - {lookback_micros} AND t.ts_us < p.ts_us
),
first_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_event_id
      ORDER BY t_us, seq NULLS FIRST, source NULLS FIRST, medium NULLS FIRST, campaign NULLS FIRST,
               channel NULLS FIRST, event_date NULLS FIRST, ga_session_id NULLS FIRST) AS rk
    FROM pairs) WHERE rk = 1
),
last_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_event_id
      ORDER BY CASE WHEN channel <> 'direct' THEN 1 ELSE 0 END DESC, t_us DESC, seq DESC NULLS LAST,
               source DESC NULLS LAST, medium DESC NULLS LAST, campaign DESC NULLS LAST,
               channel DESC NULLS LAST, event_date DESC NULLS LAST, ga_session_id DESC NULLS LAST) AS rk
    FROM pairs) WHERE rk = 1
),
attribution AS (
  SELECT
    p.purchase_event_id, p.event_date AS purchase_date, p.event_timestamp AS purchase_timestamp,
    p.user_pseudo_id, p.ga_session_id AS purchase_session_id, p.transaction_id, p.purchase_revenue,
    p.total_item_quantity,
    coalesce(f.source, '(unattributed)') AS first_click_source,
    coalesce(f.medium, '(unattributed)') AS first_click_medium,
    coalesce(f.campaign, '(unattributed)') AS first_click_campaign,
    coalesce(f.channel, 'unattributed') AS first_click_channel,
    make_timestamp(f.t_us) AS first_click_timestamp,
    coalesce(l.source, '(unattributed)') AS last_click_source,
    coalesce(l.medium, '(unattributed)') AS last_click_medium,
    coalesce(l.campaign, '(unattributed)') AS last_click_campaign,
    coalesce(l.channel, 'unattributed') AS last_click_channel,
    make_timestamp(l.t_us) AS last_click_timestamp
  FROM purchases p
  LEFT JOIN first_pick f ON f.purchase_event_id = p.purchase_event_id
  LEFT JOIN last_pick l ON l.purchase_event_id = p.purchase_event_id
)"""
    )


PURCHASE_ATTRIBUTION_SQL = attribution_ctes() + "\nSELECT * FROM attribution"


def _over_attribution(select: str, lookback_micros: int = LOOKBACK_MICROS_14D) -> str:
    """A statement over the attribution CTEs; `select` may start with further CTEs (", x AS (...)")."""
    return attribution_ctes(lookback_micros) + ("" if select.lstrip().startswith(",") else "\n") + select


DAILY_CTE = """daily AS (
  SELECT purchase_date,
    count(*) AS total_purchases,
    CAST(sum(coalesce(CAST(purchase_revenue AS DECIMAL(38, 6)), 0)) AS DOUBLE) AS total_revenue,
    count(*) FILTER (WHERE first_click_timestamp IS NOT NULL) AS first_click_purchases,
    CAST(coalesce(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) FILTER (WHERE first_click_timestamp IS NOT NULL), 0) AS DOUBLE)
      AS first_click_revenue,
    count(*) FILTER (WHERE last_click_timestamp IS NOT NULL) AS last_click_purchases,
    CAST(coalesce(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) FILTER (WHERE last_click_timestamp IS NOT NULL), 0) AS DOUBLE)
      AS last_click_revenue,
    count(*) FILTER (WHERE first_click_channel <> 'unattributed' AND last_click_channel <> 'unattributed'
                       AND first_click_channel <> last_click_channel) AS channel_shift_purchases,
    count(*) FILTER (WHERE first_click_channel = 'unattributed') AS unattributed_purchases,
    CAST(coalesce(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) FILTER (WHERE first_click_channel = 'unattributed'), 0) AS DOUBLE)
      AS unattributed_revenue
  FROM {source} GROUP BY purchase_date
)"""

SUMMARY_CTE = """credits AS (
  SELECT 'first' AS model, first_click_channel AS channel, first_click_source AS source, first_click_medium AS medium,
         first_click_campaign AS campaign, first_click_timestamp AS ts, purchase_revenue FROM attribution
  UNION ALL
  SELECT 'last', last_click_channel, last_click_source, last_click_medium, last_click_campaign, last_click_timestamp,
         purchase_revenue FROM attribution
),
summary AS (
  SELECT channel, source, medium, campaign,
    count(*) FILTER (WHERE model = 'first') AS first_click_purchases,
    CAST(coalesce(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) FILTER (WHERE model = 'first'), 0) AS DOUBLE) AS first_click_revenue,
    count(*) FILTER (WHERE model = 'last') AS last_click_purchases,
    CAST(coalesce(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) FILTER (WHERE model = 'last'), 0) AS DOUBLE) AS last_click_revenue
  FROM credits WHERE ts IS NOT NULL GROUP BY channel, source, medium, campaign
)"""

READ_RAW_EVENTS_SQL = """SELECT event_date, event_timestamp, event_name, user_pseudo_id, user_first_touch_timestamp,
  event_bundle_sequence_id, traffic_source, ecommerce, event_params FROM web_events"""

READ_EVENT_RANGE_SQL = READ_RAW_EVENTS_SQL + " WHERE event_date BETWEEN '20260401' AND '20260430'"

STAGE_EVENTS_SQL = """SELECT event_date, make_timestamp(event_timestamp) AS event_timestamp, event_name, user_pseudo_id,
  make_timestamp(user_first_touch_timestamp) AS user_first_touch_timestamp, event_bundle_sequence_id,
  coalesce(traffic_source.source, '(unknown)') AS traffic_source,
  coalesce(traffic_source.medium, '(unknown)') AS traffic_medium,
  coalesce(traffic_source.name, '(unknown)') AS traffic_campaign,
  ecommerce.transaction_id AS transaction_id, ecommerce.purchase_revenue AS purchase_revenue,
  ecommerce.total_item_quantity AS total_item_quantity, event_params
FROM web_events"""

EVENT_PARAM_LOOKUP_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + """
SELECT event_date, ts_us AS event_timestamp, event_name, user_pseudo_id, ga_session_id, source, medium, campaign FROM ev"""

PURCHASE_EVENTS_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + """
SELECT purchase_event_id, event_date, event_timestamp, user_pseudo_id, ga_session_id, event_bundle_sequence_id,
  transaction_id, purchase_revenue, total_item_quantity,
  row_number() OVER (PARTITION BY user_pseudo_id ORDER BY ts_us, event_bundle_sequence_id NULLS FIRST,
    coalesce(transaction_id, ''), event_date NULLS FIRST, ga_session_id NULLS FIRST, purchase_revenue NULLS FIRST,
    total_item_quantity NULLS FIRST) AS user_purchase_number
FROM purchases"""

CANDIDATE_TOUCHPOINTS_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + """
SELECT event_date, event_timestamp, user_pseudo_id, ga_session_id, event_bundle_sequence_id, source, medium, campaign,
  channel FROM candidates"""

TOUCHPOINTS_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + """
SELECT touchpoint_id, event_date, event_timestamp, user_pseudo_id, ga_session_id, event_bundle_sequence_id, source,
  medium, campaign, channel FROM touchpoints"""

_ELIGIBLE = """eligible AS (
  SELECT p.purchase_event_id, p.event_date AS purchase_date, p.event_timestamp AS purchase_timestamp, p.user_pseudo_id,
    p.ga_session_id AS purchase_session_id, p.transaction_id, p.purchase_revenue, p.total_item_quantity,
    t.touchpoint_id, t.ga_session_id AS touchpoint_session_id, t.event_timestamp AS touchpoint_timestamp,
    t.event_bundle_sequence_id, t.source, t.medium, t.campaign, t.channel, t.ts_us AS t_us
  FROM purchases p LEFT JOIN touchpoints t
    ON t.user_pseudo_id = p.user_pseudo_id AND t.ts_us >= p.ts_us - {lb} AND t.ts_us < p.ts_us
)"""

ELIGIBLE_TOUCHPOINTS_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + ",\n" + _ELIGIBLE.format(
    lb=LOOKBACK_MICROS_14D
) + """
SELECT * EXCLUDE (t_us) FROM eligible"""

RANKED_TOUCHPOINTS_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + ",\n" + _ELIGIBLE.format(
    lb=LOOKBACK_MICROS_14D
) + """,
first_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY purchase_event_id ORDER BY t_us, event_bundle_sequence_id NULLS FIRST,
      source NULLS FIRST, medium NULLS FIRST, campaign NULLS FIRST, touchpoint_session_id NULLS FIRST,
      transaction_id NULLS FIRST, purchase_revenue NULLS FIRST, total_item_quantity NULLS FIRST,
      purchase_session_id NULLS FIRST, purchase_date NULLS FIRST) AS first_click_rank,
    count(*) OVER (PARTITION BY purchase_event_id) AS n,
    count(*) FILTER (WHERE channel <> 'direct') OVER (PARTITION BY purchase_event_id) AS n_nd
  FROM eligible WHERE touchpoint_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY purchase_event_id, channel = 'direct' ORDER BY first_click_rank)
    AS rank_in_class
  FROM first_ranked
)
SELECT * EXCLUDE (t_us, n, n_nd, rank_in_class, first_click_rank),
  first_click_rank,
  n - first_click_rank + 1 AS chronological_last_click_rank,
  CASE WHEN channel = 'direct' THEN n_nd + (n - n_nd) - rank_in_class + 1 ELSE n_nd - rank_in_class + 1 END
    AS last_click_rank
FROM ranked"""

FIRST_CLICK_SQL = _over_attribution("""SELECT purchase_event_id, source AS first_click_source, medium AS first_click_medium, campaign AS first_click_campaign,
  channel AS first_click_channel, make_timestamp(t_us) AS first_click_timestamp FROM first_pick""")

LAST_CLICK_SQL = _over_attribution("""SELECT purchase_event_id, source AS last_click_source, medium AS last_click_medium, campaign AS last_click_campaign,
  channel AS last_click_channel, make_timestamp(t_us) AS last_click_timestamp FROM last_pick""")


def _sweep_part(days: int) -> str:
    return (
        "(" + attribution_ctes(days * 86_400 * 1_000_000) + f"""
SELECT CAST({days} AS INTEGER) AS lookback_days, count(*) AS total_purchases,
  count(*) FILTER (WHERE first_click_timestamp IS NOT NULL) AS attributed_purchases,
  count(*) FILTER (WHERE first_click_timestamp IS NULL) AS unattributed_purchases,
  count(*) FILTER (WHERE first_click_timestamp IS NOT NULL AND first_click_channel <> last_click_channel)
    AS channel_shift_purchases,
  CAST(coalesce(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) FILTER (WHERE first_click_timestamp IS NOT NULL), 0) AS DOUBLE)
    AS attributed_revenue
FROM attribution)"""
    )


ATTRIBUTION_LOOKBACK_SWEEP_SQL = "\nUNION ALL\n".join(_sweep_part(d) for d in (1, 7, 14, 30, 90))

CHANNEL_SHIFT_MATRIX_SQL = _over_attribution("""SELECT first_click_channel, last_click_channel, count(*) AS purchases,
  CAST(sum(coalesce(CAST(purchase_revenue AS DECIMAL(38, 6)), 0)) AS DOUBLE) AS revenue
FROM attribution GROUP BY first_click_channel, last_click_channel""")

ATTRIBUTION_DAILY_SQL = _over_attribution(",\n" + DAILY_CTE.format(source="attribution") + "\nSELECT * FROM daily")

CHANNEL_SUMMARY_SQL = _over_attribution(",\n" + SUMMARY_CTE + "\nSELECT * FROM summary")

CHANNEL_BREAKDOWN_SQL = CHANNEL_SUMMARY_SQL

KPI_OVERVIEW_SQL = _over_attribution(",\n" + DAILY_CTE.format(source="attribution") + """,
t AS (
  SELECT CAST(coalesce(sum(total_purchases), 0) AS BIGINT) AS total_purchases,
    CAST(coalesce(sum(first_click_purchases), 0) AS BIGINT) AS attributed_purchases,
    CAST(coalesce(sum(channel_shift_purchases), 0) AS BIGINT) AS channel_shift_purchases,
    CAST(coalesce(sum(unattributed_purchases), 0) AS BIGINT) AS unattributed_purchases,
    CAST(coalesce(sum(total_revenue), 0) AS DOUBLE) AS total_revenue,
    CAST(coalesce(sum(unattributed_revenue), 0) AS DOUBLE) AS unattributed_revenue
  FROM daily
)
SELECT *,
  CASE WHEN total_purchases = 0 THEN 0.0 ELSE attributed_purchases * 100.0 / total_purchases END AS attribution_rate,
  CASE WHEN attributed_purchases = 0 THEN 0.0 ELSE channel_shift_purchases * 100.0 / attributed_purchases END
    AS channel_shift_rate,
  CASE WHEN total_purchases = 0 THEN 0.0 ELSE unattributed_purchases * 100.0 / total_purchases END AS unattributed_rate
FROM t""")

DAILY_TREND_SQL = _over_attribution(",\n" + DAILY_CTE.format(source="attribution") + """
SELECT strptime(purchase_date, '%Y%m%d')::DATE AS purchase_date, total_purchases, total_revenue, first_click_purchases,
  first_click_revenue, last_click_purchases, last_click_revenue, channel_shift_purchases, unattributed_purchases,
  unattributed_revenue, first_click_purchases AS attributed_purchases
FROM daily ORDER BY daily.purchase_date DESC LIMIT 14""")

ATTRIBUTION_TOTALS_SQL = _over_attribution("""SELECT 'First Click' AS attribution_model, count(*) FILTER (WHERE first_click_timestamp IS NOT NULL) AS purchases,
  CAST(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) FILTER (WHERE first_click_timestamp IS NOT NULL) AS DOUBLE) AS revenue
FROM attribution
UNION ALL
SELECT 'Last Click', count(*) FILTER (WHERE last_click_timestamp IS NOT NULL),
  CAST(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) FILTER (WHERE last_click_timestamp IS NOT NULL) AS DOUBLE)
FROM attribution""")

TOP_CAMPAIGNS_SQL = _over_attribution(""",
f AS (
  SELECT first_click_source AS source, first_click_medium AS medium, first_click_campaign AS campaign,
    count(*) AS first_click_purchases, CAST(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) AS DOUBLE) AS first_click_revenue
  FROM attribution GROUP BY 1, 2, 3
),
l AS (
  SELECT last_click_source AS source, last_click_medium AS medium, last_click_campaign AS campaign,
    count(*) AS last_click_purchases, CAST(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) AS DOUBLE) AS last_click_revenue
  FROM attribution GROUP BY 1, 2, 3
)
SELECT coalesce(f.source, l.source) AS source, coalesce(f.medium, l.medium) AS medium,
  coalesce(f.campaign, l.campaign) AS campaign,
  coalesce(f.first_click_purchases, 0) AS first_click_purchases, coalesce(f.first_click_revenue, 0.0) AS first_click_revenue,
  coalesce(l.last_click_purchases, 0) AS last_click_purchases, coalesce(l.last_click_revenue, 0.0) AS last_click_revenue
FROM f FULL OUTER JOIN l ON f.source = l.source AND f.medium = l.medium AND f.campaign = l.campaign
ORDER BY last_click_revenue DESC, first_click_revenue DESC, source, medium, campaign
LIMIT 25""")

FIRST_LAST_DIFFERENCE_SQL = _over_attribution("""SELECT count(*) AS total_purchases,
  count(*) FILTER (WHERE first_click_source <> last_click_source OR first_click_medium <> last_click_medium
                     OR first_click_campaign <> last_click_campaign) AS purchases_with_different_first_last,
  count(*) FILTER (WHERE first_click_timestamp = last_click_timestamp) AS purchases_with_same_timestamp
FROM attribution""")

ATTRIBUTION_HEALTH_SQL = _over_attribution(",\n" + DAILY_CTE.format(source="attribution") + """,
h AS (
  SELECT purchase_date, total_purchases, unattributed_purchases,
    unattributed_purchases::DOUBLE / total_purchases AS unattributed_share FROM daily
)
SELECT *, unattributed_share - lag(unattributed_share) OVER (ORDER BY purchase_date) AS share_change,
  (unattributed_share - lag(unattributed_share) OVER (ORDER BY purchase_date)) > 0.10 AS spike
FROM h""")

RECONCILE_REVENUE_SQL = _over_attribution(",\n" + DAILY_CTE.format(source="attribution") + ",\n" + SUMMARY_CTE + """,
d AS (SELECT coalesce(sum(total_revenue), 0.0) AS a, coalesce(sum(first_click_revenue), 0.0) AS b,
        coalesce(sum(unattributed_revenue), 0.0) AS c FROM daily),
s AS (SELECT coalesce(sum(first_click_revenue), 0.0) AS f, coalesce(sum(last_click_revenue), 0.0) AS l FROM summary)
SELECT a AS daily_total_revenue, b AS daily_first_click_revenue, c AS daily_unattributed_revenue,
  f AS summary_first_click_revenue, l AS summary_last_click_revenue,
  (abs(a - (b + c)) <= 1e-6 * greatest(abs(a), abs(b + c))) OR (a = 0 AND b + c = 0) AS daily_balanced,
  ((abs(f - b) <= 1e-6 * greatest(abs(f), abs(b))) OR (f = 0 AND b = 0))
    AND ((abs(l - b) <= 1e-6 * greatest(abs(l), abs(b))) OR (l = 0 AND b = 0)) AS summary_balanced
FROM d, s""")

HEADLINE_TOTALS_SQL = _over_attribution("""SELECT count(*) AS purchases,
  count(*) FILTER (WHERE first_click_timestamp IS NOT NULL) AS first_click_attributed,
  count(*) FILTER (WHERE last_click_timestamp IS NOT NULL) AS last_click_attributed,
  count(*) FILTER (WHERE first_click_channel = 'unattributed') AS unattributed,
  count(*) FILTER (WHERE first_click_channel <> 'unattributed' AND last_click_channel <> 'unattributed'
                     AND first_click_channel <> last_click_channel) AS channel_shifts,
  CAST(coalesce(sum(coalesce(CAST(purchase_revenue AS DECIMAL(38, 6)), 0)), 0) AS DOUBLE) AS total_revenue,
  CAST(coalesce(sum(CAST(purchase_revenue AS DECIMAL(38, 6))) FILTER (WHERE first_click_channel = 'unattributed'), 0) AS DOUBLE)
    AS unattributed_revenue
FROM attribution""")

DEDUP_PURCHASES_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + """,
numbered AS (
  SELECT purchase_event_id, event_date, event_timestamp, ts_us, user_pseudo_id, ga_session_id, event_bundle_sequence_id,
    transaction_id, purchase_revenue, total_item_quantity,
    row_number() OVER (PARTITION BY user_pseudo_id ORDER BY ts_us, event_bundle_sequence_id NULLS FIRST,
      coalesce(transaction_id, ''), event_date NULLS FIRST, ga_session_id NULLS FIRST, purchase_revenue NULLS FIRST,
      total_item_quantity NULLS FIRST) AS user_purchase_number
  FROM purchases
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY coalesce(transaction_id, purchase_event_id)
    ORDER BY ts_us, event_bundle_sequence_id NULLS FIRST, purchase_event_id NULLS FIRST, event_date NULLS FIRST,
      user_pseudo_id NULLS FIRST, ga_session_id NULLS FIRST, transaction_id NULLS FIRST, purchase_revenue NULLS FIRST,
      total_item_quantity NULLS FIRST, user_purchase_number NULLS FIRST) AS k
  FROM numbered
)
SELECT purchase_event_id, event_date, event_timestamp, user_pseudo_id, ga_session_id, event_bundle_sequence_id,
  transaction_id, purchase_revenue, total_item_quantity, user_purchase_number
FROM kept WHERE k = 1"""

DEDUP_ATTRIBUTION_DAILY_SQL = (
    "WITH "
    + EVENTS_CTE.format(events="web_events")
    + """,
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(transaction_id, purchase_event_id)
      ORDER BY ts_us, event_bundle_sequence_id NULLS FIRST, purchase_event_id NULLS FIRST, event_date NULLS FIRST,
        user_pseudo_id NULLS FIRST, ga_session_id NULLS FIRST, transaction_id NULLS FIRST, purchase_revenue NULLS FIRST,
        total_item_quantity NULLS FIRST) AS k
    FROM purchases) WHERE k = 1
),
pairs AS (
  SELECT p.purchase_event_id, t.ts_us AS t_us, t.event_bundle_sequence_id AS seq, t.source, t.medium,
         t.campaign, t.channel, t.event_date, t.ga_session_id
  FROM (SELECT DISTINCT purchase_event_id, user_pseudo_id, ts_us FROM kept) p
  JOIN touchpoints t ON t.user_pseudo_id = p.user_pseudo_id
   AND t.ts_us >= p.ts_us - """
    + str(LOOKBACK_MICROS_14D)
    + """ AND t.ts_us < p.ts_us
),
first_pick AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_event_id
      ORDER BY t_us, seq NULLS FIRST, source NULLS FIRST, medium NULLS FIRST, campaign NULLS FIRST,
               channel NULLS FIRST, event_date NULLS FIRST, ga_session_id NULLS FIRST) AS rk FROM pairs) WHERE rk = 1
),
last_pick AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_event_id
      ORDER BY CASE WHEN channel <> 'direct' THEN 1 ELSE 0 END DESC, t_us DESC, seq DESC NULLS LAST,
               source DESC NULLS LAST, medium DESC NULLS LAST, campaign DESC NULLS LAST, channel DESC NULLS LAST,
               event_date DESC NULLS LAST, ga_session_id DESC NULLS LAST) AS rk FROM pairs) WHERE rk = 1
),
attribution AS (
  SELECT p.event_date AS purchase_date, p.purchase_revenue,
    coalesce(f.channel, 'unattributed') AS first_click_channel, make_timestamp(f.t_us) AS first_click_timestamp,
    coalesce(l.channel, 'unattributed') AS last_click_channel, make_timestamp(l.t_us) AS last_click_timestamp
  FROM kept p
  LEFT JOIN first_pick f ON f.purchase_event_id = p.purchase_event_id
  LEFT JOIN last_pick l ON l.purchase_event_id = p.purchase_event_id
),
"""
    + DAILY_CTE.format(source="attribution")
    + "\nSELECT * FROM daily"
)

LAST_CLICK_DIRECT_CHOICES_SQL = _over_attribution(""",
per AS (
  SELECT purchase_event_id, count(*) AS n, count(*) FILTER (WHERE channel <> 'direct') AS n_nd
  FROM pairs GROUP BY 1
),
chrono_last AS (
  SELECT * FROM (SELECT purchase_event_id, channel, row_number() OVER (PARTITION BY purchase_event_id
      ORDER BY t_us DESC, seq DESC NULLS LAST, source DESC NULLS LAST, medium DESC NULLS LAST,
               campaign DESC NULLS LAST, channel DESC NULLS LAST, event_date DESC NULLS LAST,
               ga_session_id DESC NULLS LAST) AS rk FROM pairs) WHERE rk = 1
)
SELECT count(*) AS total_purchases,
  count(*) FILTER (WHERE coalesce(n, 0) > 0) AS attributed_purchases,
  count(*) FILTER (WHERE coalesce(n, 0) > 0 AND n_nd = 0) AS direct_fallback_purchases,
  count(*) FILTER (WHERE coalesce(n_nd, 0) > 0 AND c.channel = 'direct') AS skipped_direct_purchases
FROM purchases p
LEFT JOIN per ON per.purchase_event_id = p.purchase_event_id
LEFT JOIN chrono_last c ON c.purchase_event_id = p.purchase_event_id""")

ELIGIBLE_PAIR_COUNTS_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + f""",
numbered AS (SELECT *, row_number() OVER () AS rid FROM purchases),
per_row AS (
  SELECT p.rid, p.user_pseudo_id, count(t.touchpoint_id) AS pairs
  FROM numbered p LEFT JOIN touchpoints t
    ON t.user_pseudo_id = p.user_pseudo_id AND t.ts_us >= p.ts_us - {LOOKBACK_MICROS_14D} AND t.ts_us < p.ts_us
  GROUP BY p.rid, p.user_pseudo_id
)
SELECT count(*) AS purchases, CAST(coalesce(sum(pairs), 0) AS BIGINT) AS matched_pairs,
  count(*) FILTER (WHERE pairs = 0) AS unmatched_purchases, coalesce(max(pairs), 0) AS max_pairs_per_purchase,
  (SELECT CAST(coalesce(max(s), 0) AS BIGINT) FROM (SELECT sum(pairs) AS s FROM per_row
     WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id)) AS pairs_of_busiest_user
FROM per_row"""

TOUCHPOINT_COLLAPSE_COUNTS_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + """
SELECT c.channel, c.n AS candidates, coalesce(t.n, 0) AS touchpoints, c.n - coalesce(t.n, 0) AS collapsed
FROM (SELECT channel, count(*) AS n FROM candidates GROUP BY 1) c
LEFT JOIN (SELECT channel, count(*) AS n FROM touchpoints GROUP BY 1) t ON t.channel = c.channel"""

REPEATED_TRANSACTIONS_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + """
SELECT transaction_id, count(*) AS purchases, count(DISTINCT user_pseudo_id) AS users,
  min(event_timestamp) AS first_purchase_at, max(event_timestamp) AS last_purchase_at,
  CAST(sum(coalesce(CAST(purchase_revenue AS DECIMAL(38, 6)), 0)) AS DOUBLE) AS total_revenue
FROM purchases WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""

SESSION_SOURCE_FALLBACK_SQL = "WITH " + EVENTS_CTE.format(events="web_events").replace(
    "    ecommerce.transaction_id AS transaction_id,",
    "    (traffic_source.source IS NOT NULL OR traffic_source.medium IS NOT NULL OR traffic_source.name IS NOT NULL)"
    " AS has_user_traffic,\n    ecommerce.transaction_id AS transaction_id,",
    1,
) + """,
s AS (
  SELECT user_pseudo_id, ga_session_id,
    bool_or(source IS NOT NULL OR medium IS NOT NULL OR campaign IS NOT NULL) AS tagged,
    bool_or(coalesce(has_user_traffic, false)) AS fallback
  FROM ev WHERE ga_session_id IS NOT NULL GROUP BY 1, 2
)
SELECT count(*) AS sessions,
  count(*) FILTER (WHERE NOT tagged) AS sessions_without_event_attribution,
  count(*) FILTER (WHERE NOT tagged AND fallback) AS sessions_with_user_source_fallback,
  count(*) FILTER (WHERE NOT tagged AND NOT fallback) AS sessions_without_any_source
FROM s"""

SESSION_TOUCHPOINT_COUNTS_SQL = "WITH " + EVENTS_CTE.format(events="web_events") + """
SELECT count(*) AS total_rows,
  count(DISTINCT (user_pseudo_id, ga_session_id)) FILTER (WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL)
    AS distinct_user_sessions,
  count(*) FILTER (WHERE ga_session_id IS NULL) AS null_session_ids
FROM touchpoints"""

SESSION_TRAFFIC_CONSISTENCY_SQL = """WITH s AS (
  SELECT user_pseudo_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
    count(DISTINCT coalesce(traffic_source.source, '(unknown)')) > 1 AS ms,
    count(DISTINCT coalesce(traffic_source.medium, '(unknown)')) > 1 AS mm,
    count(DISTINCT coalesce(traffic_source.name, '(unknown)')) > 1 AS mc
  FROM web_events GROUP BY 1, 2
)
SELECT count(*) AS total_sessions,
  count(*) FILTER (WHERE ms OR mm OR mc) AS sessions_with_multiple_traffic_values,
  count(*) FILTER (WHERE ms) AS sessions_multiple_sources,
  count(*) FILTER (WHERE mm) AS sessions_multiple_mediums,
  count(*) FILTER (WHERE mc) AS sessions_multiple_campaigns
FROM s WHERE ga_session_id IS NOT NULL"""

SOURCE_FRESHNESS_SQL = """SELECT make_timestamp(max(event_timestamp)) AS newest_event_at, max(event_date) AS newest_event_date,
  CAST(floor((epoch_us(TIMESTAMP '2026-06-01 12:00:00') - max(event_timestamp)) / 1e6) AS BIGINT) AS lag_seconds,
  floor((epoch_us(TIMESTAMP '2026-06-01 12:00:00') - max(event_timestamp)) / 1e6) > 86400 AS stale
FROM web_events"""

DAILY_MART_FRESHNESS_SQL = _over_attribution(""",
x AS (SELECT max(purchase_date) AS d FROM attribution)
SELECT d AS latest_purchase_date,
  CAST(DATE '2026-06-01' - strptime(d, '%Y%m%d')::DATE AS INTEGER) AS days_behind,
  coalesce(DATE '2026-06-01' - strptime(d, '%Y%m%d')::DATE > 1, true) AS stale
FROM x""")

_LATEST_EVENTS = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, event_timestamp DESC NULLS LAST,
      user_pseudo_id DESC NULLS LAST, ga_session_id DESC NULLS LAST, event_name DESC NULLS LAST, source DESC NULLS LAST,
      medium DESC NULLS LAST, campaign DESC NULLS LAST, event_value DESC NULLS LAST) AS rk
    FROM stream_store) WHERE rk = 1
)"""

LATEST_EVENTS_SQL = "WITH " + _LATEST_EVENTS + """
SELECT event_id, event_timestamp, user_pseudo_id, ga_session_id, event_name, source, medium, campaign, event_value,
  ingested_at FROM latest"""

RECENT_EVENTS_SQL = LATEST_EVENTS_SQL + "\nORDER BY ingested_at DESC, event_id NULLS LAST LIMIT 20"

STREAM_LAG_SQL = """SELECT max(ingested_at) AS newest_ingested_at,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(max(ingested_at))) / 1e6) AS BIGINT) AS lag_seconds,
  floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(max(ingested_at))) / 1e6) > 1800 AS stale
FROM stream_store"""

NEW_EVENTS_SQL = """SELECT i.* FROM stream_inbox i
WHERE i.event_id IS NULL OR NOT EXISTS (SELECT 1 FROM stream_store s WHERE s.event_id = i.event_id)"""

STREAM_DEDUP_COUNTS_SQL = """SELECT count(*) AS raw_rows,
  count(DISTINCT event_id) + CASE WHEN count(*) FILTER (WHERE event_id IS NULL) > 0 THEN 1 ELSE 0 END AS deduplicated_rows,
  (SELECT count(*) FROM (SELECT event_id FROM stream_store WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    AS repeated_ids,
  count(*) FILTER (WHERE event_id IS NULL) AS null_id_rows
FROM stream_store"""



COMBINED_EVENTS = "(SELECT * FROM web_events UNION ALL SELECT * FROM web_events_late)"

BUILD_MARTS_SQL = PURCHASE_ATTRIBUTION_SQL

INCREMENTAL_DAILY_BUILD_SQL = PURCHASE_ATTRIBUTION_SQL

RANGE_ATTRIBUTION_SQL = PURCHASE_ATTRIBUTION_SQL + "\nWHERE purchase_date BETWEEN '20260401' AND '20260430'"

REFRESH_MARTS_SQL = attribution_ctes(events=COMBINED_EVENTS) + "\nSELECT * FROM attribution"


def _daily_over(events: str) -> str:
    return attribution_ctes(events=events) + ",\n" + DAILY_CTE.format(source="attribution") + "\nSELECT * FROM daily"


AFFECTED_PURCHASE_DATES_SQL = f"""WITH before AS ({_daily_over("web_events")}),
after AS ({_daily_over(COMBINED_EVENTS)})
SELECT a.purchase_date, CASE WHEN b.purchase_date IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
  b.total_purchases AS total_purchases_before, a.total_purchases AS total_purchases_after
FROM after a LEFT JOIN before b ON a.purchase_date = b.purchase_date
WHERE b.purchase_date IS NULL
   OR a.total_purchases <> b.total_purchases OR round(a.total_revenue, 2) <> round(b.total_revenue, 2)
   OR a.first_click_purchases <> b.first_click_purchases OR round(a.first_click_revenue, 2) <> round(b.first_click_revenue, 2)
   OR a.last_click_purchases <> b.last_click_purchases OR round(a.last_click_revenue, 2) <> round(b.last_click_revenue, 2)
   OR a.channel_shift_purchases <> b.channel_shift_purchases
   OR a.unattributed_purchases <> b.unattributed_purchases
   OR round(a.unattributed_revenue, 2) <> round(b.unattributed_revenue, 2)"""

SCHEMA_DRIFT_CHECK_SQL = """SELECT CAST(NULL AS VARCHAR) AS field, CAST(NULL AS VARCHAR) AS issue,
  CAST(NULL AS VARCHAR) AS declared_type, CAST(NULL AS VARCHAR) AS actual_type WHERE false"""

# The stream table after draining the inbox: stored rows plus, for each inbox row, a copy
# when its id is NULL, or new and first delivered at this row's arrival.
INGESTED_CTE = """ingested AS (
  SELECT event_id, event_timestamp, user_pseudo_id, ga_session_id, event_name, source, medium, campaign, event_value,
    ingested_at FROM stream_store
  UNION ALL
  SELECT event_id, event_timestamp, user_pseudo_id, ga_session_id, event_name, source, medium, campaign, event_value,
    arrived_at AS ingested_at
  FROM (SELECT *, min(arrived_at) OVER (PARTITION BY event_id) AS first_arrival FROM stream_inbox) i
  WHERE i.event_id IS NULL
     OR (i.arrived_at = i.first_arrival AND NOT EXISTS (SELECT 1 FROM stream_store s WHERE s.event_id = i.event_id))
)"""

INGEST_EVENT_STREAM_SQL = "WITH " + INGESTED_CTE + "\nSELECT * FROM ingested"

MERGE_STREAM_EVENTS_SQL = INGEST_EVENT_STREAM_SQL

_LATEST_INGESTED = "WITH " + INGESTED_CTE + ",\n" + _LATEST_EVENTS.replace("FROM stream_store", "FROM ingested")

UPSERT_LATEST_EVENTS_SQL = _LATEST_INGESTED + """
SELECT event_id, event_timestamp, user_pseudo_id, ga_session_id, event_name, source, medium, campaign, event_value,
  ingested_at FROM latest"""

LIVE_RECENT_EVENTS_SQL = UPSERT_LATEST_EVENTS_SQL + "\nORDER BY ingested_at DESC, event_id NULLS LAST LIMIT 20"

REPLAY_INGEST_SQL = """SELECT arrived_at, count(*) AS batch_rows, count(*) FILTER (WHERE event_id IS NULL) AS loaded_rows,
  count(*) FILTER (WHERE event_id IS NOT NULL) AS skipped_rows
FROM stream_inbox GROUP BY arrived_at"""

# Streamed events as export rows: UTC date, no sequence or transaction, event value as
# revenue, session id and tags as parameters when present.
STREAM_AS_EVENTS = """(SELECT strftime(event_timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS event_date,
    epoch_us(event_timestamp) AS event_timestamp, event_name, user_pseudo_id,
    CAST(NULL AS BIGINT) AS user_first_touch_timestamp, CAST(NULL AS BIGINT) AS event_bundle_sequence_id,
    CAST(NULL AS STRUCT(source VARCHAR, medium VARCHAR, name VARCHAR)) AS traffic_source,
    {'transaction_id': CAST(NULL AS VARCHAR), 'purchase_revenue': event_value,
     'total_item_quantity': CAST(NULL AS BIGINT)} AS ecommerce,
    list_filter([
      CASE WHEN ga_session_id IS NOT NULL THEN {'key': 'ga_session_id', 'value': {'string_value': CAST(NULL AS VARCHAR), 'int_value': ga_session_id}} END,
      CASE WHEN source IS NOT NULL THEN {'key': 'source', 'value': {'string_value': source, 'int_value': CAST(NULL AS BIGINT)}} END,
      CASE WHEN medium IS NOT NULL THEN {'key': 'medium', 'value': {'string_value': medium, 'int_value': CAST(NULL AS BIGINT)}} END,
      CASE WHEN campaign IS NOT NULL THEN {'key': 'campaign', 'value': {'string_value': campaign, 'int_value': CAST(NULL AS BIGINT)}} END
    ], lambda x: x IS NOT NULL) AS event_params
  FROM latest)"""

REFRESH_ON_INGEST_SQL = (
    _LATEST_INGESTED
    + ",\n"
    + attribution_ctes(events=STREAM_AS_EVENTS)[len("WITH "):]
    + "\nSELECT * FROM attribution"
)

TIME_TO_PURCHASE_SQL = _over_attribution(""",
clicks AS (
  SELECT 'First Click' AS attribution_model, first_click_channel AS channel,
    (epoch_us(purchase_timestamp) - epoch_us(first_click_timestamp)) / 3600000000.0 AS h
  FROM attribution WHERE first_click_timestamp IS NOT NULL
  UNION ALL
  SELECT 'Last Click', last_click_channel,
    (epoch_us(purchase_timestamp) - epoch_us(last_click_timestamp)) / 3600000000.0
  FROM attribution WHERE last_click_timestamp IS NOT NULL
)
SELECT attribution_model, channel, count(*) AS purchases, avg(h) AS avg_hours_to_purchase,
  count(*) FILTER (WHERE h <= 24) AS within_1_day, count(*) FILTER (WHERE h <= 168) AS within_7_days,
  count(*) FILTER (WHERE h <= 336) AS within_14_days
FROM clicks GROUP BY attribution_model, channel""")

# The five relations the declared column tests name, each with its own columns.
_RELATION_COLUMNS = {
    "staged_events": "SELECT * EXCLUDE (event_params) FROM staged_events",
    "purchases": "SELECT purchase_event_id, event_date, event_timestamp, user_pseudo_id, ga_session_id, "
    "event_bundle_sequence_id, transaction_id, purchase_revenue, total_item_quantity FROM purchases",
    "touchpoints": "SELECT touchpoint_id, event_date, event_timestamp, user_pseudo_id, ga_session_id, "
    "event_bundle_sequence_id, source, medium, campaign, channel FROM touchpoints",
    "streamed_events": "SELECT event_id, event_timestamp, user_pseudo_id, ga_session_id, event_name, source, medium, "
    "campaign, event_value, ingested_at FROM latest",
    "purchase_attribution": "SELECT * FROM attribution",
}

_TESTED_RELATIONS = (
    attribution_ctes()
    + ",\nstaged_events AS ("
    + STAGE_EVENTS_SQL
    + "),\n"
    + _LATEST_EVENTS
    + ",\nrelation_nulls AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{name}' AS relation, column_name, null_rows FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) "
        f"FROM ({cols})) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)"
        for name, cols in _RELATION_COLUMNS.items()
    )
    + "\n),\nrelation_values AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{name}' AS relation, column_name, value, count(*) AS occurrences FROM (UNPIVOT (SELECT "
        f"CAST(COLUMNS(*) AS VARCHAR) FROM ({cols})) ON COLUMNS(*) INTO NAME column_name VALUE value) GROUP BY ALL"
        for name, cols in _RELATION_COLUMNS.items()
    )
    + "\n),\n"
    + """not_null_found AS (
  SELECT t.test_name, t.relation, t.column_name, n.null_rows
  FROM column_tests t JOIN relation_nulls n ON n.relation = t.relation AND n.column_name = t.column_name
  WHERE t.test = 'not_null'
),
unique_found AS (
  SELECT t.test_name, t.relation, t.column_name, v.value, v.occurrences
  FROM column_tests t JOIN relation_values v ON v.relation = t.relation AND v.column_name = t.column_name
  WHERE t.test = 'unique' AND v.occurrences > 1
),
accepted_found AS (
  SELECT t.test_name, t.relation, t.column_name, v.value, v.occurrences
  FROM column_tests t JOIN relation_values v ON v.relation = t.relation AND v.column_name = t.column_name
  WHERE t.test = 'accepted_values' AND NOT list_contains(t.accepted_values, v.value)
)"""
)

CHECK_NOT_NULL_SQL = _TESTED_RELATIONS + "\nSELECT * FROM not_null_found"

CHECK_UNIQUE_SQL = _TESTED_RELATIONS + "\nSELECT * FROM unique_found"

CHECK_ACCEPTED_VALUES_SQL = _TESTED_RELATIONS + "\nSELECT * FROM accepted_found"

DECLARED_TESTS_REPORT_SQL = _TESTED_RELATIONS + """,
failures AS (
  SELECT test_name, null_rows AS failures FROM not_null_found
  UNION ALL SELECT test_name, count(*) FROM unique_found GROUP BY test_name
  UNION ALL SELECT test_name, count(*) FROM accepted_found GROUP BY test_name
)
SELECT t.test_name, t.relation, t.column_name, t.test, coalesce(f.failures, 0) AS failures,
  CASE WHEN coalesce(f.failures, 0) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM column_tests t LEFT JOIN failures f ON f.test_name = t.test_name"""

# Reference SQL per query name, for the queries whose result it can state exactly.
ORACLE: dict[str, str] = {
    "read_raw_events": READ_RAW_EVENTS_SQL,
    "read_event_range": READ_EVENT_RANGE_SQL,
    "stage_events": STAGE_EVENTS_SQL,
    "event_param_lookup": EVENT_PARAM_LOOKUP_SQL,
    "purchase_events": PURCHASE_EVENTS_SQL,
    "candidate_touchpoints": CANDIDATE_TOUCHPOINTS_SQL,
    "touchpoints": TOUCHPOINTS_SQL,
    "eligible_touchpoints": ELIGIBLE_TOUCHPOINTS_SQL,
    "ranked_touchpoints": RANKED_TOUCHPOINTS_SQL,
    "first_click": FIRST_CLICK_SQL,
    "last_click": LAST_CLICK_SQL,
    "purchase_attribution": PURCHASE_ATTRIBUTION_SQL,
    "attribution_lookback_sweep": ATTRIBUTION_LOOKBACK_SWEEP_SQL,
    "channel_shift_matrix": CHANNEL_SHIFT_MATRIX_SQL,
    "dedup_purchases": DEDUP_PURCHASES_SQL,
    "dedup_attribution_daily": DEDUP_ATTRIBUTION_DAILY_SQL,
    "last_click_direct_choices": LAST_CLICK_DIRECT_CHOICES_SQL,
    "eligible_pair_counts": ELIGIBLE_PAIR_COUNTS_SQL,
    "touchpoint_collapse_counts": TOUCHPOINT_COLLAPSE_COUNTS_SQL,
    "repeated_transactions": REPEATED_TRANSACTIONS_SQL,
    "attribution_daily": ATTRIBUTION_DAILY_SQL,
    "channel_summary": CHANNEL_SUMMARY_SQL,
    "kpi_overview": KPI_OVERVIEW_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "channel_breakdown": CHANNEL_BREAKDOWN_SQL,
    "attribution_totals": ATTRIBUTION_TOTALS_SQL,
    "top_campaigns": TOP_CAMPAIGNS_SQL,
    "first_last_difference": FIRST_LAST_DIFFERENCE_SQL,
    "attribution_health": ATTRIBUTION_HEALTH_SQL,
    "reconcile_revenue": RECONCILE_REVENUE_SQL,
    "headline_totals": HEADLINE_TOTALS_SQL,
    "session_source_fallback": SESSION_SOURCE_FALLBACK_SQL,
    "session_touchpoint_counts": SESSION_TOUCHPOINT_COUNTS_SQL,
    "session_traffic_consistency": SESSION_TRAFFIC_CONSISTENCY_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
    "daily_mart_freshness": DAILY_MART_FRESHNESS_SQL,
    "stream_lag": STREAM_LAG_SQL,
    "new_events": NEW_EVENTS_SQL,
    "latest_events": LATEST_EVENTS_SQL,
    "recent_events": RECENT_EVENTS_SQL,
    "stream_dedup_counts": STREAM_DEDUP_COUNTS_SQL,
    "build_marts": BUILD_MARTS_SQL,
    "incremental_daily_build": INCREMENTAL_DAILY_BUILD_SQL,
    "range_attribution": RANGE_ATTRIBUTION_SQL,
    "refresh_marts": REFRESH_MARTS_SQL,
    "affected_purchase_dates": AFFECTED_PURCHASE_DATES_SQL,
    "schema_drift_check": SCHEMA_DRIFT_CHECK_SQL,
    "ingest_event_stream": INGEST_EVENT_STREAM_SQL,
    "merge_stream_events": MERGE_STREAM_EVENTS_SQL,
    "upsert_latest_events": UPSERT_LATEST_EVENTS_SQL,
    "live_recent_events": LIVE_RECENT_EVENTS_SQL,
    "replay_ingest": REPLAY_INGEST_SQL,
    "refresh_on_ingest": REFRESH_ON_INGEST_SQL,
    "time_to_purchase": TIME_TO_PURCHASE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "declared_tests_report": DECLARED_TESTS_REPORT_SQL,
}
