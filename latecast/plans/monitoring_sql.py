"""DuckDB reference SQL for the queries in ``monitoring`` that have exact results."""

from latecast.plans.shared_sql import (
    EVENTS_CTE,
    FEATURES_CTE,
    LATEST_PREDICTIONS_CTE,
    SCORED_CTE,
    WINDOW_STATES_CTE,
    number,
    safe_divide_sql,
    union_all_sql,
)
from latecast.schemas import CATEGORICAL_FEATURES, EVENT_FIELDS, NUMERIC_FEATURES

_AS_OF = "TIMESTAMP '2025-04-02 12:00:00'"
_STATUS_EXPR = "if(recent_predictions > 0 AND total_aggregates > 0, 'HEALTHY', 'DEGRADED') AS status"

LATEST_PREDICTIONS = f"""
WITH {SCORED_CTE}
SELECT message_id, (row_number() OVER (ORDER BY event_time DESC, message_id DESC))::INT AS position,
    event_time, market, late_prob, (late_prob >= 0.5)::INT AS predicted_late, ingest_batch_id
FROM (SELECT DISTINCT * FROM scored WHERE event_time IS NOT NULL)
QUALIFY position <= 100
"""

PREDICTION_RISK_TIERS = """
SELECT DISTINCT message_id, order_item_id, late_prob, 1 - late_prob AS on_time_prob,
    CASE WHEN late_prob > 0.7 THEN 'act' WHEN late_prob > 0.5 THEN 'monitor'
        ELSE 'normal' END AS tier,
    if(late_prob > 0.5, late_prob - 0.5, NULL) AS excess_risk
FROM stream_predictions
"""

ORDER_RISK_WATCHLIST = f"""
WITH {LATEST_PREDICTIONS_CTE}
SELECT order_id, if(max(late_prob) > 0.7, 'act', 'monitor') AS tier,
    max(late_prob) AS max_late_prob,
    first(order_item_id ORDER BY late_prob DESC, order_item_id) AS riskiest_item_id,
    count(*) AS n_lines, count(*) FILTER (late_prob > 0.5) AS n_risky_lines,
    sum({number("item_price")} * item_quantity) AS order_amount
FROM newest WHERE order_id IS NOT NULL GROUP BY order_id HAVING max(late_prob) > 0.5
"""

BATCH_DELIVERY_AUDIT = """
WITH batches AS (
    SELECT ingest_batch_id AS id, count(*) - count(DISTINCT message_id) AS surplus,
        lead(ingest_batch_id) OVER (ORDER BY ingest_batch_id) AS next_id
    FROM stream_predictions GROUP BY ingest_batch_id)
SELECT id AS first_batch_id, id AS last_batch_id, 'replayed' AS finding, surplus AS surplus_rows
FROM batches WHERE surplus > 0
UNION ALL
SELECT id + 1, next_id - 1, 'missing', NULL FROM batches WHERE next_id - 1 > id
"""

DASHBOARD_REFRESH = f"""
WITH {WINDOW_STATES_CTE},
loaded AS (
    SELECT window_start, window_end, market, avg_late_prob, event_count
    FROM states ORDER BY window_start DESC, market NULLS LAST LIMIT 500)
(SELECT 'recent' AS panel, * FROM loaded ORDER BY window_start DESC, market NULLS LAST LIMIT 50)
UNION ALL
SELECT 'latest', * FROM loaded WHERE window_start = (SELECT max(window_start) FROM loaded)
UNION ALL
SELECT 'trend', window_start, NULL, NULL, avg(avg_late_prob), NULL FROM loaded GROUP BY window_start
"""

LATEST_WINDOW_BY_MARKET = f"""
WITH {WINDOW_STATES_CTE}
SELECT market, window_start, avg_late_prob, event_count, batch_id
FROM states WHERE window_start = (SELECT max(window_start) FROM states)
"""

RISK_TREND = f"""
WITH {WINDOW_STATES_CTE}
SELECT window_start, count(*) AS n_markets, sum(event_count)::BIGINT AS event_count,
    avg(avg_late_prob) AS mean_of_markets,
    {safe_divide_sql("sum(avg_late_prob * event_count)", "sum(event_count)")} AS weighted_mean
FROM states GROUP BY window_start
"""

HEALTH_REPORT = f"""
WITH {SCORED_CTE}, {WINDOW_STATES_CTE},
figures AS (
    SELECT count(*) AS recent_predictions, coalesce(max(event_ts), 'N/A') AS latest_timestamp,
        (SELECT count(*) FROM logged) AS total_aggregates,
        (SELECT count(*) FROM logged WHERE window_start >= {_AS_OF} - INTERVAL 10 MINUTE)
            AS recent_aggregates
    FROM scored WHERE event_time > {_AS_OF} - INTERVAL 5 MINUTE)
SELECT {_AS_OF} AS as_of, {_STATUS_EXPR},
    struct_pack(recent_predictions, latest_timestamp) AS predictions,
    struct_pack(total_aggregates, recent_aggregates) AS aggregates
FROM figures
"""

MARKET_FRESHNESS = f"""
WITH {SCORED_CTE}, {WINDOW_STATES_CTE},
p AS (
    SELECT market, count(*) FILTER (event_time > {_AS_OF} - INTERVAL 5 MINUTE) AS recent,
        max(event_time) AS latest_event_time
    FROM scored GROUP BY market),
a AS (
    SELECT market, count(*) AS total,
        count(*) FILTER (window_start >= {_AS_OF} - INTERVAL 10 MINUTE) AS recent
    FROM logged GROUP BY market),
figures AS (
    SELECT coalesce(p.market, a.market) AS market, coalesce(p.recent, 0) AS recent_predictions,
        latest_event_time, coalesce(total, 0) AS total_aggregates,
        coalesce(a.recent, 0) AS recent_aggregates
    FROM p FULL JOIN a ON p.market IS NOT DISTINCT FROM a.market)
SELECT market, {_STATUS_EXPR}, * EXCLUDE (market) FROM figures
"""

HEALTH_HISTORY = f"""
WITH {SCORED_CTE}, {WINDOW_STATES_CTE},
figures AS (
    SELECT as_of,
        (SELECT count(*) FROM scored
            WHERE event_time <= as_of AND event_time > as_of - INTERVAL 5 MINUTE)
            AS recent_predictions,
        (SELECT count(*) FROM logged WHERE window_start <= as_of) AS total_aggregates,
        (SELECT count(*) FROM logged
            WHERE window_start BETWEEN as_of - INTERVAL 10 MINUTE AND as_of) AS recent_aggregates
    FROM generate_series(TIMESTAMP '2025-03-31 12:10:00', {_AS_OF}, INTERVAL 10 MINUTE)
        AS checks(as_of))
SELECT as_of, {_STATUS_EXPR}, * EXCLUDE (as_of) FROM figures
"""

EVENT_SCHEMA_DRIFT = f"""
WITH {EVENTS_CTE}
SELECT json_key, json_type, json_key IN {tuple(key for key, _, _ in EVENT_FIELDS)} AS is_declared,
    count(*) AS n_messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members GROUP BY json_key, json_type
"""

EVENT_RATIO_MISMATCHES = f"""
WITH {EVENTS_CTE}
SELECT message_id, item_price, item_discount, discount_ratio AS sent_ratio,
    if(item_price > 0, item_discount / item_price, 0) AS computed_ratio
FROM usable WHERE abs(sent_ratio - computed_ratio) > 1e-4
"""

_UNSEEN_TEMPLATE = """(
WITH unseen AS (SELECT {0}::TEXT AS value FROM live ANTI JOIN order_lines USING ({0})
    WHERE {0} IS NOT NULL)
SELECT '{0}' AS feature, count(*) AS n_predictions, count(*) - count({0}) AS n_null,
    (SELECT count(*) FROM unseen) AS n_unseen,
    (SELECT count(*) FROM unseen) / nullif(count(*), 0) AS unseen_share,
    (SELECT value FROM unseen GROUP BY value ORDER BY count(*) DESC, value LIMIT 1)
        AS commonest_unseen
FROM live)"""
UNSEEN_CATEGORY_SHARE = f"""
WITH live AS (SELECT DISTINCT * FROM stream_predictions)
SELECT * FROM ({union_all_sql(_UNSEEN_TEMPLATE, CATEGORICAL_FEATURES)})
"""

_DRIFT_TEMPLATE = f"""
SELECT '{{0}}' AS feature, n_history, count(value) AS n_live, history_mean, avg(value) AS live_mean,
    history_stddev, {safe_divide_sql("live_mean - history_mean", "history_stddev")} AS mean_shift,
    count(*) FILTER (value < lowest OR value > highest) AS n_out_of_range
FROM (SELECT count({{0}}) AS n_history, avg({{0}}) AS history_mean,
        stddev_samp({{0}}) AS history_stddev, min({{0}}) AS lowest, max({{0}}) AS highest
    FROM features)
LEFT JOIN (SELECT {number("{0}")} AS value FROM live) ON true
GROUP BY n_history, history_mean, history_stddev"""
NUMERIC_FEATURE_DRIFT = f"""
WITH {FEATURES_CTE}, live AS (SELECT DISTINCT * FROM stream_predictions)
{union_all_sql(_DRIFT_TEMPLATE, NUMERIC_FEATURES)}
"""

CONFLICTING_PREDICTIONS = """
WITH advised AS (
    SELECT DISTINCT order_item_id, ingest_batch_id, message_id, late_prob,
        CASE WHEN late_prob > 0.7 THEN 'act' WHEN late_prob > 0.5 THEN 'monitor'
            ELSE 'normal' END AS tier
    FROM stream_predictions WHERE order_item_id IS NOT NULL)
SELECT order_item_id, count(*) AS n_scores,
    min(late_prob) AS min_late_prob, max(late_prob) AS max_late_prob,
    last(late_prob ORDER BY ingest_batch_id, message_id) AS newest_late_prob,
    last(tier ORDER BY ingest_batch_id, message_id) AS newest_tier
FROM advised GROUP BY order_item_id HAVING count(DISTINCT tier) > 1
"""

EVENT_RESEND_DELAYS = f"""
WITH {EVENTS_CTE},
resent AS (
    SELECT count(*) - 1 AS n_copies,
        (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 60e6 AS minutes
    FROM usable GROUP BY order_item_id, payload HAVING count(*) > 1)
SELECT 10 * ceil(minutes / 10)::BIGINT AS within_minutes, count(*) AS n_events,
    sum(n_copies)::BIGINT AS n_copies
FROM resent GROUP BY ALL
"""
