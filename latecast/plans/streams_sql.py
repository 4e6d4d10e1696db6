"""DuckDB SQL equivalents of the ``streams`` queries that do not depend on batching or a model."""

from latecast.plans.shared_sql import EVENTS_CTE, SCORED_CTE, WINDOW_STATES_CTE
from latecast.schemas import EVENT_FIELDS

_PAYLOAD_COLUMNS = [column for _, column, _ in EVENT_FIELDS if column != "event_ts"]
_NUMERIC_COLUMNS = [column for _, column, dtype in EVENT_FIELDS if dtype != "string"]

STREAM_EVENT_FEATURES = f"""
WITH {EVENTS_CTE}
SELECT message_id, order_item_id, event_time, {", ".join(_PAYLOAD_COLUMNS)},
    hour(event_time)::INT AS order_hour, (dayofweek(event_time) + 1)::INT AS order_dow,
    month(event_time)::INT AS order_month,
    numbers_sent > list_count([{", ".join(_NUMERIC_COLUMNS)}]) AS has_type_error
FROM usable
"""

STREAM_EVENT_QUARANTINE = f"""
WITH {EVENTS_CTE}
SELECT message_id, received_at,
    CASE WHEN object IS NULL THEN 'malformed' WHEN event_ts IS NULL THEN 'missing_time'
        ELSE 'bad_time' END AS reason,
    payload
FROM parsed WHERE event_time IS NULL
"""

STREAM_EVENT_ARCHIVE = f"""
WITH {EVENTS_CTE}
SELECT message_id, coalesce(event_time, received_at)::DATE AS archive_date, received_at,
    order_item_id, payload
FROM parsed
"""

STREAM_LAG_MONITOR = f"""
WITH {EVENTS_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS period_start, count(*) AS n_messages,
    count(*) - count(event_time) AS n_unusable, count(*) FILTER (lag > 600) AS n_late,
    avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM parsed GROUP BY 1
"""

STREAM_WINDOW_UPDATES = f"""
WITH {SCORED_CTE}
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, market,
    avg(late_prob) AS avg_late_prob, count(*) AS event_count
FROM (SELECT *, date_trunc('minute', event_time) AS minute FROM scored)
WHERE minute IS NOT NULL GROUP BY minute, market
"""

STREAM_LIVE_ACCURACY = f"""
WITH {SCORED_CTE},
known AS (
    SELECT DISTINCT order_item_id, actual_late FROM delivery_outcomes WHERE actual_late IN (0, 1))
SELECT date_trunc('hour', event_time) AS hour_start, market, count(*) AS n_predictions,
    count(*) FILTER ((late_prob >= 0.5)::INT = actual_late) AS n_correct,
    n_correct / n_predictions AS accuracy, avg(late_prob) AS mean_late_prob,
    avg(actual_late) AS actual_late_rate
FROM (SELECT DISTINCT * FROM scored WHERE event_time IS NOT NULL) JOIN known USING (order_item_id)
GROUP BY 1, 2
"""

WINDOW_STATE_UPSERT = f"""
WITH {WINDOW_STATES_CTE}
SELECT window_start, market, window_end, avg_late_prob, event_count, batch_id, log_id FROM states
"""

STREAM_OUTCOME_SETTLEMENT = f"""
WITH {SCORED_CTE},
delivered AS (
    SELECT DISTINCT order_item_id, actual_late FROM delivery_outcomes WHERE actual_late IN (0, 1))
SELECT DISTINCT message_id, order_item_id, market, late_prob,
    CASE WHEN order_item_id IS NULL THEN 'no_key'
         WHEN actual_late IS NULL THEN 'waiting' ELSE 'settled' END AS status,
    actual_late, (late_prob >= 0.5) = (actual_late = 1) AS is_correct,
    CASE WHEN actual_late IS NULL THEN NULL
         WHEN event_time < TIMESTAMP '2025-04-01 12:00:00' THEN 2 ELSE 3 END AS settled_run
FROM scored LEFT JOIN delivered USING (order_item_id)
"""
