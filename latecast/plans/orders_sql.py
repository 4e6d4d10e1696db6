"""DuckDB reference SQL for the queries in ``orders``."""

from latecast.operators.audits import VOCABULARY_FIELDS
from latecast.operators.sampling import VALIDATION_SAMPLE_FIELDS
from latecast.plans.shared_sql import FEATURES_CTE, union_all_sql
from latecast.schemas import SAFE_FEATURES

SAFE_FEATURE_TABLE = f"""
WITH {FEATURES_CTE}
SELECT order_item_id, label, {", ".join(SAFE_FEATURES)} FROM features
"""

OUTCOME_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT order_item_id, order_time, ship_time, shipping_delay_days,
    if(sales_amount > 0, order_profit / sales_amount, 0) AS profit_margin_ratio
FROM features
"""

LINE_AMOUNTS = f"""
WITH {FEATURES_CTE}
SELECT order_item_id, order_amount, order_amount - item_discount AS net_amount,
    if(order_amount > 0, order_profit / order_amount, NULL) AS profit_ratio,
    if(item_discount_rate > 1, item_discount_rate / 100, item_discount_rate) AS discount_rate,
    if(discount_ratio IS NULL, NULL, least(1, greatest(0, discount_ratio)))
        AS clamped_discount_ratio
FROM features
"""

COMPLETE_CASE_LINES = f"""
WITH {FEATURES_CTE}
SELECT * FROM (
    SELECT order_item_id, label, shipping_mode, order_region, item_quantity, item_price,
        item_discount, order_profit, days_real, days_scheduled, shipping_delay_days
    FROM features)
WHERE COLUMNS(*) IS NOT NULL
"""

VALIDATION_SAMPLE = f"""
SELECT order_item_id, {", ".join(VALIDATION_SAMPLE_FIELDS)}
FROM order_lines ORDER BY order_item_id LIMIT 100
"""

ORDER_TIME_PARSE_FAILURES = f"""
WITH {FEATURES_CTE}
SELECT order_item_id, 'order_date' AS column_name, order_id, order_date AS raw_text
FROM features WHERE order_date IS NOT NULL AND order_time IS NULL
UNION ALL
SELECT order_item_id, 'shipping_date', order_id, shipping_date
FROM features WHERE shipping_date IS NOT NULL AND ship_time IS NULL
"""

SHIPPED_BEFORE_ORDERED = f"""
WITH {FEATURES_CTE}
SELECT order_item_id, order_id, order_time, ship_time,
    date_diff('minute', ship_time, order_time) AS minutes_early
FROM features WHERE ship_time < order_time
"""

DISCOUNT_RATE_MISMATCHES = f"""
WITH {FEATURES_CTE}
SELECT order_item_id, order_id, item_price, item_discount, item_discount_rate,
    discount_ratio AS computed_ratio, abs(discount_ratio - item_discount_rate) AS abs_diff
FROM features WHERE item_price > 0 AND abs_diff > 1e-6
"""

DISCOUNT_AUDIT_SUMMARY = f"""
WITH {FEATURES_CTE},
verdicts AS (
    SELECT if(item_discount_rate > 1, item_discount_rate / 100, item_discount_rate) AS rate,
        CASE WHEN item_price IS NULL OR item_price <= 0 OR item_discount IS NULL
                OR item_discount_rate IS NULL THEN 'not_comparable'
            WHEN abs(discount_ratio - item_discount_rate) <= 1e-6 THEN 'match'
            WHEN abs(discount_ratio - rate) <= 1e-6 THEN 'percent'
            WHEN abs(item_discount - rate * item_price) <= 51e-4 THEN 'rounding'
            WHEN abs(item_discount - rate * item_price * item_quantity) <= 51e-4 THEN 'whole_line'
            ELSE 'unexplained' END AS verdict
    FROM features)
SELECT verdict, count(*) AS n_lines, count(*) / (SELECT count(*) FROM order_lines) AS share
FROM verdicts GROUP BY verdict
"""

DELIVERY_STATUS_AUDIT = """
SELECT delivery_status, count(*) AS n_lines,
    100 * count(*) / (SELECT count(*) FROM order_lines) AS pct,
    count(*) FILTER (late_delivery_risk = 1) AS n_late,
    count(*) - count(*) FILTER (late_delivery_risk IN (0, 1)) AS n_unlabelled,
    count(*) FILTER (late_delivery_risk = 0 AND delivery_status = 'Late delivery'
        OR late_delivery_risk = 1 AND delivery_status <> 'Late delivery') AS n_conflicts
FROM order_lines GROUP BY delivery_status
"""

_FIELD_VALUES_TEMPLATE = "SELECT '{0}' AS field_name, {0} AS found_value FROM order_lines WHERE {0} IS NOT NULL"
DOMAIN_VALUE_AUDIT = f"""
SELECT field_name, found_value, count(*) AS n_lines
FROM ({union_all_sql(_FIELD_VALUES_TEMPLATE, VOCABULARY_FIELDS)}) AS found
WHERE NOT EXISTS (
    SELECT 1 FROM allowed_values
    WHERE allowed_values.field_name = found.field_name AND allowed_value = found_value)
GROUP BY ALL
"""
