"""DuckDB SQL equivalents of the ``profiling`` queries."""

from itertools import combinations

from latecast.operators.lateness import BANDED_MEASURES, OUTCOME_MEASURES
from latecast.plans.shared_sql import (
    CATEGORY_VALUES_CTE,
    FEATURES_CTE,
    safe_divide_sql,
    union_all_sql,
)
from latecast.schemas import NUMERIC_FEATURES, ORDER_LINES, SAFE_FEATURES, TIME_FEATURES


def _null_counts_cte(table: str, columns) -> str:
    template = f"""
        SELECT '{{0}}' AS column_name, count(*) AS n_all, count(*) FILTER (
            {{0}} IS NULL OR typeof({{0}}) = 'DOUBLE' AND {{0}}::TEXT LIKE '%nan') AS n_missing
        FROM {table}"""
    return f"missing AS ({union_all_sql(template, columns)})"


def _correlations_sql(column_pairs) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_lines,
            if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM (SELECT * REPLACE (if(label IN (0, 1), label, NULL) AS label) FROM features)
        WHERE {a} IS NOT NULL AND {b} IS NOT NULL""" for a, b in column_pairs
    )


def _labeled_values_cte(columns) -> str:
    template = """SELECT '{0}' AS measure, {0}::DOUBLE AS value, label
        FROM features WHERE label IN (0, 1) AND {0} IS NOT NULL"""
    return f"measured AS ({union_all_sql(template, columns)})"


_NULLS_AND_BALANCE = """
(SELECT 'nulls' AS section, column_name AS item, n_missing::DOUBLE AS figure
    FROM missing ORDER BY n_missing DESC, column_name LIMIT 15)
UNION ALL
SELECT 'class_balance', label::TEXT, count(*) FROM features GROUP BY label"""

_LATE_RATE_TEMPLATE = (
    "SELECT '{0}', {0}, avg(label) FILTER (label IN (0, 1)) FROM features GROUP BY {0}"
)
ORDER_PROFILE_REPORT = f"""
WITH {FEATURES_CTE}, {_null_counts_cte("features", ("label", *SAFE_FEATURES))}
{_NULLS_AND_BALANCE}
UNION ALL
SELECT 'rows', 'all', count(*) FROM features
UNION ALL
SELECT 'label_correlation', variable_a, correlation
FROM ({_correlations_sql((feature, "label") for feature in NUMERIC_FEATURES)})
UNION ALL
{union_all_sql(_LATE_RATE_TEMPLATE, ("shipping_mode", "order_region"))}
"""

_PROFIT_TEMPLATE = "SELECT 'order_profit', '{0}', {0}(order_profit) FROM features"
OUTCOME_PROFILE_REPORT = f"""
WITH {FEATURES_CTE}, {_null_counts_cte("order_lines", ORDER_LINES)}
{_NULLS_AND_BALANCE}
UNION ALL
SELECT 'delay', 'mean', avg(shipping_delay_days) FROM features
UNION ALL
SELECT 'delay', 'discount_correlation', correlation
FROM ({_correlations_sql([("shipping_delay_days", "discount_ratio")])})
UNION ALL
{union_all_sql(_PROFIT_TEMPLATE, ("count", "mean", "stddev", "min", "max"))}
"""

CLASS_BALANCE = """
SELECT late_delivery_risk AS label, count(*) AS n_lines,
    count(*) / (SELECT count(*) FROM order_lines) AS share
FROM order_lines GROUP BY 1
"""

COLUMN_NULL_COUNTS = f"""
WITH {_null_counts_cte("order_lines", ORDER_LINES)}
SELECT column_name, n_missing, {safe_divide_sql("n_missing", "n_all")} AS missing_share,
    (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS position
FROM missing
"""

_SUMMARY_TEMPLATE = """SELECT '{0}' AS measure, count({0}) AS n_values, avg({0}) AS mean,
    stddev_samp({0}) AS stddev, min({0})::DOUBLE AS min_value, max({0})::DOUBLE AS max_value
FROM features"""
NUMERIC_SUMMARY = f"""
WITH {FEATURES_CTE}
{union_all_sql(_SUMMARY_TEMPLATE, (*NUMERIC_FEATURES, "order_profit", "shipping_delay_days"))}
"""

CORRELATION_MATRIX = f"""
WITH {FEATURES_CTE}
{_correlations_sql(combinations((*NUMERIC_FEATURES, "label"), 2))}
"""

LATE_RATE_BY_CATEGORY = f"""
WITH {FEATURES_CTE}, {CATEGORY_VALUES_CTE},
rates AS (
    SELECT feature, category_value, count(*) AS n_lines,
        count(*) FILTER (label IN (0, 1)) AS n_labelled, count(*) FILTER (label = 1) AS n_late,
        {safe_divide_sql("n_late", "n_labelled")} AS late_rate, n_late / n_lines AS late_share
    FROM category_values GROUP BY feature, category_value)
SELECT *, (row_number() OVER (
    PARTITION BY feature ORDER BY late_rate DESC NULLS LAST, category_value NULLS LAST))::INT
    AS position
FROM rates
"""

_LATE_RATE_BY_TIME_TEMPLATE = """SELECT '{0}' AS feature, {0} AS time_value, count(*) AS n_lines,
    sum(label)::BIGINT AS n_late, avg(label) AS late_rate
FROM features WHERE label IN (0, 1) GROUP BY {0}"""
LATE_RATE_BY_ORDER_TIME = f"""
WITH {FEATURES_CTE}
{union_all_sql(_LATE_RATE_BY_TIME_TEMPLATE, TIME_FEATURES)}
"""

LATE_RATE_BY_VALUE_BAND = f"""
WITH {FEATURES_CTE}, {_labeled_values_cte(BANDED_MEASURES)},
banded AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY measure ORDER BY value) - 1)
        // count(*) OVER (PARTITION BY measure) AS band
    FROM measured)
SELECT measure, band::INT AS band, min(value) AS min_value, max(value) AS max_value,
    count(*) AS n_lines, avg(label) AS late_rate
FROM banded GROUP BY ALL
"""

LATE_RATE_BY_CUSTOMER = f"""
WITH {FEATURES_CTE}
SELECT customer_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT order_id) FILTER (label = 1) AS n_late_orders,
    avg(label) FILTER (label IN (0, 1)) AS late_rate,
    coalesce(sum(sales_amount) FILTER (label = 1), 0) AS late_sales,
    avg(shipping_delay_days) AS avg_delay_days
FROM features GROUP BY customer_id
"""

# AUC from the Mann-Whitney U statistic, using the late class's rank sum and average ranks for ties.
LEAKAGE_SCREEN = f"""
WITH {FEATURES_CTE}, {_labeled_values_cte(NUMERIC_FEATURES + OUTCOME_MEASURES)},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY measure ORDER BY value)
        + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS mean_rank
    FROM measured)
SELECT measure, measure IN {NUMERIC_FEATURES} AS is_safe,
    count(*) FILTER (label = 1) AS n_late, count(*) FILTER (label = 0) AS n_on_time,
    {safe_divide_sql("sum(mean_rank * label) - n_late * (n_late + 1) / 2", "n_late * n_on_time")} AS auc
FROM unnest({list(NUMERIC_FEATURES + OUTCOME_MEASURES)}) AS names(measure)
LEFT JOIN ranked USING (measure)
GROUP BY measure
"""

SHIPPING_PROMISE_AUDIT = """
WITH placed AS (
    SELECT shipping_mode, days_scheduled, days_real,
        row_number() OVER (promise ORDER BY days_real) AS place, count(*) OVER promise AS n
    FROM order_lines WHERE days_scheduled IS NOT NULL AND days_real IS NOT NULL
    WINDOW promise AS (PARTITION BY shipping_mode, days_scheduled))
SELECT shipping_mode, days_scheduled, count(*) AS n_lines,
    avg((days_real > days_scheduled)::INT) AS broken_share, avg(days_real) AS mean_days_real,
    min(days_real) FILTER (10 * place >= 9 * n) AS dependable_days
FROM placed GROUP BY ALL
"""
