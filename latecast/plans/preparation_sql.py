"""DuckDB SQL equivalents of the ``preparation`` queries that have exact results."""

from latecast.plans.shared_sql import (
    CATEGORY_VALUES_CTE,
    FEATURES_CTE,
    NUMERIC_VALUES_CTE,
    union_all_sql,
)
from latecast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SAFE_FEATURES

CLASS_WEIGHTED_LINES = """
WITH balance AS (
    SELECT greatest(count(*) FILTER (late_delivery_risk = 0), 1)
        / greatest(count(*) FILTER (late_delivery_risk = 1), 1) AS late_weight
    FROM order_lines)
SELECT order_item_id, late_delivery_risk AS label,
    if(late_delivery_risk = 1, (SELECT late_weight FROM balance), 1) AS weight
FROM order_lines
"""

_CARDINALITY_TEMPLATE = """SELECT '{0}' AS feature, count(*) AS n_distinct, count({0}) AS n_values
FROM (SELECT DISTINCT {0} FROM order_lines)"""
_ENCODING_PLAN_CTE = f"""
plan AS (
    SELECT feature, n_distinct, if(n_distinct <= 50, 'one_hot', 'index') AS encoding,
        if(n_distinct <= 50, n_values, 1)::INT AS width
    FROM ({union_all_sql(_CARDINALITY_TEMPLATE, CATEGORICAL_FEATURES)}))"""

CATEGORY_ENCODING_PLAN = f"WITH {_ENCODING_PLAN_CTE} SELECT * FROM plan"

_NULL_INDEX_TEMPLATE = "SELECT '{0}', NULL, count(DISTINCT {0})::INT, count(*) - count({0}) FROM order_lines"
_CATEGORY_INDEX_CTE = f"""
indexed AS (
    SELECT feature, category_value,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category_value) - 1)::INT
            AS value_index,
        count(*) AS n_lines
    FROM category_values WHERE category_value IS NOT NULL GROUP BY feature, category_value
    UNION ALL
    {union_all_sql(_NULL_INDEX_TEMPLATE, CATEGORICAL_FEATURES)})"""

CATEGORY_INDEX = f"WITH {FEATURES_CTE}, {CATEGORY_VALUES_CTE}, {_CATEGORY_INDEX_CTE} SELECT * FROM indexed"

# Builds the dense feature matrix in long format, with one row per order line and slot.
_VECTOR_ENTRIES_CTE = f"""
{FEATURES_CTE}, {CATEGORY_VALUES_CTE}, {NUMERIC_VALUES_CTE}, {_ENCODING_PLAN_CTE}, {_CATEGORY_INDEX_CTE},
slots AS (
    SELECT (row_number() OVER (
            ORDER BY part, list_position({list(SAFE_FEATURES)}, feature), value_index) - 1)::INT
            AS slot,
        feature, kind, category_value
    FROM (
        SELECT 1 AS part, feature, 'one_hot' AS kind, category_value, value_index
        FROM indexed JOIN plan USING (feature)
        WHERE encoding = 'one_hot' AND category_value IS NOT NULL
        UNION ALL
        SELECT 2, feature, 'index', NULL, 0 FROM plan WHERE encoding = 'index'
        UNION ALL
        SELECT 3, unnest({list(NUMERIC_FEATURES)}), 'numeric', NULL, 0)),
medians AS (
    SELECT feature, list_sort(list(value) FILTER (value IS NOT NULL))[(count(value) + 1) // 2]
        AS median
    FROM numeric_values GROUP BY feature),
cells AS (
    SELECT order_item_id, slot, if(v.category_value = slots.category_value, 1, 0)::DOUBLE AS cell
    FROM category_values AS v JOIN slots USING (feature) WHERE kind = 'one_hot'
    UNION ALL
    SELECT order_item_id, slot, value_index
    FROM category_values AS v JOIN slots USING (feature) JOIN indexed USING (feature)
    WHERE kind = 'index' AND v.category_value IS NOT DISTINCT FROM indexed.category_value
    UNION ALL
    SELECT order_item_id, slot, coalesce(value, median)
    FROM numeric_values JOIN slots USING (feature) JOIN medians USING (feature)),
scales AS (
    SELECT slot, if(min(cell) < max(cell), stddev_samp(cell), 0) AS stddev
    FROM cells GROUP BY slot)"""

FEATURE_SLOT_SCALES = f"""
WITH {_VECTOR_ENTRIES_CTE}
SELECT slots.*, coalesce(stddev, 0) AS stddev FROM slots LEFT JOIN scales USING (slot)
"""

SCALED_FEATURE_VECTORS = f"""
WITH {_VECTOR_ENTRIES_CTE}
SELECT order_item_id, count(*)::INT AS n_slots,
    coalesce(list(slot ORDER BY slot) FILTER (cell <> 0 AND stddev > 0), []) AS slots,
    coalesce(list(cell / stddev ORDER BY slot) FILTER (cell <> 0 AND stddev > 0), []) AS slot_values
FROM cells JOIN scales USING (slot) GROUP BY order_item_id
"""
