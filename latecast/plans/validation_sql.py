"""DuckDB SQL equivalents of the deterministic results in ``validation``."""

from latecast.plans.shared_sql import (
    LATEST_PREDICTIONS_CTE,
    safe_divide_sql,
    union_all_sql,
)


def _rate_sql(numerator: str, denominator: str) -> str:
    return safe_divide_sql(numerator, denominator, "0")


def _confusion_counts_sql(is_late: str) -> str:
    return f"""
        count(*) FILTER (actual_late = 0 AND NOT {is_late}) AS tn,
        count(*) FILTER (actual_late = 0 AND {is_late}) AS fp,
        count(*) FILTER (actual_late = 1 AND NOT {is_late}) AS fn,
        count(*) FILTER (actual_late = 1 AND {is_late}) AS tp"""


def _class_metrics_cte(is_late: str) -> str:
    return f"""
    cells AS (SELECT {_confusion_counts_sql(is_late)} FROM pairs),
    classes AS (
        SELECT row_name, {_rate_sql("correct", "predicted")} AS p, {_rate_sql("correct", "support")} AS r,
            {_rate_sql("2 * p * r", "p + r")} AS f, support, correct
        FROM (
            SELECT 'On-Time' AS row_name, tn AS correct, tn + fn AS predicted, tn + fp AS support
            FROM cells
            UNION ALL
            SELECT 'Late', tp, tp + fp, tp + fn FROM cells))"""


def _weighted_avg_sql(metric: str) -> str:
    return _rate_sql(f"sum({metric} * support)", "sum(support)")


_MATCHED_PAIRS_CTE = f"""
{LATEST_PREDICTIONS_CTE},
known AS (SELECT DISTINCT * FROM delivery_outcomes WHERE actual_late IN (0, 1)),
pairs AS (SELECT newest.*, actual_late FROM newest JOIN known USING (order_item_id))"""

PREDICTION_VALIDATION_REPORT = f"""
WITH {_MATCHED_PAIRS_CTE},
counts AS (
    SELECT (SELECT count(*) FROM newest) AS n_predictions,
        (SELECT count(*) FROM newest WHERE late_prob >= 0.5) AS n_predicted_late,
        (SELECT count(*) FROM known) AS n_outcomes,
        (SELECT count(*) FROM known WHERE actual_late = 1) AS n_actual_late,
        count(*) AS n_pairs, {_confusion_counts_sql("late_prob >= 0.5")}
    FROM pairs)
SELECT n_predictions, n_predicted_late,
    {_rate_sql("100 * n_predicted_late", "n_predictions")} AS predicted_late_pct,
    n_outcomes, n_actual_late, {_rate_sql("100 * n_actual_late", "n_outcomes")} AS actual_late_pct,
    n_pairs, tn, fp, fn, tp, {_rate_sql("tp + tn", "n_pairs")} AS accuracy,
    {_rate_sql("tp", "tp + fp")} AS late_precision, {_rate_sql("tp", "tp + fn")} AS late_recall,
    {_rate_sql("2 * tp", "2 * tp + fp + fn")} AS late_f1
FROM counts
"""

PREDICTION_OUTCOME_MATCH = f"""
WITH {LATEST_PREDICTIONS_CTE}
SELECT order_item_id,
    CASE WHEN o.order_item_id IS NULL THEN 'no_outcome'
        WHEN newest.order_item_id IS NULL THEN 'no_prediction' ELSE 'matched' END AS match_status,
    message_id, late_prob, (late_prob >= 0.5)::INT AS predicted_late, actual_late,
    if(actual_late IN (0, 1), predicted_late = actual_late, NULL) AS is_correct
FROM newest FULL JOIN (SELECT DISTINCT * FROM delivery_outcomes) AS o USING (order_item_id)
"""

# Multiply before dividing so that floating-point error does not hide rounding ties.
MARKET_PREDICTION_GAP = """
WITH p AS (
    SELECT market, count(*) AS n, avg(late_prob) AS mean, count(*) FILTER (late_prob >= 0.5) AS late
    FROM (SELECT DISTINCT * FROM stream_predictions) GROUP BY market),
o AS (
    SELECT market, count(*) AS n, count(*) FILTER (actual_late = 1) AS late
    FROM (SELECT DISTINCT * FROM delivery_outcomes WHERE actual_late IN (0, 1)) GROUP BY market)
SELECT coalesce(p.market, o.market) AS market, coalesce(p.n, 0) AS n_predictions,
    round_even(round(1000 * p.mean, 9), 0) / 1000 AS mean_late_prob,
    round_even(1000 * p.late / p.n, 0) / 1000 AS predicted_late_rate,
    coalesce(o.n, 0) AS n_outcomes, round_even(1000 * o.late / o.n, 0) / 1000 AS actual_late_rate,
    p.late / p.n - o.late / o.n AS gap
FROM p FULL JOIN o ON p.market IS NOT DISTINCT FROM o.market
"""

CONFUSION_MATRIX = f"""
WITH {_MATCHED_PAIRS_CTE}
SELECT actual_late, prediction::INT AS prediction, count(*) AS n_lines FROM pairs GROUP BY ALL
"""

WEIGHTED_METRICS = f"""
WITH {_MATCHED_PAIRS_CTE}, {_class_metrics_cte("prediction = 1")}
SELECT sum(support)::BIGINT AS n_pairs, {_rate_sql("sum(correct)", "sum(support)")} AS accuracy,
    {_weighted_avg_sql("p")} AS weighted_precision, {_weighted_avg_sql("r")} AS weighted_recall,
    {_weighted_avg_sql("f")} AS weighted_f1
FROM classes
"""

CLASSIFICATION_REPORT = f"""
WITH {_MATCHED_PAIRS_CTE}, {_class_metrics_cte("late_prob >= 0.5")}
SELECT row_name, p AS class_precision, r AS class_recall, f AS class_f1, support FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', {_weighted_avg_sql("p")}, {_weighted_avg_sql("r")}, {_weighted_avg_sql("f")}, sum(support)::BIGINT
FROM classes
"""

# Compute AUC from the Mann-Whitney rank sum of the late order lines, using average ranks for ties.
_AUC_PER_SEGMENT = f"""
SELECT feature, category_value,
    count(*) FILTER (actual_late = 1) AS n_late, count(*) FILTER (actual_late = 0) AS n_on_time,
    {safe_divide_sql("sum(mean_rank * actual_late) - n_late * (n_late + 1) / 2", "n_late * n_on_time")}
        AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY feature, category_value ORDER BY late_prob)
        + (count(*) OVER (PARTITION BY feature, category_value, late_prob) - 1) / 2 AS mean_rank
    FROM segments)"""

ROC_AUC_EXACT = f"""
WITH {_MATCHED_PAIRS_CTE}, segments AS (SELECT *, 'all' AS feature, 'all' AS category_value FROM pairs)
SELECT coalesce(max(n_late), 0) AS n_late, coalesce(max(n_on_time), 0) AS n_on_time, max(auc) AS auc
FROM ({_AUC_PER_SEGMENT} GROUP BY feature, category_value)
"""

_SEGMENT_TEMPLATE = "SELECT *, '{0}' AS feature, {0} AS category_value FROM pairs"
EXACT_ROC_AUC_BY_SEGMENT = f"""
WITH {_MATCHED_PAIRS_CTE}, segments AS ({union_all_sql(_SEGMENT_TEMPLATE, ("market", "shipping_mode"))})
{_AUC_PER_SEGMENT} GROUP BY feature, category_value
"""

THRESHOLD_SWEEP = f"""
WITH {_MATCHED_PAIRS_CTE},
counts AS (
    SELECT pct::INT AS threshold_pct, {_confusion_counts_sql("late_prob >= pct / 100")}
    FROM range(101) AS thresholds(pct) LEFT JOIN pairs ON true GROUP BY pct)
SELECT threshold_pct, tp, fp, fn, tn, {_rate_sql("tp", "tp + fp")} AS late_precision,
    {_rate_sql("tp", "tp + fn")} AS late_recall, {_rate_sql("fp", "fp + tn")} AS false_positive_rate,
    {_rate_sql("2 * tp", "2 * tp + fp + fn")} AS late_f1
FROM counts
"""

SCORE_CALIBRATION = f"""
WITH {_MATCHED_PAIRS_CTE}
SELECT least(9, greatest(0, floor(10 * late_prob)))::INT AS band, count(*) AS n_lines,
    avg(late_prob) AS mean_late_prob, avg(actual_late) AS actual_late_rate,
    avg(pow(late_prob - actual_late, 2)) AS mean_squared_error
FROM pairs GROUP BY 1
"""
