"""DuckDB SQL for the expected store contents after cleanup."""

from latecast.plans.exports_sql import ORDER_EXPORT_MERGE
from latecast.plans.streams_sql import WINDOW_STATE_UPSERT

STORE_CLEANUP = f"""
SELECT DISTINCT 'predictions' AS store, message_id AS record_id, late_prob AS figure
FROM stream_predictions
UNION ALL SELECT 'window_states', log_id, avg_late_prob FROM ({WINDOW_STATE_UPSERT})
UNION ALL SELECT 'orders', order_item_id, order_profit FROM ({ORDER_EXPORT_MERGE})
"""
