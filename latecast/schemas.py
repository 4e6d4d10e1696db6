"""Table schemas and column groups.

All schemas are explicit, so no job needs an extra pass over the data for schema inference.
"""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

# The fields of an order CSV export in file order: header name, column name, type.
EXPORT_FIELDS = (
    ("Type", "payment_type", "string"),
    ("Days for shipping (real)", "days_real", "int"),
    ("Days for shipment (scheduled)", "days_scheduled", "int"),
    ("Benefit per order", "benefit_per_order", "double"),
    ("Sales per customer", "sales_per_customer", "double"),
    ("Delivery Status", "delivery_status", "string"),
    ("Late_delivery_risk", "late_delivery_risk", "int"),
    ("Category Id", "category_id", "bigint"),
    ("Category Name", "category_name", "string"),
    ("Customer City", "customer_city", "string"),
    ("Customer Country", "customer_country", "string"),
    ("Customer Email", "customer_email", "string"),
    ("Customer Fname", "customer_fname", "string"),
    ("Customer Id", "customer_id", "bigint"),
    ("Customer Lname", "customer_lname", "string"),
    ("Customer Password", "customer_password", "string"),
    ("Customer Segment", "customer_segment", "string"),
    ("Customer State", "customer_state", "string"),
    ("Customer Street", "customer_street", "string"),
    ("Customer Zipcode", "customer_zipcode", "string"),
    ("Department Id", "department_id", "bigint"),
    ("Department Name", "department_name", "string"),
    ("Latitude", "latitude", "double"),
    ("Longitude", "longitude", "double"),
    ("Market", "market", "string"),
    ("Order City", "order_city", "string"),
    ("Order Country", "order_country", "string"),
    ("Order Customer Id", "order_customer_id", "bigint"),
    ("order date (DateOrders)", "order_date", "string"),
    ("Order Id", "order_id", "bigint"),
    ("Order Item Cardprod Id", "item_cardprod_id", "bigint"),
    ("Order Item Discount", "item_discount", "double"),
    ("Order Item Discount Rate", "item_discount_rate", "double"),
    ("Order Item Id", "order_item_id", "bigint"),
    ("Order Item Product Price", "item_price", "double"),
    ("Order Item Profit Ratio", "item_profit_ratio", "double"),
    ("Order Item Quantity", "item_quantity", "int"),
    ("Sales", "sales_amount", "double"),
    ("Order Item Total", "item_total", "double"),
    ("Order Profit Per Order", "order_profit", "double"),
    ("Order Region", "order_region", "string"),
    ("Order State", "order_state", "string"),
    ("Order Status", "order_status", "string"),
    ("Product Card Id", "product_card_id", "bigint"),
    ("Product Category Id", "product_category_id", "bigint"),
    ("Product Description", "product_description", "string"),
    ("Product Image", "product_image", "string"),
    ("Product Name", "product_name", "string"),
    ("Product Price", "product_price", "double"),
    ("Product Status", "product_status", "int"),
    ("shipping date (DateOrders)", "shipping_date", "string"),
    ("Shipping Mode", "shipping_mode", "string"),
)

# The fields of a JSON order event: key, column name, type.
EVENT_FIELDS = (
    ("event_ts", "event_ts", "string"),
    ("Shipping Mode", "shipping_mode", "string"),
    ("Market", "market", "string"),
    ("Order Region", "order_region", "string"),
    ("Customer Segment", "customer_segment", "string"),
    ("Department Id", "department_id", "int"),
    ("Category Id", "category_id", "int"),
    ("Product Category Id", "product_category_id", "int"),
    ("Days for shipment (scheduled)", "days_scheduled", "int"),
    ("Order Item Quantity", "item_quantity", "int"),
    ("Order Item Product Price", "item_price", "double"),
    ("Order Item Discount", "item_discount", "double"),
    ("discount_ratio", "discount_ratio", "double"),
    ("Latitude", "latitude", "double"),
    ("Longitude", "longitude", "double"),
)

# The 17 features that are known when an order is placed.
CATEGORICAL_FEATURES = (
    "shipping_mode",
    "market",
    "order_region",
    "customer_segment",
    "department_id",
    "category_id",
    "product_category_id",
)
TIME_FEATURES = ("order_hour", "order_dow", "order_month")
NUMERIC_FEATURES = (
    "days_scheduled",
    "item_quantity",
    "item_price",
    "item_discount",
    "discount_ratio",
    "latitude",
    "longitude",
    *TIME_FEATURES,
)
SAFE_FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# Excluded from the model: post-order columns (target leakage) and the raw order date string.
OUTCOME_COLUMNS = (
    "days_real",
    "shipping_date",
    "delivery_status",
    "order_status",
    "order_profit",
    "benefit_per_order",
    "item_profit_ratio",
    "order_date",
)
DERIVED_OUTCOME_COLUMNS = (
    "late_delivery_risk",
    "label",
    "ship_time",
    "shipping_delay_days",
    "profit_margin_ratio",
    "profit_ratio",
)
PII_COLUMNS = (
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
    "customer_zipcode",
)

ORDER_LINES = {"order_item_id": "bigint"} | {
    column: dtype for _, column, dtype in EXPORT_FIELDS
}

_DERIVED_FEATURES = {"discount_ratio": "double"} | dict.fromkeys(TIME_FEATURES, "int")
FEATURE_TYPES = {
    name: (ORDER_LINES | _DERIVED_FEATURES)[name] for name in SAFE_FEATURES
}

ORDER_EXPORT_LINES = {
    "line_id": "bigint",
    "file_name": "string",
    "exported_at": "timestamp_ntz",
    "line_no": "int",
    "line_text": "string",
}

ORDER_EVENTS = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "order_item_id": "bigint",
    "payload": "string",
}

# The two streaming sink tables are partitioned by batch ID, which is their last column.
STREAM_PREDICTIONS = {
    "message_id": "bigint",
    "order_item_id": "bigint",
    "order_id": "bigint",
    **FEATURE_TYPES,
    "prediction": "double",
    "late_prob": "double",
    "event_ts": "string",
    "ingest_batch_id": "bigint",
}

RISK_WINDOW_LOG = {
    "log_id": "bigint",
    "window_start": "string",
    "window_end": "string",
    "market": "string",
    "avg_late_prob": "double",
    "event_count": "bigint",
    "batch_id": "bigint",
}

DELIVERY_OUTCOMES = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "actual_late": "int",
    "market": "string",
    "delivery_status": "string",
}

SCORING_REQUESTS = {"request_id": "bigint"} | {
    name: dtype for name, dtype in FEATURE_TYPES.items() if name != "discount_ratio"
}

ALLOWED_VALUES = {"field_name": "string", "allowed_value": "string"}

TABLES: Mapping[str, Schema] = {
    "order_lines": ORDER_LINES,
    "order_export_lines": ORDER_EXPORT_LINES,
    "order_events": ORDER_EVENTS,
    "stream_predictions": STREAM_PREDICTIONS,
    "risk_window_log": RISK_WINDOW_LOG,
    "delivery_outcomes": DELIVERY_OUTCOMES,
    "scoring_requests": SCORING_REQUESTS,
    "allowed_values": ALLOWED_VALUES,
}


def to_ddl(schema: Schema | Iterable[tuple[str, str]]) -> str:
    """Convert a schema or a DataFrame's ``dtypes`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in dict(schema).items())
