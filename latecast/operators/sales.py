"""Exploratory aggregation of raw exports, before validation and type casting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from latecast.sources.order_csv import parse_number_sql, parse_text_records


def aggregate_sales_by_market(export_lines: DataFrame) -> DataFrame:
    """Compute mean sales and the order ID count per market, ignoring non-numeric sales values."""
    sales = expr(parse_number_sql("sales_amount", "double"))
    return (
        parse_text_records(export_lines)
        .groupBy("market")
        .agg(avg(sales).alias("avg_sales"), count("order_id").alias("n_orders"))
    )
