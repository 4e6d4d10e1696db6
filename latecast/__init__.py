"""Late-delivery risk analytics on Spark: ingestion, training, live scoring and monitoring."""

__version__ = "0.1.0"
