"""Batch scoring with the serving model. Each job fails fast if there is no saved model."""

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs.ingest import read_order_lines
from latecast.ml import scoring
from latecast.ml.store import load_model
from latecast.schemas import SCORING_REQUESTS, STREAM_PREDICTIONS
from latecast.sources.tables import Location, read_table, write_table


def score_requests(
    spark: SparkSession, requests: Location, model_folder: str, output: str
) -> DataFrame:
    """Validate planners' requests against the form's limits, score them and recommend an action."""
    model = load_model(spark, model_folder).pipeline
    requests_df = read_table(spark, requests, SCORING_REQUESTS)
    return write_table(scoring.score_requests(requests_df, model), output)


def compare_shipping_modes(
    spark: SparkSession,
    requests: Location,
    order_lines: str,
    model_folder: str,
    output: str,
) -> DataFrame:
    """Score requests per shipping mode, using its typical scheduled days; flag the lowest risk."""
    model = load_model(spark, model_folder).pipeline
    scheduled_days_by_mode = scoring.usual_promises(
        read_order_lines(spark, order_lines)
    )
    requests_df = read_table(spark, requests, SCORING_REQUESTS)
    return write_table(
        scoring.compare_shipping_modes(requests_df, model, scheduled_days_by_mode),
        output,
    )


def rescore_predictions(
    spark: SparkSession, predictions: Location, model_folder: str, output: str
) -> DataFrame:
    """Rescore all stored events and write both the old and new scores to a new table."""
    model = load_model(spark, model_folder).pipeline
    predictions_df = read_table(spark, predictions, STREAM_PREDICTIONS)
    return write_table(scoring.rescore(predictions_df, model), output)
