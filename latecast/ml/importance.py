"""Impurity-based random forest feature importances, mapped back to the original feature columns."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number

from latecast.ml.preparation import Slot, vector_slots
from latecast.operators.frames import create_literal_df

logger = logging.getLogger(__name__)

# Default number of features in the ranking and in the per-slot breakdown.
TOP_FEATURES = 15
DETAILED_FEATURES = 3

SLOT_IMPORTANCES_SCHEMA = {
    "slot": "int",
    "feature": "string",
    "kind": "string",
    "category_value": "string",
    "importance": "double",
}


def slot_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the metadata and importance of each feature vector slot. Importances sum to 1."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    slots = vector_slots(model)
    if unnamed_indices := range(len(slots), len(importances)):
        logger.warning("%d vector slots have no feature name.", len(unnamed_indices))
        slots += [Slot(f"slot_{index}", "unnamed", None) for index in unnamed_indices]
    rows = [
        (index, *slots[index], importance)
        for index, importance in enumerate(importances)
    ]
    return create_literal_df(spark, rows, SLOT_IMPORTANCES_SCHEMA)


def feature_ranking(slots: DataFrame, top_n: int = TOP_FEATURES) -> DataFrame:
    """Return the ``top_n`` features by total slot importance, excluding zero-importance features."""
    sort_order = [desc("importance"), asc("feature")]
    return (
        slots.filter("importance > 0")
        .groupBy("feature")
        .agg(F.sum("importance").alias("importance"))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            "feature",
            row_number().over(Window.orderBy(*sort_order)).alias("position"),
            "importance",
            (100 * col("importance")).alias("pct"),
        )
    )


def feature_components(slots: DataFrame, top_n: int = DETAILED_FEATURES) -> DataFrame:
    """Rank the slots with nonzero importance within each of the ``top_n`` features."""
    top_features = feature_ranking(slots, top_n).selectExpr(
        "feature", "position AS feature_position", "importance AS feature_importance"
    )
    feature_window = Window.partitionBy("feature").orderBy(desc("importance"), "slot")
    return (
        slots.filter("importance > 0")
        .join(top_features, "feature")
        .select(
            "slot",
            "feature",
            "feature_position",
            "feature_importance",
            "category_value",
            row_number().over(feature_window).alias("slot_position"),
            "importance",
        )
    )
