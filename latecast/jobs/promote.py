"""Model promotion: replace the serving model only if a candidate has a higher held-out AUC."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from latecast.jobs.ingest import read_order_lines
from latecast.ml import store, training
from latecast.ml.scoring import with_late_prob
from latecast.ml.tuning import FOLD_SCORES
from latecast.operators.features import repartition_lines
from latecast.operators.frames import create_literal_df
from latecast.session import checkpointed, run_concurrently
from latecast.sources.tables import write_table

logger = logging.getLogger(__name__)

DECISION_SCHEMA = {
    "role": "string",
    "version": "int",
    "promoted": "boolean",
} | training.METRICS_RECORD


def promote_if_better(
    held_out: DataFrame, model_folder: str, candidate_folder: str
) -> DataFrame:
    """Evaluate the serving and candidate models on order lines held out from both; keep the better.

    The candidate is promoted only if its exact ROC AUC is higher. Metrics for both models are
    written to ``model_folder/decisions``. Returns each labelled line with the scores of both models
    and of the model deployed after the decision.
    """
    spark = held_out.sparkSession
    # Checkpoint: the lines are read five times, and selecting them may parse every history date.
    eval_df = checkpointed(
        training.split_features(repartition_lines(held_out), train_share=0.0)
    )

    def load_and_evaluate(folder: str) -> tuple:
        model = store.load_model(spark, folder)
        return model, training.evaluate(model.pipeline, eval_df).first()

    eval_tasks = [
        partial(load_and_evaluate, folder)
        for folder in (model_folder, candidate_folder)
    ]
    (serving, serving_metrics), (candidate, candidate_metrics) = run_concurrently(
        spark, eval_tasks
    )
    promoted = (
        None not in (serving_metrics.auc, candidate_metrics.auc)
        and candidate_metrics.auc > serving_metrics.auc
    )
    decision_rows = [
        ("serving", serving.version, promoted, *serving_metrics),
        ("candidate", candidate.version, promoted, *candidate_metrics),
    ]
    write_table(
        create_literal_df(spark, decision_rows, DECISION_SCHEMA),
        f"{model_folder}/decisions",
        "json",
    )
    logger.info(
        "AUC %s in service, %s for the candidate; promoted: %s.",
        serving_metrics.auc,
        candidate_metrics.auc,
        promoted,
    )
    if promoted:
        training_records = {
            "metrics": create_literal_df(
                spark, [candidate_metrics], training.METRICS_RECORD
            ),
            "cross_validation": create_literal_df(spark, [], FOLD_SCORES),
        }
        store.save_model(spark, candidate.pipeline, model_folder, training_records)
    deployed = store.load_model(spark, model_folder)
    for role, model in (
        ("serving", serving),
        ("candidate", candidate),
        ("deployed", deployed),
    ):
        eval_df = with_late_prob(eval_df, model.pipeline).withColumnRenamed(
            "late_prob", f"{role}_prob"
        )
    return eval_df.select(
        "order_item_id",
        "label",
        "serving_prob",
        "candidate_prob",
        lit(serving_metrics.auc).cast("double").alias("serving_auc"),
        lit(candidate_metrics.auc).cast("double").alias("candidate_auc"),
        lit(promoted).alias("promoted"),
        "deployed_prob",
    )


def promote_model(
    spark: SparkSession, held_out: str, model_folder: str, candidate_folder: str
) -> DataFrame:
    """Promote a retrained model if it outperforms the serving model on held-out order lines."""
    return promote_if_better(
        read_order_lines(spark, held_out), model_folder, candidate_folder
    )
