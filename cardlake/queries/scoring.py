"""Queries that use registered models. The data directory serves as the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.errors import NoModel
from cardlake.ml.forest import StoredForest, compute_feature_importance
from cardlake.ml.history import get_current_stages
from cardlake.ml.registry import Registry
from cardlake.operators.payload import clean_events
from cardlake.plans import predict
from cardlake.queries.support import empty_on_missing_input, create_scratch_table
from cardlake.sources.datasets import load
from cardlake.sources.scratch import create_scratch_folder

_PREDICTIONS_SCHEMA = (
    "event_id string, fraud_probability double, fraud_label int, model_version bigint"
)
_RESCORED_SCHEMA = (
    "_kafka_partition int, _kafka_offset bigint, event_id string, amount decimal(18,2), "
    "served_version bigint, model_version bigint, served_probability double, "
    "fraud_probability double, alert_change string"
)


@empty_on_missing_input(_PREDICTIONS_SCHEMA)
def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with the Production model; write and return the predictions."""
    predictions = create_scratch_table(spark, "predictions")
    transactions = load(spark, data_dir, "card_transactions")
    predict.predict_all(transactions, Registry(spark, data_dir), predictions)
    return predictions.read().drop("scored_at")


@empty_on_missing_input(_PREDICTIONS_SCHEMA)
def predict_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions with no valid score and append the results to a copy of the score log."""
    score_log = create_scratch_table(spark, "score-log")
    score_log.overwrite(load(spark, data_dir, "model_scores"))
    transactions = load(spark, data_dir, "card_transactions")
    new_scores = predict.predict_missing(
        transactions, Registry(spark, data_dir), score_log
    )
    return new_scores.drop("scored_at")


def predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score log in three batches and return the latest prediction for each event."""
    predictions = create_scratch_table(spark, "predictions")
    predict.backfill_predictions(
        load(spark, data_dir, "model_scores"), predictions, steps=3
    )
    return predictions.read()


@empty_on_missing_input(
    "class int, production_label int, staging_label int, production_version bigint, "
    "staging_version bigint, transaction_count bigint, total_amount decimal(28,2), "
    "mean_difference double"
)
def production_vs_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Production and Staging model predictions for review before a promotion."""
    transactions = load(spark, data_dir, "card_transactions")
    return predict.compare_with_staging(transactions, Registry(spark, data_dir))


@empty_on_missing_input(
    "event_id string, feature string, contribution double, fraud_probability double"
)
def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions for each transaction flagged by the Production model."""
    forest = Registry(spark, data_dir).load().model
    if not isinstance(forest, StoredForest):
        raise NoModel("the Production model is no random forest")
    return forest.explain_alerts(load(spark, data_dir, "card_transactions"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impurity-based feature importances for each stored random forest."""
    return compute_feature_importance(load(spark, data_dir, "forest_nodes"))


def register_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the best run to Production in a registry copy; return previous and current stages."""
    registry = Registry(spark, data_dir).copy_to(
        create_scratch_folder(spark, "registry")
    )
    previous_stages = get_current_stages(registry.read("model_stages"))
    registry.promote_best_run()
    return (
        get_current_stages(registry.read("model_stages"))
        .join(
            previous_stages.selectExpr("model_version", "stage previous_stage"),
            "model_version",
            "left",
        )
        .select("model_version", "run_id", "stage", "previous_stage")
    )


@empty_on_missing_input(_RESCORED_SCHEMA)
def rollback_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore events served by a superseded model and report which alerts are raised or cleared."""
    events = clean_events(load(spark, data_dir, "bronze_records"))
    predictions = create_scratch_table(spark, "predictions")
    rescored = predict.rescore_superseded(
        events, Registry(spark, data_dir), predictions
    )
    return rescored.select(*StructType.fromDDL(_RESCORED_SCHEMA).names)
