"""Queries that evaluate each model version from the score log."""

from pyspark.sql import Column, DataFrame, SparkSession

from cardlake.functions.evaluation import once
from cardlake.functions.times import parse_event_time, utc_week_start
from cardlake.ml import metrics
from cardlake.ml.history import count_scores_by_stage
from cardlake.operators.quality import build_score_log_report
from cardlake.operators.scores import (
    get_labelled_scores,
    compute_scoring_latency_by_day,
)
from cardlake.sources.datasets import load

_VERSION_KEY = ["model_version"]


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, *keep: Column | str
) -> DataFrame:
    transactions = load(spark, data_dir, "card_transactions")
    return get_labelled_scores(
        load(spark, data_dir, "model_scores"), transactions, *keep
    )


def check_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the score log per model version, before Gold uses it."""
    transactions = load(spark, data_dir, "card_transactions")
    return build_score_log_report(load(spark, data_dir, "model_scores"), transactions)


def score_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores by each model's stage at scoring time to detect non-Production scores."""
    stages = load(spark, data_dir, "model_stages")
    return count_scores_by_stage(load(spark, data_dir, "model_scores"), stages)


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model version."""
    return metrics.compute_classification_metrics(
        _load_labelled_scores(spark, data_dir), _VERSION_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for each model version."""
    return metrics.build_confusion_matrix(
        precision_recall_f1(spark, data_dir), _VERSION_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model version."""
    return metrics.compute_roc_auc(_load_labelled_scores(spark, data_dir), _VERSION_KEY)


def approx_weekly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly ROC AUC per version, to within 0.005, to detect model degradation."""
    scores = _load_labelled_scores(
        spark, data_dir, once(utc_week_start(parse_event_time())).alias("week_start")
    )
    scores_with_week = scores.filter("week_start IS NOT NULL")
    weekly_auc = metrics.approx_roc_auc(scores_with_week, [*_VERSION_KEY, "week_start"])
    return weekly_auc.withColumnRenamed("roc_auc", "auc_estimate")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and detected fraud per version and threshold, for threshold tuning."""
    return metrics.sweep_thresholds(
        _load_labelled_scores(spark, data_dir, "amount"), _VERSION_KEY
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the F1-optimal threshold and the average precision per model version."""
    return metrics.find_best_threshold(
        _load_labelled_scores(spark, data_dir), _VERSION_KEY
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed fraud rate in ten bins per version."""
    return metrics.compute_calibration_curve(
        _load_labelled_scores(spark, data_dir), _VERSION_KEY
    )


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingestion-to-score latency to check whether the hourly job keeps up."""
    transactions = load(spark, data_dir, "card_transactions")
    return compute_scoring_latency_by_day(
        transactions, load(spark, data_dir, "model_scores")
    )
