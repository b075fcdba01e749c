"""Dashboard queries for fraud analysts and investigators."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.ml.history import summarize_runs
from cardlake.ml.registry import Registry
from cardlake.operators import dashboard
from cardlake.operators.exposure import count_exposed_customers
from cardlake.operators.rings import find_fraud_rings
from cardlake.plans.dashboard import export_tables
from cardlake.queries.support import create_scratch_table
from cardlake.sources.datasets import load
from cardlake.sources.exports import ExportFolder
from cardlake.sources.scratch import create_scratch_folder


def _load_transactions_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "card_transactions"), load(
        spark, data_dir, "model_scores"
    )


def latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent transactions, with their scores where available."""
    return dashboard.get_latest_transactions(
        *_load_transactions_and_scores(spark, data_dir)
    )


def fraud_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of transactions by class and amount bin."""
    return dashboard.class_and_bin_shares(load(spark, data_dir, "card_transactions"))


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of transactions flagged by their latest score."""
    alerts_table = create_scratch_table(spark, "alerts")
    alerts_table.overwrite(
        dashboard.get_fraud_alerts(*_load_transactions_and_scores(spark, data_dir))
    )
    return alerts_table.read()


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, fraud and flagged counts, with a trailing seven-day fraud rate."""
    return dashboard.daily_trend(*_load_transactions_and_scores(spark, data_dir))


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by fraud amount for each day."""
    return dashboard.top_merchants_by_fraud_amount(
        load(spark, data_dir, "card_transactions")
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fraudulent transactions linked by customer or merchant into rings for investigation."""
    return find_fraud_rings(load(spark, data_dir, "card_transactions"))


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely compromised merchants from purchases in the week before a card's first fraud."""
    return count_exposed_customers(load(spark, data_dir, "card_transactions"))


def daily_precision_at_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each day's 100 highest on-time scores."""
    return dashboard.simulate_review_queue(
        *_load_transactions_and_scores(spark, data_dir)
    )


def model_metrics_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training runs with their parameters, latest metrics and registry stage."""
    table_names = ("training_runs", "run_metrics", "model_stages")
    return summarize_runs(*(load(spark, data_dir, name) for name in table_names))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export eight Gold and dashboard tables as plain Parquet and return a summary per path."""
    transactions, scores = _load_transactions_and_scores(spark, data_dir)
    export_folder = ExportFolder(spark, create_scratch_folder(spark, "export"))
    return export_tables(transactions, scores, Registry(spark, data_dir), export_folder)
