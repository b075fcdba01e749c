"""Queries for late-arriving labels: reporting delay and restatement of published metrics."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.labels import compute_label_maturity_by_week
from cardlake.queries.support import create_scratch_table
from cardlake.sources.datasets import load, stream_files, table_path
from cardlake.sources.scratch import create_scratch_folder
from cardlake.streaming.labels import maintain_labels


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's share of fraud reported within 1-90 days to assess training readiness."""
    transactions = load(spark, data_dir, "card_transactions")
    return compute_label_maturity_by_week(
        transactions, load(spark, data_dir, "label_reports")
    )


def stream_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed chargebacks and their withdrawals, then return the restated daily totals."""
    reports = stream_files(
        spark, table_path(data_dir, "label_reports"), "label_reports"
    )
    transactions = load(spark, data_dir, "card_transactions")
    labels = create_scratch_table(spark, "labels")
    daily_totals = create_scratch_table(spark, "days")
    checkpoint_dir = create_scratch_folder(spark, "checkpoint")
    maintain_labels(
        reports, transactions, labels, daily_totals, checkpoint_dir
    ).awaitTermination()
    return daily_totals.read()
