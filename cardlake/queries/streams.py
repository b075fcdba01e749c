"""Streaming queries that run until all available records have been processed."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.ml.registry import Registry
from cardlake.queries.support import empty_on_missing_input, create_scratch_table
from cardlake.schemas import PAYLOAD_COLUMNS, POSITION_COLUMNS, TABLE_SCHEMAS
from cardlake.sources.datasets import load, stream_files, table_path
from cardlake.sources.scratch import create_scratch_folder
from cardlake.streaming import events, scoring, totals
from cardlake.streaming.ingest import ingest, read_bronze
from cardlake.streaming.runner import read_appended


def _stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), name)


def _stream_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_table(spark, data_dir, "topic_records")


def _create_checkpoint_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "checkpoint")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw topic records into Bronze and return the table."""
    records = _stream_topic_records(spark, data_dir)
    path = create_scratch_folder(spark, "bronze")
    ingest(records, path, _create_checkpoint_folder(spark)).awaitTermination()
    return read_bronze(spark, path)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a typed, validated and deduplicated transactions table directly from the topic."""
    records = _stream_topic_records(spark, data_dir)
    table = create_scratch_table(spark, "transactions")
    events.keep_transactions(
        records, table, _create_checkpoint_folder(spark)
    ).awaitTermination()
    return table.read().select(*PAYLOAD_COLUMNS, *POSITION_COLUMNS)


def stream_bounded_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, retaining state for each event ID for only one day."""
    records = _stream_topic_records(spark, data_dir)
    path = create_scratch_folder(spark, "first-deliveries")
    events.append_deduplicated_events(
        records, path, _create_checkpoint_folder(spark)
    ).awaitTermination()
    return read_appended(spark, path, TABLE_SCHEMAS["card_transactions"]).drop(
        "_ingested_at"
    )


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add time and amount features to incoming events, using historical statistics for z-scores."""
    records = _stream_topic_records(spark, data_dir)
    path = create_scratch_folder(spark, "features")
    history = load(spark, data_dir, "card_transactions")
    events.append_features(
        records, history, path, _create_checkpoint_folder(spark)
    ).awaitTermination()
    return read_appended(spark, path, events.EVENT_FEATURES_SCHEMA)


def stream_customer_last_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean of each customer's last five amounts, handling late data and duplicates."""
    records = _stream_topic_records(spark, data_dir)
    customer_means = create_scratch_table(spark, "customers")
    events.keep_customer_means(
        records, customer_means, _create_checkpoint_folder(spark)
    ).awaitTermination()
    return customer_means.read().drop("recent")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of total, malformed, valid and incomplete records."""
    records = _stream_topic_records(spark, data_dir)
    quality_counts = create_scratch_table(spark, "quality")
    totals.keep_quality_counts(
        records, quality_counts, _create_checkpoint_folder(spark)
    ).awaitTermination()
    return quality_counts.read()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals and the fraud rate per hourly event-time window, including late events."""
    records = _stream_topic_records(spark, data_dir)
    hourly_totals = create_scratch_table(spark, "hours")
    totals.keep_hourly_totals(
        records, hourly_totals, _create_checkpoint_folder(spark)
    ).awaitTermination()
    return hourly_totals.read()


def stream_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update historical merchant totals with incoming events."""
    records = _stream_topic_records(spark, data_dir)
    merchant_totals = create_scratch_table(spark, "merchants")
    history = load(spark, data_dir, "card_transactions")
    totals.maintain_merchant_totals(
        records, history, merchant_totals, _create_checkpoint_folder(spark)
    ).awaitTermination()
    return merchant_totals.read()


@empty_on_missing_input(scoring.ALERTS_SCHEMA)
def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming events with the Production model and emit deduplicated alerts."""
    records = _stream_topic_records(spark, data_dir)
    path = create_scratch_folder(spark, "alerts")
    registry = Registry(spark, data_dir)
    scoring.append_alerts(
        records, registry, path, _create_checkpoint_folder(spark)
    ).awaitTermination()
    return read_appended(spark, path, scoring.ALERTS_SCHEMA)


def stream_score_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction and score streams, matching scores up to two hours after ingestion."""
    input_streams = [
        _stream_table(spark, data_dir, name)
        for name in ("card_transactions", "model_scores")
    ]
    path = create_scratch_folder(spark, "matches")
    scoring.append_matched_scores(
        *input_streams, path, _create_checkpoint_folder(spark)
    ).awaitTermination()
    return read_appended(spark, path, scoring.MATCHES_SCHEMA)
