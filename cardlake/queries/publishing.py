"""Queries that publish source CSV rows to the topic and load them into Silver."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.csv_events import (
    SOURCE_KEY_COLUMNS,
    as_paced_events,
    parse_csv_rows,
    from_messages,
)
from cardlake.operators.payload import to_bronze
from cardlake.plans.publish import publish_events, publish_lines
from cardlake.plans.refresh import load_lines
from cardlake.plans.silver import build_silver
from cardlake.queries.support import create_scratch_table
from cardlake.schemas import PAYLOAD_COLUMNS
from cardlake.sources.datasets import load
from cardlake.sources.scratch import materialize, create_scratch_folder
from cardlake.sources.topic import FolderTopic

TRIAL_ROWS = 500
BACKFILL_BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def _publish_and_read(
    spark: SparkSession,
    data_dir: str,
    limit: int = 0,
    base_time: datetime | None = None,
) -> DataFrame:
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    publish_lines(load(spark, data_dir, "csv_lines"), topic, limit, base_time)
    return from_messages(topic.read(spark))


def csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV row with a new event ID and timestamp, and return the decoded messages."""
    return _publish_and_read(spark, data_dir).select(*PAYLOAD_COLUMNS)


def csv_publish_first_rows(
    spark: SparkSession, data_dir: str, limit: int = TRIAL_ROWS
) -> DataFrame:
    """Publish the first `limit` rows (0 for all) and return them with their source line numbers."""
    return _publish_and_read(spark, data_dir, limit)


def csv_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV files with their source event times and deterministic event IDs."""
    events = _publish_and_read(spark, data_dir, base_time=BACKFILL_BASE_TIME)
    return events.select(
        *SOURCE_KEY_COLUMNS, "event_id", "event_timestamp", "source_time", "amount"
    )


def csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV rows through the topic and Bronze into Silver, and return the Silver rows."""
    silver = create_scratch_table(spark, "silver")
    load_lines(
        load(spark, data_dir, "csv_lines"),
        FolderTopic(create_scratch_folder(spark, "topic")),
        create_scratch_folder(spark, "bronze"),
        create_scratch_folder(spark, "checkpoint"),
        silver,
    )
    feature_columns = (
        "transaction_hour",
        "amount_bin",
        "amount_zscore",
        "is_high_amount",
    )
    return silver.read().select(*PAYLOAD_COLUMNS, *feature_columns)


def csv_paced_replay(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BACKFILL_BASE_TIME,
    pace: str = "slow",
) -> DataFrame:
    """Publish rows with simulated timestamps so Silver's trailing mean follows the source order."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    silver = create_scratch_table(spark, "silver")
    events = materialize(
        as_paced_events(parse_csv_rows(load(spark, data_dir, "csv_lines")), start, pace)
    )
    publish_events(events, topic)
    build_silver(to_bronze(topic.read(spark)), silver)
    published_df = events.select(
        *SOURCE_KEY_COLUMNS, "message_no", "event_id", "event_timestamp"
    )
    silver_df = silver.read().select("event_id", "amount", "avg_amount_last_5")
    return published_df.join(silver_df, "event_id", "left").select(
        *published_df.columns, *silver_df.columns[1:]
    )
