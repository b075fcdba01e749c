"""Streaming ingestion from CSV files to the topic, and from the topic to Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardlake.operators.payload import to_bronze
from cardlake.plans.publish import publish_lines
from cardlake.schemas import TABLE_SCHEMAS
from cardlake.sources.csv_files import numbered_lines, stream_text
from cardlake.sources.tables import Batch
from cardlake.sources.topic import Topic
from cardlake.streaming.runner import append_to_table, for_each_batch, read_appended


def replay_files(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Publish CSV files landing in `input_dir`, up to `files_per_batch` at a time (0: no limit)."""

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        with numbered_lines(batch_df) as lines:
            publish_lines(lines, topic, batch=batch)

    text_stream = stream_text(spark, input_dir, files_per_batch)
    return for_each_batch(text_stream, publish_batch, checkpoint, interval)


def ingest(
    records: DataFrame, bronze_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append every topic record to Bronze exactly once, even if its payload is invalid."""
    return append_to_table(to_bronze(records), bronze_path, checkpoint, interval)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read the Bronze records that `ingest` has committed so far."""
    return read_appended(spark, bronze_path, TABLE_SCHEMAS["bronze_records"])
