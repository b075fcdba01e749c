"""The topic between the publisher and Bronze, backed by Kafka or by a directory of files.

Both implementations accept messages with string `key` and `value` columns and return records with
the `topic_records` schema.
"""

import json
import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from cardlake.errors import MissingInput
from cardlake.schemas import TABLE_SCHEMAS
from cardlake.sources.datasets import stream_files
from cardlake.sources.files import Location
from cardlake.sources.scratch import staged, write_and_reload
from cardlake.sources.tables import Batch

DEFAULT_TOPIC = "transactions"
KAFKA_FORMAT = "kafka"

# Maps Spark's Kafka source columns to their names in `topic_records`.
_KAFKA_COLUMNS = {
    **{
        name: f"record_{name}"
        for name in ("key", "value", "partition", "offset", "timestamp")
    },
    "timestampType": "timestamp_type",
}
_NEXT_OFFSETS_FILE = "_next_offsets.json"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    `batch_limit` is the maximum number of records per micro-batch, or 0 for no limit.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    batch_limit: int = 0

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset, or resume from a checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split large partitions into offset ranges so that every core gets a task.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = self.batch_limit
        records = spark.readStream.load(format=KAFKA_FORMAT, **options)
        return records.withColumnsRenamed(_KAFKA_COLUMNS)

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> int:
        """Publish messages at least once and return their count after all are acknowledged.

        Messages are staged first, so a retried task resends the same event IDs and Silver
        deduplicates them. Kafka cannot detect a replayed `batch`, so replays must reuse IDs too.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        with staged(messages.select("key", "value")) as staged_messages:
            staged_messages.write.save(format=KAFKA_FORMAT, mode="append", **options)
            return staged_messages.count()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports one publisher at a time.

    Each publish creates a numbered directory holding its records and each partition's next offset.
    `batch_limit` is the maximum number of files per micro-batch.
    """

    path: str
    name: str = DEFAULT_TOPIC
    batch_limit: int = 0

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset, or resume from a checkpoint."""
        if not Location(spark, self.path).exists():
            raise MissingInput(f"there is no topic at {self.path}")
        return stream_files(spark, self.path, "topic_records", self.batch_limit)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        reader = spark.read.schema(TABLE_SCHEMAS["topic_records"]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> int:
        """Publish messages atomically and return the number written. Skip a replayed `batch`."""
        spark = messages.sparkSession
        batch_key = f"{batch.writer}-{batch.number}" if batch else uuid.uuid4().hex
        if Location(spark, f"{self.path}/delivery-*-{batch_key}").exists():
            return 0
        sequence_number, next_offsets = self._continuation(spark)
        # Each task writes its own topic partition, so offsets are consecutive without a shuffle.
        partition_id = spark_partition_id()
        row_index = monotonically_increasing_id() - shiftleft(
            partition_id.cast("long"), 33
        )
        start_offsets = from_json(lit(json.dumps(next_offsets)), "map<string,bigint>")
        base_offset = coalesce(start_offsets[partition_id.cast("string")], lit(0))
        records = messages.select(
            col("key").cast("binary").alias("record_key"),
            col("value").cast("binary").alias("record_value"),
            lit(self.name).alias("topic"),
            partition_id.alias("record_partition"),
            (base_offset + row_index).alias("record_offset"),
            current_timestamp().alias("record_timestamp"),
            lit(0).alias("timestamp_type"),
        )
        staging_dir = Location(spark, f"{self.path}/_drafts/{uuid.uuid4().hex}")
        staged_records = write_and_reload(records, staging_dir.path)
        partition_counts = dict(
            staged_records.groupBy(col("record_partition").cast("string"))
            .count()
            .collect()
        )
        end_offsets = Counter(next_offsets) + Counter(partition_counts)
        Location(spark, f"{staging_dir.path}/{_NEXT_OFFSETS_FILE}").create_text(
            json.dumps(end_offsets)
        )
        staging_dir.move_to(
            Location(spark, f"{self.path}/delivery-{sequence_number:012d}-{batch_key}")
        )
        return sum(partition_counts.values())

    def _continuation(self, spark: SparkSession) -> tuple[int, dict[str, int]]:
        """Return the next delivery's sequence number and the next offset for each partition."""
        delivery_dirs = Location(spark, f"{self.path}/delivery-*").names()
        if not delivery_dirs:
            return 0, {}
        latest_dir = max(delivery_dirs)
        offsets_json = Location(
            spark, f"{self.path}/{latest_dir}/{_NEXT_OFFSETS_FILE}"
        ).read_text()
        return int(latest_dir.split("-")[1]) + 1, json.loads(offsets_json)


Topic = KafkaTopic | FolderTopic
