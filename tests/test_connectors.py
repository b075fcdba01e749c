"""Test the options and data passed to the Kafka and Delta connectors, using stubs."""

import json
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from cardlake.errors import DataValidationError
from cardlake.plans.publish import publish_lines
from cardlake.session import ship_module_to_executors
from cardlake.sources.datasets import create_small_df
from cardlake.sources.tables import Batch, DeltaTable
from cardlake.sources.topic import KafkaTopic
from cardlake.streaming.ingest import ingest, read_bronze
from tests.builders import HEADER, make_df

ship_module_to_executors(__name__)


class RecordingWriter(DataSourceWriter):
    """Record each task's write options and rows in a JSON file."""

    def __init__(self, output_dir: Path, options: dict):
        self.folder, self.options = output_dir, options

    def write(self, rows):
        call = {**self.options, "rows": [list(row) for row in rows]}
        (self.folder / f"{uuid.uuid4()}.json").write_text(json.dumps(call))
        return WriterCommitMessage()


class OptionsReader(SimpleDataSourceStreamReader):
    """Emit a single record whose value contains the source options as JSON."""

    def __init__(self, options: dict):
        self.records = [(b"key", json.dumps(options).encode(), "cards", 2, 7, None, 0)]

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        return iter(self.records[start["next"] :]), {"next": 1}

    def readBetweenOffsets(self, start, end):
        return iter(self.records[start["next"] : end["next"]])


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    def make_stub_source(connector: str) -> type:
        class StubDataSource(DataSource):
            @classmethod
            def name(cls):
                return connector

            def schema(self):
                return (
                    "key binary, value binary, topic string, partition int, offset long, "
                    "timestamp timestamp, timestampType int"
                )

            def writer(self, schema, overwrite):
                return RecordingWriter(
                    tmp_path, {**self.options, "overwrite": overwrite}
                )

            def simpleStreamReader(self, schema):
                return OptionsReader(dict(self.options))

        return StubDataSource

    # Spark reserves the name `kafka` even when that connector is not installed.
    monkeypatch.setattr("cardlake.sources.topic.KAFKA_FORMAT", "kafka_stand_in")
    for connector in ("kafka_stand_in", "delta"):
        spark.dataSource.register(make_stub_source(connector))
    return spark


@pytest.fixture
def writes(tmp_path):
    return lambda: [json.loads(path.read_text()) for path in tmp_path.glob("*.json")]


def test_kafka_publish_uses_acks_all(session, writes):
    messages_df = create_small_df(session, "key string, value string", [("k", "v")])
    assert KafkaTopic("broker:9092", "cards").publish(messages_df) == 1
    assert writes() == [
        {
            "kafka.bootstrap.servers": "broker:9092",
            "kafka.acks": "all",
            "topic": "cards",
            "overwrite": False,
            "rows": [["k", "v"]],
        }
    ]


def test_retried_batch_reuses_event_ids(session, writes):
    lines_df = make_df(
        session, "csv_lines", [("a", 1, HEADER), ("a", 2, "1"), ("a", 3, "1")]
    )
    for batch in (Batch("stream", 0), Batch("stream", 0), Batch("other stream", 0)):
        publish_lines(lines_df, KafkaTopic("broker:9092"), batch=batch)
    id_counts = Counter(
        json.loads(value)["event_id"] for call in writes() for _, value in call["rows"]
    )
    assert sorted(id_counts.values()) == [1, 1, 2, 2]
    assert all(
        event_id == str(uuid.UUID(event_id, version=4)) for event_id in id_counts
    )


def test_ingests_topic_into_bronze_from_earliest_offset(session, tmp_path):
    records_df = KafkaTopic("broker:9092", "cards", batch_limit=50).stream(session)
    ingest(
        records_df, str(tmp_path / "bronze"), str(tmp_path / "checkpoint")
    ).awaitTermination()
    (row,) = read_bronze(session, str(tmp_path / "bronze")).collect()
    assert (row.kafka_key, row._kafka_partition, row._kafka_offset) == ("key", 2, 7)
    assert json.loads(row.value) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "cards",
        "startingoffsets": "earliest",
        "minpartitions": str(session.sparkContext.defaultParallelism),
        "maxoffsetspertrigger": "50",
    }


def test_delta_overwrites_data_and_schema_only_if_validation_passes(session, writes):
    def fail_validation(_):
        raise DataValidationError

    table = DeltaTable(session, "/lake/silver")
    with pytest.raises(DataValidationError):
        table.overwrite(create_small_df(session, "n int", [(1,)]), fail_validation)
    table.overwrite(create_small_df(session, "n int", [(2,)]), lambda _: None)
    assert writes() == [
        {
            "path": "/lake/silver",
            "overwriteschema": "true",
            "overwrite": True,
            "rows": [[2]],
        }
    ]


def test_delta_append_sets_idempotent_write_options(session, writes):
    DeltaTable(session, "/lake/log").append(
        create_small_df(session, "n int", [(1,)]), Batch("w", 3)
    )
    (write,) = writes()
    assert (write["txnappid"], write["txnversion"], write["overwrite"]) == (
        "w",
        "3",
        False,
    )
