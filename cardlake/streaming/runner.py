"""Helpers for starting streaming queries.

Every job takes a `checkpoint` directory and a trigger `interval`. Without an interval it processes
all available data and stops; with one, such as `"10 seconds"`, it runs until it is stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardlake.sources.datasets import create_small_df
from cardlake.sources.scratch import scratch_scope
from cardlake.sources.tables import Batch, open_table, table_format

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# State that grows with the event count must be stored on disk, not on the executor heap.
_STATE_DEFAULTS = {
    _PROVIDER: _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Joins use one state store per partition instead of four. Only RocksDB supports this.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def _start_query(
    df: DataFrame, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    conf = df.sparkSession.conf
    defaults = _STATE_DEFAULTS if conf.get(_PROVIDER, _ROCKSDB) == _ROCKSDB else {}
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    # A query copies the session config at startup, so the defaults can be unset afterwards.
    try:
        for key in unset_keys:
            conf.set(key, defaults[key])
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)


def append_to_table(
    df: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to the table at `path` with exactly-once semantics."""
    writer = df.writeStream.format(table_format(df.sparkSession)).option("path", path)
    return _start_query(df, writer.outputMode("append"), checkpoint, interval)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rows committed by `append_to_table`. The result is empty before the first batch."""
    table = open_table(spark, path)
    return table.read(schema) if table.exists() else create_small_df(spark, schema)


def for_each_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `batch_handler` with the new or updated rows of each micro-batch.

    After a failure, a micro-batch may be replayed with the same `Batch` identifier.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a fresh checkpoint counts as a new writer.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(batch_df, Batch(query_id, batch_id))

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(df, writer, checkpoint, interval)
