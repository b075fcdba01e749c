"""Deduplication operators that reduce duplicates map-side, before any shuffle."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, max_by, min_by, struct

from cardlake.functions.transactions import normalize_negative_zero
from cardlake.schemas import POSITION_COLUMNS


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_columns), struct(*order_by)).alias("_winner")
    counts = {count_as: count("*").alias(count_as)} if count_as else {}
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return (
        df.groupBy(*keys).agg(selected_row, *counts.values()).select(*columns, *counts)
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by `order_by`, optionally with the key's row count."""
    return _one_per_key(df, keys, order_by, min_by, count_as)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`."""
    return _one_per_key(df, keys, order_by, max_by, None)


def deduplicate_events(events: DataFrame, count_as: str | None = None) -> DataFrame:
    """Keep the first row per `event_id` by Kafka position, treating null IDs as a single key.

    A deterministic choice keeps reruns, merges and streams consistent even when duplicates differ.
    """
    return first_per_key(events, ["event_id"], POSITION_COLUMNS, count_as)


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    On a stream, `dropDuplicates` sends every duplicate to the task that holds the key's state.
    Running this first prevents a burst of redeliveries from overloading that task.
    """
    key_columns = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(np.sort(first_indices["_row_min"].to_numpy()))

    return df.mapInArrow(keep_first_per_key, df.schema)


def _normalize_state_keys(df: DataFrame) -> DataFrame:
    """Normalize -0.0 to 0.0 in double columns, since the state store compares keys as bytes."""
    normalized = {
        name: normalize_negative_zero(name)
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.withColumns(normalized)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a streaming DataFrame on `keys`."""
    return deduplicate_within_batches(_normalize_state_keys(df), keys).dropDuplicates(
        list(keys)
    )


def deduplicate_stream_by_aggregation(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Use in update mode.

    Partial aggregation combines duplicates before the shuffle and, unlike
    `deduplicate_within_batches`, runs in the JVM.
    """
    batch_time = col("_batch_time")
    timestamped = _normalize_state_keys(df).withColumn(
        "_batch_time", current_timestamp()
    )
    aggregated = timestamped.groupBy(*df.columns).agg(
        (F.min(batch_time) == F.max(batch_time)).alias("_new")
    )
    return aggregated.filter("_new").drop("_new")
