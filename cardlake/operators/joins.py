"""Join helpers that handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    lit,
    map_entries,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cardlake.sources.files import Location
from cardlake.sources.scratch import create_scratch_folder, write_and_reload

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_IN_MEMORY_BYTES = 64 * 1024 * 1024

_WORD_BYTES = 8
_BUCKETS_PER_TASK = 8


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size as one word plus any variable-length content."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            _WORD_BYTES,
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_memory_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            lit(_WORD_BYTES).cast("long"),
            lambda total, item: total
            + _estimate_memory_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value).cast("long")
    else:
        return _WORD_BYTES
    return _WORD_BYTES + coalesce(content_bytes, lit(0))


def _can_broadcast(df: DataFrame, folder: str) -> bool:
    """Return whether the data fits both the on-disk and in-memory broadcast limits.

    File size alone is not enough: Parquet can compress repetitive rows by 1000x or more.
    """
    if Location(df.sparkSession, folder).size() > MAX_BROADCAST_BYTES:
        return False
    struct_df = df.select(struct("*").alias("row"))
    [(memory_bytes,)] = struct_df.agg(
        F.sum(lit(_estimate_memory_bytes(col("row"), df.schema)))
    ).collect()
    return (memory_bytes or 0) <= MAX_IN_MEMORY_BYTES


def prepare_lookup_table(summary_df: DataFrame) -> DataFrame:
    """Materialize a per-key aggregate and add a hint for joining it back to its source rows.

    The table is broadcast if it is small both on disk and in memory. Otherwise it is read from
    storage and reshuffled, which lets adaptive query execution (AQE) split skewed partitions on
    the other side. AQE does not do this for a join that directly follows an aggregation.
    """
    spark = summary_df.sparkSession
    folder = create_scratch_folder(spark, "lookup")
    lookup_df = write_and_reload(summary_df, folder)
    # Without a hint, Spark would decide whether to broadcast based on file size alone.
    return lookup_df.hint("broadcast" if _can_broadcast(lookup_df, folder) else "merge")


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a non-null predicate matching the hot values of `key`, with a few false positives.

    Rows are counted per hash bucket in one pass, without shuffling the keys. Buckets over twice the
    mean size match, so no unmatched value holds more than a quarter of an average task's rows.
    """
    num_buckets = _BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(key), lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = 2 * sum(bucket_sizes.values()) / num_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def filter_new_events(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return incoming rows whose `event_id` is not in `history_df`, using null-safe equality.

    A plain anti join would shuffle the entire history. Filtering it to the incoming IDs first needs
    only a scan when there are few of them. `incoming_df` is read twice, so materialize it first.
    """
    existing_ids = history_df.select(col("event_id").alias("_known_id"))
    join_condition = expr("event_id <=> _known_id")
    duplicate_ids = existing_ids.join(
        incoming_df.select("event_id").distinct(), join_condition, "left_semi"
    )
    return incoming_df.join(duplicate_ids, join_condition, "left_anti")
