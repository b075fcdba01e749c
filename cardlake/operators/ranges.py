"""Deterministic range partitioning into ranges of similar size.

Boundaries are computed from a small sample per range and embedded in the query plan as literals.
A row's range depends only on its key, so it is stable across passes and executor failures, which
is not guaranteed by `repartitionByRange` and `spark_partition_id`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lag,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cardlake.functions.evaluation import once

MIN_ROWS_PER_RANGE = 10_000
MAX_ROWS_PER_RANGE = 10_000_000
MIN_RANGES = 4
SAMPLES_PER_RANGE = 128


@dataclass(frozen=True)
class KeyRanges:
    """Zero-indexed ranges of a composite key, with boundary keys serialized as JSON objects.

    Range `n + 1` starts at `cuts[n]`. The overlap from `lead_ins[n]` up to that boundary contains
    at least the `lookback` rows requested from `compute_key_ranges`.
    """

    key_type: StructType
    cuts: Sequence[str]
    lead_ins: Sequence[str]

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    def key(self) -> Column:
        """Return the row's key as a struct comparable with `cut` and `lead_in`."""
        return struct(*self.key_type.names)

    def place(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's range ID as column `name`, using a binary search over the boundaries.

        Each search step is a separate projection so that it stays eligible for code generation.
        """
        key, node = self.key(), lit(0)
        for level in reversed(range(len(self.cuts).bit_length())):
            stride = 1 << level
            pivot = self._element(self.cuts[stride - 1 :: 2 * stride], node)
            rows = rows.withColumn(name, node * 2 + when(key >= pivot, 1).otherwise(0))
            node = col(name)
        return rows.withColumn(name, once(node))

    def cut(self, index: Column) -> Column:
        """Return the boundary key between range `index` and the next, or null if there is none."""
        return self._element(self.cuts, index)

    def lead_in(self, index: Column) -> Column:
        """Return the key in range `index` at which the next range's lookback overlap starts."""
        return self._element(self.lead_ins, index)

    def _element(self, keys: Sequence[str], index: Column) -> Column:
        return get(
            from_json(lit(f"[{','.join(keys)}]"), ArrayType(self.key_type)), index
        )


def _choose_range_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, adjusted for the range size limits and `MIN_RANGES`."""
    shuffle_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    max_useful_ranges = math.ceil(row_count / MIN_ROWS_PER_RANGE)
    min_required_ranges = math.ceil(row_count / MAX_ROWS_PER_RANGE)
    return max(
        MIN_RANGES, min_required_ranges, min(int(shuffle_partitions), max_useful_ranges)
    )


def compute_key_ranges(
    rows: DataFrame, key: Sequence[str], lookback: int = 0, row_count: int | None = None
) -> KeyRanges:
    """Sample the `key` columns and compute range boundaries in ascending order, nulls first.

    A key with more rows than the target range size becomes a boundary.
    Pass `row_count` to skip a counting pass; an estimate is enough, as it only sizes the sample.
    """
    row_count = max(1, rows.count() if row_count is None else row_count)
    range_count = _choose_range_count(rows.sparkSession, row_count)
    sample_size = min(row_count, range_count * SAMPLES_PER_RANGE)
    stride = max(sample_size // range_count, lookback + 1)

    keys = rows.select(*key)
    # Only the sample is sorted in a single task, which can spill; only the boundaries are collected.
    window = Window.orderBy("key")
    sample_df = keys.sample(sample_size / row_count, seed=0).selectExpr(
        "struct(*) AS key"
    )
    ranked_df = sample_df.withColumns(
        {
            "i": row_number().over(window) - 1,
            "last_cut": lag("key", stride).over(window),
            "lead_in": lag("key", lookback).over(window),
        }
    )
    bounds_df = ranked_df.filter(
        f"i = {stride} OR i > 0 AND i % {stride} = 0 AND key != last_cut"
    )
    bounds = sorted(
        bounds_df.selectExpr(
            "i", "to_json(key) AS cut", "to_json(lead_in) lead"
        ).collect()
    )
    return KeyRanges(
        keys.schema.toNullable(),
        [row.cut for row in bounds],
        [row.lead for row in bounds],
    )
