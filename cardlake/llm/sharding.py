"""Split documents into size-balanced shards using histogram sort.

Each partition computes exact byte counts between candidate key boundaries. The histogram is refined
wherever no candidate is close enough to a target shard boundary. These passes read only a key and a
size per row. The full documents are shuffled once, after the splitters are known.

The final histogram also gives the row count below each boundary, so a shard can be sorted and
numbered as several ranges in parallel, and no task has to hold a whole shard.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from cardlake.llm.documents import unused_column_name
from cardlake.sources.scratch import staged

ROW_OVERHEAD = 16
TOLERANCE = 0.001

_TIE_BITS = 24
_NUM_PROBES = 64


class _HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent key boundaries."""

    low_key: int
    high_key: int
    rows: int
    size: int
    largest_row: int


class _ShardRange(NamedTuple):
    """A key range within a shard, sorted by a single task."""

    low_key: int
    shard: int
    first_slot: int


def content_key() -> Column:
    """Return a pseudo-random sort key that groups identical texts and breaks ties by `doc_id` hash."""
    text_hash = xxhash64(coalesce("text", lit(""))).bitwiseAND(-1 << _TIE_BITS)
    return text_hash.bitwiseOR(xxhash64("doc_id").bitwiseAND((1 << _TIE_BITS) - 1))


def _array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(str(list(values))), "array<bigint>")


def _bucket_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` less than or equal to `key`, using binary search."""
    strides = [1 << level for level in reversed(range(len(boundaries).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        boundary = get(_array_literal(boundaries), count + stride - 1)
        return when(boundary <= key, count + stride).otherwise(count)

    return aggregate(_array_literal(strides).cast("array<int>"), lit(0), advance)


def _build_histogram(
    keys_df: DataFrame, boundaries: Sequence[int]
) -> list[_HistogramBin]:
    bins_df = keys_df.groupBy(_bucket_index(col("key"), boundaries).alias("cell")).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size")
    )
    return sorted(map(_HistogramBin._make, bins_df.drop("cell").collect()))


def _locate_target_boundaries(
    bins: list[_HistogramBin], num_shards: int
) -> list[tuple[int, float, float]]:
    """For each target boundary between shards, return its bin index and byte distance to both edges."""
    offsets = list(accumulate((bin_.size for bin_ in bins), initial=0))
    targets = (
        [offsets[-1] * shard / num_shards for shard in range(1, num_shards)]
        if bins
        else []
    )
    bin_indices = [bisect_right(offsets, target) - 1 for target in targets]
    return [
        (i, target - offsets[i], offsets[i + 1] - target)
        for i, target in zip(bin_indices, targets)
    ]


def _refine_histogram(
    keys_df: DataFrame, num_shards: int, tolerance: float, num_tasks: int
) -> list[_HistogramBin]:
    """Split bins until target boundaries are near bin edges and no bin exceeds the per-task size."""
    bins = _build_histogram(keys_df, [])
    while bins:
        total_size, largest_row = sum(b.size for b in bins), max(
            b.largest_row for b in bins
        )
        max_error = tolerance * total_size / num_shards
        to_split = {
            bins[i]
            for i, *distances in _locate_target_boundaries(bins, num_shards)
            if min(distances) > max_error
        }
        to_split |= {bin_ for bin_ in bins if bin_.size * num_tasks > total_size}
        probes = set()
        for low, high, _, size, _ in to_split:
            is_small_group = (
                low >> _TIE_BITS == high >> _TIE_BITS and size <= largest_row
            )
            if low < high and not is_small_group:
                num_splits = _NUM_PROBES + math.ceil(
                    4 * (num_tasks + num_shards) * size / total_size
                )
                probes.update(
                    low + 1 + (high - low) * n // num_splits
                    for n in range(1, num_splits)
                )
        if not probes:
            break
        bins = _build_histogram(
            keys_df, sorted(probes.union(bin_.low_key for bin_ in bins))
        )
    return bins


def _plan_shard_ranges(
    bins: list[_HistogramBin], num_shards: int, num_tasks: int
) -> list[_ShardRange]:
    """End each shard at the bin edge nearest its target boundary and group its bins into ranges."""
    splitters = [
        i + (to_upper < to_lower)
        for i, to_lower, to_upper in _locate_target_boundaries(bins, num_shards)
    ]
    max_range_size = sum(bin_.size for bin_ in bins) / num_tasks
    ranges, slot, range_size = [], 0, 0
    for bin_index, bin_ in enumerate(bins):
        shard = bisect_right(splitters, bin_index)
        if not ranges or ranges[-1].shard != shard:
            slot = 0
        if not slot or range_size + bin_.size > max_range_size:
            ranges.append(_ShardRange(bin_.low_key, shard, slot))
            range_size = 0
        slot = slot + bin_.rows
        range_size = range_size + bin_.size
    return ranges or [_ShardRange(0, 0, 0)]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Sort documents by an integer `key` and add `size`, `shard` and a consecutive `slot` number.

    `size` is the UTF-8 byte length of the text (0 for null) plus `ROW_OVERHEAD`. Each shard boundary
    deviates from its target by at most `tolerance` times the shard size, or half the largest row.

    The key defaults to `content_key`, which puts identical texts in one shard unless their total
    size exceeds the largest row and balancing requires splitting them. Null keys sort first. Rows
    with the same key, such as duplicate rows, always share a shard and are ordered by `doc_id`.
    Shards may be empty when rows are few or very large. Empty input returns no rows. `docs` is
    scanned twice. Other columns are preserved unless an output column has the same name.
    """
    if num_shards < 1:
        raise ValueError("there has to be a shard")
    key_col = unused_column_name(docs)
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD
    key = coalesce((content_key() if key is None else key).cast("long"), lit(-1 << 63))
    keyed_df = docs.withColumns({key_col: key, "size": size})

    num_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with staged(keyed_df.select(col(key_col).alias("key"), "size")) as keys_df:
        bins = _refine_histogram(keys_df, num_shards, tolerance, num_tasks)
    low_keys, shard_ids, first_slots = zip(
        *_plan_shard_ranges(bins, num_shards, num_tasks)
    )

    # The `shard` column temporarily holds the range id until the rows are numbered.
    range_id = col("shard")
    bucketed_df = keyed_df.withColumn(
        "shard", _bucket_index(col(key_col), low_keys[1:])
    )
    row_offset = (
        row_number().over(Window.partitionBy(range_id).orderBy(key_col, "doc_id")) - 1
    )
    output_columns = {
        "shard": _array_literal(shard_ids)[range_id].cast("int"),
        "slot": _array_literal(first_slots)[range_id] + row_offset,
    }
    return (
        bucketed_df.repartitionById(len(low_keys), range_id)
        .withColumns(output_columns)
        .drop(key_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet: a new directory per shard, one file per range.

    Reading a shard's files in part-number order yields its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
