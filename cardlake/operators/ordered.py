"""Exact window calculations that distribute large window partitions across tasks.

A standard window sends each partition to a single task: all rows if there is no partition key, or
a large share of them if a key is skewed. These operators split the sort order into ranges, evaluate
the window per range and correct for range boundaries. They read their input more than once, so it
must be a materialized table or a cheap, deterministic view of one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from cardlake.operators.ranges import KeyRanges, compute_key_ranges


def with_lookback(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    order_by: Sequence[str],
    lookback: int,
    partition_by: Sequence[str] = (),
    row_count: int | None = None,
    near: Column | None = None,
) -> DataFrame:
    """Add window columns computed over the current row and at most `lookback` preceding rows.

    The trailing rows of each range are replicated into the next and dropped after the calculation,
    so only one shuffle is needed. `order_by` must be unique within a partition.

    If `near` is set, only ranges containing a matching row or its replica are sorted and returned.
    """
    ranges = compute_key_ranges(df, [*partition_by, *order_by], lookback, row_count)
    source_range = col("_home")
    range_ids = when(
        ranges.key() >= ranges.lead_in(source_range),
        array(source_range, source_range + 1),
    ).otherwise(array(source_range))
    bucketed_df = ranges.place(df, "_home").withColumn("_range", explode(range_ids))
    if near is not None:
        matching_ranges = bucketed_df.filter(near).select("_range").distinct()
        # Safe to broadcast because the number of ranges is bounded.
        bucketed_df = bucketed_df.join(
            broadcast(matching_ranges), "_range", "left_semi"
        )
    window = Window.partitionBy(*partition_by, "_range").orderBy(*order_by)
    # Hash partitioning on the range ID would give some tasks several ranges and others none.
    partitioned_df = bucketed_df.repartitionById(ranges.count, "_range")
    return (
        partitioned_df.withColumns(dict(build_columns(window)))
        .filter("_range = _home")
        .drop("_range", "_home")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a cumulative aggregate; see `running_sum` and `running_max`."""

    value: Column
    include_ties: bool
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column, *, include_ties: bool) -> RunningAggregate:
    """Define a sum over preceding rows; `include_ties` also includes the current row and its ties."""
    return RunningAggregate(
        value, include_ties, F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def running_max(value: Column, *, include_ties: bool) -> RunningAggregate:
    """Define a maximum over preceding rows; see `running_sum` for `include_ties`."""
    return RunningAggregate(value, include_ties, F.max, greatest)


def with_running(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    order_by: str,
    partition_by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates, which are null when their window frame contains no values.

    The window is evaluated per block of the sort order and combined with the carry-over from
    preceding blocks. Rows equal to a range boundary form their own block. They can be processed
    independently, so they are salted across tasks and a heavily skewed value is not a bottleneck.

    `order_by` may contain ties. It must be an integer column unless all aggregates include ties.
    """
    ranges = compute_key_ranges(df, [*partition_by, order_by], row_count=row_count)
    bucketed_df = ranges.place(df, "_range")
    is_boundary = ranges.key().eqNullSafe(ranges.cut(col("_range") - 1))
    bucketed_df = bucketed_df.withColumn("_on_cut", is_boundary).withColumn(
        "_block", expr("2 * _range - int(_on_cut)")
    )

    block_keys = ["_block", *partition_by]
    salt = pmod(F.hash(*df.columns), ranges.count)
    partition_id = when(col("_on_cut"), salt).otherwise(col("_range"))
    partitioned_df = bucketed_df.withColumn("_task", partition_id).repartitionById(
        ranges.count, "_task"
    )
    window = Window.partitionBy(*partition_by, "_block", "_task").orderBy(order_by)

    def aggregate_block(spec: RunningAggregate) -> Column:
        frame = window.rangeBetween(
            Window.unboundedPreceding, 0 if spec.include_ties else -1
        )
        # For a null sort key, Spark includes all nulls even if the frame ends before the current row.
        has_frame = lit(spec.include_ties) | isnotnull(order_by)
        return when(~col("_on_cut") & has_frame, spec.aggregate(spec.value).over(frame))

    partial_df = partitioned_df.withColumns(
        {name: aggregate_block(spec) for name, spec in aggregates.items()}
    )
    # Safe to broadcast because there are at most two carry-over rows per range boundary.
    carry_over_df = broadcast(
        _compute_carry_over(bucketed_df, aggregates, partition_by, ranges)
    )
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `_of_{name}`" for name in block_keys)
    )
    combined_columns = [
        spec.combine(col(f"_carried_{name}"), col(name)).alias(name)
        for name, spec in aggregates.items()
    ]
    return partial_df.join(carry_over_df, join_condition, "left").select(
        *df.columns, *combined_columns
    )


def _compute_carry_over(
    bucketed_df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    partition_by: Sequence[str],
    ranges: KeyRanges,
) -> DataFrame:
    """Compute each block's starting aggregates for window partitions that contain a range boundary."""
    if partition_by:

        def shares_partition_with(boundary: Column) -> Column:
            boundary_partition = struct(
                *(boundary[name].alias(name) for name in partition_by)
            )
            return struct(*partition_by) == boundary_partition

        lower_bound = ranges.cut(col("_range") - 1)
        upper_bound = ranges.cut(col("_range"))
        bucketed_df = bucketed_df.filter(
            shares_partition_with(lower_bound) | shares_partition_with(upper_bound)
        )

    block_aggregates = bucketed_df.groupBy(*partition_by, "_block", "_on_cut").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    block_window = Window.partitionBy(*partition_by).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_carry_over(name: str, spec: RunningAggregate) -> Column:
        preceding_value = spec.aggregate(col(name)).over(preceding_blocks)
        if not spec.include_ties:
            return preceding_value
        return spec.combine(preceding_value, when(col("_on_cut"), col(name)))

    return block_aggregates.select(
        *(col(name).alias(f"_of_{name}") for name in ("_block", *partition_by)),
        *(
            build_carry_over(name, spec).alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
        (col("_on_cut") | (row_number().over(block_window) > 1)).alias("_inherits"),
    ).filter("_inherits")
