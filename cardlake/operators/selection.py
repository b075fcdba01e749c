"""Exact order statistics without sorting an entire group or holding it in memory.

Spark's `percentile` keeps all distinct values of a group in one task. These operators use a
histogram to locate the narrow bin containing a target rank, then sort only its distinct values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
)

from cardlake.functions.numbers import log_bucket
from cardlake.operators.joins import prepare_lookup_table

# Log-scale bins per factor of e: coarse bins are 1.6% wide and fine bins are 0.0000015% wide.
COARSE_CELLS = 1 << 6
FINE_CELLS = 1 << 26
MAX_SORTED_ROWS = 1_000_000


def _find_cell_at_rank(
    histogram: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the histogram bin containing `_rank`, with `_rank` made relative to that bin."""
    window = Window.partitionBy(*keys, "slot").orderBy(*order_by)
    preceding_count = F.sum("_rows").over(window) - col("_rows")
    return histogram.withColumn("_rank", col("_rank") - preceding_count).filter(
        "_rank BETWEEN 1 AND _rows"
    )


def select_values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    get_ranks: Callable[[Column], Sequence[Column]],
    weight: str | None = None,
) -> DataFrame:
    """Return the `order_by` values at the given one-based ranks within each group of `keys`.

    `get_ranks` maps a group's size to its target ranks; an out-of-range rank produces no row.
    The result contains `keys`, `group_size`, `slot` (the index into those ranks), the `order_by`
    columns and `rows_up_to` (the cumulative row count through these values, including ties).
    The first `order_by` column must be numeric; any others break its rare ties. Keys and values
    must not be null or NaN. The optional `weight` column gives each row's frequency weight.
    """
    keys = list(keys)
    row_count = (F.sum(weight) if weight else count("*")).alias("_rows")
    rank_columns = [*keys, "group_size", "slot", "_rank"]

    rows = rows.withColumn("_cell", log_bucket(order_by[0], COARSE_CELLS))
    group_window = Window.partitionBy(*keys)
    histogram = (
        rows.groupBy(*keys, "_cell")
        .agg(row_count)
        .withColumn(
            "_before", F.sum("_rows").over(group_window.orderBy("_cell")) - col("_rows")
        )
        .withColumn("group_size", F.sum("_rows").over(group_window))
    )
    exploded_ranks = posexplode(array(*get_ranks(col("group_size")))).alias(
        "slot", "_rank"
    )
    bins = prepare_lookup_table(
        histogram.select("*", exploded_ranks)
        .withColumn("_rank", expr("_rank - _before"))
        .filter("_rank BETWEEN 1 AND _rows")
    )
    candidates = rows.join(bins.select(*rank_columns, "_cell"), [*keys, "_cell"])

    if not bins.filter(col("_rows") > MAX_SORTED_ROWS).isEmpty():
        fine_bin = log_bucket(order_by[0], FINE_CELLS)
        histogram = (
            candidates.withColumn("_cell", fine_bin)
            .groupBy(*rank_columns, "_cell")
            .agg(row_count)
        )
        bins = prepare_lookup_table(
            _find_cell_at_rank(histogram, keys, ["_cell"]).select(
                *rank_columns, "_cell"
            )
        )
        candidates = rows.withColumn("_cell", fine_bin).join(bins, [*keys, "_cell"])

    # Partition by the keys alone so the result can be grouped by them without another shuffle.
    value_counts = (
        candidates.groupBy(*rank_columns, *order_by).agg(row_count).repartition(*keys)
    )
    rank = array(*get_ranks(col("group_size")))[col("slot")]
    return _find_cell_at_rank(value_counts, keys, order_by).select(
        *keys,
        "group_size",
        "slot",
        *order_by,
        (rank + expr("_rows - _rank")).alias("rows_up_to"),
    )


def exact_percentile(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percent: int,
    name: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's exact percentile, interpolating at zero-based rank `percent`% of (n - 1)."""

    def get_adjacent_ranks(group_size: Column) -> list[Column]:
        lower_rank = call_function("div", (group_size - 1) * percent, lit(100)) + 1
        return [lower_rank, least(lower_rank + 1, group_size)]

    lower, upper = F.min(value), F.max(value)
    fraction = (F.max("group_size") - 1) * percent % 100 / 100
    interpolated = lower.cast("double") + fraction * (upper - lower).cast("double")
    adjacent_values = select_values_at_ranks(
        rows, keys, [value], get_adjacent_ranks, weight
    )
    return adjacent_values.groupBy(*keys).agg(interpolated.alias(name))
