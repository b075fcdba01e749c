"""Single-pass pairwise Pearson correlation."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, max_by

from cardlake.session import ship_module_to_executors

ship_module_to_executors(__name__)

_MOMENTS = ("n", "mean_a", "mean_b", "scatter_a", "scatter_b", "comoment")


def _batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute `_MOMENTS` for each pair of rows in `values`, using entries where both are finite."""
    num_features = len(values)
    is_finite = np.isfinite(values)
    moments = np.zeros((len(_MOMENTS), num_features, num_features))

    def fill_moments(columns: np.ndarray, block: np.ndarray) -> None:
        if not block.size:
            return
        # Shift by the first value so a constant column's sum of squared deviations is exactly zero.
        shifted = block - block[:, :1]
        offset = shifted.mean(axis=1, keepdims=True)
        centred = shifted - offset
        mean = block[:, :1] + offset
        products = centred @ centred.T
        scatter = products.diagonal()[:, None]
        statistics = (block.shape[1], mean, mean.T, scatter, scatter.T, products)
        for moment, statistic in zip(moments, statistics, strict=True):
            moment[np.ix_(columns, columns)] = statistic

    is_complete = is_finite.all(axis=1)
    fill_moments(np.flatnonzero(is_complete), values[is_complete])
    for i in np.flatnonzero(~is_complete):
        for j in range(num_features):
            pair = np.array([i, j])
            fill_moments(pair, values[pair][:, is_finite[i] & is_finite[j]])
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left[0] + right[0]
    weight = right[0] / np.maximum(n, 1)
    delta_a, delta_b = deltas = right[1:3] - left[1:3]
    correction = (
        left[0]
        * weight
        * np.stack([delta_a * delta_a, delta_b * delta_b, delta_a * delta_b])
    )
    return np.concatenate(
        [[n], left[1:3] + weight * deltas, left[3:] + right[3:] + correction]
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        moments = _batch_moments(values)
        total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        a, b = np.triu_indices(total.shape[1], 1)
        yield pa.record_batch([a, b, *total[:, a, b]], names=["a", "b", *_MOMENTS])


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for each pair of `columns`, using rows where both are finite.

    Each task computes partial moments per pair with a matrix product, and Spark aggregates
    them. The coefficient is null with fewer than two rows or a constant column.
    """
    schema = "a long, b long, " + ", ".join(f"{name} double" for name in _MOMENTS)
    numeric_df = df.selectExpr(*(f"double(`{name}`)" for name in columns))
    partial_moments = numeric_df.mapInArrow(_partition_moments, schema).filter("n > 0")

    # Subtract the largest partition's mean from each partition mean so equal means cancel exactly.
    window = Window.partitionBy("a", "b")
    deltas = {
        f"gap_{s}": col(f"mean_{s}") - max_by(f"mean_{s}", "n").over(window)
        for s in "ab"
    }

    def pooled_sql(moment: str, x: str, y: str) -> str:
        return f"(sum({moment} + n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n))"

    norm_a, norm_b = (
        f"sqrt{pooled_sql(f'scatter_{s}', f'gap_{s}', f'gap_{s}')}" for s in "ab"
    )
    coefficient = (
        f"try_divide({pooled_sql('comoment', 'gap_a', 'gap_b')}, {norm_a} * {norm_b})"
    )
    correlations = (
        partial_moments.withColumns(deltas)
        .groupBy("a", "b")
        .agg(F.sum("n").cast("long").alias("row_count"), expr(coefficient).alias("r"))
    )

    last_index = len(columns) - 1
    all_pairs = df.sparkSession.range(last_index, numPartitions=1).selectExpr(
        "id AS a", f"explode(sequence(id + 1, {last_index})) AS b"
    )
    column_names = lit(list(columns))
    return all_pairs.join(correlations, ["a", "b"], "left").select(
        get(column_names, "a").alias("feature_a"),
        get(column_names, "b").alias("feature_b"),
        coalesce("row_count", lit(0)).alias("row_count"),
        expr("IF(abs(r) > 1, signum(r), r)").alias("correlation"),
    )
