"""Profile model input distributions: summary statistics, quantiles and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    ceil,
    col,
    count,
    expr,
    get,
    lit,
    ln,
    percentile_approx,
    posexplode,
    stddev_samp,
    when,
)

from cardlake.functions.numbers import is_finite
from cardlake.functions.transactions import model_input_name, model_inputs
from cardlake.operators.selection import select_values_at_ranks

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
DRIFT_BUCKETS = 10


def _unpivot_inputs(transactions: DataFrame, *keep: Column | str) -> DataFrame:
    """Unpivot to one row per transaction and model input, with its `input` index and `value`."""
    return transactions.select(
        *keep, posexplode(model_inputs()).alias("input", "value")
    )


def _with_feature_name(df: DataFrame) -> DataFrame:
    """Replace the `input` index with the `feature` name."""
    return df.withColumn("input", model_input_name("input")).withColumnRenamed(
        "input", "feature"
    )


def profile_by_class(transactions: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min and max of finite values per input and class."""
    finite_value = when(is_finite(col("value")), col("value"))
    unpivoted_df = _unpivot_inputs(transactions, "class").withColumn(
        "value", finite_value
    )
    return _with_feature_name(
        unpivoted_df.groupBy("class", "input").agg(
            count("value").alias("value_count"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def estimate_quantiles(
    transactions: DataFrame,
    percents: Sequence[int] = QUANTILE_PERCENTS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate each input's percentiles in one pass, with relative rank error at most `rank_error`."""
    estimates = percentile_approx(
        "value", [p / 100 for p in percents], int(1 / rank_error)
    )
    quantiles_df = (
        _unpivot_inputs(transactions)
        .groupBy("input")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
    )
    return _with_feature_name(
        quantiles_df.select(
            "*", posexplode("estimates").alias("slot", "quantile_value")
        ).select(
            "input",
            get(lit(list(percents)), "slot").alias("quantile_percent"),
            "value_count",
            "quantile_value",
        )
    )


def compute_population_stability(
    baseline_df: DataFrame, recent_df: DataFrame
) -> DataFrame:
    """Compute each input's population stability index (PSI) using exact baseline deciles.

    Bucket counts use add-one smoothing so that the index stays finite when a bucket is empty.
    """
    edge_numbers = range(1, DRIFT_BUCKETS)

    def get_decile_ranks(group_size: Column) -> list[Column]:
        return [ceil(group_size * number / DRIFT_BUCKETS) for number in edge_numbers]

    deciles = select_values_at_ranks(
        _unpivot_inputs(baseline_df), ["input"], ["value"], get_decile_ranks
    )
    bucket_edges = deciles.groupBy("input").agg(
        F.max("group_size").alias("baseline_rows"),
        expr("sort_array(collect_list(struct(value, rows_up_to))) AS edges"),
    )
    baseline_cumulative_sql = (
        f"max(edges[{number - 1}].rows_up_to)" for number in edge_numbers
    )
    recent_cumulative_sql = (
        f"sum(int(value <= edges[{number - 1}].value))" for number in edge_numbers
    )
    # Safe to broadcast because there is only one row of bucket edges per model input.
    counts_df = (
        _unpivot_inputs(recent_df)
        .join(broadcast(bucket_edges), "input")
        .groupBy("input", "baseline_rows")
        .agg(
            count("*").alias("recent_rows"),
            expr(
                f"array(0, {', '.join(baseline_cumulative_sql)}, baseline_rows) AS baseline_up_to"
            ),
            expr(
                f"array(0, {', '.join(recent_cumulative_sql)}, count(*)) AS recent_up_to"
            ),
        )
    )

    def get_bucket_share(dataset: str, bucket: Column) -> Column:
        cumulative = col(f"{dataset}_up_to")
        return (cumulative[bucket + 1] - cumulative[bucket] + 1) / (
            col(f"{dataset}_rows") + DRIFT_BUCKETS
        )

    def add_psi_term(total: Column, bucket: Column) -> Column:
        expected = get_bucket_share("baseline", bucket)
        actual = get_bucket_share("recent", bucket)
        return total + (actual - expected) * ln(actual / expected)

    psi = aggregate(lit(list(range(DRIFT_BUCKETS))), lit(0.0), add_psi_term)
    return _with_feature_name(
        counts_df.select("input", "baseline_rows", "recent_rows", psi.alias("psi"))
    )
