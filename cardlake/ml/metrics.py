"""Evaluation metrics for fraud models.

Every function takes scored transactions (`class`, `fraud_probability`, `fraud_label`) and computes
metrics grouped by the non-null columns `keys`, such as a model version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, when

from cardlake.functions.numbers import log_bucket, safe_divide
from cardlake.functions.transactions import amount_sum, is_flagged, is_fraud
from cardlake.operators.joins import prepare_lookup_table
from cardlake.operators.ordered import running_sum, with_running
from cardlake.sources.scratch import materialize

# Probabilities are grouped into fine bins, then rolled up into coarse bins; see `compute_roc_auc`.
NUM_FINE_BINS = 1 << 31
FINE_BINS_PER_COARSE_BIN = 1 << 21

_ROC_AUC_EXPR = "try_divide(wins, 1D * frauds * legits) AS roc_auc"


def _class_counts() -> list[Column]:
    return [count_if(is_fraud()).alias("frauds"), count_if(~is_fraud()).alias("legits")]


def _flag_counts() -> list[Column]:
    is_true_positive = is_fraud() & is_flagged()
    return [
        count_if(is_flagged()).alias("flagged"),
        count_if(is_true_positive).alias("caught"),
    ]


def _classification_metric_columns() -> list[Column]:
    """Return metric columns derived from the `_class_counts` and `_flag_counts` aggregates."""
    return [
        expr("frauds + legits AS scored_count"),
        expr("frauds AS fraud_count"),
        expr("flagged AS flagged_count"),
        expr("caught AS caught_count"),
        safe_divide("caught", "flagged").alias("precision"),
        safe_divide("caught", "frauds").alias("recall"),
        safe_divide(expr("2 * caught"), expr("flagged + frauds")).alias("f1"),
    ]


def compute_classification_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and their underlying counts. Undefined metrics are 0."""
    counts = scored.groupBy(*keys).agg(*_class_counts(), *_flag_counts())
    return counts.select(*keys, *_classification_metric_columns())


def build_confusion_matrix(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build all four confusion matrix cells from the output of `compute_classification_metrics`."""
    stack_expr = """stack(4,
        0, 0, scored_count - fraud_count - flagged_count + caught_count,
        0, 1, flagged_count - caught_count,
        1, 0, fraud_count - caught_count,
        1, 1, caught_count
    ) AS (actual, predicted, transaction_count)"""
    return metrics.selectExpr(*keys, stack_expr)


def _merge_bins(bins: DataFrame, keys: Sequence[str], parent_bin: Column) -> DataFrame:
    """Roll up ordered bins into `parent_bin`, adding cross-bin concordant pairs to `wins`."""
    parent_window = Window.partitionBy(*keys, "parent").orderBy("cell")
    negatives_below = F.sum("legits").over(parent_window) - col("legits")
    return (
        bins.withColumn("parent", parent_bin)
        .withColumn(
            "wins", col("wins") + negatives_below.cast("double") * col("frauds")
        )
        .groupBy(*keys, "parent")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in bins.columns
                if name not in (*keys, "cell")
            )
        )
        .withColumnRenamed("parent", "cell")
    )


def _count_classes_per_bin(
    scored: DataFrame, keys: Sequence[str], bin_col: Column, *extra_aggs: Column
) -> DataFrame:
    """Count both classes per bin. Pairs within a bin are treated as ties and count as 0.5."""
    counts = scored.groupBy(*keys, bin_col.alias("cell")).agg(
        *_class_counts(), *extra_aggs
    )
    return counts.withColumn("wins", expr("0.5D * frauds * legits"))


def _auc_select_exprs(keys: Sequence[str]) -> list[str]:
    return [*keys, "frauds AS fraud_count", "legits AS legit_count", _ROC_AUC_EXPR]


def _count_concordant_pairs(
    scored: DataFrame, keys: Sequence[str], *extra_counts: Column
) -> DataFrame:
    """Aggregate class counts, any `extra_counts` and concordant pairs (`wins`) per group."""
    score_counts = _count_classes_per_bin(
        scored, keys, col("fraud_probability"), *extra_counts
    )
    fine_bins = _merge_bins(score_counts, keys, log_bucket("cell", NUM_FINE_BINS))
    coarse_bins = _merge_bins(
        fine_bins, keys, expr(f"cell div {FINE_BINS_PER_COARSE_BIN}")
    )
    return _merge_bins(coarse_bins, keys, lit(0))


def compute_roc_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as 0.5. It is null if either class is missing.

    To avoid a global sort, pairs are counted across the distinct scores in each fine bin, then
    across the fine bins in each coarse bin, then across the coarse bins. Regardless of the score
    distribution, no step sorts more than a few million rows per window partition.
    """
    return _count_concordant_pairs(scored, keys).selectExpr(*_auc_select_exprs(keys))


def compute_model_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `compute_classification_metrics` columns and exact `roc_auc` in a single pass."""
    counts = _count_concordant_pairs(scored, keys, *_flag_counts())
    return counts.select(*keys, *_classification_metric_columns(), expr(_ROC_AUC_EXPR))


def approx_roc_auc(
    scored: DataFrame, keys: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Approximate the ROC AUC from a histogram, with an absolute error of at most `tolerance`.

    Only pairs in the same bin can be misranked, so the histogram provides an error bound. Groups
    whose bound exceeds the tolerance fall back to the exact computation.
    """
    # Bins of width 1/256 on the log-odds scale are finest near 0 and 1, where scores cluster. The
    # epsilon caps each group at 18,000 bins.
    log_odds = "ln((fraud_probability + 1e-15) / (1 - fraud_probability + 1e-15))"
    is_mixed = expr("min(fraud_probability) < max(fraud_probability) AS is_mixed")
    bins = _count_classes_per_bin(
        scored, keys, expr(f"floor(256 * {log_odds})"), is_mixed
    )
    bins_with_error = bins.withColumn("doubt", expr("IF(is_mixed, wins, 0)")).drop(
        "is_mixed"
    )
    is_close = f"doubt <= {tolerance}D * frauds * legits AS is_close"
    estimates = materialize(
        _merge_bins(bins_with_error, keys, lit(0)).selectExpr(
            *_auc_select_exprs(keys), is_close
        )
    )
    within_tolerance = estimates.filter("is_close").drop("is_close")
    over_tolerance = estimates.filter("NOT is_close")
    if over_tolerance.isEmpty():
        return within_tolerance
    return within_tolerance.unionByName(
        compute_roc_auc(scored.join(over_tolerance, list(keys), "left_semi"), keys)
    )


def find_best_threshold(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest cutoff that maximizes F1, and the average precision, for each group.

    Transactions scoring at or above the cutoff are flagged. Groups with no fraud are omitted.
    """
    cutoff = col("fraud_probability").alias("cutoff")
    cutoffs = materialize(scored.groupBy(*keys, cutoff).agg(*_class_counts()))
    fraud_totals = cutoffs.groupBy(*keys).agg(F.sum("frauds").alias("all_frauds"))
    running_aggs = {
        "caught": running_sum(col("frauds"), include_ties=True),
        "flagged": running_sum(expr("frauds + legits"), include_ties=True),
    }
    with_sort_key = cutoffs.withColumn("_descending", -col("cutoff"))
    cumulative_counts = with_running(
        with_sort_key, running_aggs, partition_by=keys, order_by="_descending"
    )
    # Lowering the cutoff without adding a true positive can only lower F1.
    curve = cumulative_counts.filter("frauds > 0")
    points = curve.join(prepare_lookup_table(fraud_totals), list(keys)).selectExpr(
        *keys,
        "frauds",
        """struct(cutoff, caught / flagged AS precision, caught / all_frauds AS recall,
                  2 * caught / (flagged + all_frauds) AS f1) AS point""",
    )
    best = points.groupBy(*keys).agg(
        expr("max_by(point, struct(point.f1, point.cutoff)) AS point"),
        expr("sum(frauds * point.precision) / sum(frauds) AS average_precision"),
    )
    return best.select(*keys, "point.*", "average_precision")


def sweep_thresholds(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute detection metrics at each threshold from 0% to 100%. Requires an `amount` column.

    Transactions scoring strictly above the threshold are flagged.
    """
    nearest_percent = "rint(fraud_probability * 100)"
    max_exceeded = expr(
        f"int({nearest_percent}) - int(fraud_probability <= {nearest_percent} / 100) AS passed"
    )
    bins = scored.groupBy(*keys, max_exceeded).agg(
        *_class_counts(), F.sum(when(is_fraud(), col("amount"))).alias("fraud_amount")
    )

    def if_flagged(value: str) -> Column:
        return expr(f"IF(passed >= threshold_percent, {value}, 0)")

    flagged = F.sum(if_flagged("frauds + legits"))
    true_positives = F.sum(if_flagged("frauds"))
    return (
        bins.withColumn("threshold_percent", expr("explode(sequence(0, 100))"))
        .groupBy(*keys, "threshold_percent")
        .agg(
            flagged.alias("flagged_count"),
            true_positives.alias("caught_count"),
            amount_sum(if_flagged("fraud_amount")).alias("caught_amount"),
            safe_divide(true_positives, flagged).alias("precision"),
            safe_divide(true_positives, F.sum("frauds")).alias("recall"),
        )
    )


def compute_calibration_curve(
    scored: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and the observed fraud rate per equal-width bin."""
    bin_expr = " + ".join(
        f"int(fraud_probability >= {edge / num_bins!r}D)" for edge in range(1, num_bins)
    )
    return scored.groupBy(*keys, expr(bin_expr).alias("band")).agg(
        count("*").alias("scored_count"),
        count_if(is_fraud()).alias("fraud_count"),
        avg("fraud_probability").alias("mean_probability"),
        (count_if(is_fraud()) / count("*")).alias("fraud_rate"),
    )
