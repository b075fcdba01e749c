"""Exact, deterministic stratified splits and class weights."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, call_function, col, count, expr, lit, xxhash64

from cardlake.functions.transactions import is_fraud
from cardlake.operators.joins import prepare_lookup_table
from cardlake.operators.selection import select_values_at_ranks

SEED = 42
TRAIN_SHARE = Fraction(4, 5)


def _with_stratified_part(
    df: DataFrame, stratum: Column, quantiles: Sequence[Fraction], seed: int
) -> DataFrame:
    """Add `_part` so that exactly floor(n * quantiles[i]) of a stratum's n rows have `_part` <= i.

    Rows are ordered by a hash of their unique `event_id`. Only the boundary hashes are selected,
    which avoids ranking or shuffling the full DataFrame.
    """

    def get_boundary_ranks(size: Column) -> list[Column]:
        return [
            call_function("div", size * q.numerator, lit(q.denominator)) + 1
            for q in quantiles
        ]

    hashed = df.withColumns(
        {"_stratum": stratum, "_draw": xxhash64(lit(seed), "event_id")}
    )
    boundary_rows = select_values_at_ranks(
        hashed, ["_stratum"], ["_draw", "event_id"], get_boundary_ranks
    )
    boundary_cols = [f"_first_{slot}" for slot in range(len(quantiles))]
    bounds = boundary_rows.groupBy("_stratum").agg(
        *(
            expr(f"max(IF(slot = {slot}, struct(_draw, event_id), NULL)) AS {name}")
            for slot, name in enumerate(boundary_cols)
        )
    )
    split_index = expr(
        " + ".join(f"int(struct(_draw, event_id) >= {name})" for name in boundary_cols)
    )
    return hashed.join(prepare_lookup_table(bounds), "_stratum").select(
        *df.columns, split_index.alias("_part")
    )


def with_split(
    transactions: DataFrame, train_fraction: Fraction = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `split`: `train` for `train_fraction` of each class (rounded down), otherwise `test`.

    The assignment depends only on the event ids and the seed, not on partitioning or row order.
    """
    if not 0 <= train_fraction < 1:
        raise ValueError("the training share must be at least 0 and below 1")
    stratified = _with_stratified_part(
        transactions, col("class"), [train_fraction], seed
    )
    return stratified.withColumn("split", expr("IF(_part = 0, 'train', 'test')")).drop(
        "_part"
    )


def with_fold(transactions: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based `fold`. Fraud and non-fraud counts differ by at most one across folds."""
    if num_folds < 2:
        raise ValueError("there must be at least two folds")
    quantiles = [Fraction(fold, num_folds) for fold in range(1, num_folds)]
    return _with_stratified_part(
        transactions, is_fraud(), quantiles, seed
    ).withColumnRenamed("_part", "fold")


def with_class_weight(transactions: DataFrame) -> DataFrame:
    """Add a balanced `class_weight` that averages 1 and gives every class the same total weight."""
    class_counts = prepare_lookup_table(
        transactions.groupBy("class").agg(count("*").alias("_class_rows"))
    )
    mean_count = class_counts.agg(avg("_class_rows")).scalar()
    return transactions.join(class_counts, "class").select(
        *transactions.columns, (mean_count / col("_class_rows")).alias("class_weight")
    )
