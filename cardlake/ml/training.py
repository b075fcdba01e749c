"""Train MLlib tree ensembles on the full training set with balanced class weights."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import ClassVar, NamedTuple

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, greatest, least, lit, when

from cardlake.errors import NotEnoughData
from cardlake.functions.transactions import input_number, is_fraud
from cardlake.ml.sampling import SEED, TRAIN_SHARE
from cardlake.schemas import MODEL_INPUTS

# Each MLlib task sends a histogram, which costs about as much as processing this many rows.
HISTOGRAM_ROWS = 1_000
MAX_ROWS_PER_TASK = 1_000_000

# MLlib rejects infinity, so features are clipped to this magnitude. Trees only depend on ordering.
_MAX_FEATURE_MAGNITUDE = 1e300


class ClassBalance(NamedTuple):
    """Total and fraudulent transaction counts."""

    rows: int
    frauds: int

    @property
    def smaller_class(self) -> int:
        return min(self.frauds, self.rows - self.frauds)


def compute_class_balance(transactions: DataFrame) -> ClassBalance:
    """Count total and fraudulent transactions."""
    return ClassBalance(*transactions.agg(F.count("*"), count_if(is_fraud())).first())


def compute_training_balance(transactions: DataFrame) -> ClassBalance:
    """Compute the class balance of the `with_split` training set using only class counts."""
    class_counts = transactions.groupBy("class").agg(F.count("*").alias("size"))
    train_size = f"size * {TRAIN_SHARE.numerator} div {TRAIN_SHARE.denominator}"
    totals = class_counts.selectExpr(
        f"sum({train_size})", f"sum({train_size}) FILTER (WHERE class = 1)"
    )
    return ClassBalance(*(count or 0 for count in totals.first()))


@dataclass(frozen=True)
class ForestRecipe:
    """Training configuration for a random forest."""

    algorithm: ClassVar[str] = "random_forest"
    model_class: ClassVar[type] = RandomForestClassificationModel

    num_trees: int = 40
    max_depth: int = 6
    min_leaf_rows: int = 20
    seed: int = SEED
    inputs: Sequence[str] = MODEL_INPUTS

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(numTrees=self.num_trees)


@dataclass(frozen=True)
class BoostingRecipe:
    """Training configuration for gradient-boosted trees."""

    algorithm: ClassVar[str] = "boosted_trees"
    model_class: ClassVar[type] = GBTClassificationModel

    num_trees: int = 12
    max_depth: int = 3
    min_leaf_rows: int = 20
    step_size: float = 0.3
    seed: int = SEED
    inputs: Sequence[str] = MODEL_INPUTS

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(maxIter=self.num_trees, stepSize=self.step_size)


ModelConfig = ForestRecipe | BoostingRecipe
MODEL_CONFIGS = {config.algorithm: config for config in (ForestRecipe, BoostingRecipe)}


def get_hyperparameters(config: ModelConfig) -> dict[str, object]:
    """Return the hyperparameters of `config` in the format used by the run log."""
    return {
        **asdict(config),
        "inputs": ",".join(config.inputs),
        "class_weight": "balanced",
    }


def _assemble_features(inputs: Sequence[str]) -> Column:
    # Declaring the vector size, like the label's class count, saves MLlib a job to infer it.
    metadata = {"ml_attr": {"num_attrs": len(inputs)}}
    lower_bound = lit(-_MAX_FEATURE_MAGNITUDE)
    upper_bound = lit(_MAX_FEATURE_MAGNITUDE)
    clipped = (
        least(greatest(input_number(name), lower_bound), upper_bound) for name in inputs
    )
    return array_to_vector(array(*clipped)).alias("_features", metadata=metadata)


@dataclass(frozen=True)
class FittedModel:
    """A fitted MLlib classifier and its ordered feature columns."""

    classifier: RandomForestClassificationModel | GBTClassificationModel
    inputs: Sequence[str] = MODEL_INPUTS

    def score(
        self, transactions: DataFrame, output_col: str = "fraud_probability"
    ) -> DataFrame:
        """Add the predicted fraud probability as `output_col`."""
        scored = self.classifier.transform(
            transactions.select("*", _assemble_features(self.inputs))
        )
        return scored.select(
            *transactions.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return the impurity-based importance of each feature."""
        return list(
            zip(self.inputs, self.classifier.featureImportances.toArray().tolist())
        )


def _dealt_evenly(
    transactions: DataFrame, inputs: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition the rows evenly and sort each partition into a deterministic order.

    MLlib's bootstrap sampling depends on partition and row position. Fixing both means retried
    tasks draw the same samples, and the model is independent of storage layout and cluster size.
    """
    optimal_partitions = math.sqrt(row_count / HISTOGRAM_ROWS)
    num_partitions = math.ceil(max(optimal_partitions, row_count / MAX_ROWS_PER_TASK))
    columns = dict.fromkeys([*inputs, "amount", "class"])
    hashed = transactions.select(F.hash("event_id").alias("_draw"), *columns)
    return hashed.repartition(num_partitions, "_draw").sortWithinPartitions(
        *hashed.columns
    )


class TrainingDataset(NamedTuple):
    """Training data in MLlib format: a feature vector built from `inputs`, a label and a weight."""

    rows: DataFrame
    inputs: tuple[str, ...]


@contextmanager
def prepared(
    transactions: DataFrame, inputs: Sequence[str], balance: ClassBalance
) -> Iterator[TrainingDataset]:
    """Repartition, sort, vectorize and persist `transactions` for reuse by fits in the block."""
    if not balance.smaller_class:
        raise NotEnoughData("training needs both frauds and other transactions")
    class_size = when(is_fraud(), balance.frauds).otherwise(
        balance.rows - balance.frauds
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    train_df = _dealt_evenly(transactions, inputs, balance.rows).select(
        _assemble_features(inputs),
        is_fraud().cast("double").alias("label", metadata=label_metadata),
        (balance.rows / 2 / class_size).alias("weight"),
    )
    # Leave memory for MLlib's own cache, which is read at every tree level and is slow to spill.
    train_df.persist(StorageLevel.DISK_ONLY)
    try:
        # Materialize the cache up front so that concurrent fits do not each try to populate it.
        train_df.count()
        yield TrainingDataset(train_df, tuple(inputs))
    finally:
        train_df.unpersist()


def fit(
    config: ModelConfig,
    transactions: DataFrame | TrainingDataset,
    balance: ClassBalance,
) -> FittedModel:
    """Fit a model on all `transactions`, raw or `prepared`. `balance` holds their class counts."""
    if not isinstance(transactions, TrainingDataset):
        with prepared(transactions, config.inputs, balance) as dataset:
            return fit(config, dataset, balance)
    if transactions.inputs != tuple(config.inputs):
        raise ValueError(
            "the examples were prepared for other inputs than the recipe's"
        )
    estimator = config.estimator().setParams(
        featuresCol="_features",
        weightCol="weight",
        maxDepth=config.max_depth,
        minInstancesPerNode=config.min_leaf_rows,
        seed=config.seed,
    )
    # Copying drops the training summary, whose SparkSession cannot be serialized into tasks.
    return FittedModel(estimator.fit(transactions.rows).copy(), config.inputs)
