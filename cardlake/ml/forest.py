"""Scoring, explanations and feature importance for random forests stored as node tables.

A forest is small relative to the transactions, so it is broadcast in size-bounded groups of trees.
Tree traversal is vectorized over Arrow batches, and scoring needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, isnan, posexplode, rint

from cardlake.errors import NoModel
from cardlake.functions.evaluation import once
from cardlake.functions.numbers import safe_divide
from cardlake.functions.transactions import FLAG_THRESHOLD, model_input_name
from cardlake.schemas import MODEL_INPUTS
from cardlake.session import ship_module_to_executors

ship_module_to_executors(__name__)

# At 40 bytes per node, this caps each broadcast at 40 MB, unless a single tree is larger.
NODES_PER_GROUP = 1_000_000


@dataclass(frozen=True)
class _FlatTrees:
    """A group of trees stored as flat node arrays. Both children of a leaf point to the leaf."""

    roots: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    right_and_left: np.ndarray
    fraud_shares: np.ndarray

    def path(self, root: int, features: np.ndarray) -> list[np.ndarray]:
        """Return each sample's node at every level of one tree. Samples are `features` columns."""
        row_count = features.shape[1]
        rows = np.arange(row_count)
        levels = [np.full(row_count, root)]
        while (feature_indices := self.inputs.take(levels[-1])).max(initial=-1) >= 0:
            feature_values = features.take(feature_indices * row_count + rows)
            goes_left = feature_values <= self.thresholds.take(levels[-1])
            levels.append(self.right_and_left.take(2 * levels[-1] + goes_left))
        return levels

    def leaf_shares(self, features: np.ndarray) -> Iterator[np.ndarray]:
        return (
            self.fraud_shares.take(self.path(root, features)[-1]) for root in self.roots
        )

    def add_credits(
        self, features: np.ndarray, contributions: np.ndarray, is_used: np.ndarray
    ) -> None:
        """Update `contributions` and the `is_used` mask in place. Both match `features` in shape."""
        for root in self.roots:
            levels = self.path(root, features)
            for parents, children in zip(levels, levels[1:]):
                rows = np.flatnonzero(parents != children)
                indices = self.inputs[parents[rows]], rows
                contributions[indices] += (
                    self.fraud_shares[children] - self.fraud_shares[parents]
                )[rows]
                is_used[indices] = True


def _flatten_trees(nodes: pa.Table) -> dict[str, np.ndarray]:
    """Build the `_FlatTrees` fields from complete trees in the `forest_nodes` schema."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    tree_prefix = columns["tree_no"].astype(np.int64) << 32
    is_leaf = columns["feature_no"] == 0
    child_ids = (
        np.where(is_leaf, columns["node_no"], columns[n])
        for n in ("right_no", "left_no")
    )
    children = [
        np.searchsorted(tree_prefix + columns["node_no"], tree_prefix + ids)
        for ids in child_ids
    ]
    return {
        "roots": np.flatnonzero(columns["node_no"] == 0),
        "inputs": columns["feature_no"].astype(np.int64) - 1,
        "thresholds": columns["threshold"],
        "right_and_left": np.column_stack(children).ravel(),
        "fraud_shares": columns["fraud_weight"]
        / (columns["legit_weight"] + columns["fraud_weight"]),
    }


def _to_matrix(columns: tuple[pa.Array, ...]) -> np.ndarray:
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def _input_columns() -> Iterator[Column]:
    return (expr(f"double({name})") for name in MODEL_INPUTS)


class StoredForest:
    """A random forest loaded from the registry's node table and broadcast for scoring."""

    def __init__(self, groups: Sequence[Broadcast], tree_count: int):
        self._groups = groups
        self._tree_count = tree_count

    @classmethod
    def from_nodes(
        cls, nodes: DataFrame, nodes_per_group: int = NODES_PER_GROUP
    ) -> "StoredForest":
        """Load one model version's `forest_nodes` rows, one group of trees at a time."""
        tree_sizes = sorted(nodes.groupBy("tree_no").count().collect())
        if not tree_sizes:
            raise NoModel("the model has no stored forest")
        groups, remaining_capacity = [], 0
        for tree_no, size in tree_sizes:
            if size > remaining_capacity:
                groups.append([])
                remaining_capacity = nodes_per_group
            groups[-1].append(tree_no)
            remaining_capacity -= size
        tables = (
            nodes.filter(nodes.tree_no.between(g[0], g[-1])).toArrow() for g in groups
        )
        broadcast = nodes.sparkSession.sparkContext.broadcast
        return cls(
            [broadcast(_flatten_trees(table)) for table in tables], len(tree_sizes)
        )

    def score(
        self, transactions: DataFrame, output_col: str = "fraud_probability"
    ) -> DataFrame:
        """Add the fraud probability, computed as the mean leaf probability across all trees.

        Forests applied consecutively share a single transfer of the features to Python.
        """
        groups = self._groups
        tree_count = self._tree_count

        @arrow_udf("double")
        def forest_probability(*columns: pa.Array) -> pa.Array:
            features = _to_matrix(columns)
            probabilities = (
                p
                for group in groups
                for p in _FlatTrees(**group.value).leaf_shares(features)
            )
            return pa.array(sum(probabilities) / tree_count)

        return transactions.withColumn(
            output_col, forest_probability(*_input_columns())
        )

    def explain_alerts(self, transactions: DataFrame) -> DataFrame:
        """Return the contribution of each feature on a flagged transaction's decision paths.

        The change in fraud probability from parent to child is attributed to the split feature.
        """
        groups = self._groups
        tree_count = self._tree_count

        @arrow_udf("array<double>")
        def forest_contributions(*columns: pa.Array) -> pa.Array:
            features = _to_matrix(columns)
            contributions = np.zeros(features.shape)
            is_used = np.zeros(features.shape, bool)
            for group in groups:
                _FlatTrees(**group.value).add_credits(features, contributions, is_used)
            flat = np.where(is_used, contributions / tree_count, np.nan).T.ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat) + 1, len(columns)), flat
            )

        probability = col("fraud_probability")
        scored = self.score(transactions).withColumn(
            "fraud_probability", once(probability)
        )
        flagged = scored.filter(probability > FLAG_THRESHOLD)
        exploded = posexplode(forest_contributions(*_input_columns())).alias(
            "input", "contribution"
        )
        feature = model_input_name("input").alias("feature")
        return (
            flagged.select("event_id", "fraud_probability", exploded)
            .filter(~isnan("contribution"))
            .select("event_id", feature, "contribution", "fraud_probability")
        )


def read_forest_nodes(spark: SparkSession, model_path: str, version: int) -> DataFrame:
    """Read a saved MLlib forest trained on `MODEL_INPUTS` into the `forest_nodes` schema."""
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    # Drop zero-weight trees, which come from empty bootstrap samples. MLlib ignores them too.
    return nodes.filter("impurityStats[0] + impurityStats[1] > 0").selectExpr(
        f"{version}L AS model_version",
        "treeID AS tree_no",
        "id AS node_no",
        "split.featureIndex + 1 AS feature_no",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "leftChild AS left_no",
        "rightChild AS right_no",
        "impurityStats[0] AS legit_weight",
        "impurityStats[1] AS fraud_weight",
    )


def compute_feature_importance(nodes: DataFrame) -> DataFrame:
    """Compute each feature's Gini impurity decrease, normalized per tree, averaged per version."""
    tree_keys = ["model_version", "tree_no"]
    impurity = expr("2 * legit_weight * fraud_weight / (legit_weight + fraud_weight)")
    splits = nodes.filter("feature_no > 0").withColumn("impurity", impurity)
    for side in ("left", "right"):
        child = nodes.select(
            *tree_keys, col("node_no").alias(f"{side}_no"), impurity.alias(side)
        )
        splits = splits.join(child, [*tree_keys, f"{side}_no"])
    gains = splits.groupBy(*tree_keys, "feature_no").agg(
        expr("sum(impurity - `left` - `right`) AS gain")
    )
    normalized_gains = (
        gains.withColumn(
            "tree_gain", F.sum("gain").over(Window.partitionBy(*tree_keys))
        )
        .filter("tree_gain > 0")
        .selectExpr(
            "model_version", "feature_no - 1 AS input", "gain / tree_gain AS share"
        )
    )
    zero_gains = nodes.filter("node_no = 0").selectExpr(
        "model_version",
        f"explode(sequence(0, {len(MODEL_INPUTS) - 1})) AS input",
        "0D AS share",
    )
    totals = (
        normalized_gains.union(zero_gains)
        .groupBy("model_version", "input")
        .agg(expr("sum(share) share"))
    )
    # Normalized gains sum to 1 per tree, so a version's total is its number of contributing trees.
    tree_count = rint(F.sum("share").over(Window.partitionBy("model_version")))
    return totals.select(
        "model_version",
        model_input_name("input").alias("feature"),
        safe_divide("share", tree_count).alias("importance"),
    )
