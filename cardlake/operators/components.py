"""Connected components by iterative graph contraction.

Edges are hash-partitioned into groups of bounded size, regardless of node degree. Each group
computes its local components, edge endpoints are replaced with their roots, and the process repeats
on the contracted graph until no edges remain. Random priorities shrink even a long chain by a
constant factor per iteration.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from cardlake.operators.joins import prepare_lookup_table
from cardlake.session import ship_module_to_executors
from cardlake.sources.scratch import materialize

ship_module_to_executors(__name__)

EDGES_PER_GROUP = 500_000
MIN_GROUPS = 4


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Map each node in `edges` to its root, the lowest-priority node in its local component."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    encoded = pc.dictionary_encode(endpoints)
    nodes = encoded.dictionary
    indices = encoded.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[indices] = np.concatenate([edges["priority_a"], edges["priority_b"]])
    by_priority = np.argsort(priority)
    a, b = np.argsort(by_priority)[indices].reshape(2, -1)

    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.table(
        {"node": nodes.take(by_priority), "leader": nodes.take(by_priority[parent])}
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    root_lookup = roots.selectExpr(f"node AS {column}", "leader AS _new_name")
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, coalesce("_new_name", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, edges_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return each `node` of the undirected edges `a`-`b` with its component's root as `leader`."""
    edges = materialize(edges.select("a", "b").distinct())
    levels = []
    while edge_count := edges.count():
        seed = len(levels)
        num_groups = max(MIN_GROUPS, math.ceil(edge_count / edges_per_group))
        prioritized = edges.selectExpr(
            "*",
            f"int(pmod(xxhash64({seed}, a, b), {num_groups})) AS group",
            f"xxhash64({seed}, a) AS priority_a",
            f"xxhash64({seed}, b) AS priority_b",
        )
        grouped = prioritized.repartitionById(num_groups, "group").groupBy("group")
        local_roots = grouped.applyInArrow(
            _find_local_roots, edges.toDF("node", "leader").schema
        )
        min_root = expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
        levels.append(prepare_lookup_table(local_roots.groupBy("node").agg(min_root)))
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", levels[-1]), "b", levels[-1]
        ).filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )

    roots = levels.pop() if levels else edges.toDF("node", "leader")
    for level in reversed(levels):
        roots = prepare_lookup_table(_replace_with_roots(level, "leader", roots))
    return roots
