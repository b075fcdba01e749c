"""Tests for connected components and fraud rings, with a pure-Python reference implementation."""

from collections import defaultdict
from random import Random

import pytest

from cardlake.operators.components import connected_components
from cardlake.operators.rings import find_fraud_rings
from cardlake.sources.datasets import create_small_df
from tests.builders import make_df, transaction


def reference_connected_components(edges: list[tuple]) -> set[frozenset]:
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if not nodes.isdisjoint(edge)]
        components = [nodes for nodes in components if nodes not in overlapping]
        components.append(frozenset(edge).union(*overlapping))
    return set(components)


@pytest.mark.parametrize("edges_per_group", [40, 10_000])
def test_components_match_reference_for_chain_star_and_random_edges(
    spark, edges_per_group
):
    rng = Random(1)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, leaf) for leaf in range(1001, 1300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges += [(5000, 5000), (0, 1), (1, 0)]

    components_df = connected_components(
        create_small_df(spark, "a long, b long", edges), edges_per_group
    )
    members = defaultdict(list)
    for node, component_id in components_df.select("node", "leader").collect():
        members[component_id].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_rings_use_only_fraud_edges_and_separate_customer_and_merchant_keys(spark):
    rows = [
        transaction("a", label=1, v1=1.0, v4=2.0),
        transaction("b", label=1, v1=1.0, v4=3.0),
        transaction("c", label=1, v1=4.0, v4=3.0),
        transaction("d", label=1, v1=2.0, v4=1.0),
        transaction("bridge", label=0, v1=2.0, v4=3.0),
    ]
    rings_df = find_fraud_rings(make_df(spark, "card_transactions", rows))
    assert sorted(rings_df.collect()) == [
        *((event_id, "a", 3, 2, 2, 30) for event_id in "abc"),
        ("d", "d", 1, 1, 1, 10),
    ]
