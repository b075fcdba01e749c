"""Detect fraud rings: fraudulent transactions connected by shared customers or merchants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_distinct, expr, lit

from cardlake.functions.transactions import (
    amount_sum,
    is_fraud,
    normalize_negative_zero,
)
from cardlake.operators.components import EDGES_PER_GROUP, connected_components
from cardlake.operators.joins import prepare_lookup_table
from cardlake.schemas import CUSTOMER_KEY, MERCHANT_KEY


def _node_id(node_type: str, key_columns: Sequence[str]) -> Column:
    """Build a node ID from the full key, since a hash collision could merge unrelated rings."""
    return concat_ws(
        " ", lit(node_type), *(normalize_negative_zero(name) for name in key_columns)
    )


def find_fraud_rings(
    transactions: DataFrame, edges_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return each fraudulent event with its ring's totals and ID (the ring's lowest event ID).

    Each fraudulent transaction is one edge between a customer and a merchant, which avoids a
    pairwise join of a high-volume merchant's transactions.
    """
    edges = transactions.filter(is_fraud()).select(
        "event_id",
        "amount",
        _node_id("c", CUSTOMER_KEY).alias("a"),
        _node_id("m", MERCHANT_KEY).alias("b"),
    )
    members = edges.join(connected_components(edges, edges_per_group), expr("a = node"))
    rings = members.groupBy("leader").agg(
        F.min("event_id").alias("ring_id"),
        count("*").alias("ring_transactions"),
        count_distinct("a").alias("ring_customers"),
        count_distinct("b").alias("ring_merchants"),
        amount_sum().alias("ring_amount"),
    )
    return (
        members.select("event_id", "leader")
        .join(prepare_lookup_table(rings), "leader")
        .drop("leader")
    )
