"""Totals and fraud rates per customer, merchant and hour.

All totals use partial aggregation before the shuffle, so a high-volume merchant does not cause
skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    try_divide,
)

from cardlake.functions.evaluation import once
from cardlake.functions.transactions import amount_sum, is_fraud, surrogate_key
from cardlake.operators.selection import exact_percentile
from cardlake.schemas import CUSTOMER_KEY, MERCHANT_KEY, TOTAL_TYPE
from cardlake.sources.scratch import materialize

TOTAL_COLUMNS = ("transaction_count", "total_amount", "fraud_count")

# Update expressions for `Table.merge` that add new transaction totals to existing ones.
TOTALS_MERGE_EXPRS = {
    "transaction_count": "old.transaction_count + new.transaction_count",
    "total_amount": f"CAST(old.total_amount + new.total_amount AS {TOTAL_TYPE})",
    "fraud_count": "old.fraud_count + new.fraud_count",
    "fraud_rate": (
        "(old.fraud_count + new.fraud_count) / (old.transaction_count + new.transaction_count)"
    ),
}


def total_aggregates() -> list[Column]:
    """Return aggregate expressions for transaction count, total amount and fraud count."""
    return [
        count("*").alias("transaction_count"),
        amount_sum().alias("total_amount"),
        count_if(is_fraud()).alias("fraud_count"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated totals."""
    return [
        coalesce(F.sum("transaction_count"), lit(0)).alias("transaction_count"),
        amount_sum("total_amount").alias("total_amount"),
        coalesce(F.sum("fraud_count"), lit(0)).alias("fraud_count"),
    ]


def with_fraud_rate(totals_df: DataFrame) -> DataFrame:
    """Add `fraud_rate` to aggregated totals; it is null when there are no transactions."""
    return totals_df.withColumn(
        "fraud_rate", try_divide("fraud_count", "transaction_count")
    )


def aggregate_totals(
    transactions: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Compute transaction totals and the fraud rate, grouped by `keys`."""
    return with_fraud_rate(transactions.groupBy(*keys).agg(*total_aggregates()))


def with_party_ids(transactions: DataFrame) -> DataFrame:
    """Add the `customer_id` and `merchant_id` surrogate keys."""
    id_columns = {
        "customer_id": surrogate_key(CUSTOMER_KEY),
        "merchant_id": surrogate_key(MERCHANT_KEY),
    }
    return transactions.withColumns(id_columns)


def aggregate_by_customer(transactions: DataFrame) -> DataFrame:
    """Compute totals per customer, grouping by natural key so ID collisions cannot merge customers."""
    return aggregate_totals(transactions, CUSTOMER_KEY).select(
        surrogate_key(CUSTOMER_KEY).alias("customer_id"), "*"
    )


def aggregate_by_merchant(transactions: DataFrame) -> DataFrame:
    """Compute totals per merchant."""
    return aggregate_totals(transactions, MERCHANT_KEY).select(
        surrogate_key(MERCHANT_KEY).alias("merchant_id"), "*"
    )


def _group_by_all_hours(df: DataFrame) -> GroupedData:
    """Group by `transaction_hour`, adding one null-filled row per hour so all of 0 to 23 appear."""
    all_hours_df = df.sparkSession.range(24, numPartitions=1).selectExpr(
        "int(id) AS transaction_hour"
    )
    with_hour_df = df.filter("transaction_hour IS NOT NULL")
    return with_hour_df.unionByName(all_hours_df, allowMissingColumns=True).groupBy(
        "transaction_hour"
    )


def aggregate_by_hour(transactions: DataFrame) -> DataFrame:
    """Compute totals, fraud rate and exact 95th-percentile amount for each `transaction_hour`.

    Transactions are scanned once and pre-aggregated by hour and amount; all metrics use that result.
    """
    totals_by_amount = transactions.groupBy("transaction_hour", "amount").agg(
        *total_aggregates()
    )
    totals_df = materialize(totals_by_amount).filter("transaction_hour IS NOT NULL")
    p95_df = exact_percentile(
        totals_df, ["transaction_hour"], "amount", 95, "p95_amount", TOTAL_COLUMNS[0]
    )
    hourly_df = _group_by_all_hours(
        totals_df.unionByName(p95_df, allowMissingColumns=True)
    ).agg(*rollup_aggregates(), F.max("p95_amount").alias("p95_amount"))
    return with_fraud_rate(hourly_df).select(
        "transaction_hour", *TOTAL_COLUMNS, "fraud_rate", "p95_amount"
    )


def estimate_hourly_p95(
    transactions: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each hour's p95 amount in one pass, with relative rank error at most `rank_error`."""
    p95 = percentile_approx(col("amount").cast("double"), 0.95, int(1 / rank_error))
    hour = once(col("transaction_hour")).alias("transaction_hour")
    return _group_by_all_hours(transactions.select(hour, "amount")).agg(
        count("amount").alias("transaction_count"), p95.alias("p95_amount")
    )


def estimate_distinct_customers(
    transactions: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct customers per merchant, with a standard error below 1% by default.

    These HyperLogLog sketches grow with cardinality. `approx_count_distinct` uses fixed-size
    sketches, which at this accuracy would take 13 kB even for a merchant with one customer.
    """
    sketch = hll_sketch_agg(surrogate_key(CUSTOMER_KEY), log2_registers)
    return transactions.groupBy(*MERCHANT_KEY).agg(
        count("*").alias("transaction_count"),
        least(hll_sketch_estimate(sketch), count("*")).alias("customer_estimate"),
    )
