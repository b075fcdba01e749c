"""Queries for the Gold tables and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.ml.registry import Registry
from cardlake.operators.features import with_time_features
from cardlake.operators.totals import estimate_distinct_customers, estimate_hourly_p95
from cardlake.plans.gold import (
    BY_CUSTOMER,
    BY_HOUR,
    BY_MERCHANT,
    FRAUD_SCORES,
    Gold,
    add_to_customer_totals,
    build_fraud_scores,
    initialize_customer_totals,
)
from cardlake.plans.refresh import refresh, build_refresh_report
from cardlake.queries.support import empty_on_missing_input, create_scratch_table
from cardlake.sources.datasets import load
from cardlake.sources.scratch import create_scratch_folder


def _create_scratch_gold(spark: SparkSession) -> Gold:
    return Gold(spark, create_scratch_folder(spark, "gold"))


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the four Gold tables, then return their row counts and totals."""
    transactions = load(spark, data_dir, "card_transactions")
    fraud_scores = build_fraud_scores(
        transactions, load(spark, data_dir, "model_scores")
    )
    return _create_scratch_gold(spark).build(transactions, fraud_scores)


def gold_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every scored transaction with its features and latest score."""
    gold = _create_scratch_gold(spark)
    transactions = load(spark, data_dir, "card_transactions")
    gold.write_fraud_scores(
        build_fraud_scores(transactions, load(spark, data_dir, "model_scores"))
    )
    return gold.table(FRAUD_SCORES).read()


def gold_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the totals and the fraud rate per customer."""
    gold = _create_scratch_gold(spark)
    gold.write_customers(load(spark, data_dir, "card_transactions"))
    return gold.table(BY_CUSTOMER).read()


def gold_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the totals and the fraud rate per merchant."""
    gold = _create_scratch_gold(spark)
    gold.write_merchants(load(spark, data_dir, "card_transactions"))
    return gold.table(BY_MERCHANT).read()


def gold_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return totals, fraud rate and exact 95th-percentile amount per hour of the day."""
    gold = _create_scratch_gold(spark)
    gold.write_hours(load(spark, data_dir, "card_transactions"))
    return gold.table(BY_HOUR).read()


def gold_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new Bronze events into the stored customer totals and return the updated table."""
    history = load(spark, data_dir, "card_transactions")
    customer_totals = create_scratch_table(spark, "customers")
    ledger = create_scratch_table(spark, "ledger")
    initialize_customer_totals(history, customer_totals)
    bronze = load(spark, data_dir, "bronze_records")
    add_to_customer_totals(history, bronze, customer_totals, ledger)
    return customer_totals.read().drop("delivery_no")


@empty_on_missing_input(
    "transaction_hour int, transaction_count bigint, total_amount decimal(28,2), "
    "fraud_count bigint, flagged_count bigint, fraud_rate double, p95_amount double, "
    "model_version bigint"
)
def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled Bronze-to-Gold refresh and return hourly aggregates with flagged counts."""
    gold = _create_scratch_gold(spark)
    silver = create_scratch_table(spark, "silver")
    bronze = load(spark, data_dir, "bronze_records")
    version = refresh(
        bronze, silver, Registry(spark, data_dir), gold.table("predictions"), gold
    )
    return build_refresh_report(gold, version)


def approx_p95_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly 95th-percentile amount in a single pass."""
    return estimate_hourly_p95(
        with_time_features(load(spark, data_dir, "card_transactions"))
    )


def approx_customers_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per merchant."""
    return estimate_distinct_customers(load(spark, data_dir, "card_transactions"))
