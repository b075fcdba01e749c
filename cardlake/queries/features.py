"""Feature engineering queries over typed transactions, one per feature group."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import features
from cardlake.operators.totals import with_party_ids
from cardlake.schemas import CUSTOMER_KEY, MERCHANT_KEY
from cardlake.sources.datasets import load


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the UTC hour, day of week and cyclical encoding of the hour."""
    features_df = features.with_time_features(
        load(spark, data_dir, "card_transactions")
    )
    return features_df.select(
        "event_id",
        "transaction_hour",
        "transaction_day_of_week",
        "hour_sin",
        "hour_cos",
    )


def amount_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bin of every amount: low, medium, high or very_high."""
    features_df = features.with_amount_bin(load(spark, data_dir, "card_transactions"))
    return features_df.select("event_id", "amount", "amount_bin")


def rolling_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean of the last five amounts over globally ordered transactions."""
    features_df = features.with_trailing_mean(
        load(spark, data_dir, "card_transactions")
    )
    return features_df.select("event_id", "amount", "avg_amount_last_5")


def rolling_amount_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean of the last five amounts per customer."""
    transactions = load(spark, data_dir, "card_transactions")
    features_df = features.with_trailing_mean(transactions, partition_by=CUSTOMER_KEY)
    return features_df.select("event_id", "amount", "avg_amount_last_5", "window_rows")


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score over the whole table and flag high outliers."""
    features_df = features.with_zscore(load(spark, data_dir, "card_transactions"))
    return features_df.select("event_id", "amount", "amount_zscore", "is_high_amount")


def amount_zscore_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's point-in-time z-score using only earlier transactions."""
    return features.zscores_as_of(load(spark, data_dir, "card_transactions"))


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's transaction count and total amount over a trailing one-hour window."""
    return features.customer_velocity(load(spark, data_dir, "card_transactions"))


def merchant_fraud_rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's fraud rate as of each transaction, using labels over a week old."""
    return features.merchant_fraud_history(load(spark, data_dir, "card_transactions"))


def customer_merchant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stable customer and merchant IDs for each transaction."""
    transactions_with_ids = with_party_ids(load(spark, data_dir, "card_transactions"))
    return transactions_with_ids.select(
        "event_id", *CUSTOMER_KEY, *MERCHANT_KEY, "customer_id", "merchant_id"
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each transaction's measures, amount and Silver features into a 37-element vector."""
    silver = features.with_silver_features(load(spark, data_dir, "card_transactions"))
    return features.feature_vectors(silver)
