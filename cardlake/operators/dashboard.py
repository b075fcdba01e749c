"""Queries for the dashboard panels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    row_number,
    struct,
    unix_date,
    unix_micros,
    when,
)

from cardlake.functions.numbers import safe_divide
from cardlake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    parse_event_time,
)
from cardlake.functions.transactions import amount_sum, is_flagged, is_fraud
from cardlake.operators.features import (
    compute_amount_statistics,
    filter_with_event_date,
    with_amount_bin,
    with_zscore,
)
from cardlake.operators.joins import prepare_lookup_table
from cardlake.operators.scores import with_latest_score
from cardlake.operators.totals import total_aggregates, with_fraud_rate
from cardlake.schemas import CUSTOMER_KEY, MERCHANT_KEY


def get_latest_transactions(
    transactions: DataFrame, scores: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the latest `limit` transactions by event time, with scores where available."""
    newest_first = [desc_nulls_last("event_time"), asc("event_id")]
    timestamped = transactions.select(
        "event_id", parse_event_time().alias("event_time"), "amount", "class"
    )
    rank = row_number().over(Window.orderBy(*newest_first)).alias("feed_rank")
    latest = timestamped.orderBy(*newest_first).limit(limit).dropna(subset="event_time")
    feed = prepare_lookup_table(latest.select(rank, "*"))
    feed_scores = scores.join(
        feed, scores.event_id.eqNullSafe(feed.event_id), "left_semi"
    )
    return with_latest_score(feed, feed_scores, "left").drop("model_version")


def class_and_bin_shares(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by class and amount bin, with each group's share of class and bin."""
    count = col("transaction_count")
    totals = (
        with_amount_bin(transactions)
        .groupBy("class", "amount_bin")
        .agg(*total_aggregates())
    )
    return totals.drop("fraud_count").withColumns(
        {
            "share_of_class": count / F.sum(count).over(Window.partitionBy("class")),
            "share_of_bin": count / F.sum(count).over(Window.partitionBy("amount_bin")),
        }
    )


def get_fraud_alerts(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Return transactions flagged by their latest score, with a high-amount indicator."""
    flagged = with_latest_score(transactions, scores).filter(is_flagged())
    return with_zscore(flagged, compute_amount_statistics(transactions)).select(
        "event_id",
        parse_event_time().alias("event_time"),
        "amount",
        "fraud_probability",
        "model_version",
        "is_high_amount",
    )


def daily_trend(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Return daily volume, fraud counts and model flag counts, with a 7-day rolling fraud rate."""
    daily_totals = (
        with_latest_score(filter_with_event_date(transactions), scores, "left")
        .groupBy("event_date")
        .agg(
            *total_aggregates(),
            F.count("fraud_probability").alias("scored_count"),
            count_if(is_flagged()).alias("flagged_count"),
            count_if(is_flagged() & is_fraud()).alias("caught_count"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    window_7d = Window.orderBy(unix_date("event_date")).rangeBetween(-6, 0)
    rolling_rate = F.sum("fraud_count").over(window_7d) / F.sum(
        "transaction_count"
    ).over(window_7d)
    return with_fraud_rate(daily_totals).withColumn("fraud_rate_7d", rolling_rate)


def top_merchants_by_fraud_amount(
    transactions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` merchants by fraud amount for each day."""
    daily_totals = (
        filter_with_event_date(transactions)
        .groupBy("event_date", *MERCHANT_KEY)
        .agg(
            F.count("*").alias("transaction_count"),
            count_if(is_fraud()).alias("fraud_count"),
            amount_sum(when(is_fraud(), col("amount"))).alias("fraud_amount"),
            count_distinct(when(is_fraud(), struct(*CUSTOMER_KEY))).alias(
                "fraud_customers"
            ),
        )
        .filter("fraud_count > 0")
    )
    # Spark applies the rank limit in each task before the shuffle, avoiding a full sort per day.
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("fraud_amount"), *MERCHANT_KEY
    )
    rank = row_number().over(rank_window).alias("merchant_rank")
    ranked = daily_totals.select("event_date", rank, *daily_totals.columns[1:])
    return ranked.filter(col("merchant_rank") <= top_n)


def simulate_review_queue(
    transactions: DataFrame, scores: DataFrame, daily_capacity: int = 100
) -> DataFrame:
    """Measure the fraud caught if analysts review only the top `daily_capacity` scores per day.

    Scores produced more than 24 hours after ingestion are too late for review and are excluded.
    """
    dated = filter_with_event_date(transactions)
    ingest_times = transactions.select("event_id", "_ingested_at")
    scoring_lag = unix_micros("scored_at") - unix_micros("_ingested_at")
    on_time_scores = scores.join(ingest_times, "event_id").filter(
        scoring_lag <= SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("fraud_probability"), "event_id"
    )
    review_totals = (
        with_latest_score(dated, on_time_scores)
        .withColumn("_rank", row_number().over(rank_window))
        .filter(col("_rank") <= daily_capacity)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("examined_count"),
            F.min("fraud_probability").alias("lowest_probability"),
            count_if(is_fraud()).alias("caught_count"),
            amount_sum(when(is_fraud(), col("amount"))).alias("caught_amount"),
        )
    )
    fraud_counts = dated.filter(is_fraud()).groupBy("event_date").count()
    return review_totals.join(fraud_counts, "event_date", "left").select(
        *review_totals.columns,
        safe_divide("caught_count", "examined_count").alias("precision"),
        safe_divide("caught_count", "count").alias("recall"),
    )
