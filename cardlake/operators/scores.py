"""Query the append-only score log, which may contain multiple scores per event."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, max_by, unix_micros

from cardlake.functions.times import MICROS_PER_SECOND, utc_date
from cardlake.functions.transactions import is_valid_score
from cardlake.operators.dedupe import last_per_key

SCORE_COLUMNS = ("fraud_probability", "fraud_label", "model_version")
SCORE_ORDER = ("scored_at", "model_version")


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score for each event, breaking ties by the newest model version."""
    return last_per_key(scores.filter(is_valid_score()), ["event_id"], SCORE_ORDER)


def with_latest_score(
    transactions: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each transaction to its latest score; `how="left"` keeps unscored transactions.

    The join is null-safe because Silver can contain one row with a null event ID.
    """
    latest_scores = get_latest_scores(scores).select(
        col("event_id").alias("_scored_id"), *SCORE_COLUMNS
    )
    return transactions.join(latest_scores, expr("event_id <=> _scored_id"), how).drop(
        "_scored_id"
    )


def get_labelled_scores(
    scores: DataFrame, transactions: DataFrame, *keep: Column | str
) -> DataFrame:
    """Return the latest valid score per known transaction and model version, with its `class` label."""
    # Rows that tie on `scored_at` are duplicates, so both values come from the same score.
    latest_scores = (
        scores.filter(is_valid_score())
        .groupBy("event_id", "model_version")
        .agg(
            max_by("fraud_probability", "scored_at").alias("fraud_probability"),
            max_by("fraud_label", "scored_at").alias("fraud_label"),
        )
    )
    return latest_scores.join(
        transactions.select("event_id", "class", *keep), "event_id"
    )


def find_unscored_transactions(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Return transactions that have no valid score from any model."""
    scored_ids = (
        scores.filter(is_valid_score()).selectExpr("event_id AS _scored_id").distinct()
    )
    return transactions.join(scored_ids, expr("event_id <=> _scored_id"), "left_anti")


def compute_scoring_latency_by_day(
    transactions: DataFrame, scores: DataFrame, sla: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Compute seconds to the first valid score and the count scored within `sla`, per ingestion date."""
    first_scores = (
        scores.filter(is_valid_score())
        .groupBy("event_id")
        .agg(F.min("scored_at").alias("at"))
    )
    latency_seconds = (
        unix_micros("at") - unix_micros("_ingested_at")
    ) / MICROS_PER_SECOND
    return (
        transactions.join(first_scores, "event_id", "left")
        .groupBy(utc_date("_ingested_at").alias("ingest_date"))
        .agg(
            count("*").alias("transaction_count"),
            count(latency_seconds).alias("scored_count"),
            count_if(latency_seconds <= sla.total_seconds()).alias("timely_count"),
            avg(latency_seconds).alias("mean_wait"),
            F.max(latency_seconds).alias("max_wait"),
        )
    )
