"""Derive fraud labels and their revisions from the chargeback and review log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, struct, when

from cardlake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    parse_event_time,
    utc_week_start,
)
from cardlake.functions.transactions import amount_sum
from cardlake.operators.totals import with_fraud_rate

# Update expressions for `Table.merge` that combine new verdicts with existing ones.
VERDICT_MERGE_EXPRS = {
    "last_report": "greatest(old.last_report, new.last_report)",
    "first_raised_at": "least(old.first_raised_at, new.first_raised_at)",
}


def aggregate_verdicts(reports: DataFrame) -> DataFrame:
    """Return each event's latest report with a verdict and the time of its first fraud report."""
    return (
        reports.filter("is_fraud IS NOT NULL")
        .groupBy("event_id")
        .agg(
            F.max(struct("reported_at", "report_id", "is_fraud")).alias("last_report"),
            F.min(when(col("is_fraud"), col("reported_at"))).alias("first_raised_at"),
        )
    )


def compute_label_maturity_by_week(
    transactions: DataFrame, reports: DataFrame, days: int = 90
) -> DataFrame:
    """Compute how much of each week's currently labelled fraud was reported within 1 to `days` days."""
    fraud_df = transactions.join(
        aggregate_verdicts(reports).filter("last_report.is_fraud"), "event_id"
    )
    timestamped_df = fraud_df.withColumn("time", parse_event_time()).filter(
        "time IS NOT NULL"
    )
    day_micros = SECONDS_PER_DAY * MICROS_PER_SECOND
    delay_days_sql = f"(unix_micros(first_raised_at) - unix_micros(time) + {day_micros - 1}) div {day_micros}"
    totals_by_delay = timestamped_df.groupBy(
        utc_week_start("time").alias("week_start"),
        expr(f"greatest(least({delay_days_sql}, {days + 1}), 1) AS delay"),
    ).agg(count("*").alias("frauds"), amount_sum().alias("amount"))

    is_reported = expr("delay <= age_days")
    exploded_df = totals_by_delay.selectExpr(
        "*", f"explode(sequence(1, {days})) AS age_days"
    )
    return (
        exploded_df.groupBy("week_start", "age_days")
        .agg(
            F.sum("frauds").alias("fraud_count"),
            F.sum(when(is_reported, col("frauds")).otherwise(0)).alias("known_count"),
            amount_sum(when(is_reported, col("amount"))).alias("known_amount"),
        )
        .withColumn("known_share", expr("known_count / fraud_count"))
    )


def restate_daily_fraud_totals(
    daily_volumes: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Recompute fraud totals for the dates in `daily_volumes`.

    `verdicts` must include `event_date` and `amount`.
    """
    target_dates = daily_volumes.select(col("event_date").alias("_day"))
    matching_verdicts = verdicts.join(
        target_dates, expr("event_date <=> _day"), "left_semi"
    )
    is_fraud = col("last_report.is_fraud")
    grouped_by_date = daily_volumes.unionByName(
        matching_verdicts, allowMissingColumns=True
    ).groupBy("event_date")
    return with_fraud_rate(
        grouped_by_date.agg(
            F.max("transaction_count").alias("transaction_count"),
            count_if(is_fraud).alias("fraud_count"),
            amount_sum(when(is_fraud, col("amount"))).alias("fraud_amount"),
            count_if(~is_fraud).alias("cleared_count"),
            count_if(~is_fraud & isnotnull("first_raised_at")).alias("withdrawn_count"),
        )
    )
