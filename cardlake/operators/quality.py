"""Data quality checks for Bronze, Silver and the score log. Reports have a boolean `passed` column."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from cardlake.errors import DataValidationError
from cardlake.functions.times import parse_event_time, utc_hour_start
from cardlake.functions.transactions import AMOUNT_BINS, is_valid_score
from cardlake.operators.joins import is_hot_key
from cardlake.operators.payload import (
    cast_payloads,
    is_readable_sql,
    validate_payloads,
    parse_payloads,
    with_validity,
)
from cardlake.schemas import CSV_FIELDS, FEATURES, POSITION_COLUMNS, REQUIRED_COLUMNS

# SQL predicates that every Silver row must satisfy, keyed by check name.
SILVER_RULES = {
    "transaction_hour": "transaction_hour BETWEEN 0 AND 23",
    "transaction_day_of_week": "transaction_day_of_week BETWEEN 1 AND 7",
    "hour_sin_cos": "hour_sin BETWEEN -1 AND 1 AND hour_cos BETWEEN -1 AND 1",
    "amount_bin": f"amount_bin IN {AMOUNT_BINS}",
    "avg_amount_last_5": "avg_amount_last_5 IS NOT NULL",
    "amount_zscore": "amount_zscore IS NOT NULL",
}


def require_passed(report: DataFrame, subject: str) -> None:
    """Raise `DataValidationError` with a sample of failures if any report row failed."""
    failures = report.filter("NOT passed").take(10)
    if failures:
        raise DataValidationError(
            f"{subject} failed its check: {[row.asDict() for row in failures]}"
        )


def build_bronze_report(bronze: DataFrame) -> DataFrame:
    """Build a one-row report on Bronze volume, validity and freshness; it passes if any row is valid."""
    flagged_df = bronze.withColumn("_is_null", isnull("value"))
    validated_df = validate_payloads(
        flagged_df, keep=["_kafka_partition", "_ingested_at", "_is_null"]
    )
    return validated_df.agg(
        count("*").alias("row_count"),
        count_distinct("_kafka_partition").alias("partition_count"),
        count_if("_is_null").alias("null_values"),
        count_if("is_valid").alias("valid_rows"),
        count_distinct(when(col("is_valid"), col("event_id"))).alias(
            "distinct_event_ids"
        ),
        F.max("_ingested_at").alias("last_ingested_at"),
    ).withColumn("passed", col("valid_rows") > 0)


def compute_hourly_quality(bronze: DataFrame) -> DataFrame:
    """Count total, malformed, valid and incomplete records per hour of `kafka_timestamp`.

    Supports both batch and streaming input.
    """
    is_valid = col("is_valid")
    return (
        validate_payloads(bronze, keep=["kafka_timestamp"])
        .groupBy(utc_hour_start("kafka_timestamp").alias("window_start"))
        .agg(
            count("*").alias("record_count"),
            count_if("is_malformed").alias("malformed_count"),
            count_if(is_valid).alias("valid_count"),
            count_if(is_valid & isnull("event_id")).alias("no_id_count"),
            count_if(is_valid & parse_event_time().isNull()).alias("no_time_count"),
        )
    )


def with_rejection_reason(bronze: DataFrame) -> DataFrame:
    """Return a `rejection` struct with failure details for each Bronze row, or null if it is valid."""
    # Check before casting, which turns both missing and unparseable fields into null.
    has_missing_field = expr(
        " OR ".join(f"`{column}` IS NULL" for column in REQUIRED_COLUMNS)
    )
    reason = (
        when(col("is_malformed"), "malformed")
        .when(has_missing_field, "missing")
        .otherwise("unreadable")
    )
    parsed_df = parse_payloads(bronze, keep=[*POSITION_COLUMNS, "value"]).withColumn(
        "reason", reason
    )
    validated_df = with_validity(cast_payloads(parsed_df))
    bad_fields_sql = ", ".join(
        f"IF({is_readable_sql(column)}, NULL, '{field}')"
        for field, column in CSV_FIELDS.items()
        if column in REQUIRED_COLUMNS
    )
    rejection = struct(
        *POSITION_COLUMNS,
        "value",
        "reason",
        expr(f"concat_ws(',', {bad_fields_sql}) bad_fields"),
    )
    return validated_df.select(when(~col("is_valid"), rejection).alias("rejection"))


def build_silver_report(silver: DataFrame) -> DataFrame:
    """Return one row per data quality check, with the number of Silver rows that fail it."""
    missing_columns = [name for name in FEATURES if name not in silver.columns]
    if missing_columns:
        raise DataValidationError(f"Silver lacks the feature columns {missing_columns}")
    failure_exprs = {"event_id_distinct": "count(*) - count(DISTINCT event_id)"}
    failure_exprs |= {
        name: f"count_if(({rule}) IS NOT TRUE)" for name, rule in SILVER_RULES.items()
    }
    counts_df = silver.selectExpr(
        "count(*) AS checked_rows",
        *(f"{sql} AS {name}" for name, sql in failure_exprs.items()),
    )
    return counts_df.unpivot(
        "checked_rows", list(failure_exprs), "check_name", "failed_rows"
    ).selectExpr(
        "check_name", "checked_rows", "failed_rows", "failed_rows = 0 AS passed"
    )


def _count_with_window(scores: DataFrame) -> DataFrame:
    """Flag the first row of each event and of each of its scoring times, per model version.

    Requires a single shuffle by event.
    """
    event_window = Window.partitionBy("event").orderBy("model_version", "scored_at")

    def has_changed(name: str) -> Column:
        return ~col(name).eqNullSafe(lag(name).over(event_window))

    is_first = (row_number().over(event_window) == 1) | has_changed("model_version")
    is_new_scoring = (is_first | has_changed("scored_at")) & isnotnull("scored_at")
    count_columns = {
        "rows": lit(1),
        "is_first": is_first,
        "scorings": is_new_scoring.cast("int"),
    }
    return scores.withColumns(count_columns).drop("scored_at")


def _count_with_group_by(scores: DataFrame) -> DataFrame:
    """Aggregate the same counts as `_count_with_window` per model version and event.

    Requires more shuffles, but distributes a hot event key across tasks.
    """
    return scores.groupBy("model_version", "event").agg(
        count("*").alias("rows"),
        lit(True).alias("is_first"),
        count_distinct("scored_at").alias("scorings"),
        F.sum("bad_probabilities").alias("bad_probabilities"),
        F.sum("bad_labels").alias("bad_labels"),
    )


def build_score_log_report(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count duplicates, invalid probabilities, invalid labels and orphan rows per model version.

    Except for hot keys, duplicate detection and the join to transactions share one shuffle.
    """
    # Null IDs must match too. Map them to a sentinel join key, as `<=>` would add another shuffle.
    event_key = expr("coalesce('#' || event_id, '') AS event")
    validated_df = scores.select(
        event_key,
        "model_version",
        "scored_at",
        (~is_valid_score()).cast("int").alias("bad_probabilities"),
        expr("int((fraud_label IN (0, 1)) IS NOT TRUE) AS bad_labels"),
    )

    def count_and_join(
        predicate: Column, count_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        known_events = (
            transactions.select(event_key).filter(predicate).toDF("known_event")
        )
        return count_fn(validated_df.filter(predicate)).join(
            known_events, expr("event = known_event"), "left"
        )

    is_hot = is_hot_key(validated_df, "event")
    report = (
        count_and_join(~is_hot, _count_with_window)
        .unionByName(count_and_join(is_hot, _count_with_group_by))
        .groupBy("model_version")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if("is_first").alias("event_count"),
            F.sum(expr("rows - scorings")).alias("repeated_rows"),
            F.sum("bad_probabilities").alias("bad_probability_rows"),
            F.sum("bad_labels").alias("bad_label_rows"),
            F.sum(expr("IF(known_event IS NULL, rows, 0)")).alias("orphan_rows"),
        )
    )
    violation_count = expr("bad_probability_rows + bad_label_rows + orphan_rows")
    return report.withColumn("passed", violation_count == 0)
