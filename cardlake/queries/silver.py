"""Queries for the Bronze-to-Silver pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.dedupe import deduplicate_events
from cardlake.operators.payload import cast_payloads, parse_payloads, parse_valid_events
from cardlake.operators.quality import build_silver_report
from cardlake.plans.retention import rebuild_day_by_day, apply_retention
from cardlake.plans.silver import (
    build_silver,
    merge_bronze,
    upsert_trailing_means,
    initialize_trailing_means,
    initialize_transactions,
)
from cardlake.queries.support import empty_on_missing_input, create_scratch_table
from cardlake.schemas import POSITION_COLUMNS, REQUIRED_COLUMNS
from cardlake.sources.datasets import load
from cardlake.sources.scratch import create_scratch_folder
from cardlake.sources.tables import ParquetTable


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 32 payload fields of each Bronze row as strings, plus the audit columns."""
    return parse_payloads(load(spark, data_dir, "bronze_records")).drop("is_malformed")


def payload_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric payload fields of each Bronze row; unparseable values become null."""
    parsed = parse_payloads(load(spark, data_dir, "bronze_records"))
    return cast_payloads(parsed).select(*POSITION_COLUMNS, *REQUIRED_COLUMNS)


def event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events and count the valid occurrences of each."""
    events = parse_valid_events(load(spark, data_dir, "bronze_records"))
    projected_df = events.select(
        "event_id", *POSITION_COLUMNS, "event_timestamp", "amount", "class"
    )
    return deduplicate_events(projected_df, count_as="copies")


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from Bronze: one typed row per valid event, with eight features."""
    silver = create_scratch_table(spark, "silver")
    build_silver(load(spark, data_dir, "bronze_records"), silver)
    return silver.read()


def check_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and count the rows that fail each data quality check."""
    return build_silver_report(silver_build(spark, data_dir))


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze into a copy of the typed transactions; return rows with their merge action."""
    transactions = create_scratch_table(spark, "transactions")
    initialize_transactions(load(spark, data_dir, "card_transactions"), transactions)
    merge_bronze(load(spark, data_dir, "bronze_records"), transactions)
    return transactions.read()


def rolling_amount_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return only the trailing means affected by new and late-arriving events."""
    history = load(spark, data_dir, "card_transactions")
    trailing_means = create_scratch_table(spark, "trailing-means")
    initialize_trailing_means(history, trailing_means)
    return upsert_trailing_means(
        history, load(spark, data_dir, "bronze_records"), trailing_means
    )


@empty_on_missing_input(
    "version_no int, row_count bigint, total_amount decimal(28,2), fraud_count bigint, "
    "added_rows bigint, removed_rows bigint, is_readable boolean"
)
def silver_retention(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Build four daily Silver versions, restore version 2 and retain the latest `keep` versions.

    Return a summary of all five versions.
    """
    silver = ParquetTable(spark, create_scratch_folder(spark, "silver"))
    rebuild_day_by_day(load(spark, data_dir, "bronze_records"), silver, days=4)
    silver.restore(2)
    return apply_retention(silver, keep)
