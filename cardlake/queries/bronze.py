"""Maintenance, data quality checks and delivery audits for raw records."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import delivery
from cardlake.operators.quality import build_bronze_report
from cardlake.plans.bronze import compact_by_date, build_inventory, quarantine_invalid
from cardlake.queries.support import create_scratch_table
from cardlake.sources.datasets import load


def check_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Bronze volume, validity and freshness. Use `require_passed` to enforce the checks."""
    return build_bronze_report(load(spark, data_dir, "bronze_records"))


def bronze_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze by ingest date and return control totals for the compacted copy."""
    archive = create_scratch_table(spark, "archive")
    compact_by_date(load(spark, data_dir, "bronze_records"), archive)
    return build_inventory(archive.read(), ["ingest_date", "_kafka_partition"]).drop(
        "distinct_offsets"
    )


def invalid_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail Silver validation, with the rejection reason and invalid fields."""
    quarantine = create_scratch_table(spark, "quarantine")
    quarantine_invalid(load(spark, data_dir, "bronze_records"), quarantine)
    return quarantine.read()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze rows per ingest hour as invalid, duplicate or retained."""
    return delivery.reconcile_layers(load(spark, data_dir, "bronze_records"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic offset ranges missing from Bronze, which may indicate data loss."""
    return delivery.find_offset_gaps(load(spark, data_dir, "bronze_records"))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered events and report whether their duplicates are identical."""
    return delivery.find_redelivered_events(load(spark, data_dir, "bronze_records"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payload fields per day to detect schema drift: new, misspelled or dropped fields."""
    return delivery.count_payload_fields_by_day(load(spark, data_dir, "bronze_records"))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag from the topic to Bronze, per partition and hour."""
    return delivery.compute_ingest_lag_by_hour(load(spark, data_dir, "bronze_records"))


def replayed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows republished under a new event ID, which deduplication by ID misses."""
    return delivery.find_republished_transactions(
        load(spark, data_dir, "card_transactions")
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order events within each partition and report how late they were."""
    return delivery.out_of_order_events(load(spark, data_dir, "card_transactions"))
