"""Maintenance jobs for the Bronze table."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    octet_length,
)

from cardlake.errors import DataValidationError
from cardlake.functions.times import utc_date
from cardlake.operators.quality import with_rejection_reason
from cardlake.schemas import POSITION_COLUMNS
from cardlake.sources.scratch import staged
from cardlake.sources.tables import Table


def build_inventory(bronze: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute control totals per group to detect lost, duplicated or modified Bronze records."""
    return bronze.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_distinct("_kafka_offset").alias("distinct_offsets"),
        F.min("_kafka_offset").alias("first_offset"),
        F.max("_kafka_offset").alias("last_offset"),
        count_if(isnull("value")).alias("null_values"),
        coalesce(F.sum(octet_length("value")), lit(0)).alias("value_bytes"),
    )


def compact_by_date(
    bronze: DataFrame, archive: Table, only: date | None = None
) -> None:
    """Compact Bronze into `archive`, partitioned by ingest date.

    If `only` is set, compact just that date. Existing partitions are replaced only after the
    row counts of the new files are validated.
    """
    if only:
        start = datetime.combine(only, time(), UTC)
        ingested_at = col("_ingested_at")
        bronze = bronze.filter(
            (ingested_at >= start) & (ingested_at < start + timedelta(days=1))
        )
    source = bronze.withColumn("ingest_date", utc_date("_ingested_at"))

    def validate_row_counts(written: DataFrame) -> None:
        signed_counts = source.selectExpr("ingest_date", "1 AS lost").union(
            written.selectExpr("ingest_date", "-1")
        )
        mismatches = (
            signed_counts.groupBy("ingest_date")
            .agg(F.sum("lost").alias("lost"))
            .filter("lost != 0")
        )
        if row := mismatches.first():
            raise DataValidationError(
                f"the copy of {row.ingest_date} is {row.lost} rows short"
            )

    # Rebalancing co-locates each date's rows and splits large dates into files of the advisory size.
    rebalanced = source.hint("rebalance", "ingest_date").sortWithinPartitions(
        "ingest_date", *POSITION_COLUMNS
    )
    archive.replace_partitions(rebalanced, "ingest_date", validate_row_counts)


def quarantine_invalid(bronze: DataFrame, quarantine: Table) -> None:
    """Overwrite `quarantine` with the invalid rows that Silver drops and their rejection reasons."""
    with staged(with_rejection_reason(bronze)) as classified:

        def reconcile_row_counts(written: DataFrame) -> None:
            valid_count = classified.filter("rejection.reason IS NULL").count()
            if missing_count := bronze.count() - valid_count - written.count():
                raise DataValidationError(
                    f"{missing_count} Bronze rows are neither valid nor quarantined"
                )

        rejected = classified.select("rejection.*").filter("reason IS NOT NULL")
        quarantine.overwrite(rejected, reconcile_row_counts)
