"""Apply version retention to Silver and report on retained and expired versions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, unix_date, when

from cardlake.errors import NotEnoughData
from cardlake.functions.times import utc_date
from cardlake.functions.transactions import amount_sum, is_fraud
from cardlake.plans.silver import build_silver
from cardlake.schemas import POSITION_COLUMNS
from cardlake.sources.scratch import materialize
from cardlake.sources.tables import ParquetTable


def rebuild_day_by_day(bronze: DataFrame, silver: ParquetTable, days: int) -> None:
    """Write an end-of-day Silver version for each of Bronze's last `days` ingest dates."""
    ingest_day = unix_date(utc_date("_ingested_at"))
    [last_day] = bronze.agg(F.max(ingest_day)).first()
    if last_day is None:
        raise NotEnoughData("Bronze is empty")
    for cutoff in range(last_day - days + 1, last_day + 1):
        build_silver(bronze.filter(ingest_day <= cutoff), silver)


def apply_retention(silver: ParquetTable, max_versions: int) -> DataFrame:
    """Retain the latest `max_versions` versions; return each version's totals, changes and status.

    Changes are topic positions (partition and offset) added or removed since the previous version.
    """

    def read_positions(version: int) -> DataFrame:
        snapshot = silver.read_version(version)
        return snapshot.select(
            lit(version).alias("version_no"), *POSITION_COLUMNS, "amount", "class"
        )

    versions = silver.versions()
    expiring_snapshots = [
        materialize(read_positions(version)) for version in versions[:-max_versions]
    ]
    silver.retain(max_versions)
    retained_versions = silver.versions()
    snapshots = reduce(
        DataFrame.union, [*expiring_snapshots, *map(read_positions, retained_versions)]
    )

    # Emit each row for its own version (step 0) and as the baseline for the next version (step 1).
    is_current = expr("step = 0")
    version_diff = (
        snapshots.selectExpr("*", "explode(array(0, 1)) AS step")
        .groupBy(expr("version_no + step AS version_no"), *POSITION_COLUMNS)
        .agg(
            F.max(is_current).alias("is_there"),
            F.max(~is_current).alias("was_there"),
            F.max(when(is_current, col("amount"))).alias("amount"),
            F.max(when(is_current, col("class"))).alias("class"),
        )
    )
    all_versions = silver.spark.range(versions.start, versions.stop).selectExpr(
        "int(id) version_no"
    )
    return (
        version_diff.filter(f"version_no < {versions.stop}")
        .unionByName(all_versions, allowMissingColumns=True)
        .groupBy("version_no")
        .agg(
            count_if("is_there").alias("row_count"),
            amount_sum().alias("total_amount"),
            count_if(is_fraud()).alias("fraud_count"),
            expr("count_if(is_there AND NOT was_there) AS added_rows"),
            expr("count_if(was_there AND NOT is_there) AS removed_rows"),
        )
        .withColumn("is_readable", col("version_no") >= retained_versions.start)
    )
