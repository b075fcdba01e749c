"""Precompute small dashboard tables so that panels do not have to scan Silver."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cardlake.functions.transactions import amount_sum
from cardlake.ml.history import summarize_runs
from cardlake.ml.registry import Registry
from cardlake.operators import dashboard
from cardlake.operators.features import with_time_features
from cardlake.operators.totals import (
    aggregate_by_customer,
    aggregate_by_hour,
    aggregate_by_merchant,
)
from cardlake.plans.gold import Gold, build_fraud_scores
from cardlake.schemas import TOTAL_TYPE
from cardlake.session import run_in_parallel
from cardlake.sources.exports import ExportFolder
from cardlake.sources.scratch import scratch_scope


def _build_model_panel(registry: Registry) -> DataFrame:
    return summarize_runs(
        *map(registry.read, ("training_runs", "run_metrics", "model_stages"))
    )


@scratch_scope()
def write_panels(
    silver: DataFrame, scores: DataFrame, registry: Registry, gold: Gold
) -> None:
    """Overwrite one table per panel in the `dashboard` subfolder of Gold."""
    panels = {
        "feed": dashboard.get_latest_transactions(silver, scores),
        "distribution": dashboard.class_and_bin_shares(silver),
        "alerts": dashboard.get_fraud_alerts(silver, scores),
        "trend": dashboard.daily_trend(silver, scores),
        "merchants": dashboard.top_merchants_by_fraud_amount(silver),
        "models": _build_model_panel(registry),
    }

    def write_panel(name: str) -> None:
        gold.table(f"dashboard/{name}").overwrite(panels[name])

    run_in_parallel(gold.spark, write_panel, panels)


@scratch_scope()
def export_tables(
    silver: DataFrame, scores: DataFrame, registry: Registry, export: ExportFolder
) -> DataFrame:
    """Export the Gold tables and main panels for other tools; return one summary row per table."""
    spark = export.spark
    builders = {
        "gold_fraud_scores": lambda: build_fraud_scores(silver, scores),
        "gold_by_hour": lambda: aggregate_by_hour(with_time_features(silver)),
        "gold_by_customer": lambda: aggregate_by_customer(silver),
        "gold_by_merchant": lambda: aggregate_by_merchant(silver),
        "latest_feed": lambda: dashboard.get_latest_transactions(silver, scores),
        "fraud_distribution": lambda: dashboard.class_and_bin_shares(silver),
        "fraud_alerts": lambda: dashboard.get_fraud_alerts(silver, scores),
        "model_metrics_panel": lambda: _build_model_panel(registry),
    }

    def export_table(name: str) -> DataFrame:
        export.publish(name, builders[name]())
        exported = spark.read.parquet(export.path(name))
        amount_sums = map(
            amount_sum, {"amount", "total_amount"}.intersection(exported.columns)
        )
        return exported.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(",".join(exported.columns)).alias("column_names"),
            next(amount_sums, lit(None).cast(TOTAL_TYPE)).alias("total_amount"),
        )

    return reduce(DataFrame.union, run_in_parallel(spark, export_table, builders))
