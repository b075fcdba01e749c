"""Profiling and drift detection queries for the model inputs."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import profiling
from cardlake.operators.correlation import pairwise_correlation
from cardlake.operators.payload import clean_events
from cardlake.schemas import MODEL_INPUTS, REQUIRED_COLUMNS
from cardlake.sources.datasets import load


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per model input and class to compare fraud with non-fraud."""
    return profiling.profile_by_class(load(spark, data_dir, "card_transactions"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each model input for monitoring and for choosing bin edges."""
    return profiling.estimate_quantiles(load(spark, data_dir, "card_transactions"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's population stability index (PSI), Bronze versus training data."""
    recent = clean_events(load(spark, data_dir, "bronze_records"), MODEL_INPUTS)
    baseline = load(spark, data_dir, "card_transactions")
    return profiling.compute_population_stability(baseline, recent)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model inputs and the label."""
    return pairwise_correlation(
        load(spark, data_dir, "card_transactions"), REQUIRED_COLUMNS
    )
