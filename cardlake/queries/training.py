"""Queries for training data preparation and model training."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.functions.transactions import model_inputs
from cardlake.ml.registry import Registry
from cardlake.ml.sampling import with_class_weight, with_split
from cardlake.ml.training import BoostingRecipe, ForestRecipe
from cardlake.plans import train
from cardlake.plans.gold import FRAUD_SCORES, Gold
from cardlake.plans.refresh import train_and_serve
from cardlake.queries.support import empty_on_missing_input, create_scratch_table
from cardlake.schemas import POSITION_COLUMNS, SILVER_INPUTS
from cardlake.sources.datasets import load
from cardlake.sources.scratch import create_scratch_folder


def _create_scratch_registry(spark: SparkSession) -> Registry:
    return Registry(spark, create_scratch_folder(spark, "registry"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transactions 80/20 into training and test sets, stratified by class."""
    return with_split(
        load(spark, data_dir, "card_transactions").select("event_id", "class")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced class weight for each transaction."""
    return with_class_weight(
        load(spark, data_dir, "card_transactions").select("event_id", "class")
    )


@empty_on_missing_input(
    "event_id string, class int, split string, fraud_probability double, fraud_label int"
)
def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, log and register a random forest; return each transaction's score."""
    transactions = load(spark, data_dir, "card_transactions")
    scored = train.train_and_register(
        transactions, _create_scratch_registry(spark)
    ).scored
    return scored.select(
        "event_id", "class", "split", "fraud_probability", "fraud_label"
    )


@empty_on_missing_input(train.COMPARISON_SCHEMA)
def train_boosted_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train random forest and gradient boosting models on the same split.

    Register the better model and return the results for both.
    """
    transactions = load(spark, data_dir, "card_transactions")
    model_configs = [ForestRecipe(), BoostingRecipe()]
    return train.train_and_register(
        transactions, _create_scratch_registry(spark), model_configs
    ).comparison


@empty_on_missing_input(train.TUNING_SCHEMA)
def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's tree depth using stratified cross-validation."""
    return train.tune_depth(
        load(spark, data_dir, "card_transactions"), _create_scratch_registry(spark)
    )


@empty_on_missing_input(
    "event_id string, week_start date, class int, train_rows bigint, train_frauds bigint, "
    "fraud_probability double"
)
def backtest_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining, scoring each week with a forest trained only on earlier weeks."""
    return train.backtest_weekly(load(spark, data_dir, "card_transactions"))


@empty_on_missing_input(train.CHALLENGE_SCHEMA)
def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger and promote it in a registry copy if it beats Production on new events."""
    registry = Registry(spark, data_dir).copy_to(
        create_scratch_folder(spark, "registry")
    )
    transactions = load(spark, data_dir, "card_transactions")
    bronze = load(spark, data_dir, "bronze_records")
    return train.challenge_production(transactions, bronze, registry)


@empty_on_missing_input(
    "_kafka_partition int, _kafka_offset bigint, event_id string, class int, "
    "features array<double>, split string, model_version bigint, fraud_probability double, "
    "fraud_label int"
)
def silver_train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from Bronze, train a new forest on its features and write the scores to Gold."""
    gold = Gold(spark, create_scratch_folder(spark, "gold"))
    silver = create_scratch_table(spark, "silver")
    bronze = load(spark, data_dir, "bronze_records")
    train_and_serve(
        bronze, silver, _create_scratch_registry(spark), gold.table("predictions"), gold
    )
    features = model_inputs(SILVER_INPUTS).alias("features")
    score_columns = ("model_version", "fraud_probability", "fraud_label")
    scored = with_split(gold.table(FRAUD_SCORES).read())
    return scored.select(
        *POSITION_COLUMNS, "event_id", "class", features, "split", *score_columns
    )
