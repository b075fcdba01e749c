"""Score transactions with the Production model and store the predictions."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    get,
    lit,
    size,
    unix_micros,
)

from cardlake.errors import NoModel
from cardlake.functions.transactions import amount_sum, fraud_label
from cardlake.ml.registry import PRODUCTION, STAGING, ModelVersion, Registry
from cardlake.operators.scores import (
    SCORE_COLUMNS,
    get_latest_scores,
    find_unscored_transactions,
)
from cardlake.sources.scratch import materialize
from cardlake.sources.tables import Table

log = logging.getLogger(__name__)

_IS_NEWER = "(new.scored_at, new.model_version) > (old.scored_at, old.model_version)"


def to_score_log(scored: DataFrame) -> DataFrame:
    """Convert scored transactions to the score log schema, with the current time as `scored_at`."""
    return scored.select(
        "event_id", *SCORE_COLUMNS, current_timestamp().alias("scored_at")
    )


def predict_all(
    transactions: DataFrame, registry: Registry, predictions: Table
) -> ModelVersion:
    """Overwrite `predictions` with one score per transaction and return the model used.

    Raises `NoModel` before writing anything if no Production model can be loaded.
    """
    model = registry.load(PRODUCTION)
    predictions.overwrite(to_score_log(model.predict(transactions)))
    log.info("the scores of model version %d are at %s", model.number, predictions.path)
    return model


def predict_missing(
    transactions: DataFrame, registry: Registry, score_log: Table
) -> DataFrame:
    """Score transactions that lack a valid score, then append and return the new log entries."""
    model = registry.load(PRODUCTION)
    unscored = (
        find_unscored_transactions(transactions, score_log.read())
        if score_log.exists()
        else transactions
    )
    new_scores = materialize(to_score_log(model.predict(unscored)))
    score_log.append(new_scores)
    return new_scores


def upsert_predictions(scores: DataFrame, predictions: Table) -> None:
    """Upsert the latest score for each event into `predictions`.

    Only a newer score replaces a stored one, so the upsert is idempotent and order-independent.
    """
    predictions.merge(get_latest_scores(scores), ["event_id"], _IS_NEWER)


def backfill_predictions(scores: DataFrame, predictions: Table, steps: int) -> None:
    """Upsert a large score log in `steps` equal time intervals, committing each separately."""
    scored_at = unix_micros("scored_at")
    min_ts, max_ts = (
        micros or 0 for micros in scores.agg(F.min(scored_at), F.max(scored_at)).first()
    )
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * step // steps for step in range(steps + 1)
    ]
    for start, end in zip(bounds, bounds[1:]):
        time_filter = f"scored_at >= timestamp_micros({start}) AND scored_at < timestamp_micros({end})"
        upsert_predictions(scores.filter(time_filter), predictions)


def compare_with_staging(transactions: DataFrame, registry: Registry) -> DataFrame:
    """Summarize agreement between the Production and Staging models for each class."""
    production = registry.load(PRODUCTION)
    staging = registry.load(STAGING)
    scored = staging.model.score(
        production.model.score(transactions, "production"), "staging"
    )
    return scored.groupBy(
        "class",
        fraud_label("production").alias("production_label"),
        fraud_label("staging").alias("staging_label"),
    ).agg(
        lit(production.number).cast("long").alias("production_version"),
        lit(staging.number).cast("long").alias("staging_version"),
        count("*").alias("transaction_count"),
        amount_sum().alias("total_amount"),
        expr("avg(abs(production - staging)) AS mean_difference"),
    )


def _served_version(registry: Registry) -> Column:
    """Return the model version in Production at each row's ingest time, or null if there was none."""
    history = registry.production_history()
    ingested_at = unix_micros("_ingested_at")
    transition_count = size(
        F.filter(lit(list(history)), lambda changed_at: changed_at <= ingested_at)
    )
    return get(lit(list(history.values())), transition_count - 1).cast("long")


def rescore_superseded(
    transactions: DataFrame, registry: Registry, predictions: Table
) -> DataFrame:
    """Rescore transactions served by a superseded Production model and upsert the new scores.

    Returns those transactions with `served_version`, `served_probability`, the new score and
    `alert_change`. If the served model is no longer stored, `served_probability` and
    `alert_change` are null.
    """
    production = registry.load(PRODUCTION)
    served = transactions.withColumn("served_version", _served_version(registry))
    superseded = served.filter(col("served_version") != production.number)
    rescored = materialize(production.predict(superseded), "served_version")
    upsert_predictions(to_score_log(rescored), predictions)

    def with_served_score(version: int) -> DataFrame:
        rows = rescored.filter(col("served_version") == version)
        try:
            return registry.load_version(version).model.score(
                rows, "served_probability"
            )
        except NoModel:
            return rows.selectExpr("*", "double(NULL) AS served_probability")

    versions = [
        version for (version,) in rescored.select("served_version").distinct().collect()
    ]
    empty_df = rescored.limit(0).selectExpr("*", "double(NULL) AS served_probability")
    label_diff = col("fraud_label") - fraud_label("served_probability")
    return reduce(
        DataFrame.unionByName, map(with_served_score, versions), empty_df
    ).withColumn(
        "alert_change", get(lit(["lifted", "unchanged", "raised"]), label_diff + 1)
    )
