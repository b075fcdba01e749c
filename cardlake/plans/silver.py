"""Build Silver from Bronze and update it incrementally."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardlake.operators.features import (
    compute_affected_trailing_means,
    with_silver_features,
    with_trailing_mean,
)
from cardlake.operators.joins import filter_new_events
from cardlake.operators.payload import clean_events
from cardlake.sources.scratch import materialize, staged
from cardlake.sources.tables import Table

log = logging.getLogger(__name__)

_IS_EARLIER_POSITION = "(new._kafka_partition, new._kafka_offset) < (old._kafka_partition, old._kafka_offset)"


def build_silver(bronze: DataFrame, silver: Table) -> None:
    """Overwrite `silver` with one typed row per valid event and its eight features.

    The cleaned events are staged, so the JSON is parsed once and the scans for statistics and
    range boundaries read only one or two columns.
    """
    with staged(clean_events(bronze)) as events:
        silver.overwrite(with_silver_features(events))
    log.info("Silver is rebuilt at %s", silver.path)


def initialize_transactions(history: DataFrame, transactions: Table) -> None:
    """Overwrite `transactions` with typed events as the initial load for `merge_bronze`."""
    transactions.overwrite(history.withColumn("merge_action", lit("kept")))


def merge_bronze(bronze: DataFrame, transactions: Table) -> None:
    """Upsert Bronze rows into the typed `transactions`, matching the result of a full rebuild.

    Deduplication keeps the record with the lowest (partition, offset), so merges are idempotent
    and order-independent. `merge_action` records the last operation applied to each row.
    """
    events = clean_events(bronze).withColumn("merge_action", lit("inserted"))
    transactions.merge(
        events, ["event_id"], _IS_EARLIER_POSITION, {"merge_action": "'updated'"}
    )


def initialize_trailing_means(history: DataFrame, means: Table) -> None:
    """Overwrite `means` with the trailing mean of every transaction."""
    means.overwrite(with_trailing_mean(history).select("event_id", "avg_amount_last_5"))


def upsert_trailing_means(
    history: DataFrame, bronze: DataFrame, means: Table
) -> DataFrame:
    """Upsert trailing means for new Bronze events and the `history` rows they affect.

    Returns the upserted rows with `is_new` and the previously stored mean, `previous_avg`.
    """
    incoming_events = clean_events(bronze, ["event_id", "event_timestamp", "amount"])
    with (
        staged(incoming_events.filter("event_id IS NOT NULL")) as events_with_id,
        staged(filter_new_events(events_with_id, history)) as new_events,
    ):
        affected = materialize(compute_affected_trailing_means(history, new_events))
    # Materialize before the merge; a lazy read of a Delta table would return the updated means.
    previous_means = materialize(means.read().join(affected, "event_id", "left_semi"))
    means.merge(affected.drop("is_new"), ["event_id"])
    return affected.join(
        previous_means.toDF("event_id", "previous_avg"), "event_id", "left"
    ).select("event_id", "is_new", "previous_avg", "avg_amount_last_5")
