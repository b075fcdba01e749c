"""Streaming jobs that maintain typed events and their features. `records` is a topic stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    isnull,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardlake.operators.dedupe import deduplicate_within_batches
from cardlake.operators.features import (
    TRAILING_ORDER,
    TRAILING_ROWS,
    compute_amount_statistics,
    with_amount_bin,
    with_time_features,
    with_zscore,
)
from cardlake.operators.payload import to_bronze, parse_valid_events
from cardlake.plans.silver import merge_bronze
from cardlake.schemas import AMOUNT_TYPE, CUSTOMER_KEY, PAYLOAD_COLUMNS
from cardlake.sources.tables import Batch, Table
from cardlake.streaming.runner import append_to_table, for_each_batch

EVENT_FEATURES_SCHEMA = (
    f"record_partition int, record_offset bigint, event_id string, amount {AMOUNT_TYPE}, "
    "transaction_hour int, transaction_day_of_week int, hour_sin double, hour_cos double, "
    "amount_bin string, amount_zscore double, is_high_amount boolean"
)


def keep_transactions(
    records: DataFrame,
    transactions: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one typed row per valid event, matching the result of a batch run over the topic."""

    def upsert_batch(bronze_df: DataFrame, _: Batch) -> None:
        merge_bronze(bronze_df, transactions)

    return for_each_batch(to_bronze(records), upsert_batch, checkpoint, interval)


def append_deduplicated_events(
    records: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    memory: str = "24 hours",
) -> StreamingQuery:
    """Append valid events, dropping duplicates that arrive within `memory` of the first occurrence.

    State holds only the IDs within that watermark delay. The watermark uses ingestion time, because
    one on the producer's timestamp would silently drop records from a lagging partition. Events
    without an ID are deduplicated by content hash.
    """
    content_hash = sha2(to_json(struct(*PAYLOAD_COLUMNS)), 256)
    dedup_keys = ["event_id", "_content"]
    events = parse_valid_events(to_bronze(records)).withColumn(
        "_content", when(isnull("event_id"), content_hash)
    )
    deduplicated_events = (
        deduplicate_within_batches(events, dedup_keys)
        .withWatermark("_ingested_at", memory)
        .dropDuplicatesWithinWatermark(dedup_keys)
    )
    return append_to_table(
        deduplicated_events.drop("_content"), path, checkpoint, interval
    )


def append_features(
    records: DataFrame,
    history: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the time and amount features of every valid record.

    Amount z-scores use statistics from `history` as of startup, so the query is stateless.
    """
    events = parse_valid_events(to_bronze(records)).selectExpr(
        "_kafka_partition AS record_partition",
        "_kafka_offset AS record_offset",
        "event_id",
        "amount",
        "event_timestamp",
    )
    features = with_zscore(
        with_amount_bin(with_time_features(events)), compute_amount_statistics(history)
    )
    return append_to_table(features.drop("event_timestamp"), path, checkpoint, interval)


def _collect_recent_events(events: DataFrame, max_events: int) -> DataFrame:
    """Collect each customer's last `max_events` distinct events into `recent`, oldest first."""
    sort_columns = [*TRAILING_ORDER, "amount"]
    customer_window = Window.partitionBy(*CUSTOMER_KEY)
    recency_window = customer_window.orderBy(*map(desc_nulls_last, sort_columns))
    # Spark applies the rank limit in each task before the shuffle, limiting skew from hot keys.
    return (
        events.distinct()
        .withColumn("_rank", row_number().over(recency_window))
        .filter(col("_rank") <= max_events)
        .withColumn("recent", collect_list(struct(*sort_columns)).over(customer_window))
        .filter("_rank = 1")
        .select(*CUSTOMER_KEY, sort_array("recent").alias("recent"))
    )


def keep_customer_means(
    records: DataFrame, customers: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each customer's last five events and their mean amount.

    The target table holds the state: late events are merged in order with the stored five, and a
    duplicate is either already stored or too old to affect the result.
    """

    def build_column_exprs(recent_expr: str) -> dict[str, str]:
        total_cents = f"aggregate({recent_expr}, 0L, (cents, event) -> cents + bigint(event.amount * 100))"
        return {
            "recent": recent_expr,
            "avg_amount_last_5": f"{total_cents} / (100 * size({recent_expr}))",
            "window_rows": f"size({recent_expr})",
            "last_event_id": f"element_at({recent_expr}, -1).event_id",
        }

    newest_first_expr = "sort_array(array_union(old.recent, new.recent), false)"
    update_exprs = build_column_exprs(
        f"reverse(slice({newest_first_expr}, 1, {TRAILING_ROWS}))"
    )

    def upsert_batch(events: DataFrame, _: Batch) -> None:
        select_exprs = (
            f"{expr} AS {name}" for name, expr in build_column_exprs("recent").items()
        )
        changes = _collect_recent_events(events, TRAILING_ROWS).selectExpr(
            *CUSTOMER_KEY, *select_exprs
        )
        customers.merge(
            changes,
            CUSTOMER_KEY,
            f"{update_exprs['recent']} != old.recent",
            update_exprs,
        )

    events = parse_valid_events(to_bronze(records)).select(
        *CUSTOMER_KEY, *TRAILING_ORDER, "amount"
    )
    return for_each_batch(events, upsert_batch, checkpoint, interval)
