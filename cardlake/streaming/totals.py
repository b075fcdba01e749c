"""Streaming jobs that maintain running totals. `records` is a topic stream.

No watermark is set, so late events are always counted and duplicate events never are.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.evaluation import once
from cardlake.functions.times import parse_event_time, utc_hour_start
from cardlake.operators.dedupe import deduplicate_stream_by_aggregation
from cardlake.operators.joins import filter_new_events
from cardlake.operators.payload import to_bronze, parse_valid_events
from cardlake.operators.quality import compute_hourly_quality
from cardlake.operators.totals import TOTALS_MERGE_EXPRS, aggregate_totals
from cardlake.schemas import MERCHANT_KEY
from cardlake.sources.scratch import materialize
from cardlake.sources.tables import Batch, ParquetTable, Table
from cardlake.streaming.runner import for_each_batch


def keep_quality_counts(
    records: DataFrame, hours: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Count received, malformed, valid and incomplete records by the hour they were sent."""

    def upsert_batch(cumulative_counts: DataFrame, _: Batch) -> None:
        hours.merge(cumulative_counts, ["window_start"])

    return for_each_batch(
        compute_hourly_quality(to_bronze(records)), upsert_batch, checkpoint, interval
    )


def keep_hourly_totals(
    records: DataFrame, hours: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly totals and fraud rates by event time."""
    events = (
        parse_valid_events(to_bronze(records))
        .select(
            "event_id", once(parse_event_time()).alias("event_time"), "amount", "class"
        )
        .filter("event_time IS NOT NULL")
    )
    window_start = utc_hour_start("event_time").alias("window_start")

    def upsert_batch(new_events: DataFrame, batch: Batch) -> None:
        hours.merge(
            aggregate_totals(new_events, [window_start]),
            ["window_start"],
            update=TOTALS_MERGE_EXPRS,
            batch=batch,
        )

    return for_each_batch(
        deduplicate_stream_by_aggregation(events), upsert_batch, checkpoint, interval
    )


def maintain_merchant_totals(
    records: DataFrame,
    history: DataFrame,
    merchant_totals: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Seed per-merchant totals from `history`, then add streamed events that it does not contain.

    The first run writes the initial totals and stores their event IDs. Restarts ignore `history`:
    events added to it since then are not in the initial totals and must still be counted.
    """
    seed_table = ParquetTable(merchant_totals.spark, f"{merchant_totals.path}/_seed")
    if not merchant_totals.exists():
        seed_table.overwrite(history.select("event_id"))
        merchant_totals.overwrite(aggregate_totals(history, MERCHANT_KEY))
    seed_event_ids = seed_table.read()

    def upsert_batch(events: DataFrame, batch: Batch) -> None:
        new_events = filter_new_events(materialize(events), seed_event_ids)
        merchant_totals.merge(
            aggregate_totals(new_events, MERCHANT_KEY),
            MERCHANT_KEY,
            update=TOTALS_MERGE_EXPRS,
            batch=batch,
        )

    events = parse_valid_events(to_bronze(records)).select(
        "event_id", *MERCHANT_KEY, "amount", "class"
    )
    return for_each_batch(
        deduplicate_stream_by_aggregation(events), upsert_batch, checkpoint, interval
    )
