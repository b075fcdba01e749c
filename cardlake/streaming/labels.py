"""Streaming job that restates daily totals from late-arriving chargebacks and their withdrawals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.times import parse_event_time, utc_date
from cardlake.operators.joins import prepare_lookup_table
from cardlake.operators.labels import (
    VERDICT_MERGE_EXPRS,
    restate_daily_fraud_totals,
    aggregate_verdicts,
)
from cardlake.schemas import TABLE_SCHEMAS
from cardlake.sources.datasets import create_small_df
from cardlake.sources.scratch import materialize
from cardlake.sources.tables import Batch, Table
from cardlake.streaming.runner import for_each_batch


def maintain_labels(
    reports: DataFrame,
    transactions: DataFrame,
    labels: Table,
    daily_totals: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each reported transaction's verdict into `labels` and update `daily_totals`.

    Verdicts are merged using max and min, and the dates affected by a batch are recomputed from
    them. Updates are therefore idempotent and independent of report order.
    """
    dated_transactions = transactions.select(
        "event_id", utc_date(parse_event_time()).alias("event_date"), "amount"
    )
    daily_counts = materialize(
        dated_transactions.groupBy("event_date").agg(
            count("*").alias("transaction_count")
        )
    )
    if not labels.exists():
        empty_reports = create_small_df(
            transactions.sparkSession, TABLE_SCHEMAS["label_reports"]
        )
        labels.overwrite(
            dated_transactions.join(
                aggregate_verdicts(empty_reports), "event_id"
            ).limit(0)
        )
    daily_totals.overwrite(restate_daily_fraud_totals(daily_counts, labels.read()))

    def upsert_batch(new_reports: DataFrame, _: Batch) -> None:
        changes = materialize(
            dated_transactions.join(
                prepare_lookup_table(aggregate_verdicts(new_reports)), "event_id"
            )
        )
        labels.merge(changes, ["event_date", "event_id"], update=VERDICT_MERGE_EXPRS)
        affected_dates = changes.select(col("event_date").alias("_day")).distinct()
        affected_counts = daily_counts.join(
            affected_dates, expr("event_date <=> _day"), "left_semi"
        )
        daily_totals.merge(
            restate_daily_fraud_totals(
                prepare_lookup_table(affected_counts), labels.read()
            ),
            ["event_date"],
        )

    return for_each_batch(reports, upsert_batch, checkpoint, interval)
