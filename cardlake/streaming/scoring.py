"""Streaming jobs for fraud scores and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.times import utc_date
from cardlake.functions.transactions import is_flagged, is_valid_score
from cardlake.ml.registry import PRODUCTION, Registry
from cardlake.operators.dedupe import deduplicate_stream, deduplicate_within_batches
from cardlake.operators.payload import to_bronze, parse_valid_events
from cardlake.schemas import AMOUNT_TYPE, MODEL_INPUTS
from cardlake.streaming.runner import append_to_table

ALERTS_SCHEMA = f"event_id string, amount {AMOUNT_TYPE}, fraud_probability double, model_version bigint"
MATCHES_SCHEMA = (
    f"event_id string, model_version bigint, scored_at timestamp, amount {AMOUNT_TYPE}, "
    "class int, fraud_probability double, fraud_label int"
)


def append_alerts(
    records: DataFrame,
    registry: Registry,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a topic stream with the current Production model and append deduplicated alerts.

    Deduplication runs after scoring, so state holds only alerts rather than all events.
    """
    model = registry.load(PRODUCTION)
    events = parse_valid_events(to_bronze(records)).select("event_id", *MODEL_INPUTS)
    flagged_events = model.predict(events).filter(is_flagged())
    # Exclude the score from the dedup key so a restart with a newer model does not repeat alerts.
    alerts = deduplicate_stream(flagged_events, events.columns).select(
        "event_id", "amount", "fraud_probability", "model_version"
    )
    return append_to_table(alerts, path, checkpoint, interval)


def append_matched_scores(
    transactions: DataFrame,
    scores: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    max_delay: str = "2 hours",
) -> StreamingQuery:
    """Join transactions to valid scores produced within `max_delay` of their ingestion.

    This stream-stream join retains state indefinitely, so arrival order does not affect the result.

    The join key is event ID and UTC date. This spreads a frequently rescored event across tasks,
    and a transaction is buffered only for the dates that `max_delay` spans.
    """
    score_key = ["event_id", "model_version", "scored_at"]
    deadline = expr(f"_ingested_at + INTERVAL {max_delay}")
    join_dates = sequence(utc_date("_ingested_at"), utc_date(deadline))
    transactions_by_date = transactions.select(
        expr("event_id AS _id"),
        "_ingested_at",
        "amount",
        "class",
        explode(join_dates).alias("_day"),
    )
    valid_scores = deduplicate_within_batches(
        scores.filter(is_valid_score()), score_key
    )
    join_conditions = [
        col("event_id") == col("_id"),
        utc_date("scored_at") == col("_day"),
        col("scored_at").between(col("_ingested_at"), deadline),
    ]
    matches = valid_scores.dropDuplicates(score_key).join(
        transactions_by_date, join_conditions
    )
    output_columns = [*score_key, "amount", "class", "fraud_probability", "fraud_label"]
    return append_to_table(matches.select(*output_columns), path, checkpoint, interval)
