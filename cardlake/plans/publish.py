"""Publish CSV rows to the topic."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if

from cardlake.operators.csv_events import (
    as_historic_events,
    as_new_events,
    as_paced_events,
    parse_csv_rows,
    to_messages,
)
from cardlake.sources.csv_files import read_growing_prefixes, numbered_lines, read_text
from cardlake.sources.tables import Batch
from cardlake.sources.topic import Topic

log = logging.getLogger(__name__)

# Estimated row size, used to size the initial read when a row limit is set.
_BYTES_PER_ROW = 1024


def publish_events(events: DataFrame, topic: Topic, batch: Batch | None = None) -> int:
    """Publish events that already have an ID and timestamp as JSON; return the delivered count."""
    delivered_count = topic.publish(to_messages(events), batch)
    log.info("%d messages are stored in topic %s", delivered_count, topic.name)
    return delivered_count


def publish_lines(
    lines: DataFrame,
    topic: Topic,
    limit: int = 0,
    base_time: datetime | None = None,
    pace: str | None = None,
    batch: Batch | None = None,
) -> int:
    """Publish numbered CSV lines as JSON events and return the delivered count.

    Validation is deferred to Silver. A positive `limit` publishes only the first `limit` rows.
    With `pace`, event times come from a simulated clock starting at `base_time` (default: now).
    With only `base_time`, rows are backfilled with deterministic IDs and their own event times.
    Replaying a `batch` produces the same IDs.
    """
    rows = parse_csv_rows(lines, limit)
    if pace:
        events = as_paced_events(rows, base_time or datetime.now(UTC), pace)
    elif base_time:
        events = as_historic_events(rows, base_time)
    else:
        events = as_new_events(rows, batch and f"{batch.writer}/{batch.number}")
    return publish_events(events, topic, batch)


def publish_files(
    spark: SparkSession,
    path: str,
    topic: Topic,
    limit: int = 0,
    base_time: datetime | None = None,
    pace: str | None = None,
) -> int:
    """Publish the CSV files at `path` using `publish_lines`.

    With a `limit`, reads only a prefix of the input large enough to contain that many rows.
    Raises `MissingInput` if no files are found.
    """
    text = read_text(spark, path)
    if limit > 0:
        for text in read_growing_prefixes(spark, path, limit * _BYTES_PER_ROW):
            data_line_count = count_if(col("line_text") != "") - count_distinct(
                "file_name"
            )
            if text.agg(data_line_count).first()[0] >= limit:
                break
    with numbered_lines(text) as lines:
        return publish_lines(lines, topic, limit, base_time, pace)
