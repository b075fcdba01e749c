"""Convert numbered CSV lines to JSON events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    count_distinct,
    expr,
    from_json,
    lit,
    min_by,
    reflect,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    split,
    struct,
    timestamp_micros,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from cardlake.functions.numbers import parse_decimal
from cardlake.functions.text import parse_csv_line
from cardlake.functions.times import MICROS_PER_SECOND, format_iso_timestamp
from cardlake.functions.transactions import amount_sum
from cardlake.operators.joins import prepare_lookup_table
from cardlake.operators.ordered import running_sum, with_running
from cardlake.operators.payload import parse_payloads, to_bronze
from cardlake.schemas import CSV_FIELDS, PAYLOAD_COLUMNS, PAYLOAD_FIELDS

SOURCE_KEY_COLUMNS = ("file_name", "line_no")

# Maximum `Time` value, in seconds, that a backfill accepts as valid.
MAX_SOURCE_SECONDS = 1_000_000_000

# SQL for the delay between messages at each pace, in seconds. `_draw` is uniform on [0, 1).
PACE_DELAY_EXPRS = {"slow": "1", "realistic": "least(-0.2 * ln(1 - _draw), 2)"}


def parse_csv_rows(lines: DataFrame, limit: int = 0) -> DataFrame:
    """Parse the non-empty data lines of each file, mapping fields to columns by its header.

    Values remain strings. Fields missing from the line or header are null; extra ones are ignored.
    A positive `limit` keeps only that many rows, ordered by file name and line number.
    """
    if limit < 0:
        raise ValueError("the row limit must not be negative")
    names = split(lit(",".join(CSV_FIELDS)), ",")
    indices = transform(
        names, lambda name: array_position("_header", name).cast("int") - 1
    )
    first_lines = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    headers = (
        lines.join(
            prepare_lookup_table(first_lines), list(SOURCE_KEY_COLUMNS), "left_semi"
        )
        .withColumn("_header", parse_csv_line(col("line_text")))
        .select(
            "file_name", col("line_no").alias("_header_no"), indices.alias("_places")
        )
    )
    data_lines = lines.join(prepare_lookup_table(headers), "file_name").filter(
        "line_no > _header_no AND line_text != ''"
    )
    if limit:
        data_lines = data_lines.orderBy(*SOURCE_KEY_COLUMNS).limit(limit)
    return data_lines.withColumn(
        "_fields", parse_csv_line(col("line_text"))
    ).selectExpr(
        *SOURCE_KEY_COLUMNS,
        *(
            f"get(_fields, get(_places, {index})) AS `{column}`"
            for index, column in enumerate(CSV_FIELDS.values())
        ),
    )


def as_new_events(df: DataFrame, delivery_id: str | None = None) -> DataFrame:
    """Assign each row a version-4 UUID and use its processing time as the event timestamp.

    IDs are random by default. With `delivery_id`, they are derived from that value and the row's
    source key, so retrying a delivery produces the same event IDs.
    """
    event_id = expr("uuid()")
    if delivery_id:
        digest = sha2(concat(lit(delivery_id), _source_key()), 256)
        uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
        event_id = regexp_replace(digest, uuid_pattern, "$1-$2-4$3-8$4-$5")
    # `current_timestamp` would return the same value for every row in the query.
    now = reflect(lit("java.time.Instant"), lit("now")).cast("timestamp")
    return _with_event_metadata(df.withColumn("_time", now), event_id)


def as_paced_events(df: DataFrame, start: datetime, pace: str) -> DataFrame:
    """Number the rows in source order as `message_no` and assign simulated event timestamps.

    The first event is at `start`, and each later one follows after a delay determined by `pace`.
    This does not sleep or move all rows to one task. `df` is read more than once.
    """
    uniform = shiftrightunsigned(xxhash64(*SOURCE_KEY_COLUMNS), 11) / 2**53
    delay = expr(f"greatest(bigint({PACE_DELAY_EXPRS[pace]} * {MICROS_PER_SECOND}), 1)")
    with_delays = df.withColumns(
        {"_line": struct(*SOURCE_KEY_COLUMNS), "_draw": uniform}
    ).withColumn("_gap", delay)
    row_count, first_delay = with_delays.agg(
        count("*"), min_by("_gap", "_line")
    ).first()
    running_sums = {
        "message_no": running_sum(lit(1), include_ties=True),
        "_elapsed": running_sum(col("_gap"), include_ties=True),
    }
    event_time = timestamp_micros(
        _epoch_micros(start) + col("_elapsed") - (first_delay or 0)
    )
    with_elapsed = with_running(
        with_delays, running_sums, order_by="_line", row_count=row_count
    )
    numbered = with_elapsed.select(*df.columns, "message_no", event_time.alias("_time"))
    return _with_event_metadata(numbered, expr("uuid()"))


def as_historic_events(df: DataFrame, base_time: datetime) -> DataFrame:
    """Assign each row an ID derived from its source key and the timestamp `base_time` + `Time`.

    Both are deterministic, so replaying a file produces the same events.
    """
    seconds = parse_decimal("source_time", "decimal(16,6)")
    is_in_range = col("source_time").try_cast("double").between(0, MAX_SOURCE_SECONDS)
    micros = _epoch_micros(base_time) + (seconds * MICROS_PER_SECOND).cast("long")
    event_id = regexp_replace(
        sha2(_source_key(), 256), "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    event_time = when(is_in_range, timestamp_micros(micros))
    return _with_event_metadata(df.withColumn("_time", event_time), event_id)


def _epoch_micros(timestamp: datetime) -> Column:
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return unix_micros(lit(timestamp))


def _with_event_metadata(df: DataFrame, event_id: Column) -> DataFrame:
    metadata = {
        "event_id": event_id,
        "event_timestamp": format_iso_timestamp(col("_time")),
    }
    return df.withColumns(metadata).drop("_time")


def _source_key() -> Column:
    return to_json(struct(*SOURCE_KEY_COLUMNS))


def to_messages(events: DataFrame) -> DataFrame:
    """Serialize events as JSON messages, keyed by source line, which also balances partitions."""
    fields = ", ".join(
        f"'{field}', `{column}`" for field, column in PAYLOAD_FIELDS.items()
    )
    value = to_json(expr(f"named_struct({fields})"), {"ignoreNullFields": "false"})
    return events.select(_source_key().alias("key"), value.alias("value"))


def from_messages(records: DataFrame) -> DataFrame:
    """Decode Kafka records from `to_messages` into the source key and string payload fields."""
    source_key = from_json("kafka_key", "file_name string, line_no bigint")
    parsed = parse_payloads(to_bronze(records), keep=["kafka_key"])
    return parsed.withColumn("_origin", source_key).select(
        "_origin.*", *PAYLOAD_COLUMNS
    )


def control_totals(events: DataFrame) -> DataFrame:
    """Count decoded messages, distinct IDs and valid amounts, and sum amounts, per source file."""
    return (
        events.withColumn("amount", parse_decimal("amount"))
        .groupBy("file_name")
        .agg(
            count("*").alias("message_count"),
            count_distinct("event_id").alias("distinct_ids"),
            count("amount").alias("amount_count"),
            amount_sum().alias("total_amount"),
        )
    )
