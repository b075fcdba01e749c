"""Event timestamp parsing, formatting and UTC date part extraction.

Spark's `hour`, `to_date` and `date_trunc` depend on the session time zone. These functions use
Unix epoch seconds instead, so results are identical on every cluster.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

_DATE_AND_TIME = r"^\s*\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONED_TIME = _DATE_AND_TIME + r"(?:[+-]\d\d(?::?\d\d)?|Z)\s*\z"
_LOCAL_TIME = _DATE_AND_TIME + r"\s*\z"


def parse_event_time(col_name: str = "event_timestamp") -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no zone. Malformed values become null."""
    text = col(col_name)
    zoned_text = when(text.rlike(_ZONED_TIME), text).when(
        text.rlike(_LOCAL_TIME), regexp_replace(text, r"(\d)\s*\z", "$1Z")
    )
    return zoned_text.try_cast("timestamp")


def _epoch_day(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_epoch_day(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return timestamp_seconds(hours * SECONDS_PER_HOUR)


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts a timestamp's UTC week."""
    # The Unix epoch (1970-01-01) was a Thursday, so offset by three days to align with Monday.
    weeks = floor((_epoch_day(timestamp) + 3) / 7).cast("int")
    return date_from_unix_date(weeks * 7 - 3)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. `2025-01-02T03:04:05.000006+00:00`."""

    def format_part(value: Column, modulus: int, width: int) -> Column:
        return lpad(pmod(value, modulus).cast("string"), width, "0")

    seconds = unix_seconds(timestamp)
    time_of_day = concat_ws(
        ":",
        format_part(floor(seconds / SECONDS_PER_HOUR), 24, 2),
        format_part(floor(seconds / 60), 60, 2),
        format_part(seconds, 60, 2),
    )
    micros = format_part(unix_micros(timestamp), MICROS_PER_SECOND, 6)
    date = utc_date(timestamp).cast("string")
    return concat(date, lit("T"), time_of_day, lit("."), micros, lit("+00:00"))
