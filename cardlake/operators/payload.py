"""Convert topic records to raw Bronze rows and then to typed, validated transactions.

All transformations except `clean_events` are row-level and support both batch and streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    expr,
    from_json,
    get,
    isnull,
    make_valid_utf8,
)

from cardlake.functions.evaluation import once
from cardlake.functions.numbers import parse_decimal, parse_doubles, parse_integer
from cardlake.functions.text import STRICT_JSON, quote_bare_numbers
from cardlake.operators.dedupe import deduplicate_events
from cardlake.schemas import (
    AMOUNT_TYPE,
    AUDIT_COLUMNS,
    MEASURES,
    PAYLOAD_COLUMNS,
    PAYLOAD_FIELDS,
    POSITION_COLUMNS,
    REQUIRED_COLUMNS,
)

PAYLOAD_SCHEMA = ", ".join(f"`{field}` string" for field in PAYLOAD_FIELDS)


def to_bronze(records: DataFrame) -> DataFrame:
    """Map topic records to the Bronze schema, decoding them and adding an ingestion timestamp."""
    columns = {
        "kafka_key": make_valid_utf8(col("record_key").cast("string")),
        "value": make_valid_utf8(col("record_value").cast("string")),
        "topic": col("topic"),
        "_kafka_partition": col("record_partition"),
        "_kafka_offset": col("record_offset"),
        "kafka_timestamp": col("record_timestamp"),
        "kafka_timestamp_type": col("timestamp_type"),
        "_ingested_at": current_timestamp(),
    }
    return records.select(*(column.alias(name) for name, column in columns.items()))


def parse_payloads(bronze: DataFrame, keep: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    """Parse `value` into 32 raw string fields, adding `is_malformed` and retaining the `keep` columns.

    A value that is not a complete JSON object is malformed, and all its fields are null.
    """
    payload = from_json(
        quote_bare_numbers(col("value")),
        f"{PAYLOAD_SCHEMA}, _unparsed string",
        {**STRICT_JSON, "columnNameOfCorruptRecord": "_unparsed"},
    )
    # Discard partial results: the parser returns any fields it read before hitting an error.
    complete_payload = get(
        F.filter(array(payload), lambda parsed: isnull(parsed["_unparsed"])), 0
    )
    return bronze.select(*keep, once(complete_payload).alias("_payload")).selectExpr(
        *(
            f"_payload.`{field}` AS `{column}`"
            for field, column in PAYLOAD_FIELDS.items()
        ),
        *keep,
        "_payload IS NULL AS is_malformed",
    )


def cast_payloads(parsed_df: DataFrame, amount_type: str = AMOUNT_TYPE) -> DataFrame:
    """Cast the measures, amount and class to numeric types; unparseable values become null."""
    numeric_columns = {
        "_measures": parse_doubles(MEASURES),
        "amount": parse_decimal("amount", amount_type),
        "class": parse_integer("class"),
    }
    return parsed_df.withColumns(numeric_columns).selectExpr(
        *(
            (
                f"get(_measures, {MEASURES.index(name)}) AS {name}"
                if name in MEASURES
                else f"`{name}`"
            )
            for name in parsed_df.columns
        )
    )


def is_readable_sql(column: str) -> str:
    """Return a SQL predicate checking that a required numeric column is neither null nor NaN."""
    if column in MEASURES:
        return f"nanvl(`{column}`, NULL) IS NOT NULL"
    return f"`{column}` IS NOT NULL"


def with_validity(typed_df: DataFrame) -> DataFrame:
    """Add `is_valid`, which is true when all measures, the amount and the class are valid numbers."""
    is_valid_sql = " AND ".join(is_readable_sql(column) for column in REQUIRED_COLUMNS)
    return typed_df.withColumn("is_valid", once(expr(is_valid_sql)))


def drop_invalid(typed_df: DataFrame) -> DataFrame:
    """Drop invalid rows. A missing event ID or event time does not make a row invalid."""
    return with_validity(typed_df).filter("is_valid").drop("is_valid")


def validate_payloads(
    bronze: DataFrame, keep: Sequence[str] = AUDIT_COLUMNS
) -> DataFrame:
    """Return all payloads as typed rows with `is_malformed`, `is_valid` and the `keep` columns."""
    return with_validity(cast_payloads(parse_payloads(bronze, keep)))


def parse_valid_events(
    bronze: DataFrame, keep: Sequence[str] = AUDIT_COLUMNS
) -> DataFrame:
    """Return valid payloads as typed rows with the `keep` columns, without deduplicating."""
    return drop_invalid(
        cast_payloads(parse_payloads(bronze, keep).drop("is_malformed"))
    )


def clean_events(
    bronze: DataFrame, columns: Sequence[str] = (*PAYLOAD_COLUMNS, *AUDIT_COLUMNS)
) -> DataFrame:
    """Parse, validate and deduplicate events, pruning unneeded columns before the shuffle.

    Invalid rows are dropped before deduplication, so an invalid duplicate never replaces a valid row.
    """
    shuffle_columns = dict.fromkeys(["event_id", *POSITION_COLUMNS, *columns])
    return deduplicate_events(
        parse_valid_events(bronze).select(*shuffle_columns)
    ).select(*columns)
