"""Delivery audits for missing, late, duplicate and modified events."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    from_json,
    lag,
    unix_micros,
)

from cardlake.functions.text import STRICT_JSON
from cardlake.functions.times import (
    MICROS_PER_SECOND,
    parse_event_time,
    utc_date,
    utc_hour_start,
)
from cardlake.functions.transactions import amount_sum
from cardlake.operators.dedupe import first_per_key, deduplicate_events
from cardlake.operators.joins import prepare_lookup_table
from cardlake.operators.ordered import running_max, with_lookback, with_running
from cardlake.operators.payload import validate_payloads, parse_payloads
from cardlake.operators.selection import exact_percentile
from cardlake.schemas import (
    PAYLOAD_COLUMNS,
    PAYLOAD_FIELDS,
    POSITION_COLUMNS,
    REQUIRED_COLUMNS,
    TOTAL_TYPE,
)
from cardlake.sources.scratch import materialize


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Count the Bronze rows that Silver keeps or drops as invalid or duplicate, per ingest hour."""
    validated = materialize(
        validate_payloads(bronze).select(
            utc_hour_start("_ingested_at").alias("ingest_hour"),
            *POSITION_COLUMNS,
            "event_id",
            "is_valid",
            expr("IF(is_valid, amount, NULL) AS amount"),
        )
    )
    bronze_totals = validated.groupBy("ingest_hour").agg(
        count("*").alias("bronze_rows"),
        count_if("is_valid").alias("valid_rows"),
        amount_sum().alias("valid_amount"),
    )
    silver_totals = (
        deduplicate_events(validated.filter("is_valid"))
        .groupBy("ingest_hour")
        .agg(count("*").alias("kept_rows"), amount_sum().alias("kept_amount"))
    )
    return (
        bronze_totals.join(silver_totals, "ingest_hour", "left")
        .fillna(0, ["kept_rows", "kept_amount"])
        .selectExpr(
            "ingest_hour",
            "bronze_rows",
            "bronze_rows - valid_rows AS invalid_rows",
            "valid_rows - kept_rows AS duplicate_rows",
            "kept_rows",
            "kept_amount",
            f"CAST(valid_amount - kept_amount AS {TOTAL_TYPE}) AS duplicate_amount",
        )
    )


def find_offset_gaps(bronze: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive Bronze records in each Kafka partition."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "offset_before": lag("_kafka_offset").over(window),
            "time_before": lag("kafka_timestamp").over(window),
        }

    with_previous = with_lookback(
        bronze.select(*POSITION_COLUMNS, "kafka_timestamp"),
        build_lag_columns,
        partition_by=["_kafka_partition"],
        order_by=["_kafka_offset"],
        lookback=1,
    )
    return with_previous.filter("_kafka_offset > offset_before + 1").selectExpr(
        "_kafka_partition",
        "offset_before + 1 AS first_missing",
        "_kafka_offset - 1 AS last_missing",
        "_kafka_offset - offset_before - 1 AS missing_count",
        "time_before",
        "kafka_timestamp AS time_after",
    )


def _fingerprint_exprs(values_sql: str) -> list[str]:
    """Return two SQL expressions that form a 128-bit hash of the comma-separated `values_sql`."""
    return [f"xxhash64({seed}, {values_sql}) AS _print_{seed}" for seed in (0, 1)]


def find_redelivered_events(bronze: DataFrame) -> DataFrame:
    """Find events delivered more than once and flag those with conflicting payloads."""
    # `xxhash64` skips nulls, so prefix each field with a null indicator.
    hash_inputs = ", ".join(
        f"isnull({name}), {name}" for name in PAYLOAD_COLUMNS if name != "event_id"
    )
    deliveries = (
        parse_payloads(bronze, keep=["_kafka_partition", "kafka_timestamp"])
        .filter("event_id IS NOT NULL")
        .selectExpr(
            "event_id",
            "_kafka_partition",
            "kafka_timestamp",
            *_fingerprint_exprs(hash_inputs),
        )
    )
    variant_count = count_distinct("_print_0", "_print_1")
    return (
        deliveries.groupBy("event_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("_kafka_partition").alias("partition_count"),
            variant_count.alias("variants"),
            (variant_count > 1).alias("is_conflict"),
            F.min("kafka_timestamp").alias("first_sent"),
            F.max("kafka_timestamp").alias("last_sent"),
        )
        .filter("copies > 1")
    )


def find_republished_transactions(transactions: DataFrame) -> DataFrame:
    """Find transactions that duplicate previously ingested content under a different event ID.

    A 128-bit fingerprint is shuffled in place of the 31 content columns.
    """
    hash_inputs = ", ".join([*REQUIRED_COLUMNS, "isnull(source_time)", "source_time"])
    hash_columns = ["_print_0", "_print_1"]
    hashed = transactions.selectExpr(
        "event_id", "_ingested_at", "amount", *_fingerprint_exprs(hash_inputs)
    )
    originals = (
        first_per_key(
            hashed.drop("amount"), hash_columns, ["_ingested_at", "event_id"], "copies"
        )
        .filter("copies > 1")
        .selectExpr(*hash_columns, "event_id AS original_event_id", "copies")
    )
    return (
        hashed.join(prepare_lookup_table(originals), hash_columns)
        .filter("event_id != original_event_id")
        .select("event_id", "original_event_id", "amount", "copies")
    )


def count_payload_fields_by_day(bronze: DataFrame) -> DataFrame:
    """Count payloads containing each top-level field per ingest date, including undeclared ones."""
    fields = from_json("value", "map<string,string>", STRICT_JSON)
    payloads = bronze.select(
        utc_date("_ingested_at").alias("ingest_date"),
        explode(array(fields)).alias("fields"),
    ).filter("fields IS NOT NULL")
    # Most payloads share a schema, so aggregate by schema before exploding the field names.
    schema_counts = payloads.groupBy(
        "ingest_date",
        expr("map_keys(fields) AS names"),
        expr(
            "map_keys(map_filter(fields, (name, text) -> text IS NULL)) AS null_names"
        ),
    ).count()
    # Append a null field name as a sentinel; its count is the total number of payloads that day.
    exploded = schema_counts.selectExpr(
        "*", "explode(array_append(array_distinct(names), NULL)) field_name"
    )
    field_counts = materialize(
        exploded.groupBy("ingest_date", "field_name").agg(
            F.sum("count").alias("present_rows"),
            expr(
                "sum(IF(array_contains(null_names, field_name), count, 0)) AS null_rows"
            ),
        )
    )
    daily_totals = field_counts.filter("field_name IS NULL").selectExpr(
        "ingest_date", "present_rows AS objects"
    )
    return (
        field_counts.filter("field_name IS NOT NULL")
        .join(daily_totals, "ingest_date")
        .select(
            *field_counts.columns,
            expr("objects - present_rows AS absent_rows"),
            col("field_name").isin(*PAYLOAD_FIELDS).alias("is_declared"),
        )
    )


def compute_ingest_lag_by_hour(bronze: DataFrame) -> DataFrame:
    """Compute mean, exact p95 and max ingest lag in seconds, per Kafka partition and hour sent."""
    keys = ["_kafka_partition", "sent_hour"]
    lags = bronze.select(
        "_kafka_partition",
        utc_hour_start("kafka_timestamp").alias("sent_hour"),
        (unix_micros("_ingested_at") - unix_micros("kafka_timestamp")).alias("lag"),
    )
    total_lag = F.sum(col("lag").cast("decimal(19)")).cast("double")
    summary = lags.groupBy(*keys).agg(
        count("*").alias("row_count"),
        (total_lag / count("*")).alias("mean_lag"),
        F.max("lag").alias("max_lag"),
    )
    summary_micros = summary.join(
        exact_percentile(lags, keys, "lag", 95, "p95_lag"), keys
    )
    metrics = ("mean_lag", "p95_lag", "max_lag")
    return summary_micros.select(
        *keys,
        "row_count",
        *((col(name) / MICROS_PER_SECOND).alias(name) for name in metrics),
    )


def out_of_order_events(transactions: DataFrame) -> DataFrame:
    """Find transactions that arrived out of event-time order within their Kafka partition."""
    timestamped = transactions.select(
        "event_id", *POSITION_COLUMNS, parse_event_time().alias("event_time")
    )
    with_prior_max = with_running(
        timestamped,
        {"newest_before": running_max(col("event_time"), include_ties=False)},
        partition_by=["_kafka_partition"],
        order_by="_kafka_offset",
    )
    late_micros = unix_micros("newest_before") - unix_micros("event_time")
    late_events = with_prior_max.filter("event_time < newest_before")
    return late_events.drop("_kafka_offset").withColumn("late_micros", late_micros)
