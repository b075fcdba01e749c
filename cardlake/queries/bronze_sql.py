"""DuckDB reference SQL for the Bronze queries."""

from cardlake.queries.common_sql import (
    IS_OBJECT,
    TIMED_TRANSACTIONS,
    parsed_sql,
    typed_sql,
    utc_sql,
)
from cardlake.schemas import CSV_FIELDS, PAYLOAD_FIELDS, REQUIRED_COLUMNS

_TYPED_PAYLOADS = typed_sql(parsed_sql())

BRONZE_REPORT = f"""
SELECT count(*) AS row_count, count(DISTINCT _kafka_partition) AS partition_count,
       count(*) - count(value) AS null_values, count(*) FILTER (is_valid) AS valid_rows,
       count(DISTINCT event_id) FILTER (is_valid) AS distinct_event_ids,
       max(_ingested_at) AS last_ingested_at, valid_rows > 0 AS passed
FROM ({_TYPED_PAYLOADS})"""

INVENTORY_BY_DATE = f"""
SELECT {utc_sql("_ingested_at")}::DATE AS ingest_date, _kafka_partition, count(*) AS row_count,
       min(_kafka_offset) AS first_offset, max(_kafka_offset) AS last_offset,
       count(*) - count(value) AS null_values,
       coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes
FROM bronze_records GROUP BY ALL"""

_HAS_MISSING_FIELD = " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS)
_INVALID_FIELDS = ", ".join(
    f"IF(NOT isnan({column}::DOUBLE), NULL, '{field}')"
    for field, column in CSV_FIELDS.items()
    if column in REQUIRED_COLUMNS
)

INVALID_ROWS = f"""
SELECT _kafka_partition, _kafka_offset, value,
       IF(is_malformed, 'malformed', IF(lacks_field, 'missing', 'unreadable')) AS reason,
       concat_ws(',', {_INVALID_FIELDS}) AS bad_fields
FROM ({typed_sql(f"SELECT *, {_HAS_MISSING_FIELD} AS lacks_field FROM ({parsed_sql()})")})
WHERE NOT is_valid"""

ROW_OUTCOMES_BY_HOUR = f"""
SELECT date_trunc('hour', _ingested_at) AS ingest_hour, count(*) AS bronze_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (copy_no > 1) AS duplicate_rows, count(*) FILTER (copy_no = 1) AS kept_rows,
       sum(IF(copy_no = 1, amount, 0))::DECIMAL(28, 2) AS kept_amount,
       sum(IF(copy_no > 1, amount, 0))::DECIMAL(28, 2) AS duplicate_amount
FROM (SELECT *, IF(is_valid, row_number() OVER copies, 0) AS copy_no FROM ({_TYPED_PAYLOADS})
      WINDOW copies AS (PARTITION BY event_id, is_valid ORDER BY _kafka_partition, _kafka_offset))
GROUP BY ALL"""

MISSING_OFFSETS = f"""
SELECT _kafka_partition, lag(_kafka_offset) OVER w + 1 AS first_missing,
       _kafka_offset - 1 AS last_missing,
       _kafka_offset - lag(_kafka_offset) OVER w - 1 AS missing_count,
       {utc_sql("lag(kafka_timestamp) OVER w")} AS time_before,
       {utc_sql("kafka_timestamp")} AS time_after
FROM bronze_records WINDOW w AS (PARTITION BY _kafka_partition ORDER BY _kafka_offset)
QUALIFY missing_count > 0"""

REDELIVERED_EVENTS = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT _kafka_partition) AS partition_count,
       count(DISTINCT [{", ".join(CSV_FIELDS.values())}, event_timestamp]) AS variants,
       variants > 1 AS is_conflict,
       min(kafka_timestamp) AS first_sent, max(kafka_timestamp) AS last_sent
FROM ({parsed_sql()}) WHERE event_id IS NOT NULL GROUP BY event_id HAVING copies > 1"""

FIELDS_BY_DAY = f"""
WITH objects AS (
    SELECT {utc_sql("_ingested_at")}::DATE AS ingest_date, value,
           count(*) OVER (PARTITION BY ingest_date) AS day_rows
    FROM bronze_records WHERE {IS_OBJECT})
SELECT ingest_date, field.key AS field_name, count(*) AS present_rows,
       count(*) FILTER (field.type = 'NULL') AS null_rows,
       max(day_rows) - count(*) AS absent_rows, field.key IN {tuple(PAYLOAD_FIELDS)} AS is_declared
FROM objects, json_each(objects.value) AS field GROUP BY ingest_date, field.key"""

LAG_BY_HOUR = f"""
SELECT _kafka_partition, date_trunc('hour', {utc_sql("kafka_timestamp")}) AS sent_hour,
       count(*) AS row_count, avg(seconds) AS mean_lag, quantile_cont(seconds, 0.95) AS p95_lag,
       max(seconds) AS max_lag
FROM (SELECT *, (epoch_us(_ingested_at) - epoch_us(kafka_timestamp)) / 1e6 AS seconds
      FROM bronze_records)
GROUP BY ALL"""

REPUBLISHED_TRANSACTIONS = f"""
SELECT event_id,
       first_value(event_id) OVER (content ORDER BY _ingested_at, event_id) AS original_event_id,
       amount, count(*) OVER content AS copies
FROM card_transactions WINDOW content AS (PARTITION BY source_time, {", ".join(REQUIRED_COLUMNS)})
QUALIFY event_id != original_event_id"""

OUT_OF_ORDER_EVENTS = f"""
SELECT *, epoch_us(newest_before) - epoch_us(event_time) AS late_micros
FROM (SELECT event_id, _kafka_partition, event_time, max(event_time) OVER earlier AS newest_before
      FROM ({TIMED_TRANSACTIONS})
      WINDOW earlier AS (PARTITION BY _kafka_partition ORDER BY _kafka_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE event_time < newest_before"""
