"""DuckDB reference SQL for the Silver queries."""

from cardlake.queries.common_sql import (
    IS_FIRST_OCCURRENCE,
    TRAILING_WINDOW,
    deduplicated_events_sql,
    with_features_sql,
    parsed_sql,
    typed_sql,
    utc_sql,
    valid_events_sql,
)
from cardlake.schemas import REQUIRED_COLUMNS

PARSED_PAYLOADS = (
    f"SELECT * EXCLUDE (value, kafka_timestamp, is_malformed) FROM ({parsed_sql()})"
)

TYPED_PAYLOADS = f"""
SELECT _kafka_partition, _kafka_offset, {", ".join(REQUIRED_COLUMNS)} FROM ({typed_sql(parsed_sql())})"""

DEDUPLICATED_EVENTS = f"""
SELECT event_id, _kafka_partition, _kafka_offset, event_timestamp, amount, class,
       count(*) OVER (PARTITION BY event_id) AS copies
FROM ({valid_events_sql()}) QUALIFY {IS_FIRST_OCCURRENCE}"""

SILVER_TABLE = with_features_sql(f"({deduplicated_events_sql()})")

SILVER_REPORT = f"""
SELECT check_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM (UNPIVOT (
    SELECT count(*) AS checked_rows,
           count(*) - count(DISTINCT event_id) AS event_id_distinct,
           count(*) - count(s.transaction_hour) AS transaction_hour,
           count(*) - count(s.transaction_day_of_week) AS transaction_day_of_week,
           count(*) - count(hour_sin + hour_cos) AS hour_sin_cos,
           count(*) - count(s.amount_bin) AS amount_bin,
           count(*) - count(s.avg_amount_last_5) AS avg_amount_last_5,
           count(*) - count(s.amount_zscore) AS amount_zscore
    FROM ({SILVER_TABLE}) s
) ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME check_name VALUE failed_rows)"""

MERGED_TRANSACTIONS = f"""
SELECT * EXCLUDE (is_new),
       IF(NOT is_new, 'kept', IF(count(*) OVER id = 1, 'inserted', 'updated')) AS merge_action
FROM (SELECT * REPLACE ({utc_sql("_ingested_at")} AS _ingested_at), false AS is_new
      FROM card_transactions
      UNION ALL BY NAME SELECT *, true AS is_new FROM ({deduplicated_events_sql()}))
WINDOW id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (id ORDER BY _kafka_partition, _kafka_offset, is_new) = 1"""

AFFECTED_TRAILING_MEANS = f"""
SELECT event_id, is_new, previous_avg, avg(amount) OVER ({TRAILING_WINDOW}) AS avg_amount_last_5
FROM (SELECT event_id, event_timestamp, amount, false AS is_new,
             avg(amount) OVER ({TRAILING_WINDOW}) AS previous_avg
      FROM card_transactions
      UNION ALL
      SELECT event_id, event_timestamp, amount, true, NULL
      FROM ({deduplicated_events_sql()}) ANTI JOIN card_transactions USING (event_id) WHERE event_id IS NOT NULL)
QUALIFY bool_or(is_new) OVER ({TRAILING_WINDOW})"""

VERSION_CHANGES = f"""
WITH versions AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS version_no, last_day - unnest([3, 2, 1, 0, 2]) AS cutoff
    FROM (SELECT max({utc_sql("_ingested_at")})::DATE AS last_day FROM bronze_records)
    WHERE last_day IS NOT NULL
), kept AS (
    SELECT version_no, _kafka_partition, _kafka_offset, amount, class
    FROM versions JOIN ({valid_events_sql()}) ON _ingested_at::DATE <= cutoff
    QUALIFY row_number() OVER (PARTITION BY version_no, event_id
                               ORDER BY _kafka_partition, _kafka_offset) = 1
), earlier AS (
    SELECT version_no + 1 AS version_no, _kafka_partition, _kafka_offset, true AS was_there
    FROM kept)
SELECT version_no, count(amount) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       count(*) FILTER (class = 1) AS fraud_count,
       count(amount) FILTER (was_there IS NULL) AS added_rows,
       count(was_there) FILTER (amount IS NULL) AS removed_rows, version_no > 2 AS is_readable
FROM versions
LEFT JOIN (FROM kept FULL JOIN earlier USING (version_no, _kafka_partition, _kafka_offset))
    USING (version_no)
GROUP BY version_no"""
