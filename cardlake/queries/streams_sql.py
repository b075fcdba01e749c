"""DuckDB reference SQL for the streaming queries, excluding processing timestamps."""

from cardlake.queries.common_sql import (
    AMOUNT_BIN,
    EVENT_TIME,
    TIME_FEATURES,
    TOPIC_AS_BRONZE,
    TOTALS_AND_RATE,
    deduplicated_events_sql,
    parsed_sql,
    scored_sql,
    typed_sql,
    utc_sql,
    valid_events_sql,
)
from cardlake.schemas import MODEL_INPUTS

_VALID_EVENTS = f"({valid_events_sql(TOPIC_AS_BRONZE)})"

DECODED_RECORDS = f"""
SELECT decode(record_key) AS kafka_key, decode(record_value) AS value, topic,
       record_partition AS _kafka_partition, record_offset AS _kafka_offset,
       {utc_sql("record_timestamp")} AS kafka_timestamp, timestamp_type AS kafka_timestamp_type
FROM topic_records"""

TYPED_EVENTS = (
    f"SELECT * EXCLUDE (_ingested_at) FROM ({deduplicated_events_sql(TOPIC_AS_BRONZE)})"
)

FIRST_DELIVERY_IDS = f"""
SELECT DISTINCT event_id FROM {_VALID_EVENTS} WHERE event_id IS NOT NULL
UNION ALL
SELECT event_id FROM (SELECT DISTINCT * EXCLUDE (_kafka_partition, _kafka_offset, _ingested_at)
                      FROM {_VALID_EVENTS} WHERE event_id IS NULL)"""

EVENT_FEATURES = f"""
SELECT *, amount_zscore > 2 AS is_high_amount
FROM (SELECT _kafka_partition AS record_partition, _kafka_offset AS record_offset, event_id, amount,
             {TIME_FEATURES}, {AMOUNT_BIN} AS amount_bin,
             (amount - (SELECT avg(amount) FROM card_transactions))
                 / (SELECT nullif(stddev_samp(amount), 0) FROM card_transactions) AS amount_zscore
      FROM {_VALID_EVENTS})"""

CUSTOMER_MEANS = f"""
SELECT v1, v2, v3, avg(amount) AS avg_amount_last_5, count(*)::INTEGER AS window_rows,
       max(event_id) FILTER (age = 1) AS last_event_id
FROM (SELECT *, row_number() OVER (PARTITION BY v1, v2, v3 ORDER BY event_timestamp DESC NULLS LAST,
                                   event_id DESC NULLS LAST, amount DESC) AS age
      FROM (SELECT DISTINCT v1, v2, v3, event_timestamp, event_id, amount FROM {_VALID_EVENTS}))
WHERE age <= 5 GROUP BY ALL"""

QUALITY_BY_HOUR = f"""
SELECT date_trunc('hour', kafka_timestamp) AS window_start, count(*) AS record_count,
       count(*) FILTER (is_malformed) AS malformed_count, count(*) FILTER (is_valid) AS valid_count,
       count(*) FILTER (is_valid AND event_id IS NULL) AS no_id_count,
       count(*) FILTER (is_valid AND {EVENT_TIME} IS NULL) AS no_time_count
FROM ({typed_sql(parsed_sql(TOPIC_AS_BRONZE))}) GROUP BY ALL"""

TOTALS_BY_EVENT_HOUR = f"""
SELECT date_trunc('hour', event_time) AS window_start, {TOTALS_AND_RATE}
FROM (SELECT DISTINCT event_id, {EVENT_TIME} AS event_time, amount, class FROM {_VALID_EVENTS})
WHERE event_time IS NOT NULL GROUP BY ALL"""

MERCHANT_TOTALS_WITH_STREAM = f"""
SELECT v4, v5, v6, {TOTALS_AND_RATE}
FROM (SELECT event_id, v4, v5, v6, amount, class FROM card_transactions
      UNION ALL
      SELECT DISTINCT event_id, v4, v5, v6, amount, class
      FROM {_VALID_EVENTS} ANTI JOIN card_transactions USING (event_id))
GROUP BY ALL"""

DISTINCT_ALERTS = f"""
SELECT DISTINCT ON (event_id, {", ".join(MODEL_INPUTS)})
       event_id, amount, fraud_probability, model_version
FROM ({scored_sql(_VALID_EVENTS)}) WHERE fraud_label = 1"""

TIMELY_SCORES = f"""
SELECT DISTINCT event_id, model_version, {utc_sql("s.scored_at")} AS scored_at, amount, class,
       fraud_probability, fraud_label
FROM model_scores s JOIN card_transactions USING (event_id)
WHERE fraud_probability BETWEEN 0 AND 1
  AND epoch_us(s.scored_at) - epoch_us(_ingested_at) BETWEEN 0 AND 7200000000"""
