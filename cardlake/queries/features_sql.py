"""DuckDB reference SQL for the feature queries."""

from cardlake.queries.common_sql import (
    AMOUNT_BIN,
    INPUT_VALUES,
    TRAILING_WINDOW,
    TIME_FEATURES,
    TIMED_TRANSACTIONS,
    ZSCORE,
    with_features_sql,
)

HOURS_AND_WEEKDAYS = f"SELECT event_id, {TIME_FEATURES} FROM card_transactions"

BINNED_AMOUNTS = (
    f"SELECT event_id, amount, {AMOUNT_BIN} AS amount_bin FROM card_transactions"
)

TRAILING_MEANS = f"""
SELECT event_id, amount, avg(amount) OVER ({TRAILING_WINDOW}) AS avg_amount_last_5
FROM card_transactions"""

CUSTOMER_TRAILING_MEANS = f"""
SELECT event_id, amount, avg(amount) OVER w AS avg_amount_last_5,
       (count(*) OVER w)::INTEGER AS window_rows
FROM card_transactions WINDOW w AS (PARTITION BY v1, v2, v3 {TRAILING_WINDOW})"""

ZSCORES = f"""
SELECT event_id, amount, {ZSCORE} AS amount_zscore, {ZSCORE} > 2 AS is_high_amount
FROM card_transactions"""

_VALID_TIME_TRANSACTIONS = (
    f"(SELECT * FROM ({TIMED_TRANSACTIONS}) WHERE event_time IS NOT NULL)"
)

ZSCORES_AS_OF = f"""
SELECT event_id, prior_count, amount_zscore, amount_zscore > 2 AS is_high_amount
FROM card_transactions LEFT JOIN (
    SELECT event_id, count(*) OVER past AS prior_count,
           (amount - avg(amount) OVER past) / nullif(stddev_samp(amount) OVER past, 0)
               AS amount_zscore
    FROM {_VALID_TIME_TRANSACTIONS}
    WINDOW past AS (ORDER BY epoch_us(event_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) USING (event_id)"""

VELOCITY_LAST_HOUR = f"""
SELECT event_id, count_last_hour, amount_last_hour, micros_since_previous
FROM card_transactions LEFT JOIN (
    SELECT event_id, count(*) OVER last_hour AS count_last_hour,
           (sum(amount) OVER last_hour)::DECIMAL(28, 2) AS amount_last_hour,
           epoch_us(event_time) - epoch_us(max(event_time) OVER past) AS micros_since_previous
    FROM {_VALID_TIME_TRANSACTIONS}
    WINDOW last_hour AS (PARTITION BY v1, v2, v3 ORDER BY epoch_us(event_time)
                         RANGE 3599999999 PRECEDING),
           past AS (PARTITION BY v1, v2, v3 ORDER BY epoch_us(event_time)
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) USING (event_id)"""

MERCHANT_FRAUD_HISTORY = f"""
SELECT event_id, prior_count, prior_frauds,
       prior_frauds / nullif(prior_count, 0) AS prior_fraud_rate
FROM card_transactions LEFT JOIN (
    SELECT event_id, count(*) OVER past AS prior_count,
           count(*) FILTER (class = 1) OVER past AS prior_frauds
    FROM {_VALID_TIME_TRANSACTIONS}
    WINDOW past AS (PARTITION BY v4, v5, v6 ORDER BY epoch_us(event_time)
                    RANGE BETWEEN UNBOUNDED PRECEDING AND {7 * 86400 * 10**6 + 1} PRECEDING)
) USING (event_id)"""

FEATURE_VECTORS = f"""
SELECT event_id, class, {INPUT_VALUES} || [coalesce(x, 0) FOR x IN [
           transaction_hour, transaction_day_of_week, hour_sin, hour_cos,
           list_position(['low', 'medium', 'high', 'very_high'], amount_bin) - 1,
           avg_amount_last_5, amount_zscore, is_high_amount::INTEGER]] AS features
FROM ({with_features_sql("card_transactions")})"""
