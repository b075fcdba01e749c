"""DuckDB reference SQL for the Gold queries, excluding the hashed customer and merchant IDs."""

from cardlake.queries.common_sql import (
    ALL_HOURS,
    EVENT_TIME,
    LATEST_SCORES,
    TIMED_TRANSACTIONS,
    TOTALS,
    TOTALS_AND_RATE,
    deduplicated_events_sql,
    with_features_sql,
    scored_sql,
    utc_sql,
)

SCORED_FEATURES = f"""
SELECT t.* REPLACE ({utc_sql("_ingested_at")} AS _ingested_at),
       fraud_probability, fraud_label, model_version
FROM ({with_features_sql("card_transactions")}) t JOIN ({LATEST_SCORES}) USING (event_id)"""

CUSTOMER_TOTALS = (
    f"SELECT v1, v2, v3, {TOTALS_AND_RATE} FROM card_transactions GROUP BY ALL"
)

MERCHANT_TOTALS = (
    f"SELECT v4, v5, v6, {TOTALS_AND_RATE} FROM card_transactions GROUP BY ALL"
)

HOUR_TOTALS = f"""
SELECT transaction_hour, {TOTALS_AND_RATE}, quantile_cont(amount::DOUBLE, 0.95) AS p95_amount
FROM {ALL_HOURS} LEFT JOIN ({TIMED_TRANSACTIONS}) ON transaction_hour = hour(event_time)
GROUP BY ALL"""

TABLE_SUMMARY = f"""
SELECT 'gld_fraud_scores' AS table_name, count(*) AS row_count, {TOTALS}
FROM card_transactions SEMI JOIN ({LATEST_SCORES}) USING (event_id)
UNION ALL
SELECT 'gld_agg_by_customer', count(DISTINCT (v1, v2, v3)), {TOTALS} FROM card_transactions
UNION ALL
SELECT 'gld_agg_by_merchant', count(DISTINCT (v4, v5, v6)), {TOTALS} FROM card_transactions
UNION ALL
SELECT 'gld_agg_by_hour', 24, {TOTALS} FROM ({TIMED_TRANSACTIONS}) WHERE event_time IS NOT NULL"""

MERGED_CUSTOMER_TOTALS = f"""
SELECT v1, v2, v3, {TOTALS_AND_RATE}, count(is_added) AS added_count
FROM (SELECT v1, v2, v3, amount, class, NULL AS is_added FROM card_transactions
      UNION ALL
      SELECT v1, v2, v3, amount, class, true
      FROM ({deduplicated_events_sql()}) ANTI JOIN card_transactions USING (event_id))
GROUP BY ALL"""

REFRESHED_HOURS = f"""
WITH cleaned AS MATERIALIZED ({deduplicated_events_sql()}), scored AS MATERIALIZED ({scored_sql("cleaned")})
SELECT transaction_hour, {TOTALS_AND_RATE}, count(*) FILTER (fraud_label = 1) AS flagged_count,
       quantile_cont(amount::DOUBLE, 0.95) AS p95_amount,
       (SELECT max(model_version) FROM scored) AS model_version
FROM {ALL_HOURS} LEFT JOIN scored ON transaction_hour = hour({EVENT_TIME})
WHERE EXISTS (FROM scored) GROUP BY transaction_hour"""
