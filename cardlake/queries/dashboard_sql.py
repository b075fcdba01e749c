"""DuckDB reference SQL for the dashboard queries."""

from cardlake.queries.common_sql import (
    AMOUNT_BIN,
    CURRENT_STAGES,
    LATEST_SCORES,
    TIMED_TRANSACTIONS,
    TOTALS_AND_RATE,
    ZSCORE,
)

LATEST_TRANSACTIONS = f"""
SELECT (row_number() OVER (ORDER BY event_time DESC, event_id))::INTEGER AS feed_rank,
       event_id, event_time, amount, class, fraud_probability, fraud_label
FROM ({TIMED_TRANSACTIONS}) LEFT JOIN ({LATEST_SCORES}) USING (event_id)
WHERE event_time IS NOT NULL QUALIFY feed_rank <= 100"""

CLASS_AND_BIN_SHARES = f"""
SELECT *, transaction_count / sum(transaction_count) OVER (PARTITION BY class) AS share_of_class,
       transaction_count / sum(transaction_count) OVER (PARTITION BY amount_bin) AS share_of_bin
FROM (SELECT class, {AMOUNT_BIN} AS amount_bin, count(*) AS transaction_count,
             sum(amount)::DECIMAL(28, 2) AS total_amount
      FROM card_transactions GROUP BY ALL)"""

FLAGGED_TRANSACTIONS = f"""
SELECT event_id, event_time, amount, fraud_probability, model_version, is_high_amount
FROM (SELECT *, {ZSCORE} > 2 AS is_high_amount FROM ({TIMED_TRANSACTIONS}))
JOIN ({LATEST_SCORES}) USING (event_id) WHERE fraud_label = 1"""

DAILY_TREND = f"""
SELECT *, sum(fraud_count) OVER week / sum(transaction_count) OVER week AS fraud_rate_7d
FROM (SELECT event_time::DATE AS event_date, {TOTALS_AND_RATE},
             count(fraud_probability) AS scored_count,
             count(*) FILTER (fraud_label = 1) AS flagged_count,
             count(*) FILTER (fraud_label = 1 AND class = 1) AS caught_count
      FROM ({TIMED_TRANSACTIONS}) LEFT JOIN ({LATEST_SCORES}) USING (event_id)
      WHERE event_time IS NOT NULL GROUP BY ALL)
WINDOW week AS (ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)"""

TOP_FRAUD_MERCHANTS = f"""
SELECT *, (row_number() OVER worst_first)::INTEGER AS merchant_rank
FROM (SELECT event_time::DATE AS event_date, v4, v5, v6, count(*) AS transaction_count,
             count(*) FILTER (class = 1) AS fraud_count,
             (sum(amount) FILTER (class = 1))::DECIMAL(28, 2) AS fraud_amount,
             count(DISTINCT (v1, v2, v3)) FILTER (class = 1) AS fraud_customers
      FROM ({TIMED_TRANSACTIONS}) WHERE event_time IS NOT NULL GROUP BY ALL)
WHERE fraud_count > 0
WINDOW worst_first AS (PARTITION BY event_date ORDER BY fraud_amount DESC, v4, v5, v6)
QUALIFY merchant_rank <= 10"""

RING_MEMBERS = """
WITH RECURSIVE frauds AS (
    SELECT event_id, amount, [v1, v2, v3] AS customer, [v4, v5, v6] AS merchant
    FROM card_transactions WHERE class = 1
), links AS (
    SELECT DISTINCT a.merchant, b.merchant AS other FROM frauds a JOIN frauds b USING (customer)
), reached AS (
    SELECT merchant, min(event_id) AS origin FROM frauds GROUP BY ALL
    UNION SELECT other, origin FROM reached JOIN links USING (merchant))
SELECT event_id, ring_id, count(*) OVER ring AS ring_transactions,
       count(DISTINCT customer) OVER ring AS ring_customers,
       count(DISTINCT merchant) OVER ring AS ring_merchants,
       (sum(amount) OVER ring)::DECIMAL(28, 2) AS ring_amount
FROM frauds
JOIN (SELECT merchant, min(origin) AS ring_id FROM reached GROUP BY ALL) USING (merchant)
WINDOW ring AS (PARTITION BY ring_id)"""

_DATED_TRANSACTIONS = f"""(
SELECT *, event_time::DATE AS event_date
FROM ({TIMED_TRANSACTIONS}) WHERE event_time IS NOT NULL)"""

EXPOSED_CUSTOMERS = f"""
SELECT v4, v5, v6, count(DISTINCT (v1, v2, v3)) AS customer_count,
       count(DISTINCT (v1, v2, v3)) FILTER (days_left BETWEEN 1 AND 7) AS exposed_count,
       exposed_count / customer_count AS exposed_share
FROM (SELECT *, min(event_date) FILTER (class = 1) OVER card - event_date AS days_left
      FROM {_DATED_TRANSACTIONS} WINDOW card AS (PARTITION BY v1, v2, v3))
GROUP BY v4, v5, v6 HAVING exposed_count > 0"""

QUEUE_OUTCOMES = f"""
SELECT event_date, count(*) AS examined_count, min(fraud_probability) AS lowest_probability,
       count(*) FILTER (class = 1) AS caught_count,
       sum(IF(class = 1, amount, 0))::DECIMAL(28, 2) AS caught_amount,
       caught_count / examined_count AS "precision",
       caught_count / greatest(max(frauds), 1) AS recall
FROM (SELECT *
      FROM (SELECT *, count(*) FILTER (class = 1) OVER (PARTITION BY event_date) AS frauds
            FROM {_DATED_TRANSACTIONS})
      JOIN (SELECT event_id,
                   arg_max(fraud_probability, (scored_at, model_version)) AS fraud_probability
            FROM model_scores JOIN card_transactions USING (event_id)
            WHERE fraud_probability BETWEEN 0 AND 1
              AND epoch_us(scored_at) - epoch_us(_ingested_at) <= 86400000000
            GROUP BY event_id) USING (event_id)
      WINDOW riskiest AS (PARTITION BY event_date ORDER BY fraud_probability DESC, event_id)
      QUALIFY row_number() OVER riskiest <= 100)
GROUP BY event_date"""

LATEST_METRICS = """
SELECT run_id, metric, IF(isnan(metric_value), NULL, metric_value) AS result FROM run_metrics
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC) = 1"""

RUN_OVERVIEW = f"""
SELECT run_id, algorithm, status,
       [p.setting FOR p IN params IF p.name = 'num_trees'][1] AS num_trees,
       [p.setting FOR p IN params IF p.name = 'max_depth'][1] AS max_depth,
       "precision", recall, f1, roc_auc, model_version, stage
FROM training_runs
LEFT JOIN (SELECT run_id, max(result) FILTER (metric = 'precision') AS "precision",
                  max(result) FILTER (metric = 'recall') AS recall,
                  max(result) FILTER (metric = 'f1') AS f1,
                  max(result) FILTER (metric = 'roc_auc') AS roc_auc
           FROM ({LATEST_METRICS}) GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT * FROM ({CURRENT_STAGES})
           QUALIFY model_version = max(model_version) OVER (PARTITION BY run_id)) USING (run_id)"""
