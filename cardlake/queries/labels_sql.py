"""DuckDB reference SQL for the label queries."""

from cardlake.queries.common_sql import TIMED_TRANSACTIONS

_TRANSACTIONS_WITH_VERDICTS = f"""(
SELECT * FROM ({TIMED_TRANSACTIONS}) LEFT JOIN (
    SELECT event_id, last(is_fraud ORDER BY reported_at, report_id) AS verdict,
           min(epoch_us(reported_at)) FILTER (is_fraud) AS raised
    FROM label_reports WHERE is_fraud IS NOT NULL GROUP BY event_id
) USING (event_id))"""

KNOWN_FRAUD_BY_AGE = f"""
SELECT date_trunc('week', event_time)::DATE AS week_start, age::INTEGER AS age_days,
       count(*) AS fraud_count, count(*) FILTER (is_known) AS known_count,
       sum(IF(is_known, amount, 0))::DECIMAL(28, 2) AS known_amount,
       avg(is_known::INTEGER) AS known_share
FROM (SELECT *, raised - epoch_us(event_time) <= age * 86400000000 AS is_known
      FROM (SELECT *, unnest(range(1, 91)) AS age FROM {_TRANSACTIONS_WITH_VERDICTS}
            WHERE verdict AND event_time IS NOT NULL))
GROUP BY 1, 2"""

RESTATED_DAILY_FRAUD_TOTALS = f"""
SELECT event_time::DATE AS event_date, count(*) AS transaction_count,
       count(*) FILTER (verdict) AS fraud_count,
       sum(IF(verdict, amount, 0))::DECIMAL(28, 2) AS fraud_amount,
       count(*) FILTER (NOT verdict) AS cleared_count,
       count(raised) FILTER (NOT verdict) AS withdrawn_count,
       fraud_count / transaction_count AS fraud_rate
FROM {_TRANSACTIONS_WITH_VERDICTS} GROUP BY 1"""
