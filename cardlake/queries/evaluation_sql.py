"""DuckDB reference SQL for the evaluation queries."""

from cardlake.queries.common_sql import TIMED_TRANSACTIONS, utc_sql

_LABELLED_SCORES = f"""(
SELECT model_version, fraud_probability AS p, coalesce(fraud_label = 1, false) AS flagged,
       class = 1 AS fraud, amount, date_trunc('week', event_time)::DATE AS week_start
FROM model_scores JOIN ({TIMED_TRANSACTIONS}) USING (event_id)
WHERE fraud_probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY event_id, model_version ORDER BY scored_at DESC) = 1)"""

SCORE_LOG_REPORT = """
SELECT model_version, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
       count(*) - count(DISTINCT (event_id, scored_at)) AS repeated_rows,
       count(*) FILTER ((fraud_probability BETWEEN 0 AND 1) IS NOT TRUE) AS bad_probability_rows,
       count(*) FILTER ((fraud_label IN (0, 1)) IS NOT TRUE) AS bad_label_rows,
       count(*) - count(class) AS orphan_rows,
       bad_probability_rows + bad_label_rows + orphan_rows = 0 AS passed
FROM model_scores LEFT JOIN card_transactions USING (event_id) GROUP BY model_version"""

SCORES_BY_STAGE = f"""
SELECT model_version, stage, count(*) AS score_count,
       count(*) FILTER (fraud_label = 1) AS flagged_count,
       {utc_sql("min(scored_at)")} AS first_scored_at, {utc_sql("max(scored_at)")} AS last_scored_at
FROM (SELECT *, coalesce((SELECT last(stage ORDER BY changed_at, change_id) FROM model_stages m
                          WHERE m.model_version = s.model_version AND changed_at <= scored_at),
                         'Unregistered') AS stage
      FROM (SELECT DISTINCT * FROM model_scores) s)
GROUP BY ALL"""

CLASSIFICATION_METRICS = f"""
SELECT model_version, count(*) AS scored_count, count(*) FILTER (fraud) AS fraud_count,
       count(*) FILTER (flagged) AS flagged_count,
       count(*) FILTER (fraud AND flagged) AS caught_count,
       caught_count / greatest(flagged_count, 1) AS "precision",
       caught_count / greatest(fraud_count, 1) AS recall,
       2 * caught_count / greatest(flagged_count + fraud_count, 1) AS f1
FROM {_LABELLED_SCORES} GROUP BY model_version"""

CONFUSION_MATRIX = f"""
SELECT model_version, actual, predicted,
       count(*) FILTER (fraud::INTEGER = actual AND flagged::INTEGER = predicted)
           AS transaction_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM {_LABELLED_SCORES})
GROUP BY ALL"""


def _roc_auc_sql(group_keys: str) -> str:
    """Return SQL for ROC AUC per group, computed from the sum of the fraud class's mid-ranks."""
    return f"""
    SELECT {group_keys}, count(*) FILTER (fraud) AS fraud_count,
           count(*) FILTER (NOT fraud) AS legit_count,
           (sum(mid_rank) FILTER (fraud) - fraud_count * (fraud_count + 1) / 2)
               / nullif(fraud_count * legit_count, 0) AS roc_auc
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
          FROM {_LABELLED_SCORES} WINDOW w AS (PARTITION BY {group_keys} ORDER BY p))
    GROUP BY {group_keys}"""


ROC_AUC = _roc_auc_sql("model_version")

WEEKLY_ROC_AUC = (
    f"{_roc_auc_sql('model_version, week_start')} HAVING week_start IS NOT NULL"
)

THRESHOLD_OUTCOMES = f"""
SELECT model_version, threshold_percent, count(*) FILTER (is_above) AS flagged_count,
       count(*) FILTER (is_above AND fraud) AS caught_count,
       sum(IF(is_above AND fraud, amount, 0))::DECIMAL(28, 2) AS caught_amount,
       caught_count / greatest(flagged_count, 1) AS "precision",
       caught_count / greatest(count(*) FILTER (fraud), 1) AS recall
FROM (SELECT *, p > threshold_percent / 100 AS is_above
      FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_percent FROM {_LABELLED_SCORES}))
GROUP BY model_version, threshold_percent"""

BEST_CUTOFFS = f"""
SELECT model_version, p AS cutoff, caught / raised AS "precision", caught / frauds AS recall,
       2 * caught / (raised + frauds) AS f1,
       avg(caught / raised) FILTER (fraud) OVER (PARTITION BY model_version) AS average_precision
FROM (SELECT *, count(*) OVER w AS raised, count(*) FILTER (fraud) OVER w AS caught,
             count(*) FILTER (fraud) OVER (PARTITION BY model_version) AS frauds
      FROM {_LABELLED_SCORES} WINDOW w AS (PARTITION BY model_version ORDER BY p DESC))
WHERE frauds > 0
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, p DESC) = 1"""

CALIBRATION_BANDS = f"""
SELECT model_version, len([k FOR k IN range(1, 10) IF k / 10 <= p])::INTEGER AS band,
       count(*) AS scored_count, count(*) FILTER (fraud) AS fraud_count,
       avg(p) AS mean_probability, avg(fraud::INTEGER) AS fraud_rate
FROM {_LABELLED_SCORES} GROUP BY ALL"""

SCORING_LATENCY_BY_DAY = f"""
SELECT {utc_sql("_ingested_at")}::DATE AS ingest_date, count(*) AS transaction_count,
       count(wait) AS scored_count, count(*) FILTER (wait <= 7200) AS timely_count,
       avg(wait) AS mean_wait, max(wait) AS max_wait
FROM (SELECT _ingested_at,
             ((SELECT epoch_us(min(scored_at)) FROM model_scores s
               WHERE s.event_id = t.event_id AND fraud_probability BETWEEN 0 AND 1)
              - epoch_us(_ingested_at)) / 1e6 AS wait
      FROM card_transactions t)
GROUP BY ALL"""
