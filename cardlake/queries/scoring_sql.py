"""DuckDB reference SQL for the scoring queries."""

from cardlake.queries.common_sql import (
    CURRENT_STAGES,
    INPUT_NAMES,
    INPUT_VALUES,
    LATEST_SCORES,
    deduplicated_events_sql,
    forest_paths_sql,
    scored_sql,
    utc_sql,
)
from cardlake.queries.dashboard_sql import LATEST_METRICS

PRODUCTION_SCORES = f"""
SELECT event_id, fraud_probability, fraud_label, model_version
FROM ({scored_sql("card_transactions")})"""

BACKLOG_SCORES = f"{PRODUCTION_SCORES} ANTI JOIN ({LATEST_SCORES}) USING (event_id)"

CURRENT_PREDICTIONS = f"""
SELECT * REPLACE ({utc_sql("scored_at")} AS scored_at) FROM ({LATEST_SCORES})"""

MODEL_AGREEMENT = f"""
SELECT p.class, p.fraud_label AS production_label, s.fraud_label AS staging_label,
       p.model_version AS production_version, s.model_version AS staging_version,
       count(*) AS transaction_count, sum(p.amount)::DECIMAL(28, 2) AS total_amount,
       avg(abs(p.fraud_probability - s.fraud_probability)) AS mean_difference
FROM ({scored_sql("card_transactions")}) p
JOIN ({scored_sql("card_transactions", "Staging")}) s USING (event_id)
GROUP BY ALL"""

FEATURE_CONTRIBUTIONS = f"""
SELECT event_id, {INPUT_NAMES}[tested] AS feature, sum(credit / trees) AS contribution,
       fraud_probability
FROM (SELECT *, count(*) FILTER (feature_no = 0) OVER event AS trees,
             avg(share) FILTER (feature_no = 0) OVER event AS fraud_probability
      FROM ({forest_paths_sql("card_transactions")})
      WINDOW event AS (PARTITION BY _kafka_partition, _kafka_offset))
JOIN card_transactions USING (_kafka_partition, _kafka_offset)
WHERE tested > 0 AND fraud_probability > 0.5 GROUP BY ALL"""

FEATURE_IMPORTANCE = f"""
WITH nodes AS (
    SELECT *, 2 * legit_weight * fraud_weight / (legit_weight + fraud_weight) AS impurity
    FROM forest_nodes
), gains AS (
    SELECT p.model_version, p.tree_no, p.node_no, {INPUT_NAMES}[p.feature_no] AS feature,
           max(p.impurity) - sum(c.impurity) AS gain
    FROM nodes p JOIN nodes c USING (model_version, tree_no)
    WHERE p.feature_no > 0 AND c.node_no IN (p.left_no, p.right_no) GROUP BY ALL
), trees AS (
    SELECT model_version, tree_no, sum(gain) AS tree_gain,
           count(*) OVER (PARTITION BY model_version) AS tree_count
    FROM gains GROUP BY model_version, tree_no HAVING tree_gain > 0)
SELECT model_version, feature, coalesce(sum(gain / tree_gain / tree_count), 0) AS importance
FROM (SELECT DISTINCT model_version, unnest({INPUT_NAMES}) AS feature FROM forest_nodes)
LEFT JOIN (SELECT * FROM gains JOIN trees USING (model_version, tree_no))
    USING (model_version, feature)
GROUP BY ALL"""

STAGES_AFTER_PROMOTION = f"""
WITH versions AS ({CURRENT_STAGES}), best AS (
    SELECT run_id FROM training_runs JOIN ({LATEST_METRICS}) USING (run_id)
    WHERE status = 'FINISHED' AND metric = 'roc_auc' AND result IS NOT NULL
    ORDER BY result DESC, run_id LIMIT 1
), chosen AS (
    SELECT run_id, true AS is_chosen,
           coalesce((SELECT max(model_version) FROM versions WHERE versions.run_id = best.run_id),
                    (SELECT max(model_version) + 1 FROM versions), 1) AS model_version
    FROM best)
SELECT model_version, run_id, versions.stage AS previous_stage,
       CASE WHEN is_chosen THEN 'Production'
            WHEN versions.stage = 'Production' AND EXISTS (FROM best) THEN 'Archived'
            ELSE versions.stage END AS stage
FROM versions FULL JOIN chosen USING (model_version, run_id)"""

RESCORED_EVENTS = f"""
WITH RECURSIVE periods AS (
    SELECT model_version AS version, stage, {utc_sql("changed_at")} AS since,
           lead({utc_sql("changed_at")})
               OVER (PARTITION BY model_version ORDER BY changed_at, change_id) AS until
    FROM model_stages
), events AS MATERIALIZED (
    SELECT *, (SELECT max(version) FROM periods
               WHERE stage = 'Production' AND since <= _ingested_at
                 AND (until IS NULL OR _ingested_at < until)) AS served_version
    FROM ({deduplicated_events_sql()})
), served AS (
    SELECT _kafka_partition, _kafka_offset, {INPUT_VALUES} AS inputs, n.*
    FROM events JOIN forest_nodes n ON n.model_version = served_version AND node_no = 0
    UNION ALL
    SELECT _kafka_partition, _kafka_offset, inputs, n.*
    FROM served s JOIN forest_nodes n ON n.model_version = s.model_version
     AND n.tree_no = s.tree_no
     AND n.node_no = IF(inputs[s.feature_no] <= s.threshold, s.left_no, s.right_no)
    WHERE s.feature_no > 0)
SELECT _kafka_partition, _kafka_offset, event_id, amount, served_version, model_version,
       served_probability, fraud_probability,
       CASE fraud_label - (served_probability > 0.5)::INTEGER
            WHEN 1 THEN 'raised' WHEN -1 THEN 'lifted' WHEN 0 THEN 'unchanged' END AS alert_change
FROM ({scored_sql("events")}) LEFT JOIN (
    SELECT _kafka_partition, _kafka_offset,
           avg(fraud_weight / (legit_weight + fraud_weight)) AS served_probability
    FROM served WHERE feature_no = 0 GROUP BY ALL
) USING (_kafka_partition, _kafka_offset)
WHERE served_version != model_version"""
