"""Every query that SQL can state, against that SQL: on sample data, odd rows and no rows."""

import pytest

from cardlake.queries import (
    bronze,
    bronze_sql,
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    gold,
    gold_sql,
    labels,
    labels_sql,
    profiling,
    profiling_sql,
    publishing,
    publishing_sql,
    scoring,
    scoring_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from cardlake.queries.catalog import all_queries
from cardlake.session import run_in_parallel
from cardlake.sources.scratch import scratch_scope
from tests.comparison import assert_matches_sql
from tests.result_columns import assert_result_schema

REFERENCE_SQL = {
    publishing.csv_publish: publishing_sql.PUBLISHED_FIELDS,
    publishing.csv_publish_first_rows: publishing_sql.FIRST_CSV_ROWS,
    publishing.csv_backfill: publishing_sql.BACKFILLED_TIMES,
    publishing.csv_to_silver: publishing_sql.SILVER_FROM_CSV_ROWS,
    publishing.csv_paced_replay: publishing_sql.PACED_TRAILING_MEANS,
    bronze.check_bronze: bronze_sql.BRONZE_REPORT,
    bronze.bronze_compact: bronze_sql.INVENTORY_BY_DATE,
    bronze.invalid_quarantine: bronze_sql.INVALID_ROWS,
    bronze.layer_reconciliation: bronze_sql.ROW_OUTCOMES_BY_HOUR,
    bronze.offset_gaps: bronze_sql.MISSING_OFFSETS,
    bronze.redelivery_audit: bronze_sql.REDELIVERED_EVENTS,
    bronze.payload_field_drift: bronze_sql.FIELDS_BY_DAY,
    bronze.ingest_lag: bronze_sql.LAG_BY_HOUR,
    bronze.replayed_transactions: bronze_sql.REPUBLISHED_TRANSACTIONS,
    bronze.late_events: bronze_sql.OUT_OF_ORDER_EVENTS,
    silver.payload_parse: silver_sql.PARSED_PAYLOADS,
    silver.payload_cast: silver_sql.TYPED_PAYLOADS,
    silver.event_dedupe: silver_sql.DEDUPLICATED_EVENTS,
    silver.silver_build: silver_sql.SILVER_TABLE,
    silver.check_silver: silver_sql.SILVER_REPORT,
    silver.silver_merge: silver_sql.MERGED_TRANSACTIONS,
    silver.rolling_amount_repair: silver_sql.AFFECTED_TRAILING_MEANS,
    silver.silver_retention: silver_sql.VERSION_CHANGES,
    features.temporal_features: features_sql.HOURS_AND_WEEKDAYS,
    features.amount_bins: features_sql.BINNED_AMOUNTS,
    features.rolling_amount: features_sql.TRAILING_MEANS,
    features.rolling_amount_by_customer: features_sql.CUSTOMER_TRAILING_MEANS,
    features.amount_zscore: features_sql.ZSCORES,
    features.amount_zscore_as_of: features_sql.ZSCORES_AS_OF,
    features.customer_velocity: features_sql.VELOCITY_LAST_HOUR,
    features.merchant_fraud_rate_as_of: features_sql.MERCHANT_FRAUD_HISTORY,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    profiling.feature_profile: profiling_sql.PROFILE_BY_CLASS,
    profiling.feature_drift: profiling_sql.POPULATION_STABILITY,
    profiling.feature_correlation: profiling_sql.PAIRWISE_CORRELATION,
    labels.label_maturity: labels_sql.KNOWN_FRAUD_BY_AGE,
    labels.stream_label_updates: labels_sql.RESTATED_DAILY_FRAUD_TOTALS,
    gold.gold_build: gold_sql.TABLE_SUMMARY,
    gold.gold_fraud_scores: gold_sql.SCORED_FEATURES,
    gold.gold_by_customer: gold_sql.CUSTOMER_TOTALS,
    gold.gold_by_merchant: gold_sql.MERCHANT_TOTALS,
    gold.gold_by_hour: gold_sql.HOUR_TOTALS,
    gold.gold_customer_merge: gold_sql.MERGED_CUSTOMER_TOTALS,
    gold.hourly_refresh: gold_sql.REFRESHED_HOURS,
    dashboard.latest_feed: dashboard_sql.LATEST_TRANSACTIONS,
    dashboard.fraud_distribution: dashboard_sql.CLASS_AND_BIN_SHARES,
    dashboard.fraud_alerts: dashboard_sql.FLAGGED_TRANSACTIONS,
    dashboard.daily_fraud_trend: dashboard_sql.DAILY_TREND,
    dashboard.top_fraud_merchants: dashboard_sql.TOP_FRAUD_MERCHANTS,
    dashboard.fraud_rings: dashboard_sql.RING_MEMBERS,
    dashboard.common_points_of_purchase: dashboard_sql.EXPOSED_CUSTOMERS,
    dashboard.daily_precision_at_100: dashboard_sql.QUEUE_OUTCOMES,
    dashboard.model_metrics_panel: dashboard_sql.RUN_OVERVIEW,
    evaluation.check_predictions: evaluation_sql.SCORE_LOG_REPORT,
    evaluation.score_stage_audit: evaluation_sql.SCORES_BY_STAGE,
    evaluation.precision_recall_f1: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_OUTCOMES,
    evaluation.best_f1_threshold: evaluation_sql.BEST_CUTOFFS,
    evaluation.score_calibration: evaluation_sql.CALIBRATION_BANDS,
    evaluation.scoring_latency: evaluation_sql.SCORING_LATENCY_BY_DAY,
    scoring.predict_batch: scoring_sql.PRODUCTION_SCORES,
    scoring.predict_backlog: scoring_sql.BACKLOG_SCORES,
    scoring.predictions_upsert: scoring_sql.CURRENT_PREDICTIONS,
    scoring.production_vs_staging: scoring_sql.MODEL_AGREEMENT,
    scoring.alert_explanations: scoring_sql.FEATURE_CONTRIBUTIONS,
    scoring.forest_feature_importance: scoring_sql.FEATURE_IMPORTANCE,
    scoring.register_best_model: scoring_sql.STAGES_AFTER_PROMOTION,
    scoring.rollback_rescore: scoring_sql.RESCORED_EVENTS,
    training.class_weights: training_sql.BALANCED_WEIGHTS,
    streams.bronze_ingest: streams_sql.DECODED_RECORDS,
    streams.stream_silver: streams_sql.TYPED_EVENTS,
    streams.stream_features: streams_sql.EVENT_FEATURES,
    streams.stream_customer_last_5: streams_sql.CUSTOMER_MEANS,
    streams.stream_quality_monitor: streams_sql.QUALITY_BY_HOUR,
    streams.stream_hourly_totals: streams_sql.TOTALS_BY_EVENT_HOUR,
    streams.stream_merchant_totals: streams_sql.MERCHANT_TOTALS_WITH_STREAM,
    streams.stream_fraud_alerts: streams_sql.DISTINCT_ALERTS,
    streams.stream_score_join: streams_sql.TIMELY_SCORES,
}

# Random ids, hashes and clock readings, which have tests of their own.
GENERATED_COLUMNS = {
    publishing.csv_publish: ("event_id", "event_timestamp"),
    publishing.csv_publish_first_rows: ("event_id", "event_timestamp"),
    publishing.csv_backfill: ("event_id",),
    publishing.csv_paced_replay: ("event_id",),
    publishing.csv_to_silver: ("event_id", "event_timestamp", "transaction_hour"),
    gold.gold_by_customer: ("customer_id",),
    gold.gold_by_merchant: ("merchant_id",),
    streams.bronze_ingest: ("_ingested_at",),
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_returns_what_its_sql_states(
    spark, query, sample_dir, odd_dir, empty_dir
):
    def compare(data_dir: str) -> None:
        with scratch_scope():
            result = query(spark, data_dir)
            assert_result_schema(result, query.__name__)
            assert_matches_sql(
                result.drop(*GENERATED_COLUMNS.get(query, ())),
                REFERENCE_SQL[query],
                data_dir,
            )

    run_in_parallel(spark, compare, [sample_dir, odd_dir, empty_dir])


@pytest.mark.parametrize(
    "name", [n for n, query in all_queries().items() if query not in REFERENCE_SQL]
)
def test_a_query_without_sql_keeps_its_columns_on_empty_tables(spark, name, empty_dir):
    assert_result_schema(all_queries()[name](spark, empty_dir), name)
