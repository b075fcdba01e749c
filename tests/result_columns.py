"""Expected result schema for each query: column names, types and order."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardlake.schemas import MEASURES

_STRING_MEASURES_DDL = ", ".join(f"{name} string" for name in MEASURES)
_DOUBLE_MEASURES_DDL = ", ".join(f"{name} double" for name in MEASURES)

RESULT_SCHEMAS = {
    "csv_backfill": (
        "file_name string, line_no bigint, event_id string, event_timestamp string, "
        "source_time string, amount string"
    ),
    "csv_paced_replay": (
        "file_name string, line_no bigint, message_no bigint, event_id string, "
        "event_timestamp string, amount decimal(18,2), avg_amount_last_5 double"
    ),
    "csv_publish": (
        f"source_time string, {_STRING_MEASURES_DDL}, amount string, class string, event_id string, "
        "event_timestamp string"
    ),
    "csv_publish_first_rows": (
        f"file_name string, line_no bigint, source_time string, {_STRING_MEASURES_DDL}, amount string, "
        "class string, event_id string, event_timestamp string"
    ),
    "csv_to_silver": (
        f"source_time string, {_DOUBLE_MEASURES_DDL}, amount decimal(18,2), class int, event_id string, "
        "event_timestamp string, transaction_hour int, amount_bin string, amount_zscore double, "
        "is_high_amount boolean"
    ),
    "bronze_ingest": (
        "kafka_key string, value string, topic string, _kafka_partition int, "
        "_kafka_offset bigint, kafka_timestamp timestamp, kafka_timestamp_type int, "
        "_ingested_at timestamp"
    ),
    "stream_bounded_dedupe": (
        f"source_time string, {_DOUBLE_MEASURES_DDL}, amount decimal(18,2), class int, event_id string, "
        "event_timestamp string, _kafka_partition int, _kafka_offset bigint"
    ),
    "stream_customer_last_5": (
        "v1 double, v2 double, v3 double, avg_amount_last_5 double, window_rows int, "
        "last_event_id string"
    ),
    "stream_features": (
        "record_partition int, record_offset bigint, event_id string, amount decimal(18,2), "
        "transaction_hour int, transaction_day_of_week int, hour_sin double, hour_cos double, "
        "amount_bin string, amount_zscore double, is_high_amount boolean"
    ),
    "stream_fraud_alerts": (
        "event_id string, amount decimal(18,2), fraud_probability double, model_version bigint"
    ),
    "stream_hourly_totals": (
        "window_start timestamp, transaction_count bigint, total_amount decimal(28,2), "
        "fraud_count bigint, fraud_rate double"
    ),
    "stream_merchant_totals": (
        "v4 double, v5 double, v6 double, transaction_count bigint, total_amount decimal(28,2), "
        "fraud_count bigint, fraud_rate double"
    ),
    "stream_quality_monitor": (
        "window_start timestamp, record_count bigint, malformed_count bigint, "
        "valid_count bigint, no_id_count bigint, no_time_count bigint"
    ),
    "stream_score_join": (
        "event_id string, model_version bigint, scored_at timestamp, amount decimal(18,2), "
        "class int, fraud_probability double, fraud_label int"
    ),
    "stream_silver": (
        f"source_time string, {_DOUBLE_MEASURES_DDL}, amount decimal(18,2), class int, event_id string, "
        "event_timestamp string, _kafka_partition int, _kafka_offset bigint"
    ),
    "bronze_compact": (
        "ingest_date date, _kafka_partition int, row_count bigint, first_offset bigint, "
        "last_offset bigint, null_values bigint, value_bytes bigint"
    ),
    "check_bronze": (
        "row_count bigint, partition_count bigint, null_values bigint, valid_rows bigint, "
        "distinct_event_ids bigint, last_ingested_at timestamp, passed boolean"
    ),
    "ingest_lag": (
        "_kafka_partition int, sent_hour timestamp, row_count bigint, mean_lag double, "
        "p95_lag double, max_lag double"
    ),
    "invalid_quarantine": (
        "_kafka_partition int, _kafka_offset bigint, value string, reason string, "
        "bad_fields string"
    ),
    "late_events": (
        "event_id string, _kafka_partition int, event_time timestamp, newest_before timestamp, "
        "late_micros bigint"
    ),
    "layer_reconciliation": (
        "ingest_hour timestamp, bronze_rows bigint, invalid_rows bigint, duplicate_rows bigint, "
        "kept_rows bigint, kept_amount decimal(28,2), duplicate_amount decimal(28,2)"
    ),
    "offset_gaps": (
        "_kafka_partition int, first_missing bigint, last_missing bigint, missing_count bigint, "
        "time_before timestamp, time_after timestamp"
    ),
    "payload_field_drift": (
        "ingest_date date, field_name string, present_rows bigint, null_rows bigint, "
        "absent_rows bigint, is_declared boolean"
    ),
    "redelivery_audit": (
        "event_id string, copies bigint, partition_count bigint, variants bigint, "
        "is_conflict boolean, first_sent timestamp, last_sent timestamp"
    ),
    "replayed_transactions": (
        "event_id string, original_event_id string, amount decimal(18,2), copies bigint"
    ),
    "check_silver": "check_name string, checked_rows bigint, failed_rows bigint, passed boolean",
    "event_dedupe": (
        "event_id string, _kafka_partition int, _kafka_offset bigint, event_timestamp string, "
        "amount decimal(18,2), class int, copies bigint"
    ),
    "payload_cast": (
        f"_kafka_partition int, _kafka_offset bigint, {_DOUBLE_MEASURES_DDL}, amount decimal(18,2), class int"
    ),
    "payload_parse": (
        f"source_time string, {_STRING_MEASURES_DDL}, amount string, class string, event_id string, "
        "event_timestamp string, _kafka_partition int, _kafka_offset bigint, "
        "_ingested_at timestamp"
    ),
    "rolling_amount_repair": (
        "event_id string, is_new boolean, previous_avg double, avg_amount_last_5 double"
    ),
    "silver_build": (
        f"source_time string, {_DOUBLE_MEASURES_DDL}, amount decimal(18,2), class int, event_id string, "
        "event_timestamp string, _kafka_partition int, _kafka_offset bigint, "
        "_ingested_at timestamp, transaction_hour int, transaction_day_of_week int, "
        "hour_sin double, hour_cos double, amount_bin string, avg_amount_last_5 double, "
        "amount_zscore double, is_high_amount boolean"
    ),
    "silver_merge": (
        f"source_time string, {_DOUBLE_MEASURES_DDL}, amount decimal(18,2), class int, event_id string, "
        "event_timestamp string, _kafka_partition int, _kafka_offset bigint, "
        "_ingested_at timestamp, merge_action string"
    ),
    "silver_retention": (
        "version_no int, row_count bigint, total_amount decimal(28,2), fraud_count bigint, "
        "added_rows bigint, removed_rows bigint, is_readable boolean"
    ),
    "amount_bins": "event_id string, amount decimal(18,2), amount_bin string",
    "amount_zscore": (
        "event_id string, amount decimal(18,2), amount_zscore double, is_high_amount boolean"
    ),
    "amount_zscore_as_of": (
        "event_id string, prior_count bigint, amount_zscore double, is_high_amount boolean"
    ),
    "customer_merchant_ids": (
        "event_id string, v1 double, v2 double, v3 double, v4 double, v5 double, v6 double, "
        "customer_id bigint, merchant_id bigint"
    ),
    "customer_velocity": (
        "event_id string, count_last_hour bigint, amount_last_hour decimal(28,2), "
        "micros_since_previous bigint"
    ),
    "feature_vectors": "event_id string, class int, features array<double>",
    "merchant_fraud_rate_as_of": (
        "event_id string, prior_count bigint, prior_frauds bigint, prior_fraud_rate double"
    ),
    "rolling_amount": "event_id string, amount decimal(18,2), avg_amount_last_5 double",
    "rolling_amount_by_customer": (
        "event_id string, amount decimal(18,2), avg_amount_last_5 double, window_rows int"
    ),
    "temporal_features": (
        "event_id string, transaction_hour int, transaction_day_of_week int, hour_sin double, "
        "hour_cos double"
    ),
    "approx_feature_quantiles": (
        "feature string, quantile_percent int, value_count bigint, quantile_value double"
    ),
    "feature_correlation": (
        "feature_a string, feature_b string, row_count bigint, correlation double"
    ),
    "feature_drift": "feature string, baseline_rows bigint, recent_rows bigint, psi double",
    "feature_profile": (
        "class int, feature string, value_count bigint, mean_value double, stddev_value double, "
        "min_value double, max_value double"
    ),
    "label_maturity": (
        "week_start date, age_days int, fraud_count bigint, known_count bigint, "
        "known_amount decimal(28,2), known_share double"
    ),
    "stream_label_updates": (
        "event_date date, transaction_count bigint, fraud_count bigint, "
        "fraud_amount decimal(28,2), cleared_count bigint, withdrawn_count bigint, "
        "fraud_rate double"
    ),
    "backtest_forest": (
        "event_id string, week_start date, class int, train_rows bigint, train_frauds bigint, "
        "fraud_probability double"
    ),
    "class_weights": "event_id string, class int, class_weight double",
    "retrain_and_promote": (
        "production_version bigint, train_rows bigint, test_rows bigint, test_frauds bigint, "
        "production_auc double, candidate_auc double, promoted boolean"
    ),
    "silver_train_and_serve": (
        "_kafka_partition int, _kafka_offset bigint, event_id string, class int, "
        "features array<double>, split string, model_version bigint, fraud_probability double, "
        "fraud_label int"
    ),
    "stratified_split": "event_id string, class int, split string",
    "train_boosted_comparison": (
        "algorithm string, train_rows bigint, test_rows bigint, test_frauds bigint, "
        "flagged_count bigint, caught_count bigint, precision double, recall double, f1 double, "
        "roc_auc double, is_best boolean"
    ),
    "train_forest": (
        "event_id string, class int, split string, fraud_probability double, fraud_label int"
    ),
    "tune_forest": (
        "max_depth int, tested_rows bigint, tested_frauds bigint, min_auc double, "
        "mean_auc double, max_auc double, is_best boolean"
    ),
    "alert_explanations": (
        "event_id string, feature string, contribution double, fraud_probability double"
    ),
    "forest_feature_importance": "model_version bigint, feature string, importance double",
    "predict_backlog": (
        "event_id string, fraud_probability double, fraud_label int, model_version bigint"
    ),
    "predict_batch": (
        "event_id string, fraud_probability double, fraud_label int, model_version bigint"
    ),
    "predictions_upsert": (
        "event_id string, fraud_probability double, fraud_label int, model_version bigint, "
        "scored_at timestamp"
    ),
    "production_vs_staging": (
        "class int, production_label int, staging_label int, production_version bigint, "
        "staging_version bigint, transaction_count bigint, total_amount decimal(28,2), "
        "mean_difference double"
    ),
    "register_best_model": (
        "model_version bigint, run_id bigint, stage string, previous_stage string"
    ),
    "rollback_rescore": (
        "_kafka_partition int, _kafka_offset bigint, event_id string, amount decimal(18,2), "
        "served_version bigint, model_version bigint, served_probability double, "
        "fraud_probability double, alert_change string"
    ),
    "approx_weekly_auc": (
        "model_version bigint, week_start date, fraud_count bigint, legit_count bigint, "
        "auc_estimate double"
    ),
    "best_f1_threshold": (
        "model_version bigint, cutoff double, precision double, recall double, f1 double, "
        "average_precision double"
    ),
    "check_predictions": (
        "model_version bigint, row_count bigint, event_count bigint, repeated_rows bigint, "
        "bad_probability_rows bigint, bad_label_rows bigint, orphan_rows bigint, passed boolean"
    ),
    "confusion_matrix": (
        "model_version bigint, actual int, predicted int, transaction_count bigint"
    ),
    "precision_recall_f1": (
        "model_version bigint, scored_count bigint, fraud_count bigint, flagged_count bigint, "
        "caught_count bigint, precision double, recall double, f1 double"
    ),
    "roc_auc": "model_version bigint, fraud_count bigint, legit_count bigint, roc_auc double",
    "score_calibration": (
        "model_version bigint, band int, scored_count bigint, fraud_count bigint, "
        "mean_probability double, fraud_rate double"
    ),
    "score_stage_audit": (
        "model_version bigint, stage string, score_count bigint, flagged_count bigint, "
        "first_scored_at timestamp, last_scored_at timestamp"
    ),
    "scoring_latency": (
        "ingest_date date, transaction_count bigint, scored_count bigint, timely_count bigint, "
        "mean_wait double, max_wait double"
    ),
    "threshold_sweep": (
        "model_version bigint, threshold_percent int, flagged_count bigint, caught_count bigint, "
        "caught_amount decimal(28,2), precision double, recall double"
    ),
    "approx_customers_per_merchant": (
        "v4 double, v5 double, v6 double, transaction_count bigint, customer_estimate bigint"
    ),
    "approx_p95_by_hour": "transaction_hour int, transaction_count bigint, p95_amount double",
    "gold_build": (
        "table_name string, row_count bigint, transaction_count bigint, "
        "total_amount decimal(28,2), fraud_count bigint"
    ),
    "gold_by_customer": (
        "customer_id bigint, v1 double, v2 double, v3 double, transaction_count bigint, "
        "total_amount decimal(28,2), fraud_count bigint, fraud_rate double"
    ),
    "gold_by_hour": (
        "transaction_hour int, transaction_count bigint, total_amount decimal(28,2), "
        "fraud_count bigint, fraud_rate double, p95_amount double"
    ),
    "gold_by_merchant": (
        "merchant_id bigint, v4 double, v5 double, v6 double, transaction_count bigint, "
        "total_amount decimal(28,2), fraud_count bigint, fraud_rate double"
    ),
    "gold_customer_merge": (
        "v1 double, v2 double, v3 double, transaction_count bigint, total_amount decimal(28,2), "
        "fraud_count bigint, fraud_rate double, added_count bigint"
    ),
    "gold_fraud_scores": (
        f"source_time string, {_DOUBLE_MEASURES_DDL}, amount decimal(18,2), class int, event_id string, "
        "event_timestamp string, _kafka_partition int, _kafka_offset bigint, "
        "_ingested_at timestamp, transaction_hour int, transaction_day_of_week int, "
        "hour_sin double, hour_cos double, amount_bin string, avg_amount_last_5 double, "
        "amount_zscore double, is_high_amount boolean, fraud_probability double, "
        "fraud_label int, model_version bigint"
    ),
    "hourly_refresh": (
        "transaction_hour int, transaction_count bigint, total_amount decimal(28,2), "
        "fraud_count bigint, flagged_count bigint, fraud_rate double, p95_amount double, "
        "model_version bigint"
    ),
    "common_points_of_purchase": (
        "v4 double, v5 double, v6 double, customer_count bigint, exposed_count bigint, "
        "exposed_share double"
    ),
    "daily_fraud_trend": (
        "event_date date, transaction_count bigint, total_amount decimal(28,2), "
        "fraud_count bigint, scored_count bigint, flagged_count bigint, caught_count bigint, "
        "fraud_rate double, fraud_rate_7d double"
    ),
    "daily_precision_at_100": (
        "event_date date, examined_count bigint, lowest_probability double, caught_count bigint, "
        "caught_amount decimal(28,2), precision double, recall double"
    ),
    "dashboard_export": (
        "table_name string, row_count bigint, column_names string, total_amount decimal(28,2)"
    ),
    "fraud_alerts": (
        "event_id string, event_time timestamp, amount decimal(18,2), fraud_probability double, "
        "model_version bigint, is_high_amount boolean"
    ),
    "fraud_distribution": (
        "class int, amount_bin string, transaction_count bigint, total_amount decimal(28,2), "
        "share_of_class double, share_of_bin double"
    ),
    "fraud_rings": (
        "event_id string, ring_id string, ring_transactions bigint, ring_customers bigint, "
        "ring_merchants bigint, ring_amount decimal(28,2)"
    ),
    "latest_feed": (
        "feed_rank int, event_id string, event_time timestamp, amount decimal(18,2), class int, "
        "fraud_probability double, fraud_label int"
    ),
    "model_metrics_panel": (
        "run_id bigint, algorithm string, status string, num_trees string, max_depth string, "
        "precision double, recall double, f1 double, roc_auc double, model_version bigint, "
        "stage string"
    ),
    "top_fraud_merchants": (
        "event_date date, merchant_rank int, v4 double, v5 double, v6 double, "
        "transaction_count bigint, fraud_count bigint, fraud_amount decimal(28,2), "
        "fraud_customers bigint"
    ),
}


def assert_result_schema(result_df: DataFrame, query_name: str) -> None:
    expected = StructType.fromDDL(RESULT_SCHEMAS[query_name])
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected
    ]
