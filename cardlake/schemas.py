"""Column groups and table schemas."""

MEASURES = tuple(f"v{i}" for i in range(1, 29))
MODEL_INPUTS = (*MEASURES, "amount")
REQUIRED_COLUMNS = (*MODEL_INPUTS, "class")

# The data has no customer or merchant IDs, so each uses a composite key of three measures.
CUSTOMER_KEY = ("v1", "v2", "v3")
MERCHANT_KEY = ("v4", "v5", "v6")

POSITION_COLUMNS = ("_kafka_partition", "_kafka_offset")
AUDIT_COLUMNS = (*POSITION_COLUMNS, "_ingested_at")

# Map CSV header and JSON payload field names to table column names.
CSV_FIELDS = {
    "Time": "source_time",
    **{measure.upper(): measure for measure in MEASURES},
    "Amount": "amount",
    "Class": "class",
}
PAYLOAD_FIELDS = {
    **CSV_FIELDS,
    "event_id": "event_id",
    "event_timestamp": "event_timestamp",
}
PAYLOAD_COLUMNS = tuple(PAYLOAD_FIELDS.values())

# Feature columns added to typed transactions in Silver.
FEATURES = (
    "transaction_hour",
    "transaction_day_of_week",
    "hour_sin",
    "hour_cos",
    "amount_bin",
    "avg_amount_last_5",
    "amount_zscore",
    "is_high_amount",
)
SILVER_INPUTS = (*MODEL_INPUTS, *FEATURES)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

TABLE_SCHEMAS = {
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "topic_records": (
        "record_key binary, record_value binary, topic string, record_partition int, "
        "record_offset bigint, record_timestamp timestamp, timestamp_type int"
    ),
    "bronze_records": (
        "kafka_key string, value string, topic string, _kafka_partition int, "
        "_kafka_offset bigint, kafka_timestamp timestamp, kafka_timestamp_type int, "
        "_ingested_at timestamp"
    ),
    "card_transactions": (
        f"source_time string, {', '.join(f'{measure} double' for measure in MEASURES)}, "
        f"amount {AMOUNT_TYPE}, class int, event_id string, event_timestamp string, "
        "_kafka_partition int, _kafka_offset bigint, _ingested_at timestamp"
    ),
    "model_scores": (
        "event_id string, fraud_probability double, fraud_label int, model_version bigint, "
        "scored_at timestamp"
    ),
    "forest_nodes": (
        "model_version bigint, tree_no int, node_no int, feature_no int, threshold double, "
        "left_no int, right_no int, legit_weight double, fraud_weight double"
    ),
    "model_stages": (
        "change_id bigint, model_version bigint, run_id bigint, stage string, changed_at timestamp"
    ),
    "training_runs": (
        "run_id bigint, algorithm string, status string, started_at timestamp, "
        "params array<struct<name: string, setting: string>>"
    ),
    "run_metrics": "run_id bigint, metric string, metric_value double, logged_at timestamp",
    "label_reports": "report_id bigint, event_id string, is_fraud boolean, reported_at timestamp",
}
