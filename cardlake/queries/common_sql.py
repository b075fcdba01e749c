"""Shared DuckDB SQL fragments for the reference queries. Timestamps are returned as naive UTC."""

from cardlake.schemas import MEASURES, MODEL_INPUTS, PAYLOAD_FIELDS, REQUIRED_COLUMNS

NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def trimmed_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def double_sql(expr: str) -> str:
    cast_expr = f"try_cast({trimmed_sql(expr)} AS DOUBLE)"
    return rf"""CASE WHEN regexp_full_match({expr}, '{NUMBER}') AND isfinite({cast_expr})
                       OR regexp_full_match({expr}, '\s*[+-]?(NaN|Infinity)\s*')
                     THEN {cast_expr} END"""


def amount_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{NUMBER}')
        THEN try_cast(round(try_cast({trimmed_sql(expr)} AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2))
    END"""


def class_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
        THEN try_cast(trunc(try_cast({trimmed_sql(expr)} AS DECIMAL(38, 18))) AS INTEGER) END"""


def utc_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


EVENT_TIME = rf"""CASE WHEN regexp_full_match(event_timestamp,
        '\s*\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?\s*')
    THEN make_timestamp(epoch_us(try_cast(
        regexp_replace({trimmed_sql("event_timestamp")}, '(:\d\d:\d\d(\.\d+)?)$', '\1Z')
        AS TIMESTAMPTZ))) END"""

TIMED_TRANSACTIONS = f"SELECT *, {EVENT_TIME} AS event_time FROM card_transactions"

TOPIC_AS_BRONZE = """(
SELECT decode(record_value) AS value, record_partition AS _kafka_partition,
       record_offset AS _kafka_offset, record_timestamp AS kafka_timestamp,
       record_timestamp AS _ingested_at
FROM topic_records)"""

IS_OBJECT = (
    "CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END"
)


def parsed_sql(bronze_table: str = "bronze_records") -> str:
    fields = (
        f"object ->> '$.{field}' AS {column}"
        for field, column in PAYLOAD_FIELDS.items()
    )
    return f"""
    SELECT {", ".join(fields)}, _kafka_partition, _kafka_offset, value,
           {utc_sql("_ingested_at")} AS _ingested_at,
           {utc_sql("kafka_timestamp")} AS kafka_timestamp, object IS NULL AS is_malformed
    FROM (SELECT *, CASE WHEN {IS_OBJECT} THEN value END AS object FROM {bronze_table})"""


def typed_sql(source_sql: str) -> str:
    """Return SQL that casts the numeric fields of `source_sql` and adds an `is_valid` flag."""
    measure_casts = ", ".join(f"{double_sql(name)} AS {name}" for name in MEASURES)
    valid = " AND ".join(
        f"coalesce(NOT isnan({name}::DOUBLE), false)" for name in REQUIRED_COLUMNS
    )
    return f"""
    WITH typed AS MATERIALIZED (
        SELECT * REPLACE ({measure_casts}, {amount_sql("amount")} AS amount,
                          {class_sql("class")} AS class)
        FROM ({source_sql}))
    SELECT *, {valid} AS is_valid FROM typed"""


def valid_events_sql(bronze_table: str = "bronze_records") -> str:
    return f"""
    SELECT * EXCLUDE (value, kafka_timestamp, is_malformed, is_valid)
    FROM ({typed_sql(parsed_sql(bronze_table))}) WHERE is_valid"""


IS_FIRST_OCCURRENCE = "row_number() OVER (PARTITION BY event_id ORDER BY _kafka_partition, _kafka_offset) = 1"


def deduplicated_events_sql(bronze_table: str = "bronze_records") -> str:
    return f"SELECT * FROM ({valid_events_sql(bronze_table)}) QUALIFY {IS_FIRST_OCCURRENCE}"


TIME_FEATURES = f"""
hour({EVENT_TIME})::INTEGER AS transaction_hour,
(dayofweek({EVENT_TIME}) + 1)::INTEGER AS transaction_day_of_week,
sin(transaction_hour * (2 * pi() / 24)) AS hour_sin,
cos(transaction_hour * (2 * pi() / 24)) AS hour_cos"""

AMOUNT_BIN = """CASE WHEN amount < 10 THEN 'low' WHEN amount < 100 THEN 'medium'
                     WHEN amount < 1000 THEN 'high' ELSE 'very_high' END"""

TRAILING_WINDOW = (
    "ORDER BY event_timestamp NULLS FIRST, event_id NULLS FIRST ROWS 4 PRECEDING"
)

ZSCORE = "(amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0)"


def with_features_sql(transactions_table: str) -> str:
    return f"""
    SELECT *, {TIME_FEATURES}, {AMOUNT_BIN} AS amount_bin,
           avg(amount) OVER ({TRAILING_WINDOW}) AS avg_amount_last_5,
           {ZSCORE} AS amount_zscore, {ZSCORE} > 2 AS is_high_amount
    FROM {transactions_table}"""


TOTALS = """
count(amount) AS transaction_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
count(*) FILTER (class = 1) AS fraud_count"""

TOTALS_AND_RATE = f"{TOTALS}, avg((class = 1)::INTEGER) AS fraud_rate"

ALL_HOURS = "(SELECT range::INTEGER AS transaction_hour FROM range(24))"

LATEST_SCORES = """
SELECT * FROM model_scores WHERE fraud_probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY scored_at DESC, model_version DESC) = 1"""

CURRENT_STAGES = """
SELECT * FROM model_stages
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY changed_at DESC, change_id DESC) = 1
"""

INPUT_NAMES = str(list(MODEL_INPUTS))
INPUT_VALUES = f"[{', '.join(f'{name}::DOUBLE' for name in MODEL_INPUTS)}]"


def forest_paths_sql(transactions_table: str, stage: str = "Production") -> str:
    """Return SQL for each row's decision path nodes in the forest registered in `stage`.

    Rows are identified by Kafka partition and offset.
    """
    return f"""
    WITH RECURSIVE nodes AS (
        SELECT *, fraud_weight / (legit_weight + fraud_weight) AS share FROM forest_nodes
        WHERE model_version =
            (SELECT max(model_version) FROM ({CURRENT_STAGES}) WHERE stage = '{stage}')
    ), visits AS (
        SELECT _kafka_partition, _kafka_offset, {INPUT_VALUES} AS inputs, nodes.*,
               0 AS tested, 0::DOUBLE AS credit
        FROM {transactions_table} JOIN nodes ON node_no = 0
        UNION ALL
        SELECT _kafka_partition, _kafka_offset, inputs, n.*, v.feature_no, n.share - v.share
        FROM visits v JOIN nodes n ON n.tree_no = v.tree_no
         AND n.node_no = IF(inputs[v.feature_no] <= v.threshold, v.left_no, v.right_no)
        WHERE v.feature_no > 0
    )
    SELECT * EXCLUDE (inputs) FROM visits"""


def scored_sql(transactions_table: str, stage: str = "Production") -> str:
    return f"""
    SELECT *, (fraud_probability > 0.5)::INTEGER AS fraud_label FROM {transactions_table} JOIN (
        SELECT _kafka_partition, _kafka_offset, model_version, avg(share) AS fraud_probability
        FROM ({forest_paths_sql(transactions_table, stage)}) WHERE feature_no = 0 GROUP BY ALL
    ) USING (_kafka_partition, _kafka_offset)"""
