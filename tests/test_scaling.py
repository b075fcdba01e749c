"""Test behavior that small results do not reveal: query plans, data skew and task retries."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from cardlake.ml.registry import Registry
from cardlake.operators import features
from cardlake.operators.csv_events import from_messages
from cardlake.operators.delivery import out_of_order_events
from cardlake.operators.joins import is_hot_key, prepare_lookup_table
from cardlake.operators.quality import build_score_log_report
from cardlake.operators.rings import find_fraud_rings
from cardlake.plans.gold import build_fraud_scores
from cardlake.plans.predict import compare_with_staging
from cardlake.plans.publish import publish_lines
from cardlake.plans.silver import build_silver
from cardlake.queries import publishing_sql, silver_sql
from cardlake.queries.catalog import all_queries
from cardlake.schemas import CUSTOMER_KEY, MERCHANT_KEY
from cardlake.sources.datasets import load
from cardlake.sources.tables import ParquetTable
from cardlake.sources.topic import FolderTopic
from tests.comparison import assert_matches_sql

NUM_TASKS = 12


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def skewed(cluster) -> DataFrame:
    """Return transactions in one Kafka partition; a third share a card, merchant and timestamp."""
    skewed_key_expr = "IF(id % 3 = 0, 0, hash(id) % 50000)"
    return cluster.range(NUM_TASKS * 10_000).selectExpr(
        "string(id) AS event_id",
        *(
            f"double({skewed_key_expr} % 700) AS {name}"
            for name in CUSTOMER_KEY + MERCHANT_KEY
        ),
        f"string(timestamp_seconds(1741000000 + {skewed_key_expr})) AS event_timestamp",
        "CAST(id % 97 AS DECIMAL(18, 2)) AS amount",
        "int(id % 50 = 0) AS class",
        "0 AS _kafka_partition",
        "id AS _kafka_offset",
    )


@pytest.mark.parametrize(
    ("name", "shuffles", "columns_read"),
    [
        ("payload_cast", 0, [3]),
        ("temporal_features", 0, [2]),
        ("amount_zscore", 0, [2]),
        ("stratified_split", 0, [2, 2]),
        ("alert_explanations", 0, [30]),
        ("event_dedupe", 1, [3]),
        ("rolling_amount", 1, [3]),
        ("feature_vectors", 1, [32]),
        ("approx_customers_per_merchant", 1, [6]),
    ],
)
def test_query_plan_minimizes_shuffles_and_prunes_columns(
    cluster, odd_dir, plan_of, name, shuffles, columns_read
):
    plan = plan_of(all_queries()[name](cluster, odd_dir))
    assert len(re.findall(r"\) Exchange", plan)) == shuffles
    assert (
        list(map(int, re.findall(r"Scan parquet\s+Output \[(\d+)]", plan)))
        == columns_read
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )
    assert plan.count("from_json") <= 1


def test_scoring_uses_one_arrow_eval_regardless_of_models_and_filters(
    cluster, odd_dir, plan_of
):
    registry = Registry(cluster, odd_dir)
    transactions_df = load(cluster, odd_dir, "card_transactions")
    flagged_df = registry.load().predict(transactions_df).filter("fraud_label = 1")
    for scored_df in (flagged_df, compare_with_staging(transactions_df, registry)):
        assert plan_of(scored_df).count(") ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "operator",
    [
        features.with_trailing_mean,
        lambda df: features.with_trailing_mean(df, partition_by=CUSTOMER_KEY),
        features.zscores_as_of,
        features.customer_velocity,
        features.merchant_fraud_history,
        out_of_order_events,
    ],
)
def test_window_operators_keep_partitions_below_twice_the_mean_size(skewed, operator):
    result_df = operator(skewed)
    # The hash keeps Spark from pruning the window away.
    partition_stats_df = result_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*result_df.columns))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert max(sizes) < 2 * sum(sizes) / NUM_TASKS


def test_lookup_table_is_broadcast_only_when_small(cluster, plan_of):
    def get_join_plan(num_rows: int) -> str:
        lookup_df = cluster.range(num_rows).selectExpr("id", "xxhash64(id) AS value")
        return plan_of(cluster.range(10).join(prepare_lookup_table(lookup_df), "id"))

    assert "BroadcastHashJoin" in get_join_plan(1000)
    assert "Broadcast" not in get_join_plan(1_000_000)


@pytest.mark.parametrize(
    "bulk",
    [
        "repeat('x', 80000)",
        "struct(array_repeat(0L, 10000) AS `a.b`)",
        "map(1, array(binary(repeat('x', 80000)), NULL))",
    ],
)
def test_lookup_table_is_not_broadcast_when_uncompressed_size_is_large(
    spark, plan_of, bulk
):
    def get_join_plan(num_rows: int) -> str:
        lookup_df = spark.range(num_rows).selectExpr(
            "id", f"IF(id > 0, {bulk}, NULL) AS value"
        )
        return plan_of(
            spark.range(10).join(prepare_lookup_table(lookup_df), "id", "left")
        )

    assert "BroadcastHashJoin" in get_join_plan(
        0
    ) and "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(1000)


def test_single_large_fraud_ring_is_distributed_without_broadcast(large_session):
    fraud_df = large_session.range(6000).selectExpr(
        "string(id) AS event_id",
        *(f"double(id) AS {name}" for name in CUSTOMER_KEY),
        *(f"0D AS {name}" for name in MERCHANT_KEY),
        "CAST(1 AS DECIMAL(18, 2)) AS amount",
        "1 AS class",
    )
    rows = find_fraud_rings(fraud_df).withColumn("task", spark_partition_id()).collect()
    assert {row.ring_id for row in rows} == {"0"}
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_gold_shuffles_wide_rows_once(cluster, odd_dir, plan_of):
    tables = (
        load(cluster, odd_dir, name) for name in ("card_transactions", "model_scores")
    )
    widths = re.findall(
        r"\) Exchange\s+Input \[(\d+)]", plan_of(build_fraud_scores(*tables))
    )
    assert sum(int(width) > 30 for width in widths) == 1


def create_score_log_df(session, event_id_expr: str) -> DataFrame:
    """Create a score log for one model version with a distinct timestamp per row."""
    return session.range(30_000).selectExpr(
        f"{event_id_expr} AS event_id",
        "0.5D AS fraud_probability",
        "0 AS fraud_label",
        "0L AS model_version",
        "timestamp_seconds(id) AS scored_at",
    )


def test_score_log_report_shuffles_each_table_once(cluster, skewed, plan_of):
    plan = plan_of(
        build_score_log_report(create_score_log_df(cluster, "string(id DIV 2)"), skewed)
    )
    # The third shuffle contains only the per-version aggregates.
    assert len(re.findall(r"\) Exchange", plan)) == 3
    assert "Broadcast" not in plan


@pytest.mark.parametrize(("hot", "orphans"), [("'0'", 0), ("NULL", 10_000)])
def test_score_log_report_aggregates_hot_keys_separately(
    cluster, skewed, plan_of, hot, orphans
):
    scores_df = create_score_log_df(cluster, f"IF(id % 3 = 0, {hot}, string(id))")
    non_hot_df = scores_df.filter(~is_hot_key(scores_df, "event_id"))
    assert non_hot_df.filter(f"event_id <=> {hot}").isEmpty()
    assert non_hot_df.count() > 19_000
    report_df = build_score_log_report(scores_df, skewed)
    assert "partial_count(distinct scored_at" in plan_of(report_df)
    assert report_df.collect() == [(0, 30_000, 20_001, 0, 0, 0, orphans, not orphans)]


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits its output."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    return df.repartition(3).mapInArrow(emit_then_fail, df.schema)


def test_retried_tasks_publish_every_line_once(spark, odd_dir, tmp_path):
    topic = FolderTopic(str(tmp_path))
    published_count = publish_lines(
        fail_first_task_attempt(load(spark, odd_dir, "csv_lines")), topic
    )
    events_df = from_messages(topic.read(spark))
    assert_matches_sql(
        events_df.drop("event_id", "event_timestamp"), publishing_sql.CSV_ROWS, odd_dir
    )
    assert events_df.select("event_id").distinct().count() == published_count


def test_retried_tasks_build_identical_silver_table(spark, odd_dir, tmp_path):
    silver = ParquetTable(spark, str(tmp_path))
    build_silver(
        fail_first_task_attempt(load(spark, odd_dir, "bronze_records")), silver
    )
    assert_matches_sql(silver.read(), silver_sql.SILVER_TABLE, odd_dir)
