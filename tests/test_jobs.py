"""Test validation, idempotency and failure recovery in the batch jobs."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, udf, when

from cardlake.errors import DataValidationError, NoModel, NotEnoughData
from cardlake.ml.registry import Registry
from cardlake.operators import quality
from cardlake.operators.dashboard import get_latest_transactions
from cardlake.operators.features import with_trailing_mean
from cardlake.operators.payload import clean_events
from cardlake.plans import predict, silver
from cardlake.plans.bronze import compact_by_date
from cardlake.plans.gold import (
    FRAUD_SCORES,
    Gold,
    add_to_customer_totals,
    build_fraud_scores,
    initialize_customer_totals,
)
from cardlake.plans.refresh import refresh, build_refresh_report
from cardlake.queries import gold_sql, scoring_sql, silver_sql
from cardlake.sources.datasets import load
from cardlake.sources.tables import ParquetTable
from tests.builders import START, make_bronze_df, make_df, payload, transaction
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: ParquetTable(spark, str(tmp_path / name))


@pytest.fixture
def bronze(spark, odd_dir):
    return load(spark, odd_dir, "bronze_records")


@pytest.fixture
def history(spark, odd_dir):
    return load(spark, odd_dir, "card_transactions")


@pytest.fixture
def scores(spark, odd_dir):
    return load(spark, odd_dir, "model_scores")


def inject_transient_failures(target: object, method_name: str, times: int) -> None:
    """Make a method fail `times` times, as it would while its storage is out of reach."""
    original_method = getattr(target, method_name)
    failures = iter([OSError("storage is out of reach")] * times)

    def flaky_method(*args, **kwargs):
        if failure := next(failures, None):
            raise failure
        return original_method(*args, **kwargs)

    setattr(target, method_name, flaky_method)


def read_notices(tmp_path) -> list[dict]:
    return [
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("gold/notices/*.json"))
    ]


def test_silver_is_unchanged_by_failed_run_and_rerun(table, bronze, odd_dir):
    silver.build_silver(bronze, table("silver"))
    with pytest.raises(PySparkException):
        failing_expr = when(col("_kafka_offset") > 99, raise_error("lost")).otherwise(
            bronze.value
        )
        silver.build_silver(bronze.withColumn("value", failing_expr), table("silver"))
    assert_matches_sql(table("silver").read(), silver_sql.SILVER_TABLE, odd_dir)
    initial_rows = set(table("silver").read().collect())
    silver.build_silver(bronze.repartition(5), table("silver"))
    assert set(table("silver").read().collect()) == initial_rows


def test_merge_bronze_is_idempotent(table, history, bronze, odd_dir):
    silver.initialize_transactions(history, table("typed"))
    for _ in range(2):
        silver.merge_bronze(bronze, table("typed"))
    assert_matches_sql(table("typed").read(), silver_sql.MERGED_TRANSACTIONS, odd_dir)


@pytest.mark.parametrize("arriving", ["_kafka_offset < 4", "true"], ids=["few", "many"])
def test_upserted_trailing_means_match_full_recomputation(
    table, history, bronze, arriving
):
    bronze = bronze.filter(arriving)
    silver.initialize_trailing_means(history, table("means"))
    silver.upsert_trailing_means(history, bronze, table("means"))
    new_events_df = (
        clean_events(bronze).dropna(subset="event_id").join(history, "event_id", "anti")
    )
    recomputed_df = with_trailing_mean(history.unionByName(new_events_df))
    expected = collect_rows(recomputed_df.select("event_id", "avg_amount_last_5"))
    assert_same_rows(collect_rows(table("means").read()), expected)


def test_compaction_rewrites_only_target_date_partition(table, bronze):
    compact_by_date(bronze.repartition(8), table("archive"))
    files_before = set(table("archive").read().inputFiles())
    compact_by_date(bronze, table("archive"), only=date(2025, 3, 4))
    (replaced_file,) = files_before - set(table("archive").read().inputFiles())
    assert "/ingest_date=2025-03-04/" in replaced_file
    assert_same_rows(
        collect_rows(table("archive").read().drop("ingest_date")), collect_rows(bronze)
    )


def test_customer_totals_recover_after_failed_merge(table, history, bronze, odd_dir):
    customers = table("customers")
    ledger = table("ledger")
    initialize_customer_totals(history, customers)
    inject_transient_failures(customers, "merge", times=1)
    with pytest.raises(OSError):
        add_to_customer_totals(history, bronze, customers, ledger)
    for _ in range(2):
        add_to_customer_totals(history, bronze, customers, ledger)
    totals_df = customers.read().drop("delivery_no")
    assert_matches_sql(totals_df, gold_sql.MERGED_CUSTOMER_TOTALS, odd_dir)


def test_prediction_upsert_is_idempotent_and_order_independent(table, scores, odd_dir):
    for versions in ([3, 9], [1], [2], [1]):
        predict.upsert_predictions(
            scores.filter(scores.model_version.isin(versions)), table("now")
        )
    assert_matches_sql(table("now").read(), scoring_sql.CURRENT_PREDICTIONS, odd_dir)


def test_rescoring_adds_no_rows(spark, table, history, scores, odd_dir):
    registry = Registry(spark, odd_dir)
    table("log").overwrite(scores)
    assert not predict.predict_missing(history, registry, table("log")).isEmpty()
    assert predict.predict_missing(history, registry, table("log")).isEmpty()
    for _ in range(2):
        assert predict.predict_all(history, registry, table("predictions")).number == 2
    assert table("predictions").read().count() == history.count()


def test_scoring_writes_nothing_without_production_model(
    spark, table, history, empty_dir
):
    with pytest.raises(NoModel):
        predict.predict_all(history, Registry(spark, empty_dir), table("predictions"))
    assert not table("predictions").exists()


def test_score_join_is_null_safe(spark):
    transactions_df = make_df(
        spark, "card_transactions", [transaction(None), transaction("")]
    )
    scores_df = make_df(
        spark, "model_scores", [(None, 0.9, 1, 1, START), ("", 0.1, 0, 1, START)]
    )
    for scored_df in (
        build_fraud_scores(transactions_df, scores_df),
        get_latest_transactions(transactions_df, scores_df),
    ):
        assert dict(scored_df.select("event_id", "fraud_label").collect()) == {
            None: 1,
            "": 0,
        }


def test_gold_rejects_probability_above_one(spark, tmp_path):
    gold = Gold(spark, str(tmp_path))
    with pytest.raises(DataValidationError):
        gold.write_fraud_scores(
            make_df(spark, "model_scores", [("a", 1.5, 1, 1, START)])
        )
    assert not gold.table(FRAUD_SCORES).exists()


def test_failed_quality_checks_raise_validation_error(spark, history):
    quality.require_passed(
        quality.build_bronze_report(make_bronze_df(spark, ["", payload()])), "Bronze"
    )
    with pytest.raises(DataValidationError, match="Bronze"):
        quality.require_passed(
            quality.build_bronze_report(make_bronze_df(spark, [""])), "Bronze"
        )
    with pytest.raises(DataValidationError, match="hour_sin"):
        quality.build_silver_report(history)


@pytest.fixture
def run_refresh(spark, tmp_path, table, odd_dir):
    def run(bronze, predictions=None):
        gold = Gold(spark, str(tmp_path / "gold"))
        registry = Registry(spark, odd_dir)
        predictions = predictions or table("predictions")
        version = refresh(bronze, table("silver"), registry, predictions, gold, pause=0)
        return build_refresh_report(gold, version)

    return run


def test_refresh_retries_failed_step_three_times(
    run_refresh, table, bronze, tmp_path, odd_dir
):
    predictions = table("predictions")
    inject_transient_failures(predictions, "overwrite", times=4 + 3)
    with pytest.raises(OSError):
        run_refresh(bronze, predictions)
    assert_matches_sql(
        run_refresh(bronze, predictions), gold_sql.REFRESHED_HOURS, odd_dir
    )
    failure, success = read_notices(tmp_path)
    assert (failure["status"], failure["step"]) == ("failure", "inference")
    assert (success["status"], success["model_version"]) == ("success", 2)


def test_refresh_scores_each_row_once(spark, run_refresh, table, bronze, monkeypatch):
    scored_row_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def counting_model() -> float:
        scored_row_count.add(1)
        return 0.5

    def score(_, df):
        return df.withColumn("fraud_probability", counting_model())

    monkeypatch.setattr("cardlake.ml.forest.StoredForest.score", score)
    run_refresh(bronze).collect()
    assert scored_row_count.value == table("silver").read().count()


def test_refresh_writes_no_tables_without_valid_rows(spark, run_refresh, tmp_path):
    with pytest.raises(NotEnoughData):
        run_refresh(make_bronze_df(spark, [None, payload(Amount="")]))
    assert [notice["step"] for notice in read_notices(tmp_path)] == ["check"]
    assert not list(tmp_path.rglob("*.parquet"))
