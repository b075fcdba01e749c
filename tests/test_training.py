"""Tests for data splits and training jobs, using holdout evaluation and exact round trips."""

import math
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.ml.forest import StoredForest, compute_feature_importance
from cardlake.ml.history import get_latest_metrics
from cardlake.ml.registry import PRODUCTION, Registry
from cardlake.ml.sampling import with_fold, with_split
from cardlake.ml.training import (
    BoostingRecipe,
    ForestRecipe,
    _dealt_evenly,
    compute_class_balance,
    fit,
    prepared,
)
from cardlake.plans import train
from cardlake.queries import training
from cardlake.schemas import MEASURES
from cardlake.sources.datasets import load
from tests.builders import at, make_bronze_df, make_df, payload, transaction
from tests.result_columns import assert_result_schema


def pairwise_roc_auc(rows) -> float:
    """Return the fraction of (fraud, non-fraud) pairs ranked correctly, counting ties as half."""
    fraud_scores = np.array(
        [[row.fraud_probability] for row in rows if row["class"] == 1]
    )
    non_fraud_scores = np.array(
        [row.fraud_probability for row in rows if row["class"] != 1]
    )
    return np.mean(np.sign(fraud_scores - non_fraud_scores) + 1) / 2


def collect_query_result(spark, query, data_dir: str) -> list:
    result_df = query(spark, data_dir)
    assert_result_schema(result_df, query.__name__)
    return result_df.collect()


def collect_scores(model, transactions) -> dict[str, float]:
    return dict(
        model.score(transactions).select("event_id", "fraud_probability").collect()
    )


def generate_separable_rows(count: int) -> list[dict]:
    """Generate three weeks of transactions where frauds have a higher mean for every measure."""
    rng = Random(4)
    return [
        transaction(
            f"s{i}",
            label=int(i % 4 == 0),
            event_timestamp=at(days=i % 21).isoformat(),
            **{name: rng.gauss(3 * (i % 4 == 0), 1) for name in MEASURES},
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def transactions(spark, sample_dir):
    return load(spark, sample_dir, "card_transactions")


@pytest.fixture(scope="module")
def trained(spark, transactions, tmp_path_factory):
    registry = Registry(spark, str(tmp_path_factory.mktemp("registry")))
    result = train.train_and_register(transactions, registry, stage=PRODUCTION)
    return registry, result.scored.collect()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_stratified_split_has_exact_class_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = (
        load(spark, data_dir, "card_transactions").groupBy("class").count().collect()
    )
    actual = Counter(
        row[1:]
        for row in collect_query_result(spark, training.stratified_split, data_dir)
    )
    expected = Counter({(label, "train"): n * 4 // 5 for label, n in counts})
    assert actual == expected + Counter(
        {(label, "test"): n - n * 4 // 5 for label, n in counts}
    )


def test_split_depends_only_on_ids_and_seed(transactions, monkeypatch):
    def get_holdout_ids(df, **options) -> set[str]:
        holdout_df = with_split(df, **options).filter("split = 'test'")
        return {row.event_id for row in holdout_df.collect()}

    baseline = get_holdout_ids(transactions)
    assert get_holdout_ids(transactions.repartition(7, "v1")) == baseline
    assert (
        0.15
        < len(get_holdout_ids(transactions, seed=1) & baseline) / len(baseline)
        < 0.25
    )
    monkeypatch.setattr("cardlake.operators.selection.MAX_SORTED_ROWS", 1)
    assert get_holdout_ids(transactions) == baseline


def test_fold_sizes_are_balanced_per_class(transactions):
    counts = with_fold(transactions, 3).groupBy("class", "fold").count().collect()
    for label in (0, 1):
        sizes = [size for row_label, _, size in counts if row_label == label]
        assert len(sizes) == 3
        assert max(sizes) - min(sizes) <= 1


def test_rejects_invalid_split_parameters(transactions):
    with pytest.raises(ValueError):
        with_split(transactions, Fraction(1))
    with pytest.raises(ValueError):
        with_fold(transactions, 1)


def test_forest_detects_holdout_fraud_and_logs_metrics(spark, trained):
    registry, scored_rows = trained
    holdout_rows = [row for row in scored_rows if row.split == "test"]
    confusion = Counter((row["class"], row.fraud_label) for row in holdout_rows)
    (metrics,) = get_latest_metrics(registry.read("run_metrics")).collect()
    assert pairwise_roc_auc(holdout_rows) >= 0.75
    assert metrics.roc_auc == pytest.approx(pairwise_roc_auc(holdout_rows))
    assert metrics.recall == pytest.approx(
        confusion[1, 1] / (confusion[1, 1] + confusion[1, 0])
    )
    matrix_df = spark.read.parquet(
        registry.artifact_path(metrics.run_id, "confusion_matrix")
    )
    assert (
        Counter({row[:2]: row.transaction_count for row in matrix_df.collect()})
        == confusion
    )


def test_stored_forest_matches_fitted_model(spark, trained, transactions):
    registry, scored_rows = trained
    run_id = registry.read("training_runs").first().run_id
    expected = pytest.approx(
        {row.event_id: row.fraud_probability for row in scored_rows}, abs=1e-12
    )
    assert collect_scores(registry.load().model, transactions) == expected
    assert collect_scores(registry.saved_model(run_id), transactions) == expected
    logged = spark.read.parquet(
        registry.artifact_path(run_id, "feature_importance")
    ).collect()
    computed = (
        compute_feature_importance(registry.read("forest_nodes"))
        .drop("model_version")
        .collect()
    )
    assert dict(computed) == pytest.approx(dict(logged))


def test_class_weights_are_balanced(trained):
    roots_df = trained[0].read("forest_nodes").filter("node_no = 0")
    ratio = roots_df.select(F.sum("fraud_weight") / F.sum("legit_weight")).first()[0]
    assert ratio == pytest.approx(1, abs=0.1)


def test_splitting_forest_into_groups_preserves_scores_and_explanations(
    trained, transactions
):
    nodes_df = trained[0].read("forest_nodes")
    baseline = StoredForest.from_nodes(nodes_df)
    grouped = StoredForest.from_nodes(nodes_df, 300)
    assert collect_scores(grouped, transactions) == collect_scores(
        baseline, transactions
    )
    explanations = [
        sorted(model.explain_alerts(transactions).collect())
        for model in (baseline, grouped)
    ]
    assert explanations[0] == explanations[1] != []


def test_model_is_independent_of_parallelism_and_partitioning(
    transactions, monkeypatch
):
    def fit_and_score(cores: int) -> dict[str, float]:
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", cores)
        model = fit(
            ForestRecipe(3, 3),
            transactions.repartition(cores),
            compute_class_balance(transactions),
        )
        return collect_scores(model, transactions)

    assert fit_and_score(1) == fit_and_score(8)


def test_scores_all_edge_case_rows(spark, odd_dir):
    scored_rows = collect_query_result(spark, training.train_forest, odd_dir)
    assert len(scored_rows) == load(spark, odd_dir, "card_transactions").count()
    assert all(0 <= row.fraud_probability <= 1 for row in scored_rows)
    assert all(row.fraud_label == (row.fraud_probability > 0.5) for row in scored_rows)


def test_training_handles_infinite_feature_values(spark, tmp_path):
    rows = [
        row | dict.fromkeys(MEASURES, math.inf if row["class"] else -math.inf)
        for row in generate_separable_rows(400)
    ]
    transactions = make_df(spark, "card_transactions", rows)
    registry = Registry(spark, str(tmp_path))
    result = train.train_and_register(
        transactions, registry, [ForestRecipe(3, 2)], PRODUCTION
    )
    assert pairwise_roc_auc(result.scored.collect()) == 1
    assert pairwise_roc_auc(registry.load().predict(transactions).collect()) == 1


def test_tuning_handles_three_rows_per_class(spark, tmp_path):
    rows = [transaction(str(i), label=i % 2) for i in range(6)]
    trials_df = train.tune_depth(
        make_df(spark, "card_transactions", rows), Registry(spark, tmp_path)
    )
    assert trials_df.select("mean_auc", "is_best").collect() == [
        (0.5, d == 4) for d in (4, 6, 8)
    ]


def test_backtest_handles_boundary_timestamps(spark):
    timestamps = ["0001-01-01T00:00:00+01:00"] * 2 + [
        "0001-01-01T00:00:00Z",
        "9999-12-31T23:59:59Z",
    ]
    rows = [
        transaction(str(i), label=i % 2, event_timestamp=ts)
        for i, ts in enumerate(timestamps)
    ]
    scored_df = train.backtest_weekly(make_df(spark, "card_transactions", rows))
    assert sorted(scored_df.select("event_id", "train_rows").collect()) == [
        ("2", 2),
        ("3", 3),
    ]


def test_model_comparison_flags_highest_auc_as_best(spark, large_dir):
    rows = collect_query_result(spark, training.train_boosted_comparison, large_dir)
    worse, better = sorted(rows, key=lambda row: row.roc_auc)
    assert {row.algorithm for row in rows} == {"random_forest", "boosted_trees"}
    assert (worse.is_best, better.is_best) == (False, True)
    assert worse.roc_auc >= 0.9
    assert {row.train_rows + row.test_rows for row in rows} == {50_000}


def test_registry_serves_forest_trained_on_silver_features(spark, large_dir):
    scored_rows = collect_query_result(
        spark, training.silver_train_and_serve, large_dir
    )
    assert {(len(row.features), row.model_version) for row in scored_rows} == {(37, 1)}
    assert pairwise_roc_auc([row for row in scored_rows if row.split == "test"]) >= 0.85


def test_boosted_trees_can_serve_as_production_model(spark, tmp_path):
    df = make_df(spark, "card_transactions", generate_separable_rows(400))
    registry = Registry(spark, str(tmp_path))
    train.train_and_register(df, registry, [BoostingRecipe(num_trees=2)], PRODUCTION)
    assert pairwise_roc_auc(registry.load().predict(df).collect()) > 0.9


def test_tuning_fits_and_logs_every_trial(spark, transactions, tmp_path, monkeypatch):
    def fit_spy(config, *args):
        fitted_depths.append(config.max_depth)
        return fit(config, *args)

    registry = Registry(spark, str(tmp_path))
    fitted_depths = []
    monkeypatch.setattr(train, "fit", fit_spy)
    rows = train.tune_depth(transactions, registry).collect()
    assert Counter(fitted_depths) == {4: 3, 6: 3, 8: 3}
    (best,) = [row for row in rows if row.is_best]
    assert [row[:3] for row in rows] == [
        (d, *compute_class_balance(transactions)) for d in (4, 6, 8)
    ]
    assert best.mean_auc == max(row.mean_auc for row in rows) >= 0.8
    assert registry.read("training_runs").count() == 9


def test_tuning_shuffles_once_per_fold_and_matches_independent_fits(
    spark, tmp_path, monkeypatch
):
    def repartition_spy(input_df, inputs, row_count):
        shuffle_row_counts.append(row_count)
        return _dealt_evenly(input_df, inputs, row_count)

    def compute_fold_auc(depth: int, fold: int) -> float:
        train_df = folds_df.filter(f"fold != {fold}")
        forest = fit(ForestRecipe(3, depth), train_df, compute_class_balance(train_df))
        return pairwise_roc_auc(
            forest.score(folds_df.filter(f"fold = {fold}")).collect()
        )

    # Add synthetic label noise: mark every fifth row as fraud so each trial gets a distinct AUC.
    noisy_rows = [
        row if i % 5 else row | {"class": 1}
        for i, row in enumerate(generate_separable_rows(600))
    ]
    df = make_df(spark, "card_transactions", noisy_rows)
    shuffle_row_counts = []
    monkeypatch.setattr("cardlake.ml.training._dealt_evenly", repartition_spy)
    trials_df = train.tune_depth(
        df, Registry(spark, str(tmp_path)), (1, 4), 2, ForestRecipe(3)
    )
    assert shuffle_row_counts == [300, 300]

    folds_df = with_fold(df, 2)
    assert [
        list(row)
        for row in trials_df.select("max_depth", "min_auc", "max_auc").collect()
    ] == [
        pytest.approx(
            [depth, *sorted(compute_fold_auc(depth, fold) for fold in (0, 1))],
            abs=1e-12,
        )
        for depth in (1, 4)
    ]


def test_fits_run_sequentially_above_cache_limit(spark, tmp_path, monkeypatch):
    def fit_spy(*args):
        fit_events.append("start")
        model = fit(*args)
        fit_events.append("end")
        return model

    df = make_df(spark, "card_transactions", generate_separable_rows(420))
    fit_events = []
    monkeypatch.setattr(train, "fit", fit_spy)
    monkeypatch.setattr(train, "CACHED_ROWS_PER_CORE", 1)
    train.tune_depth(df, Registry(spark, str(tmp_path)), (1, 2), 2, ForestRecipe(2))
    train.backtest_weekly(df, ForestRecipe(2, 1))
    assert fit_events == ["start", "end"] * 6


def test_prepared_data_rejects_mismatched_features_and_unpersists_on_exit(spark):
    df = make_df(spark, "card_transactions", generate_separable_rows(40))
    balance = compute_class_balance(df)
    with pytest.raises(ValueError, match="other inputs"), prepared(
        df, ["v1"], balance
    ) as cached:
        assert cached.rows.storageLevel.useDisk
        fit(ForestRecipe(inputs=["v2"]), cached, balance)
    assert not cached.rows.storageLevel.useDisk


def test_backtest_trains_only_on_prior_weeks(spark):
    def run_backtest(rows: list[dict]) -> list:
        scored_df = train.backtest_weekly(
            make_df(spark, "card_transactions", rows), ForestRecipe(5, 2)
        )
        return sorted(scored_df.collect())

    rows = generate_separable_rows(420)
    scored_rows = run_backtest(rows)
    assert Counter(
        (row.week_start.day, row.train_rows, row.train_frauds) for row in scored_rows
    ) == {
        (10, 140, 35): 140,
        (17, 280, 70): 140,
    }
    assert pairwise_roc_auc(scored_rows) > 0.9

    last_week = at(days=14).isoformat()
    relabeled = [
        row | {"class": 1} if row["event_timestamp"] >= last_week else row
        for row in rows
    ]
    assert [row[-1] for row in run_backtest(relabeled)] == [
        row[-1] for row in scored_rows
    ]


def test_backtest_detects_fraud_in_sample_data(spark, sample_dir):
    assert (
        pairwise_roc_auc(
            collect_query_result(spark, training.backtest_forest, sample_dir)
        )
        >= 0.75
    )


def test_retrained_forest_detects_fraud_in_new_events(spark, sample_dir):
    (result,) = collect_query_result(spark, training.retrain_and_promote, sample_dir)
    assert result.train_rows == 5000
    assert result.candidate_auc >= 0.8
    assert result.promoted == (result.candidate_auc > result.production_auc)


def test_promotes_candidate_only_if_strictly_better(spark, odd_dir, tmp_path):
    registry = Registry(spark, odd_dir).copy_to(str(tmp_path))
    history_df = make_df(spark, "card_transactions", generate_separable_rows(400))
    fraud_features = {name.upper(): "3" for name in MEASURES}
    payloads = [
        payload("fraud", Class="1", **fraud_features),
        payload("other", V7="3", Amount="50"),
    ]
    bronze_df = make_bronze_df(spark, [*payloads, payload("s0"), payload(None)])

    def evaluate_candidate() -> tuple:
        return train.challenge_production(
            history_df, bronze_df, registry, ForestRecipe(9, 2)
        ).first()

    assert evaluate_candidate() == (2, 400, 2, 1, 0.0, 1.0, True)
    assert evaluate_candidate() == (5, 400, 2, 1, 1.0, 1.0, False)
    assert registry.load().number == 5
    assert registry.load("None").number == 6


@pytest.mark.parametrize(
    "query",
    [
        training.train_forest,
        training.train_boosted_comparison,
        training.tune_forest,
        training.backtest_forest,
        training.retrain_and_promote,
        training.silver_train_and_serve,
    ],
    ids=lambda query: query.__name__,
)
def test_returns_empty_result_without_both_classes(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
