"""Fit, evaluate, log and register models. Jobs raise `NotEnoughData` if a class is missing."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial, reduce
from itertools import product
from operator import call
from statistics import mean
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, count, count_if, posexplode, unix_date

from cardlake.errors import NotEnoughData
from cardlake.functions.times import parse_event_time, utc_week_start
from cardlake.functions.transactions import fraud_label, is_fraud
from cardlake.ml.history import METRICS
from cardlake.ml.metrics import build_confusion_matrix, compute_model_metrics
from cardlake.ml.registry import NO_STAGE, PRODUCTION, Model, Registry, Run, new_run_ids
from cardlake.ml.sampling import with_fold, with_split
from cardlake.ml.training import (
    ClassBalance,
    FittedModel,
    ForestRecipe,
    ModelConfig,
    compute_class_balance,
    fit,
    get_hyperparameters,
    prepared,
    compute_training_balance,
)
from cardlake.operators.joins import filter_new_events
from cardlake.operators.payload import clean_events
from cardlake.schemas import REQUIRED_COLUMNS
from cardlake.session import run_in_parallel
from cardlake.sources.datasets import create_small_df
from cardlake.sources.scratch import materialize, staged

TUNED_DEPTHS = (4, 6, 8)

# Each concurrent fit caches its training data, at roughly 300 to 400 bytes per row.
MAX_PARALLEL_FITS = 2
CACHED_ROWS_PER_CORE = 1_000_000

COMPARISON_SCHEMA = (
    "algorithm string, train_rows bigint, test_rows bigint, test_frauds bigint, "
    "flagged_count bigint, caught_count bigint, precision double, recall double, f1 double, "
    "roc_auc double, is_best boolean"
)
TUNING_SCHEMA = (
    "max_depth int, tested_rows bigint, tested_frauds bigint, min_auc double, mean_auc double, "
    "max_auc double, is_best boolean"
)
CHALLENGE_SCHEMA = (
    "production_version bigint, train_rows bigint, test_rows bigint, test_frauds bigint, "
    "production_auc double, candidate_auc double, promoted boolean"
)

_COUNT_COLUMNS = ("scored_count", "fraud_count", "flagged_count", "caught_count")


def _choose_fit_parallelism(spark: SparkSession, rows: int) -> int:
    """Return the number of models to fit concurrently.

    Small fits run in parallel to use idle cores; large ones run serially to avoid memory contention.
    """
    max_cached_rows = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return MAX_PARALLEL_FITS if MAX_PARALLEL_FITS * rows <= max_cached_rows else 1


def _fit_all(
    configs: Sequence[ModelConfig], train: DataFrame, balance: ClassBalance
) -> list[FittedModel]:
    """Fit one model per config. Configs with the same inputs share the prepared training data."""
    spark = train.sparkSession
    with ExitStack() as stack:
        prepared_by_inputs = {
            inputs: stack.enter_context(prepared(train, inputs, balance))
            for inputs in {tuple(config.inputs) for config in configs}
        }

        def fit_model(config: ModelConfig) -> FittedModel:
            return fit(config, prepared_by_inputs[tuple(config.inputs)], balance)

        return run_in_parallel(
            spark, fit_model, configs, _choose_fit_parallelism(spark, balance.rows)
        )


def _score_trials(
    test: DataFrame, models: Sequence[Model], first_trial: int = 0
) -> DataFrame:
    """Score `test` with all models in a single pass, identifying each model by `trial` number."""
    score_columns = [f"_score_{index}" for index in range(len(models))]
    for model, score_column in zip(models, score_columns):
        test = model.score(test, score_column)
    scores = test.select(
        "*", posexplode(array(*score_columns)).alias("trial", "fraud_probability")
    )
    return scores.withColumn("trial", col("trial") + first_trial).drop(*score_columns)


def _evaluate(trial_scores: DataFrame) -> list[Row]:
    """Return the counts and `METRICS` for each trial, sorted by trial number."""
    results = compute_model_metrics(
        trial_scores.withColumn("fraud_label", fraud_label()), ["trial"]
    )
    return sorted(results.collect(), key=lambda row: row.trial)


def _build_run(
    run_id: int, config: ModelConfig, result: Row, extra: Mapping[str, object]
) -> Run:
    metrics = {name: result[name] for name in METRICS}
    return Run(
        run_id, config.algorithm, {**get_hyperparameters(config), **extra}, metrics
    )


def _save(registry: Registry, run: Run, model: FittedModel, result: Row) -> None:
    """Save a run's model, confusion matrix and feature importances."""
    spark = registry.spark
    counts = create_small_df(
        spark,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        [[result[n] for n in _COUNT_COLUMNS]],
    )
    importance = create_small_df(
        spark, "feature string, importance double", model.importances()
    )
    artifact_path = partial(registry.artifact_path, run.run_id)
    writes = [
        partial(registry.save_model, run, model),
        partial(
            build_confusion_matrix(counts, []).write.parquet,
            artifact_path("confusion_matrix"),
        ),
        partial(importance.write.parquet, artifact_path("feature_importance")),
    ]
    run_in_parallel(spark, call, writes)


class TrainingResult(NamedTuple):
    """Output of `train_and_register`: the best model's version and scores, and a model comparison."""

    model_version: int
    scored: DataFrame
    comparison: DataFrame


def train_and_register(
    transactions: DataFrame,
    registry: Registry,
    configs: Sequence[ModelConfig] = (ForestRecipe(),),
    stage: str = NO_STAGE,
) -> TrainingResult:
    """Fit each config on the same stratified split, log and save all models, and register the best.

    The best model has the highest ROC AUC on the test set; ties go to the earlier config.
    """
    spark = transactions.sparkSession
    run_ids = new_run_ids(len(configs))
    split = with_split(transactions)
    balance = compute_training_balance(transactions)
    models = _fit_all(configs, split.filter("split = 'train'"), balance)
    output_columns = ("event_id", "class", "split", "trial", "fraud_probability")
    scores = materialize(_score_trials(split, models).select(*output_columns))
    results = _evaluate(scores.filter("split = 'test'"))

    runs = [
        _build_run(*trial, {"train_rows": balance.rows})
        for trial in zip(run_ids, configs, results)
    ]
    run_in_parallel(
        spark, lambda trial: _save(registry, *trial), zip(runs, models, results)
    )
    registry.log_runs(runs)
    best_trial = max(results, key=lambda result: result.roc_auc).trial
    version = registry.register(run_ids[best_trial], stage)

    comparison = [
        (
            run.algorithm,
            balance.rows,
            *(row[n] for n in (*_COUNT_COLUMNS, *METRICS)),
            row.trial == best_trial,
        )
        for run, row in zip(runs, results)
    ]
    scored = (
        scores.filter(f"trial = {best_trial}")
        .drop("trial")
        .withColumn("fraud_label", fraud_label())
    )
    return TrainingResult(
        version, scored, create_small_df(spark, COMPARISON_SCHEMA, comparison)
    )


def _compute_class_balances(rows: DataFrame, key: str) -> dict[int, ClassBalance]:
    """Return the class balance for each value of `key` (fold or week), in ascending key order."""
    counts = rows.groupBy(key).agg(count("*"), count_if(is_fraud())).collect()
    return {value: ClassBalance(*balance) for value, *balance in sorted(counts)}


def _sum_balances(balances: Sequence[ClassBalance]) -> ClassBalance:
    return ClassBalance(sum(b.rows for b in balances), sum(b.frauds for b in balances))


def tune_depth(
    transactions: DataFrame,
    registry: Registry,
    depths: Sequence[int] = TUNED_DEPTHS,
    num_folds: int = 3,
    config: ForestRecipe = ForestRecipe(num_trees=20),
) -> DataFrame:
    """Cross-validate a random forest at each depth and log every trial; ties go to the lowest depth."""
    spark = transactions.sparkSession
    # Start each fold's slowest (deepest) fit first so that the faster fits overlap with it.
    depths = sorted(set(depths), reverse=True)
    trials = list(product(range(num_folds), depths))
    run_ids = new_run_ids(len(trials))
    cv_data = with_fold(transactions.select("event_id", *REQUIRED_COLUMNS), num_folds)
    balances = _compute_class_balances(cv_data, "fold")
    total_balance = _sum_balances(list(balances.values()))
    if total_balance.smaller_class < num_folds:
        raise NotEnoughData("every fold needs both frauds and other transactions")

    def fit_excluding_fold(fold: int) -> list[FittedModel]:
        balance = _sum_balances(
            [b for other_fold, b in balances.items() if other_fold != fold]
        )
        configs = [replace(config, max_depth=depth) for depth in depths]
        return _fit_all(configs, cv_data.filter(col("fold") != fold), balance)

    models_by_fold = [fit_excluding_fold(fold) for fold in range(num_folds)]

    def score_fold(fold: int) -> DataFrame:
        held_out = cv_data.filter(col("fold") == fold)
        scores = _score_trials(held_out, models_by_fold[fold], fold * len(depths))
        return materialize(scores.select("trial", "class", "fraud_probability"))

    scores = reduce(
        DataFrame.union, run_in_parallel(spark, score_fold, range(num_folds))
    )
    results = sorted(
        (depth, fold, row) for (fold, depth), row in zip(trials, _evaluate(scores))
    )
    registry.log_runs(
        [
            _build_run(run_id, replace(config, max_depth=depth), result, {"fold": fold})
            for run_id, (depth, fold, result) in zip(run_ids, results)
        ]
    )
    aucs_by_depth = {depth: [] for depth in sorted(depths)}
    for depth, _, result in results:
        aucs_by_depth[depth].append(result.roc_auc)
    best_depth = max(aucs_by_depth, key=lambda depth: mean(aucs_by_depth[depth]))
    rows = [
        (d, *total_balance, min(a), mean(a), max(a), d == best_depth)
        for d, a in aucs_by_depth.items()
    ]
    return create_small_df(spark, TUNING_SCHEMA, rows)


def backtest_weekly(
    transactions: DataFrame, config: ModelConfig = ForestRecipe()
) -> DataFrame:
    """Run an expanding-window backtest, scoring each week with a model fitted on all earlier weeks.

    Weeks are skipped until the training data contains both classes.
    """
    # Key each week by its Monday's epoch day, since Python dates cannot represent year 0.
    week_key = unix_date(utc_week_start(parse_event_time())).alias("week")
    weekly = transactions.select("event_id", *REQUIRED_COLUMNS, week_key)
    weekly = materialize(weekly.hint("rebalance", "week"), "week").dropna(subset="week")
    balances = _compute_class_balances(weekly, "week")
    train_balances = {
        week: _sum_balances([b for w, b in balances.items() if w < week])
        for week in balances
    }
    test_weeks = [
        week for week, balance in train_balances.items() if balance.smaller_class
    ]
    if not test_weeks:
        raise NotEnoughData("no week has both frauds and other transactions before it")

    def score_week(week: int) -> DataFrame:
        model = fit(config, weekly.filter(col("week") < week), train_balances[week])
        scored = model.score(weekly.filter(col("week") == week)).selectExpr(
            "event_id",
            "date_from_unix_date(week) AS week_start",
            "class",
            f"{train_balances[week].rows}L AS train_rows",
            f"{train_balances[week].frauds}L AS train_frauds",
            "fraud_probability",
        )
        return materialize(scored)

    spark = transactions.sparkSession
    parallelism = _choose_fit_parallelism(
        spark, max(train_balances[week].rows for week in test_weeks)
    )
    return reduce(
        DataFrame.union, run_in_parallel(spark, score_week, test_weeks, parallelism)
    )


def challenge_production(
    transactions: DataFrame,
    bronze: DataFrame,
    registry: Registry,
    config: ModelConfig = ForestRecipe(),
) -> DataFrame:
    """Train a candidate on all transactions and promote it if it beats Production on ROC AUC.

    Both models are evaluated on the Bronze events that are not in `transactions`. The candidate
    is registered either way. Raises `NoModel` if there is no Production model.
    """
    (run_id,) = new_run_ids(1)
    production = registry.load(PRODUCTION)
    incoming_events = clean_events(bronze, ["event_id", *REQUIRED_COLUMNS]).filter(
        "event_id IS NOT NULL"
    )
    with staged(incoming_events) as events, staged(
        filter_new_events(events, transactions)
    ) as test:
        test_balance = compute_class_balance(test)
        if not test_balance.smaller_class:
            raise NotEnoughData("the test needs both frauds and other transactions")
        train_balance = compute_class_balance(transactions)
        candidate = fit(config, transactions, train_balance)
        baseline, result = _evaluate(_score_trials(test, [production.model, candidate]))

    promoted = result.roc_auc > baseline.roc_auc
    run = _build_run(run_id, config, result, {"train_rows": train_balance.rows})
    _save(registry, run, candidate, result)
    registry.log_runs([run])
    registry.register(run_id, PRODUCTION if promoted else NO_STAGE)
    outcome = (
        production.number,
        train_balance.rows,
        *test_balance,
        baseline.roc_auc,
        result.roc_auc,
        promoted,
    )
    return create_small_df(transactions.sparkSession, CHALLENGE_SCHEMA, [outcome])
