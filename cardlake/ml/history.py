"""Queries over the append-only logs of training runs, metrics and model stage transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, expr, lead, lit

from cardlake.functions.transactions import is_flagged
from cardlake.operators.dedupe import last_per_key
from cardlake.operators.joins import prepare_lookup_table

METRICS = ("precision", "recall", "f1", "roc_auc")
STAGE_ORDER = ("changed_at", "change_id")


def get_current_stages(stages: DataFrame) -> DataFrame:
    """Return the latest stage transition for each model version."""
    return last_per_key(stages, ["model_version"], STAGE_ORDER)


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest value of each of the `METRICS` per run, converting NaN to null."""
    latest_template = "nanvl(max_by(metric_value, logged_at) FILTER (WHERE metric = '{0}'), NULL) AS `{0}`"
    return metrics.groupBy("run_id").agg(
        *(expr(latest_template.format(name)) for name in METRICS)
    )


def get_best_run_id(runs: DataFrame, metrics: DataFrame) -> int | None:
    """Return the id of the finished run with the highest `roc_auc`, breaking ties by lowest id."""
    results = runs.filter("status = 'FINISHED'").join(
        get_latest_metrics(metrics), "run_id"
    )
    best = results.dropna(subset="roc_auc").orderBy(desc("roc_auc"), "run_id").first()
    return best.run_id if best else None


def summarize_runs(runs: DataFrame, metrics: DataFrame, stages: DataFrame) -> DataFrame:
    """Return each run with its main hyperparameters, latest metrics and latest model version."""
    param_template = "get(filter(params, p -> p.name = '{0}'), 0).setting AS {0}"
    run_params = runs.selectExpr(
        "run_id",
        "algorithm",
        "status",
        param_template.format("num_trees"),
        param_template.format("max_depth"),
    )
    versions = get_current_stages(stages).select("run_id", "model_version", "stage")
    latest_versions = last_per_key(versions, ["run_id"], ["model_version"])
    return run_params.join(get_latest_metrics(metrics), "run_id", "left").join(
        latest_versions, "run_id", "left"
    )


def count_scores_by_stage(scores: DataFrame, stages: DataFrame) -> DataFrame:
    """Count scores by model version and its stage at scoring time (`Unregistered` if none yet)."""
    distinct_scores = scores.select(
        "event_id", "model_version", "scored_at", "fraud_label"
    ).distinct()
    version_window = Window.partitionBy("model_version").orderBy(*STAGE_ORDER)
    stage_intervals = stages.select(
        col("model_version").alias("version"),
        "stage",
        col("changed_at").alias("since"),
        lead("changed_at").over(version_window).alias("until"),
    )
    join_condition = "model_version = version AND scored_at >= since AND (scored_at < until) IS NOT FALSE"
    return (
        distinct_scores.join(
            prepare_lookup_table(stage_intervals), expr(join_condition), "left"
        )
        .groupBy("model_version", coalesce("stage", lit("Unregistered")).alias("stage"))
        .agg(
            count("*").alias("score_count"),
            count_if(is_flagged()).alias("flagged_count"),
            F.min("scored_at").alias("first_scored_at"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
