"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

import logging
import signal
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cardlake.errors import MissingInput, NoModel
from cardlake.ml.registry import PRODUCTION, Registry
from cardlake.ml.training import BoostingRecipe, ForestRecipe
from cardlake.operators import quality
from cardlake.plans.bronze import compact_by_date, quarantine_invalid
from cardlake.plans.dashboard import export_tables, write_panels
from cardlake.plans.gold import Gold, build_fraud_scores
from cardlake.plans.predict import predict_all, predict_missing, rescore_superseded
from cardlake.plans.publish import publish_files
from cardlake.plans.refresh import refresh
from cardlake.plans.silver import build_silver, merge_bronze
from cardlake.plans.train import challenge_production, train_and_register, tune_depth
from cardlake.queries.catalog import all_queries
from cardlake.schemas import MODEL_INPUTS, SILVER_INPUTS
from cardlake.sources.datasets import stream_files
from cardlake.sources.exports import ExportFolder
from cardlake.sources.files import Location
from cardlake.sources.scratch import staged
from cardlake.sources.tables import ParquetTable, open_table
from cardlake.sources.topic import FolderTopic, KafkaTopic, Topic
from cardlake.streaming import events, scoring, totals
from cardlake.streaming.ingest import ingest, read_bronze, replay_files
from cardlake.streaming.labels import maintain_labels

log = logging.getLogger(__name__)

# Replay mode -> (max files per trigger, trigger interval). A file limit of 0 means unlimited.
REPLAY_MODES = {
    "slow": (1, "1 second"),
    "realistic": (1, "200 milliseconds"),
    "fast": (0, "0 seconds"),
}
STREAMS = (
    "transactions",
    "first-deliveries",
    "features",
    "customer-means",
    "quality",
    "hourly-totals",
    "merchant-totals",
    "alerts",
)


def _create_topic_client(args: Namespace, servers: str, batch_limit: int = 0) -> Topic:
    if args.topic_folder:
        return FolderTopic(
            f"{args.topic_folder.rstrip('/')}/{args.topic}", args.topic, batch_limit
        )
    return KafkaTopic(servers, args.topic, batch_limit)


def _load_bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    if not Location(spark, args.bronze).exists():
        raise MissingInput(f"there is no table at {args.bronze}")
    return read_bronze(spark, args.bronze)


def _await_termination(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, stopping it on SIGINT or SIGTERM."""
    received_signals = []
    previous_handlers = {
        signum: signal.signal(signum, lambda sig, _: received_signals.append(sig))
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if received_signals:
                log.info("stopping; the next start resumes from the checkpoint")
                query.stop()
                return
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV rows to the topic as JSON events."""
    topic = _create_topic_client(args, args.broker)
    print(
        publish_files(spark, args.csv, topic, args.limit, args.backfill_from, args.pace)
    )


def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV files as they land in a directory."""
    max_files, interval = REPLAY_MODES[args.mode]
    interval = None if args.once else interval
    topic = _create_topic_client(args, args.broker)
    _await_termination(
        replay_files(spark, args.csv, topic, args.checkpoint, interval, max_files)
    )


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into Bronze."""
    records = _create_topic_client(args, args.servers, args.batch_limit).stream(spark)
    interval = None if args.once else args.interval
    _await_termination(ingest(records, args.bronze, args.bronze_checkpoint, interval))


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table directly from the topic."""
    records = _create_topic_client(args, args.servers, args.batch_limit).stream(spark)
    table = open_table(spark, args.output)
    silver = open_table(spark, args.silver)
    stream_args = (args.checkpoint, None if args.once else args.interval)
    match args.job:
        case "transactions":
            query = events.keep_transactions(records, table, *stream_args)
        case "first-deliveries":
            query = events.append_deduplicated_events(records, table.path, *stream_args)
        case "features":
            query = events.append_features(
                records, silver.read(), table.path, *stream_args
            )
        case "customer-means":
            query = events.keep_customer_means(records, table, *stream_args)
        case "quality":
            query = totals.keep_quality_counts(records, table, *stream_args)
        case "hourly-totals":
            query = totals.keep_hourly_totals(records, table, *stream_args)
        case "merchant-totals":
            query = totals.maintain_merchant_totals(
                records, silver.read(), table, *stream_args
            )
        case _:
            registry = Registry(spark, args.registry)
            query = scoring.append_alerts(records, registry, table.path, *stream_args)
    _await_termination(query)


def run_labels(spark: SparkSession, args: Namespace) -> None:
    """Apply label reports to Silver as they arrive and recompute daily fraud metrics."""
    if not Location(spark, args.reports).exists():
        raise MissingInput(f"there are no reports at {args.reports}")
    reports = stream_files(spark, args.reports, "label_reports", args.batch_limit)
    tables = (
        open_table(spark, f"{args.output}/{name}") for name in ("verdicts", "days")
    )
    stream_args = (args.checkpoint, None if args.once else args.interval)
    _await_termination(
        maintain_labels(
            reports, open_table(spark, args.silver).read(), *tables, *stream_args
        )
    )


def run_check(spark: SparkSession, args: Namespace) -> None:
    """Print a table's data quality report and fail if validation does not pass."""
    silver = open_table(spark, args.silver)
    match args.table:
        case "bronze":
            report = quality.build_bronze_report(_load_bronze(spark, args))
        case "silver":
            report = quality.build_silver_report(silver.read())
        case _:
            predictions = open_table(spark, args.predictions).read()
            report = quality.build_score_log_report(predictions, silver.read())
    with staged(report) as staged_report:
        staged_report.show(100, truncate=False)
        quality.require_passed(staged_report, args.table)


def run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write invalid Bronze rows and their rejection reasons to a quarantine table."""
    quarantine_invalid(_load_bronze(spark, args), open_table(spark, args.output))


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of Bronze with a few large files per ingest date."""
    compact_by_date(
        _load_bronze(spark, args), open_table(spark, args.output), args.date
    )


def run_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver from Bronze."""
    build_silver(_load_bronze(spark, args), open_table(spark, args.silver))


def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert Bronze rows into a table of typed transactions."""
    bronze = _load_bronze(spark, args)
    if args.since:
        bronze = bronze.filter(col("_ingested_at") >= args.since)
    merge_bronze(bronze, open_table(spark, args.output))


def run_train(spark: SparkSession, args: Namespace) -> None:
    """Train on Silver, log the run and register the model."""
    feature_cols = SILVER_INPUTS if args.with_features else MODEL_INPUTS
    configs = [ForestRecipe(args.trees, args.depth, inputs=feature_cols)]
    if args.boosted:
        configs.append(BoostingRecipe(inputs=feature_cols))
    silver = open_table(spark, args.silver).read()
    registry = Registry(spark, args.registry)
    result = train_and_register(silver, registry, configs, args.stage)
    result.comparison.show(truncate=False)
    log.info(
        "registered model version %d in stage %s", result.model_version, args.stage
    )


def run_tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the random forest's maximum depth with cross-validation on Silver."""
    silver = open_table(spark, args.silver).read()
    registry = Registry(spark, args.registry)
    tune_depth(silver, registry, args.depths).show(truncate=False)


def run_retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain on Silver; promote the model if it beats Production on events not yet in Silver."""
    silver = open_table(spark, args.silver).read()
    registry = Registry(spark, args.registry)
    config = ForestRecipe(args.trees, args.depth)
    challenge_production(silver, _load_bronze(spark, args), registry, config).show(
        truncate=False
    )


def run_promote(spark: SparkSession, args: Namespace) -> None:
    """Promote a model version to Production, defaulting to the version from the best run."""
    registry = Registry(spark, args.registry)
    if args.version is not None:
        registry.set_stage(args.version, PRODUCTION)
    elif registry.promote_best_run() is None:
        raise NoModel("no finished run has a roc_auc")


def run_predict(spark: SparkSession, args: Namespace) -> None:
    """Score Silver with the Production model."""
    job = predict_missing if args.only_missing else predict_all
    silver = open_table(spark, args.silver).read()
    job(silver, Registry(spark, args.registry), open_table(spark, args.predictions))


def run_rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore transactions scored by another model version, after a rollback or promotion."""
    silver = open_table(spark, args.silver).read()
    predictions = open_table(spark, args.predictions)
    rescored = rescore_superseded(silver, Registry(spark, args.registry), predictions)
    rescored.groupBy("served_version", "alert_change").count().show()


def run_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four Gold tables."""
    silver, scores = (
        open_table(spark, path).read() for path in (args.silver, args.predictions)
    )
    Gold(spark, args.gold).build(silver, build_fraud_scores(silver, scores)).show(
        truncate=False
    )


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Validate Bronze, rebuild Silver, score it and rebuild Gold."""
    silver = open_table(spark, args.silver)
    predictions = open_table(spark, args.predictions)
    registry = Registry(spark, args.registry)
    gold = Gold(spark, args.gold)
    refresh(read_bronze(spark, args.bronze), silver, registry, predictions, gold)


def run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the source tables for the dashboard panels."""
    silver, scores = (
        open_table(spark, path).read() for path in (args.silver, args.predictions)
    )
    write_panels(silver, scores, Registry(spark, args.registry), Gold(spark, args.gold))


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export Gold and the main dashboard tables as plain Parquet at stable paths."""
    silver, scores = (
        open_table(spark, path).read() for path in (args.silver, args.predictions)
    )
    export_folder = ExportFolder(spark, args.output)
    export_tables(silver, scores, Registry(spark, args.registry), export_folder).show()


def run_restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a Parquet table to an earlier version."""
    ParquetTable(spark, args.path).restore(args.version)


def run_tidy(spark: SparkSession, args: Namespace) -> None:
    """List a Parquet table's unreferenced directories; use `--keep` to expire old versions."""
    table = ParquetTable(spark, args.path)
    if args.rewrite:
        table.compact()
    for directory in table.retain(args.keep) if args.keep else table.superseded():
        print(directory)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
