"""The command line: one subcommand per job.

The exit code is 0 on success, 1 if a job fails or a check does not pass, and 2 if an input is
missing or an option is wrong.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from cardlake import commands
from cardlake.errors import JobRefused, MissingInput
from cardlake.ml.registry import NO_STAGE, STAGES
from cardlake.ml.training import ForestRecipe
from cardlake.operators.csv_events import PACE_DELAY_EXPRS
from cardlake.plans.train import TUNED_DEPTHS
from cardlake.queries.catalog import all_queries
from cardlake.session import get_session
from cardlake.settings import add_settings
from cardlake.sources.scratch import scratch_scope
from cardlake.sources.tables import FORMAT_SETTING

log = logging.getLogger("cardlake")

# Adds the subcommand for a function of `commands`, with options for the named settings.
AddCommand = Callable[..., ArgumentParser]


def instant(text: str) -> datetime:
    """An ISO 8601 option, UTC if it has no zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def count(text: str) -> int:
    """An option that is a whole number from 0."""
    if int(text) < 0:
        raise ValueError(text)
    return int(text)


def _add_kafka_commands(add: AddCommand) -> None:
    publishing = ("csv", "broker", "topic", "topic-folder")
    subscribing = ("servers", "topic", "topic-folder")

    publish = add(commands.run_publish, *publishing)
    publish.add_argument(
        "--limit", type=count, default=0, help="rows to publish (0: all)"
    )
    publish.add_argument(
        "--backfill-from",
        type=instant,
        help="use repeatable ids, and this instant plus `Time`",
    )
    publish.add_argument(
        "--pace",
        choices=PACE_DELAY_EXPRS,
        help="time the rows by a simulated clock, from that instant or now",
    )
    replay = add(commands.run_replay, *publishing)
    replay.add_argument(
        "--mode", choices=commands.REPLAY_MODES, default="fast", help="the pace"
    )
    ingest = add(commands.run_ingest, *subscribing, "bronze", "bronze-checkpoint")
    stream = add(commands.run_stream, *subscribing, "silver", "registry")
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument("--output", required=True, help="table to write")
    labels = add(commands.run_labels, "silver")
    labels.add_argument(
        "reports", help="folder in which Parquet files of label reports land"
    )
    labels.add_argument(
        "--output", required=True, help="folder of the two tables to write"
    )
    for options in (replay, stream, labels):
        options.add_argument(
            "--checkpoint", required=True, help="folder to resume from"
        )
    for options in (ingest, stream, labels):
        options.add_argument(
            "--interval", default="0 seconds", help="time between batches"
        )
        options.add_argument(
            "--batch-limit",
            type=count,
            default=0,
            help="records, or files, per batch (0: all)",
        )
    for options in (replay, ingest, stream, labels):
        options.add_argument(
            "--once", action="store_true", help="end when nothing is waiting"
        )


def _add_table_commands(add: AddCommand) -> None:
    add(commands.run_silver, "bronze", "silver")
    add(commands.run_gold, "silver", "predictions", "gold")
    add(commands.run_refresh, "bronze", "silver", "registry", "predictions", "gold")
    add(commands.run_dashboard, "silver", "registry", "predictions", "gold")
    check = add(commands.run_check, "bronze", "silver", "predictions")
    check.add_argument("table", choices=("bronze", "silver", "predictions"))
    merge = add(commands.run_merge, "bronze")
    merge.add_argument(
        "--since", type=instant, help="skip the rows ingested before this instant"
    )
    compact = add(commands.run_compact, "bronze")
    compact.add_argument(
        "--date", type=date.fromisoformat, help="rewrite only this ingest date"
    )
    for options in (merge, compact, add(commands.run_quarantine, "bronze")):
        options.add_argument("--output", required=True, help="table to write")
    export = add(commands.run_export, "silver", "registry", "predictions")
    export.add_argument("--output", required=True, help="folder of the exported tables")
    tidy = add(commands.run_tidy)
    restore = add(commands.run_restore)
    for options in (tidy, restore):
        options.add_argument("path", help="the table")
    tidy.add_argument(
        "--rewrite", action="store_true", help="first fold its writes into one"
    )
    tidy.add_argument(
        "--keep", type=count, default=0, help="newest versions to keep (0: all)"
    )
    restore.add_argument(
        "version", type=count, help="its number; every write makes one, from 1"
    )


def _add_model_commands(add: AddCommand) -> None:
    train = add(commands.run_train, "silver", "registry")
    train.add_argument(
        "--boosted", action="store_true", help="let boosted trees compete"
    )
    train.add_argument(
        "--with-features", action="store_true", help="also use Silver's features"
    )
    train.add_argument(
        "--stage", choices=STAGES, default=NO_STAGE, help="stage of the new version"
    )
    for options in (train, add(commands.run_retrain, "bronze", "silver", "registry")):
        options.add_argument(
            "--trees", type=count, default=ForestRecipe.num_trees, help="how many"
        )
        options.add_argument(
            "--depth", type=count, default=ForestRecipe.max_depth, help="at most"
        )
    tune = add(commands.run_tune, "silver", "registry")
    tune.add_argument(
        "--depths", type=count, nargs="+", default=TUNED_DEPTHS, help="to be tried"
    )
    promote = add(commands.run_promote, "registry")
    promote.add_argument("--version", type=int, help="model version")
    add(commands.run_rescore, "silver", "registry", "predictions")
    predict = add(commands.run_predict, "silver", "registry", "predictions")
    predict.add_argument(
        "--only-missing", action="store_true", help="append the lacking scores"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cardlake", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )

    def add(
        run: Callable[[SparkSession, Namespace], None], *settings: str
    ) -> ArgumentParser:
        name = run.__name__.removeprefix("run_")
        options = subcommands.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        add_settings(options, *settings, "table-format")
        return options

    _add_kafka_commands(add)
    _add_table_commands(add)
    _add_model_commands(add)
    query = add(commands.run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `cardlake list`"
    )
    query.add_argument("data_dir", help="folder that holds <table>.parquet")
    query.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    subcommands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session(f"cardlake {args.command}")
    if args.table_format:
        spark.conf.set(FORMAT_SETTING, args.table_format)
    try:
        with scratch_scope():
            args.run(spark, args)
    except JobRefused as reason:
        log.error("%s", reason)
        return 2 if isinstance(reason, MissingInput) else 1
    return 0
