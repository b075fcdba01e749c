"""Job input and output settings. Precedence: CLI option, environment variable, then default."""

import os
from argparse import ArgumentParser
from typing import NamedTuple

from cardlake.sources.topic import DEFAULT_TOPIC


class Setting(NamedTuple):
    variable: str
    default: str | None
    meaning: str


# Settings keyed by CLI option name. The defaults assume a Kafka broker and S3 storage.
SETTINGS = {
    "csv": Setting(
        "PRODUCER_CSV_PATH", "data/creditcard.csv", "source CSV file, folder or glob"
    ),
    "broker": Setting("KAFKA_BROKER", "localhost:9092", "Kafka servers to publish to"),
    "servers": Setting(
        "KAFKA_BOOTSTRAP_SERVERS", "kafka:29092", "Kafka servers to read from"
    ),
    "topic": Setting("KAFKA_TOPIC", DEFAULT_TOPIC, "name of the topic"),
    "topic-folder": Setting(
        "TOPIC_FOLDER", None, "folder of topics to use instead of Kafka"
    ),
    "bronze": Setting(
        "BRONZE_OUTPUT_PATH", "s3a://bronze/transactions/", "Bronze table"
    ),
    "bronze-checkpoint": Setting(
        "BRONZE_CHECKPOINT_PATH",
        "s3a://bronze/checkpoints/transactions/",
        "ingest checkpoint",
    ),
    "silver": Setting(
        "SILVER_OUTPUT_PATH", "s3a://silver/transactions/", "Silver table"
    ),
    "gold": Setting("GOLD_OUTPUT_PATH", "s3a://gold/", "folder of the Gold tables"),
    "predictions": Setting(
        "PREDICTIONS_PATH", "s3a://gold/predictions/", "predictions table"
    ),
    "registry": Setting(
        "MODEL_REGISTRY_PATH", "s3a://models/", "folder of runs and models"
    ),
    "table-format": Setting(
        "TABLE_FORMAT", None, "parquet or delta, instead of the session's"
    ),
}


def add_settings(parser: ArgumentParser, *names: str) -> None:
    """Add a CLI option to `parser` for each named setting."""
    for name in names:
        env_var, default, description = SETTINGS[name]
        fallback = f", else {default}" if default else ""
        parser.add_argument(
            f"--{name}",
            default=os.environ.get(env_var, default),
            help=f"{description} (default: ${env_var}{fallback})",
        )
