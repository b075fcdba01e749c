"""Pipelines that run several layers in sequence. Scheduling is left to the cluster's scheduler."""

import json
import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cardlake.errors import DataValidationError, JobRefused, NotEnoughData
from cardlake.functions.transactions import is_flagged
from cardlake.ml.registry import PRODUCTION, Registry
from cardlake.ml.training import ForestRecipe
from cardlake.operators.payload import parse_valid_events
from cardlake.operators.totals import TOTAL_COLUMNS
from cardlake.plans.gold import BY_HOUR, FRAUD_SCORES, Gold
from cardlake.plans.predict import to_score_log
from cardlake.plans.publish import publish_lines
from cardlake.plans.silver import build_silver
from cardlake.plans.train import train_and_register
from cardlake.schemas import SILVER_INPUTS
from cardlake.session import Result
from cardlake.sources.files import Location
from cardlake.sources.scratch import materialize, scratch_scope
from cardlake.sources.tables import Table
from cardlake.sources.topic import Topic
from cardlake.streaming.ingest import ingest, read_bronze

log = logging.getLogger(__name__)

MAX_RETRIES = 3


def load_lines(
    lines: DataFrame, topic: Topic, bronze_path: str, checkpoint: str, silver: Table
) -> None:
    """Publish CSV lines to the topic, ingest them into Bronze and rebuild Silver.

    Silver is rebuilt only if the ingested and published counts match, so the topic must have no
    other unconsumed messages.
    """
    spark = lines.sparkSession
    initial_count = read_bronze(spark, bronze_path).count()
    published_count = publish_lines(lines, topic)
    ingest(topic.stream(spark), bronze_path, checkpoint).awaitTermination()
    bronze = read_bronze(spark, bronze_path)
    if (ingested_count := bronze.count() - initial_count) != published_count:
        raise DataValidationError(
            f"{published_count} messages were published, but {ingested_count} reached Bronze"
        )
    build_silver(bronze, silver)


def _run_with_retries(func: Callable[[], Result], retries: int, pause: float) -> Result:
    for _ in range(retries):
        try:
            return func()
        except JobRefused:
            raise
        except Exception:
            log.warning(
                "the step failed; trying again in %g seconds", pause, exc_info=True
            )
            time.sleep(pause)
    return func()


def _require_valid_row(bronze: DataFrame) -> None:
    if parse_valid_events(bronze).isEmpty():
        raise NotEnoughData("Bronze has no valid row")


def _write_notification(gold: Gold, started_at: datetime, **fields: object) -> None:
    now = datetime.now(UTC)
    payload = json.dumps(
        {"started_at": started_at.isoformat(), "finished_at": now.isoformat(), **fields}
    )
    Location(
        gold.spark, f"{gold.folder}/notices/{now:%Y%m%dT%H%M%S%f}.json"
    ).create_text(payload)


def _score_and_write_predictions(
    silver: Table, registry: Registry, predictions: Table
) -> tuple[int, DataFrame]:
    """Score Silver and overwrite `predictions`; return the model version and scored rows for Gold."""
    model = registry.load(PRODUCTION)
    scored = materialize(model.predict(silver.read()))
    predictions.overwrite(to_score_log(scored))
    return model.number, scored


@scratch_scope()
def refresh(
    bronze: DataFrame,
    silver: Table,
    registry: Registry,
    predictions: Table,
    gold: Gold,
    retries: int = MAX_RETRIES,
    pause: float = 30,
) -> int:
    """Validate Bronze, rebuild and score Silver, rebuild Gold, and return the model version used.

    Failed steps are retried after `pause` seconds. Tables are overwritten atomically, so retries
    cannot duplicate rows. The run status is written as JSON to the `notices` subfolder of Gold.
    """
    started_at = datetime.now(UTC)

    def run_step(name: str, func: Callable[[], Result]) -> Result:
        log.info("starting step %s", name)
        try:
            return _run_with_retries(func, retries, pause)
        except Exception as error:
            _write_notification(
                gold, started_at, status="failure", step=name, error=str(error)
            )
            raise

    run_step("check", lambda: _require_valid_row(bronze))
    run_step("silver", lambda: build_silver(bronze, silver))
    version, scored = run_step(
        "inference", lambda: _score_and_write_predictions(silver, registry, predictions)
    )
    run_step("gold", lambda: gold.build(silver.read(), scored))
    _write_notification(gold, started_at, status="success", model_version=version)
    return version


@scratch_scope()
def train_and_serve(
    bronze: DataFrame, silver: Table, registry: Registry, predictions: Table, gold: Gold
) -> None:
    """Build Silver, train a random forest on all features, promote it to Production and build Gold.

    The model is reloaded from the registry for scoring, as in every subsequent `refresh`.
    """
    build_silver(bronze, silver)
    train_and_register(
        silver.read(), registry, [ForestRecipe(inputs=SILVER_INPUTS)], PRODUCTION
    )
    _, scored = _score_and_write_predictions(silver, registry, predictions)
    gold.build(silver.read(), scored)


def build_refresh_report(gold: Gold, model_version: int) -> DataFrame:
    """Return the stored hourly aggregates with the number of flagged transactions per hour."""
    flagged = gold.table(FRAUD_SCORES).read().filter(is_flagged())
    flagged_counts = flagged.groupBy("transaction_hour").count()
    return (
        gold.table(BY_HOUR)
        .read()
        .join(broadcast(flagged_counts), "transaction_hour", "left")
        .selectExpr(
            "transaction_hour",
            *TOTAL_COLUMNS,
            "coalesce(count, 0) AS flagged_count",
            "fraud_rate",
            "p95_amount",
            f"{model_version}L AS model_version",
        )
    )
