"""Run tracking and model registry, backed by a directory of append-only tables and saved models."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from cardlake.errors import NoModel
from cardlake.functions.evaluation import once
from cardlake.functions.transactions import fraud_label
from cardlake.ml.forest import StoredForest, read_forest_nodes
from cardlake.ml.history import STAGE_ORDER, get_best_run_id, get_current_stages
from cardlake.ml.training import MODEL_CONFIGS, FittedModel, ForestRecipe
from cardlake.schemas import MODEL_INPUTS, TABLE_SCHEMAS
from cardlake.session import run_in_parallel
from cardlake.sources.datasets import create_small_df, table_path
from cardlake.sources.files import Location
from cardlake.sources.tables import ParquetTable

NO_STAGE, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)
REGISTRY_TABLES = ("training_runs", "run_metrics", "model_stages", "forest_nodes")

Model = StoredForest | FittedModel

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Run:
    """A finished training run. Its id is its start time in epoch microseconds."""

    run_id: int
    algorithm: str
    params: Mapping[str, object]
    metrics: Mapping[str, float | None]


def new_run_ids(count: int) -> range:
    """Generate `count` consecutive run ids starting at the current timestamp."""
    first_id = time.time_ns() // 1000
    return range(first_id, first_id + count)


class ModelVersion(NamedTuple):
    """A loaded model and its version number in the registry."""

    number: int
    model: Model

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Add `fraud_probability`, `fraud_label` and `model_version`."""
        version = lit(self.number).cast("long")
        return (
            self.model.score(transactions)
            .withColumn("fraud_probability", once(col("fraud_probability")))
            .withColumns({"fraud_label": fraud_label(), "model_version": version})
        )


class _RegistryEntry(NamedTuple):
    run_id: int
    stage: str


class Registry:
    """A file-based registry of runs and model versions. Supports one writer at a time.

    Its size scales with the number of training runs, not the number of transactions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read one of the `REGISTRY_TABLES`, returning an empty DataFrame if it does not exist."""
        table = self._table(name)
        return (
            table.read(TABLE_SCHEMAS[name])
            if table.exists()
            else create_small_df(self.spark, TABLE_SCHEMAS[name])
        )

    def copy_to(self, folder: str) -> "Registry":
        """Copy the registry tables to `folder` and return the new registry."""
        copy = Registry(self.spark, folder)
        run_in_parallel(
            self.spark,
            lambda n: copy._table(n).overwrite(self.read(n)),
            REGISTRY_TABLES,
        )
        return copy

    def artifact_path(self, run_id: int, name: str) -> str:
        """Return the path of a run artifact: a report, or a model named after its algorithm."""
        return f"{self.folder}/runs/{run_id}/{name}"

    def log_runs(self, runs: Sequence[Run]) -> None:
        """Record finished runs with their parameters and metrics."""
        now = datetime.now(UTC)
        metric_rows = [
            (run.run_id, *metric, now) for run in runs for metric in run.metrics.items()
        ]
        run_rows = [
            (
                run.run_id,
                run.algorithm,
                "FINISHED",
                _EPOCH + timedelta(microseconds=run.run_id),
                [(name, str(value)) for name, value in run.params.items()],
            )
            for run in runs
        ]
        self._append("run_metrics", metric_rows)
        self._append("training_runs", run_rows)

    def load(self, stage: str = PRODUCTION) -> ModelVersion:
        """Load the latest version currently in `stage`, or raise `NoModel`."""
        entries = self._entries()
        version = max(
            (v for v, entry in entries.items() if entry.stage == stage), default=None
        )
        if version is None:
            raise NoModel(f"no model version is in {stage}")
        return self._load(version, entries[version].run_id)

    def load_version(self, version: int) -> ModelVersion:
        """Load a version in any stage. Raise `NoModel` if unknown or not stored."""
        if not (entry := self._entries().get(version)):
            raise NoModel(f"there is no model version {version}")
        return self._load(version, entry.run_id)

    def production_history(self) -> dict[int, int | None]:
        """Map each transition time (epoch microseconds, ascending) to the Production version."""
        changes = self.read("model_stages").sort(*STAGE_ORDER)
        stages, history = {}, {}
        for change in changes.withColumn(
            "changed_at", unix_micros("changed_at")
        ).collect():
            stages[change.model_version] = change.stage
            production_versions = (
                version for version, stage in stages.items() if stage == PRODUCTION
            )
            history[change.changed_at] = max(production_versions, default=None)
        return history

    def save_model(self, run: Run, model: FittedModel) -> None:
        """Save a run's MLlib model and its feature names."""
        self._inputs_file(run.run_id).create_text("\n".join(model.inputs))
        model.classifier.save(self.artifact_path(run.run_id, run.algorithm))

    def saved_model(self, run_id: int) -> FittedModel:
        """Load the MLlib model saved by a run."""
        for algorithm, config_class in MODEL_CONFIGS.items():
            path = self.artifact_path(run_id, algorithm)
            if Location(self.spark, path).exists():
                return FittedModel(
                    config_class.model_class.load(path), self._inputs(run_id)
                )
        raise NoModel(f"the model of run {run_id} is not stored")

    def register(self, run_id: int, stage: str = NO_STAGE) -> int:
        """Register a run's model as the next version and return the version number.

        Random forests trained on `MODEL_INPUTS` are also written to `forest_nodes`.
        """
        entries = self._entries()
        version = max(entries, default=0) + 1
        forest_path = self.artifact_path(run_id, ForestRecipe.algorithm)
        if (
            Location(self.spark, forest_path).exists()
            and self._inputs(run_id) == MODEL_INPUTS
        ):
            # An interrupted registration may have left stale nodes for this version.
            other_nodes = self.read("forest_nodes").filter(
                col("model_version") != version
            )
            nodes = read_forest_nodes(self.spark, forest_path, version)
            self._table("forest_nodes").overwrite(other_nodes.unionByName(nodes))
        self._move(entries, version, _RegistryEntry(run_id, stage))
        return version

    def set_stage(self, version: int, stage: str) -> None:
        """Transition a version to `stage`. Promotion to Production archives other versions in it."""
        entries = self._entries()
        if version not in entries:
            raise NoModel(f"there is no model version {version}")
        self._move(entries, version, entries[version]._replace(stage=stage))

    def promote_best_run(self) -> int | None:
        """Promote the best run's latest version to Production, registering one if needed."""
        run_id = get_best_run_id(self.read("training_runs"), self.read("run_metrics"))
        if run_id is None:
            return None
        entries = self._entries()
        version = max(
            (v for v, entry in entries.items() if entry.run_id == run_id), default=None
        )
        if version is None:
            return self.register(run_id, PRODUCTION)
        self._move(entries, version, _RegistryEntry(run_id, PRODUCTION))
        return version

    def _load(self, version: int, run_id: int) -> ModelVersion:
        nodes = self.read("forest_nodes").filter(col("model_version") == version)
        try:
            return ModelVersion(version, StoredForest.from_nodes(nodes))
        except NoModel:
            return ModelVersion(version, self.saved_model(run_id))

    def _inputs_file(self, run_id: int) -> Location:
        return Location(self.spark, self.artifact_path(run_id, "inputs.txt"))

    def _inputs(self, run_id: int) -> tuple[str, ...]:
        inputs_file = self._inputs_file(run_id)
        return (
            tuple(inputs_file.read_text().split())
            if inputs_file.exists()
            else MODEL_INPUTS
        )

    def _table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, table_path(self.folder, name))

    def _append(self, name: str, rows: Sequence[tuple]) -> None:
        self._table(name).append(create_small_df(self.spark, TABLE_SCHEMAS[name], rows))

    def _entries(self) -> dict[int, _RegistryEntry]:
        """Return the run id and current stage of each model version."""
        if not self._table("model_stages").exists():
            return {}
        current_stages = get_current_stages(self.read("model_stages")).select(
            "model_version", *_RegistryEntry._fields
        )
        return {
            version: _RegistryEntry(*entry)
            for version, *entry in current_stages.collect()
        }

    def _move(
        self,
        entries: Mapping[int, _RegistryEntry],
        version: int,
        target: _RegistryEntry,
    ) -> None:
        """Append the stage transitions needed to move `version` to `target` in a single write."""
        if target.stage not in STAGES:
            raise ValueError(f"a stage is one of {STAGES}, not {target.stage!r}")
        to_archive = {
            other_version: entry._replace(stage=ARCHIVED)
            for other_version, entry in entries.items()
            if entry.stage == target.stage == PRODUCTION
        }
        changes = {
            v: e
            for v, e in (to_archive | {version: target}).items()
            if e != entries.get(v)
        }
        if not changes:
            return
        last_id, changed_at = 0, datetime.now(UTC)
        if entries:
            max_values = self.read("model_stages").agg(
                F.max("change_id"), F.max("changed_at")
            )
            last_id, last_changed_at = max_values.toArrow().to_pylist()[0].values()
            # Guard against clock skew between writers: new changes must always sort last.
            changed_at = max(changed_at, last_changed_at)
        changes_with_ids = enumerate(sorted(changes.items()), last_id + 1)
        self._append(
            "model_stages",
            [(i, v, *entry, changed_at) for i, (v, entry) in changes_with_ids],
        )
