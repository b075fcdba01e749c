"""Tables with atomic commits: a failed write leaves the previous version readable.

The session config `spark.cardlake.tableFormat` selects `parquet`, which requires only Spark, or
`delta`, which requires the Delta Lake connector. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, inline, sort_array, struct
from pyspark.sql.types import StructType

from cardlake.errors import JobRefused, MissingInput
from cardlake.sources.datasets import create_small_df
from cardlake.sources.files import Location, ManagedFolder
from cardlake.sources.scratch import staged

FORMAT_SETTING = "spark.cardlake.tableFormat"
COMPACTION_THRESHOLD = 100

Check = Callable[[DataFrame], None]


class Batch(NamedTuple):
    """An idempotency key (writer ID and batch number). Tables skip already committed batches."""

    writer: str
    number: int


def _merge_condition(keys: Sequence[str]) -> str:
    return " AND ".join(f"old.`{key}` <=> new.`{key}`" for key in keys)


def _merge_writes(
    rows: DataFrame, keys: Sequence[str], when: str, update: Mapping[str, str]
) -> DataFrame:
    """Merge each key's rows into one, in `write` order. See `ParquetTable.merge`.

    A key appears at most once per write, so hot keys cannot skew a task.
    """
    columns = rows.drop("write").columns
    value_columns = [name for name in columns if name not in keys]
    updated_fields = ", ".join(
        f"'{name}', {update.get(name, f'new.`{name}`')}" for name in value_columns
    )
    merge_expr = f"""aggregate(slice(_rows, 2, size(_rows)), get(_rows, 0),
                            (old, new) -> IF({when}, named_struct({updated_fields}), old))"""
    sorted_writes = sort_array(
        collect_list(struct("write", struct(*value_columns).alias("row")))
    )
    return (
        rows.groupBy(*keys)
        .agg(sorted_writes["row"].alias("_rows"))
        .select(*keys, inline(array(F.expr(merge_expr))))
        .select(*columns)
    )


@dataclass(frozen=True)
class _Version:
    """The manifest of a Parquet table version: its `_data` directories and their merge `rule`."""

    number: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    parts: Sequence[str] = ()
    batches: Mapping[str, int] = field(default_factory=dict)
    rule: dict | None = None

    def has_had(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.writer, -1)


class ParquetTable:
    """A versioned table made of immutable Parquet directories and numbered manifests.

    Each write goes to a new directory and is committed by adding a manifest to `_versions`.
    A path without manifests is read as plain Parquet. `fold_after` is the compaction threshold:
    the maximum number of merges applied on read. It does not affect the table's contents.
    """

    def __init__(
        self, spark: SparkSession, path: str, fold_after: int = COMPACTION_THRESHOLD
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fold_after = fold_after
        self._own_folders: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        return self._version_file(1).exists() or self._holds_plain_parquet()

    def read(self, fallback_schema: str | None = None) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame.

        `fallback_schema` avoids schema inference when the path holds plain Parquet.
        """
        version = self._current()
        if version.number:
            return self._scan(version)
        if not self._holds_plain_parquet():
            raise MissingInput(f"there is no table at {self.path}")
        reader = (
            self.spark.read.schema(fallback_schema)
            if fallback_schema
            else self.spark.read
        )
        return reader.parquet(self.path)

    def overwrite(self, rows: DataFrame, check: Check | None = None) -> None:
        """Overwrite the data and schema, unless `check` raises on the written rows."""
        version = _Version(self._current().number, rows.schema.jsonValue())
        self._publish(version, self._write(version, rows, check))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to the table."""
        self._add(self._extensible(rows), rows, batch)

    def replace_partitions(
        self, rows: DataFrame, column: str, check: Check | None = None
    ) -> None:
        """Overwrite only the `column` partitions found in `rows` (dynamic partition overwrite)."""
        version = self._extensible(rows, partition_by=[column])
        if list(version.partition_by) != [column]:
            raise JobRefused(f"{self.path} is not partitioned by {column}")
        new_parts = self._write(version, rows, check)
        written_partitions = {part.split("/")[1] for part in new_parts}
        retained_parts = [
            part
            for part in version.parts
            if part.split("/")[1] not in written_partitions
        ]
        self._publish(version, retained_parts + new_parts)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        when: str = "true",
        update: Mapping[str, str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Upsert `changes`: insert new keys, and update matched rows where `when` is true.

        `changes` must have one row per key, and key matching is null-safe. `when` and the values of
        `update` are SQL expressions over the non-key columns of `old` and `new`. Columns not in
        `update` take the new value.

        This is merge-on-read: only the changes are written, without scanning existing data. Readers
        apply them in one aggregation until `compact` rewrites the table. If `fold_after` merges are
        already pending, the table is compacted first, so streams need not stop for compaction.
        """
        rule = {"keys": list(keys), "when": when, "update": dict(update or {})}
        self._add(self._extensible(changes, rule=rule), changes, batch)

    def compact(self) -> None:
        """Rewrite the current snapshot into evenly sized files, applying any pending merges."""
        rows = self.read()
        version = replace(self._current(), rule=None)
        if not version.number:
            raise JobRefused(
                f"{self.path} is plain Parquet, which is not compacted in place"
            )
        self._publish(
            version, self._write(version, rows.hint("rebalance", *version.partition_by))
        )

    def versions(self) -> range:
        """Return the readable version numbers. Each write creates a version, starting at 1."""
        expired_versions = Location(self.spark, f"{self.path}/_expired/[0-9]*").names()
        return range(
            max(map(int, expired_versions), default=0) + 1, self._current().number + 1
        )

    def read_version(self, version_number: int) -> DataFrame:
        """Read the table as of one of its `versions` (time travel)."""
        return self._scan(self._readable(version_number))

    def restore(self, version_number: int) -> None:
        """Restore one of the table's `versions` as a new version, without copying data."""
        target_version = self._readable(version_number)
        self._publish(
            replace(target_version, number=self._current().number), target_version.parts
        )

    def superseded(self, num_versions: int = 1) -> list[str]:
        """Return the data directories not referenced by the latest `num_versions` versions."""
        versions = map(self._load, self.versions()[-num_versions:])
        referenced_dirs = {
            part.split("/")[0] for version in versions for part in version.parts
        }
        data_dirs = Location(self.spark, f"{self.path}/_data/*").names()
        return [
            f"{self.path}/_data/{name}"
            for name in data_dirs
            if name not in referenced_dirs
        ]

    def retain(self, num_versions: int) -> list[str]:
        """Expire all but the latest `num_versions` versions and clean up unreferenced directories.

        Only directories written by this instance are deleted. Unreferenced directories from other
        runs are returned for the storage owner to delete.
        """
        if num_versions < 1:
            raise ValueError("the current version has to be kept")
        if versions_to_expire := self.versions()[:-num_versions]:
            Location(
                self.spark, f"{self.path}/_expired/{versions_to_expire[-1]}"
            ).create_text("")
        for data_dir in self._own_folders.keys() & self.superseded(num_versions):
            self._own_folders.pop(data_dir).remove()
        return self.superseded(num_versions)

    def _version_file(self, version_number: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version_number:012d}.json")

    def _load(self, version_number: int) -> _Version:
        return _Version(**json.loads(self._version_file(version_number).read_text()))

    def _readable(self, version_number: int) -> _Version:
        if version_number not in self.versions():
            raise MissingInput(
                f"{self.path} has no version {version_number}, or it has expired"
            )
        return self._load(version_number)

    def _current(self) -> _Version:
        def is_missing(version_number: int) -> bool:
            return not self._version_file(version_number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        return self._load(latest_number) if latest_number else _Version()

    def _holds_plain_parquet(self) -> bool:
        visible_entries = Location(self.spark, f"{self.path}/[!_.]*")
        return Location(self.spark, self.path).is_file() or visible_entries.exists()

    def _extensible(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        rule: dict | None = None,
    ) -> _Version:
        """Return the base version for writing `rows` with merge `rule`; empty for a new table."""
        version = self._current()
        if not version.number:
            if self._holds_plain_parquet():
                raise JobRefused(
                    f"{self.path} is plain Parquet: overwrite it once to extend it"
                )
            return _Version(
                schema=rows.schema.jsonValue(), partition_by=partition_by, rule=rule
            )
        table_dtypes = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(version.schema)
        }
        if table_dtypes != dict(rows.dtypes):
            raise JobRefused(f"the columns {rows.dtypes} are not those of {self.path}")
        if version.rule and (
            version.rule != rule or len(version.parts) > self._fold_after
        ):
            self.compact()
            version = self._current()
        return replace(version, rule=rule)

    def _scan(self, version: _Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not version.parts:
            return create_small_df(self.spark, schema.toNullable().toDDL())
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/_data")
        rows = reader.parquet(*(f"{self.path}/_data/{part}" for part in version.parts))
        if version.rule and len(version.parts) > 1:
            rows = _merge_writes(rows, **version.rule)
        return rows.selectExpr(*(f"`{name}`" for name in schema.names))

    def _write(
        self, version: _Version, rows: DataFrame, check: Check | None = None
    ) -> list[str]:
        """Write to a new directory that sorts after all earlier ones and return its part paths."""
        data_dir = ManagedFolder(
            self.spark, f"{self.path}/_data", f"write=v{version.number + 1:012d}"
        )
        self._own_folders[data_dir.path] = data_dir
        rows.write.partitionBy(*version.partition_by).mode("append").parquet(
            data_dir.path
        )
        parts = [data_dir.path.rpartition("/")[2]]
        if version.partition_by:
            partitions = Location(self.spark, f"{data_dir.path}/*=*").names()
            parts = [f"{parts[0]}/{partition}" for partition in partitions]
        if check:
            check(self._scan(replace(version, parts=parts)))
        return parts

    def _add(self, version: _Version, rows: DataFrame, batch: Batch | None) -> None:
        if version.has_had(batch):
            # A stateful query commits its state only if each micro-batch is fully consumed.
            rows.write.save(format="noop", mode="overwrite")
        else:
            self._publish(version, [*version.parts, *self._write(version, rows)], batch)

    def _publish(
        self, version: _Version, parts: Sequence[str], batch: Batch | None = None
    ) -> None:
        batches = {**version.batches, **({batch.writer: batch.number} if batch else {})}
        next_version = replace(
            version, number=version.number + 1, parts=parts, batches=batches
        )
        self._version_file(next_version.number).create_text(
            json.dumps(asdict(next_version))
        )


class DeltaTable:
    """The `ParquetTable` read/write API on Delta Lake, which has its own maintenance commands."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return Location(self.spark, f"{self.path}/_delta_log").exists()

    def read(self, fallback_schema: str | None = None) -> DataFrame:
        if not self.exists():
            raise MissingInput(f"there is no table at {self.path}")
        return self.spark.read.format("delta").load(self.path)

    def overwrite(self, rows: DataFrame, check: Check | None = None) -> None:
        self._save(rows, check, mode="overwrite", overwriteSchema=True)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        txn_options = (
            {"txnAppId": batch.writer, "txnVersion": batch.number} if batch else {}
        )
        self._save(rows, None, mode="append", **txn_options)

    def replace_partitions(
        self, rows: DataFrame, column: str, check: Check | None = None
    ) -> None:
        self._save(
            rows,
            check,
            mode="overwrite",
            partitionBy=column,
            partitionOverwriteMode="dynamic",
        )

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        when: str = "true",
        update: Mapping[str, str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        if not self.exists():
            self.append(changes, batch)
            return
        update_exprs = {name: f"new.`{name}`" for name in changes.columns} | dict(
            update or {}
        )
        assignments = ", ".join(
            f"`{name}` = {expr}" for name, expr in update_exprs.items()
        )
        txn_options = (
            {"txnAppId": batch.writer, "txnVersion": batch.number} if batch else {}
        )
        spark = changes.sparkSession
        with staged(changes) as staged_changes:
            try:
                for name, value in txn_options.items():
                    spark.conf.set(f"spark.databricks.delta.write.{name}", value)
                spark.sql(
                    f"MERGE INTO delta.`{self.path}` old USING {{new}} new ON {_merge_condition(keys)} "
                    f"WHEN MATCHED AND ({when}) THEN UPDATE SET {assignments} "
                    "WHEN NOT MATCHED THEN INSERT *",
                    new=staged_changes,
                )
            finally:
                for name in txn_options:
                    spark.conf.unset(f"spark.databricks.delta.write.{name}")

    def _save(self, rows: DataFrame, check: Check | None, **options) -> None:
        if not check:
            rows.write.save(self.path, format="delta", **options)
            return
        with staged(rows) as staged_rows:
            check(staged_rows)
            staged_rows.write.save(self.path, format="delta", **options)


Table = ParquetTable | DeltaTable


def table_format(spark: SparkSession) -> str:
    """Return the table format configured for this session."""
    format_name = spark.conf.get(FORMAT_SETTING, "parquet")
    if format_name not in ("parquet", "delta"):
        raise ValueError(
            f"{FORMAT_SETTING} must be parquet or delta, not {format_name!r}"
        )
    return format_name


def open_table(spark: SparkSession, path: str) -> Table:
    """Return a handle to the table at `path`, which need not exist yet."""
    return (
        DeltaTable(spark, path)
        if table_format(spark) == "delta"
        else ParquetTable(spark, path)
    )
