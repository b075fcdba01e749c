"""Intermediate results kept on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardlake.sources.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, empty folder below `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends, or else the application.
    """
    temp_dir = TemporaryFolder(spark, _get_shared_root(spark), prefix)
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block or decorated job."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def write_and_reload(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `rows` to an empty directory as Parquet and read them back."""
    rows.write.partitionBy(*partition_by).mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute `rows` once and truncate their lineage.

    Unlike `DataFrame.checkpoint`, the copy is columnar and has a known size: later scans benefit
    from column pruning, and counts read only metadata.
    """
    return write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, "rows"), *partition_by
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the block exits."""
    spark = rows.sparkSession
    staging_dir = TemporaryFolder(spark, _get_shared_root(spark), "stage")
    try:
        yield write_and_reload(rows, staging_dir.path)
    finally:
        staging_dir.remove()
