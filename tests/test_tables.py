"""Test atomic table writes and scratch directory cleanup."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from cardlake.errors import DataValidationError, JobRefused, MissingInput
from cardlake.sources.datasets import create_small_df
from cardlake.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    staged,
)
from cardlake.sources.tables import (
    FORMAT_SETTING,
    Batch,
    DeltaTable,
    ParquetTable,
    open_table,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, "key string, n long", rows)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "a table"))


def collect_sorted_rows(table) -> list[tuple]:
    return sorted((tuple(row) for row in table.read().collect()), key=str)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingInput):
        table.read()


def test_overwrite_replaces_schema_and_preserves_reader_snapshots(spark, table, pairs):
    table.overwrite(pairs(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(table.read().selectExpr("n + 1 AS other"))
    assert (table.read().columns, collect_sorted_rows(table)) == (["other"], [(2,)])
    assert snapshot_df.collect() == [("a", 1)]


def test_failed_write_or_validation_leaves_table_unchanged(table, pairs):
    def fail_validation(_):
        raise DataValidationError

    table.overwrite(pairs(("a", 1)))
    failing_df = pairs(("a", 2)).selectExpr(
        "key", "IF(n > 1, raise_error('lost'), n) AS n"
    )
    for write in (table.overwrite, table.append, lambda df: table.merge(df, ["key"])):
        with pytest.raises(PySparkException):
            write(failing_df)
    with pytest.raises(DataValidationError):
        table.overwrite(pairs(("b", 2)), fail_validation)
    assert collect_sorted_rows(table) == [("a", 1)]


def test_append_is_idempotent_per_writer_and_batch(table, pairs):
    for batch in (
        Batch("w", 0),
        Batch("w", 1),
        Batch("w", 1),
        Batch("w", 0),
        Batch("other", 0),
    ):
        table.append(pairs(batch), batch)
    assert collect_sorted_rows(table) == [("other", 0), ("w", 0), ("w", 1)]


def test_append_rejects_schema_mismatch(table, pairs):
    table.append(pairs(("a", 1)))
    with pytest.raises(JobRefused):
        table.append(pairs(("a", 1)).drop("n"))


def test_merge_upserts_conditionally_and_keeps_unmatched_rows(table, pairs):
    table.merge(pairs(("kept", 5), ("lower", 5), ("higher", 5), (None, 5)), ["key"])
    updates_df = pairs(("lower", 4), ("higher", 6), (None, 7), ("new", 1))
    for _ in range(2):
        table.merge(updates_df, ["key"], "new.n > old.n")
        assert collect_sorted_rows(table) == [
            ("higher", 6),
            ("kept", 5),
            ("lower", 5),
            ("new", 1),
            (None, 7),
        ]


def test_merge_is_idempotent_per_batch(table, pairs):
    table.overwrite(pairs(("a", 1)))
    for batch_id in (0, 0, 1):
        updates_df = pairs(("a", 10), ("b", 10))
        table.merge(
            updates_df,
            ["key"],
            update={"n": "old.n + new.n"},
            batch=Batch("w", batch_id),
        )
    assert collect_sorted_rows(table) == [("a", 21), ("b", 20)]


def test_merge_writes_only_changed_rows(spark, table):
    def get_table_size_bytes() -> int:
        return sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))

    df = spark.range(200_000, numPartitions=40).selectExpr(
        "sha(string(id)) AS key", "0L AS n"
    )
    table.overwrite(df)
    files_before = set(table.read().inputFiles())
    size_before = get_table_size_bytes()
    table.merge(df.filter("id % 500 = 0").selectExpr("key", "1L AS n"), ["key"])
    assert files_before < set(table.read().inputFiles())
    assert get_table_size_bytes() - size_before < 0.01 * size_before
    assert table.read().selectExpr("count(*)", "sum(n)").first() == (200_000, 400)


def test_merges_apply_their_own_update_expressions_and_survive_compaction(table, pairs):
    table.merge(pairs(("a", 1)), ["key"])
    table.merge(pairs(("a", 2)), ["key"])
    table.merge(pairs(("a", 3)), ["key"], update={"n": "old.n * 10 + new.n"})
    table.merge(pairs(("a", 4)), ["key"], update={"n": "old.n * 10 + new.n"})
    assert collect_sorted_rows(table) == [("a", 234)]
    table.compact()
    table.append(pairs(("a", 5)))
    assert collect_sorted_rows(table) == [("a", 234), ("a", 5)]


def test_auto_compaction_bounds_pending_merges(spark, tmp_path, pairs):
    table = ParquetTable(spark, str(tmp_path), fold_after=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 1, 6):
        updates_df = pairs(("a", 10**batch_id))
        table.merge(
            updates_df,
            ["key"],
            update={"n": "old.n + new.n"},
            batch=Batch("w", batch_id),
        )
        assert len(table.read().inputFiles()) <= 3
    assert collect_sorted_rows(table) == [("a", 1_111_111)]


def test_retention_deletes_old_versions_but_keeps_restored_data(table, pairs):
    for version in range(1, 5):
        table.overwrite(pairs(("a", version)))
    table.restore(2)
    for _ in range(2):
        assert table.retain(3) == []
        assert [table.read_version(v).first().n for v in table.versions()] == [3, 4, 2]
        assert len(list(Path(table.path, "_data").iterdir())) == 3
    with pytest.raises(MissingInput):
        table.read_version(2)


def test_retention_lists_but_does_not_delete_folders_from_other_runs(
    spark, table, pairs
):
    for value in range(2):
        table.overwrite(pairs(("a", value)))
    (unreferenced_path,) = ParquetTable(spark, table.path).retain(1)
    assert spark.read.parquet(unreferenced_path).collect() == [("a", 0)]
    assert list(table.versions()) == [2]


def test_compaction_preserves_rows_and_batch_ids_and_supersedes_old_folders(
    table, pairs
):
    for batch_id in range(3):
        table.append(pairs(("a", batch_id)), Batch("w", batch_id))
    assert table.superseded() == []
    table.compact()
    table.append(pairs(("a", 2)), Batch("w", 2))
    assert collect_sorted_rows(table) == [("a", 0), ("a", 1), ("a", 2)]
    assert (len(table.read().inputFiles()), len(table.superseded())) == (1, 3)


def test_replace_partitions_preserves_other_partitions(table, pairs):
    table.replace_partitions(pairs(("a:1", 1), ("b", 2)), "key")
    table.replace_partitions(pairs(("a:1", 3), ("c", 4)), "key")
    assert collect_sorted_rows(table) == [("a:1", 3), ("b", 2), ("c", 4)]


def test_plain_parquet_is_readable_but_rejects_appends(table, pairs):
    pairs(("a", 1)).write.parquet(table.path)
    assert collect_sorted_rows(table) == [("a", 1)]
    with pytest.raises(JobRefused):
        table.append(pairs(("b", 2)))


def test_open_table_uses_format_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(FORMAT_SETTING, "delta")
    assert isinstance(open_table(session, "somewhere"), DeltaTable)
    session.conf.set(FORMAT_SETTING, "csv")
    with pytest.raises(ValueError):
        open_table(session, "somewhere")


def test_scratch_scope_uses_shared_root_and_removes_only_its_own_folders(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(create_scratch_folder(spark, "outside")).parent == root
    paths_before = set(root.iterdir())
    with scratch_scope(), staged(spark.range(3)) as staged_df:
        assert materialize(staged_df).count() == 3
        assert len(set(root.iterdir()) - paths_before) == 2
    assert set(root.iterdir()) == paths_before
