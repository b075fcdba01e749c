"""Test exact deduplication across batches, reruns and sessions."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardlake.errors import JobRefused
from cardlake.llm import queries, queries_sql
from cardlake.llm.digest_index import DigestIndex, find_new_digests
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    get_query_plan,
)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "an index")


def collect_dedup_results(df) -> list[tuple]:
    return sorted(df.select("doc_id", "keep_id", "group_size", "kept").collect())


def test_deduplicates_across_sessions_and_reruns_are_idempotent(spark, path):
    first_result_df = DigestIndex(spark, path, buckets=4).add(
        create_documents_df(spark, [(1, "a"), (2, "A")]), "one"
    )
    assert collect_dedup_results(first_result_df) == [(1, 2, 2, False), (2, 2, 2, True)]
    new_session = spark.newSession()
    for _ in range(2):
        batch_df = create_documents_df(
            new_session, [(2, "a"), (9, "a"), (3, "é"), (4, "É")]
        )
        assert collect_dedup_results(
            DigestIndex(new_session, path, buckets=7).add(batch_df, "two")
        ) == [
            (2, 2, 2, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (9, 2, 2, False),
        ]
    assert spark.read.parquet(path).count() == 3


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, path, capsys):
    index = DigestIndex(spark, path, buckets=5)
    index.add(create_documents_df(spark, [(1, "a")]), "one")
    with index.table() as table_name:
        plan = get_query_plan(
            find_new_digests(spark.read.parquet(path), spark.table(table_name)), capsys
        )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("buckets", [None, 5])
def test_compacted_index_has_one_sorted_file_per_bucket_and_accepts_new_batches(
    spark, path, buckets
):
    index = DigestIndex(spark, path, buckets=2)
    index.add(
        create_documents_df(spark, [(n, str(n)) for n in range(90)]),
        "one",
        instalments=3,
    )
    compacted_index = index.compacted(f"{path} 2", buckets)
    digests_per_file = [
        pq.read_table(f)["digest"].to_pylist()
        for f in Path(f"{path} 2").glob("*.parquet")
    ]
    assert len(digests_per_file) == compacted_index.buckets == (buckets or 2)
    assert all(digests == sorted(digests) for digests in digests_per_file)
    result_df = compacted_index.add(
        create_documents_df(spark, [(100 + n, str(n)) for n in range(91)]), "two"
    )
    assert collect_dedup_results(result_df) == [
        (100 + n, n, 1, False) for n in range(90)
    ] + [(190, 190, 1, True)]
    assert spark.read.parquet(path).count() == 90
    with pytest.raises(JobRefused):
        compacted_index.compacted(path)


def test_rejects_directory_with_non_index_files(spark, path):
    spark.range(1).write.parquet(path)
    with pytest.raises(JobRefused):
        DigestIndex(spark, path)


@pytest.mark.parametrize("instalments", [1, 3])
def test_handles_edge_case_rows(spark, path, instalments):
    rows = (
        DigestIndex(spark, path)
        .add(create_documents_df(spark, EDGE_CASE_ROWS), "one", instalments)
        .collect()
    )
    assert Counter(row[:4] for row in rows if row.group_size > 1) == Counter(
        [(None, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)]
        + [(4, 5, 3, False), (4, 5, 3, False), (5, 5, 3, True)]
    )
    assert (
        sum(row.kept and row.keep_id == row.doc_id for row in rows)
        == len(EDGE_CASE_ROWS) - 4
    )


def test_keeps_one_unchanged_row_per_duplicate_group(spark, path):
    docs = create_documents_df(
        spark, [(1, "a"), (2, "A"), (2, "A"), (None, None), (None, None), (3, "b")]
    )
    unique_rows = DigestIndex(spark, path).keep_new(docs, "one").collect()
    assert Counter(row[:2] for row in unique_rows) == Counter(
        [(2, "A"), (None, None), (3, "b")]
    )
    assert_extra_columns_preserved(unique_rows)


def test_handles_empty_input(spark, path):
    assert (
        DigestIndex(spark, path)
        .add(create_documents_df(spark, []), "one", instalments=2)
        .collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATES_SQL, sample_dir)
