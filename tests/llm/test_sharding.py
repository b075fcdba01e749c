"""Tests for histogram-sort sharding: balance, ordering, skewed keys and output files."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from cardlake.llm import queries
from cardlake.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    numbered,
    get_query_plan,
)


def assert_contiguous_slots(rows: list) -> None:
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def assert_balanced(rows: list, num_shards: int) -> None:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    target_size = sizes.total() / num_shards
    max_deviation = max(TOLERANCE * target_size, max(row.size for row in rows) / 2)
    for end in range(1, num_shards + 1):
        assert (
            abs(sum(sizes[shard] for shard in range(end)) - end * target_size)
            <= max_deviation
        )


def test_only_hot_key_is_split_across_shards(spark):
    rng = Random(12)
    texts = ["h" * 100] * 3000 + [
        f"{n} " * rng.randrange(1, 40) for n in range(3000)
    ] * 2
    sharded_df = assign_shards(numbered(spark, [*texts, "x" * 1000]), 12)
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert_balanced(rows, 12)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "h" * 100
    ]


def test_single_shard_is_sorted_in_parallel_with_one_shuffle(spark, capsys):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    sharded_df = assign_shards(docs_df, 1)
    plan = get_query_plan(sharded_df, capsys)
    assert (plan.count("Exchange"), plan.count("Python")) == (1, 0)
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows).values()) < 2200


def test_output_files_are_sorted_by_custom_key(spark, tmp_path):
    docs_df = spark.range(-500, 500).selectExpr("id AS doc_id", "'text' AS text")
    sharded_df = assign_shards(docs_df, 2, key=expr("doc_id * doc_id * doc_id"))
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert len(files) > 2
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == list(range(-500, 500))


def test_handles_edge_case_rows(spark):
    rows = assign_shards(create_documents_df(spark, EDGE_CASE_ROWS), 40).collect()
    expected = Counter(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected
    assert_contiguous_slots(rows)
    assert_balanced(rows, 40)
    assert_extra_columns_preserved(rows)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), 0)


def test_query_produces_forty_balanced_shards(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == queries.read_table(spark, sample_dir).count()
    )
    assert_contiguous_slots(rows)
    assert_balanced(rows, 40)
