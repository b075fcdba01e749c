"""Test the operators under large-corpus conditions: no broadcasts, data skew and task failures."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, spark_partition_id

from cardlake.llm.digest_index import DigestIndex
from cardlake.llm.line_dedup import remove_repeated_lines
from cardlake.llm.simhash import near_duplicate_groups
from tests.test_scaling import fail_first_task_attempt

ROWS = 9_000


@pytest.fixture
def docs(large_session) -> DataFrame:
    """Skewed documents (a third share the same text), read by tasks that fail on the first attempt."""
    text_expr = "IF(id % 3 = 0, 'one text', sha(string(id))) AS text"
    return fail_first_task_attempt(
        large_session.range(ROWS).selectExpr("id AS doc_id", text_expr)
    )


def collect_with_task_ids(df: DataFrame) -> list:
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == ROWS
    assert max(Counter(row.task for row in rows).values()) < ROWS / 6
    return rows


def test_exact_dedup_handles_skew(docs, tmp_path):
    rows = collect_with_task_ids(
        DigestIndex(docs.sparkSession, str(tmp_path)).add(docs, "all")
    )
    assert all(
        row.keep_id == (row.doc_id if row.doc_id % 3 else ROWS - 3) for row in rows
    )


def test_near_dedup_handles_skew(docs):
    rows = collect_with_task_ids(near_duplicate_groups(docs))
    assert all(
        row.component_id == (row.doc_id if row.doc_id % 3 else 0) for row in rows
    )


def test_line_dedup_handles_many_lines_one_edit_apart(docs):
    footer = expr(
        "'\\nPrinted on page ' || decode(unhex(hex(19968 + doc_id)), 'UTF-16BE')"
    )
    rows = collect_with_task_ids(
        remove_repeated_lines(docs.withColumn("text", concat("text", footer)))
    )
    expected = Counter({(): 1, (0, 1): ROWS // 3 - 1, (1,): 2 * ROWS // 3})
    assert Counter(tuple(row.removed_lines) for row in rows) == expected
