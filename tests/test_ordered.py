"""Test range-partitioned windows against plain Python calculations over the full dataset."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list

from cardlake.operators import ranges
from cardlake.operators.ordered import (
    running_max,
    running_sum,
    with_lookback,
    with_running,
)
from cardlake.sources.datasets import create_small_df

SCHEMA = "id int, party string, time long, value long"


def generate_skewed_rows(count: int) -> list[tuple]:
    """Generate rows with nullable `party` and `time`, each with a hot key in a third of rows."""
    rng = Random(count)

    def sample_skewed_key(value):
        return rng.choice([type(value)(50), rng.choice([None, value]), value])

    return [
        (
            n,
            sample_skewed_key(str(rng.randrange(30))),
            sample_skewed_key(rng.randrange(99)),
            n * n % 101,
        )
        for n in range(count)
    ]


def nulls_first_key(time: int | None) -> int:
    return -1 if time is None else time


@pytest.fixture(params=[4, 37], ids="{}-ranges".format)
def any_range_count(request, monkeypatch):
    monkeypatch.setattr(ranges, "MIN_RANGES", request.param)


@pytest.mark.usefixtures("any_range_count")
@pytest.mark.parametrize("partition_by", [[], ["party"]])
@pytest.mark.parametrize(("count", "lookback"), [(3, 4), (400, 1), (5000, 4)])
def test_lookback_spans_range_boundaries(spark, count, lookback, partition_by):
    rows = generate_skewed_rows(count)
    ids_by_partition, expected = {}, {}
    for row_id, party, _, _ in sorted(
        rows, key=lambda row: (nulls_first_key(row[2]), row[0])
    ):
        partition_row_ids = ids_by_partition.setdefault(
            party if partition_by else None, []
        )
        partition_row_ids.append(row_id)
        expected[row_id] = partition_row_ids[-lookback - 1 :]

    result_df = with_lookback(
        create_small_df(spark, SCHEMA, rows),
        lambda window: {
            "ids": collect_list("id").over(window.rowsBetween(-lookback, 0))
        },
        order_by=["time", "id"],
        partition_by=partition_by,
        lookback=lookback,
    )
    assert sorted(result_df.select("id", "ids").collect()) == sorted(expected.items())


@pytest.mark.usefixtures("any_range_count")
@pytest.mark.parametrize("partition_by", [[], ["party"]])
@pytest.mark.parametrize("count", [1, 600])
def test_running_aggregates_span_range_boundaries(spark, count, partition_by):
    rows = generate_skewed_rows(count)

    def compute_expected(row_id, party, time, _):
        partition_rows = [
            (nulls_first_key(t), v)
            for _, p, t, v in rows
            if p == party or not partition_by
        ]
        prior_values = [
            value for t, value in partition_rows if t < nulls_first_key(time)
        ]
        sum_with_ties = sum(
            value for t, value in partition_rows if t <= nulls_first_key(time)
        )
        return (
            row_id,
            sum_with_ties,
            sum(prior_values) if prior_values else None,
            max(prior_values, default=None),
        )

    aggregates = {
        "with_ties": running_sum(col("value"), include_ties=True),
        "before": running_sum(col("value"), include_ties=False),
        "highest": running_max(col("value"), include_ties=False),
    }
    df = create_small_df(spark, SCHEMA, rows)
    result_df = with_running(df, aggregates, order_by="time", partition_by=partition_by)
    assert sorted(result_df.select("id", *aggregates).collect()) == [
        compute_expected(*row) for row in rows
    ]


@pytest.mark.usefixtures("any_range_count")
def test_hot_key_is_split_across_balanced_ranges(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, 0, id % 1000) AS party", "id")
    key_ranges = ranges.compute_key_ranges(df, ["party", "id"])
    range_sizes = dict(key_ranges.place(df, "range").groupBy("range").count().collect())
    assert max(range_sizes.values()) < 1.5 * 300_000 / ranges.MIN_RANGES


@pytest.mark.usefixtures("any_range_count")
@pytest.mark.parametrize("hot", ["NULL", "123456"])
def test_hot_sort_key_produces_exactly_one_boundary(spark, hot):
    df = spark.range(300_000).selectExpr(f"IF(id % 3 = 0, {hot}, id) AS time")
    boundaries = ranges.compute_key_ranges(df, ["time"]).cuts
    assert boundaries.count("{}" if hot == "NULL" else f'{{"time":{hot}}}') == 1


def test_string_ranges_follow_code_point_order(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MIN_RANGES", 16)
    texts = sorted(
        f"{prefix}{n}"
        for prefix in ("", "a", '"', "～", "\U0001f4b3")
        for n in range(20)
    )
    df = create_small_df(spark, "text string", [(text,) for text in texts])
    range_by_text = dict(
        ranges.compute_key_ranges(df, ["text"]).place(df, "range").collect()
    )
    range_ids = [range_by_text[text] for text in texts]
    assert range_ids == sorted(range_ids)
    assert max(Counter(range_ids).values()) < 10


def test_range_count_exceeds_shuffle_partitions_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_ROWS_PER_RANGE", 2_000)
    assert 45 <= ranges.compute_key_ranges(spark.range(100_000), ["id"]).count <= 55
