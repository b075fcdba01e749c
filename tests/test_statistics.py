"""Test order statistics, correlations and approximations against exact NumPy and DuckDB values."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardlake.operators import selection
from cardlake.operators.correlation import pairwise_correlation
from cardlake.queries import evaluation, evaluation_sql, features, gold, profiling
from cardlake.queries.common_sql import TIMED_TRANSACTIONS
from cardlake.schemas import CUSTOMER_KEY, MERCHANT_KEY
from cardlake.sources.datasets import create_small_df
from tests.comparison import run_duckdb_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def generate_edge_case_groups() -> dict[str, list[float]]:
    rng = Random(3)
    return {
        "single": [4.0],
        "constant": [2.5] * 50,
        "both signs": [rng.choice([0.0, -0.0, rng.gauss(0, 1e6)]) for _ in range(300)],
        "crowded": [1e9 + rng.random() for _ in range(500)],
        "far apart": [10.0 ** rng.randrange(-300, 300) for _ in range(100)],
    }


@pytest.mark.parametrize("max_sorted_rows", [10, selection.MAX_SORTED_ROWS])
@pytest.mark.parametrize("percent", [0, 50, 95, 100])
def test_exact_percentiles(spark, monkeypatch, percent, max_sorted_rows):
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", max_sorted_rows)
    groups = generate_edge_case_groups()
    df = create_small_df(
        spark, "g string, x double", [(g, x) for g in groups for x in groups[g]]
    )
    actual = dict(selection.exact_percentile(df, ["g"], "x", percent, "p").collect())
    expected = {
        group: np.percentile(values, percent) for group, values in groups.items()
    }
    assert actual == pytest.approx(expected, rel=1e-13, abs=0)


def test_out_of_range_rank_returns_no_row(spark):
    df = spark.range(10, 15).selectExpr("0 AS g", "id")
    result_df = selection.select_values_at_ranks(
        df, ["g"], ["id"], lambda n: [lit(0), n, n + 1]
    )
    assert result_df.select("group_size", "slot", "id").collect() == [(5, 1, 14)]


@pytest.mark.parametrize("max_sorted_rows", [1, selection.MAX_SORTED_ROWS])
def test_cumulative_row_count_includes_ties(spark, monkeypatch, max_sorted_rows):
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", max_sorted_rows)
    df = spark.range(300).selectExpr("0 AS g", "1000 + id div 3 AS x")
    result_df = selection.select_values_at_ranks(df, ["g"], ["x"], lambda n: [n - 100])
    assert result_df.select("x", "rows_up_to").collect() == [(1066, 201)]


def test_correlation_excludes_non_finite_values_pairwise(spark):
    values = np.random.default_rng(5).normal(size=(400, 4))
    values[:, 1] += values[:, 0] + 1e8
    values[::7, 2], values[::11, 0], values[:, 3] = np.inf, np.nan, 0.1
    df = create_small_df(
        spark, "a double, b double, c double, d double", values.tolist()
    )
    for pair in pairwise_correlation(df.repartition(5), "abcd").collect():
        pair_values = values[
            :, ["abcd".index(pair.feature_a), "abcd".index(pair.feature_b)]
        ]
        pair_values = pair_values[np.isfinite(pair_values).all(axis=1)]
        expected = (
            None
            if pair.feature_b == "d"
            else pytest.approx(np.corrcoef(pair_values.T)[0, 1])
        )
        assert (pair.row_count, pair.correlation) == (len(pair_values), expected)


def is_near_percentile(estimate: float, values: list, percent: int) -> bool:
    """Return whether the estimate's rank error is at most 0.1% of the number of values."""
    sorted_values = sorted(map(float, values))
    count = len(values)
    min_rank = max(1, math.floor((percent / 100 - 0.001) * count))
    max_rank = min(count, math.ceil((percent / 100 + 0.001) * count) + 1)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_feature_quantiles(spark, data_dir):
    transactions = run_duckdb_sql(
        "SELECT * EXCLUDE (_ingested_at) FROM card_transactions", data_dir
    )
    estimates = profiling.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == (203 if transactions else 0)
    for feature, percent, count, estimate in estimates:
        assert count == len(transactions)
        assert is_near_percentile(
            estimate, [row[feature] for row in transactions], percent
        )


def test_approx_p95_by_hour(spark, data_dir):
    amounts_by_hour = defaultdict(list)
    for row in run_duckdb_sql(
        f"SELECT hour(event_time) h, amount FROM ({TIMED_TRANSACTIONS})", data_dir
    ):
        amounts_by_hour[row["h"]].append(row["amount"])
    estimates = sorted(gold.approx_p95_by_hour(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [
        (hour, len(amounts_by_hour[hour])) for hour in range(24)
    ]
    for hour, count, estimate in estimates:
        assert (
            is_near_percentile(estimate, amounts_by_hour[hour], 95)
            if count
            else estimate is None
        )


def test_approx_customers_per_merchant(spark, data_dir):
    sql = "SELECT v4, v5, v6, count(*) n, count(DISTINCT (v1, v2, v3)) customers"
    exact_rows = run_duckdb_sql(
        f"{sql} FROM card_transactions GROUP BY ALL ORDER BY ALL", data_dir
    )
    estimates = sorted(gold.approx_customers_per_merchant(spark, data_dir).collect())
    for (*actual, estimate), row in zip(estimates, exact_rows, strict=True):
        *expected, customer_count = row.values()
        assert actual == expected
        assert estimate == pytest.approx(customer_count, rel=0.03)


def test_approx_weekly_auc(spark, data_dir):
    exact_rows = run_duckdb_sql(
        f"FROM ({evaluation_sql.WEEKLY_ROC_AUC}) ORDER BY ALL", data_dir
    )
    estimates = sorted(evaluation.approx_weekly_auc(spark, data_dir).collect())
    for (*actual, estimate), row in zip(estimates, exact_rows, strict=True):
        *expected, auc = row.values()
        assert actual == expected
        assert estimate == (auc if auc is None else pytest.approx(auc, abs=0.005))


def test_customer_and_merchant_ids_map_one_to_one_to_keys(spark, data_dir):
    rows = features.customer_merchant_ids(spark, data_dir).collect()
    for id_column, key_columns in (
        ("customer_id", CUSTOMER_KEY),
        ("merchant_id", MERCHANT_KEY),
    ):
        pairs = {
            (row[id_column], tuple(row[column] for column in key_columns))
            for row in rows
        }
        assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
