"""Test feature transformations against manually calculated values."""

import math
from decimal import Decimal

import pytest

from cardlake.operators import features
from cardlake.schemas import FEATURES
from tests.builders import at, make_df, transaction


def create_transaction_series(spark, amounts, minutes=None):
    """Create transactions with ascending IDs, one minute apart or at the offsets in `minutes`."""
    timestamps = [
        m if m is None else at(minutes=m).isoformat()
        for m in minutes or range(len(amounts))
    ]
    rows = [
        transaction(f"{index:03}", amount, event_timestamp=timestamp)
        for index, (amount, timestamp) in enumerate(
            zip(amounts, timestamps, strict=True)
        )
    ]
    return make_df(spark, "card_transactions", rows)


def collect_column(df, column: str) -> list:
    return [row[column] for row in df.sort("event_id").collect()]


def test_amount_bins_include_lower_bound(spark):
    amounts = ["-1", "9.99", "10", "99.99", "100", "999.99", "1000", "5000"]
    bins = collect_column(
        features.with_amount_bin(create_transaction_series(spark, amounts)),
        "amount_bin",
    )
    assert bins == [
        "low",
        "low",
        "medium",
        "medium",
        "high",
        "high",
        "very_high",
        "very_high",
    ]


def test_computes_all_silver_features(spark):
    rows = [
        transaction("a", "10", event_timestamp="2025-03-02T00:10:00"),
        transaction("b", "20", event_timestamp="2025-03-03T06:59:59"),
        transaction("c", "30", event_timestamp="2025-03-09T02:00:00+08:00"),
    ]
    silver_df = features.with_silver_features(make_df(spark, "card_transactions", rows))
    assert [
        tuple(row) for row in silver_df.sort("event_id").select(*FEATURES).collect()
    ] == [
        pytest.approx((0, 1, 0.0, 1.0, "medium", 10.0, -1.0, False)),
        pytest.approx((6, 2, 1.0, 0.0, "medium", 15.0, 0.0, False)),
        pytest.approx((18, 7, -1.0, 0.0, "medium", 20.0, 1.0, False)),
    ]


def test_trailing_mean_respects_window_size(spark):
    df = create_transaction_series(spark, ["1", "2", "3", "4", "5", "6", "70"])
    assert collect_column(features.with_trailing_mean(df), "avg_amount_last_5")[3:] == [
        2.5,
        3,
        4,
        17.6,
    ]
    assert collect_column(features.with_trailing_mean(df, size=2), "avg_amount_last_2")[
        5:
    ] == [5.5, 38]


def test_refunds_cancel_exactly_in_trailing_mean(spark):
    means_df = features.with_trailing_mean(
        create_transaction_series(spark, ["0.10", "0.20", "-0.30"])
    )
    assert collect_column(means_df, "avg_amount_last_5")[-1] == 0


def test_high_amount_requires_zscore_strictly_above_threshold(spark):
    df = create_transaction_series(spark, ["-2", "2", *["0"] * 7])
    assert collect_column(features.with_zscore(df), "amount_zscore")[:2] == [-2, 2]
    assert not any(collect_column(features.with_zscore(df), "is_high_amount"))
    assert collect_column(features.with_zscore(df, threshold=1.9), "is_high_amount")[
        :2
    ] == [False, True]


@pytest.mark.parametrize("amounts", [[], ["5"], ["0.10"] * 7])
def test_zscore_is_null_without_variance(spark, amounts):
    scored_df = features.with_zscore(create_transaction_series(spark, amounts)).select(
        "amount_zscore", "is_high_amount"
    )
    assert scored_df.collect() == [(None, None)] * len(amounts)


def test_zscores_preserve_cent_precision_for_large_amounts(spark):
    df = create_transaction_series(
        spark, [Decimal("9000000000000000") + Decimal(c) / 100 for c in (1, 2, 3)]
    )
    assert collect_column(features.with_zscore(df), "amount_zscore") == pytest.approx(
        [-1, 0, 1]
    )
    as_of_zscores = collect_column(features.zscores_as_of(df), "amount_zscore")
    assert as_of_zscores == [None, None, pytest.approx(1.5 * math.sqrt(2))]


def test_as_of_zscores_use_only_strictly_earlier_rows(spark):
    df = create_transaction_series(
        spark, ["4", "4", "1", "7", "10", "99"], minutes=[0, 0, 1, 1, 2, None]
    )
    scored_df = features.zscores_as_of(df)
    assert collect_column(scored_df, "prior_count") == [0, 0, 2, 2, 4, None]
    assert collect_column(scored_df, "amount_zscore") == [
        *[None] * 4,
        pytest.approx(math.sqrt(6)),
        None,
    ]


def test_velocity_includes_ties_and_excludes_window_start(spark):
    df = create_transaction_series(
        spark, ["1", "2", "4", "8", "16"], minutes=[0, 30, 60, 60, None]
    )
    half_hour_micros = 1_800_000_000
    assert features.customer_velocity(df).sort("event_id").drop(
        "event_id"
    ).collect() == [
        (1, 1, None),
        (2, 3, half_hour_micros),
        (3, 14, half_hour_micros),
        (3, 14, half_hour_micros),
        (None, None, None),
    ]
