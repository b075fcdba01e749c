"""Test the audit and report queries on synthetic edge cases against hand-computed values."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from cardlake.operators.quality import build_score_log_report
from cardlake.queries.catalog import all_queries
from cardlake.schemas import TABLE_SCHEMAS
from tests.builders import at, bronze_row, make_df, payload, transaction, write_folder
from tests.comparison import collect_rows

MONDAY = date(2025, 3, 3)


def naive_utc_datetime(**offset: float) -> datetime:
    return at(**offset).replace(tzinfo=None)


def make_transaction_on_day(
    days: float, event_id: str, amount: str = "10", label: int = 0, **columns
) -> dict:
    timestamp = at(days=days).isoformat()
    return transaction(event_id, amount, label, event_timestamp=timestamp, **columns)


def score(
    event_id: str, probability: float, hours: float = 0, version: int = 1
) -> tuple:
    return event_id, probability, int(probability > 0.5), version, at(hours=hours)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query and sorts its rows. Omitted tables are empty."""

    def run_query(query_name: str, **tables: list) -> list[tuple]:
        data_dir = write_folder(tmp_path, dict.fromkeys(TABLE_SCHEMAS, ()) | tables)
        return sorted(
            tuple(row.values())
            for row in collect_rows(all_queries()[query_name](spark, data_dir))
        )

    return run_query


def test_reconciliation_counts_duplicates_by_ingest_hour_and_keeps_lowest_position(
    report,
):
    rows = [
        bronze_row(
            payload("a", Amount="5"), 0, partition=1, _ingested_at=at(minutes=59.9)
        ),
        bronze_row(payload("a", Amount="x"), 0),
        bronze_row(payload("a", Amount="7"), 1, _ingested_at=at(hours=1)),
    ]
    assert report("layer_reconciliation", bronze_records=rows) == [
        (naive_utc_datetime(), 2, 1, 1, 0, 0, 5),
        (naive_utc_datetime(hours=1), 1, 0, 0, 1, 7, 0),
    ]


def test_offset_gaps_are_detected_per_partition(report):
    rows = [
        bronze_row(None, n, kafka_timestamp=at(seconds=n)) for n in (5, 6, 9, 1_000_000)
    ]
    assert report(
        "offset_gaps", bronze_records=[*rows, bronze_row("", 7, partition=1)]
    ) == [
        (0, 7, 8, 2, naive_utc_datetime(seconds=6), naive_utc_datetime(seconds=9)),
        (
            0,
            10,
            999_999,
            999_990,
            naive_utc_datetime(seconds=9),
            naive_utc_datetime(seconds=1_000_000),
        ),
    ]


def test_redelivery_audit_compares_schema_fields_as_strings(report):
    payloads = [
        payload("a", Amount="1"),
        payload("a", Amount=1, note="x"),
        payload("b", Amount="1"),
    ]
    payloads += [
        payload("b", Amount="1.0"),
        payload(None),
        payload(None),
        payload("single"),
    ]
    rows = [
        bronze_row(v, n, n // 3, kafka_timestamp=at(seconds=n))
        for n, v in enumerate(payloads)
    ]
    assert report("redelivery_audit", bronze_records=rows) == [
        ("a", 2, 1, 1, False, naive_utc_datetime(), naive_utc_datetime(seconds=1)),
        (
            "b",
            2,
            2,
            2,
            True,
            naive_utc_datetime(seconds=2),
            naive_utc_datetime(seconds=3),
        ),
    ]


def test_field_drift_counts_only_top_level_keys_of_valid_json_objects(report):
    payloads = [
        '{"Amount": null, "amount": {"V1": 1}}',
        '{"Amount": 1}',
        "{}",
        '{"V2": "1\n}',
        "[]",
    ]
    rows = [bronze_row(value, offset) for offset, value in enumerate(payloads)]
    assert report("payload_field_drift", bronze_records=rows) == [
        (MONDAY, "Amount", 2, 1, 1, True),
        (MONDAY, "amount", 1, 0, 2, False),
    ]


def test_ingest_lag_allows_negative_values_and_interpolates_percentile(report):
    rows = [
        bronze_row(None, n, _ingested_at=at(seconds=s))
        for n, s in enumerate((-1.5, 0.5, 10))
    ]
    assert report("ingest_lag", bronze_records=rows) == [
        (0, naive_utc_datetime(), 3, 3, approx(9.05), 10)
    ]


def test_replayed_transactions_reference_earliest_row_with_same_content(report):
    rows = [
        transaction("a", _ingested_at=at(hours=1)),
        transaction("c", v1=-0.0),
        transaction("b"),
    ]
    rows.append(transaction("d", source_time=""))
    actual = report("replayed_transactions", card_transactions=rows)
    assert actual == [("a", "b", 10, 3), ("c", "b", 10, 3)]


def test_equal_timestamp_in_different_format_is_not_late(report):
    timestamps = [
        "2025-03-03T02:00:00Z",
        "2025-03-03 03:00:00+01:00",
        "junk",
        "2025-03-03T01:59:59.5",
    ]
    rows = [
        transaction(str(n), event_timestamp=t, _kafka_offset=n)
        for n, t in enumerate(timestamps)
    ]
    rows.append(transaction("elsewhere", _kafka_partition=1))
    assert report("late_events", card_transactions=rows) == [
        (
            "3",
            0,
            naive_utc_datetime(hours=2, seconds=-0.5),
            naive_utc_datetime(hours=2),
            500_000,
        )
    ]


def test_feature_profile_excludes_non_finite_values(report):
    rows = [transaction(str(v), v1=v) for v in (1.0, 3.0, math.inf)] + [
        transaction("f", label=1)
    ]
    assert [
        row
        for row in report("feature_profile", card_transactions=rows)
        if row[1] == "v1"
    ] == [
        (0, "v1", 2, 2, approx(2**0.5), 1, 3),
        (1, "v1", 1, 0, None, 0, 0),
    ]


def test_feature_drift_measures_smoothed_shift_from_first_to_last_bucket(report):
    recent_records = [bronze_row(payload("new", V1="1", Amount="10"), 0)]
    actual = report(
        "feature_drift",
        card_transactions=[transaction("a")],
        bronze_records=recent_records,
    )
    assert [row for row in actual if row[3]] == [
        ("v1", 1, 1, approx(2 / 11 * math.log(2)))
    ]


def test_rolling_weekly_fraud_rate_includes_six_preceding_calendar_days(report):
    rows = [
        make_transaction_on_day(0, "a", label=1),
        make_transaction_on_day(6, "b"),
        make_transaction_on_day(7, "c"),
    ]
    scores = [
        score("a", 0.9),
        score("b", 0.9),
        score("b", 0.1, hours=1),
        score("c", 1.5),
    ]
    assert report("daily_fraud_trend", card_transactions=rows, model_scores=scores) == [
        (MONDAY, 1, 10, 1, 1, 1, 1, 1, 1),
        (date(2025, 3, 9), 1, 10, 0, 1, 0, 0, 0, 0.5),
        (date(2025, 3, 10), 1, 10, 0, 0, 0, 0, 0, 0),
    ]


def test_top_fraud_merchants_returns_ten_and_breaks_ties_by_merchant_key(report):
    rows = [transaction(str(n), "5", 1, v4=float(n)) for n in range(11)]
    rows += [
        transaction("refund", "-1", 1),
        transaction("more", "2", 1, v1=1.0, v4=7.0),
    ]
    actual = report(
        "top_fraud_merchants", card_transactions=[*rows, transaction("ok", v4=7.0)]
    )
    assert actual[0] == (MONDAY, 1, 7, 0, 0, 3, 2, 7, 2)
    assert [row[2] for row in actual] == [7, 1, 2, 3, 4, 5, 6, 8, 9, 10]


def test_fraud_distribution_shares_sum_to_one_per_class_and_bin(report):
    rows = [transaction("a", "-1"), transaction("b", "10"), transaction("c", "99", 1)]
    assert report("fraud_distribution", card_transactions=rows) == [
        (0, "low", 1, -1, 0.5, 1),
        (0, "medium", 1, 10, 0.5, 0.5),
        (1, "medium", 1, 99, 1, 0.5),
    ]


def test_stage_audit_uses_latest_stage_as_of_scoring_time(report):
    stages = [(2, 1, 1, "Production", at(hours=1)), (1, 1, 1, "Staging", at(hours=1))]
    scores = [
        score("a", 0.9),
        score("a", 0.9),
        score("a", 0.1, hours=1),
        score("b", 7.0, hours=2),
    ]
    assert report("score_stage_audit", model_scores=scores, model_stages=stages) == [
        (
            1,
            "Production",
            2,
            1,
            naive_utc_datetime(hours=1),
            naive_utc_datetime(hours=2),
        ),
        (1, "Unregistered", 1, 1, naive_utc_datetime(), naive_utc_datetime()),
    ]


def test_f1_tie_selects_higher_threshold(report):
    rows = [transaction(event_id, label=int(event_id in "ad")) for event_id in "abcd"]
    scores = list(map(score, "abcd", (0.9, 0.7, 0.5, 0.3)))
    actual = report("best_f1_threshold", card_transactions=rows, model_scores=scores)
    assert actual == [(1, 0.9, 1, 0.5, approx(2 / 3), 0.75)]


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(report):
    rows = [transaction(event_id, label=int(event_id == "d")) for event_id in "abcd"]
    scores = list(map(score, "abcd", (0.3, 0.29999, 0.9, 1.0)))
    assert report("score_calibration", card_transactions=rows, model_scores=scores) == [
        (1, 2, 1, 0, 0.29999, 0),
        (1, 3, 1, 0, 0.3, 0),
        (1, 9, 2, 1, 0.95, 0.5),
    ]


def make_decision_stump(
    version: int,
    tree: int,
    feature: int,
    threshold: float,
    left_rate: float,
    right_rate: float,
) -> list:
    """Build a single-split tree whose equally weighted leaves have the given fraud rates."""
    return [
        (
            version,
            tree,
            0,
            feature,
            threshold,
            1,
            2,
            2 - left_rate - right_rate,
            left_rate + right_rate,
        ),
        (version, tree, 1, 0, 0.0, -1, -1, 1 - left_rate, left_rate),
        (version, tree, 2, 0, 0.0, -1, -1, 1 - right_rate, right_rate),
    ]


def test_alert_explanations_attribute_contributions_to_split_features(report):
    assert report(
        "alert_explanations",
        card_transactions=[
            transaction("at the threshold", "10"),
            transaction("above", "10.01"),
        ],
        model_stages=[(1, 1, 1, "Production", at())],
        forest_nodes=make_decision_stump(1, 0, 29, 10.0, 0.0, 1.0)
        + make_decision_stump(1, 1, 2, 0.0, 0.25, 0.75),
    ) == [("above", "amount", 0.25, 0.625), ("above", "v2", -0.125, 0.625)]


def test_rollback_rescore_reports_alert_changes_for_rolled_back_models(report):
    stages = [(1, 1, 1, "Production", at()), (2, 2, 2, "Production", at(hours=1))]
    stages += [(3, 3, 3, "Production", at(hours=3))]
    stages += [
        (version + 2, version, version, "Archived", at(hours=4)) for version in (2, 3)
    ]
    rows = [
        bronze_row(payload(str(n), Amount=n), n, _ingested_at=at(hours=n))
        for n in range(5)
    ]
    nodes = make_decision_stump(1, 0, 29, 1.0, 0.0, 1.0) + make_decision_stump(
        2, 0, 29, 1.0, 1.0, 0.5
    )
    actual = report(
        "rollback_rescore", bronze_records=rows, model_stages=stages, forest_nodes=nodes
    )
    assert actual == [
        (0, 1, "1", 1, 2, 1, 1, 0, "lifted"),
        (0, 2, "2", 2, 2, 1, 0.5, 1, "raised"),
        (0, 3, "3", 3, 3, 1, None, 1, None),
    ]


def test_scoring_latency_uses_first_valid_score(report):
    scores = [
        score("a", math.nan),
        score("a", 0.1, 2),
        score("a", 0.1, 9),
        score("b", 0.1, 4),
    ]
    rows = map(transaction, "abc")
    actual = report("scoring_latency", card_transactions=rows, model_scores=scores)
    assert actual == [(MONDAY, 3, 2, 1, 3 * 3600, 4 * 3600)]


@pytest.mark.parametrize("unknown_label", [0, 1])
def test_merchant_fraud_rate_ignores_labels_within_label_delay(report, unknown_label):
    rows = [
        make_transaction_on_day(0, "a", label=1),
        make_transaction_on_day(1, "b", label=unknown_label),
        make_transaction_on_day(8, "c"),
    ]
    assert report("merchant_fraud_rate_as_of", card_transactions=rows) == [
        ("a", 0, 0, None),
        ("b", 0, 0, None),
        ("c", 1, 1, 1),
    ]


@pytest.mark.parametrize(
    "later", [[], [score("a", 0.01, 24.1), score("c", 0.99, 72)]], ids=bool
)
def test_daily_precision_ignores_scores_after_end_of_day(report, later):
    rows = [transaction("a", "7", 1), transaction("b"), transaction("c", label=1)]
    scores = [score("a", 0.9), score("b", 0.1), score("b", 0.4, hours=24), *later]
    actual = report(
        "daily_precision_at_100", card_transactions=rows, model_scores=scores
    )
    assert actual == [(MONDAY, 2, 0.4, 1, 7, 0.5, 0.5)]


def test_card_exposure_window_is_one_to_seven_days_before_first_fraud(report):
    purchases = [
        make_transaction_on_day(day, str(day), label=int(day >= 8), v4=float(day))
        for day in (0, 1, 8, 9)
    ]
    rows = [*purchases, make_transaction_on_day(1, "other card", v1=1.0, v4=1.0)]
    assert report("common_points_of_purchase", card_transactions=rows) == [
        (1, 0, 0, 2, 1, 0.5)
    ]


def test_label_maturity_counts_fraud_from_first_chargeback_unless_withdrawn(report):
    label_reports = [
        (1, "a", True, at(days=1)),
        (2, "b", True, at(days=1, microseconds=1)),
    ]
    label_reports += [
        (3, "c", True, at()),
        (4, "c", False, at()),
        (5, "a", None, at(days=2)),
    ]
    rows = [transaction(event_id, "0.5") for event_id in "abc"]
    actual = report(
        "label_maturity", card_transactions=rows, label_reports=label_reports
    )
    assert actual[:2] == [
        (MONDAY, 1, 2, 1, Decimal("0.5"), 0.5),
        (MONDAY, 2, 2, 2, 1, 1),
    ]
    assert len(actual) == 90


@pytest.mark.parametrize(
    "others", [0, 2400], ids=["as hot events", "among many events"]
)
def test_score_log_report_counts_null_empty_and_duplicate_keys(spark, others):
    scores = [
        *(score("a", 0.1, hours) for hours in (0, 0, 1)),
        *[("a", math.nan, 7, 1, None)] * 2,
        score("a", 0.1, hours=1, version=2),
        *[score(None, 0.1, version=3), score("", 0.1, version=3)] * 2,
        *[score("twice", 1.5, version=4)] * 2,
        *[("A", None, None, None, None)] * 2,
        *(score(f"other {number}", 0.1, version=9) for number in range(others)),
    ]
    transactions_df = make_df(
        spark, "card_transactions", map(transaction, ["a", None, "twice", "twice"])
    )
    rows = build_score_log_report(
        make_df(spark, "model_scores", scores), transactions_df
    ).collect()
    assert {row[0]: row[1:] for row in rows if row.model_version != 9} == {
        1: (5, 1, 3, 2, 2, 0, False),
        2: (1, 1, 0, 0, 0, 0, True),
        3: (4, 2, 2, 0, 0, 2, False),
        # A score is counted once per transaction with the same event ID.
        4: (4, 2, 2, 4, 0, 0, False),
        None: (2, 1, 2, 2, 2, 2, False),
    }
