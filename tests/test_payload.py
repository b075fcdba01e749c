"""Test payload parsing, validation and deduplication. Malformed messages are synthetic."""

import json
from decimal import Decimal
from random import Random

from cardlake.operators.dedupe import deduplicate_events, deduplicate_within_batches
from cardlake.operators.payload import (
    clean_events,
    drop_invalid,
    parse_payloads,
    to_bronze,
)
from cardlake.operators.quality import with_rejection_reason
from cardlake.schemas import PAYLOAD_COLUMNS, PAYLOAD_FIELDS
from tests.builders import (
    ABSENT,
    make_bronze_df,
    bronze_row,
    make_df,
    payload,
    topic_record,
    transaction,
)


def collect_parsed_payloads(spark, values) -> list:
    return parse_payloads(make_bronze_df(spark, values)).sort("_kafka_offset").collect()


def test_bronze_preserves_raw_messages(spark):
    values = [None, b"", " ü ".encode(), b"\xff"]
    records_df = make_df(
        spark, "topic_records", [topic_record(v, n) for n, v in enumerate(values)]
    )
    rows = to_bronze(records_df).sort("_kafka_offset").collect()
    assert [row.value for row in rows] == [None, "", " ü ", "\ufffd"]
    assert all(row._ingested_at for row in rows)


def test_parsing_preserves_field_values(spark):
    cases = {
        '{"Amount": " 1.50 "}': " 1.50 ",
        '{"Amount": ""}': "",
        '{"Amount": null}': None,
        '{"amount": "1"}': None,
        '{"x": {"Amount": "1"}}': None,
        r'{"Amount": "a\"b\u00fc"}': 'a"bü',
        '{"Amount": "x: 1.50, y"}': "x: 1.50, y",
    }
    assert [row.amount for row in collect_parsed_payloads(spark, cases)] == list(
        cases.values()
    )


def test_parsing_preserves_unquoted_number_text(spark):
    cases = {
        '{"Amount": 1.50}': "1.50",
        '{"Amount"\n:\t-1E+2 , "Class": "0"}': "-1E+2",
        '{"Amount":1234567890123456.78,"Class":"0"}': "1234567890123456.78",
        r'{"x": "\\", "Amount": 0.10, "y": "\", "}': "0.10",
    }
    assert [row.amount for row in collect_parsed_payloads(spark, cases)] == list(
        cases.values()
    )


def random_message(rng: Random) -> str:
    """Generate a JSON object with edge-case values and whitespace, occasionally truncated."""

    def generate_value(allow_nesting: int) -> str:
        text = "".join(rng.choices('",:{}[]\\ 1.-eü', k=rng.randrange(6)))
        scalars = [json.dumps(text)] * 6 + ["1.50", "-0", "2E+05", "1" * 25, "null"]
        if allow_nesting and rng.random() < 0.3:
            return rng.choice(["[{}, {}]", '{{"V1": {}, "V2":{}}}']).format(
                generate_value(1), generate_value(1)
            )
        return rng.choice(scalars)

    def whitespace() -> str:
        return rng.choice(["", "", "", " ", "\n\t"])

    names = rng.sample(["Amount", "V1", "event_id", "other"], rng.randrange(5))
    fields = (
        f'"{name}"{whitespace()}:{whitespace()}{generate_value(name == "other")}{whitespace()}'
        for name in names
    )
    message = f"{whitespace()}{{{','.join(fields)}}}{whitespace()}"
    return message[: rng.randrange(len(message))] if rng.random() < 0.1 else message


def test_parsing_matches_stdlib_json_for_random_messages(spark):
    def parse_with_stdlib(message: str) -> tuple:
        try:
            fields = json.loads(message, parse_float=str, parse_int=str)
        except ValueError:
            return None, None, None, True
        return fields.get("Amount"), fields.get("V1"), fields.get("event_id"), False

    rng = Random(8)
    messages = [random_message(rng) for _ in range(5000)]
    for row, message in zip(
        collect_parsed_payloads(spark, messages), messages, strict=True
    ):
        assert (
            row.amount,
            row.v1,
            row.event_id,
            row.is_malformed,
        ) == parse_with_stdlib(message), message


def test_parses_large_message_without_truncation(spark):
    (row,) = collect_parsed_payloads(
        spark, ['{"note": "' + r"1, \"ü " * 200_000 + '", "Amount": 1.50}']
    )
    assert row.amount == "1.50"


def test_invalid_or_non_object_json_is_malformed_with_null_fields(spark):
    values = [
        None,
        "",
        " ",
        "null",
        "7",
        '"a"',
        "text",
        "[]",
        f"[{payload()}]",
        payload()[:-1],
    ]
    for row in collect_parsed_payloads(spark, values):
        assert row.is_malformed
        assert {row[name] for name in PAYLOAD_COLUMNS} == {None}


def test_drops_rows_with_null_or_nan_numeric_fields(spark):
    rows = [
        transaction("ok"),
        transaction("no-time", event_timestamp=None),
        transaction("no-amount", amount=None),
        transaction("no-measure", v1=None),
        transaction("not-a-number", v28=float("nan")),
        transaction("no-class", label=None),
    ]
    valid_df = drop_invalid(make_df(spark, "card_transactions", rows))
    assert sorted(row.event_id for row in valid_df.collect()) == ["no-time", "ok"]


def test_removes_duplicate_events(spark):
    rows = [transaction("a"), transaction("a"), transaction("b", "20.00")]
    deduplicated_df = deduplicate_events(
        make_df(spark, "card_transactions", rows), count_as="copies"
    )
    assert sorted(deduplicated_df.select("event_id", "copies").collect()) == [
        ("a", 2),
        ("b", 1),
    ]


def test_deduplication_keeps_first_valid_record(spark):
    duplicates = [
        bronze_row(payload(Amount="3"), offset=0, partition=1),
        bronze_row(payload(Amount="broken"), offset=5),
        bronze_row(payload(Amount="2"), offset=9),
        bronze_row(payload(Amount="1"), offset=7),
    ]
    (row,) = clean_events(make_df(spark, "bronze_records", duplicates)).collect()
    assert (row._kafka_offset, row.amount) == (7, Decimal(1))


def test_deduplicates_hot_keys_before_shuffle(spark):
    df = spark.range(9000, numPartitions=3).selectExpr(
        "IF(id % 2 = 0, 'hot', NULL) AS key", "id"
    )
    assert dict(
        deduplicate_within_batches(df, ["key"]).groupBy("key").count().collect()
    ) == {"hot": 3, None: 3}


def test_rejection_includes_reason_and_invalid_fields(spark):
    values = [payload(), payload(V2=ABSENT, Class="x"), payload(V10="", V9="NaN"), "{"]
    rejections_df = (
        with_rejection_reason(make_bronze_df(spark, values))
        .dropna()
        .select("rejection.*")
    )
    missing, unreadable, malformed = rejections_df.sort("_kafka_offset").collect()
    assert (missing.reason, missing.bad_fields) == ("missing", "V2,Class")
    assert (unreadable.reason, unreadable.bad_fields) == ("unreadable", "V9,V10")
    assert (malformed.reason, len(malformed.bad_fields.split(","))) == ("malformed", 30)


def test_parsing_matches_stdlib_json_for_single_character_corruption(spark):
    valid_payload = payload("x")
    corrupted_payloads = [valid_payload[:-2] + "\n}"]
    for index in range(len(valid_payload) - 1):
        corrupted_payloads.append(valid_payload[:index] + valid_payload[index + 1 :])
        corrupted_payloads += [
            valid_payload[:index] + char + valid_payload[index:] for char in '"\n,:{\\x'
        ]

    def parse_with_stdlib(message: str) -> tuple:
        try:
            fields = json.loads(message)
        except ValueError:
            return (None,) * len(PAYLOAD_FIELDS), True
        return tuple(map(fields.get, PAYLOAD_FIELDS)), False

    actual = [
        (row[: len(PAYLOAD_FIELDS)], row.is_malformed)
        for row in collect_parsed_payloads(spark, corrupted_payloads)
    ]
    assert actual == list(map(parse_with_stdlib, corrupted_payloads))
