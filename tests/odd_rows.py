"""Edge-case test data for the table schemas. All rows, including malformed ones, are synthetic."""

import json
import math
from random import Random

from cardlake.schemas import CSV_FIELDS, CUSTOMER_KEY, MEASURES, MERCHANT_KEY
from tests.builders import (
    ABSENT,
    HEADER,
    at,
    bronze_row,
    csv_line,
    payload,
    topic_record,
    transaction,
)

TIMESTAMPS = (
    None,
    "",
    "soon",
    "04/03/2025 10:00",
    "2025-02-30T10:00:00",
    "2025-03-04T25:00:00",
    "2025-03-04T10:00:00",
    "2025-03-04 10:00:00.000000",
    " 2025-03-04T10:00:00.000Z\t",
    "2025-03-04T15:30:00+05:30",
    "2025-03-04T11:00:00Z",
    "2025-03-09T23:30:00-01:00",
    "1969-12-31T23:59:59.5Z",
    "～",
    "\U0001f552",
)
AMOUNTS = (
    "-5.00",
    "0.00",
    "9.99",
    "10.00",
    "99.99",
    "100.00",
    "999.99",
    "1000.00",
    "250000.01",
)
PARTIES = ((0.0, 1.0, 2.0), (-0.0, 1.0, 2.0), (1.0, 0.0, 2.0), (0.0, 1.0, 2.000001))
IDS = ("", " ", "a", "A", "a ", "é", "é", "～", "\U0001f4b3", "it's", 'x"y\\')

MALFORMED_PAYLOADS = (
    None,
    "",
    "null",
    "17",
    "plain text",
    "{}",
    f"[{payload('in-array')}]",
    payload("cut-off")[:-20],
    payload("never-closed")[:-2] + "\n}",
    payload("hot", V1="NaN"),
    payload("t1", V28=None),
    payload("lower-case", Amount=ABSENT, amount="1"),
    payload("comma", Amount="12,50", V2=""),
    payload("huge", Amount="10000000000000000", V3="1e999"),
    payload("exponent", Class="1e0"),
)
EDGE_CASE_PAYLOADS = (
    payload(None),
    payload(ABSENT, Amount="7"),
    payload(None),
    payload("padded", Amount=" 9.995\t", V1=" +1.5e0 ", Class="1.9"),
    payload("bare", Amount=12.5, Class=1, V7=-3),
    payload("infinite", V9="Infinity", V10="-Infinity"),
    payload("nested", extra={"Amount": "1", "list": [1, 2]}, note=None),
    payload("timeless", Time=ABSENT, event_timestamp=ABSENT),
    json.dumps(dict(reversed(json.loads(payload("reversed")).items())), indent=1),
    payload("reversed"),
)


def _generate_transaction_fields(rng: Random) -> dict:
    """Generate random measures, an amount, a label and an event timestamp.

    Customer, merchant and timestamp are each skewed so about a third of rows share one value.
    """

    def generate_entity_key() -> tuple:
        regular_key = (float(rng.randrange(25)), 0.5, -0.5)
        return rng.choice([PARTIES[0], rng.choice(PARTIES), regular_key])

    regular_timestamp = at(minutes=20 * rng.randrange(1500)).isoformat()
    return {
        **{name: round(rng.gauss(0, 1), 1) for name in MEASURES},
        **dict(
            zip(
                CUSTOMER_KEY + MERCHANT_KEY,
                generate_entity_key() + generate_entity_key(),
            )
        ),
        "v28": 4.25,
        "amount": rng.choice(AMOUNTS),
        "label": rng.choice([0, 0, 0, 0, 1, 1, 2]),
        "event_timestamp": rng.choice(
            [TIMESTAMPS[6], rng.choice(TIMESTAMPS), regular_timestamp]
        ),
    }


def _generate_transactions(rng: Random) -> list[dict]:
    records = [_generate_transaction_fields(rng) for _ in range(130)]
    records[0] |= {"v7": math.inf, "v8": -math.inf, "label": -1}
    records += [records[1]] * 12 + records[2:10]
    ids = [*IDS, *(f"t{number}" for number in range(len(records)))]
    return [
        transaction(
            event_id,
            **fields,
            source_time=rng.choice([None, "", "1"]),
            _kafka_partition=rng.choice([0, 0, 1, 2]),
            _kafka_offset=2 * index + 1,
            _ingested_at=at(hours=index % 3),
        )
        for index, (event_id, fields) in enumerate(zip(ids, records))
    ]


def _generate_messages(rng: Random) -> list[str | None]:
    def build_message(event_id: str) -> str:
        fields = _generate_transaction_fields(rng)
        return payload(
            event_id,
            **{name.upper(): str(fields[name]) for name in MEASURES},
            Amount=fields["amount"],
            Class=str(fields["label"]),
            event_timestamp=fields["event_timestamp"],
        )

    ids = [
        *IDS,
        *(f"t{n}" for n in range(10)),
        *(f"m{rng.randrange(50)}" for _ in range(60)),
    ]
    messages = [*map(build_message, ids), *[payload("hot", V7="2")] * 50]
    messages += [*MALFORMED_PAYLOADS, *EDGE_CASE_PAYLOADS]
    return rng.sample(messages, len(messages))


def _generate_scores(rng: Random, transactions: list[dict]) -> list[tuple]:
    probabilities = (
        None,
        math.nan,
        -0.1,
        1.5,
        0.0,
        -0.0,
        1.0,
        0.07,
        0.3,
        0.5,
        0.5,
        0.57,
        1e-300,
    )
    ids = (
        [row["event_id"] for row in transactions[:120]] * 2
        + ["t3"] * 100
        + ["unknown"] * 3
    )
    scores = {
        (event_id, rng.choice([1, 2, 3]), at(hours=rng.randrange(6))): (
            rng.choice([rng.choice(probabilities), rng.random()]),
            rng.choice([0, 0, 1, 1, None, 7]),
        )
        for event_id in ids
    }
    scores["t4", 9, at(hours=1)] = (0.25, 0)
    rows = [
        (event_id, *score, version, ts)
        for (event_id, version, ts), score in scores.items()
    ]
    return rows + rows[:20]


def _generate_label_reports(rng: Random, transactions: list[dict]) -> list[tuple]:
    ids = (
        [row["event_id"] for row in transactions[:70]] * 3
        + ["t3"] * 100
        + ["unknown"] * 3
    )
    fraud_labels = (True, True, False, None)
    hour_offsets = (-5, 58, 58, 58.001, 200, 2194, 3000)
    rows = [
        (
            report_id,
            event_id,
            rng.choice(fraud_labels),
            at(hours=rng.choice(hour_offsets)),
        )
        for report_id, event_id in enumerate(rng.sample(ids, len(ids)))
    ]
    return rows + rows[:20]


def _build_csv_lines() -> list[tuple]:
    files = {
        "a.csv": [
            HEADER,
            csv_line(Time="1.5", Amount="9.995"),
            "",
            csv_line(Time="1.5", Amount="9.995"),
            HEADER,
            "1,2,3",
            csv_line(Time="1e3", Amount=" 120 ") + ",surplus",
            csv_line(Time="-1", Amount='"12,50"', V1='"say ""hi"""'),
            csv_line(Time="", Amount="-3"),
            " ",
        ],
        "B ü.csv": [
            ",".join(f'"{name}"' for name in reversed(CSV_FIELDS)),
            '"1",2000,' + "0.5," * 28 + "1000000000",
            '"0",7,' + "0.5," * 28 + "1000000001",
        ],
        "header-only.csv": [HEADER],
        "narrow.csv": ["Amount,time,Time", "5,6,0.0000006"],
    }
    return [
        (name, 10 + 2 * index, text)
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _build_registry_tables() -> dict[str, list[tuple]]:
    def build_leaf(
        version: int, tree_id: int, node_id: int, legit: float, fraud: float
    ) -> tuple:
        return version, tree_id, node_id, 0, 0.0, -1, -1, legit, fraud

    return {
        "forest_nodes": [
            (2, 0, 0, 29, 10.0, 7, 3, 10.0, 10.0),
            build_leaf(2, 0, 7, 7.0, 1.0),
            (2, 0, 3, 7, 0.0, 9, 4, 3.0, 9.0),
            build_leaf(2, 0, 9, 2.0, 2.0),
            build_leaf(2, 0, 4, 1.0, 7.0),
            build_leaf(2, 5, 0, 1.0, 1.0),
            (2, 6, 0, 7, 0.5, 1, 2, 3.0, 5.0),
            build_leaf(2, 6, 1, 3.0, 3.0),
            build_leaf(2, 6, 2, 0.0, 2.0),
            build_leaf(4, 0, 0, 1.0, 3.0),
        ],
        "model_stages": [
            (1, 1, 11, "Production", at(hours=1)),
            (2, 2, 12, "Staging", at(hours=2)),
            (3, 2, 12, "Production", at(hours=2)),
            (5, 3, 12, "Production", at(hours=0)),
            (4, 3, 12, "Archived", at(hours=4)),
            (6, 4, 13, "Staging", at(hours=5)),
        ],
        "training_runs": [
            (
                11,
                "random_forest",
                "FINISHED",
                at(),
                [("num_trees", None), ("num_trees", "9")],
            ),
            (12, None, "FINISHED", at(), None),
            (13, "random_forest", "FAILED", at(), []),
            (
                14,
                "boosted_trees",
                "FINISHED",
                at(),
                [("Max_Depth", "1"), ("max_depth", "3")],
            ),
            (15, "boosted_trees", "FINISHED", at(), []),
        ],
        "run_metrics": [
            (11, "roc_auc", 0.99, at(hours=0)),
            (11, "roc_auc", math.nan, at(hours=1)),
            (12, "roc_auc", 0.98, at(hours=0)),
            (12, "roc_auc", None, at(hours=1)),
            (13, "roc_auc", 1.0, at()),
            (14, "roc_auc", 0.9, at()),
            (14, "roc_auc", 0.9, at()),
            (14, "f1", 0.4, at()),
            (15, "roc_auc", 0.9, at()),
            (99, "roc_auc", 1.0, at()),
        ],
    }


def build_edge_case_tables() -> dict[str, list]:
    """Return deterministic rows for every table, keyed by table name."""
    rng = Random(7)
    transactions = _generate_transactions(rng)
    return {
        "card_transactions": transactions,
        "bronze_records": [
            bronze_row(
                value,
                offset,
                rng.choice([0, 0, 1, 2]),
                kafka_timestamp=at(minutes=offset),
                _ingested_at=at(seconds=rng.uniform(-60, 200_000)),
            )
            for offset, value in enumerate(_generate_messages(rng))
        ],
        "topic_records": [
            topic_record(
                value, offset, rng.choice([0, 0, 1, 2]), at(minutes=rng.randrange(300))
            )
            for offset, value in enumerate(_generate_messages(rng))
        ],
        "model_scores": _generate_scores(rng, transactions),
        "label_reports": _generate_label_reports(rng, transactions),
        "csv_lines": _build_csv_lines(),
        **_build_registry_tables(),
    }
