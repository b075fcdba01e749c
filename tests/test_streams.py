"""Test that streaming jobs match batch results regardless of arrival order and restarts."""

from collections.abc import Callable
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.streaming import StreamingQuery

from cardlake.ml.registry import Registry
from cardlake.queries import labels_sql, streams, streams_sql
from cardlake.schemas import TABLE_SCHEMAS
from cardlake.sources.datasets import load, stream_files
from cardlake.sources.tables import ParquetTable
from cardlake.sources.topic import FolderTopic
from cardlake.streaming import events, scoring, totals
from cardlake.streaming.ingest import ingest, read_bronze, replay_files
from cardlake.streaming.labels import maintain_labels
from cardlake.streaming.runner import read_appended
from tests.builders import (
    HEADER,
    at,
    csv_line,
    make_df,
    payload,
    topic_record,
    transaction,
    write_file,
)
from tests.comparison import assert_matches_sql
from tests.odd_rows import build_edge_case_tables


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ):
        path.unlink()


class StreamRestartHarness:
    """Delivers edge-case topic records in out-of-order batches, restarting the query after each."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")
        self.paths = (self.output, self.checkpoint)
        self.table = ParquetTable(spark, self.output)
        (folder / "topic").mkdir()
        self.records = FolderTopic(str(folder / "topic")).stream(spark)

    def deliver(self, batch_index: int, records: list[dict]) -> None:
        write_file(
            self.folder / "topic" / f"{batch_index}.parquet", "topic_records", records
        )

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        records = build_edge_case_tables()["topic_records"]
        Random(0).shuffle(records)
        for batch_index in range(2):
            self.deliver(batch_index, records[batch_index::2])
            start_query().awaitTermination()
        delete_last_commit(self.checkpoint)
        start_query().awaitTermination()


@pytest.fixture
def drill(spark, tmp_path) -> StreamRestartHarness:
    return StreamRestartHarness(spark, tmp_path)


def test_bronze_ingests_each_record_exactly_once(spark, drill, odd_dir):
    drill.run(lambda: ingest(drill.records, *drill.paths))
    bronze_df = read_bronze(spark, drill.output)
    assert_matches_sql(
        bronze_df.drop("_ingested_at"), streams_sql.DECODED_RECORDS, odd_dir
    )
    rows_before = set(bronze_df.collect())
    ingest(drill.records, *drill.paths).awaitTermination()
    assert set(read_bronze(spark, drill.output).collect()) == rows_before


def test_ingest_with_trigger_interval_runs_until_stopped(spark, drill):
    drill.deliver(0, [topic_record(payload(), 0)])
    query = ingest(drill.records, *drill.paths, "100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert read_bronze(spark, drill.output).count() == 1
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job", "sql", "extras"),
    [
        (
            events.keep_transactions,
            streams_sql.TYPED_EVENTS,
            ("_ingested_at", "merge_action"),
        ),
        (events.keep_customer_means, streams_sql.CUSTOMER_MEANS, ("recent",)),
        (totals.keep_quality_counts, streams_sql.QUALITY_BY_HOUR, ()),
        (totals.keep_hourly_totals, streams_sql.TOTALS_BY_EVENT_HOUR, ()),
    ],
    ids=["transactions", "customer means", "quality", "hourly totals"],
)
def test_incremental_table_matches_batch_result_after_restarts(
    drill, odd_dir, job, sql, extras
):
    drill.run(lambda: job(drill.records, drill.table, drill.checkpoint))
    assert_matches_sql(drill.table.read().drop(*extras), sql, odd_dir)


def test_merchant_totals_do_not_double_count(spark, drill, odd_dir):
    history_df = load(spark, odd_dir, "card_transactions")
    args = (drill.records, history_df, drill.table, drill.checkpoint)
    drill.run(lambda: totals.maintain_merchant_totals(*args))
    assert_matches_sql(
        drill.table.read(), streams_sql.MERCHANT_TOTALS_WITH_STREAM, odd_dir
    )


def test_merchant_totals_ignore_history_rebuilt_between_runs(spark, drill):
    for batch_index, (history_ids, incoming_id) in enumerate(
        [("a", "b"), ("abc", "c")]
    ):
        history_df = make_df(spark, "card_transactions", map(transaction, history_ids))
        drill.deliver(batch_index, [topic_record(payload(incoming_id), batch_index)])
        query = totals.maintain_merchant_totals(
            drill.records, history_df, drill.table, drill.checkpoint
        )
        query.awaitTermination()
    assert drill.table.read().first().transaction_count == 3


def test_features_are_appended_once_per_record(spark, drill, odd_dir):
    history_df = load(spark, odd_dir, "card_transactions")
    drill.run(lambda: events.append_features(drill.records, history_df, *drill.paths))
    features_df = read_appended(spark, drill.output, events.EVENT_FEATURES_SCHEMA)
    assert_matches_sql(features_df, streams_sql.EVENT_FEATURES, odd_dir)


def test_alerts_are_deduplicated(spark, drill, odd_dir):
    registry = Registry(spark, odd_dir)
    drill.run(lambda: scoring.append_alerts(drill.records, registry, *drill.paths))
    alerts_df = read_appended(spark, drill.output, scoring.ALERTS_SCHEMA)
    assert_matches_sql(alerts_df, streams_sql.DISTINCT_ALERTS, odd_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_bounded_dedupe_emits_each_event_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    event_ids_df = streams.stream_bounded_dedupe(spark, data_dir).select("event_id")
    assert_matches_sql(event_ids_df, streams_sql.FIRST_DELIVERY_IDS, data_dir)


@pytest.mark.parametrize(
    ("memory", "let_through"), [("1 hour", "ab"), ("1 millisecond", "aab")]
)
def test_deduplication_state_expires(spark, drill, memory, let_through):
    for batch_index, event_id in enumerate("aba"):
        drill.deliver(
            batch_index,
            [topic_record(payload(event_id), batch_index, sent=at(days=-batch_index))],
        )
        query = events.append_deduplicated_events(
            drill.records, *drill.paths, memory=memory
        )
        query.awaitTermination()
    output_df = read_appended(spark, drill.output, TABLE_SCHEMAS["card_transactions"])
    assert "".join(sorted(row.event_id for row in output_df.collect())) == let_through


def run_incremental_join(spark, harness: StreamRestartHarness, batches: list[dict]):
    """Run the stream-stream join after each batch (rows by table name) and return its output."""
    for batch_index, batch in enumerate(batches):
        for name, rows in batch.items():
            write_file(harness.folder / name / f"{batch_index}.parquet", name, rows)
        input_streams = [
            stream_files(spark, str(harness.folder / name), name) for name in batch
        ]
        query = scoring.append_matched_scores(*input_streams, *harness.paths)
        query.awaitTermination()
    return read_appended(spark, harness.output, scoring.MATCHES_SCHEMA)


def test_join_matches_regardless_of_arrival_order(spark, drill, odd_dir):
    tables = build_edge_case_tables()
    table_names = ("card_transactions", "model_scores")
    batches = [
        {name: tables[name][batch_index::2] for name in table_names}
        for batch_index in range(2)
    ]
    matches_df = run_incremental_join(spark, drill, batches)
    assert_matches_sql(matches_df, streams_sql.TIMELY_SCORES, odd_dir)


def test_join_matches_score_from_later_batch_within_time_bound(spark, drill):
    on_time_score, late_score = (
        ("a", 0.9, 1, 1, at(hours=hours)) for hours in (2, 2.001)
    )
    batches = [
        {"card_transactions": [transaction("a")], "model_scores": []},
        {
            "card_transactions": [],
            "model_scores": [on_time_score, on_time_score, late_score],
        },
    ]
    assert run_incremental_join(spark, drill, batches).count() == 1


def test_join_handles_edge_cases_and_matches_across_midnight(spark, drill):
    ingest_times = [
        ("eve", 22),
        ("night", 23.5),
        ("twice", 1),
        ("twice", 2),
        ("", 1),
        (None, 1),
    ]
    transactions = [
        transaction(event_id, _ingested_at=at(hours=hour))
        for event_id, hour in ingest_times
    ]
    transactions.append(transaction("undated", _ingested_at=None))
    matching = [("eve", 24), ("night", 23.5), ("night", 25.5), ("twice", 2), ("", 1)]
    non_matching = [
        ("eve", 24.001),
        ("night", 23.499),
        ("night", 47.5),
        (None, 1),
        ("undated", 1),
    ]
    # Give each score a unique model version to identify it in the output.
    scores = [
        (event_id, 0.9, 1, n, at(hours=hour))
        for n, (event_id, hour) in enumerate(matching + non_matching)
    ]
    batches = [
        {"card_transactions": transactions, "model_scores": scores[::2]},
        {"card_transactions": [], "model_scores": [*scores, ("eve", 0.9, 1, 99, None)]},
    ]
    matches = run_incremental_join(spark, drill, batches).collect()
    assert sorted(row.model_version for row in matches) == [0, 1, 2, 3, 3, 4]


def test_join_state_stores_transactions_once_and_distributes_hot_key(spark, drill):
    scores = [("hot", 0.9, 1, 1, at(days=day)) for day in range(90)]
    batch = {
        "card_transactions": [transaction("hot"), transaction("a")],
        "model_scores": scores,
    }
    assert run_incremental_join(spark, drill, [batch]).count() == 1
    state_reader = spark.read.format("statestore")
    assert state_reader.load(drill.checkpoint, joinSide="right").count() == 2
    partition_counts_df = (
        state_reader.load(drill.checkpoint, joinSide="left")
        .groupBy("partition_id")
        .count()
    )
    assert max(size for _, size in partition_counts_df.collect()) < len(scores) / 2


def make_transaction_score_batch(event_id: str, scored_id: str) -> dict:
    """Build a batch with one transaction and one score within the join's time bound."""
    score = (scored_id, 0.9, 1, 1, at(hours=1))
    return {"card_transactions": [transaction(event_id)], "model_scores": [score]}


def test_join_uses_one_state_store_per_partition_and_recovers_from_crash(spark, drill):
    batches = [
        make_transaction_score_batch("a", "b"),
        make_transaction_score_batch("b", "a"),
    ]
    run_incremental_join(spark, drill, batches)
    delete_last_commit(drill.checkpoint)
    matches_df = run_incremental_join(spark, drill, batches[:1])
    assert sorted(row.event_id for row in matches_df.collect()) == ["a", "b"]
    # The second state store belongs to the deduplication operator.
    assert len(list(Path(drill.checkpoint).glob("state/*/1/**/1.changelog"))) == 2


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("join.stateFormatVersion", "2"),
        (
            "stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        ),
    ],
    ids=["four stores", "state on the heap"],
)
def test_join_resumes_with_original_state_store_config(spark, drill, setting, value):
    session = spark.newSession()
    session.conf.set(f"spark.sql.streaming.{setting}", value)
    batches = [
        make_transaction_score_batch("a", "b"),
        make_transaction_score_batch("b", "a"),
    ]
    assert run_incremental_join(session, drill, batches[:1]).count() == 0
    assert run_incremental_join(spark, drill, batches).count() == 2


def test_file_replay_is_exactly_once_and_rate_limited(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    checkpoint = str(tmp_path / "checkpoint")
    topic = FolderTopic(str(tmp_path / "topic"))
    landing_dir.mkdir()

    def write_and_replay(*filenames: str) -> list[int]:
        for filename in filenames:
            (landing_dir / filename).write_text(
                f"{HEADER}\n{csv_line()}\n{csv_line()}\n"
            )
        query = replay_files(
            spark, str(landing_dir), topic, checkpoint, files_per_batch=1
        )
        query.awaitTermination()
        return [progress.numInputRows for progress in query.recentProgress]

    assert write_and_replay("a.csv", "b.csv") == [3, 3]
    delete_last_commit(checkpoint)
    write_and_replay("c.csv")
    assert topic.read(spark).count() == 6


def test_restated_daily_totals_are_independent_of_label_report_order(
    spark, drill, odd_dir
):
    reports = build_edge_case_tables()["label_reports"]
    landing_dir = drill.folder / "reports"
    history_df = load(spark, odd_dir, "card_transactions")
    labels_table = ParquetTable(spark, str(drill.folder / "labels"))

    def run_query() -> None:
        reports_stream = stream_files(spark, str(landing_dir), "label_reports")
        maintain_labels(
            reports_stream, history_df, labels_table, drill.table, drill.checkpoint
        ).awaitTermination()

    for batch_index in range(2):
        write_file(
            landing_dir / f"{batch_index}.parquet",
            "label_reports",
            reports[batch_index::2],
        )
        run_query()
    delete_last_commit(drill.checkpoint)
    run_query()
    assert_matches_sql(
        drill.table.read(), labels_sql.RESTATED_DAILY_FRAUD_TOTALS, odd_dir
    )
