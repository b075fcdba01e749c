"""Test publishing CSV files from disk to a topic."""

import json
import re
import uuid
from datetime import UTC, datetime
from itertools import pairwise
from statistics import mean, median

import pytest
from pyspark.sql.functions import collect_list

from cardlake.errors import MissingInput
from cardlake.operators.csv_events import from_messages
from cardlake.plans.publish import publish_files
from cardlake.sources.csv_files import numbered_lines, read_text
from cardlake.sources.topic import FolderTopic
from tests.builders import HEADER, START, csv_line


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def files(tmp_path) -> str:
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    lines = [
        HEADER,
        csv_line(Time="0.75", Amount=" 1 "),
        "",
        csv_line(Time="0.75", Amount=" 1 "),
    ]
    (csv_dir / "a.csv").write_bytes("\r\n".join(lines).encode())
    (csv_dir / "b.csv").write_text('"Amount",Time\n"2,50",\n')
    return str(csv_dir)


def messages(spark, topic) -> list[dict]:
    return [
        json.loads(row.record_value)
        for row in topic.read(spark).sort("record_key").collect()
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    text_df = read_text(session, str(tmp_path))
    assert text_df.select("split_start").distinct().count() > 10
    with numbered_lines(text_df) as lines_df:
        assert lines_df.filter("line_text = string(line_no)").count() == 3000


def test_publishes_one_unique_event_per_row(spark, files, topic):
    started_at = datetime.now(UTC)
    assert publish_files(spark, files, topic) == 3
    events = messages(spark, topic)
    assert [(e["Time"], e["Amount"], e["V1"]) for e in events] == [
        ("0.75", " 1 ", "0"),
        ("0.75", " 1 ", "0"),
        ("", "2,50", None),
    ]
    assert len({event["event_id"] for event in events}) == 3
    for event in events:
        assert event["event_id"] == str(uuid.UUID(event["event_id"], version=4))
        assert re.fullmatch(
            r"[-\d]{10}T[:\d]{8}\.\d{6}\+00:00", event["event_timestamp"]
        )
        assert (
            started_at
            <= datetime.fromisoformat(event["event_timestamp"])
            <= datetime.now(UTC)
        )


def test_limit_publishes_first_rows(spark, files, topic):
    assert publish_files(spark, files, topic, limit=2) == 2
    lines_df = from_messages(topic.read(spark)).selectExpr(
        "right(file_name, 5)", "line_no"
    )
    assert sorted(lines_df.collect()) == [("a.csv", 2), ("a.csv", 4)]


def test_backfill_rerun_republishes_same_events_at_new_offsets(spark, files, topic):
    for _ in range(2):
        publish_files(spark, files, topic, base_time=START)
    events = messages(spark, topic)
    assert events[::2] == events[1::2]
    assert len({event["event_id"] for event in events}) == 3
    assert {e["event_timestamp"] for e in events} == {
        "2025-03-03T00:00:00.750000+00:00",
        None,
    }
    offsets_df = (
        topic.read(spark).groupBy("record_partition").agg(collect_list("record_offset"))
    )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for _, offsets in offsets_df.collect()
    )


def test_missing_files_raise_error(spark, tmp_path, topic):
    with pytest.raises(MissingInput):
        publish_files(spark, str(tmp_path / "*.csv"), topic)


def test_publish_timestamps_are_assigned_per_message(spark, tmp_path, topic):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *[csv_line()] * 200]))
    publish_files(spark, str(tmp_path / "a.csv"), topic)
    events = from_messages(topic.read(spark)).sort("line_no").collect()
    timestamps = [event.event_timestamp for event in events]
    assert timestamps == sorted(timestamps)
    assert len(set(timestamps)) > 100


def test_limit_prunes_input_files(spark, tmp_path, topic, monkeypatch):
    csv_dir, line_counts = tmp_path / "many files", []
    csv_dir.mkdir()
    for name in "abcdef":
        (csv_dir / f"{name}.csv").write_text(
            "\n".join([HEADER, *[csv_line(V1="1" * 2000)] * 10])
        )

    def numbered_lines_spy(text_df):
        line_counts.append(text_df.count())
        return numbered_lines(text_df)

    monkeypatch.setattr("cardlake.plans.publish.numbered_lines", numbered_lines_spy)
    assert [
        publish_files(spark, str(csv_dir), topic, limit) for limit in (5, 12, 99)
    ] == [5, 12, 60]
    assert line_counts == [11, 55, 66]


def test_realistic_pace_has_capped_exponential_interarrival_times(
    spark, tmp_path, topic
):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *[csv_line()] * 3000]))
    publish_files(
        spark, str(tmp_path / "a.csv"), topic, base_time=START, pace="realistic"
    )
    events = from_messages(topic.read(spark)).sort("line_no").collect()
    timestamps = [datetime.fromisoformat(event.event_timestamp) for event in events]
    gaps = [
        (later - earlier).total_seconds() for earlier, later in pairwise(timestamps)
    ]
    assert timestamps[0] == START
    assert 0 < min(gaps) <= max(gaps) <= 2
    assert (mean(gaps), median(gaps)) == pytest.approx((0.2, 0.139), abs=0.015)
