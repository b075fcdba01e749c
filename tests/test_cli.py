"""End-to-end CLI tests from CSV input to the Gold layer, configured via environment variables."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from cardlake.cli import main
from cardlake.plans.gold import BY_HOUR, FRAUD_SCORES
from cardlake.queries.catalog import all_queries
from cardlake.schemas import CUSTOMER_KEY, MEASURES, MERCHANT_KEY
from cardlake.settings import SETTINGS
from cardlake.sources.tables import open_table
from tests.builders import HEADER, START, csv_line, write_file

PATHS = (
    "csv",
    "topic-folder",
    "bronze",
    "bronze-checkpoint",
    "silver",
    "gold",
    "predictions",
    "registry",
)


def run(command: str) -> int:
    return main(command.split())


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Yield a data lake with 500 published rows (one invalid), a Silver table and a trained model."""
    lake_dir = tmp_path_factory.mktemp("lake")
    rng = Random(6)

    def build_line(amount: int, label: int) -> str:
        non_key_cols = (
            name.upper() for name in MEASURES if name not in CUSTOMER_KEY + MERCHANT_KEY
        )
        measures = {name: f"{rng.gauss(3 * label, 1):.3f}" for name in non_key_cols}
        return csv_line(**measures, Amount=str(amount), Class=str(label))

    lines = [
        build_line(amount, label) for amount, label in enumerate([0, 0, 0, 0, 1] * 120)
    ]
    (lake_dir / "csv").mkdir()
    (lake_dir / "csv" / "cards.csv").write_text(
        "\n".join([HEADER, csv_line(Amount="?"), *lines])
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        for name in PATHS:
            monkeypatch.setenv(SETTINGS[name].variable, str(lake_dir / name))
        for command in (
            "publish --limit 500",
            "ingest --once",
            "silver",
            "train --trees 3",
        ):
            assert run(command) == 0
        assert run("predict") == 1
        assert run("promote") == 0
        yield lake_dir


@pytest.fixture
def count(spark, lake):
    return lambda name: open_table(spark, str(lake / name)).read().count()


def test_builds_and_validates_medallion_layers(count):
    for command in ("predict", "predict --only-missing", "gold"):
        assert run(command) == 0
    for name in ("bronze", "silver", "predictions"):
        assert run(f"check {name}") == 0
    tables = (
        "bronze",
        "silver",
        "predictions",
        f"gold/{FRAUD_SCORES}",
        f"gold/{BY_HOUR}",
    )
    assert list(map(count, tables)) == [500, 499, 499, 499, 24]


def test_refresh_and_dashboard_write_expected_tables(lake, count):
    assert run(f"refresh --gold {lake}/refreshed") == 0
    assert count(f"refreshed/{FRAUD_SCORES}") == 499
    assert run(f"dashboard --gold {lake}/refreshed") == 0
    panels = ("feed", "distribution", "trend", "models")
    assert [count(f"refreshed/dashboard/{name}") for name in panels] == [100, 6, 1, 1]


def test_tune_reports_auc_and_retrain_fails_without_holdout_data(lake, capsys):
    assert run(f"tune --depths 1 2 --registry {lake}/trials") == 0
    assert "mean_auc" in capsys.readouterr().out
    # Silver already contains every valid event, so there is no holdout data for a new model.
    assert run("retrain") == 1


def test_merge_restore_and_version_retention(lake, count, capsys):
    for since, expected_count in (("2999-01-01", 0), ("2000-01-01", 499)):
        assert run(f"merge --since {since} --output {lake}/typed") == 0
        assert count("typed") == expected_count
    assert run(f"tidy --rewrite {lake}/typed") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert run(f"restore {lake}/typed 1") == 0
    assert run(f"tidy --keep 2 {lake}/typed") == 0
    assert (count("typed"), len(capsys.readouterr().out.splitlines())) == (0, 1)
    assert run(f"restore {lake}/typed 2") == 2


def test_export_is_readable_without_spark_and_overwritten_on_rerun(lake):
    assert run(f"predict --predictions {lake}/exported-scores") == 0
    for _ in range(2):
        assert (
            run(f"export --predictions {lake}/exported-scores --output {lake}/export")
            == 0
        )
        tables = (
            "gold_fraud_scores",
            "gold_by_hour",
            "latest_feed",
            "model_metrics_panel",
        )
        assert [len(pq.read_table(lake / "export" / name)) for name in tables] == [
            499,
            24,
            100,
            1,
        ]


def test_late_labels_and_rescoring(spark, lake, count):
    event_id = open_table(spark, f"{lake}/silver").read().first().event_id
    write_file(
        lake / "reports" / "0.parquet", "label_reports", [(1, event_id, True, START)]
    )
    assert (
        run(
            f"labels {lake}/reports --once --output {lake}/late --checkpoint {lake}/state"
        )
        == 0
    )
    assert count("late/verdicts") == 1
    # Every row was ingested before the first promotion, so no other model version has scored it.
    assert run(f"rescore --predictions {lake}/rescored") == 0
    assert count("rescored") == 0


@pytest.mark.parametrize(("command", "rows"), [("quarantine", 1), ("compact", 500)])
def test_bronze_maintenance_commands(lake, count, command, rows):
    assert run(f"{command} --output {lake}/{command}") == 0
    assert count(command) == rows


def test_accepts_single_file_or_compacted_bronze_input(odd_dir, tmp_path):
    assert (
        run(f"compact --bronze {odd_dir}/bronze_records.parquet --output {tmp_path}")
        == 0
    )
    assert run(f"check bronze --bronze {tmp_path}") == 0


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("transactions", 499),
        ("first-deliveries", 499),
        ("features", 499),
        ("customer-means", 1),
        ("quality", 1),
        ("hourly-totals", 1),
        ("merchant-totals", 1),
    ],
)
def test_streaming_jobs_write_expected_row_counts(lake, count, job, rows):
    assert (
        run(
            f"stream {job} --once --output {lake}/{job} --checkpoint {lake}/{job}.state"
        )
        == 0
    )
    assert count(job) == rows


def test_streaming_alert_count_matches_batch(spark, lake, count):
    assert (
        run(
            f"stream alerts --once --output {lake}/alerts --checkpoint {lake}/alerts.state"
        )
        == 0
    )
    assert run(f"predict --predictions {lake}/batch") == 0
    flagged_df = open_table(spark, f"{lake}/batch").read().filter("fraud_label = 1")
    assert count("alerts") == flagged_df.count() > 0


def test_replay_publishes_all_csv_rows(spark, lake):
    assert (
        run(f"replay --once --mode slow --topic again --checkpoint {lake}/replay") == 0
    )
    assert spark.read.parquet(f"{lake}/topic-folder/again/delivery-*").count() == 601


@pytest.mark.parametrize(
    "command",
    ["publish --csv", "ingest --topic-folder", "silver --bronze", "gold --silver"],
)
def test_missing_input_returns_exit_code_2(lake, command):
    assert run(f"{command} {lake}/nothing") == 2


def test_failed_check_returns_exit_code_1(lake, tmp_path):
    assert run(f"check bronze --bronze {tmp_path}") == 1


def test_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert run("list") == 0
    assert "amount_bins: The bin of every amount" in capsys.readouterr().out
    assert run(f"query amount_bins {odd_dir} --output {tmp_path}/bins") == 0
    assert spark.read.parquet(f"{tmp_path}/bins").count() == 150


def test_query_documentation_matches_docstrings():
    doc_lines = (Path(__file__).parents[1] / "QUERIES.md").read_text().splitlines()
    expected = {f"- `{name}`: {query.__doc__}" for name, query in all_queries().items()}
    assert {line for line in doc_lines if line.startswith("- ")} == expected
