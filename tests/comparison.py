"""Helpers for comparing a DataFrame with a DuckDB query over the same data directory."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_duckdb_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, converting timestamps to naive UTC."""

    def normalize_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [
        {k: normalize_timestamp(v) for k, v in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def _sort_rows(rows: list[dict], columns: list[str]) -> list[list]:
    def sort_key(values: list) -> tuple:
        exact_keys = [
            repr(value) for value in values if not isinstance(value, float | list)
        ]
        return exact_keys, [
            f"{value + 0.0:.7e}" for value in values if isinstance(value, float)
        ]

    return sorted(([row[name] for name in columns] for row in rows), key=sort_key)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a small tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    columns = sorted(expected[0])
    assert sorted(actual[0]) == columns
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns), _sort_rows(expected, columns)
    ):
        differences = {
            n: (a, b)
            for n, a, b in zip(columns, actual_row, expected_row)
            if not _values_equal(a, b)
        }
        assert (
            not differences
        ), f"(actual, expected): {differences} in {dict(zip(columns, actual_row))}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame contains exactly the rows that the SQL returns."""
    try:
        assert_same_rows(collect_rows(df), run_duckdb_sql(sql, data_dir))
    except AssertionError as error:
        error.add_note(f"with the tables in {data_dir}")
        raise
