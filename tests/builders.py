"""Builders for synthetic rows, with defaults so that tests specify only the relevant fields."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake.schemas import CSV_FIELDS, MEASURES, TABLE_SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)
HEADER = ",".join(CSV_FIELDS)
ABSENT = object()


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def csv_line(**fields: str) -> str:
    return ",".join((dict.fromkeys(CSV_FIELDS, "0") | fields).values())


def payload(event_id="e", **fields) -> str:
    """Build a JSON message from valid defaults overridden by `fields`. `ABSENT` omits a field."""
    defaults = dict.fromkeys(CSV_FIELDS, "0") | {"event_timestamp": START.isoformat()}
    fields = defaults | {"event_id": event_id} | fields
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def transaction(event_id: str, amount="10.00", label: int = 0, **columns) -> dict:
    return {
        **dict.fromkeys(MEASURES, 0.0),
        "amount": None if amount is None else Decimal(amount),
        "class": label,
        "event_id": event_id,
        "event_timestamp": START.isoformat(),
        "_kafka_partition": 0,
        "_kafka_offset": 0,
        "_ingested_at": START,
        **columns,
    }


def bronze_row(value: str | None, offset: int, partition: int = 0, **columns) -> dict:
    return {
        "value": value,
        "topic": "transactions",
        "_kafka_partition": partition,
        "_kafka_offset": offset,
        "kafka_timestamp": START,
        "kafka_timestamp_type": 0,
        "_ingested_at": START,
        **columns,
    }


def topic_record(
    value: str | bytes | None, offset: int, partition: int = 0, sent=START
) -> dict:
    return {
        "record_value": value.encode() if isinstance(value, str) else value,
        "topic": "transactions",
        "record_partition": partition,
        "record_offset": offset,
        "record_timestamp": sent,
        "timestamp_type": 0,
    }


def _to_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [
        dict(zip(schema.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of `table_name` from mappings or tuples in column order."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), StructType.fromDDL(TABLE_SCHEMAS[table_name])
    )


def make_bronze_df(
    spark: SparkSession, values: Sequence[str | None], start_offset: int = 0
) -> DataFrame:
    """Create bronze rows for one Kafka partition, with consecutive offsets from `start_offset`."""
    rows = [
        bronze_row(value, offset) for offset, value in enumerate(values, start_offset)
    ]
    return make_df(spark, "bronze_records", rows)


def write_file(path: Path, table_name: str, rows: Iterable[Mapping | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_folder(
    data_dir: Path, tables: Mapping[str, Iterable[Mapping | tuple]]
) -> str:
    for table_name, rows in tables.items():
        write_file(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)
