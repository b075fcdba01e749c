"""DuckDB reference SQL for the publishing queries, excluding generated IDs and timestamps."""

from cardlake.queries.common_sql import (
    AMOUNT_BIN,
    NUMBER,
    ZSCORE,
    trimmed_sql,
    typed_sql,
)
from cardlake.schemas import CSV_FIELDS

_FIELDS = ", ".join(
    f"fields[list_position(header, '{field}')] AS {column}"
    for field, column in CSV_FIELDS.items()
)

CSV_ROWS = f"""
SELECT file_name, line_no, {_FIELDS}
FROM (
    SELECT *, first_value(fields) OVER file AS header, row_number() OVER file AS place
    FROM (
        SELECT *, [IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,]*)', 1)
                  ] AS fields
        FROM csv_lines)
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no))
WHERE place > 1 AND line_text != ''"""

PUBLISHED_FIELDS = f"SELECT * EXCLUDE (file_name, line_no) FROM ({CSV_ROWS})"

FIRST_CSV_ROWS = f"{CSV_ROWS} ORDER BY file_name, line_no LIMIT 500"

BACKFILLED_TIMES = f"""
SELECT file_name, line_no, source_time, amount,
       CASE WHEN regexp_full_match(source_time, '{NUMBER}') AND seconds BETWEEN 0 AND 1000000000
            THEN strftime(TIMESTAMP '2025-01-01' + to_microseconds((seconds * 1000000)::BIGINT),
                          '%Y-%m-%dT%H:%M:%S.%f+00:00') END AS event_timestamp
FROM (SELECT *, try_cast({trimmed_sql("source_time")} AS DECIMAL(28, 12)) AS seconds
      FROM ({CSV_ROWS}))"""

SILVER_FROM_CSV_ROWS = f"""
SELECT * EXCLUDE (is_valid), {AMOUNT_BIN} AS amount_bin, {ZSCORE} AS amount_zscore,
       {ZSCORE} > 2 AS is_high_amount
FROM ({typed_sql(PUBLISHED_FIELDS)}) WHERE is_valid"""

PACED_TRAILING_MEANS = f"""
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS message_no,
       strftime(TIMESTAMP '2025-01-01' + to_seconds(message_no - 1), '%Y-%m-%dT%H:%M:%S.%f+00:00')
           AS event_timestamp,
       IF(is_valid, t.amount, NULL) AS amount,
       IF(is_valid, avg(t.amount) OVER last_five, NULL) AS avg_amount_last_5
FROM ({typed_sql(CSV_ROWS)}) t
WINDOW last_five AS (PARTITION BY is_valid ORDER BY file_name, line_no ROWS 4 PRECEDING)"""
