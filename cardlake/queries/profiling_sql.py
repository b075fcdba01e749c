"""DuckDB reference SQL for the profiling queries."""

from itertools import combinations

from cardlake.queries.common_sql import (
    INPUT_NAMES,
    INPUT_VALUES,
    deduplicated_events_sql,
)
from cardlake.schemas import REQUIRED_COLUMNS

_UNPIVOTED = f"class, unnest({INPUT_NAMES}) AS feature, unnest({INPUT_VALUES}) AS x"

PROFILE_BY_CLASS = f"""
SELECT class, feature, count(x) AS value_count, avg(x) AS mean_value,
       stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT * REPLACE (IF(isfinite(x), x, NULL) AS x)
      FROM (SELECT {_UNPIVOTED} FROM card_transactions))
GROUP BY ALL"""

POPULATION_STABILITY = f"""
WITH sides AS MATERIALIZED (
    SELECT {_UNPIVOTED}, false AS is_recent FROM card_transactions
    UNION ALL SELECT {_UNPIVOTED}, true FROM ({deduplicated_events_sql()})
), edges AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM sides WHERE NOT is_recent GROUP BY ALL)
), placed AS (
    SELECT feature, is_recent, len([e FOR e IN edges IF e < x]) AS bucket
    FROM sides JOIN edges USING (feature)
), counts AS (
    SELECT feature, bucket, count(*) FILTER (NOT is_recent) AS old_rows,
           count(*) FILTER (is_recent) AS new_rows
    FROM (SELECT feature, unnest(range(10)) AS bucket FROM edges)
    LEFT JOIN placed USING (feature, bucket) GROUP BY ALL
), shares AS (
    SELECT *, (old_rows + 1) / sum(old_rows + 1) OVER (PARTITION BY feature) AS b,
           (new_rows + 1) / sum(new_rows + 1) OVER (PARTITION BY feature) AS r
    FROM counts)
SELECT feature, sum(old_rows)::BIGINT AS baseline_rows, sum(new_rows)::BIGINT AS recent_rows,
       sum((r - b) * ln(r / b)) AS psi
FROM shares GROUP BY feature HAVING recent_rows > 0"""

_PAIRS = ", ".join(
    f"{{'a': '{col_a}', 'b': '{col_b}', 'x': {col_a}::DOUBLE, 'y': {col_b}::DOUBLE}}"
    for col_a, col_b in combinations(REQUIRED_COLUMNS, 2)
)

# Append an all-null row so that every pair appears even when the table is empty.
PAIRWISE_CORRELATION = f"""
SELECT a AS feature_a, b AS feature_b, count(*) FILTER (isfinite(x + y)) AS row_count,
       nullif(corr(x, y) FILTER (isfinite(x + y)), 'NaN'::DOUBLE) AS correlation
FROM (SELECT unnest([{_PAIRS}], recursive := true)
      FROM (FROM card_transactions UNION ALL BY NAME SELECT NULL AS class))
GROUP BY ALL"""
