"""Batch DuckDB SQL that reproduces the final results of the streaming queries in ``streams.py``."""

from termhouse.queries.cleaning_sql import PROGRAM_CODE_NEAR_MATCHES
from termhouse.queries.common_sql import (
    BRONZE_CTE,
    CLEANING_CTE,
    IS_DONE,
    DROPOUT_RATE,
    KEY_COLUMNS,
    OUTCOME_COUNTS,
    expand_columns,
    percent,
    sums,
)

STREAM_SILVER_UPSERT = f"""
WITH {BRONZE_CTE}, {CLEANING_CTE}
SELECT {KEY_COLUMNS}, {expand_columns("@", OUTCOME_COUNTS)}, batch_id AS bronze_batch_id, ingested_at,
    count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS rows_seen
FROM clean WHERE source_table = 'bronze.student_outcomes'
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY ingested_at DESC, id DESC) = 1"""

STREAM_PROGRAM_TOTALS = f"""
WITH {BRONZE_CTE}, {CLEANING_CTE}
SELECT *, {DROPOUT_RATE}
FROM (SELECT academic_year, semester, program_code, {sums("total_enrolled", "graduates", "dropouts")}
      FROM latest GROUP BY ALL)"""

STREAM_PROGRAM_ALIASES = f"""
WITH reports AS (WITH {BRONZE_CTE}, {CLEANING_CTE} FROM clean), links AS (
    SELECT unknown_code AS program_code, suggested_code FROM ({PROGRAM_CODE_NEAR_MATCHES}) WHERE candidate_count = 1
), counted AS (
    FROM (SELECT * REPLACE (coalesce(suggested_code, program_code) AS program_code)
          FROM reports LEFT JOIN links USING (program_code))
    QUALIFY row_number() OVER (PARTITION BY source_table, {KEY_COLUMNS} ORDER BY ingested_at DESC, id DESC) = 1
), afterwards AS (
    SELECT *, {DROPOUT_RATE}
    FROM (SELECT academic_year, semester, program_code, {sums("total_enrolled", "graduates", "dropouts")}
          FROM counted GROUP BY ALL)
)
FROM (SELECT academic_year, semester, program_code, total_enrolled AS enrolled_before FROM ({STREAM_PROGRAM_TOTALS}))
FULL JOIN afterwards USING (academic_year, semester, program_code)"""

STREAM_INGESTION_MONITOR = f"""
SELECT to_timestamp(floor(epoch_us(started_at) / 86400e6) * 86400) AS day_start, target_table, count(*) AS entries,
    count(*) FILTER (status = 'failed') AS failed_entries, count(*) FILTER (status = 'pending') AS pending_entries,
    {sums("rows_inserted", "rows_rejected")},
    {percent("sum(rows_rejected)", "sum(rows_inserted) + sum(rows_rejected)")} AS reject_pct,
    max(completed_at) AS last_completed
FROM ingestion_log GROUP BY 1, 2"""

STREAM_TRANSFORMATION_DELAY = f"""
SELECT l.id AS log_id, l.batch_id, l.target_table, l.completed_at AS loaded_at,
    min(r.started_at) AS transformed_at, count(r.id) = 0 AS overdue
FROM (FROM ingestion_log WHERE {IS_DONE} AND rows_inserted > 0 AND completed_at IS NOT NULL) l
LEFT JOIN (FROM transformation_log WHERE {IS_DONE}) r
    ON r.bronze_batch_id = l.batch_id AND r.target_table = replace(l.target_table, 'bronze.', 'silver.')
    AND epoch_us(r.started_at) - epoch_us(l.completed_at) BETWEEN 0 AND 86400000000
GROUP BY ALL"""
