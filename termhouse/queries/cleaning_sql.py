"""DuckDB SQL equivalents of the queries in ``cleaning.py``."""

from termhouse.queries.common_sql import (
    BRONZE_CTE,
    CLEANING_CTE,
    IS_DONE,
    ENROLLMENT_COUNTS,
    KEY_COLUMNS,
    OUTCOME_COUNTS,
    PERIOD_LABEL,
    SILVER_CTE,
    TEXT_COLUMNS,
    expand_columns,
    percent,
    sums,
    trim,
)

_WITH_CLEANING = f"WITH {BRONZE_CTE}, {CLEANING_CTE}"
IS_PENDING = f"""NOT EXISTS (
    FROM transformation_log WHERE {IS_DONE} AND bronze_batch_id = batch_id AND target_table = silver_table)"""
_KEY_JOIN_CONDITION = " AND ".join(
    f"s.{column} IS NOT DISTINCT FROM n.{column}" for column in KEY_COLUMNS.split(", ")
)

SILVER_ENROLLMENT_TRANSFORM = f"""{_WITH_CLEANING}
SELECT {KEY_COLUMNS}, college, {expand_columns("@", ENROLLMENT_COUNTS)},
    {percent("accepted_applicants", "applicants")} AS acceptance_rate, batch_id AS bronze_batch_id
FROM latest WHERE source_table = 'bronze.enrollment_flow'"""

SILVER_OUTCOMES_TRANSFORM = f"""{_WITH_CLEANING}
SELECT {KEY_COLUMNS}, college, {expand_columns("@", OUTCOME_COUNTS)}, batch_id AS bronze_batch_id
FROM latest WHERE source_table = 'bronze.student_outcomes'"""

SILVER_INCREMENTAL_MERGE = f"""{_WITH_CLEANING}, {SILVER_CTE}, incoming AS (
    FROM clean WHERE source_table = 'bronze.enrollment_flow' AND {IS_PENDING}
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY ingested_at DESC, id DESC) = 1
), matches AS (
    SELECT s.id AS stored_id, n.id AS incoming_id FROM silver s JOIN incoming n ON {_KEY_JOIN_CONDITION} WHERE enrollment_rows = 1
)
SELECT {KEY_COLUMNS}, college, {expand_columns("@", ENROLLMENT_COUNTS)}, batch_id AS bronze_batch_id,
    if(id IN (SELECT incoming_id FROM matches), 'updated', 'inserted') AS merge_action FROM incoming
UNION ALL
SELECT {KEY_COLUMNS}, college, {expand_columns("@", ENROLLMENT_COUNTS)}, bronze_batch_id, 'kept'
FROM silver_enrollment WHERE id NOT IN (SELECT stored_id FROM matches)"""

SILVER_TRANSFORMATION_AUDIT = f"""{_WITH_CLEANING}, {SILVER_CTE}, waiting AS (
    SELECT *, reasons = '' AND 1 = row_number() OVER (
        PARTITION BY silver_table, batch_id, reasons, {KEY_COLUMNS} ORDER BY ingested_at DESC, id DESC) AS applied
    FROM judged WHERE {IS_PENDING}
), effects AS (
    SELECT *, row_number() OVER (PARTITION BY silver_table, applied, {KEY_COLUMNS} ORDER BY ingested_at, id) > 1
        OR EXISTS (FROM silver s WHERE s.target_table = n.silver_table AND {_KEY_JOIN_CONDITION}) AS replaces
    FROM waiting n
)
SELECT silver_table AS target_table, batch_id AS bronze_batch_id, count(*) AS rows_processed,
    count(*) FILTER (applied AND NOT replaces) AS rows_inserted, count(*) FILTER (applied AND replaces) AS rows_updated,
    count(*) FILTER (NOT applied) AS rows_skipped, if(max(reasons) = '', 'success', 'partial') AS status
FROM effects GROUP BY 1, 2"""

SILVER_QUARANTINE = f"{_WITH_CLEANING} SELECT source_table, id, batch_id, source_file, reasons FROM judged WHERE reasons != ''"

# Both lookup queries omit the surrogate id because the ids assigned to new rows are arbitrary.
SILVER_PERIOD_UPSERT = f"""{_WITH_CLEANING}
SELECT academic_year, semester, year_start, year_end, label AS period_label, is_current, false AS is_new
FROM academic_periods
UNION
SELECT academic_year, semester, year_start, year_end, {PERIOD_LABEL}, false, true
FROM standard ANTI JOIN academic_periods USING (academic_year, semester)
WHERE academic_year IS NOT NULL AND semester IS NOT NULL"""

SILVER_PROGRAM_UPSERT = f"""{_WITH_CLEANING}
SELECT program_code, program_name, college, department, duration_years::INT AS duration_years, is_active,
    false AS is_new FROM programs
UNION ALL
SELECT program_code, {trim("program_course")}, college, NULL, 4, true, true
FROM clean ANTI JOIN programs USING (program_code)
QUALIFY row_number() OVER (PARTITION BY program_code ORDER BY ingested_at, source_table, id) = 1"""

SILVER_PENDING_BATCHES = f"""
WITH {BRONZE_CTE}, waiting AS (
    SELECT silver_table AS target_table, batch_id, count(*) AS active_rows, min(ingested_at) AS first_ingested
    FROM bronze WHERE NOT is_deleted AND {IS_PENDING} GROUP BY ALL
)
SELECT w.*, count(DISTINCT started_at) AS attempts, last(status ORDER BY started_at, id) AS last_status,
    last(error_message ORDER BY started_at, id) AS last_error
FROM waiting w LEFT JOIN transformation_log t ON bronze_batch_id = batch_id AND t.target_table = w.target_table
GROUP BY ALL"""

SILVER_BATCH_LINEAGE = f"""
WITH {SILVER_CTE}, loads AS (
    SELECT batch_id AS bronze_batch_id, source_file, started_at AS load_started FROM ingestion_log
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY started_at, id) = 1
), failures AS (
    SELECT bronze_batch_id, count(*) AS failed FROM transformation_log WHERE status = 'failed' GROUP BY ALL
), finished AS (
    SELECT DISTINCT bronze_batch_id, target_table, true AS logged FROM transformation_log WHERE {IS_DONE}
)
SELECT bronze_batch_id, source_file, load_started, max(transformed_at) AS last_transformed,
    {sums("enrollment_rows", "outcome_rows")}, count(DISTINCT program_code) AS program_count,
    coalesce(failed, 0) AS failed_transformations, count(logged) = count(*) AS fully_logged
FROM silver LEFT JOIN loads USING (bronze_batch_id) LEFT JOIN failures USING (bronze_batch_id)
LEFT JOIN finished USING (bronze_batch_id, target_table) GROUP BY ALL"""

_INTEGRITY_CHECKS = {
    "repeated_key": f"EXISTS (FROM silver n WHERE n.target_table = s.target_table AND n.id < s.id AND {_KEY_JOIN_CONDITION})",
    "invalid_year": """NOT regexp_full_match(academic_year, '[0-9]{4}-[0-9]{4}')
        OR try_cast(academic_year[6:] AS INT) != try_cast(academic_year[:4] AS INT) + 1""",
    "invalid_semester": "semester NOT IN (1, 2, 3)",
    "period_mismatch": """NOT EXISTS (FROM academic_periods a
        WHERE a.id = s.period_id AND a.academic_year = s.academic_year AND a.semester = s.semester)""",
    "program_mismatch": "NOT EXISTS (FROM programs p WHERE p.id = s.program_id AND p.program_code = s.program_code)",
    "college_mismatch": "NOT EXISTS (FROM programs p WHERE p.id = s.program_id AND p.college = s.college)",
}
SILVER_INTEGRITY_AUDIT = f"WITH {SILVER_CTE} " + " UNION ALL ".join(
    f"SELECT target_table, id, '{check_name}' AS problem FROM silver s WHERE {condition}"
    for check_name, condition in _INTEGRITY_CHECKS.items()
)

BRONZE_REVISION_HISTORY = f"""{_WITH_CLEANING}, changes AS (
    FROM clean WHERE source_table = 'bronze.enrollment_flow'
    QUALIFY total_enrolled IS DISTINCT FROM lag(total_enrolled) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY ingested_at, id)
)
SELECT {KEY_COLUMNS}, (row_number() OVER timeline)::INT AS version_no, total_enrolled,
    total_enrolled::BIGINT - lag(total_enrolled) OVER timeline AS enrolled_change,
    batch_id, ingested_at AS valid_from, lead(ingested_at) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY {KEY_COLUMNS} ORDER BY ingested_at, id)"""

QUALITY_ENROLLMENT_WARNINGS = f"""{_WITH_CLEANING}
FROM (
    SELECT id, unnest([
        CASE WHEN academic_year IS NULL THEN 'Missing academic_year' END,
        CASE WHEN semester IS NULL THEN 'Invalid semester: None' END,
        CASE WHEN program_code IS NULL THEN 'Missing program_code' END,
        CASE WHEN year_level IS NULL THEN 'Invalid year_level: None' END,
        CASE WHEN raw_enrolled < 0 THEN 'Negative total_enrolled: ' || raw_enrolled
             WHEN raw_enrolled = 0 THEN 'total_enrolled is zero — row may be empty' END
    ]) AS warning, batch_id
    FROM standard WHERE source_table = 'bronze.enrollment_flow'
) WHERE warning IS NOT NULL"""

QUALITY_OUTCOME_WARNINGS = f"""
WITH {SILVER_CTE}
SELECT *, graduates > total_enrolled AS graduates_exceed, dropouts > total_enrolled AS dropouts_exceed,
    graduates + dropouts - total_enrolled AS excess
FROM (SELECT {KEY_COLUMNS}, {sums("total_enrolled", "graduates", "dropouts")} FROM silver GROUP BY ALL)
WHERE total_enrolled > 0 AND excess > 0"""

QUALITY_OUTCOME_MESSAGES = f"""
SELECT {KEY_COLUMNS}, printf('%s (%d) exceeds total_enrolled (%d)', leavers, amount, total_enrolled) AS warning
FROM (SELECT *, unnest(['Graduates', 'Dropouts', 'Graduates + Dropouts']) AS leavers,
          unnest([graduates, dropouts, graduates + dropouts]) AS amount FROM ({QUALITY_OUTCOME_WARNINGS}))
WHERE amount > total_enrolled"""

PARSE_ACADEMIC_PERIODS = f"""{_WITH_CLEANING}
SELECT raw_year, raw_semester, count(*) AS row_count, academic_year, s.year_start, s.year_end, semester,
    coalesce(s.year_start >= 1000 AND s.year_end = s.year_start + 1, false) AS valid_year,
    s.year_start * 10 + semester AS sort_key, {PERIOD_LABEL} AS period_label, a.id AS period_id
FROM standard s LEFT JOIN academic_periods a USING (academic_year, semester) GROUP BY ALL"""

STANDARDIZE_SPELLINGS = f"""{_WITH_CLEANING}
SELECT field_name, spelling, standard_value,
    coalesce(standard_value != 'Not Specified' OR (field_name = 'gender' AND spelling IN ('n/a', 'na', '')), false)
        AS recognized,
    count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM (SELECT source_file, unnest(['semester', 'year_level', 'gender']) AS field_name,
          unnest([semester_spelling, year_level_spelling, gender_spelling]) AS spelling,
          unnest([semester::VARCHAR, year_level::VARCHAR, gender]) AS standard_value FROM standard)
GROUP BY ALL"""

CANONICAL_PROGRAM_CODES = f"""{_WITH_CLEANING}
SELECT program_code, sum(uses)::BIGINT AS row_count, count(*) AS spelling_count,
    first(program_course ORDER BY uses DESC, program_course) AS usual_spelling, id AS program_id, program_name
FROM (SELECT program_code, program_course, count(*) AS uses FROM standard WHERE program_code IS NOT NULL GROUP BY ALL)
LEFT JOIN programs USING (program_code) GROUP BY ALL"""

# DuckDB's levenshtein counts bytes, so replace each non-ASCII character with one byte that no normalized code contains.
PROGRAM_CODE_NEAR_MATCHES = f"""
WITH unknown AS (
    SELECT program_code AS unknown_code, row_count FROM ({CANONICAL_PROGRAM_CODES}) WHERE program_id IS NULL
), nearest AS (
    SELECT unknown_code, program_code,
        levenshtein(unknown_code, regexp_replace(program_code, '[^ -~]', '?', 'g'))::INT AS distance
    FROM unknown, programs WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY unknown_code)
)
SELECT unknown_code, row_count, min(program_code) AS suggested_code, min(distance) AS edit_distance,
    count(program_code) AS candidate_count
FROM unknown LEFT JOIN nearest USING (unknown_code) GROUP BY ALL"""

# Exact values of the statistics that approx_bronze_profile estimates.
EXACT_BRONZE_PROFILE = f"""
WITH {BRONZE_CTE}
SELECT source_table, coalesce(month, 'all') AS load_month, column_name, count(*) AS row_count,
    count(*) - count(text) AS null_count, count(DISTINCT text) AS distinct_count
FROM (SELECT source_table, strftime(make_timestamp(epoch_us(ingested_at)), '%Y-%m') AS month,
          unnest({TEXT_COLUMNS}) AS column_name, unnest([{expand_columns("@", TEXT_COLUMNS)}]) AS text FROM bronze)
GROUP BY source_table, column_name, ROLLUP (month)"""
