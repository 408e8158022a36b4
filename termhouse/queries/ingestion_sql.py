"""DuckDB SQL equivalents of the queries in ``ingestion.py``."""

from termhouse.queries.common_sql import (
    BRONZE_CTE,
    COUNTS,
    IS_DONE,
    TEXT_COLUMNS,
    WORKBOOK_CELLS_CTE,
    YEAR_PATTERN,
    concat_matching_codes,
)

_EXPECTED_SHEETS = """(
    SELECT source_file, sheets IS NULL AS unreadable, unnest(['Enrollment_Flow', 'Student_Outcomes']) AS sheet_name
    FROM workbooks)"""

_ERRORS = {
    "missing_columns": "missing_columns",
    "negative": "sound AND negative",
    "no_rows": "row_count = 0",
    "not_numeric": "sound AND not_numeric",
    "required_empty": "sound AND required_empty",
}
_WARNINGS = {
    "count_empty": "sound AND count_empty",
    "duplicate_rows": "sound AND duplicate_rows",
    "extra_columns": "extra_columns",
    "few_rows": "row_count IN (1, 2)",
    "required_sparse": "sound AND required_sparse",
    "year_format": "sound AND year_format",
}
VALIDATE_WORKBOOKS = f"""
WITH {WORKBOOK_CELLS_CTE}, staged AS (
    SELECT *, row_count > 0 AND NOT missing_columns AS sound,
        CASE WHEN NOT (suffix(lower(source_file), '.xlsx') OR suffix(lower(source_file), '.xls')) THEN 'bad_suffix'
             WHEN unreadable THEN 'unreadable' WHEN row_count IS NULL THEN 'missing_sheet'
             WHEN count(row_count) OVER (PARTITION BY source_file) < 2 THEN '' END AS stopped
    FROM {_EXPECTED_SHEETS} LEFT JOIN sheet_facts USING (source_file, sheet_name)
)
SELECT *, max(errors) OVER (PARTITION BY source_file) = '' AS file_valid
FROM (SELECT source_file, sheet_name, if(stopped IS NULL, row_count, 0) AS row_count,
          coalesce(stopped, {concat_matching_codes(_ERRORS)}) AS errors, if(stopped IS NULL, {concat_matching_codes(_WARNINGS)}, '') AS warnings
      FROM staged)"""

_COLUMN_NAMES_AGG = "string_agg(column_name, ', ' ORDER BY {})"
_COLUMNS_IN_TEMPLATE_ORDER = _COLUMN_NAMES_AGG.format(
    f"list_position({TEXT_COLUMNS + COUNTS}, lower(regexp_replace(column_name, '[ /]', '_')))"
)
_FACTS = f"{_COLUMNS_IN_TEMPLATE_ORDER} FROM column_facts t WHERE"
_FINDINGS = (
    f"{_COLUMN_NAMES_AGG.format('column_name')} FROM column_findings t WHERE finding ="
)
_DETAILS = {
    "missing_columns": ("Columns to add", f"{_FINDINGS} 'missing_column'"),
    "extra_columns": ("Columns that will be ignored", f"{_FINDINGS} 'extra_column'"),
    "required_empty": (
        "Required but blank throughout",
        f"{_FACTS} is_required AND value_count = 0",
    ),
    "required_sparse": (
        "Required but often blank",
        f"{_FACTS} is_required AND value_count > 0 AND 4 * blank_count > value_count",
    ),
    "not_numeric": ("Text where a number belongs", f"{_FACTS} not_numeric > 0"),
    "negative": ("Counts below zero", f"{_FACTS} negative_count > 0"),
    "count_empty": (
        "Counts that are blank throughout",
        f"{_FACTS} is_count AND value_count = 0",
    ),
    "duplicate_rows": (
        "Rows that repeat an earlier one",
        "count(*) FROM data_rows t WHERE row_no > first_row_no",
    ),
    "year_format": (
        "Academic years not written like 2023-2024",
        "sum(unreadable_count) FROM column_facts t WHERE true",
    ),
}
_SAME_SHEET_CONDITION = "t.source_file = v.source_file AND t.sheet_name = v.sheet_name"
_MESSAGE_CASES = " ".join(
    f"WHEN '{code}' THEN '{message}: ' || (SELECT {detail_sql} AND {_SAME_SHEET_CONDITION})"
    for code, (message, detail_sql) in _DETAILS.items()
)
VALIDATION_MESSAGES = f"""
WITH report AS ({VALIDATE_WORKBOOKS}), {WORKBOOK_CELLS_CTE}, coded AS (
    SELECT *, 'error' AS severity, unnest(string_split(errors, ',')) AS code FROM report
    UNION ALL SELECT *, 'warning', unnest(string_split(warnings, ',')) FROM report
)
SELECT source_file, sheet_name, severity, code, CASE code {_MESSAGE_CASES}
    WHEN 'bad_suffix' THEN 'The file name must end in .xlsx or .xls'
    WHEN 'unreadable' THEN 'The file cannot be opened'
    WHEN 'missing_sheet' THEN 'The workbook has no sheet with exactly this name'
    WHEN 'no_rows' THEN 'The sheet has no data rows'
    WHEN 'few_rows' THEN 'Unusually few data rows: ' || row_count END AS message
FROM coded v WHERE code != ''"""

CHECK_SHEET_COLUMNS = f"""
WITH {WORKBOOK_CELLS_CTE}
SELECT *, if(finding = 'extra_column', 'warning', 'error') AS severity FROM column_findings
UNION ALL
SELECT source_file, sheet_name, 'missing_sheet', '', 'error'
FROM {_EXPECTED_SHEETS} ANTI JOIN submitted USING (source_file, sheet_name)"""

_EXCLUDE_INCOMPLETE_SHEETS = "ANTI JOIN (FROM column_findings WHERE finding = 'missing_column') USING (source_file, sheet_name)"
_EXAMPLES = (
    "array_to_string((list(cell ORDER BY row_no) FILTER ({}))[1:3], ' | ') AS examples"
)

CHECK_REQUIRED_COLUMNS = f"""
WITH {WORKBOOK_CELLS_CTE}
SELECT source_file, sheet_name, column_name, row_count, blank_count,
    ((2000 * blank_count + row_count) // (2 * row_count) * 0.1)::DECIMAL(4, 1) AS blank_pct,
    CASE WHEN value_count = 0 THEN 'error' WHEN 5 * blank_count > row_count THEN 'warning' ELSE 'ok' END AS severity
FROM column_facts {_EXCLUDE_INCOMPLETE_SHEETS} WHERE is_required"""

CHECK_COUNT_COLUMNS = f"""
WITH {WORKBOOK_CELLS_CTE}, texts AS (
    SELECT source_file, sheet_name, column_name, {_EXAMPLES.format("true")}
    FROM cell_values WHERE is_count AND text IS NOT NULL AND number IS NULL GROUP BY 1, 2, 3
)
SELECT source_file, sheet_name, column_name, value_count, not_numeric, negative_count, examples,
    CASE WHEN not_numeric > 0 OR negative_count > 0 THEN 'error' WHEN value_count = 0 THEN 'warning' ELSE 'ok'
    END AS severity
FROM column_facts LEFT JOIN texts USING (source_file, sheet_name, column_name) {_EXCLUDE_INCOMPLETE_SHEETS} WHERE is_count"""

CHECK_DUPLICATE_ROWS = f"WITH {WORKBOOK_CELLS_CTE} SELECT * EXCLUDE (content) FROM data_rows WHERE row_no > first_row_no"

CHECK_ACADEMIC_YEAR_FORMAT = f"""
WITH {WORKBOOK_CELLS_CTE}, years AS (
    SELECT *, NOT regexp_matches(cell, {YEAR_PATTERN}) AS bad,
        count(cell) OVER (PARTITION BY source_file, sheet_name ORDER BY row_no) AS nth
    FROM cell_values {_EXCLUDE_INCOMPLETE_SHEETS} WHERE field = 'academic_year'
)
SELECT source_file, sheet_name, count(cell) AS value_count, count(*) FILTER (bad) AS unreadable_count,
    {_EXAMPLES.format("bad")}, count(*) FILTER (bad AND nth <= 20) > 0 AS spot_check_warns
FROM years GROUP BY 1, 2"""

_ROW_COUNTS_BY_OUTCOME = ", ".join(
    f"coalesce(sum({count_expr}) FILTER (loads AND sheet_name = '{sheet}'), 0)::BIGINT AS {label}_{outcome}"
    for label, sheet in (
        ("enrollment", "Enrollment_Flow"),
        ("outcomes", "Student_Outcomes"),
    )
    for outcome, count_expr in (
        ("loaded", "row_count - rejected"),
        ("rejected", "rejected"),
    )
)
_LOADED_SOURCE_FILES = f"(SELECT source_file FROM ingestion_log WHERE {IS_DONE})"

BRONZE_LOAD_WORKBOOKS = f"""
WITH {WORKBOOK_CELLS_CTE}, uploads AS (
    SELECT *, valid AND known AS skipped, valid AND NOT known AS loads
    FROM (SELECT source_file, source_file IN (FROM loadable) AS valid, source_file IN {_LOADED_SOURCE_FILES} AS known
          FROM workbooks WHERE suffix(source_file, '.xlsx'))
)
SELECT source_file,
    CASE WHEN NOT valid THEN 'failed' WHEN loads AND sum(rejected) > 0 THEN 'partial' ELSE 'success' END AS status,
    skipped, {_ROW_COUNTS_BY_OUTCOME}
FROM uploads LEFT JOIN sheet_facts USING (source_file) GROUP BY source_file, valid, skipped, loads"""

BRONZE_APPENDED_ROWS = f"WITH {WORKBOOK_CELLS_CTE} FROM typed WHERE source_file NOT IN {_LOADED_SOURCE_FILES}"

BRONZE_INGESTION_AUDIT = f"""
WITH faults AS (
    SELECT source_file, string_agg(sheet_name || ': ' || errors, '; ' ORDER BY sheet_name) AS error_message
    FROM ({VALIDATE_WORKBOOKS}) WHERE errors != '' GROUP BY source_file
)
SELECT source_file, unnest(['bronze.enrollment_flow', 'bronze.student_outcomes']) AS target_table, status,
    unnest([enrollment_loaded, outcomes_loaded]) AS rows_inserted,
    unnest([enrollment_rejected, outcomes_rejected]) AS rows_rejected, error_message
FROM ({BRONZE_LOAD_WORKBOOKS}) LEFT JOIN faults USING (source_file)"""

COUNT_CELL_CONVERSION = f"""
WITH {WORKBOOK_CELLS_CTE}
SELECT source_file, sheet_name, row_no, column_name, cell AS raw_text, try_cast(trunc(number) AS INT) AS count_value,
    CASE WHEN number IS NULL THEN 'not_number' WHEN out_of_range THEN 'out_of_range' ELSE 'converted' END AS verdict,
    bool_or(out_of_range) OVER (PARTITION BY source_file, sheet_name, row_no) AS row_rejected
FROM cell_values WHERE is_count AND text IS NOT NULL AND NOT regexp_full_match(cell, '[0-9]{{1,9}}')"""

EXPORT_HASH_LEDGER = f"""
WITH ledger AS (FROM ingestion_log WHERE {IS_DONE} AND file_hash IS NOT NULL), files AS (
    SELECT *, CASE WHEN file_path IN {_LOADED_SOURCE_FILES} THEN 'known_name'
                   WHEN file_hash IN (SELECT file_hash FROM ledger) THEN 'known_content' END AS known
    FROM (SELECT file_path, sha256(csv_text) AS file_hash FROM export_files)
)
SELECT file_path, file_hash,
    coalesce(known, if(row_number() OVER (PARTITION BY file_hash, known ORDER BY file_path) = 1, 'new', 'copy'))
        AS decision,
    file_path IN (SELECT source_file FROM ledger)
        AND NOT EXISTS (FROM ledger l WHERE source_file = file_path AND l.file_hash = f.file_hash) AS modified,
    (SELECT count(DISTINCT batch_id) FROM ingestion_log WHERE source_file = file_path AND status = 'failed')
        AS failed_attempts
FROM files f"""

INGESTION_STATUS_LISTING = """
SELECT source_file, status, sum(rows_inserted)::BIGINT AS total_rows, max(completed_at) AS last_ingested
FROM ingestion_log GROUP BY ALL ORDER BY last_ingested DESC NULLS FIRST"""

BRONZE_SOFT_DELETE = f"""
WITH {BRONZE_CTE}
SELECT source_table AS target_table, id, batch_id, is_deleted OR hit AS is_deleted,
    if(hit, TIMESTAMPTZ '2026-10-01 00:00:00+00', deleted_at) AS deleted_at, hit AS newly_deleted
FROM (SELECT *, NOT is_deleted AND batch_id IN (SELECT batch_id FROM ingestion_log)
          AND batch_id NOT IN (SELECT batch_id FROM ingestion_log WHERE {IS_DONE}) AS hit FROM bronze)"""

BRONZE_BATCH_RECONCILIATION = f"""
WITH {BRONZE_CTE}, held AS (
    SELECT source_table AS target_table, batch_id, count(*) AS stored_rows, count(*) FILTER (is_deleted) AS deleted_rows
    FROM bronze GROUP BY ALL
), entries AS (
    FROM ingestion_log
    QUALIFY row_number() OVER (PARTITION BY batch_id, target_table ORDER BY started_at DESC, id DESC) = 1
)
SELECT held.*, rows_inserted::BIGINT AS logged_rows, status AS logged_status,
    CASE WHEN id IS NULL THEN 'unlogged' WHEN NOT {IS_DONE} THEN 'unfinished'
         WHEN rows_inserted != stored_rows THEN 'miscounted' ELSE 'ok' END AS verdict
FROM held LEFT JOIN entries USING (target_table, batch_id)"""
