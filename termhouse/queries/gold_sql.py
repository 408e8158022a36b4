"""DuckDB SQL equivalents of the queries in ``gold.py``."""

from termhouse.queries.cleaning_sql import SILVER_PROGRAM_UPSERT, IS_PENDING
from termhouse.queries.common_sql import (
    BRONZE_CTE,
    CLEANING_CTE,
    COUNTS,
    DROPOUT_RATE,
    GRADUATION_RATE,
    KEY_COLUMNS,
    PERIOD_LABEL,
    RETENTION_RATE,
    SEMESTER_LABEL,
    SILVER_CTE,
    WORKBOOK_CELLS_CTE,
    expand_columns,
    mean,
    percent,
    sums,
)

# Builds the fact table and the program and college rollups. Requires the `used` CTE.
ROLLUPS_CTE = f"""
facts AS (
    SELECT *, {percent("accepted_applicants", "applicants")} AS acceptance_rate,
        {DROPOUT_RATE}, {GRADUATION_RATE}, {RETENTION_RATE}, shifters_in - shifters_out AS net_shifter_balance,
        accepted_applicants > applicants AND applicants > 0 AS acceptance_over_100
    FROM (SELECT college, academic_year, semester, program_code, year_level, gender, {sums(*COUNTS)}
          FROM used GROUP BY ALL)
), program_totals AS (
    SELECT college, program_code, academic_year, semester,
        sum(applicants)::BIGINT AS total_applicants, sum(accepted_applicants)::BIGINT AS total_accepted,
        {sums("total_enrolled")},
        {expand_columns("sum(@)::BIGINT AS total_@", ["graduates", "dropouts", "shifters_out", "shifters_in"])},
        {expand_columns(f"{mean('@_rate')} AS avg_@_rate", ["acceptance", "graduation", "dropout", "retention"])}
    FROM facts GROUP BY college, program_code, academic_year, semester
), college_totals AS (
    SELECT college, academic_year, semester, {sums("total_enrolled", "total_graduates", "total_dropouts")},
        count(DISTINCT program_code) AS program_count,
        {expand_columns(f"{mean('@')} AS @", ["avg_dropout_rate", "avg_graduation_rate"])}
    FROM program_totals GROUP BY college, academic_year, semester
)"""

# Omits the surrogate key time_id, whose values are arbitrary.
GOLD_DIM_TIME = f"""
WITH periods AS (
    SELECT academic_year, {expand_columns("@::INT AS @", ["semester", "year_start", "year_end"])},
        {SEMESTER_LABEL} AS semester_label, {PERIOD_LABEL} AS full_label,
        year_start::INT * 10 + semester AS sort_key, false AS is_current
    FROM academic_periods)
SELECT p.*, e.academic_year AS previous_academic_year, e.semester AS previous_semester
FROM periods p LEFT JOIN periods e ON e.sort_key < p.sort_key
QUALIFY row_number() OVER (PARTITION BY p.academic_year, p.semester ORDER BY e.sort_key DESC, e.academic_year) = 1"""

GOLD_FACT_METRICS = (
    f"WITH {SILVER_CTE}, {ROLLUPS_CTE} SELECT * EXCLUDE (college) FROM facts"
)

# Requires `program_totals` and `academic_periods` to be in scope.
PERFORMANCE_SELECT = f"""
SELECT t.* EXCLUDE (college),
    {percent("t.total_enrolled - b.total_enrolled", "b.total_enrolled")} AS enrollment_change_pct,
    {percent("t.total_dropouts - b.total_dropouts", "b.total_dropouts")} AS dropout_change_pct
FROM program_totals t JOIN ({GOLD_DIM_TIME}) d USING (academic_year, semester)
LEFT JOIN program_totals b ON b.program_code = t.program_code
    AND b.academic_year = d.previous_academic_year AND b.semester = d.previous_semester"""

GOLD_PROGRAM_PERFORMANCE = f"WITH {SILVER_CTE}, {ROLLUPS_CTE} {PERFORMANCE_SELECT}"

GOLD_COLLEGE_SUMMARY = f"WITH {SILVER_CTE}, {ROLLUPS_CTE} FROM college_totals"

_CONTROL_TOTALS = (
    "count(*), coalesce(sum(total_enrolled), 0)::BIGINT, coalesce(sum({}), 0)::BIGINT"
)
GOLD_REBUILD = f"""
WITH {SILVER_CTE}, {ROLLUPS_CTE}
SELECT 'dim_time' AS table_name, count(*) AS rows_written, NULL::BIGINT AS total_enrolled,
    NULL::BIGINT AS total_dropouts FROM academic_periods
UNION ALL SELECT 'dim_program', count(*), NULL, NULL FROM programs
UNION ALL SELECT 'dim_year_level', 6, NULL, NULL
UNION ALL SELECT 'fact_enrollment_metrics', {_CONTROL_TOTALS.format("dropouts")} FROM facts
UNION ALL SELECT 'agg_program_performance', {_CONTROL_TOTALS.format("total_dropouts")} FROM program_totals
UNION ALL SELECT 'agg_college_summary', {_CONTROL_TOTALS.format("total_dropouts")} FROM college_totals"""

GOLD_UNRESOLVED_ROWS = f"""
WITH {SILVER_CTE}
SELECT academic_year, s.semester, program_code, a.id IS NULL AS period_missing, p.id IS NULL AS program_missing,
    {sums("enrollment_rows", "outcome_rows", "total_enrolled", "dropouts")}
FROM silver s LEFT JOIN academic_periods a USING (academic_year, semester) LEFT JOIN programs p USING (program_code)
WHERE a.id IS NULL OR p.id IS NULL GROUP BY ALL"""

ENROLLMENT_OUTCOMES_JOIN = f"""
WITH {SILVER_CTE} SELECT {KEY_COLUMNS}, {sums(*COUNTS, "enrollment_rows", "outcome_rows")} FROM silver GROUP BY ALL"""

VIEW_ENROLLMENT_SUMMARY = f"""
SELECT {PERIOD_LABEL} AS period_label, academic_year, semester, college, program_code, program_name,
    ['Freshman', 'Sophomore', 'Junior', 'Senior', 'Super Senior', 'Extended'][year_level] AS year_level, gender,
    total_enrolled, new_students, transferees, returnees, graduates, dropouts,
    dropout_rate, graduation_rate, retention_rate
FROM ({GOLD_FACT_METRICS}) JOIN programs USING (program_code)"""

VIEW_PROGRAM_KPIS = f"""
SELECT academic_year, semester, {PERIOD_LABEL} AS period_label, college, program_code, program_name,
    total_enrolled, total_graduates, total_dropouts, avg_acceptance_rate, avg_graduation_rate, avg_dropout_rate,
    avg_retention_rate, enrollment_change_pct, dropout_change_pct
FROM ({GOLD_PROGRAM_PERFORMANCE}) JOIN programs USING (program_code)"""

# End-to-end pipeline from workbooks to rollups. Assumes the warehouse initially contains only the program catalogue.
WAREHOUSE_CTE = f"""
{WORKBOOK_CELLS_CTE}, bronze AS (
    SELECT *, sheet_name AS source_table, sheet_name AS silver_table, source_file AS batch_id, 0 AS ingested_at,
        row_number() OVER (ORDER BY source_file, sheet_name, row_no) AS id, false AS is_deleted
    FROM typed
), {CLEANING_CTE}, used AS (
    SELECT l.* REPLACE (coalesce(p.college, f.college) AS college)
    FROM latest l LEFT JOIN programs p USING (program_code)
    JOIN (SELECT program_code, arg_min(college, id) AS college FROM clean GROUP BY ALL) f USING (program_code)
), {ROLLUPS_CTE}"""

WAREHOUSE_END_TO_END = f"WITH {WAREHOUSE_CTE} FROM college_totals"

ALL_PERIODS = f"""
WITH {BRONZE_CTE}, {CLEANING_CTE}
SELECT academic_year, semester, year_start, year_end FROM academic_periods
UNION SELECT academic_year, semester, year_start, year_end
FROM standard ANTI JOIN academic_periods USING (academic_year, semester)
WHERE academic_year IS NOT NULL AND semester IS NOT NULL"""
KEY_JOIN_CONDITION = " AND ".join(
    f"o.{column} IS NOT DISTINCT FROM n.{column}"
    for column in ["source_table", *KEY_COLUMNS.split(", ")]
)
_FROM_ALL = f"bronze AS (FROM received), {CLEANING_CTE}"
_FROM_REMAINING = (
    f"bronze AS (FROM received ANTI JOIN withdrawn USING (batch_id)), {CLEANING_CTE}"
)

SILVER_REBUILD_AFTER_WITHDRAWAL = f"""
WITH received AS (WITH {BRONZE_CTE} FROM bronze), all_periods AS ({ALL_PERIODS}), withdrawn AS (
    FROM received WHERE suffix(source_file, '_rev2.xlsx') OR suffix(source_file, '_draft.xlsx')
), fates AS (
    SELECT o.program_code, o.academic_year, o.semester, count(*) FILTER (n.batch_id != o.batch_id) AS restored_rows,
        count(*) FILTER (n.id IS NULL) AS removed_rows, sum(o.total_enrolled)::BIGINT AS enrolled_before
    FROM (WITH {_FROM_ALL} FROM latest) o LEFT JOIN (WITH {_FROM_REMAINING} FROM latest) n
        ON {KEY_JOIN_CONDITION}
    GROUP BY ALL
), afterwards AS (
    WITH academic_periods AS (FROM all_periods), {_FROM_REMAINING},
        used AS (SELECT * REPLACE ('' AS college) FROM latest), {ROLLUPS_CTE}
    {PERFORMANCE_SELECT}
)
SELECT fates.*, total_enrolled, total_graduates, total_dropouts, avg_dropout_rate, enrollment_change_pct
FROM fates LEFT JOIN afterwards USING (program_code, academic_year, semester)"""

_FROM_REINSTATED = (
    f"bronze AS (SELECT * REPLACE (false AS is_deleted) FROM received), {CLEANING_CTE}"
)

REINSTATEMENT_TO_GOLD = f"""
WITH received AS (WITH {BRONZE_CTE} FROM bronze), all_periods AS (
    {ALL_PERIODS.replace(f"{BRONZE_CTE}, {CLEANING_CTE}", _FROM_REINSTATED)}
), fates AS (
    SELECT n.program_code, n.academic_year, n.semester, count(*) FILTER (o.id IS NULL) AS regained_rows,
        count(*) FILTER (n.batch_id != o.batch_id) AS replaced_rows, sum(o.total_enrolled)::BIGINT AS enrolled_before
    FROM (WITH {_FROM_REINSTATED} FROM latest) n LEFT JOIN (WITH {_FROM_ALL} FROM latest) o ON {KEY_JOIN_CONDITION}
    GROUP BY ALL
), afterwards AS (
    WITH academic_periods AS (FROM all_periods), {_FROM_REINSTATED},
        used AS (SELECT * REPLACE ('' AS college) FROM latest), {ROLLUPS_CTE}
    {PERFORMANCE_SELECT}
)
SELECT fates.*, total_enrolled, total_graduates, total_dropouts, avg_dropout_rate, enrollment_change_pct
FROM fates JOIN afterwards USING (program_code, academic_year, semester)"""

_CORRECTION_MEASURES = {
    "enrolled": "total_enrolled",
    "graduates": "graduates",
    "dropouts": "dropouts",
}
_PREVIOUS_VALUE_TEMPLATE = f"coalesce(lag(@) OVER history, (SELECT sum(o.@) FROM stored o WHERE {KEY_JOIN_CONDITION}), 0) AS old_@"

CORRECTIONS_TO_GOLD = f"""
WITH all_periods AS ({ALL_PERIODS}), all_programs AS ({SILVER_PROGRAM_UPSERT}), stored AS (
    WITH {SILVER_CTE} SELECT *, replace(target_table, 'silver.', 'bronze.') AS source_table FROM silver
), applied AS (
    WITH {BRONZE_CTE}, {CLEANING_CTE} FROM clean WHERE {IS_PENDING}
    QUALIFY row_number() OVER (PARTITION BY source_table, batch_id, {KEY_COLUMNS} ORDER BY ingested_at DESC, id DESC) = 1
), steps AS (
    SELECT *, lead(id) OVER history IS NULL AS is_last, {expand_columns(_PREVIOUS_VALUE_TEMPLATE, list(_CORRECTION_MEASURES.values()))}
    FROM applied n WINDOW history AS (PARTITION BY source_table, {KEY_COLUMNS} ORDER BY ingested_at, id)
), used AS (
    SELECT s.*, college
    FROM (SELECT {KEY_COLUMNS}, {expand_columns("@", COUNTS)} FROM stored o WHERE NOT EXISTS (FROM applied n WHERE {KEY_JOIN_CONDITION})
          UNION ALL SELECT {KEY_COLUMNS}, {expand_columns("@", COUNTS)} FROM steps WHERE is_last) s
    SEMI JOIN all_periods USING (academic_year, semester) JOIN all_programs USING (program_code)
), {ROLLUPS_CTE}, moves AS (
    SELECT batch_id AS bronze_batch_id, p.college, academic_year, semester, count(*) AS rows_applied,
        {", ".join(f"sum({column}::BIGINT - old_{column})::BIGINT AS {measure}_change" for measure, column in _CORRECTION_MEASURES.items())}
    FROM steps JOIN all_programs p USING (program_code) GROUP BY ALL
)
SELECT moves.*, total_enrolled, program_count, avg_dropout_rate
FROM moves JOIN college_totals USING (college, academic_year, semester)"""
