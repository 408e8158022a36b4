"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is an independent reference implementation of each query. It deliberately imports nothing from the Spark code
and uses the simplest approach, such as self-joins and all-pairs comparisons, where the Spark code uses a scalable one.
"""

from __future__ import annotations

ENROLLMENT_COUNTS = [
    "applicants",
    "accepted_applicants",
    "total_enrolled",
    "new_students",
    "transferees",
    "returnees",
]
OUTCOME_COUNTS = ["graduates", "dropouts", "shifters_out", "shifters_in"]
COUNTS = ENROLLMENT_COUNTS + OUTCOME_COUNTS
TEXT_COLUMNS = [
    "academic_year",
    "semester",
    "college_department",
    "program_course",
    "major",
    "year_level",
    "gender",
]
KEY_COLUMNS = "academic_year, semester, program_code, major, year_level, gender"
IS_DONE = "status IN ('success', 'partial')"

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
YEAR_PATTERN = (
    f"'([0-9]{{4}}){WHITESPACE_PATTERN}*[-–—/]{WHITESPACE_PATTERN}*([0-9]{{2,4}})'"
)


def expand_columns(template: str, columns: list[str]) -> str:
    """Substitute each column for ``@`` in the template and join the results with commas."""
    return ", ".join(template.replace("@", column) for column in columns)


def sums(*columns: str) -> str:
    return expand_columns("sum(@)::BIGINT AS @", list(columns))


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half away from zero using 128-bit integer arithmetic."""
    abs_basis_points = f"(20000 * abs({numerator})::HUGEINT + abs({denominator})) // nullif(2 * abs({denominator})::HUGEINT, 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({abs_basis_points}))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)"


def bounded_percent(numerator: str, denominator: str = "total_enrolled") -> str:
    return percent(f"greatest(least({numerator}, {denominator}), 0)", denominator)


def mean(rate: str) -> str:
    return percent(f"(100 * sum({rate}))::HUGEINT", f"10000 * count({rate})")


def concat_matching_codes(conditions: dict[str, str]) -> str:
    """Build an expression that lists the codes whose conditions are true, separated by commas."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{code}' END"
        for code, condition in conditions.items()
    )
    return f"concat_ws(',', {cases})"


DROPOUT_RATE = f"{bounded_percent('dropouts')} AS dropout_rate"
GRADUATION_RATE = f"{bounded_percent('graduates')} AS graduation_rate"
RETENTION_RATE = f"{bounded_percent('total_enrolled - dropouts')} AS retention_rate"
SEMESTER_LABEL = """CASE semester
    WHEN 1 THEN '1st Semester' WHEN 2 THEN '2nd Semester' WHEN 3 THEN 'Summer' ELSE 'Semester ' || semester END"""
PERIOD_LABEL = f"'AY ' || academic_year || ' ' || {SEMESTER_LABEL}"

# silver: the union of both Silver tables, with all ten count columns. used: rows with a matching period and program.
SILVER_CTE = f"""
silver AS (
    SELECT * REPLACE (
        semester::INT AS semester, year_level::INT AS year_level, nullif(major, '') AS major,
        coalesce(gender, 'Not Specified') AS gender, {expand_columns("coalesce(@, 0) AS @", COUNTS)})
    FROM (
        SELECT *, 'silver.enrollment_flow' AS target_table, 1 AS enrollment_rows, 0 AS outcome_rows
        FROM silver_enrollment
        UNION ALL BY NAME
        SELECT *, 'silver.student_outcomes' AS target_table, 0 AS enrollment_rows, 1 AS outcome_rows
        FROM silver_outcomes)
), used AS (
    SELECT s.* EXCLUDE (college), a.year_start::INT AS year_start,
           p.college, p.department, p.program_name, p.duration_years::INT AS duration_years
    FROM silver s JOIN academic_periods a USING (academic_year, semester) JOIN programs p USING (program_code)
), enrolled AS (
    FROM used WHERE enrollment_rows = 1
)"""

BRONZE_CTE = """
bronze AS (
    SELECT *, 'bronze.enrollment_flow' AS source_table, 'silver.enrollment_flow' AS silver_table
    FROM bronze_enrollment
    UNION ALL BY NAME
    SELECT *, 'bronze.student_outcomes' AS source_table, 'silver.student_outcomes' AS silver_table
    FROM bronze_outcomes
)"""

_QUARANTINE_CONDITIONS = {
    **{
        column: f"{column} IS NULL"
        for column in (
            "academic_year",
            "semester",
            "program_code",
            "year_level",
            "college",
        )
    },
    "negative_count": " OR ".join(f"{column} < 0" for column in COUNTS),
}

# Standardize the active Bronze rows, filter out invalid ones, and deduplicate to the latest valid row per key.
CLEANING_CTE = f"""
spelled AS (
    SELECT *,
        nullif(regexp_extract(academic_year, {YEAR_PATTERN}, 1), '')::INT AS year_start,
        nullif(regexp_extract(academic_year, {YEAR_PATTERN}, 2), '') AS end_text,
        (end_text::INT + CASE WHEN length(end_text) = 2 THEN year_start // 100 * 100 ELSE 0 END)::INT AS year_end,
        {expand_columns(f"coalesce(lower({trim('@')}), '') AS @_spelling", ["semester", "year_level", "gender"])}
    FROM bronze WHERE NOT is_deleted
), standard AS (
    SELECT source_table, silver_table, id, batch_id, source_file, ingested_at, year_start, year_end, program_course,
        academic_year AS raw_year, semester AS raw_semester, total_enrolled AS raw_enrolled,
        semester_spelling, year_level_spelling, gender_spelling,
        year_start || '-' || year_end AS academic_year,
        CASE WHEN semester_spelling SIMILAR TO '(sem |semester )?1|(1st|first) semester' THEN 1
             WHEN semester_spelling SIMILAR TO '(sem |semester )?2|(2nd|second) semester' THEN 2
             WHEN semester_spelling SIMILAR TO '3|summer( term)?|midyear' THEN 3 END AS semester,
        nullif(upper(regexp_replace(program_course, '[^A-Za-z0-9]', '', 'g')), '') AS program_code,
        nullif({trim("major")}, '') AS major,
        CASE WHEN year_level_spelling SIMILAR TO '(year )?1|(1st|first) year|freshman' THEN 1
             WHEN year_level_spelling SIMILAR TO '(year )?2|(2nd|second) year|sophomore' THEN 2
             WHEN year_level_spelling SIMILAR TO '(year )?3|(3rd|third) year|junior' THEN 3
             WHEN year_level_spelling SIMILAR TO '(year )?4|(4th|fourth) year|senior' THEN 4
             WHEN year_level_spelling SIMILAR TO '(year )?5|(5th|fifth) year' THEN 5
             WHEN year_level_spelling SIMILAR TO '(year )?6|(6th|sixth) year' THEN 6 END AS year_level,
        CASE WHEN gender_spelling IN ('m', 'male') THEN 'Male' WHEN gender_spelling IN ('f', 'female') THEN 'Female'
             WHEN gender_spelling = 'other' THEN 'Other' ELSE 'Not Specified' END AS gender,
        nullif({trim("college_department")}, '') AS college,
        {expand_columns("coalesce(@, 0) AS @", COUNTS)}
    FROM spelled
), judged AS (
    SELECT *, {concat_matching_codes(_QUARANTINE_CONDITIONS)} AS reasons FROM standard
), clean AS (
    FROM judged WHERE reasons = ''
), latest AS (
    FROM clean QUALIFY row_number() OVER (PARTITION BY source_table, {KEY_COLUMNS} ORDER BY ingested_at DESC, id DESC) = 1
)"""

_NUMBER_PATTERN = r"'[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)'"

# Per-cell, per-column and per-sheet CTEs. Requires submitted (source_file, sheet_name, header_cells) and submitted_rows.
SHEET_CELLS_CTE = f"""
template AS (
    SELECT sheet_name, column_name, lower(regexp_replace(column_name, '[ /]', '_')) AS field, is_count,
        column_name = 'Total Enrolled' OR NOT (is_count OR column_name IN ('Major', 'Gender')) AS is_required
    FROM (
        SELECT sheet_name, false AS is_count, unnest([
            'Academic Year', 'Semester', 'College/Department', 'Program/Course', 'Major', 'Year Level', 'Gender'
        ]) AS column_name FROM (VALUES ('Enrollment_Flow'), ('Student_Outcomes')) AS names (sheet_name)
        UNION ALL SELECT 'Enrollment_Flow', true, unnest([
            'Applicants', 'Accepted Applicants', 'Total Enrolled', 'New Students', 'Transferees', 'Returnees'])
        UNION ALL SELECT 'Student_Outcomes', true, unnest(['Graduates', 'Dropouts', 'Shifters Out', 'Shifters In']))
), header AS (
    SELECT source_file, sheet_name, {trim("cell")} AS column_name, min(place) AS place
    FROM (SELECT *, unnest(header_cells) AS cell, generate_subscripts(header_cells, 1) AS place FROM submitted)
    WHERE {trim("cell")} != '' GROUP BY ALL
), column_findings AS (
    SELECT source_file, sheet_name, 'missing_column' AS finding, column_name
    FROM submitted JOIN template USING (sheet_name) ANTI JOIN header USING (source_file, sheet_name, column_name)
    UNION ALL
    SELECT source_file, sheet_name, 'extra_column', column_name
    FROM header ANTI JOIN template USING (sheet_name, column_name)
), filled AS (
    SELECT source_file, sheet_name, row_no, place, cell
    FROM (SELECT source_file, sheet_name, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
          FROM submitted_rows SEMI JOIN submitted USING (source_file, sheet_name))
    WHERE cell NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                       '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), data_rows AS (
    SELECT *, min(row_no) OVER same AS first_row_no, count(*) OVER same AS copies
    FROM (SELECT source_file, sheet_name, row_no, list(place || ':' || cell ORDER BY place) AS content
          FROM filled GROUP BY ALL)
    WINDOW same AS (PARTITION BY source_file, sheet_name, content)
), cell_values AS (
    SELECT source_file, sheet_name, row_no, column_name, field, is_count, is_required, cell,
        nullif({trim("cell")}, '') AS text, lower({trim("replace(cell, ',', '')")}) AS digits,
        CASE WHEN is_count AND regexp_full_match(digits, {_NUMBER_PATTERN}) THEN digits::DOUBLE END AS number,
        coalesce(trunc(number) NOT BETWEEN -2147483648 AND 2147483647, false) AS out_of_range
    FROM data_rows JOIN template USING (sheet_name)
    LEFT JOIN header USING (source_file, sheet_name, column_name)
    LEFT JOIN filled USING (source_file, sheet_name, row_no, place)
), column_facts AS (
    SELECT source_file, sheet_name, column_name, is_count, is_required,
        count(*) AS row_count, count(text) AS value_count, count(*) - count(text) AS blank_count,
        count(text) FILTER (is_count AND number IS NULL) AS not_numeric,
        count(*) FILTER (number < 0) AS negative_count,
        count(*) FILTER (field = 'academic_year' AND NOT regexp_matches(cell, {YEAR_PATTERN})) AS unreadable_count
    FROM cell_values GROUP BY ALL
), sheet_facts AS (
    SELECT source_file, sheet_name,
        (SELECT count(*) FROM data_rows t WHERE SAME_SHEET) AS row_count,
        (SELECT count(DISTINCT row_no) FROM cell_values t WHERE SAME_SHEET AND out_of_range) AS rejected,
        EXISTS (FROM data_rows t WHERE SAME_SHEET AND copies > 1) AS duplicate_rows,
        EXISTS (FROM column_findings t WHERE SAME_SHEET AND finding = 'missing_column') AS missing_columns,
        EXISTS (FROM column_findings t WHERE SAME_SHEET AND finding = 'extra_column') AS extra_columns,
        EXISTS (FROM column_facts t WHERE SAME_SHEET AND is_required AND value_count = 0) AS required_empty,
        EXISTS (FROM column_facts t WHERE SAME_SHEET AND is_required AND value_count > 0
                AND 5 * blank_count > t.row_count) AS required_sparse,
        EXISTS (FROM column_facts t WHERE SAME_SHEET AND is_count AND value_count = 0) AS count_empty,
        EXISTS (FROM column_facts t WHERE SAME_SHEET AND t.not_numeric > 0) AS not_numeric,
        EXISTS (FROM column_facts t WHERE SAME_SHEET AND negative_count > 0) AS negative,
        EXISTS (FROM column_facts t WHERE SAME_SHEET AND unreadable_count > 0) AS year_format
    FROM submitted s
), valid_sheets AS (
    FROM sheet_facts WHERE row_count > 0 AND NOT (missing_columns OR required_empty OR not_numeric OR negative)
)""".replace(
    "SAME_SHEET", "t.source_file = s.source_file AND t.sheet_name = s.sheet_name"
)

WORKBOOK_CELLS_CTE = f"""
submitted AS (
    SELECT source_file, sheet.sheet_name, sheet.header_cells
    FROM (SELECT source_file, unnest(sheets) AS sheet FROM workbooks)
    WHERE sheet.sheet_name IN ('Enrollment_Flow', 'Student_Outcomes')
), submitted_rows AS (
    FROM sheet_rows
), {SHEET_CELLS_CTE}, loadable AS (
    SELECT source_file FROM valid_sheets WHERE suffix(source_file, '.xlsx') GROUP BY ALL HAVING count(*) = 2
), typed AS (
    SELECT source_file, sheet_name, row_no, {expand_columns("max(text) FILTER (field = '@') AS @", TEXT_COLUMNS)},
        {expand_columns("try_cast(trunc(max(number) FILTER (field = '@')) AS INT) AS @", COUNTS)}
    FROM cell_values SEMI JOIN loadable USING (source_file)
    GROUP BY source_file, sheet_name, row_no HAVING NOT bool_or(out_of_range)
)"""
