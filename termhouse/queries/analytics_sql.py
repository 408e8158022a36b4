"""DuckDB reference SQL for the queries in ``analytics.py``."""

from termhouse.queries.common_sql import (
    COUNTS,
    DROPOUT_RATE,
    GRADUATION_RATE,
    RETENTION_RATE,
    SILVER_CTE,
    concat_matching_codes,
    percent,
    sums,
)

_TERM_COLUMNS = "academic_year, semester"
_HEADLINE_SUMS = sums("total_enrolled", "graduates", "dropouts")

_SPECIAL_STATUS_CONDITIONS = {
    "Graduate": "graduates > 0",
    "Dropout": "dropouts > 0",
    "Shifter Out": "shifters_out > 0",
    "Shifter In": "shifters_in > 0",
    "Returnee": "returnees > 0",
    "Super Senior": "year_level >= 5",
}
_STATUSES_EXPR = f"coalesce(nullif({concat_matching_codes(_SPECIAL_STATUS_CONDITIONS)}, ''), if(total_enrolled > 0, 'Active', ''))"

STATUS_FLAGS = f"""
WITH {SILVER_CTE}
SELECT {_TERM_COLUMNS}, program_code, year_level, gender, total_enrolled, {_STATUSES_EXPR} AS statuses
FROM (SELECT {_TERM_COLUMNS}, program_code, year_level, gender, {sums(*COUNTS)} FROM silver GROUP BY ALL)"""

STATUS_COUNTS = f"""
WITH {SILVER_CTE}, flagged AS (
    SELECT *, unnest(string_split({_STATUSES_EXPR}, ',')) AS status
    FROM (SELECT college, {_TERM_COLUMNS}, program_code, year_level, gender, {sums(*COUNTS)} FROM used GROUP BY ALL)
)
SELECT college, {_TERM_COLUMNS}, status, count(*) AS group_count, count(DISTINCT program_code) AS program_count,
    sum(CASE status WHEN 'Graduate' THEN graduates WHEN 'Dropout' THEN dropouts WHEN 'Shifter Out' THEN shifters_out
        WHEN 'Shifter In' THEN shifters_in WHEN 'Returnee' THEN returnees ELSE total_enrolled END)::BIGINT AS students
FROM flagged WHERE status != '' GROUP BY ALL"""

RISK_SCORES = f"""
WITH {SILVER_CTE}, classes AS (
    SELECT {_TERM_COLUMNS}, program_code, year_level, {sums("total_enrolled", "dropouts", "shifters_out")}
    FROM silver GROUP BY ALL
), units AS (
    SELECT *, nullif(total_enrolled, 0)::HUGEINT AS size, least(shifters_out, total_enrolled)::HUGEINT AS shifted,
        (20000 * least(dropouts, total_enrolled)::HUGEINT + size) // (2 * size) AS dropout,
        ((40 * dropout + 70000 * (year_level - 1) + 50) * size + 250000 * shifted) // (100 * size) AS score
    FROM classes
)
SELECT {_TERM_COLUMNS}, program_code, year_level, total_enrolled,
    (dropout::INT * 0.0001)::DECIMAL(5, 4) AS dropout_component,
    ((year_level - 1) * 0.2)::DECIMAL(5, 4) AS gap_component,
    (coalesce((20000 * shifted + size) // (2 * size), 0)::INT * 0.0001)::DECIMAL(5, 4) AS shifter_component,
    (score::INT * 0.0001)::DECIMAL(5, 4) AS risk_score,
    CASE WHEN score > 7500 THEN 'Critical' WHEN score > 5000 THEN 'High' WHEN score > 2500 THEN 'Moderate'
         WHEN score >= 0 THEN 'Low' END AS risk_level
FROM units"""

RISK_SUMMARY = f"""
WITH bands AS (
    SELECT college, academic_year, r.semester, risk_level, count(*) AS group_count, {sums("total_enrolled")},
        max(risk_score) AS top_score,
        first(program_code ORDER BY risk_score DESC, program_code, year_level) AS top_program_code,
        first(year_level ORDER BY risk_score DESC, program_code, year_level) AS top_year_level
    FROM ({RISK_SCORES}) r JOIN academic_periods USING ({_TERM_COLUMNS}) JOIN programs USING (program_code)
    WHERE risk_score IS NOT NULL GROUP BY ALL
)
SELECT college, {_TERM_COLUMNS}, risk_level, group_count, total_enrolled,
    {percent("total_enrolled", "whole")} AS enrolled_share, top_score, top_program_code, top_year_level
FROM (SELECT *, sum(total_enrolled) OVER (PARTITION BY college, {_TERM_COLUMNS}) AS whole FROM bands)"""

AT_RISK_COHORTS = f"""
WITH {SILVER_CTE}
SELECT *, {RETENTION_RATE}
FROM (SELECT {_TERM_COLUMNS}, program_code, year_level, {sums("total_enrolled", "dropouts")} FROM silver GROUP BY ALL)
WHERE retention_rate < 50"""

SUPER_SENIOR_LOAD = f"""
WITH {SILVER_CTE}
SELECT *, {percent("super_seniors", "total_enrolled")} AS super_senior_pct
FROM (SELECT {_TERM_COLUMNS}, program_code, duration_years, {sums("total_enrolled")},
          sum(if(year_level > duration_years, total_enrolled, 0))::BIGINT AS super_seniors,
          sum(if(year_level IN (5, 6), total_enrolled, 0))::BIGINT AS irregular_level_students
      FROM enrolled GROUP BY ALL)"""

SEMESTERS_REMAINING = f"""
WITH {SILVER_CTE}
SELECT *, (sum(students) OVER (PARTITION BY college, {_TERM_COLUMNS} ORDER BY semesters_remaining))::BIGINT AS students_within
FROM (SELECT college, {_TERM_COLUMNS},
          greatest(2 * duration_years - (2 * (year_level - 1) + semester - 1), 0) AS semesters_remaining,
          sum(total_enrolled)::BIGINT AS students
      FROM enrolled GROUP BY ALL)"""

COHORT_SURVIVAL = f"""
WITH {SILVER_CTE}, classes AS (
    SELECT program_code, duration_years, year_start, semester, year_level, {sums("total_enrolled")}
    FROM enrolled GROUP BY ALL
), steps AS (
    SELECT program_code, year_start AS entry_year, total_enrolled AS cohort_size, step::INT + 1 AS term_no,
        year_start + step // 2 AS year_start, step % 2 + 1 AS semester, step // 2 + 1 AS year_level
    FROM classes, range(8) AS counter (step)
    WHERE classes.year_level = 1 AND classes.semester = 1 AND total_enrolled > 0 AND step // 2 < duration_years
), terms AS (
    SELECT program_code, entry_year, term_no, cohort_size, coalesce(total_enrolled, 0) AS enrolled,
        {percent("coalesce(total_enrolled, 0)", "cohort_size")} AS survival_pct
    FROM (FROM steps SEMI JOIN classes USING (program_code, year_start, semester))
    LEFT JOIN classes USING (program_code, year_start, semester, year_level)
)
SELECT *, survival_pct < 50 AS at_risk,
    min(if(survival_pct < 50, term_no, NULL)) OVER (PARTITION BY program_code, entry_year) AS first_at_risk_term
FROM terms"""

YEAR_LEVEL_PROGRESSION = """
SELECT *, year_start - admission_year + 1 AS years_since_admission,
    least(greatest(years_since_admission, 1), 4) AS expected_level,
    year_level - least(years_since_admission, 4) AS level_gap,
    year_level != years_since_admission AS is_irregular, level_gap >= 2 AS high_risk
FROM (SELECT program_code, admission_year::INT AS admission_year, year_start::INT AS year_start,
          year_level::INT AS year_level, sum(coalesce(head_count, 0))::BIGINT AS head_count
      FROM cohort_census GROUP BY ALL)
WHERE program_code IS NOT NULL AND admission_year + year_start + year_level IS NOT NULL"""

COHORT_GRADUATION = f"""
WITH counted AS (
    SELECT *, year_start::INT - admission_year + 1 AS study_year
    FROM cohort_census JOIN programs USING (program_code) WHERE year_start >= admission_year
), cohorts AS (
    SELECT program_code, admission_year::INT AS admission_year, duration_years,
        (sum(head_count) FILTER (study_year = 1))::BIGINT AS cohort_size,
        coalesce(sum(graduates), 0)::BIGINT AS graduates,
        coalesce(sum(graduates) FILTER (study_year <= duration_years), 0)::BIGINT AS on_time_graduates
    FROM counted GROUP BY ALL
)
SELECT * EXCLUDE (duration_years), {percent("least(graduates, cohort_size)", "cohort_size")} AS graduation_rate,
    {percent("least(on_time_graduates, cohort_size)", "cohort_size")} AS on_time_rate,
    admission_year + duration_years - 1 <= (SELECT max(year_start) FROM counted) AS is_mature
FROM cohorts WHERE cohort_size > 0"""

_CALENDAR_TERMS_CTE = f"""terms AS (
    SELECT program_code, year_start, semester, year_start * 10 + semester AS sort_key, {sums("total_enrolled")}
    FROM enrolled WHERE semester IN (1, 2, 3) GROUP BY ALL
)"""

CALENDAR_TREND = f"""
WITH {SILVER_CTE}, {_CALENDAR_TERMS_CTE}, placed AS (
    SELECT program_code, sort_key, total_enrolled, sort_key - if(semester = 1, 8, 1) AS previous_sort_key,
        year_start - (semester = 1)::INT AS previous_year_start, [3, 1, 2][semester] AS previous_semester
    FROM terms
)
SELECT t.*, {percent("t.total_enrolled - p.total_enrolled", "p.total_enrolled")} AS term_change_pct,
    {percent("t.total_enrolled - y.total_enrolled", "y.total_enrolled")} AS year_change_pct
FROM placed t
LEFT JOIN terms p ON p.program_code = t.program_code AND p.sort_key = t.previous_sort_key
LEFT JOIN terms y ON y.program_code = t.program_code AND y.sort_key = t.sort_key - 10"""

MISSING_PERIODS = f"""
WITH {SILVER_CTE}, {_CALENDAR_TERMS_CTE}, spine AS (
    SELECT program_code, unnest(range(min(sort_key), max(sort_key)))::INT AS sort_key FROM terms GROUP BY program_code
), gaps AS (
    SELECT *, floor(sort_key / 10)::INT AS year_start, (sort_key % 10 + 10) % 10 AS semester
    FROM spine ANTI JOIN terms USING (program_code, sort_key) WHERE (sort_key % 10 + 10) % 10 IN (1, 2, 3)
)
SELECT *, EXISTS (FROM academic_periods a WHERE a.year_start = g.year_start AND a.semester = g.semester) AS term_known,
    (SELECT max(t.sort_key) FROM terms t WHERE t.program_code = g.program_code AND t.sort_key < g.sort_key)
        AS last_reported,
    (SELECT min(t.sort_key) FROM terms t WHERE t.program_code = g.program_code AND t.sort_key > g.sort_key)
        AS next_reported
FROM gaps g"""

HEADCOUNT_RECONCILIATION = f"""
WITH {SILVER_CTE}, terms AS (
    SELECT *, graduates + dropouts + shifters_out - shifters_in AS gone, new_students + transferees + returnees AS come
    FROM (SELECT program_code, year_start, semester, {sums(*COUNTS)} FROM used GROUP BY ALL)
)
SELECT t.program_code, t.year_start, t.semester, p.total_enrolled AS opening,
    p.gone + coalesce(s.gone, 0) AS net_departures, t.come AS arrivals,
    opening - net_departures + arrivals AS expected_enrolled, t.total_enrolled,
    t.total_enrolled - expected_enrolled AS unexplained
FROM terms t
JOIN terms p ON p.program_code = t.program_code AND p.semester = 3 - t.semester
    AND p.year_start = t.year_start - (t.semester = 1)::INT
LEFT JOIN terms s ON s.program_code = t.program_code AND s.year_start = p.year_start AND s.semester = 3
    AND t.semester = 1
WHERE t.semester IN (1, 2)"""

ENROLLMENT_DECLINE_STREAKS = f"""
WITH {SILVER_CTE}, years AS (
    SELECT program_code, year_start, {sums("total_enrolled")} FROM enrolled WHERE semester = 1 GROUP BY ALL
), steps AS (
    SELECT t.*, p.total_enrolled AS earlier, coalesce(t.total_enrolled < p.total_enrolled, false) AS falls
    FROM years t LEFT JOIN years p ON p.program_code = t.program_code AND p.year_start = t.year_start - 1
), streaks AS (
    SELECT program_code, min(year_start) AS first_year, max(year_start) AS last_year, count(*)::INT AS decline_years,
        arg_min(earlier, year_start) AS enrolled_before, arg_max(total_enrolled, year_start) AS enrolled_after
    FROM (SELECT *, sum((NOT falls)::INT) OVER (PARTITION BY program_code ORDER BY year_start) AS breaks FROM steps)
    WHERE falls GROUP BY program_code, breaks
)
SELECT *, {percent("enrolled_after - enrolled_before", "enrolled_before")} AS change_pct,
    last_year = (SELECT max(year_start) FROM years y WHERE y.program_code = s.program_code) AS ongoing
FROM streaks s WHERE decline_years >= 2"""

ENROLLMENT_OUTLIERS = f"""
WITH {SILVER_CTE}, classes AS (
    SELECT program_code, semester, year_level, year_start, {sums("total_enrolled")} FROM enrolled GROUP BY ALL
), usual AS (
    SELECT program_code, semester, year_level, median(total_enrolled::DOUBLE) AS median_enrolled,
        mad(total_enrolled::DOUBLE) AS median_deviation
    FROM classes GROUP BY ALL HAVING count(*) >= 5
)
SELECT *, (total_enrolled - median_enrolled) / greatest(median_deviation, 1) AS outlier_score
FROM classes JOIN usual USING (program_code, semester, year_level) WHERE abs(outlier_score) > 5"""

INSTITUTIONAL_SUCCESS = f"""
WITH {SILVER_CTE}, rated AS (
    SELECT {_TERM_COLUMNS}, program_code, total_enrolled, {GRADUATION_RATE}, {RETENTION_RATE}, {DROPOUT_RATE}
    FROM (SELECT {_TERM_COLUMNS}, program_code, {_HEADLINE_SUMS} FROM silver GROUP BY ALL)
)
SELECT *, CASE WHEN total_enrolled > 0 THEN round(greatest(graduation_rate + retention_rate - dropout_rate, 0) * 0.5, 2)
    END::DECIMAL(18, 2) AS success_rate
FROM rated"""

_SCOPES = " UNION ALL ".join(
    f"""SELECT {_TERM_COLUMNS}, '{scope}' AS scope_level, {college} AS college, {department} AS department,
        count(DISTINCT program_code) AS program_count,
        {sums("total_enrolled", "new_students", "graduates", "dropouts")} FROM used GROUP BY ALL"""
    for scope, college, department in (
        ("department", "college", "department"),
        ("college", "college", "NULL"),
        ("institution", "NULL", "NULL"),
    )
)
INSTITUTION_SUMMARY = f"WITH {SILVER_CTE} SELECT *, {GRADUATION_RATE}, {DROPOUT_RATE}, {RETENTION_RATE} FROM ({_SCOPES})"

GENDER_BREAKDOWN = f"""
WITH {SILVER_CTE}, rated AS (
    SELECT *, {DROPOUT_RATE}, {GRADUATION_RATE}
    FROM (SELECT {_TERM_COLUMNS}, program_code, gender, {_HEADLINE_SUMS} FROM silver GROUP BY ALL
          UNION ALL SELECT {_TERM_COLUMNS}, program_code, 'All', {_HEADLINE_SUMS} FROM silver GROUP BY ALL)
)
SELECT g.* EXCLUDE (dropout_rate, graduation_rate), {percent("g.total_enrolled", "a.total_enrolled")} AS enrolled_share,
    g.dropout_rate, g.graduation_rate, (g.dropout_rate - a.dropout_rate)::DECIMAL(18, 2) AS dropout_gap
FROM rated g JOIN rated a USING ({_TERM_COLUMNS}, program_code) WHERE a.gender = 'All'"""

PROGRAM_RANKING = f"""
WITH {SILVER_CTE}, rated AS (
    SELECT {_TERM_COLUMNS}, program_code, college, total_enrolled, {RETENTION_RATE}
    FROM (SELECT {_TERM_COLUMNS}, program_code, college, {_HEADLINE_SUMS} FROM used GROUP BY ALL) WHERE total_enrolled > 0
)
SELECT *, rank() OVER (PARTITION BY {_TERM_COLUMNS}, college ORDER BY retention_rate DESC) AS college_rank,
    rank() OVER (PARTITION BY {_TERM_COLUMNS} ORDER BY retention_rate DESC) AS overall_rank,
    rank() OVER (PARTITION BY {_TERM_COLUMNS} ORDER BY total_enrolled DESC) AS size_rank
FROM rated"""

SHIFTER_BALANCE = f"""
WITH {SILVER_CTE}, years AS (
    SELECT program_code, year_start, college, {sums("shifters_in", "shifters_out")}
    FROM used WHERE outcome_rows = 1 GROUP BY ALL
)
SELECT *, shifters_in - shifters_out AS net_balance,
    (sum(shifters_in - shifters_out) OVER (PARTITION BY program_code ORDER BY year_start))::BIGINT
        AS cumulative_balance,
    {percent("shifters_out", "sum(shifters_out) OVER (PARTITION BY college, year_start)")} AS outflow_share
FROM years"""

ADMISSION_FUNNEL = f"""
SELECT * EXCLUDE (suspect_rows), {percent("accepted_applicants", "applicants")} AS acceptance_rate,
    {percent("entrants", "accepted_applicants")} AS yield_rate, suspect_rows
FROM (SELECT academic_year, program_code, {sums("applicants", "accepted_applicants")},
          sum(new_students::BIGINT + transferees)::BIGINT AS entrants,
          count(*) FILTER (accepted_applicants > applicants AND applicants > 0) AS suspect_rows
      FROM silver_enrollment GROUP BY ALL)"""

COLLEGE_REPORT_EXPORT = f"""
WITH {SILVER_CTE}
SELECT college, count(DISTINCT (program_code, {_TERM_COLUMNS})) AS line_count, count(DISTINCT program_code) AS program_count,
    {sums("total_enrolled")}, sum(graduates)::BIGINT AS total_graduates, sum(dropouts)::BIGINT AS total_dropouts
FROM used GROUP BY ALL"""

# Exact dropout rates whose quantiles approx_rate_quantiles estimates.
SORTED_DROPOUT_RATES = f"""
WITH {SILVER_CTE}
SELECT {_TERM_COLUMNS}, year_level, list_sort(list(least(100 * dropouts / total_enrolled, 100))) AS rates
FROM (SELECT {_TERM_COLUMNS}, program_code, year_level, gender, {_HEADLINE_SUMS} FROM silver GROUP BY ALL)
WHERE total_enrolled > 0 GROUP BY ALL"""
