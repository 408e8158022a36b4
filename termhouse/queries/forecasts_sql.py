"""DuckDB SQL equivalents of the queries in ``forecasts.py`` that can be expressed in SQL."""

from termhouse.queries.common_sql import SILVER_CTE

SERIES_CTE = f"""{SILVER_CTE}, series AS (
    SELECT college, program_code, semester, year_start, sum(total_enrolled)::DOUBLE AS y FROM enrolled GROUP BY ALL
)"""

_COMOMENT_TEMPLATE = "(count(*) * sum({0}::HUGEINT * {1}::HUGEINT) - sum({0}::HUGEINT) * sum({1}::HUGEINT))::DOUBLE"
_XX, _XY, _YY = (
    _COMOMENT_TEMPLATE.format(*pair)
    for pair in (("year_start",) * 2, ("year_start", "y"), ("y", "y"))
)

ENROLLMENT_TREND_FIT = f"""
WITH {SERIES_CTE}
SELECT program_code, semester, count(*)::INT AS year_count, max(year_start) + 1 AS forecast_year,
    {_XY} / nullif({_XX}, 0) AS slope, slope * {_XY} / nullif({_YY}, 0) AS r_squared,
    greatest(avg(y) + coalesce(slope, 0) * (forecast_year - avg(year_start)), 0) AS forecast_enrolled
FROM series GROUP BY program_code, semester"""

ENROLLMENT_SMOOTHING_FORECAST = f"""
WITH RECURSIVE {SERIES_CTE}, smoothed AS (
    SELECT program_code, semester, min(year_start) AS year_start, max(year_start) AS last_year,
        arg_min(y, year_start) AS level, 0::DOUBLE AS trend
    FROM series GROUP BY ALL
    UNION ALL
    SELECT s.program_code, s.semester, s.year_start + 1, last_year,
        coalesce(0.5 * y + 0.5 * (level + trend), level + trend),
        coalesce(0.3 * (0.5 * y + 0.5 * (level + trend) - level) + 0.7 * trend, trend)
    FROM smoothed s LEFT JOIN series n
        ON n.program_code = s.program_code AND n.semester = s.semester AND n.year_start = s.year_start + 1
    WHERE s.year_start < last_year
)
SELECT program_code, semester, horizon, last_year + horizon AS forecast_year,
    greatest(level + horizon * trend, 0) AS forecast_enrolled
FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM smoothed WHERE year_start = last_year)"""

COHORT_PROJECTION = f"""
WITH RECURSIVE {SILVER_CTE}, sizes AS (
    SELECT program_code, duration_years, year_start, level,
        sum(if(year_level = level, total_enrolled, 0))::DOUBLE AS students
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS level FROM enrolled WHERE semester = 1) GROUP BY ALL
), ratios AS (
    SELECT a.program_code, a.level,
        coalesce(sum(b.students) / nullif(sum(a.students) FILTER (b.students IS NOT NULL), 0),
                 (a.level < a.duration_years)::INT) AS ratio
    FROM sizes a LEFT JOIN sizes b
        ON b.program_code = a.program_code AND b.year_start = a.year_start + 1 AND b.level = a.level + 1
    WHERE a.level < 6 GROUP BY a.program_code, a.level, a.duration_years
), moves AS (
    SELECT program_code, level, level + 1 AS next_level, ratio FROM ratios
    UNION ALL SELECT program_code, 1, 1, 1 FROM ratios WHERE level = 1
), projected AS (
    SELECT program_code, 0 AS horizon, level, year_start, students
    FROM (FROM sizes QUALIFY year_start = max(year_start) OVER (PARTITION BY program_code))
    UNION ALL
    SELECT program_code, horizon + 1, next_level, year_start + 1, students * ratio
    FROM projected JOIN moves USING (program_code, level) WHERE horizon < 4
)
SELECT program_code, horizon, level AS year_level, year_start AS forecast_year, students AS projected_enrolled
FROM projected WHERE horizon > 0"""

FORECAST_BACKTEST = f"""
WITH {SERIES_CTE}, errors AS (
    SELECT t.college, t.y, unnest(['last_year', 'moving_average', 'drift']) AS method_name,
        unnest([a.y, (a.y + b.y + c.y) / 3, greatest(a.y + (a.y - c.y) / 2, 0)]) - t.y AS miss
    FROM series t JOIN series a USING (program_code, semester) JOIN series b USING (program_code, semester)
    JOIN series c USING (program_code, semester)
    WHERE a.year_start = t.year_start - 1 AND b.year_start = t.year_start - 2 AND c.year_start = t.year_start - 3
)
SELECT college, method_name, count(*) AS test_points, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    sum(abs(miss)) / nullif(sum(y), 0) AS wape
FROM errors GROUP BY 1, 2"""

# The three ML queries, each without its last column, which holds the model's prediction.
HELD_OUT_ENROLLMENT = f"""
WITH {SERIES_CTE}
SELECT program_code, semester, year_start, y::BIGINT AS actual_enrolled,
    (lag(y) OVER (PARTITION BY program_code, semester ORDER BY year_start))::BIGINT AS baseline_enrolled
FROM series QUALIFY year_start = max(year_start) OVER () AND baseline_enrolled IS NOT NULL"""

HELD_OUT_DROPOUT_RATES = f"""
WITH {SILVER_CTE}
SELECT program_code, semester, year_level, year_start, sum(total_enrolled)::BIGINT AS total_enrolled,
    least(100 * sum(dropouts) / sum(total_enrolled), 100) AS actual_rate
FROM used GROUP BY 1, 2, 3, 4 HAVING sum(total_enrolled) > 0 QUALIFY year_start = max(year_start) OVER ()"""

PROGRAM_RATIOS = f"""
WITH {SILVER_CTE}
SELECT program_code, least(sum(new_students) / sum(total_enrolled), 1) AS intake_ratio,
    least(sum(dropouts) / sum(total_enrolled), 1) AS dropout_ratio,
    least(sum(graduates) / sum(total_enrolled), 1) AS graduation_ratio,
    least(sum(shifters_out) / sum(total_enrolled), 1) AS shift_ratio
FROM used GROUP BY ALL HAVING sum(total_enrolled) > 0"""
