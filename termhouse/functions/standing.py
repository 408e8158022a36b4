"""Column expressions for a cohort's academic standing: statuses and degree progress."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termhouse.functions.text import concat_matching_labels
from termhouse.thresholds import DEFAULT_THRESHOLDS, Thresholds

SEMESTERS_PER_YEAR = 2

# Maps each status to its count column, in output order. A status applies when its count is positive.
COUNTED_STATUSES = {
    "Graduate": "graduates",
    "Dropout": "dropouts",
    "Shifter Out": "shifters_out",
    "Shifter In": "shifters_in",
    "Returnee": "returnees",
}


def statuses(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return a row's statuses as a comma-separated string. Requires ``year_level`` and the count columns.

    ``Active`` applies only to cohorts with enrolled students and no other status.
    """
    conditions = {
        status: f"{count_column} > 0"
        for status, count_column in COUNTED_STATUSES.items()
    }
    conditions["Super Senior"] = f"year_level >= {thresholds.super_senior_level}"
    return concat_matching_labels(
        {
            **conditions,
            "Active": f"total_enrolled > 0 AND NOT ({' OR '.join(conditions.values())})",
        }
    )


def student_count_for_status(status: str) -> Column:
    """Return the student count for a status, falling back to ``total_enrolled`` if it has no count column."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {count_column}"
        for name, count_column in COUNTED_STATUSES.items()
    )
    return F.expr(f"CASE {status} {when_clauses} ELSE total_enrolled END")


def is_super_senior(
    level: str = "year_level", duration: str = "duration_years"
) -> Column:
    """Return whether the year level exceeds the program's duration."""
    return F.expr(f"{level} > {duration}")


def is_irregular(
    level: str, years: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return whether year level and years since admission differ by at least ``irregular_gap`` in either direction."""
    return F.expr(f"abs({level} - {years}) >= {thresholds.irregular_gap}")


def expected_level(years: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the expected year level of an on-track student in a standard-length program."""
    max_level = thresholds.standard_program_years
    return F.expr(
        f"CASE WHEN {years} < 1 THEN 1 WHEN {years} > {max_level} THEN {max_level} ELSE {years} END"
    )


def level_gap(
    level: str, years: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return year level minus years since admission, with the years capped at the standard program duration."""
    max_years = thresholds.standard_program_years
    return F.expr(f"{level} - if({years} > {max_years}, {max_years}, {years})")


def semesters_remaining(
    level: str = "year_level",
    duration: str = "duration_years",
    semester: str = "semester",
) -> Column:
    """Return the number of regular semesters until graduation, including the current one."""
    remaining_sql = (
        f"{SEMESTERS_PER_YEAR} * ({duration} - {level} + 1) - ({semester} - 1)"
    )
    return F.expr(f"if({remaining_sql} < 0, 0, {remaining_sql})")
