"""Row-level data quality warnings. They are informational and never fail a load."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termhouse.functions.periods import is_valid_semester, is_valid_year_level


def _format_warning(message: str, column: str) -> Column:
    return F.expr(f"concat('{message} {column}: ', coalesce(string({column}), 'None'))")


def enrollment_warnings() -> Column:
    """Return an array of warnings for each enrollment row. Requires standardized keys and ``total_enrolled``."""
    return F.array_compact(
        F.array(
            F.when(F.expr("coalesce(academic_year, '') = ''"), "Missing academic_year"),
            F.when(~is_valid_semester(), _format_warning("Invalid", "semester")),
            F.when(F.expr("coalesce(program_code, '') = ''"), "Missing program_code"),
            F.when(~is_valid_year_level(), _format_warning("Invalid", "year_level")),
            F.when(
                F.expr("total_enrolled < 0"),
                _format_warning("Negative", "total_enrolled"),
            ),
            F.when(
                F.expr("total_enrolled = 0"),
                "total_enrolled is zero — row may be empty",
            ),
        )
    )


def outcome_warnings() -> Column:
    """Return an array of warnings for graduate and dropout counts that exceed ``total_enrolled``."""
    outcome_counts = {
        "Graduates": "graduates",
        "Dropouts": "dropouts",
        "Graduates + Dropouts": "bigint(graduates) + dropouts",
    }
    messages = [
        F.when(
            F.expr(f"total_enrolled > 0 AND {count_sql} > total_enrolled"),
            F.expr(
                f"concat('{label} (', {count_sql}, ') exceeds total_enrolled (', total_enrolled, ')')"
            ),
        )
        for label, count_sql in outcome_counts.items()
    ]
    return F.array_compact(F.array(*messages))
