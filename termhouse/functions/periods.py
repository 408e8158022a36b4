"""Labels and arithmetic for academic periods. A *sort key* such as 20232 orders terms chronologically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termhouse.functions.text import quoted

SEMESTER_LABELS = {1: "1st Semester", 2: "2nd Semester", 3: "Summer"}
SUMMER = 3
SORT_KEY_YEAR_STEP = 10


def semester_label(semester: str = "semester") -> Column:
    """Return the semester label, such as ``Summer``. Unmapped numbers fall back to the form ``Semester 4``."""
    when_clauses = " ".join(
        f"WHEN {number} THEN {quoted(label)}"
        for number, label in SEMESTER_LABELS.items()
    )
    return F.expr(
        f"CASE {semester} {when_clauses} ELSE concat('Semester ', {semester}) END"
    )


def period_label(
    academic_year: str = "academic_year", semester: str = "semester"
) -> Column:
    """Return the period label, such as ``AY 2023-2024 1st Semester``."""
    return F.concat(F.lit("AY "), academic_year, F.lit(" "), semester_label(semester))


def sort_key(year_start: str = "year_start", semester: str = "semester") -> Column:
    """Build a sort key from the start year followed by the semester digit."""
    return F.expr(f"{year_start} * {SORT_KEY_YEAR_STEP} + {semester}")


def year_of(key: str) -> Column:
    """Extract the start year from a sort key."""
    return F.expr(f"int(floor({key} / {SORT_KEY_YEAR_STEP}))")


def semester_of(key: str) -> Column:
    """Extract the semester from a sort key."""
    return F.expr(f"pmod({key}, {SORT_KEY_YEAR_STEP})")


def previous_sort_key(key: str) -> Column:
    """Return the previous calendar term's sort key, whether or not it ran. Semester 1 follows the prior summer."""
    return F.expr(
        f"if(pmod({key}, {SORT_KEY_YEAR_STEP}) = 1, {key} - 1 - {SORT_KEY_YEAR_STEP} + {SUMMER}, {key} - 1)"
    )


def sort_keys_between(start_key: str, end_key: str) -> Column:
    """Return the sort keys of all calendar terms strictly between two sort keys."""
    is_term = f"pmod(term, {SORT_KEY_YEAR_STEP}) BETWEEN 1 AND {SUMMER}"
    return F.expr(
        f"filter(sequence({start_key}, {end_key}), term -> term > {start_key} AND term < {end_key} AND {is_term})"
    )


def is_valid_academic_year(text: str = "academic_year") -> Column:
    """Return whether the text is exactly two consecutive years in ``YYYY-YYYY`` format. Never null."""
    pattern = quoted(r"\A\d{4}-\d{4}\z")
    return F.expr(
        f"if({text} RLIKE {pattern}, int(right({text}, 4)) = int(left({text}, 4)) + 1, false)"
    )


def is_valid_semester(semester: str = "semester") -> Column:
    """Return whether the semester is one of the three calendar terms. Never null."""
    return F.expr(f"{semester} IS NOT NULL AND {semester} BETWEEN 1 AND {SUMMER}")


def is_valid_year_level(level: str = "year_level") -> Column:
    """Return whether the year level is between 1 and 6. Never null."""
    return F.expr(f"{level} IS NOT NULL AND {level} BETWEEN 1 AND 6")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")
