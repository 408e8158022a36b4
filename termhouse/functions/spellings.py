"""Parse and standardize free-text academic years, semesters, year levels, genders and program codes.

Every parser except ``gender`` returns null for unrecognized input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termhouse.functions.text import normalize_lookup_key, quoted

NOT_SPECIFIED = "Not Specified"

# Accepted aliases for each canonical value, trimmed and lowercased.
SEMESTERS = {
    1: ("1", "1st semester", "first semester", "sem 1", "semester 1"),
    2: ("2", "2nd semester", "second semester", "sem 2", "semester 2"),
    3: ("3", "summer", "summer term", "midyear"),
}
YEAR_LEVELS = {
    1: ("1", "year 1", "1st year", "first year", "freshman"),
    2: ("2", "year 2", "2nd year", "second year", "sophomore"),
    3: ("3", "year 3", "3rd year", "third year", "junior"),
    4: ("4", "year 4", "4th year", "fourth year", "senior"),
    5: ("5", "year 5", "5th year", "fifth year"),
    6: ("6", "year 6", "6th year", "sixth year"),
}
GENDERS = {
    "Male": ("male", "m"),
    "Female": ("female", "f"),
    "Other": ("other",),
    NOT_SPECIFIED: ("n/a", "na", ""),
}

# Matches two years separated by a hyphen, en dash, em dash or slash, anywhere in the text.
ACADEMIC_YEAR_PATTERN = r"(\d{4})(?U:\s*+)[-–—/](?U:\s*+)(\d{2,4})"

# Matches anything but ASCII letters and digits. In Java this class is five times faster than [^A-Za-z0-9].
_NON_ALPHANUMERIC_PATTERN = r"\P{Alnum}+"


def _lookup_canonical_value(
    text: str, aliases_by_value: dict[int, tuple[str, ...]] | dict[str, tuple[str, ...]]
) -> Column:
    map_entries = ", ".join(
        f"{quoted(alias)}, {value!r}"
        for value, aliases in aliases_by_value.items()
        for alias in aliases
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), normalize_lookup_key(text))


def semester(text: str) -> Column:
    """Parse a semester as 1, 2 or 3 (summer)."""
    return _lookup_canonical_value(text, SEMESTERS)


def year_level(text: str) -> Column:
    """Parse a year level as an integer from 1 to 6."""
    return _lookup_canonical_value(text, YEAR_LEVELS)


def recognized_gender(text: str) -> Column:
    """Return the canonical gender, or null for an unrecognized value."""
    return _lookup_canonical_value(text, GENDERS)


def gender(text: str) -> Column:
    """The standard gender; ``Not Specified`` for anything unlisted."""
    return F.coalesce(recognized_gender(text), F.lit(NOT_SPECIFIED))


def program_code(text: str) -> Column:
    """Normalize a program code to uppercase ASCII alphanumerics: ``b.s. cs`` and ``BS-CS`` both become ``BSCS``."""
    return F.expr(
        f"nullif(upper(regexp_replace({text}, {quoted(_NON_ALPHANUMERIC_PATTERN)}, '')), '')"
    )


def has_academic_year(text: str) -> Column:
    """Return whether the text contains a parsable academic year."""
    return F.expr(f"{text} RLIKE {quoted(ACADEMIC_YEAR_PATTERN)}")


def year_start(text: str) -> Column:
    """Extract the start year of the academic year."""
    return F.expr(
        f"int(nullif(regexp_extract({text}, {quoted(ACADEMIC_YEAR_PATTERN)}, 1), ''))"
    )


def year_end_digits(text: str) -> Column:
    """Extract the raw end year as a string of two to four digits."""
    return F.expr(
        f"nullif(regexp_extract({text}, {quoted(ACADEMIC_YEAR_PATTERN)}, 2), '')"
    )


def year_end(start_year: str, end_digits: str) -> Column:
    """Return the end year. A two-digit year uses the start year's century, regardless of the resulting span."""
    return F.expr(
        f"int({end_digits}) + if(length({end_digits}) = 2, {start_year} - {start_year} % 100, 0)"
    )


def academic_year(start_year: str, end_year: str) -> Column:
    """Format an academic year in canonical form, such as ``2023-2024``."""
    return F.expr(f"concat({start_year}, '-', {end_year})")
