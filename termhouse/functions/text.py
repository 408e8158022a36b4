"""Helpers for trimming free-text input and quoting literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_list(values: Iterable[str]) -> str:
    return ", ".join(map(quoted, values))


def trim_sql(text: str) -> str:
    """Build a SQL expression that trims leading and trailing whitespace from ``text``."""
    return f"btrim({text}, {quoted(WHITE_SPACE)})"


def trimmed_or_null(text: str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return F.expr(f"nullif({trim_sql(text)}, '')")


def normalize_lookup_key(text: str) -> Column:
    """Trim and lowercase ``text`` for alias lookups. Null becomes an empty string."""
    return F.expr(f"coalesce(lower({trim_sql(text)}), '')")


def concat_matching_labels(conditions: dict[str, str]) -> Column:
    """Return the labels whose SQL conditions are true, comma-separated in input order; empty if none match."""
    labels_sql = ", ".join(
        f"CASE WHEN {condition} THEN {quoted(label)} END"
        for label, condition in conditions.items()
    )
    return F.expr(f"concat_ws(',', {labels_sql})")
