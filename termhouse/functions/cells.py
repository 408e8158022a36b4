"""Column expressions for parsing the text cells of a sheet.

A cell is *missing* if it is null, empty or a null token, and *blank* if it is missing or only whitespace.
Expressions that run on every load avoid lambdas, which would disable whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termhouse.functions.text import quoted, quoted_list, trim_sql

# The default NA values in pandas. A token must match the entire cell exactly.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# In Java, \d is an ASCII digit. Possessive quantifiers keep matching linear on very long cells.
NUMBER_PATTERN = r"(?i)\A[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity)\z"
PLAIN_COUNT_PATTERN = r"\A\d{1,9}\z"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _is_present_sql(cell: str) -> str:
    return f"coalesce({cell} NOT IN ('', {quoted_list(NULL_TOKENS)}), false)"


def is_data_row_sql(cells: str) -> str:
    """Return SQL that checks whether a row has any non-missing cell, including cells without a header.

    The check short-circuits on the first cell, which is usually populated.
    """
    non_missing_sql = (
        f"array_except({cells}, array(NULL, '', {quoted_list(NULL_TOKENS)}))"
    )
    return (
        f"({_is_present_sql(f'get({cells}, 0)')} OR array_size({non_missing_sql}) > 0)"
    )


def cell_at(cells: str, index: str) -> Column:
    """Return the untrimmed cell at a zero-based index, or null if it is missing or the index is out of bounds."""
    cell = f"get({cells}, {index})"
    return F.expr(f"CASE WHEN {_is_present_sql(cell)} THEN {cell} END")


def parse_number(cell: str) -> Column:
    """Parse a cell as a double: null if it is blank, NaN if it is not numeric.

    Commas are ignored. The pattern guards the cast, which on its own would accept ``1d`` and ``2f``.
    """
    cleaned_sql = trim_sql(f"replace({cell}, ',', '')")
    return F.expr(f"""CASE
        WHEN {cell} RLIKE {quoted(PLAIN_COUNT_PATTERN)} THEN double(int({cell}))
        WHEN {cleaned_sql} RLIKE {quoted(NUMBER_PATTERN)} THEN double({cleaned_sql})
        WHEN {trim_sql(cell)} != '' THEN double('NaN')
    END""")


def is_out_of_range(number: str) -> Column:
    """Return whether a number, truncated toward zero, overflows Bronze's 32-bit counts. Never null."""
    return F.expr(
        f"NOT isnan({number}) AND ({number} >= {INT_MAX + 1} OR {number} <= {INT_MIN - 1}) IS TRUE"
    )


def row_fingerprint(cells: str) -> Column:
    """Return a SHA-256 hash of a row's cells, treating all missing cells as equal."""
    # This byte never occurs in UTF-8, so cell contents cannot collide with the delimiter.
    delimiter = "string(X'FF')"
    is_null_token = f"octet_length(cell) <= {max(map(len, NULL_TOKENS))} AND cell IN ({quoted_list(NULL_TOKENS)})"
    joined = f"array_join(transform({cells}, cell -> if({is_null_token}, NULL, cell)), {delimiter}, '')"
    return F.expr(f"unhex(sha2(trim(TRAILING {delimiter} FROM {joined}), 256))")
