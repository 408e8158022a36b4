"""Match submitted sheets against the template: check which sheets are present and map cells to columns."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termhouse.functions import cells
from termhouse.functions.text import quoted, quoted_list, trim_sql
from termhouse.operators.common import with_pushdown_barrier, skew_join
from termhouse.sources.snapshot import Snapshot
from termhouse.tables import SHEET_ROWS, TEXT_COLUMNS, WORKBOOKS
from termhouse.template import HEADERS, SHEETS, Sheet

SHEET_KEY = ["source_file", "sheet_name"]
MAX_COUNT_COLUMNS = max(len(sheet.counts) for sheet in SHEETS)


class Inbox(NamedTuple):
    """Uploaded workbooks with their sheets' headers, and the rows below those headers.

    Workbooks that were read from files also have a ``file_hash``.
    """

    workbooks: DataFrame
    rows: DataFrame

    @classmethod
    def read(cls, snapshot: Snapshot) -> Inbox:
        return cls(snapshot.read(WORKBOOKS), snapshot.read(SHEET_ROWS))

    def only(self, file_name: str) -> Inbox:
        """Filter the inbox to one workbook. An unknown name is treated as a file that cannot be opened."""
        matches_file = F.col("source_file") == file_name
        aggregates = (
            F.first(column).alias(column)
            for column in self.workbooks.drop("source_file").columns
        )
        workbook_df = self.workbooks.filter(matches_file).agg(
            F.lit(file_name).alias("source_file"), *aggregates
        )
        return Inbox(workbook_df, self.rows.filter(matches_file))


def case_by_sheet_sql(build_sql: Callable[[Sheet], str]) -> str:
    """Build a SQL CASE expression with one branch per template ``sheet_name``."""
    branches = " ".join(
        f"WHEN {quoted(sheet.name)} THEN {build_sql(sheet)}" for sheet in SHEETS
    )
    return f"CASE sheet_name {branches} END"


def template_headers_sql(get_columns: Callable[[Sheet], tuple[str, ...]]) -> str:
    """Build SQL for the template headers of the columns that ``get_columns`` selects for the row's sheet."""
    return case_by_sheet_sql(
        lambda sheet: f"array({quoted_list(HEADERS[column] for column in get_columns(sheet))})"
    )


def get_template_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Return one row per workbook and template sheet, with its trimmed ``header`` (null if the sheet is missing)."""
    sheet_name_sql = (
        f"explode(array({quoted_list(sheet.name for sheet in SHEETS)})) AS sheet_name"
    )
    matches_sql = "filter(sheets, sheet -> sheet.sheet_name = sheet_name)"
    header_sql = f"get(transform({matches_sql}, sheet -> {header_names_sql('sheet.header_cells')}), 0) AS header"
    expected_df = workbooks_df.selectExpr("source_file", "sheets", sheet_name_sql)
    return with_pushdown_barrier(
        expected_df.selectExpr(
            *SHEET_KEY, header_sql, "sheets.sheet_name AS sheet_names"
        )
    )


def header_names_sql(header_cells: str) -> str:
    """Build SQL for the trimmed column names in a header row. Blank cells become empty strings."""
    return f"coalesce(transform({header_cells}, cell -> coalesce({trim_sql('cell')}, '')), array())"


def missing_columns() -> Column:
    """Return the template headers missing from the sheet's ``header``."""
    return F.expr(
        f"array_except({template_headers_sql(lambda sheet: sheet.columns)}, header)"
    )


def extra_columns() -> Column:
    """Return the distinct names in ``header`` that are not in the sheet's template."""
    return F.expr(
        f"array_remove(array_except(header, {template_headers_sql(lambda sheet: sheet.columns)}), '')"
    )


def get_present_sheets(df: DataFrame) -> DataFrame:
    """Return the template sheets present in each workbook in ``df``."""
    return (
        get_template_sheets(df)
        .filter("array_contains(sheet_names, sheet_name)")
        .select(*SHEET_KEY, "header")
    )


def get_complete_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Return the template sheets that have all their required columns."""
    return get_present_sheets(workbooks_df).filter(F.array_size(missing_columns()) == 0)


def data_rows(sheets_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return the data rows of the given sheets, mapping cells to columns using each sheet's own header.

    Adds the seven text columns, untrimmed and null where missing, and the sheet's count cells in template order
    as ``counts``. Other columns of ``sheets_df`` are passed through.
    """
    text_headers_sql = (
        f"array({quoted_list(HEADERS[column] for column in TEXT_COLUMNS)})"
    )
    index_sql = "name -> int(array_position(header, name)) - 1"
    layouts_df = sheets_df.selectExpr(
        "* EXCEPT (header)",
        f"transform({text_headers_sql}, {index_sql}) AS text_places",
        f"transform({template_headers_sql(lambda sheet: sheet.counts)}, {index_sql}) AS count_places",
    )
    counts = F.array(
        *(
            cells.cell_at("cells", f"get(count_places, {i})")
            for i in range(MAX_COUNT_COLUMNS)
        )
    )
    texts = {
        column: cells.cell_at("cells", f"get(text_places, {i})")
        for i, column in enumerate(TEXT_COLUMNS)
    }
    joined_df = skew_join(
        rows_df.filter(cells.is_data_row_sql("cells")), layouts_df, SHEET_KEY
    )
    return with_pushdown_barrier(
        joined_df.withColumns({**texts, "counts": counts}).drop(
            "text_places", "count_places"
        )
    )


def parse_numeric_rows(sheets_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return ``data_rows`` with ``counts`` parsed into an additional ``numbers`` column."""
    numbers = F.array(
        *(cells.parse_number(f"get(counts, {i})") for i in range(MAX_COUNT_COLUMNS))
    )
    return with_pushdown_barrier(
        data_rows(sheets_df, rows_df).withColumn("numbers", numbers)
    )


def count_cell_sql(column: str) -> str:
    """Build SQL for a count column's entry in ``counts``, or null if the row's sheet has no such column."""
    sheet = next(sheet for sheet in SHEETS if column in sheet.counts)
    return f"CASE WHEN sheet_name = {quoted(sheet.name)} THEN get(counts, {sheet.counts.index(column)}) END"


def is_rejected() -> Column:
    """Return whether a parsed row has a count that is out of range for Bronze."""
    return F.greatest(
        *(cells.is_out_of_range(f"get(numbers, {i})") for i in range(MAX_COUNT_COLUMNS))
    )
