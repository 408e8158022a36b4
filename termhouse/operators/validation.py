"""Validate all submitted workbooks against the template in a single pass.

Each ``*_findings`` operator returns the details of one check. ``validate`` returns the overall result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termhouse.functions import cells, spellings
from termhouse.functions.rates import rounded_ratio_sql
from termhouse.functions.text import (
    concat_matching_labels,
    quoted,
    quoted_list,
    trim_sql,
)
from termhouse.operators import sheets
from termhouse.operators.common import with_pushdown_barrier, semi_join, skew_join
from termhouse.operators.sheets import (
    MAX_COUNT_COLUMNS,
    SHEET_KEY,
    Inbox,
    case_by_sheet_sql,
    template_headers_sql,
)
from termhouse.sources.scratch import materialize
from termhouse.template import REQUIRED_TEXT_COLUMNS, SHEETS, Sheet

WORKBOOK_NAME_PATTERN = r"(?i)\.xlsx?\z"
LOW_ROW_COUNT_THRESHOLD = 2
SPARSE_THRESHOLD_PERCENT = 20
MAX_EXAMPLES = 3
SPOT_CHECK_CELLS = 20


class InvalidWorkbook(ValueError):
    """Raised when a workbook requested by name fails validation."""


def _required_filled_sql(sheet: Sheet) -> str:
    filled_exprs = (
        (
            f"filled_text[{REQUIRED_TEXT_COLUMNS.index(column)}]"
            if column in REQUIRED_TEXT_COLUMNS
            else f"filled_counts[{sheet.counts.index(column)}]"
        )
        for column in sheet.required
    )
    return f"array({', '.join(filled_exprs)})"


def _aggregate_count_columns(agg_template: str, alias: str) -> Column:
    """Build an array with one aggregate per count column, substituting the column's parsed value for ``{}``."""
    aggregates = (
        agg_template.format(f"get(numbers, {index})")
        for index in range(MAX_COUNT_COLUMNS)
    )
    return F.expr(f"array({', '.join(aggregates)}) AS {alias}")


def _is_sparse_sql(filled_count: str) -> str:
    return f"{filled_count} > 0 AND 100 * (row_count - {filled_count}) > {SPARSE_THRESHOLD_PERCENT} * row_count"


def compute_sheet_statistics(rows: DataFrame) -> DataFrame:
    """Aggregate parsed numeric rows into one row of statistics per sheet. Spark prunes unused aggregates.

    The ``filled_counts``, ``not_numeric`` and ``negative`` arrays follow the order of the sheet's count columns, and
    ``filled_required`` follows the order of its required columns. *Filled* means non-blank.
    """
    filled_text = ", ".join(
        f"count_if({trim_sql(column)} != '')" for column in REQUIRED_TEXT_COLUMNS
    )
    return (
        rows.withColumn("rejected", sheets.is_rejected())
        .groupBy(*SHEET_KEY)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(rejected) AS rows_rejected"),
            F.expr("min(row_no) AS first_row_no"),
            F.expr("max(row_no) AS last_row_no"),
            F.expr(f"array({filled_text}) AS filled_text"),
            _aggregate_count_columns("count({})", "filled_counts"),
            _aggregate_count_columns("count_if(isnan({}))", "not_numeric"),
            _aggregate_count_columns("count_if({} < 0)", "negative"),
            F.count_if(~spellings.has_academic_year("academic_year")).alias(
                "unreadable_years"
            ),
        )
        .withColumns(
            {
                "filled_required": F.expr(case_by_sheet_sql(_required_filled_sql)),
                "filled_counts": F.expr(
                    f"slice(filled_counts, 1, {case_by_sheet_sql(lambda sheet: str(len(sheet.counts)))})"
                ),
            }
        )
    )


def _get_sheets_with_file_errors(workbooks: DataFrame) -> DataFrame:
    """Return template sheets with their ``file_error``. Any file error nulls the header of both sheets."""
    expected_sheets = f"array({quoted_list(sheet.name for sheet in SHEETS)})"
    file_error = f"""CASE
        WHEN source_file NOT RLIKE {quoted(WORKBOOK_NAME_PATTERN)} THEN 'bad_suffix'
        WHEN sheet_names IS NULL THEN 'unreadable'
        WHEN array_size(array_except({expected_sheets}, sheet_names)) > 0 THEN if(header IS NULL, 'missing_sheet', '')
    END"""
    return (
        sheets.get_template_sheets(workbooks)
        .withColumn("file_error", F.expr(file_error))
        .selectExpr(
            *SHEET_KEY,
            "CASE WHEN file_error IS NULL THEN header END AS header",
            "file_error",
        )
    )


def validate_sheets(submitted_sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``errors``, the underlying statistics and ``well_formed`` to sheets that have a ``header``.

    Cell-level checks apply only to well-formed sheets, which have all their columns and at least one data row.
    """
    headers = submitted_sheets.select(*SHEET_KEY, "header").filter("header IS NOT NULL")
    structure_errors = {"missing_columns": "lacks_columns", "no_rows": "row_count = 0"}
    cell_errors = {
        "negative": "array_max(negative) > 0",
        "not_numeric": "array_max(not_numeric) > 0",
        "required_empty": "array_min(filled_required) = 0",
    }
    errors = F.when(
        F.expr("well_formed"), concat_matching_labels(cell_errors)
    ).otherwise(concat_matching_labels(structure_errors))
    return (
        submitted_sheets.join(
            compute_sheet_statistics(sheets.parse_numeric_rows(headers, rows)),
            SHEET_KEY,
            "left",
        )
        .withColumns(
            {
                "row_count": F.expr("coalesce(row_count, 0)"),
                "lacks_columns": F.array_size(sheets.missing_columns()) > 0,
            }
        )
        .withColumn("well_formed", F.expr("row_count > 0 AND NOT lacks_columns"))
        .withColumn("errors", errors)
    )


def validate_workbooks(inbox: Inbox) -> DataFrame:
    """Run ``validate_sheets`` on both template sheets of every workbook. File-level errors take precedence."""
    return validate_sheets(
        _get_sheets_with_file_errors(inbox.workbooks), inbox.rows
    ).withColumn("errors", F.coalesce("file_error", "errors"))


def _with_warnings(inbox: Inbox) -> DataFrame:
    duplicate_counts = (
        _find_duplicate_fingerprints(_fingerprint_rows(inbox.rows))
        .groupBy(*SHEET_KEY)
        .agg(F.expr("sum(copies - 1) AS repeats"))
    )
    warnings = {
        "count_empty": "well_formed AND array_min(filled_counts) = 0",
        "duplicate_rows": "well_formed AND repeats > 0",
        "extra_columns": "array_size(extra_columns) > 0",
        "few_rows": f"row_count BETWEEN 1 AND {LOW_ROW_COUNT_THRESHOLD}",
        "required_sparse": f"well_formed AND exists(filled_required, filled -> {_is_sparse_sql('filled')})",
        "year_format": "well_formed AND unreadable_years > 0",
    }
    return (
        validate_workbooks(inbox)
        .join(duplicate_counts, SHEET_KEY, "left")
        .withColumn("extra_columns", sheets.extra_columns())
        .withColumn("warnings", concat_matching_labels(warnings))
    )


def validate(inbox: Inbox) -> DataFrame:
    """Return error and warning codes per workbook and template sheet, and whether the workbook is valid to load."""
    file_valid = F.expr("bool_and(errors = '')").over(Window.partitionBy("source_file"))
    return _with_warnings(inbox).select(
        *SHEET_KEY, "row_count", "errors", "warnings", file_valid.alias("file_valid")
    )


def build_validation_messages(inbox: Inbox) -> DataFrame:
    """Build a message for each code that ``validate`` reports, telling the submitter what to correct."""
    count_headers = template_headers_sql(lambda sheet: sheet.counts)
    required_headers = template_headers_sql(lambda sheet: sheet.required)

    def list_columns_sql(headers: str, counts: str, condition: str) -> str:
        return f"array_join(zip_with({headers}, {counts}, (name, n) -> CASE WHEN {condition} THEN name END), ', ')"

    message_exprs = {
        "bad_suffix": "'The file name must end in .xlsx or .xls'",
        "unreadable": "'The file cannot be opened'",
        "missing_sheet": "'The workbook has no sheet with exactly this name'",
        "missing_columns": "'Columns to add: ' || array_join(sort_array(missing_columns), ', ')",
        "no_rows": "'The sheet has no data rows'",
        "required_empty": f"'Required but blank throughout: ' || {list_columns_sql(required_headers, 'filled_required', 'n = 0')}",
        "not_numeric": f"'Text where a number belongs: ' || {list_columns_sql(count_headers, 'not_numeric', 'n > 0')}",
        "negative": f"'Counts below zero: ' || {list_columns_sql(count_headers, 'negative', 'n > 0')}",
        "extra_columns": "'Columns that will be ignored: ' || array_join(sort_array(extra_columns), ', ')",
        "few_rows": "'Unusually few data rows: ' || row_count",
        "required_sparse": f"'Required but often blank: ' || {list_columns_sql(required_headers, 'filled_required', _is_sparse_sql('n'))}",
        "count_empty": f"'Counts that are blank throughout: ' || {list_columns_sql(count_headers, 'filled_counts', 'n = 0')}",
        "duplicate_rows": "'Rows that repeat an earlier one: ' || repeats",
        "year_format": "'Academic years not written like 2023-2024: ' || unreadable_years",
    }
    when_clauses = " ".join(
        f"WHEN '{code}' THEN {expr}" for code, expr in message_exprs.items()
    )
    return (
        _with_warnings(inbox)
        .selectExpr(
            "*", "stack(2, 'error', errors, 'warning', warnings) AS (severity, codes)"
        )
        .withColumn("code", F.expr("explode(split(nullif(codes, ''), ','))"))
        .withColumn("missing_columns", sheets.missing_columns())
        .selectExpr(
            *SHEET_KEY, "severity", "code", f"CASE code {when_clauses} END AS message"
        )
    )


def require_valid(inbox: Inbox, file_name: str) -> DataFrame:
    """Validate one workbook and return its two report rows, or raise ``InvalidWorkbook``."""
    report = validate(inbox.only(file_name))
    if errors := [
        f"{row.sheet_name}: {row.errors}" for row in report.collect() if row.errors
    ]:
        raise InvalidWorkbook(
            f"{file_name} does not match the template ({'; '.join(sorted(errors))})"
        )
    return report


def column_findings(workbooks: DataFrame) -> DataFrame:
    """Return one row per missing sheet, missing column and unexpected column."""
    findings = """concat(
        transform(missing, name -> named_struct('finding', 'missing_column', 'column_name', name)),
        transform(extra, name -> named_struct('finding', 'extra_column', 'column_name', name))
    )"""
    missing_sheet = "array(named_struct('finding', 'missing_sheet', 'column_name', ''))"
    return (
        sheets.get_template_sheets(workbooks)
        .withColumns(
            {"missing": sheets.missing_columns(), "extra": sheets.extra_columns()}
        )
        .selectExpr(*SHEET_KEY, f"inline(coalesce({findings}, {missing_sheet}))")
        .withColumn(
            "severity", F.expr("if(finding = 'extra_column', 'warning', 'error')")
        )
    )


def _get_checkable_rows(inbox: Inbox) -> DataFrame:
    return sheets.parse_numeric_rows(
        sheets.get_complete_sheets(inbox.workbooks), inbox.rows
    )


def required_column_findings(inbox: Inbox) -> DataFrame:
    """Report the count and percentage of blanks in each required column of each well-formed sheet."""
    blank_permille = rounded_ratio_sql("row_count - filled", "row_count", 1000)
    return (
        compute_sheet_statistics(_get_checkable_rows(inbox))
        .selectExpr(
            *SHEET_KEY, "row_count", "posexplode(filled_required) AS (place, filled)"
        )
        .selectExpr(
            *SHEET_KEY,
            f"get({template_headers_sql(lambda sheet: sheet.required)}, place) AS column_name",
            "row_count",
            "row_count - filled AS blank_count",
            f"CAST({blank_permille} * 0.1BD AS decimal(4,1)) AS blank_pct",
            f"CASE WHEN filled = 0 THEN 'error' WHEN {_is_sparse_sql('filled')} THEN 'warning' ELSE 'ok' END AS severity",
        )
    )


def _limit_per_group(df: DataFrame, group_columns: list[str], limit: int) -> DataFrame:
    """Keep the first ``limit`` rows of each group. Spark applies the limit in every task before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*group_columns).orderBy("row_no"))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def _collect_examples(column: str, condition: str = "true") -> Column:
    sorted_examples = f"sort_array(collect_list(CASE WHEN {condition} THEN struct(row_no, {column}) END))"
    return F.expr(
        f"nullif(array_join({sorted_examples}.{column}, ' | '), '') AS examples"
    )


def count_column_findings(inbox: Inbox) -> DataFrame:
    """Report non-numeric and negative values per count column of well-formed sheets, with non-numeric examples."""
    rows = _get_checkable_rows(inbox)
    column_key = [*SHEET_KEY, "place"]
    non_numeric_cells = (
        rows.selectExpr(
            *SHEET_KEY, "row_no", "counts", "posexplode(numbers) AS (place, number)"
        )
        .filter("isnan(number)")
        .selectExpr(*column_key, "row_no", "counts[place] AS text")
    )
    return (
        compute_sheet_statistics(rows)
        .selectExpr(
            *SHEET_KEY,
            "not_numeric",
            "negative",
            "posexplode(filled_counts) AS (place, value_count)",
        )
        .withColumns(
            {
                "not_numeric": F.expr("not_numeric[place]"),
                "negative_count": F.expr("negative[place]"),
            }
        )
        .join(
            _limit_per_group(non_numeric_cells, column_key, MAX_EXAMPLES)
            .groupBy(*column_key)
            .agg(_collect_examples("text")),
            column_key,
            "left",
        )
        .selectExpr(
            *SHEET_KEY,
            f"get({template_headers_sql(lambda sheet: sheet.counts)}, place) AS column_name",
            "value_count",
            "not_numeric",
            "negative_count",
            "examples",
            """CASE WHEN not_numeric + negative_count > 0 THEN 'error' WHEN value_count = 0 THEN 'warning' ELSE 'ok'
            END AS severity""",
        )
    )


def check_academic_years(inbox: Inbox) -> DataFrame:
    """Count unparseable academic years per well-formed sheet, and flag if a spot check of its first cells finds one."""
    rows = sheets.data_rows(sheets.get_complete_sheets(inbox.workbooks), inbox.rows)
    years = rows.withColumn("readable", spellings.has_academic_year("academic_year"))
    spot_check_sample = f"slice(sort_array(collect_list(struct(row_no, readable))), 1, {SPOT_CHECK_CELLS})"
    spot_checks = (
        _limit_per_group(
            years.filter("academic_year IS NOT NULL"),
            [*SHEET_KEY, "readable"],
            SPOT_CHECK_CELLS,
        )
        .groupBy(*SHEET_KEY)
        .agg(
            _collect_examples(
                "academic_year", f"NOT readable AND position <= {MAX_EXAMPLES}"
            ),
            F.expr(
                f"array_contains({spot_check_sample}.readable, false) AS spot_check_warns"
            ),
        )
    )
    return (
        years.groupBy(*SHEET_KEY)
        .agg(
            F.expr("count(academic_year) AS value_count"),
            F.expr("count_if(NOT readable) AS unreadable_count"),
        )
        .join(spot_checks, SHEET_KEY, "left")
        .fillna({"spot_check_warns": False})
    )


def _fingerprint_rows(rows: DataFrame) -> DataFrame:
    fingerprint = cells.row_fingerprint("cells").alias("fingerprint")
    return with_pushdown_barrier(
        rows.filter(cells.is_data_row_sql("cells")).select(
            *SHEET_KEY, "row_no", fingerprint
        )
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    return (
        fingerprints.groupBy(*SHEET_KEY, "fingerprint")
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def duplicate_row_findings(inbox: Inbox) -> DataFrame:
    """Return every row that duplicates an earlier row in the same sheet.

    Duplicate groups are found by aggregating fingerprints, which avoids sorting a whole group in one task. A second
    pass identifies the rows in each group, and covers only the sheets that contain duplicates.
    """
    present_sheets = sheets.get_present_sheets(inbox.workbooks).select(*SHEET_KEY)
    duplicate_groups = materialize(
        skew_join(
            _find_duplicate_fingerprints(_fingerprint_rows(inbox.rows)),
            present_sheets,
            SHEET_KEY,
        )
    )
    candidate_rows = _fingerprint_rows(
        semi_join(inbox.rows, duplicate_groups, SHEET_KEY)
    )
    return (
        skew_join(candidate_rows, duplicate_groups, ["fingerprint", *SHEET_KEY])
        .filter("row_no > first_row_no")
        .select(*SHEET_KEY, "row_no", "first_row_no", "copies")
    )
