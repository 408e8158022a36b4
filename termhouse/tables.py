"""Warehouse table definitions, their schemas and the grains at which student counts are aggregated."""

from __future__ import annotations

from dataclasses import dataclass

TEXT_COLUMNS = (
    "academic_year",
    "semester",
    "college_department",
    "program_course",
    "major",
    "year_level",
    "gender",
)
ENROLLMENT_COUNTS = (
    "applicants",
    "accepted_applicants",
    "total_enrolled",
    "new_students",
    "transferees",
    "returnees",
)
OUTCOME_COUNTS = ("graduates", "dropouts", "shifters_out", "shifters_in")
ALL_COUNTS = ENROLLMENT_COUNTS + OUTCOME_COUNTS

PERIOD_KEY = ("academic_year", "semester")
PROGRAM_PERIOD_KEY = (*PERIOD_KEY, "program_code")
CLASS_KEY = (*PROGRAM_PERIOD_KEY, "year_level")
GROUP = (*CLASS_KEY, "gender")
NATURAL_KEY = (*PROGRAM_PERIOD_KEY, "major", "year_level", "gender")
FACT_SUM_COLUMNS = (*ALL_COUNTS, "silver_rows")

RATE_TYPE = "decimal(18,2)"
BUCKET_KEY = "bucket_key"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Schemas are always declared, never inferred.

    Attributes:
        name: The layer-qualified table name, such as ``silver.programs``.
        columns: A mapping of column name to Spark data type.
        key: The columns on which an upsert matches rows.
        id_column: A surrogate key that the warehouse generates for rows that lack one.
        year: For tables partitioned by year, the SQL expression for a row's year.
        bucket_by: For hash-bucketed tables, the SQL expression that determines a row's bucket.
        clustered: Whether the ``bucket_by`` value is also stored as ``bucket_key`` and bucketing is declared to Spark.
        runs_by: An SQL expression that co-locates small groups of similar rows in one write task for better compression.
        counted: The SQL predicate for the rows included in the table's row count.
        bookkeeping: Sums and counts that are stored only to support incremental updates.
        dataset: The table's name in a snapshot folder.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    id_column: str | None = None
    year: str | None = None
    bucket_by: str | None = None
    clustered: bool = False
    runs_by: str | None = None
    counted: str = "true"
    bookkeeping: tuple[str, ...] = ()
    dataset: str | None = None

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


def _columns_of_type(data_type: str, *columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, data_type)


# Bronze: raw rows as ingested.


def _define_bronze_table(
    name: str, dataset: str, count_columns: tuple[str, ...]
) -> Table:
    columns = {
        "id": "bigint",
        "source_file": "string",
        "row_no": "bigint",
        "ingested_at": "timestamp",
        "batch_id": "string",
        **_columns_of_type("string", *TEXT_COLUMNS),
        **_columns_of_type("int", *count_columns),
        "is_deleted": "boolean",
        "deleted_at": "timestamp",
    }
    return Table(
        name, columns, id_column="id", counted="NOT is_deleted", dataset=dataset
    )


def _withdrawals(bronze_table: Table) -> Table:
    """Define a change log with a copy of a row per withdrawal or reinstatement. Silver and the live tables consume it."""
    return Table(
        f"{bronze_table.name}_withdrawals",
        {"withdrawal_id": "bigint", **bronze_table.columns},
        id_column="withdrawal_id",
    )


WORKBOOKS = Table(
    "inbox.workbooks",
    {
        "source_file": "string",
        "uploaded_at": "timestamp",
        "sheets": "array<struct<sheet_name: string, header_cells: array<string>>>",
    },
    dataset="workbooks",
)
SHEET_ROWS = Table(
    "inbox.sheet_rows",
    {
        "source_file": "string",
        "sheet_name": "string",
        "row_no": "int",
        "cells": "array<string>",
    },
    dataset="sheet_rows",
)
EXPORT_FILES = Table(
    "inbox.export_files",
    {"file_path": "string", "delivered_at": "timestamp", "csv_text": "string"},
    dataset="export_files",
)
WORKBOOK_FILES = Table(
    "inbox.workbook_files",
    {"file_path": "string", "uploaded_at": "timestamp", "content": "binary"},
    dataset="workbook_files",
)

BRONZE_ENROLLMENT = _define_bronze_table(
    "bronze.enrollment_flow", "bronze_enrollment", ENROLLMENT_COUNTS
)
BRONZE_OUTCOMES = _define_bronze_table(
    "bronze.student_outcomes", "bronze_outcomes", OUTCOME_COUNTS
)
ENROLLMENT_WITHDRAWALS = _withdrawals(BRONZE_ENROLLMENT)
OUTCOME_WITHDRAWALS = _withdrawals(BRONZE_OUTCOMES)
VALIDATION_CACHE = Table(
    "bronze.content_verdicts",
    {
        **_columns_of_type("string", "file_hash", "sheet_name", "rules", "errors"),
        "header": "array<string>",
        **_columns_of_type(
            "bigint", "row_count", "rows_rejected", "first_row_no", "last_row_no"
        ),
    },
)
REJECTED_ROWS = Table(
    "bronze.rejected_rows", {**SHEET_ROWS.columns, "row_no": "bigint"}
)
LOAD_DECISIONS = Table(
    "bronze.load_decisions",
    {
        **_columns_of_type(
            "string",
            "source_file",
            "sheet_name",
            "target_table",
            "batch_id",
            "file_hash",
        ),
        "header": "array<string>",
        **_columns_of_type("string", "status", "skip_reason", "error_message"),
        **_columns_of_type("bigint", "rows_loaded", "rows_rejected", "id_offset"),
        "ingested_at": "timestamp",
    },
)
INGESTION_LOG = Table(
    "bronze.ingestion_log",
    {
        "id": "bigint",
        **_columns_of_type("string", "batch_id", "source_file", "target_table"),
        **_columns_of_type("bigint", "rows_inserted", "rows_rejected"),
        **_columns_of_type("string", "status", "error_message"),
        **_columns_of_type("timestamp", "started_at", "completed_at"),
        "file_hash": "string",
    },
    id_column="id",
    dataset="ingestion_log",
)
DAILY_LOADS = Table(
    "bronze.daily_loads",
    {
        "day_start": "timestamp",
        "target_table": "string",
        **_columns_of_type(
            "bigint",
            "entries",
            "failed_entries",
            "pending_entries",
            "rows_inserted",
            "rows_rejected",
        ),
        "reject_pct": RATE_TYPE,
        "last_completed": "timestamp",
    },
    key=("day_start", "target_table"),
)

# Silver: standardized rows, one per natural key.

_NATURAL_KEY_COLUMNS = {
    "academic_year": "string",
    "semester": "int",
    "program_code": "string",
    "major": "string",
    "year_level": "int",
    "gender": "string",
}
_START_YEAR_EXPR = "coalesce(try_cast(left(academic_year, 4) AS int), 0)"
# The natural key encoded as a single binary value. The delimiter byte never occurs in UTF-8.
_BINARY_KEY_EXPR = """binary(concat_ws(
    string(X'FF'), program_code, academic_year, semester, year_level, coalesce(gender, 'Not Specified'),
    coalesce(major, '')
))"""


def _define_silver_table(name: str, dataset: str, measures: dict[str, str]) -> Table:
    columns = {
        **_columns_of_type("bigint", "id", "period_id", "program_id"),
        **_NATURAL_KEY_COLUMNS,
        "college": "string",
        **measures,
        "bronze_batch_id": "string",
        "transformed_at": "timestamp",
        "merge_action": "string",
    }
    return Table(
        name,
        columns,
        NATURAL_KEY,
        "id",
        _START_YEAR_EXPR,
        _BINARY_KEY_EXPR,
        clustered=True,
        dataset=dataset,
    )


def _define_report_index(name: str, count_columns: tuple[str, ...]) -> Table:
    """Define an index that maps each natural key to all of its valid Bronze rows, in standardized form."""
    columns = {
        **_NATURAL_KEY_COLUMNS,
        **_columns_of_type("string", "program_name", "college"),
        **_columns_of_type("int", *count_columns),
        "id": "bigint",
        "batch_id": "string",
        "ingested_at": "timestamp",
    }
    colocation_expr = f"coalesce(id div 128, hash({_BINARY_KEY_EXPR}))"
    return Table(
        name,
        columns,
        ("id",),
        year=_START_YEAR_EXPR,
        bucket_by=_BINARY_KEY_EXPR,
        runs_by=colocation_expr,
    )


def _define_live_table(name: str, report_index: Table) -> Table:
    """Define a streaming state table with the current report per key. Read it with ``live_silver.current_rows``."""
    columns = {
        column: data_type
        for column, data_type in report_index.columns.items()
        if column != "program_name"
    }
    return Table(
        name,
        columns | {"rows_seen": "bigint"},
        NATURAL_KEY,
        year=_START_YEAR_EXPR,
        bucket_by="program_code",
    )


def _define_quarantine_table(name: str) -> Table:
    columns = {
        "source_table": "string",
        "id": "bigint",
        **_columns_of_type("string", "batch_id", "source_file", "reasons"),
        "ingested_at": "timestamp",
        **_columns_of_type("string", *TEXT_COLUMNS),
        **_columns_of_type("int", *ALL_COUNTS),
    }
    return Table(name, columns)


SILVER_ENROLLMENT = _define_silver_table(
    "silver.enrollment_flow",
    "silver_enrollment",
    {**_columns_of_type("int", *ENROLLMENT_COUNTS), "acceptance_rate": RATE_TYPE},
)
SILVER_OUTCOMES = _define_silver_table(
    "silver.student_outcomes",
    "silver_outcomes",
    _columns_of_type("int", *OUTCOME_COUNTS),
)
ENROLLMENT_REPORTS = _define_report_index(
    "silver.enrollment_flow_reports", ENROLLMENT_COUNTS
)
OUTCOME_REPORTS = _define_report_index(
    "silver.student_outcomes_reports", OUTCOME_COUNTS
)
QUARANTINE = _define_quarantine_table("silver.quarantine")
PENDING_CHANGES = Table(
    "silver.pending_changes",
    {
        "bronze_batch_id": "string",
        **{column: _NATURAL_KEY_COLUMNS[column] for column in GROUP},
        **_columns_of_type("bigint", "rows_applied", *FACT_SUM_COLUMNS),
    },
)
LIVE_ENROLLMENT_REPORTS = _define_report_index(
    "silver.live_enrollment_flow_reports", ENROLLMENT_COUNTS
)
LIVE_OUTCOME_REPORTS = _define_report_index(
    "silver.live_student_outcomes_reports", OUTCOME_COUNTS
)
LIVE_ENROLLMENT = _define_live_table(
    "silver.live_enrollment_flow", LIVE_ENROLLMENT_REPORTS
)
LIVE_OUTCOMES = _define_live_table("silver.live_student_outcomes", LIVE_OUTCOME_REPORTS)
LIVE_ENROLLMENT_CHANGES = Table(
    "silver.live_enrollment_flow_changes", LIVE_ENROLLMENT.columns
)
LIVE_OUTCOME_CHANGES = Table(
    "silver.live_student_outcomes_changes", LIVE_OUTCOMES.columns
)
LIVE_QUARANTINE = _define_quarantine_table("silver.live_quarantine")
ACADEMIC_PERIODS = Table(
    "silver.academic_periods",
    {
        "id": "bigint",
        "academic_year": "string",
        **_columns_of_type("int", "semester", "year_start", "year_end"),
        "label": "string",
        "is_current": "boolean",
        "created_at": "timestamp",
    },
    key=PERIOD_KEY,
    id_column="id",
    dataset="academic_periods",
)
_PROGRAM_COLUMNS = {
    **_columns_of_type(
        "string", "program_code", "program_name", "college", "department"
    ),
    "duration_years": "int",
    "is_active": "boolean",
}
PROGRAMS = Table(
    "silver.programs",
    {
        "id": "bigint",
        **_PROGRAM_COLUMNS,
        **_columns_of_type("timestamp", "created_at", "updated_at"),
    },
    key=("program_code",),
    id_column="id",
    dataset="programs",
)
PROGRAM_ALIASES = Table(
    "silver.program_aliases",
    _columns_of_type(
        "string",
        "alias_code",
        "target_code",
        "resolved_code",
        "alias_status",
        "refusal",
    ),
)
ALIAS_CHANGES = Table(
    "silver.alias_moves",
    {
        "move_id": "bigint",
        **_columns_of_type("string", "program_code", "old_code", "new_code"),
        "moved_at": "timestamp",
    },
    id_column="move_id",
)
LIVE_ALIASES = Table("silver.live_program_aliases", PROGRAM_ALIASES.columns)
COHORT_CENSUS = Table(
    "silver.cohort_census",
    {
        **_columns_of_type("string", "program_code", "major"),
        **_columns_of_type(
            "int",
            "admission_year",
            "year_start",
            "year_level",
            "head_count",
            "graduates",
        ),
    },
    dataset="cohort_census",
)
TRANSFORMATION_LOG = Table(
    "silver.transformation_log",
    {
        "id": "bigint",
        **_columns_of_type("string", "bronze_batch_id", "target_table"),
        **_columns_of_type(
            "bigint", "rows_processed", "rows_inserted", "rows_updated", "rows_skipped"
        ),
        **_columns_of_type("string", "status", "error_message"),
        **_columns_of_type("timestamp", "started_at", "completed_at"),
    },
    id_column="id",
    dataset="transformation_log",
)
FINISHED_RUNS = Table(
    "silver.finished_runs",
    {"batch_id": "string", "target_table": "string", "started_at": "timestamp"},
    key=("batch_id", "target_table", "started_at"),
    bucket_by="batch_id",
)
TRANSFORMATION_DELAYS = Table(
    "silver.transformation_delays",
    {
        "log_id": "bigint",
        **_columns_of_type("string", "batch_id", "target_table"),
        **_columns_of_type("timestamp", "loaded_at", "transformed_at"),
        "overdue": "boolean",
    },
    key=("log_id",),
    bucket_by="batch_id",
)

# Gold: the star schema and its rollups.

DIM_TIME = Table(
    "gold.dim_time",
    {
        "time_id": "bigint",
        "academic_year": "string",
        **_columns_of_type("int", "semester", "year_start", "year_end"),
        **_columns_of_type("string", "semester_label", "full_label"),
        "sort_key": "int",
        "is_current": "boolean",
        "previous_academic_year": "string",
        "previous_semester": "int",
    },
    key=PERIOD_KEY,
    id_column="time_id",
)
DIM_PROGRAM = Table(
    "gold.dim_program",
    {"program_id": "bigint", **_PROGRAM_COLUMNS, "merge_action": "string"},
    key=("program_code",),
    id_column="program_id",
)
DIM_YEAR_LEVEL = Table(
    "gold.dim_year_level",
    {
        "year_level_id": "int",
        "year_level": "int",
        "level_name": "string",
        "is_irregular": "boolean",
    },
    key=("year_level",),
)
FACT_METRICS = Table(
    "gold.fact_enrollment_metrics",
    {
        **_columns_of_type("bigint", "time_id", "program_id"),
        "year_level_id": "int",
        "gender": "string",
        **_columns_of_type("bigint", *FACT_SUM_COLUMNS),
        **_columns_of_type(
            RATE_TYPE,
            "acceptance_rate",
            "dropout_rate",
            "graduation_rate",
            "retention_rate",
        ),
        "net_shifter_balance": "bigint",
        "acceptance_over_100": "boolean",
        "year_start": "int",
        "refreshed_at": "timestamp",
    },
    key=("time_id", "program_id", "year_level_id", "gender"),
    year="year_start",
    bucket_by="program_id",
    runs_by="program_id",
    bookkeeping=("silver_rows",),
)
PROGRAM_PERFORMANCE = Table(
    "gold.agg_program_performance",
    {
        **_columns_of_type("bigint", "program_id", "time_id"),
        **_columns_of_type(
            "bigint",
            "total_applicants",
            "total_accepted",
            "total_enrolled",
            "total_graduates",
            "total_dropouts",
        ),
        **_columns_of_type("bigint", "total_shifters_out", "total_shifters_in"),
        **_columns_of_type(
            RATE_TYPE,
            "avg_acceptance_rate",
            "avg_graduation_rate",
            "avg_dropout_rate",
            "avg_retention_rate",
        ),
        **_columns_of_type(RATE_TYPE, "enrollment_change_pct", "dropout_change_pct"),
        "year_start": "int",
        "refreshed_at": "timestamp",
    },
    key=("program_id", "time_id"),
    year="year_start",
    bucket_by="program_id",
)
_RATE_AGGREGATE_COLUMNS = (
    "dropout_rate_sum",
    "dropout_rate_count",
    "graduation_rate_sum",
    "graduation_rate_count",
)
COLLEGE_SUMMARY = Table(
    "gold.agg_college_summary",
    {
        "college": "string",
        **_columns_of_type(
            "bigint",
            "time_id",
            "total_enrolled",
            "total_graduates",
            "total_dropouts",
            "program_count",
        ),
        **_columns_of_type(RATE_TYPE, "avg_dropout_rate", "avg_graduation_rate"),
        **_columns_of_type("bigint", *_RATE_AGGREGATE_COLUMNS),
        "year_start": "int",
        "refreshed_at": "timestamp",
    },
    key=("college", "time_id"),
    year="year_start",
    bucket_by="college",
    bookkeeping=_RATE_AGGREGATE_COLUMNS,
)
MEASURE_TABLES = (FACT_METRICS, PROGRAM_PERFORMANCE, COLLEGE_SUMMARY)
GOLD_TABLES = (DIM_TIME, DIM_PROGRAM, DIM_YEAR_LEVEL, *MEASURE_TABLES)
COLLEGE_CHANGES = Table(
    "gold.college_changes",
    {
        **_columns_of_type("string", "bronze_batch_id", "college", "academic_year"),
        "semester": "int",
        **_columns_of_type(
            "bigint",
            "rows_applied",
            "enrolled_change",
            "graduates_change",
            "dropouts_change",
        ),
        "refreshed_at": "timestamp",
    },
)
LIVE_PROGRAM_TOTALS = Table(
    "gold.live_program_totals",
    {
        "academic_year": "string",
        "semester": "int",
        "program_code": "string",
        **_columns_of_type("bigint", "total_enrolled", "graduates", "dropouts"),
        "dropout_rate": RATE_TYPE,
    },
    key=PROGRAM_PERIOD_KEY,
    year=_START_YEAR_EXPR,
    bucket_by="program_code",
)
RUN_LOG = Table(
    "gold.pipeline_run_log",
    {
        "run_no": "int",
        **_columns_of_type(
            "string", "run_label", "triggered_by", "status", "error_message"
        ),
        **_columns_of_type("timestamp", "started_at", "completed_at"),
        **_columns_of_type("bigint", "bronze_rows", "silver_rows", "gold_rows"),
    },
    key=("run_no",),
)
