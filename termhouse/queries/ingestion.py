"""Queries that validate submissions, load them into Bronze and audit the loads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from termhouse.operators import audits, bronze, ledger, sheets, validation
from termhouse.operators.common import semi_join, union_all
from termhouse.operators.sheets import Inbox
from termhouse.plans import bronze_load
from termhouse.sources.scratch import materialize
from termhouse.sources.snapshot import Snapshot
from termhouse.tables import EXPORT_FILES, INGESTION_LOG, REJECTED_ROWS, WORKBOOKS
from termhouse.template import SHEETS

# The default deletion timestamp is fixed to keep the query deterministic.
SOFT_DELETE_TIME = datetime(2026, 10, 1, tzinfo=UTC)


def validate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return validation errors and warnings for both sheets of every workbook, without loading any data."""
    return validation.validate(Inbox.read(Snapshot(spark, folder)))


def validation_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return a readable message for each validation error and warning, naming the columns to correct."""
    return validation.build_validation_messages(Inbox.read(Snapshot(spark, folder)))


def check_sheet_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing sheets and missing or unexpected columns."""
    return validation.column_findings(Snapshot(spark, folder).read(WORKBOOKS))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and percentage of blank values in each required column."""
    return validation.required_column_findings(Inbox.read(Snapshot(spark, folder)))


def check_count_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report non-numeric and negative values in the count columns."""
    return validation.count_column_findings(Inbox.read(Snapshot(spark, folder)))


def check_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that duplicate an earlier row in the same sheet."""
    return validation.duplicate_row_findings(Inbox.read(Snapshot(spark, folder)))


def check_academic_year_format(spark: SparkSession, folder: str) -> DataFrame:
    """Report academic year values that cannot be parsed."""
    return validation.check_academic_years(Inbox.read(Snapshot(spark, folder)))


def bronze_load_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploaded workbooks and return the load status of each."""
    snapshot = Snapshot(spark, folder)
    return bronze_load.load_workbooks(
        snapshot.working_copy(INGESTION_LOG), Inbox.read(snapshot)
    )


def bronze_appended_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploaded workbooks and return the rows appended to both Bronze tables."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy(INGESTION_LOG)
    bronze_load.load_workbooks(warehouse, Inbox.read(snapshot))
    return union_all(
        df.selectExpr(
            "source_file",
            f"'{sheet.name}' AS sheet_name",
            "int(row_no) AS row_no",
            *sheet.columns,
        )
        for sheet, df in bronze.read_bronze_tables(warehouse).items()
    )


def bronze_ingestion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploaded workbooks and return the new ingestion log entries, with the reason for each failure."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy(INGESTION_LOG)
    existing_parts = warehouse.parts(INGESTION_LOG)
    bronze_load.load_workbooks(warehouse, Inbox.read(snapshot))
    new_entries_df = warehouse.read(
        INGESTION_LOG, warehouse.parts(INGESTION_LOG).keys() - existing_parts.keys()
    )
    return new_entries_df.select(
        "source_file",
        "target_table",
        "status",
        "rows_inserted",
        "rows_rejected",
        "error_message",
    )


def count_cell_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows with out-of-range counts and return the conversion result of each non-standard count cell."""
    snapshot = Snapshot(spark, folder)
    inbox = Inbox.read(snapshot)
    submitted_sheets_df = sheets.get_present_sheets(inbox.workbooks)
    conversions_df = materialize(
        bronze.audit_count_conversions(submitted_sheets_df, inbox.rows)
    )
    sheets_with_rejects_df = semi_join(
        submitted_sheets_df, conversions_df.filter("row_rejected"), sheets.SHEET_KEY
    )
    snapshot.working_copy().append(
        REJECTED_ROWS, bronze.rejected_rows(sheets_with_rejects_df, inbox.rows)
    )
    return conversions_df


def export_hash_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Report which delivered files are new, based on file name and content hash."""
    snapshot = Snapshot(spark, folder)
    file_hashes_df = snapshot.read(EXPORT_FILES).selectExpr(
        "file_path AS source_file", "sha2(csv_text, 256) AS file_hash"
    )
    return ledger.delivery_report(
        materialize(file_hashes_df), snapshot.read(INGESTION_LOG)
    )


def ingestion_status_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List every file in the ingestion log, newest first."""
    return ledger.status_listing(Snapshot(spark, folder).read(INGESTION_LOG))


def bronze_soft_delete(
    spark: SparkSession, folder: str, at: datetime = SOFT_DELETE_TIME
) -> DataFrame:
    """Soft-delete batches that never finished loading and return the deletion state of every Bronze row."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy(*(sheet.bronze for sheet in SHEETS))
    deleted_df = bronze_load.withdraw_batches(
        warehouse, bronze.find_abandoned_batches(snapshot.read(INGESTION_LOG)), at
    )
    bronze_df = union_all(
        df.selectExpr(
            f"'{sheet.bronze.name}' AS target_table",
            "id",
            "batch_id",
            "is_deleted",
            "deleted_at",
        )
        for sheet, df in bronze.read_bronze_tables(warehouse).items()
    )
    flags_df = deleted_df.selectExpr("*", "true AS newly_deleted")
    return bronze_df.join(flags_df, ["target_table", "id"], "left").fillna(
        {"newly_deleted": False}
    )


def bronze_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each Bronze batch against the ingestion log."""
    snapshot = Snapshot(spark, folder)
    return audits.reconcile_batches(
        bronze.read_bronze_tables(snapshot), snapshot.read(INGESTION_LOG)
    )
