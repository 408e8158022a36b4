"""Queries for Bronze-to-Silver transformations, data quality audits and profiling."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termhouse.operators import audits, merging, near_matches, profiles, silver
from termhouse.operators.bronze import filter_active, read_bronze_tables
from termhouse.operators.totals import Silver
from termhouse.plans import silver_merge
from termhouse.session import run_concurrently
from termhouse.sources.scratch import Scratch
from termhouse.sources.snapshot import Snapshot
from termhouse.tables import (
    ACADEMIC_PERIODS,
    BRONZE_ENROLLMENT,
    BUCKET_KEY,
    INGESTION_LOG,
    NATURAL_KEY,
    PERIOD_KEY,
    PROGRAMS,
    SILVER_ENROLLMENT,
    TRANSFORMATION_LOG,
)
from termhouse.template import ENROLLMENT, OUTCOMES, SHEETS, Sheet


def _rebuild_silver_table(
    spark: SparkSession, folder: str, sheet: Sheet, *derived: str
) -> DataFrame:
    warehouse = Snapshot(spark, folder).working_copy(
        sheet.bronze, ACADEMIC_PERIODS, PROGRAMS
    )
    silver_merge.rebuild_silver(warehouse, [sheet])
    return warehouse.read(sheet.silver).selectExpr(
        *NATURAL_KEY, "college", *sheet.counts, *derived, "bronze_batch_id"
    )


def silver_enrollment_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the Silver enrollment table from Bronze and return it."""
    return _rebuild_silver_table(spark, folder, ENROLLMENT, "acceptance_rate")


def silver_outcomes_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the Silver outcomes table from Bronze and return it."""
    return _rebuild_silver_table(spark, folder, OUTCOMES)


def silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge pending batches into Silver enrollment and return the table with each row's merge action for this run."""
    tables = (
        BRONZE_ENROLLMENT,
        SILVER_ENROLLMENT,
        TRANSFORMATION_LOG,
        ACADEMIC_PERIODS,
        PROGRAMS,
    )
    warehouse = Snapshot(spark, folder).working_copy(*tables)
    merged_at = silver_merge.merge_silver(warehouse, [ENROLLMENT])
    action = F.when(
        F.col("transformed_at") == merged_at, F.col("merge_action")
    ).otherwise("kept")
    return warehouse.read(SILVER_ENROLLMENT).select(
        *NATURAL_KEY,
        "college",
        *ENROLLMENT.counts,
        "bronze_batch_id",
        action.alias("merge_action"),
    )


def silver_transformation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the merge of pending batches, append the audit entries to a copy of the log, and return them."""
    snapshot = Snapshot(spark, folder)
    started_at = datetime.now(UTC)
    warehouse = snapshot.working_copy(TRANSFORMATION_LOG)

    def audit_sheet(sheet: Sheet) -> DataFrame:
        standardized = silver_merge.standardize_once(
            warehouse, sheet, pending[sheet], scratch
        )
        stored_df = snapshot.read(sheet.silver).withColumn(
            BUCKET_KEY, F.expr(sheet.silver.bucket_by)
        )
        steps_df = merging.with_stored_state(
            stored_df,
            silver_merge.plan_merge_steps(warehouse, sheet, standardized, scratch),
            sheet,
        )
        return merging.build_merge_audit(steps_df, standardized.outline, sheet)

    with Scratch(spark) as scratch, warehouse.transaction():
        pending = silver_merge.get_pending_rows(
            warehouse, read_bronze_tables(snapshot), scratch
        )
        audit_dfs = run_concurrently(
            spark, *(partial(audit_sheet, sheet) for sheet in SHEETS)
        )
        entries_df = silver_merge.log_batches(warehouse, audit_dfs, started_at)
    count_columns = ("rows_processed", "rows_inserted", "rows_updated", "rows_skipped")
    return entries_df.select(
        "target_table", "bronze_batch_id", *count_columns, "status"
    )


def _standardize_bronze(snapshot: Snapshot) -> dict[Sheet, DataFrame]:
    return {
        sheet: silver.standardize(filter_active(df), sheet)
        for sheet, df in read_bronze_tables(snapshot).items()
    }


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine Bronze rows that fail Silver validation and return them with their rejection reasons."""
    snapshot = Snapshot(spark, folder)
    quarantined_df = silver_merge.quarantine(
        snapshot.working_copy(), _standardize_bronze(snapshot)
    )
    return quarantined_df.select(
        "source_table", "id", "batch_id", "source_file", "reasons"
    )


def _union_with_new_flag(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return existing_df.selectExpr("*", "false AS is_new").unionByName(
        new_df.selectExpr("*", "true AS is_new")
    )


def silver_period_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Register new periods found in Bronze and return the full lookup table."""
    snapshot = Snapshot(spark, folder)
    periods_df = profiles.profile_period_spellings(read_bronze_tables(snapshot))
    inserted_df = silver_merge.register_periods(
        snapshot.working_copy(ACADEMIC_PERIODS), periods_df
    )
    return _union_with_new_flag(
        snapshot.read(ACADEMIC_PERIODS), inserted_df
    ).selectExpr(
        "id AS period_id",
        *PERIOD_KEY,
        "year_start",
        "year_end",
        "label AS period_label",
        "is_current",
        "is_new",
    )


def silver_program_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Register new programs found in Bronze and return the full catalogue."""
    snapshot = Snapshot(spark, folder)
    inserted_df = silver_merge.register_programs(
        snapshot.working_copy(PROGRAMS), _standardize_bronze(snapshot)
    )
    catalogue_df = _union_with_new_flag(snapshot.read(PROGRAMS), inserted_df)
    return catalogue_df.selectExpr(
        "id AS program_id", "* EXCEPT (id, created_at, updated_at)"
    )


def silver_pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze batches not yet merged into Silver."""
    snapshot = Snapshot(spark, folder)
    return audits.find_pending_batches(
        read_bronze_tables(snapshot), snapshot.read(TRANSFORMATION_LOG)
    )


def silver_batch_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each batch in Silver to its source file."""
    snapshot = Snapshot(spark, folder)
    return audits.build_batch_lineage(
        Silver.read(snapshot),
        snapshot.read(INGESTION_LOG),
        snapshot.read(TRANSFORMATION_LOG),
    )


def silver_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find Silver rows that violate key, period format or referential integrity constraints."""
    return audits.find_integrity_violations(Silver.read(Snapshot(spark, folder)))


def bronze_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revision history of each group's headcount."""
    return audits.build_revision_history(
        Snapshot(spark, folder).read(BRONZE_ENROLLMENT)
    )


def quality_enrollment_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return data quality warnings for Bronze enrollment rows."""
    return audits.build_enrollment_warnings(
        Snapshot(spark, folder).read(BRONZE_ENROLLMENT)
    )


def quality_outcome_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups whose departures exceed their enrollment."""
    return audits.find_overcounted_groups(Silver.read(Snapshot(spark, folder)))


def quality_outcome_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return a warning message for each check in which a group's departures exceed its enrollment."""
    return audits.build_outcome_warnings(Silver.read(Snapshot(spark, folder)))


def parse_academic_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve raw year and semester values to academic periods."""
    snapshot = Snapshot(spark, folder)
    return profiles.resolve_periods(
        read_bronze_tables(snapshot), snapshot.read(ACADEMIC_PERIODS)
    )


def standardize_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map raw semester, year level and gender values to their standardized forms."""
    return profiles.profile_value_spellings(read_bronze_tables(Snapshot(spark, folder)))


def canonical_program_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize raw program values to canonical codes and look them up in the catalogue."""
    snapshot = Snapshot(spark, folder)
    return profiles.profile_program_spellings(
        read_bronze_tables(snapshot), snapshot.read(PROGRAMS)
    )


def program_code_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match each unknown program code to the closest catalogue entry."""
    unmatched_df = canonical_program_codes(spark, folder).filter("program_id IS NULL")
    programs_df = Snapshot(spark, folder).read(PROGRAMS)
    return near_matches.find_nearest_programs(
        unmatched_df.selectExpr("program_code AS unknown_code", "row_count"),
        programs_df,
    )


def approx_bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls and approximate distinct counts in Bronze text columns, by month and overall."""
    return profiles.profile_text_columns(read_bronze_tables(Snapshot(spark, folder)))
