"""Merge Bronze data into the Silver tables. Each run commits atomically, so an interrupted run is safe to retry."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.operators import aliases, merging, silver
from termhouse.operators.bronze import filter_active
from termhouse.operators.common import union_all
from termhouse.operators.ordering import repartition_by_size
from termhouse.plans.gold_build import SILVER_EDITION, SILVER_WATERMARK_KEY
from termhouse.session import run_concurrently
from termhouse.sources.scratch import Scratch
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import (
    ACADEMIC_PERIODS,
    PENDING_CHANGES,
    PROGRAM_ALIASES,
    PROGRAM_PERIOD_KEY,
    PROGRAMS,
    QUARANTINE,
    TRANSFORMATION_LOG,
)
from termhouse.template import SHEETS, Sheet

# Above this many batches per merge, a single key may have too many merge steps to sort in one task.
STEPS_PER_TASK = 1_000_000


def merge_silver(warehouse: Warehouse, sheets: Sequence[Sheet] = SHEETS) -> datetime:
    """Upsert pending Bronze batches into Silver and return the ``transformed_at`` timestamp of the merged rows.

    Bronze parts processed by a previous run are skipped.
    """
    unprocessed = {}
    for sheet in sheets:
        if parts := sorted(
            warehouse.parts(sheet.bronze).keys()
            - warehouse.mark(_processed_parts_key(sheet), [])
        ):
            unprocessed[sheet] = warehouse.read(sheet.bronze, parts)
    with Scratch(warehouse.spark) as scratch:
        return _transform(
            warehouse, get_pending_rows(warehouse, unprocessed, scratch), scratch
        )


def rebuild_silver(warehouse: Warehouse, sheets: Sequence[Sheet] = SHEETS) -> datetime:
    """Rebuild Silver from all active Bronze rows."""
    with warehouse.transaction(), Scratch(warehouse.spark) as scratch:
        for sheet in sheets:
            warehouse.clear(sheet.silver)
            warehouse.clear(sheet.reports)
            warehouse.set_mark(index_complete_key(sheet), True)
        if warehouse.parts(QUARANTINE):
            is_rebuilt = F.col("source_table").isin(
                [sheet.bronze.name for sheet in sheets]
            )
            warehouse.overwrite(
                QUARANTINE, warehouse.read(QUARANTINE).filter(~is_rebuilt)
            )
        # Reset the watermark: a rebuild can delete rows, which an incremental Gold refresh would miss.
        warehouse.set_mark(SILVER_WATERMARK_KEY, None)
        return _transform(
            warehouse,
            {sheet: filter_active(warehouse.read(sheet.bronze)) for sheet in sheets},
            scratch,
        )


def get_pending_rows(
    warehouse: Warehouse, bronze: Mapping[Sheet, DataFrame], scratch: Scratch
) -> dict[Sheet, DataFrame]:
    """Return the active rows of batches not marked as finished in the transformation log.

    The log is large, but few of a new load's batches appear in it. Materializing those first lets Spark broadcast them.
    """

    def get_pending(sheet: Sheet) -> DataFrame:
        active_df = filter_active(bronze[sheet])
        if not warehouse.parts(TRANSFORMATION_LOG):
            return active_df
        finished_df = silver.find_finished_batches(
            active_df, warehouse.read(TRANSFORMATION_LOG), sheet
        )
        return silver.filter_pending(active_df, scratch.materialize(finished_df))

    return dict(
        zip(
            bronze,
            run_concurrently(
                warehouse.spark, *(partial(get_pending, sheet) for sheet in bronze)
            ),
        )
    )


class Standardized(NamedTuple):
    """A sheet's standardized rows before (``typed``) and after (``rows``) alias resolution, plus a summary of the
    latter (``outline``) that lets most steps avoid a full scan."""

    typed: DataFrame
    rows: DataFrame
    outline: DataFrame


def standardize_once(
    warehouse: Warehouse, sheet: Sheet, bronze_df: DataFrame, scratch: Scratch
) -> Standardized:
    """Standardize the raw Bronze values and materialize the result for reuse by downstream steps."""
    resolved_df = typed_df = scratch.materialize(silver.standardize(bronze_df, sheet))
    if warehouse.parts(PROGRAM_ALIASES):
        resolved_df = aliases.with_resolved_codes(
            typed_df, warehouse.read(PROGRAM_ALIASES)
        )
    return Standardized(
        typed_df, resolved_df, scratch.materialize(silver.outline(resolved_df))
    )


def plan_merge_steps(
    warehouse: Warehouse, sheet: Sheet, standardized: Standardized, scratch: Scratch
) -> DataFrame:
    """Reduce the valid rows to one per key and batch, and ensure Silver has enough buckets for them."""
    size_aggs = F.sum("rows").alias("rows"), F.approx_count_distinct(
        "batch_id", 0.2
    ).alias("batches")
    year_stats = (
        silver.filter_clean(standardized.outline)
        .groupBy("year_start")
        .agg(*size_aggs)
        .collect()
    )
    warehouse.make_room(
        sheet.silver, max((stats.rows for stats in year_stats), default=0)
    )
    needs_slicing = any(stats.batches > STEPS_PER_TASK for stats in year_stats)
    valid_df = repartition_by_size(
        silver.filter_clean(standardized.rows), PROGRAM_PERIOD_KEY
    )
    return scratch.materialize(
        merging.build_merge_steps(valid_df, sheet, needs_slicing)
    )


def apply_merge_steps(
    warehouse: Warehouse,
    sheet: Sheet,
    steps_df: DataFrame,
    merged_at: datetime,
    scratch: Scratch,
) -> DataFrame:
    """Rewrite the affected Silver buckets and return the merge steps with the values they replaced.

    Unchanged rows are read, joined and rewritten within the task for their year and bucket.
    """
    layout = warehouse.layout(sheet.silver)
    lookups = (warehouse.read(ACADEMIC_PERIODS), warehouse.read(PROGRAMS))
    parts = layout.parts_for(steps_df)
    steps_df, unchanged_df = (
        merging.with_stored_state(
            stored_df := layout.read_with_key(parts), steps_df, sheet
        ),
        None,
    )

    def read_unchanged_rows(group: list[str]) -> DataFrame:
        group_steps_df = steps_df.filter(
            F.expr(sheet.silver.year).isin(set(layout.years(group).values()))
        )
        return merging.get_unchanged_rows(
            stack.enter_context(layout.read_by_bucket(group)), group_steps_df, sheet
        )

    with ExitStack() as stack:
        if parts:
            steps_df = scratch.materialize(steps_df)
            if layout.in_order:
                unchanged_df = union_all(
                    map(read_unchanged_rows, warehouse.year_groups(sheet.silver, parts))
                )
            else:
                unchanged_df = merging.get_unchanged_unbucketed_rows(
                    stored_df, steps_df, sheet
                )
        # Existing unbucketed rows are all rewritten into buckets, so in that case the steps can't estimate the write size.
        sizing_df = (
            steps_df.filter("is_last AND batch_id IS NOT NULL")
            if layout.in_order or not parts
            else None
        )
        warehouse.replace(
            sheet.silver,
            parts,
            merging.build_upsert_rows(steps_df, sheet, *lookups, merged_at),
            staying=unchanged_df,
            like=sizing_df,
        )
    return steps_df


def record_pending_changes(
    warehouse: Warehouse, steps: Mapping[Sheet, DataFrame]
) -> None:
    """Record signed deltas from the applied merge steps for the next Gold refresh, unless Gold needs a full rebuild."""
    if warehouse.mark(SILVER_WATERMARK_KEY) is None:
        # Change the Silver version: a concurrent job may be building Gold from the pre-merge data.
        warehouse.set_mark(SILVER_EDITION, uuid4().hex)
    elif steps:
        warehouse.append(
            PENDING_CHANGES,
            union_all(
                merging.compute_fact_deltas(steps[sheet], sheet) for sheet in steps
            ),
        )


def register_periods(warehouse: Warehouse, periods_df: DataFrame) -> DataFrame:
    """Insert new academic periods and return the inserted rows."""
    return warehouse.append(
        ACADEMIC_PERIODS,
        silver.find_new_periods(periods_df, warehouse.read(ACADEMIC_PERIODS)),
    )


def register_programs(
    warehouse: Warehouse, standardized: Mapping[Sheet, DataFrame]
) -> DataFrame:
    """Insert new programs and return the inserted rows."""
    return warehouse.append(
        PROGRAMS, silver.find_new_programs(standardized, warehouse.read(PROGRAMS))
    )


def upsert_catalogue(warehouse: Warehouse, programs_df: DataFrame) -> DataFrame:
    """Upsert programs by ``program_code`` and return the updated catalogue."""
    return warehouse.overwrite(
        PROGRAMS, silver.upsert_programs(warehouse.read(PROGRAMS), programs_df)
    )


def quarantine(
    warehouse: Warehouse, standardized: Mapping[Sheet, DataFrame]
) -> DataFrame:
    """Append invalid rows to the quarantine table and return them."""
    invalid_df = union_all(
        silver.build_quarantine_rows(df, sheet) for sheet, df in standardized.items()
    )
    return warehouse.append(QUARANTINE, invalid_df)


def log_batches(
    warehouse: Warehouse, audit_dfs: Iterable[DataFrame], started_at: datetime
) -> DataFrame:
    """Append per-batch merge audits to the transformation log and return the new entries."""
    run_columns = {
        "error_message": F.lit(None),
        "started_at": F.lit(started_at),
        "completed_at": F.now(),
    }
    return warehouse.append(
        TRANSFORMATION_LOG, union_all(audit_dfs).withColumns(run_columns)
    )


def index_complete_key(sheet: Sheet) -> str:
    """Return the metadata key indicating that the report index covers all merged rows and must be kept up to date."""
    return f"{sheet.reports.name}.complete"


def _processed_parts_key(sheet: Sheet) -> str:
    return f"{sheet.silver.name}.bronze_parts_seen"


def _transform(
    warehouse: Warehouse, bronze: Mapping[Sheet, DataFrame], scratch: Scratch
) -> datetime:
    started_at = datetime.now(UTC)
    if not bronze:
        return started_at
    spark = warehouse.spark

    def map_sheets(func: Callable[[Sheet], Any]) -> dict[Sheet, Any]:
        return dict(
            zip(
                bronze,
                run_concurrently(spark, *(partial(func, sheet) for sheet in bronze)),
            )
        )

    def update_report_index(sheet: Sheet) -> None:
        if warehouse.mark(index_complete_key(sheet)):
            warehouse.append(
                sheet.reports,
                reports_df := silver.filter_clean(standardized[sheet].typed),
                like=reports_df,
            )

    def merge() -> None:
        planned_steps, *_ = run_concurrently(
            spark,
            lambda: map_sheets(
                lambda sheet: plan_merge_steps(
                    warehouse, sheet, standardized[sheet], scratch
                )
            ),
            lambda: register_periods(warehouse, union_all(summaries.values())),
            lambda: register_programs(warehouse, summaries),
        )
        steps = map_sheets(
            lambda sheet: apply_merge_steps(
                warehouse, sheet, planned_steps[sheet], started_at, scratch
            )
        )
        audit_dfs = (
            merging.build_merge_audit(steps[sheet], summaries[sheet], sheet)
            for sheet in bronze
        )
        run_concurrently(
            spark,
            lambda: log_batches(warehouse, audit_dfs, started_at),
            lambda: record_pending_changes(warehouse, steps),
        )

    with warehouse.transaction():
        for sheet in SHEETS:
            if not (
                warehouse.parts(sheet.silver) or warehouse.parts(TRANSFORMATION_LOG)
            ):
                warehouse.set_mark(index_complete_key(sheet), True)
        standardized = map_sheets(
            lambda sheet: standardize_once(warehouse, sheet, bronze[sheet], scratch)
        )
        summaries = {sheet: result.outline for sheet, result in standardized.items()}
        run_concurrently(
            spark,
            merge,
            lambda: quarantine(warehouse, summaries),
            lambda: map_sheets(update_report_index),
        )
        for sheet in bronze:
            warehouse.set_mark(
                _processed_parts_key(sheet), list(warehouse.parts(sheet.bronze))
            )
    return started_at
