"""Build Gold from Silver, either as a full rebuild or as an incremental refresh."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame

from termhouse.operators import gold
from termhouse.operators.common import build_value_filter, union_all
from termhouse.operators.gold import Dimensions
from termhouse.operators.totals import Silver, calendar
from termhouse.plans.gold_refresh import (
    apply_pending_changes,
    log_changes,
    with_refreshed_at,
)
from termhouse.plans.gold_views import renew_views
from termhouse.session import run_concurrently
from termhouse.sources.scratch import Scratch
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import (
    ACADEMIC_PERIODS,
    COLLEGE_SUMMARY,
    DIM_PROGRAM,
    DIM_TIME,
    DIM_YEAR_LEVEL,
    FACT_METRICS,
    GOLD_TABLES,
    PENDING_CHANGES,
    PERIOD_KEY,
    PROGRAM_PERFORMANCE,
    PROGRAM_PERIOD_KEY,
    PROGRAMS,
    Table,
)

logger = logging.getLogger(__name__)

# Gold includes every Silver row transformed up to this watermark, in microseconds. If unset, Gold must be rebuilt.
SILVER_WATERMARK_KEY = "gold.holds_silver_up_to"
# The lookup table parts that the dimensions were last synced from.
_LOOKUPS_SEEN_KEY = "gold.lookups_seen"
# Silver updates the first marker on every untracked change, and a build copies its value to the second.
SILVER_EDITION = "silver.edition"
_EDITION_SEEN = "gold.silver_edition"
_MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000
_PERIOD_SEQUENCE_COLUMNS = (
    "time_id",
    "year_start",
    "previous_academic_year",
    "previous_semester",
)


@dataclass(frozen=True)
class GoldRun:
    """The result of a Gold build. A failed build leaves Gold unchanged."""

    elapsed_seconds: float
    error: Exception | None = None

    @property
    def status(self) -> str:
        return "failed" if self.error else "success"

    def raise_if_failed(self) -> None:
        if self.error:
            raise self.error


def rebuild_gold(warehouse: Warehouse, silver: Silver) -> GoldRun:
    """Sync the dimensions, overwrite the facts, program totals and college totals, and refresh the views."""
    return _build(warehouse, silver, seen=None)


def refresh_gold(warehouse: Warehouse, silver: Silver | None = None) -> GoldRun:
    """Refresh Gold incrementally, producing the same tables as a full rebuild.

    The warehouse's own Silver tracks its changes, which are applied to the stored totals as deltas. For an external
    ``silver``, the programs and periods with rows newer than the watermark are recomputed.

    If a program changed college, the college totals are rebuilt from the program totals. Falls back to a full
    rebuild on the first run, or when a period's predecessor has changed.
    """
    has_untracked_changes = warehouse.mark(_EDITION_SEEN) != warehouse.mark(
        SILVER_EDITION
    )
    return _build(
        warehouse,
        silver,
        None if has_untracked_changes else warehouse.mark(SILVER_WATERMARK_KEY),
    )


def sync_time_dimension(warehouse: Warehouse, periods: DataFrame) -> DataFrame:
    """Upsert the periods into the time dimension, and return it."""
    return _store_dimension(
        warehouse,
        DIM_TIME,
        gold.build_time_dimension(periods, warehouse.read(DIM_TIME)),
    )


def sync_program_dimension(warehouse: Warehouse, programs: DataFrame) -> DataFrame:
    """Upsert the catalogue into the program dimension, and return it."""
    return _store_dimension(
        warehouse,
        DIM_PROGRAM,
        gold.build_program_dimension(programs, warehouse.read(DIM_PROGRAM)),
    )


def sync_dimensions(warehouse: Warehouse, silver: Silver) -> Dimensions:
    """Upsert all three dimensions. Existing rows keep their surrogate keys."""
    with warehouse.transaction():
        synced = run_concurrently(
            warehouse.spark,
            lambda: sync_time_dimension(warehouse, silver.periods),
            lambda: sync_program_dimension(warehouse, silver.programs),
            lambda: warehouse.overwrite(
                DIM_YEAR_LEVEL, gold.build_year_level_dimension(warehouse.spark)
            ),
        )
    return Dimensions(*synced)


def upsert_measures(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Add ``refreshed_at`` to facts or totals and upsert them on the table's key."""
    with Scratch(warehouse.spark) as scratch:
        timestamped = with_refreshed_at(df)
        warehouse.upsert(
            table,
            scratch.materialize(timestamped) if warehouse.parts(table) else timestamped,
        )


def build_table_report(warehouse: Warehouse) -> DataFrame:
    """Report row counts per Gold table, with control totals that must match across the facts and both rollups."""
    control_columns = {
        FACT_METRICS: ("total_enrolled", "dropouts"),
        PROGRAM_PERFORMANCE: ("total_enrolled", "total_dropouts"),
        COLLEGE_SUMMARY: ("total_enrolled", "total_dropouts"),
    }
    reports = []
    for table in GOLD_TABLES:
        sum_exprs = [
            f"coalesce(sum({column}), 0)" for column in control_columns.get(table, ())
        ]
        enrolled, dropouts = sum_exprs or ("bigint(NULL)", "bigint(NULL)")
        reports.append(
            warehouse.read(table).selectExpr(
                f"'{table.short_name}' AS table_name",
                "count(*) AS rows_written",
                f"{enrolled} AS total_enrolled",
                f"{dropouts} AS total_dropouts",
            )
        )
    return union_all(reports)


def _store_dimension(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    with warehouse.transaction():
        # Unless a build sets the watermark again, the next refresh cannot tell what changed and must rebuild.
        warehouse.set_mark(SILVER_WATERMARK_KEY, None)
        return warehouse.overwrite(table, df)


def _build(warehouse: Warehouse, silver: Silver | None, seen: int | None) -> GoldRun:
    start_time = time.monotonic()
    lookup_parts = (
        None
        if silver
        else [*warehouse.parts(ACADEMIC_PERIODS), *warehouse.parts(PROGRAMS)]
    )
    try:
        with warehouse.transaction():
            if (
                seen is not None
                and lookup_parts
                and lookup_parts == warehouse.mark(_LOOKUPS_SEEN_KEY)
            ):
                apply_pending_changes(
                    warehouse, dimensions := Dimensions.read(warehouse)
                )
            else:
                dimensions = _sync_and_build(warehouse, silver, seen)
                warehouse.set_mark(_LOOKUPS_SEEN_KEY, lookup_parts)
                warehouse.set_mark(_EDITION_SEEN, warehouse.mark(SILVER_EDITION))
            log_changes(warehouse, dimensions)
    except Exception as error:
        logger.exception("The Gold build failed")
        return GoldRun(time.monotonic() - start_time, error)
    with warehouse.transaction():
        warehouse.afterwards.append(renew_views)
    return GoldRun(time.monotonic() - start_time)


def _sync_and_build(
    warehouse: Warehouse, external_silver: Silver | None, seen: int | None
) -> Dimensions:
    silver = external_silver or Silver.read(warehouse)
    old_dimensions = Dimensions.read(warehouse)
    watermark = seen or _MIN_TIMESTAMP_MICROS
    dimensions, latest_change_time = run_concurrently(
        warehouse.spark,
        lambda: sync_dimensions(warehouse, silver),
        lambda: external_silver and _get_latest_change_time(external_silver, watermark),
    )
    if seen is None or _any_changed(
        old_dimensions.time, dimensions.time, *_PERIOD_SEQUENCE_COLUMNS
    ):
        _rebuild(warehouse, silver, dimensions)
    else:
        keys_to_recompute = _find_newly_resolved_keys(
            silver, old_dimensions, dimensions
        )
        if external_silver:
            keys_to_recompute += [
                _get_silver_keys(external_silver, after=watermark),
                warehouse.read(PENDING_CHANGES),
            ]
        apply_pending_changes(
            warehouse, dimensions, (union_all(keys_to_recompute), silver)
        )
        if _any_changed(
            old_dimensions.program, dimensions.program, "program_id", "college"
        ):
            _rebuild_colleges(warehouse, dimensions)
    warehouse.set_mark(SILVER_WATERMARK_KEY, latest_change_time or watermark)
    return dimensions


def _get_silver_keys(silver: Silver, after: int | None = None) -> DataFrame:
    keys = union_all(
        df.select(*PROGRAM_PERIOD_KEY, "transformed_at")
        for df in (silver.enrollment, silver.outcomes)
    )
    return (
        keys
        if after is None
        else keys.filter(f"transformed_at > timestamp_micros({after})")
    )


def _get_latest_change_time(silver: Silver, watermark: int) -> int | None:
    return (
        _get_silver_keys(silver, after=watermark)
        .selectExpr("unix_micros(max(transformed_at))")
        .first()[0]
    )


def _rebuild(warehouse: Warehouse, silver: Silver, dimensions: Dimensions) -> None:
    facts = warehouse.overwrite(
        FACT_METRICS, with_refreshed_at(gold.build_fact_metrics(silver, dimensions))
    )
    warehouse.overwrite(
        PROGRAM_PERFORMANCE,
        with_refreshed_at(gold.build_program_performance(facts, dimensions)),
    )
    _rebuild_colleges(warehouse, dimensions)


def _rebuild_colleges(warehouse: Warehouse, dimensions: Dimensions) -> None:
    program_totals = warehouse.read(PROGRAM_PERFORMANCE)
    warehouse.overwrite(
        COLLEGE_SUMMARY,
        with_refreshed_at(gold.build_college_summary(program_totals, dimensions)),
    )


def _any_changed(before: DataFrame, after: DataFrame, *columns: str) -> bool:
    return not before.select(*columns).subtract(after.select(*columns)).isEmpty()


def _find_newly_resolved_keys(
    silver: Silver, before: Dimensions, after: Dimensions
) -> list[DataFrame]:
    """Return the keys of Silver rows that match a new dimension row. Earlier builds may have excluded some."""
    new_periods = after.time.join(before.time, "time_id", "left_anti")
    new_programs = after.program.join(before.program, "program_id", "left_anti")
    keys_in_affected_years = build_value_filter(new_periods, "academic_year")(
        _get_silver_keys(silver)
    )
    return [
        keys_in_affected_years.join(
            calendar(new_periods, *PERIOD_KEY), list(PERIOD_KEY), "left_semi"
        ),
        build_value_filter(new_programs, "program_code")(_get_silver_keys(silver)),
    ]
