"""Refresh the Gold tables incrementally by applying signed deltas.

Facts and college totals store sums and counts, so deltas are applied without a full re-aggregation. The intermediate
program totals are recomputed from each program's two dozen facts for the term. Only the buckets that contain a
changed row are read from each table, and applying deltas does not read Silver.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.operators import gold
from termhouse.operators.common import skew_join, union_all
from termhouse.operators.gold import Dimensions
from termhouse.operators.totals import Silver, calendar, sum_by, compute_totals
from termhouse.session import run_concurrently
from termhouse.sources.scratch import Scratch
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import (
    COLLEGE_CHANGES,
    COLLEGE_SUMMARY,
    FACT_METRICS,
    FACT_SUM_COLUMNS,
    GROUP,
    PENDING_CHANGES,
    PERIOD_KEY,
    PROGRAM_PERFORMANCE,
    PROGRAM_PERIOD_KEY,
)

_PROGRAM_PERIOD_KEY = list(PROGRAM_PERFORMANCE.key)


def with_refreshed_at(df: DataFrame) -> DataFrame:
    """Add ``refreshed_at`` as a literal timestamp, so it stays the same if the DataFrame is recomputed."""
    return df.withColumn("refreshed_at", F.lit(datetime.now(UTC)))


def apply_pending_changes(
    warehouse: Warehouse,
    dimensions: Dimensions,
    recompute: tuple[DataFrame, Silver] | None = None,
) -> None:
    """Apply the pending changes to the facts and both rollups.

    ``recompute`` holds the program-period keys with untracked changes, and the Silver to recompute them from.
    """
    changes = warehouse.read(PENDING_CHANGES)
    key_sources = [changes.selectExpr(*PROGRAM_PERIOD_KEY, "false AS recounted")]
    if recompute:
        key_sources.append(
            recompute[0].selectExpr(*PROGRAM_PERIOD_KEY, "true AS recounted")
        )
    elif not warehouse.parts(PENDING_CHANGES):
        return
    with Scratch(warehouse.spark) as scratch:
        stale_keys = scratch.materialize(
            union_all(key_sources)
            .groupBy(*PROGRAM_PERIOD_KEY)
            .agg(F.bool_or("recounted").alias("recounted"))
            .join(
                calendar(dimensions.time, *PERIOD_KEY, "time_id", "year_start"),
                list(PERIOD_KEY),
            )
            .join(
                dimensions.program.select("program_code", "program_id", "college"),
                "program_code",
            )
        )
        if stale_keys.isEmpty():
            return
        # The program dimension grows with the data, so narrow it to the required rows, already joined above.
        dimensions = dimensions._replace(
            program=stale_keys.select(
                "program_code", "program_id", "college"
            ).distinct()
        )
        incremental_keys = stale_keys.filter("NOT recounted")
        existing_facts = warehouse.read(
            FACT_METRICS, warehouse.parts_for(FACT_METRICS, incremental_keys)
        )
        counts = [skew_join(changes, incremental_keys, PROGRAM_PERIOD_KEY, "left_semi")]
        if recompute:
            counts.append(
                _recompute_totals(recompute[1], stale_keys.filter("recounted"))
            )
        fact_contributions = existing_facts.join(
            incremental_keys, _PROGRAM_PERIOD_KEY, "left_semi"
        ), gold.with_dimension_ids(union_all(counts), dimensions)
        fact_totals = sum_by(
            union_all(fact_contributions),
            (*FACT_METRICS.key, "year_start"),
            FACT_SUM_COLUMNS,
        ).filter("silver_rows > 0")
        facts = scratch.materialize(
            with_refreshed_at(gold.with_fact_rates(fact_totals))
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert(FACT_METRICS, facts, keys=stale_keys),
            lambda: _refresh_rollups(warehouse, facts, stale_keys, dimensions, scratch),
            lambda: log_changes(warehouse, dimensions),
        )


def log_changes(warehouse: Warehouse, dimensions: Dimensions) -> None:
    """Log the net change per batch and college, then clear the pending changes."""
    if warehouse.parts(PENDING_CHANGES):
        college_deltas = gold.college_changes(
            warehouse.read(PENDING_CHANGES), dimensions
        )
        warehouse.append(COLLEGE_CHANGES, with_refreshed_at(college_deltas))
        warehouse.clear(PENDING_CHANGES)


def _recompute_totals(silver: Silver, keys: DataFrame) -> DataFrame:
    # The collect is bounded by the calendar's years. A literal filter lets Parquet skip the other years' files.
    years = [
        row.academic_year for row in keys.select("academic_year").distinct().collect()
    ]

    def filter_by_keys(df: DataFrame) -> DataFrame:
        return skew_join(
            df.filter(F.col("academic_year").isin(years)),
            keys,
            PROGRAM_PERIOD_KEY,
            "left_semi",
        )

    filtered_silver = silver._replace(
        enrollment=filter_by_keys(silver.enrollment),
        outcomes=filter_by_keys(silver.outcomes),
    )
    return compute_totals(filtered_silver, GROUP, FACT_SUM_COLUMNS)


def _refresh_rollups(
    warehouse: Warehouse,
    facts: DataFrame,
    stale_keys: DataFrame,
    dimensions: Dimensions,
    scratch: Scratch,
) -> None:
    """Upsert the program and college totals for the new facts, and any affected trends in the following periods."""
    recomputed = scratch.materialize(gold.build_program_rollup(facts))
    layout = warehouse.layout(PROGRAM_PERFORMANCE)
    all_years = F.explode(F.lit(sorted({0, *layout.years(layout.folders).values()})))
    buckets = layout.parts_for(
        stale_keys.select("program_id", all_years.alias("year_start"))
    )
    histories = warehouse.read(PROGRAM_PERFORMANCE, buckets).join(
        stale_keys, "program_id", "left_semi"
    )

    def refresh_programs() -> None:
        trends = F.struct(*gold.TRENDS)
        other_periods = histories.join(
            stale_keys, _PROGRAM_PERIOD_KEY, "left_anti"
        ).withColumn("stored_trends", trends)
        totals_with_trends = gold.with_trends(
            union_all([recomputed, other_periods]), dimensions.time
        )
        changed = scratch.materialize(
            with_refreshed_at(
                totals_with_trends.filter(~trends.eqNullSafe(F.col("stored_trends")))
            )
        )
        warehouse.upsert(
            PROGRAM_PERFORMANCE, changed, keys=union_all([changed, stale_keys])
        )

    def refresh_colleges() -> None:
        affected_keys = stale_keys.select(*COLLEGE_SUMMARY.key, "year_start").distinct()
        existing_totals = warehouse.read(
            COLLEGE_SUMMARY, warehouse.parts_for(COLLEGE_SUMMARY, affected_keys)
        )
        contributions = (
            existing_totals.join(affected_keys, list(COLLEGE_SUMMARY.key), "left_semi"),
            gold.compute_college_contributions(
                histories.join(stale_keys, _PROGRAM_PERIOD_KEY, "left_semi"),
                dimensions,
                sign=-1,
            ),
            gold.compute_college_contributions(recomputed, dimensions),
        )
        warehouse.upsert(
            COLLEGE_SUMMARY,
            with_refreshed_at(gold.college_totals(union_all(contributions))),
            keys=affected_keys,
        )

    run_concurrently(warehouse.spark, refresh_programs, refresh_colleges)
