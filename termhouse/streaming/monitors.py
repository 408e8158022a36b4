"""Streaming monitors for the ingestion and transformation logs. Entries may be months late, so no watermark is used."""

from __future__ import annotations

from collections.abc import Mapping
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termhouse.functions import periods, rates
from termhouse.operators.common import semi_join, is_done, union_all
from termhouse.operators.ordering import with_next_event
from termhouse.session import run_concurrently
from termhouse.sources.scratch import Scratch
from termhouse.sources.snapshot import Snapshot
from termhouse.sources.table_stream import follow
from termhouse.sources.warehouse import Warehouse
from termhouse.streaming import increments
from termhouse.tables import (
    DAILY_LOADS,
    FINISHED_RUNS,
    INGESTION_LOG,
    TRANSFORMATION_DELAYS,
    TRANSFORMATION_LOG,
    Table,
)

_BATCH_KEY = ["batch_id", "target_table"]
# SQL expressions for one log entry's contribution to each daily counter.
_COUNTER_EXPRESSIONS = {
    "entries": "1L",
    "failed_entries": "bigint(status <=> 'failed')",
    "pending_entries": "bigint(status <=> 'pending')",
    "rows_inserted": "rows_inserted",
    "rows_rejected": "rows_rejected",
}


def daily_loads(
    ingestion_log_df: DataFrame, previous_totals_df: DataFrame
) -> DataFrame:
    """Aggregate volumes, rejects and failures per UTC day and Bronze table, adding them to ``previous_totals_df``."""
    day_start = F.timestamp_seconds(
        F.unix_date(periods.utc_date("started_at")).cast("bigint") * 86_400
    )
    entries_df = ingestion_log_df.withColumn("day_start", day_start).selectExpr(
        *DAILY_LOADS.key,
        "completed_at AS last_completed",
        *(f"{expr} AS {name}" for name, expr in _COUNTER_EXPRESSIONS.items()),
    )
    sum_exprs = (F.sum(name).alias(name) for name in _COUNTER_EXPRESSIONS)
    return (
        union_all([entries_df, previous_totals_df])
        .groupBy(*DAILY_LOADS.key)
        .agg(*sum_exprs, F.max("last_completed").alias("last_completed"))
        .withColumn(
            "reject_pct",
            rates.percent("rows_rejected", "rows_inserted + rows_rejected"),
        )
    )


def monitor_ingestion(
    warehouse: Warehouse,
    source: Snapshot | Warehouse | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_loads`` (two rows per day) from the ingestion log of ``source``, by default the warehouse."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, _: Scratch) -> None:
        warehouse.overwrite(
            DAILY_LOADS, daily_loads(batch_df, warehouse.read(DAILY_LOADS))
        )

    feed = follow(source or warehouse, [INGESTION_LOG], itemgetter(INGESTION_LOG))
    return increments.start(feed, warehouse, "ingestion_monitor", process_batch, every)


def compute_transformation_delays(
    loads_df: DataFrame, runs_df: DataFrame, allowed_hours: int
) -> DataFrame:
    """Match each load to the first run of its batch that started within ``allowed_hours``, or flag it as overdue."""
    within_sla = f"unix_micros(started_at) - unix_micros(loaded_at) <= {allowed_hours * 3_600_000_000}L"
    return (
        with_next_event(
            loads_df, runs_df, _BATCH_KEY, since="loaded_at", event="started_at"
        )
        .selectExpr(
            "log_id",
            *_BATCH_KEY,
            "loaded_at",
            f"CASE WHEN {within_sla} THEN started_at END AS transformed_at",
        )
        .withColumn("overdue", F.expr("transformed_at IS NULL"))
    )


def _union_loads_and_runs(logs: Mapping[Table, DataFrame]) -> DataFrame:
    loads_df = (
        logs[INGESTION_LOG]
        .filter(is_done())
        .filter("rows_inserted > 0 AND completed_at IS NOT NULL")
        .selectExpr("id AS log_id", *_BATCH_KEY, "completed_at AS loaded_at")
    )
    runs_df = (
        logs[TRANSFORMATION_LOG]
        .filter(is_done())
        .filter("startswith(target_table, 'silver.')")
        .selectExpr(
            "bronze_batch_id AS batch_id",
            "replace(target_table, 'silver.', 'bronze.') AS target_table",
            "started_at",
        )
    )
    return union_all([loads_df, runs_df])


def monitor_transformation_delay(
    warehouse: Warehouse,
    source: Snapshot | Warehouse | None = None,
    allowed_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Match the stream of Bronze loads with the stream of Silver runs.

    Each load is written immediately and flagged as overdue until a matching run arrives. An outer stream-stream
    join would instead delay the latest loads and drop late entries.
    """

    def process_batch(
        warehouse: Warehouse, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        def read_matching_rows(table: Table, batch_keys_df: DataFrame) -> DataFrame:
            return semi_join(
                warehouse.read(table, warehouse.parts_for(table, batch_keys_df)),
                batch_keys_df,
                _BATCH_KEY,
            )

        events_df = scratch.materialize(batch_df)
        new_loads_df = events_df.filter("log_id IS NOT NULL").drop("started_at")
        new_runs_df = events_df.filter("log_id IS NULL").select(*FINISHED_RUNS.columns)
        loads_to_rematch_df = read_matching_rows(TRANSFORMATION_DELAYS, new_runs_df)
        affected_loads_df = union_all(
            df.select(*new_loads_df.columns)
            for df in (new_loads_df, loads_to_rematch_df)
        )
        delays_df = compute_transformation_delays(
            affected_loads_df,
            union_all([read_matching_rows(FINISHED_RUNS, events_df), new_runs_df]),
            allowed_hours,
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert(FINISHED_RUNS, new_runs_df.distinct()),
            lambda: warehouse.upsert(
                TRANSFORMATION_DELAYS, delays_df, affected_loads_df
            ),
        )

    feed = follow(
        source or warehouse, [INGESTION_LOG, TRANSFORMATION_LOG], _union_loads_and_runs
    )
    return increments.start(
        feed, warehouse, "transformation_delay", process_batch, every
    )
