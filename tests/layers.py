"""Helpers to load synthetic rows into Bronze and validate the downstream layers against reference SQL."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq

from termhouse.queries import cleaning_sql, gold_sql
from termhouse.queries.gold import read_with_natural_keys
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import ACADEMIC_PERIODS, MEASURE_TABLES, NATURAL_KEY, PROGRAMS
from termhouse.template import ENROLLMENT, SHEETS, Sheet
from tests.submissions import DEFAULT_ROW
from tests.support import (
    assert_matches_sql,
    frame,
    minutes_after_base,
    collect_concurrently,
)


def append_bronze_batch(
    warehouse: Warehouse, batch_no: int, *rows: Mapping, sheet: Sheet = ENROLLMENT
) -> None:
    """Append a batch to Bronze. Each row specifies only the values that override the defaults."""
    lineage = {
        "source_file": "a.xlsx",
        "batch_id": f"b{batch_no}",
        "ingested_at": minutes_after_base(batch_no),
        "is_deleted": False,
    }
    warehouse.append(
        sheet.bronze,
        frame(
            warehouse.spark,
            sheet.bronze,
            [{**DEFAULT_ROW, **lineage, **row} for row in rows],
        ),
    )


def snapshot_warehouse(warehouse: Warehouse, parent_folder: Path) -> str:
    """Write the current Bronze, Silver and lookup tables to a new folder and return its path."""
    (folder := parent_folder / uuid4().hex).mkdir()
    tables = [
        ACADEMIC_PERIODS,
        PROGRAMS,
        *(table for sheet in SHEETS for table in (sheet.bronze, sheet.silver)),
    ]
    for table, future in collect_concurrently(
        {table: lambda table=table: warehouse.read(table) for table in tables}
    ).items():
        pq.write_table(future.result(), folder / f"{table.dataset}.parquet")
    return str(folder)


def assert_gold_matches_rebuild(warehouse: Warehouse, folder: str) -> None:
    futures = collect_concurrently(
        {
            table: lambda table=table: read_with_natural_keys(warehouse, table)
            for table in MEASURE_TABLES
        }
    )
    statements = (
        gold_sql.GOLD_FACT_METRICS,
        gold_sql.GOLD_PROGRAM_PERFORMANCE,
        gold_sql.GOLD_COLLEGE_SUMMARY,
    )
    for table, sql in zip(MEASURE_TABLES, statements, strict=True):
        assert_matches_sql(futures[table].result(), sql, folder)
        assert warehouse.size(table) == len(futures[table].result())


def assert_matches_rebuild(warehouse: Warehouse, folder: str) -> None:
    statements = (
        cleaning_sql.SILVER_ENROLLMENT_TRANSFORM,
        cleaning_sql.SILVER_OUTCOMES_TRANSFORM,
    )
    for sheet, sql in zip(SHEETS, statements, strict=True):
        silver_df = warehouse.read(sheet.silver).select(
            *NATURAL_KEY, "college", *sheet.counts, "bronze_batch_id"
        )
        assert_matches_sql(
            silver_df, f"SELECT {', '.join(silver_df.columns)} FROM ({sql})", folder
        )
    assert_gold_matches_rebuild(warehouse, folder)
