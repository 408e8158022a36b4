"""Tests for Silver merge persistence: lookup tables, quarantine, logging, idempotency and recovery from interruption."""

from __future__ import annotations

import pytest

from termhouse.plans.silver_merge import merge_silver
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import (
    ACADEMIC_PERIODS,
    PROGRAMS,
    QUARANTINE,
    SILVER_ENROLLMENT,
    TRANSFORMATION_LOG,
)
from tests.layers import append_bronze_batch
from tests.support import frame, collect_sorted_rows


class InterruptAfterSilverWarehouse(Warehouse):
    def replace(self, table, *args, **kwargs):
        result = super().replace(table, *args, **kwargs)
        if table is SILVER_ENROLLMENT:
            raise KeyboardInterrupt
        return result


def test_batches_merge_exactly_once_despite_interruption(spark, warehouse):
    append_bronze_batch(
        warehouse,
        1,
        {"total_enrolled": 10},
        {"academic_year": "2020-21"},
        {"semester": " Fall ", "applicants": -1},
    )
    merge_silver(warehouse)
    initial_ids = dict(
        collect_sorted_rows(warehouse.read(SILVER_ENROLLMENT), "academic_year", "id")
    )
    unaffected_partition = warehouse.parts(SILVER_ENROLLMENT)["year=2020/bucket=0"]

    append_bronze_batch(
        warehouse,
        2,
        {"total_enrolled": 12, "program_course": "bscs"},
        {"program_course": "AB", "semester": "summer"},
    )
    with pytest.raises(KeyboardInterrupt):
        merge_silver(InterruptAfterSilverWarehouse(spark, warehouse.root))
    warehouse = warehouse.reopened()
    assert collect_sorted_rows(warehouse.read(SILVER_ENROLLMENT), "total_enrolled") == [
        (0,),
        (10,),
    ]

    merge_silver(warehouse)
    silver_df = warehouse.read(SILVER_ENROLLMENT)
    assert collect_sorted_rows(
        silver_df.filter("program_code = 'BSCS'"),
        "academic_year",
        "id",
        "total_enrolled",
    ) == [
        ("2020-2021", initial_ids["2020-2021"], 0),
        ("2023-2024", initial_ids["2023-2024"], 12),
    ]
    assert (
        warehouse.parts(SILVER_ENROLLMENT)["year=2020/bucket=0"] == unaffected_partition
    )
    assert collect_sorted_rows(
        silver_df, "period_id", "academic_year", "semester"
    ) == collect_sorted_rows(
        warehouse.read(ACADEMIC_PERIODS), "id", "academic_year", "semester"
    )
    assert set(collect_sorted_rows(silver_df, "program_id", "program_code")) == set(
        collect_sorted_rows(warehouse.read(PROGRAMS), "id", "program_code")
    )
    assert collect_sorted_rows(
        warehouse.read(QUARANTINE),
        "reasons",
        "semester",
        "applicants",
        "total_enrolled",
    ) == [("semester,negative_count", " Fall ", -1, None)]
    count_columns = ("rows_processed", "rows_inserted", "rows_updated", "rows_skipped")
    assert collect_sorted_rows(
        warehouse.read(TRANSFORMATION_LOG), "bronze_batch_id", *count_columns, "status"
    ) == [
        ("b1", 3, 2, 0, 1, "partial"),
        ("b2", 2, 1, 1, 0, "success"),
    ]

    version = warehouse.version
    merge_silver(warehouse)
    assert warehouse.version == version
