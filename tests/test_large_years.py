"""Tests that no single task holds an entire year, input split or key list, at any size. All data is synthetic."""

from __future__ import annotations

import re
import shutil

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termhouse.operators import silver
from termhouse.plans.silver_merge import merge_silver
from termhouse.sources.warehouse import Warehouse
from termhouse.template import ENROLLMENT
from tests.submissions import DEFAULT_ROW
from tests.support import frame, minutes_after_base, collect_sorted_rows

ROWS = 24_000
ROWS_PER_TASK = 4_000


def reports(
    spark: SparkSession,
    batch_no: int,
    row_count: int,
    year: int = 2023,
    program: str = "n div 4",
) -> DataFrame:
    """Build a batch of Bronze rows with distinct keys and ``total_enrolled`` set to the batch number."""
    lineage = {
        "source_file": "a.xlsx",
        "batch_id": f"b{batch_no}",
        "ingested_at": minutes_after_base(batch_no),
        "is_deleted": False,
    }
    values = (
        DEFAULT_ROW
        | lineage
        | {"academic_year": f"{year}-{year + 1}", "total_enrolled": batch_no}
    )
    df = (
        spark.range(row_count)
        .toDF("n")
        .crossJoin(frame(spark, ENROLLMENT.bronze, [values]))
    )
    return df.withColumns(
        {"program_course": F.expr(f"'P' || ({program})"), "major": F.expr("'M' || n")}
    )


def get_max_rows_per_task(df: DataFrame) -> int:
    """Return the most rows written by one task, identified by the task number and job ID that prefix each file name."""
    return max(
        row_count
        for _, row_count in collect_sorted_rows(
            df.groupBy(F.expr("left(_metadata.file_name, 47)")).count()
        )
    )


def count_rows_by_enrollment(df: DataFrame) -> dict[int, int]:
    return dict(collect_sorted_rows(df.groupBy("total_enrolled").count()))


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory) -> Warehouse:
    """Merge one large year ``b1``, a soft-deleted correction ``b2``, a valid one ``b3`` and three small years ``b4``."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("uneven")))
    for batch_no, row_count in ((1, ROWS), (2, 8), (3, 4)):
        warehouse.append(
            ENROLLMENT.bronze,
            reports(spark, batch_no, row_count).withColumn(
                "is_deleted", F.lit(batch_no == 2)
            ),
        )
    for year in range(2020, 2023):
        warehouse.append(ENROLLMENT.bronze, reports(spark, 4, 1, year))
    merge_silver(warehouse)
    return warehouse


@pytest.fixture
def uneven(spark, merged, tmp_path) -> Warehouse:
    return Warehouse(
        spark,
        shutil.copytree(merged.root.removeprefix("file:"), str(tmp_path / "copy")),
    )


def test_initial_index_is_distributed_across_tasks_despite_program_skew(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("termhouse.sources.warehouse.SORTED_BUCKET_ROWS", ROWS_PER_TASK)
    warehouse.append(ENROLLMENT.bronze, reports(spark, 1, ROWS, program="1"))
    merge_silver(warehouse)
    assert count_rows_by_enrollment(warehouse.read(ENROLLMENT.reports)) == {1: ROWS}
    assert (
        get_max_rows_per_task(warehouse.read(ENROLLMENT.reports)) < 1.5 * ROWS_PER_TASK
    )


def test_outline_does_not_sort_before_shuffle(merged, monkeypatch, capsys):
    standardized_df = silver.standardize(merged.read(ENROLLMENT.bronze), ENROLLMENT)
    expected = collect_sorted_rows(silver.outline(standardized_df))
    monkeypatch.setattr("termhouse.operators.ordering.DEALT_ROWS", ROWS_PER_TASK)
    (outline_df := silver.outline(standardized_df)).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan
    assert collect_sorted_rows(outline_df) == expected


def test_classify_row_changes_flags_restored_rows_and_excludes_new_keys(spark):
    base_row = {"academic_year": "2023-2024", "semester": 1, "year_level": 1}
    before_df, after_df = (
        frame(
            spark,
            ENROLLMENT.silver,
            [
                base_row | {"program_code": code, "bronze_batch_id": batch_id}
                for code, batch_id in rows
            ],
        )
        for rows in (("A1", "B2", "C1"), ("A1", "B1", "D1"))
    )
    changes = collect_sorted_rows(
        silver.classify_row_changes(before_df, after_df),
        "program_code",
        "removed",
        "restored",
    )
    assert changes == [("A", False, False), ("B", False, True), ("C", True, None)]


def test_incremental_load_sizes_buckets_for_largest_year_not_average(
    spark, uneven, monkeypatch
):
    monkeypatch.setattr("termhouse.sources.warehouse.SORTED_BUCKET_ROWS", ROWS_PER_TASK)
    uneven.append(ENROLLMENT.bronze, reports(spark, 5, ROWS_PER_TASK))
    merge_silver(uneven)
    assert count_rows_by_enrollment(uneven.read(ENROLLMENT.silver)) == {
        1: ROWS - ROWS_PER_TASK,
        4: 3,
        5: ROWS_PER_TASK,
    }
    assert get_max_rows_per_task(uneven.read(ENROLLMENT.silver)) < 1.5 * ROWS_PER_TASK


def test_incremental_load_distributes_new_rows_across_tasks(spark, uneven, monkeypatch):
    monkeypatch.setattr("termhouse.sources.warehouse.SORTED_BUCKET_ROWS", ROWS_PER_TASK)
    uneven.append(ENROLLMENT.bronze, reports(spark, 5, ROWS, year=2022))
    merge_silver(uneven)
    assert count_rows_by_enrollment(uneven.read(ENROLLMENT.silver)) == {
        1: ROWS - 4,
        3: 4,
        4: 2,
        5: ROWS,
    }
    assert get_max_rows_per_task(uneven.read(ENROLLMENT.silver)) < 1.5 * ROWS_PER_TASK
