"""Tests for physical plan structure, which determines whether a query scales to large, skewed inputs."""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from termhouse.cli import QUERIES
from termhouse.operators import bronze, gold, silver
from termhouse.operators.totals import Silver
from termhouse.plans.gold_build import sync_dimensions
from termhouse.sources.snapshot import Snapshot
from termhouse.tables import (
    BRONZE_ENROLLMENT,
    INGESTION_LOG,
    SILVER_ENROLLMENT,
    TRANSFORMATION_LOG,
)
from termhouse.template import ENROLLMENT
from tests.support import BASE_TIME, get_data_folder, create_session_with_settings

MAX_JIT_METHOD_BYTES = 8000

# Simulate a cluster where no table can be broadcast, with thresholds lowered so a few thousand rows count as skew.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def skewed_folder(odd_folder, tmp_path_factory) -> str:
    """Copy the edge-case tables and skew each large table by replicating one row many times across several files."""
    folder = tmp_path_factory.mktemp("skewed")
    id_columns = {
        "sheet_rows": "row_no",
        "bronze_enrollment": "id",
        "silver_enrollment": "id",
    }
    for path in Path(odd_folder).iterdir():
        table, table_dir = pq.read_table(path), folder / path.name
        table_dir.mkdir()
        pq.write_table(table, table_dir / "odd.parquet")
        if id_column := id_columns.get(path.stem):
            row = next(
                r
                for r in table.to_pylist()
                if not r.get("is_deleted") and all(r.get("cells", ["x"]) or [None])
            )
            for part in range(1, 5):
                copies = [{**row, id_column: 100_000 * part + n} for n in range(10_000)]
                pq.write_table(
                    pa.Table.from_pylist(copies, table.schema),
                    table_dir / f"{part}.parquet",
                )
    return str(folder)


def waiting_rows(spark, folder):
    read = Snapshot(spark, folder).read
    bronze_df = read(BRONZE_ENROLLMENT)
    return silver.filter_pending(
        bronze_df,
        silver.find_finished_batches(bronze_df, read(TRANSFORMATION_LOG), ENROLLMENT),
    )


def soft_deleted_rows(spark, folder):
    read = Snapshot(spark, folder).read
    return bronze.soft_delete(
        read(BRONZE_ENROLLMENT),
        bronze.find_abandoned_batches(read(INGESTION_LOG)),
        BASE_TIME,
    )


def kept_rows(spark, folder):
    read = Snapshot(spark, folder).read
    return silver.exclude_replaced_rows(
        read(SILVER_ENROLLMENT), silver.standardize(read(BRONZE_ENROLLMENT), ENROLLMENT)
    )


@pytest.mark.parametrize(
    "query, joins_on_hot_key",
    [
        (QUERIES["validate_workbooks"], 1),
        (QUERIES["check_duplicate_rows"], 2),
        (QUERIES["silver_integrity_audit"], 2),
        (waiting_rows, 1),
        (soft_deleted_rows, 1),
        (kept_rows, 1),
    ],
)
def test_joins_split_skewed_partitions(
    spark, skewed_folder, plan, query, joins_on_hot_key
):
    result = query(
        create_session_with_settings(spark, LARGE_TABLE_SETTINGS), skewed_folder
    )
    result.toArrow()
    assert plan(result).count("skew=true") == joins_on_hot_key


def unstored_gold(spark, folder, rolled_up: bool):
    snapshot = Snapshot(spark, folder)
    dimensions = sync_dimensions(snapshot.working_copy(), Silver.read(snapshot))
    facts_df = gold.build_fact_metrics(Silver.read(snapshot), dimensions)
    return (
        gold.build_program_performance(facts_df, dimensions) if rolled_up else facts_df
    )


PLANS = QUERIES | {
    "facts": partial(unstored_gold, rolled_up=False),
    "program_totals": partial(unstored_gold, rolled_up=True),
}


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("quality_enrollment_warnings", 0),
        ("check_required_columns", 1),
        ("enrollment_outcomes_join", 1),
        ("risk_scores", 1),
        ("facts", 1),
        ("program_totals", 2),
        ("cohort_survival", 2),
        ("cohort_projection", 2),
        ("gender_breakdown", 2),
        ("headcount_reconciliation", 2),
        ("enrollment_decline_streaks", 2),
        ("enrollment_outliers", 2),
    ],
)
def test_large_tables_are_scanned_once_with_expected_shuffle_count(
    spark, odd_folder, plan, name, shuffles
):
    plan_text = plan(PLANS[name](spark, odd_folder), "formatted")
    scans = re.findall(
        r"Location: .*/(sheet_rows|bronze_\w+|silver_\w+)\.parquet", plan_text
    )
    assert scans and len(scans) == len(set(scans))
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == shuffles
    assert not re.search("CartesianProduct|NestedLoop|Python", plan_text)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_folder, plan):
    plan_text = plan(
        QUERIES["enrollment_decline_streaks"](spark, odd_folder), "formatted"
    )
    scan = re.search(
        r"silver_enrollment\.parquet.*\nPushedFilters: (.*)\nReadSchema: (.*)",
        plan_text,
    )
    assert "EqualTo(semester,1)" in scan[1]
    assert (
        scan[2]
        == "struct<academic_year:string,semester:int,program_code:string,total_enrolled:int>"
    )


@pytest.mark.parametrize("name", ["check_count_columns", "check_academic_year_format"])
def test_examples_are_limited_before_shuffle(spark, odd_folder, plan, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(QUERIES[name](spark, odd_folder))
    )


def standardized_rows(spark, folder):
    return silver.standardize(waiting_rows(spark, folder), ENROLLMENT)


@pytest.mark.parametrize(
    "query",
    [
        *(
            PLANS[name]
            for name in (
                "validate_workbooks",
                "count_cell_conversion",
                "risk_summary",
                "program_totals",
            )
        ),
        standardized_rows,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, odd_folder, plan, query):
    result = query(
        create_session_with_settings(spark, {"spark.sql.adaptive.enabled": "false"}),
        odd_folder,
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(result, "codegen"))))
        < MAX_JIT_METHOD_BYTES
    )


def test_view_filtered_by_year_prunes_gold_partitions_and_skips_silver(spark):
    view_df = QUERIES["view_enrollment_summary"](
        spark, get_data_folder("sf0.001")
    ).filter("academic_year = '2023-2024'")
    files = [Path(file.removeprefix("file://")) for file in view_df.inputFiles()]
    assert all("gold" in file.parts for file in files)
    expected_count = view_df.count()
    # Corrupt the other years' files so the query fails if it opens them.
    other_year_files = [
        file for file in files if "year=" in str(file) and "year=2023" not in file.parts
    ]
    for file in other_year_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert other_year_files and len(view_df.collect()) == expected_count > 0
