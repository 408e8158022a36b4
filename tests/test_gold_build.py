"""Tests for full rebuilds and incremental refreshes of the stored Gold tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termhouse.operators.totals import Silver
from termhouse.plans import gold_build
from termhouse.queries import gold_sql
from termhouse.queries.gold import read_with_natural_keys
from termhouse.sources.snapshot import Snapshot
from termhouse.tables import (
    COLLEGE_SUMMARY,
    DIM_PROGRAM,
    DIM_TIME,
    FACT_METRICS,
    MEASURE_TABLES,
    PROGRAM_PERFORMANCE,
    PROGRAMS,
)
from tests.support import assert_matches_sql, frame, collect_sorted_rows


@pytest.fixture
def silver(spark, odd_folder) -> Silver:
    return Silver.read(Snapshot(spark, odd_folder))


def assert_gold_complete(warehouse, folder: str) -> None:
    assert_matches_sql(
        read_with_natural_keys(warehouse, FACT_METRICS),
        gold_sql.GOLD_FACT_METRICS,
        folder,
    )
    assert_matches_sql(
        read_with_natural_keys(warehouse, PROGRAM_PERFORMANCE),
        gold_sql.GOLD_PROGRAM_PERFORMANCE,
        folder,
    )
    assert_matches_sql(
        read_with_natural_keys(warehouse, COLLEGE_SUMMARY),
        gold_sql.GOLD_COLLEGE_SUMMARY,
        folder,
    )


def test_refresh_processes_late_arriving_rows_and_new_keys_idempotently(
    spark, warehouse, silver, odd_folder
):
    is_late = F.expr(
        "program_code = 'BSIT' AND academic_year = '2018-2019' AND year_level = 1"
    )
    transformed_at = F.when(is_late, F.expr("TIMESTAMP '2030-01-01'")).otherwise(
        F.col("transformed_at")
    )
    initial_silver = silver._replace(
        enrollment=silver.enrollment.filter(~is_late),
        periods=silver.periods.filter("year_start < 2023"),
        programs=silver.programs.filter("program_code != 'AB'"),
    )
    assert gold_build.refresh_gold(warehouse, initial_silver).status == "success"
    key_columns = {
        DIM_TIME: ("time_id", "full_label"),
        DIM_PROGRAM: ("program_id", "program_code"),
    }
    initial_keys = {
        table: set(collect_sorted_rows(warehouse.read(table), *columns))
        for table, columns in key_columns.items()
    }

    full_silver = silver._replace(
        enrollment=silver.enrollment.withColumn("transformed_at", transformed_at)
    )
    gold_build.refresh_gold(warehouse, full_silver).raise_if_failed()
    assert_gold_complete(warehouse, odd_folder)
    assert all(
        initial_keys[table] < set(collect_sorted_rows(warehouse.read(table), *columns))
        for table, columns in key_columns.items()
    )
    for table in MEASURE_TABLES:
        assert warehouse.read(table).select("refreshed_at").distinct().count() == 2
    view_df = spark.sql("SELECT * EXCEPT (refreshed_at) FROM v_program_kpis")
    assert_matches_sql(view_df, gold_sql.VIEW_PROGRAM_KPIS, odd_folder)

    parts_before_rerun = [warehouse.parts(table) for table in MEASURE_TABLES]
    gold_build.refresh_gold(warehouse, full_silver).raise_if_failed()
    assert [warehouse.parts(table) for table in MEASURE_TABLES] == parts_before_rerun


@pytest.mark.parametrize("change", ["college", "calendar"])
def test_refresh_propagates_lookup_table_changes(warehouse, silver, odd_folder, change):
    initial_silver_by_change = {
        "college": silver._replace(
            programs=silver.programs.withColumn("college", F.lit("Dissolved"))
        ),
        "calendar": silver._replace(
            periods=silver.periods.filter("academic_year != '2019-2020'")
        ),
    }
    gold_build.rebuild_gold(
        warehouse, initial_silver_by_change[change]
    ).raise_if_failed()
    gold_build.refresh_gold(warehouse, silver).raise_if_failed()
    assert_gold_complete(warehouse, odd_folder)


def test_failed_step_is_reported_and_commits_nothing(warehouse, silver):
    failing_df = silver.outcomes.withColumn(
        "dropouts", F.expr("if(id > -100, raise_error('unreadable'), 0)")
    )
    run = gold_build.rebuild_gold(warehouse, silver._replace(outcomes=failing_df))
    assert (
        run.status == "failed"
        and "unreadable" in str(run.error)
        and run.elapsed_seconds > 0
    )
    assert warehouse.version == 0 and not warehouse.parts(DIM_TIME)


def test_program_dimension_upsert_updates_only_mutable_columns(spark, warehouse):
    def build_catalogue(*programs: tuple):
        return frame(
            spark, PROGRAMS, [(0, *program, None, None) for program in programs]
        )

    initial_df = build_catalogue(
        ("A", "old", "Law", None, 4, True), ("B", "gone", "Law", "Civil", 5, True)
    )
    gold_build.sync_program_dimension(warehouse, initial_df)
    updated_df = build_catalogue(
        ("A", "new", "Arts", "Music", 2, False),
        ("C", "added", "Arts", "Dance", 3, True),
    )
    assert collect_sorted_rows(
        gold_build.sync_program_dimension(warehouse, updated_df).drop("program_id")
    ) == [
        ("A", "new", "Arts", None, 4, False, "updated"),
        ("B", "gone", "Law", "Civil", 5, True, "kept"),
        ("C", "added", "Arts", "Dance", 3, True, "inserted"),
    ]
