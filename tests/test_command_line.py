"""End-to-end CLI tests, from workbook ingestion to SQL queries."""

from __future__ import annotations

import shutil
from uuid import uuid4

import pytest

from termhouse.cli import main
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import INGESTION_LOG, PROGRAMS
from tests.layers import append_bronze_batch
from tests.submissions import write_workbook
from tests.support import BASE_TIME, collect_sorted_rows, write_snapshot


@pytest.fixture
def command(spark, tmp_path):
    def run_command(*args):
        output_path = str(tmp_path / uuid4().hex)
        assert main([*map(str, args), "--output", output_path], spark) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_upload_correct_and_withdraw(spark, command, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    write_snapshot(
        tmp_path,
        {
            PROGRAMS: [
                (
                    1,
                    "BSCS",
                    "Computer Science",
                    "Computing",
                    None,
                    4,
                    True,
                    BASE_TIME,
                    BASE_TIME,
                )
            ]
        },
    )
    enrollment_sql = (
        "SELECT college, program_name, total_enrolled FROM v_enrollment_summary"
    )

    write_workbook(uploads_dir / "report.xlsx", {"total_enrolled": "40"})
    write_workbook(uploads_dir / "invalid [1].xlsx", {"graduates": "many"})
    assert (
        main(["validate", str(uploads_dir), "--file", "invalid [1].xlsx"], spark) == 1
    )
    assert collect_sorted_rows(
        command("validate", uploads_dir).filter("errors != ''"), "source_file", "errors"
    ) == [("invalid [1].xlsx", "not_numeric")]
    command(
        "run",
        warehouse_dir,
        "--uploads",
        uploads_dir,
        "--catalogue",
        tmp_path / "programs.parquet",
        "--label",
        "first",
    )

    write_workbook(
        uploads_dir / "a correction.xlsx",
        {"total_enrolled": "400"},
        {"program_course": "AB", "total_enrolled": "7"},
    )
    command(
        "run", warehouse_dir, "--uploads", uploads_dir, "--triggered-by", "schedule"
    )
    assert collect_sorted_rows(command("sql", warehouse_dir, enrollment_sql)) == [
        ("Computing", "Computer Science", 400),
        ("Science", "AB", 7),
    ]
    runs_df = (
        command("runs", warehouse_dir)
        .filter("completed_at > started_at")
        .drop("started_at", "completed_at")
    )
    assert collect_sorted_rows(runs_df) == [
        (1, "first", "manual", "success", None, 2, 2, 3),
        (2, None, "schedule", "success", None, 6, 4, 6),
    ]
    assert dict(
        collect_sorted_rows(
            command("files", warehouse_dir), "source_file", "total_rows"
        )
    ) == {
        "a correction.xlsx": 4,
        "invalid [1].xlsx": 0,
        "report.xlsx": 2,
    }

    [(batch_id, source_file)] = collect_sorted_rows(
        command("query", warehouse_dir, "silver_batch_lineage"),
        "bronze_batch_id",
        "source_file",
    )
    assert source_file == "a correction.xlsx"
    command("withdraw", warehouse_dir, batch_id)
    assert collect_sorted_rows(command("sql", warehouse_dir, enrollment_sql)) == [
        ("Computing", "Computer Science", 40)
    ]
    assert collect_sorted_rows(
        command("report", warehouse_dir, tmp_path / "reports")
    ) == [("Computing", 1, 1, 40, 1, 1)]


def test_duplicate_upload_does_not_revert_correction_and_catalogue_updates_names(
    spark, command, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    uploads_dir = tmp_path / "uploads"
    (uploads_dir / "done").mkdir(parents=True)
    enrollment_sql = "SELECT college, program_name, total_enrolled FROM v_program_kpis"
    write_workbook(uploads_dir / "_a.xlsx", {"total_enrolled": "400"})
    write_workbook(uploads_dir / "b 10:30.xlsx", {"total_enrolled": "40"})
    command("run", warehouse_dir, "--uploads", uploads_dir, "--file", "_a.xlsx")
    assert collect_sorted_rows(command("sql", warehouse_dir, enrollment_sql)) == [
        ("Science", "BS CS", 400)
    ]

    shutil.copy(uploads_dir / "_a.xlsx", uploads_dir / "renamed.xlsx")
    write_workbook(uploads_dir / "done" / "c.xlsx", {"total_enrolled": "4000"})
    command("run", warehouse_dir, "--uploads", uploads_dir)
    program_ids = collect_sorted_rows(
        Warehouse(spark, str(warehouse_dir)).read(PROGRAMS), "id"
    )

    write_snapshot(
        tmp_path,
        {
            PROGRAMS: [
                (
                    77,
                    "BSCS",
                    "Computer Science",
                    "Computing",
                    None,
                    4,
                    True,
                    BASE_TIME,
                    BASE_TIME,
                )
            ]
        },
    )
    command("gold", warehouse_dir, "--catalogue", tmp_path / "programs.parquet")
    assert collect_sorted_rows(command("sql", warehouse_dir, enrollment_sql)) == [
        ("Computing", "Computer Science", 40)
    ]
    assert (
        collect_sorted_rows(Warehouse(spark, str(warehouse_dir)).read(PROGRAMS), "id")
        == program_ids
    )


def test_published_views_reflect_aliases_and_row_withdrawals(
    spark, command, warehouse, tmp_path
):
    append_bronze_batch(
        warehouse,
        1,
        {"id": 1, "total_enrolled": 40},
        {"id": 2, "program_course": "BS SC", "total_enrolled": 41},
    )
    command("run", warehouse.root)
    assert ("cli_gold.v_program_kpis",) in collect_sorted_rows(
        command("publish", warehouse.root, "cli_gold")
    )
    (tmp_path / "aliases.csv").write_text("alias_code,target_code\nBSSC,BSCS\nAB,BA\n")
    assert collect_sorted_rows(
        command("aliases", warehouse.root, tmp_path / "aliases.csv"),
        "alias_code",
        "refusal",
    ) == [
        ("AB", "unknown_program"),
        ("BSSC", None),
    ]
    (tmp_path / "rows.csv").write_text("target_table,id\nbronze.enrollment_flow,2\n")
    command("withdraw", warehouse.root, "--rows", tmp_path / "rows.csv")
    changes_df = command("changes", warehouse.root)
    assert collect_sorted_rows(changes_df, "bronze_batch_id", "enrolled_change") == [
        (None, -40),
        ("b1", -1),
    ]
    view_df = spark.newSession().table("cli_gold.v_program_kpis")
    assert collect_sorted_rows(view_df, "program_code", "total_enrolled") == [
        ("BSCS", 40)
    ]
