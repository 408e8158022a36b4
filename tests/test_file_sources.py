"""File round-trip tests for CSV exports, workbooks and college reports. All data is synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import re
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from termhouse.sources import reports
from termhouse.sources.folder import Folder, entries
from tests.odd_tables import BYTE_ORDER_MARK, COLLEGES
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    frame,
    collect_sorted_rows,
    create_session_with_settings,
)


def strip_trailing_empty_cells(cells: list[str]) -> list[str]:
    while cells and not cells[-1]:
        cells = cells[:-1]
    return cells


def test_lists_large_folder_in_constant_memory(tmp_path):
    for index in range(5000):
        (tmp_path / f"_{index:0100}: .csv").touch()
    tracemalloc.start()
    file_count = sum(1 for _ in entries(LocalFileSystem(), str(tmp_path)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert file_count == 5000 and peak_bytes < 50_000


def test_manifests_can_replace_directory_listing(spark, tmp_path):
    folder = Folder(spark, str(tmp_path), announced_only=True)
    (tmp_path / "unannounced.xlsx").touch()
    assert folder.files().isEmpty()
    names = ["_a: b.xlsx", "_a: b.xlsx", "done/c.xlsx", "../outside.xlsx"]
    folder.announce(
        frame(
            spark,
            "source_file string, delivered_at timestamp",
            [(name, BASE_TIME) for name in names],
        )
    )
    assert collect_sorted_rows(folder.files()) == [("_a: b.xlsx", BASE_TIME)]


def test_reports_preserve_names_in_one_file_per_college_and_replace_previous_versions(
    spark, tmp_path
):
    rows = [
        (college, "AB", COLLEGES[index - 1], "2023-2024", 1, 2**40, 0, 1)
        for index, college in enumerate(COLLEGES)
    ]
    names = [
        "a\0b",
        "\0",
        BYTE_ORDER_MARK + "b",
        'q"\\,\r',
        '""',
        "x" * 50_000,
        "\t",
        "null",
    ]
    rows += [
        ("Huge", f"P{n}", names[n % len(names)], "2023-2024", 1, 1, 1, 1)
        for n in range(200)
    ]
    report_df = frame(
        spark,
        ", ".join(
            f"{column} {dtype}" for column, dtype in reports.REPORT_COLUMNS.items()
        ),
        rows,
    )
    version_dir = reports.write_college_reports(report_df, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(reports.read_college_reports(spark, str(tmp_path))), rows
    )

    files_per_college = {}
    for partition_dir in Path(version_dir).glob("report=*"):
        files = list(partition_dir.glob("*.csv"))
        buffers = [
            io.StringIO(file.read_bytes().decode(), newline="") for file in files
        ]
        (college,) = {
            row["college"] for buffer in buffers for row in csv.DictReader(buffer)
        }
        files_per_college[college] = len(files)
    assert files_per_college == dict.fromkeys([*COLLEGES, "Huge"], 1)

    reports.write_college_reports(report_df.filter("college = 'Law'"), str(tmp_path))
    assert (
        collect_sorted_rows(reports.read_college_reports(spark, str(tmp_path)))
        == rows[:1]
    )
