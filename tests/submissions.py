"""Builders for synthetic test submissions: sheet rows, inboxes, CSV exports and workbook files."""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from termhouse.operators.sheets import Inbox
from termhouse.tables import SHEET_ROWS, WORKBOOKS
from termhouse.template import HEADERS, SHEETS, Sheet
from tests.support import BASE_TIME, frame

DEFAULT_ROW = {
    "academic_year": "AY 2023-2024",
    "semester": "1st Semester",
    "college_department": "Science",
    "program_course": "BS CS",
    "major": "",
    "year_level": "Freshman",
    "gender": "F",
}


def build_sheet_rows(sheet: Sheet, *rows: Mapping[str, str]) -> list[list[str]]:
    """Return a header followed by data rows. Each input row specifies only its overrides of the default values."""
    data_rows = [
        [{**DEFAULT_ROW, **row}.get(column, "1") for column in sheet.columns]
        for row in rows
    ]
    return [[HEADERS[column] for column in sheet.columns], *data_rows]


def build_inbox(
    spark: SparkSession, rows_by_file: Mapping[str, list[Mapping[str, str]]]
) -> Inbox:
    """Build an inbox of workbooks with the given rows on both sheets."""
    headers = [(sheet.name, build_sheet_rows(sheet)[0]) for sheet in SHEETS]
    rows = [
        (name, sheet.name, row_no, cells)
        for name, file_rows in rows_by_file.items()
        for sheet in SHEETS
        for row_no, cells in enumerate(build_sheet_rows(sheet, *file_rows)[1:], 2)
    ]
    return Inbox(
        frame(spark, WORKBOOKS, [(name, BASE_TIME, headers) for name in rows_by_file]),
        frame(spark, SHEET_ROWS, rows),
    )


def write_csv_export(
    folder: Path, sheet: Sheet, stem: str, rows: list[list[str]]
) -> None:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    (folder / sheet.folder).mkdir(parents=True, exist_ok=True)
    (folder / sheet.folder / f"{stem}.csv").write_bytes(buffer.getvalue().encode())


def write_xlsx(
    path: Path, sheets: Mapping[str, str], extra_parts: Mapping[str, str] | None = None
) -> None:
    """Write an XLSX file from each sheet's row XML and any extra XML parts, such as ``sharedStrings``."""
    namespaces = 'xmlns="urn:test:sheet" xmlns:r="urn:test:links"'
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Target="{"/xl/" * (i % 2)}s{i}.xml"/>'
        for i in range(len(sheets))
    )
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships {namespaces}>{rels_xml}</Relationships>",
        )
        for i, rows_xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/s{i}.xml",
                f"<worksheet {namespaces}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
        for name, content in (extra_parts or {}).items():
            archive.writestr(
                f"xl/{name}.xml", f"<{name} {namespaces}>{content}</{name}>"
            )


def write_workbook(path: Path, *rows: Mapping[str, str]) -> None:
    """Write a workbook with the given rows on both sheets."""

    def row_to_xml(cells: list[str]) -> str:
        return (
            "<row>"
            + "".join(f'<c t="str"><v>{cell}</v></c>' for cell in cells)
            + "</row>"
        )

    write_xlsx(
        path,
        {
            sheet.name: "".join(map(row_to_xml, build_sheet_rows(sheet, *rows)))
            for sheet in SHEETS
        },
    )
