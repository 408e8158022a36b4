"""A small snapshot of edge-case values. All data, including the malformed text, is synthetic.

It satisfies only the warehouse's own constraints and is otherwise as dirty as possible.
"""

from __future__ import annotations

import csv
import hashlib
import io
from datetime import UTC, datetime, timedelta
from random import Random

from termhouse import tables
from termhouse.tables import Table
from termhouse.template import HEADERS, SHEETS, Sheet

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
LINE_BREAK = "\N{LINE SEPARATOR}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LONG_CODE = "BACHELOROFSCIENCEINENVIRONMENTALMANAGEMENT" * 3
INT_MAX = 2**31 - 1

CODES = [
    "BSCS",
    "BSIT",
    "BSGS",
    "AB",
    "A",
    "bscs",
    "BSÉD",
    " BSCS",
    "",
    LONG_CODE,
    "DVM🎓",
]
COLLEGES = [
    "Law",
    "law",
    " Law ",
    'Arts, "Letters"\r\nand\nMusic\r',
    "Ciências/工学=1%",
    "",
    "\\N",
    "#" + "Long " * 90,
]
PERIODS = [
    *(
        (f"{year}-{year + 1}", semester, year)
        for year in range(2015, 2024)
        for semester in (1, 2, 3)
    ),
    ("2018-2020", 1, 2018),
    ("2018-2017", 2, 2018),
    ("2021-2022", 4, 2021),
    ("1999-1900", 1, 1999),
    ("", 0, 2016),
]
PERIODS.remove(("2017-2018", 3, 2017))

# For each text column: (common spellings, edge-case spellings).
SPELLINGS = {
    "academic_year": (
        ["2021-2022", "SY 2021–22", "2022/2023", "ay2022 — 23"],
        [
            "1999-00",
            "0999-1000",
            "2021-202",
            "12021-20225",
            f"2021{WIDE_SPACE}-\x8522",
            "2021-2",
            "２０２１-２２",
            "next",
        ],
    ),
    "semester": (
        ["1", " 1ST Semester\xa0", "Sem 2", "MIDYEAR"],
        ["4", "sem  1", "1.0", f"{LINE_BREAK}summer", "SÜMMER"],
    ),
    "college_department": (["Law", " Arts\t"], ['Ciências, "x"\ny', WIDE_SPACE]),
    "program_course": (
        ["BSCS", "b.s. cs", "BS-IT", "new one"],
        [
            "BSC",
            "SBCS",
            "BSED",
            "B",
            "XY",
            "ß",
            "--",
            "BSCSXY",
            LONG_CODE[1:],
            LONG_CODE[:40] + "XX" + LONG_CODE[42:],
        ],
    ),
    "major": (["", "Data"], [" Data ", "data", "Δ" * 400, "a\r\nb"]),
    "year_level": (
        ["1", "Freshman", "YEAR 5"],
        ["6th year", "7", "0", "senior\n", "first"],
    ),
    "gender": (["M", "female"], ["Other ", "n/a", "Na", "x", "not specified"]),
}
EMPTY_CELLS = [None, "", " ", "\xa0", "N/A", "null", "#N/A N/A", "nan"]
EDGE_CASE_NUMBERS = [
    "1,200",
    "12.9",
    " 7 ",
    "+3",
    "1e2",
    ".5",
    "5.",
    "-0",
    "0000000012",
    "2147483647.9",
    "-1e-999",
    "1,,2",
]
OVERFLOW_NUMBERS = ["inf", "+Infinity", "3000000000", "2147483648", "1E999", "9" * 400]
INVALID_NUMBERS = [
    "1d",
    "2f",
    "1 200",
    "1_000",
    " N/A ",
    "-3.7",
    "-0.4",
    "-inf",
    "-2147483648.5",
    "-2147483649",
    ",",
    "NAN",
    "0x1p3",
]


class EdgeCaseTableBuilder:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice
        self.batches = [f"batch-{index}" for index in range(14)]

    def build(self) -> dict[Table, list[dict]]:
        workbooks, sheet_rows = self.workbooks()
        exports = self.exports()
        return {
            tables.WORKBOOKS: workbooks,
            tables.SHEET_ROWS: sheet_rows,
            tables.EXPORT_FILES: exports,
            tables.INGESTION_LOG: self.numbered(
                self.ingestion_entry(workbooks, exports) for _ in range(60)
            ),
            tables.TRANSFORMATION_LOG: self.numbered(
                self.transformation_entry() for _ in range(45)
            ),
            tables.ACADEMIC_PERIODS: [
                self.period(3 * index, *period) for index, period in enumerate(PERIODS)
            ],
            tables.PROGRAMS: [
                self.program(index - 2, code) for index, code in enumerate(CODES)
            ],
            tables.COHORT_CENSUS: [self.census_row() for _ in range(300)] * 2,
            **{
                sheet.bronze: self.numbered(self.bronze_row(sheet) for _ in range(700))
                for sheet in SHEETS
            },
            **{
                sheet.silver: self.numbered(self.silver_row(sheet) for _ in range(1500))
                for sheet in SHEETS
            },
        }

    def rarely(self, probability: float = 0.1) -> bool:
        return self.random.random() < probability

    def numbered(self, rows) -> list[dict]:
        rows = list(rows)
        return [
            {**row, "id": id_}
            for row, id_ in zip(
                rows, self.random.sample(range(-50, 10 * len(rows)), len(rows))
            )
        ]

    def instant(self) -> datetime:
        day = self.pick(
            [datetime(2020, 1, 1, tzinfo=UTC), datetime(2023, 1, 1, tzinfo=UTC)]
        )
        return day + timedelta(
            hours=self.pick([0, 0, 3, 24]), microseconds=self.pick([-1, 0, 0, 1])
        )

    def count(self) -> int:
        return INT_MAX if self.rarely(0.01) else self.pick([0, 0, 1, 3, 8, 32, 97, 800])

    def spelling(self, column: str, edge_case_rate: float) -> str | None:
        common, edge_cases = SPELLINGS[column]
        return self.pick(
            edge_cases + EMPTY_CELLS if self.rarely(edge_case_rate) else common
        )

    def sheet(self, sheet: Sheet) -> tuple[list, list[list]]:
        columns = [
            *sheet.columns,
            *self.pick([[], [], ["Remarks"], [None, " "], ["gender", "gender "]]),
        ]
        self.random.shuffle(columns)
        if self.rarely(0.04):
            columns.pop()
        header = [
            (
                self.pick(["{}", "{}", "\xa0{}\t"]).format(HEADERS[c])
                if c in HEADERS
                else c
            )
            for c in columns
        ]
        numbers = self.pick(
            [EDGE_CASE_NUMBERS + EMPTY_CELLS] * 6
            + [OVERFLOW_NUMBERS] * 3
            + [INVALID_NUMBERS]
        )
        edge_case_rate = self.pick([0, 0.05, 0.3])
        empty_column = self.pick(columns) if self.rarely() else ""

        def generate_cell(column: str | None) -> str | None:
            if column == empty_column:
                return self.pick(EMPTY_CELLS)
            if column in SPELLINGS:
                return self.spelling(column, edge_case_rate)
            return (
                self.pick(numbers) if self.rarely(0.15) else str(self.pick([0, 2, 40]))
            )

        rows = []
        for _ in range(0 if self.rarely(0.04) else self.pick([1, 2, 5, 10, 30])):
            row = [generate_cell(column) for column in columns]
            malformed_rows = [
                row[:4],
                [*row, "surplus"],
                [],
                [None, "NA"],
                [" "],
                [""] * 20 + ["x"],
            ]
            rows.append(self.pick(malformed_rows) if self.rarely() else row)
            if self.rarely():
                rows.append(
                    [text or "NULL" for text in rows[-1]] + self.pick([[], [None, ""]])
                )
        return header, rows

    def workbooks(self) -> tuple[list[dict], list[dict]]:
        workbooks, sheet_rows = [], []
        for number in range(60):
            suffix = (
                self.pick([".XLSX", ".xls", ".xlsx.bak", ".xlsx\n"])
                if self.rarely()
                else ".xlsx"
            )
            file_name = f"{self.pick(['a', 'B', 'í ', '_', '🎓', 'ｚ', 'it\'s:50%+'])}{number}{suffix}"
            sheet_headers = []
            for sheet in SHEETS:
                sheet_name = sheet.name.lower() if self.rarely(0.04) else sheet.name
                header, rows = self.sheet(sheet)
                sheet_headers.append(
                    {
                        "sheet_name": sheet_name,
                        "header_cells": None if self.rarely(0.03) else header,
                    }
                )
                sheet_rows += [
                    {
                        "source_file": file_name,
                        "sheet_name": sheet_name,
                        "row_no": 2 + 3 * index,
                        "cells": cells,
                    }
                    for index, cells in enumerate(rows)
                ]
            uploaded_at = datetime(2026, 9, self.pick([14, 15, 16]), tzinfo=UTC)
            sheets = (
                self.pick([None, [], sheet_headers[:1]])
                if self.rarely()
                else sheet_headers
            )
            workbooks.append(
                {"source_file": file_name, "uploaded_at": uploaded_at, "sheets": sheets}
            )
        self.random.shuffle(sheet_rows)
        return workbooks, sheet_rows

    def csv_text(self, sheet: Sheet) -> str:
        header, rows = self.sheet(sheet)
        buffer = io.StringIO()
        line_ending = self.pick(["\n", "\r\n"])
        quoting = csv.QUOTE_ALL if self.rarely() else csv.QUOTE_MINIMAL
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            [header, *rows]
        )
        return self.pick(["", BYTE_ORDER_MARK]) + buffer.getvalue().removesuffix(
            self.pick(["", line_ending])
        )

    def exports(self) -> list[dict]:
        all_columns_csv = (
            ",".join(HEADERS.values()) + "\n2021-22,1,Law,AB,,1,F" + ",1" * 10
        )
        csv_by_path = {
            "other/x.csv": "",
            "enrollment_flow/old/y.csv": all_columns_csv,
            "enrollment_flow/z.CSV": "a",
        }
        for sheet in SHEETS:
            csv_by_path[f"{sheet.folder}/both.csv"] = all_columns_csv
            for number in range(30):
                text = "" if self.rarely(0.08) else self.csv_text(sheet)
                stem = (
                    f"{['a', 'é ', '_', '[x]*{y}', '50%+:', '.'][number % 6]}{number}"
                )
                for name in [stem, f"{stem} (1)"][: 1 + (number % 4 == 0)]:
                    if not self.rarely(0.05):
                        csv_by_path[f"{sheet.folder}/{name}.csv"] = text
        return [
            {"file_path": path, "delivered_at": self.instant(), "csv_text": text}
            for path, text in csv_by_path.items()
        ]

    def attempt(self) -> dict:
        return {
            "status": self.pick(["success", "partial", "failed", "pending"]),
            "error_message": self.pick([None, "timed out"]),
            "started_at": self.instant(),
            "completed_at": None if self.rarely(0.2) else self.instant(),
            "rows_inserted": self.count(),
        }

    def ingestion_entry(self, workbooks: list[dict], exports: list[dict]) -> dict:
        export = self.pick(exports)
        text_to_hash = self.pick([export, self.pick(exports)])["csv_text"]
        return {
            **self.attempt(),
            **(
                {"batch_id": self.batches[1], "status": "failed"}
                if self.rarely()
                else {"batch_id": self.pick(self.batches[2:])}
            ),
            "source_file": self.pick(
                [export["file_path"], self.pick(workbooks)["source_file"]]
            ),
            "target_table": self.pick(SHEETS).bronze.name,
            "rows_rejected": self.count(),
            "file_hash": (
                hashlib.sha256(text_to_hash.encode()).hexdigest()
                if self.rarely(0.5)
                else None
            ),
        }

    def transformation_entry(self) -> dict:
        return {
            **self.attempt(),
            "bronze_batch_id": self.pick(self.batches),
            "target_table": self.pick(SHEETS).silver.name,
            **dict.fromkeys(("rows_processed", "rows_updated", "rows_skipped"), 0),
        }

    def period(self, id_: int, academic_year: str, semester: int, year: int) -> dict:
        values = (
            id_,
            academic_year,
            semester,
            year,
            year + 1,
            "a term",
            self.rarely(),
            self.instant(),
        )
        return dict(zip(tables.ACADEMIC_PERIODS.columns, values))

    def program(self, id_: int, code: str) -> dict:
        college = COLLEGES[id_ % len(COLLEGES)]
        name = self.pick(COLLEGES)
        details = (
            self.pick([None, "", "Maths"]),
            self.pick([0, 2, 4, 4, 5, 7]),
            not self.rarely(0.2),
        )
        return dict(
            zip(
                tables.PROGRAMS.columns,
                (id_, code, name, college, *details, self.instant(), self.instant()),
            )
        )

    def census_row(self) -> dict:
        years = (self.pick(range(2016, 2021)), self.pick(range(2017, 2022)))
        values = (
            self.pick([*CODES[:5], "NOPE"]),
            "Data",
            *years,
            self.pick(range(8)),
            self.count() - 1,
            self.count(),
        )
        return {
            column: None if self.rarely() else value
            for column, value in zip(tables.COHORT_CENSUS.columns, values)
        }

    def bronze_row(self, sheet: Sheet) -> dict:
        return {
            "source_file": self.pick(["a.xlsx", "b.xlsx", "A.xlsx"]),
            "ingested_at": self.instant(),
            "batch_id": self.pick(self.batches),
            **{column: self.spelling(column, 0.12) for column in SPELLINGS},
            **{
                count_column: (
                    self.pick([None, None, -1, -(2**31)])
                    if self.rarely(0.04)
                    else self.count()
                )
                for count_column in sheet.counts
            },
            "is_deleted": self.rarely(),
            "deleted_at": self.pick(
                [None, self.instant(), datetime(2026, 10, 1, tzinfo=UTC)]
            ),
        }

    def silver_row(self, sheet: Sheet) -> dict:
        year, semester, _ = self.pick(
            [*PERIODS, ("2015-16", 1, 0), ("2017-2018", 3, 0), ("2020-2021\n", 1, 0)]
        )
        return {
            "period_id": 3 * self.pick(range(len(PERIODS))),
            "program_id": self.pick(range(len(CODES))) - 2,
            "academic_year": year,
            "semester": semester,
            "college": self.pick(COLLEGES),
            "program_code": (
                "BSCS" if self.rarely(0.35) else self.pick([*CODES, "NOPE"])
            ),
            "major": self.pick([None, "", " ", "Data", "Data "]),
            "year_level": self.pick([1, 1, 2, 3, 4, 5, 6]),
            "gender": self.pick([None, "Male", "Female", "Other", "Not Specified"]),
            **{count_column: self.count() for count_column in sheet.counts},
            "bronze_batch_id": self.pick(self.batches),
            "transformed_at": self.instant(),
        }
