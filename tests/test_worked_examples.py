"""Small hand-calculated cases that catch logic errors shared by a query and its reference SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest

from termhouse.cli import QUERIES
from termhouse.tables import (
    ACADEMIC_PERIODS,
    ALL_COUNTS,
    PROGRAMS,
    SILVER_ENROLLMENT,
    SILVER_OUTCOMES,
)
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    collect_sorted_rows,
    write_snapshot,
)

YEARS = range(2018, 2025)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on (year, semester, level, counts) rows for a single two-year program."""

    def run_query(name: str, *records: tuple[int, int, int, int | dict]):
        rows = [
            dict.fromkeys(ALL_COUNTS, 0)
            | {
                "academic_year": f"{year}-{year + 1}",
                "semester": semester,
                "program_code": "AB",
                "year_level": level,
            }
            | (counts if isinstance(counts, dict) else {"total_enrolled": counts})
            for year, semester, level, counts in records
        ]
        periods = [
            (10 * y + s, f"{y}-{y + 1}", s, y, y + 1, "", False, BASE_TIME)
            for y in YEARS
            for s in (1, 2, 3)
        ]
        programs = [(1, "AB", "Arts", "Letters", None, 2, True, BASE_TIME, BASE_TIME)]
        tables = {
            SILVER_ENROLLMENT: rows,
            SILVER_OUTCOMES: rows,
            ACADEMIC_PERIODS: periods,
            PROGRAMS: programs,
        }
        return QUERIES[name](spark, write_snapshot(tmp_path, tables))

    return run_query


def test_cohort_survival_tracks_year_levels_until_program_ends(query):
    records = [
        (2020, 1, 1, 30),
        (2020, 2, 1, 15),
        (2020, 3, 1, 2),
        (2021, 1, 2, 14),
        (2021, 2, 1, 9),
        (2022, 1, 3, 5),
    ]
    assert collect_sorted_rows(query("cohort_survival", *records)) == [
        ("AB", 2020, 1, 30, 30, Decimal("100.00"), False, 3),
        ("AB", 2020, 2, 30, 15, Decimal("50.00"), False, 3),
        ("AB", 2020, 3, 30, 14, Decimal("46.67"), True, 3),
        ("AB", 2020, 4, 30, 0, Decimal("0.00"), True, 3),
    ]


def test_headcount_reconciliation_includes_summer_outflows_between_years(query):
    spring = {
        "total_enrolled": 100,
        "graduates": 20,
        "dropouts": 5,
        "shifters_out": 3,
        "shifters_in": 1,
    }
    summer = {"total_enrolled": 12, "graduates": 4, "new_students": 50}
    autumn = {
        "total_enrolled": 90,
        "new_students": 25,
        "transferees": 2,
        "returnees": 1,
    }
    result = query(
        "headcount_reconciliation",
        (2020, 2, 1, spring),
        (2020, 3, 1, summer),
        (2021, 1, 1, autumn),
    )
    assert collect_sorted_rows(result) == [("AB", 2021, 1, 100, 31, 28, 97, 90, -7)]


def test_cohort_projection_uses_progression_ratio_from_consecutive_years(query):
    result = query(
        "cohort_projection",
        (2018, 1, 1, 999),
        (2020, 1, 1, 100),
        (2021, 1, 1, 50),
        (2021, 1, 2, 80),
    )
    expected = [
        (horizon, level, 2021 + horizon, enrolled)
        for horizon in (1, 2, 3, 4)
        for level, enrolled in ((1, 50.0), (2, 40.0))
    ]
    assert_same_rows(
        collect_sorted_rows(
            result.filter("projected_enrolled != 0").drop("program_code")
        ),
        expected,
    )


def test_backtest_scores_three_methods_on_fourth_year(query):
    result = query(
        "forecast_backtest",
        *((2019 + n, 1, 1, enrolled) for n, enrolled in enumerate((10, 20, 60, 50))),
    )
    assert collect_sorted_rows(result) == [
        ("Letters", "drift", 1, 35.0, 35.0, 0.7),
        ("Letters", "last_year", 1, 10.0, 10.0, 0.2),
        ("Letters", "moving_average", 1, 20.0, 20.0, 0.4),
    ]


def test_tenfold_data_entry_error_is_only_outlier(query):
    result = query(
        "enrollment_outliers",
        *(
            (2018 + n, 1, 1, enrolled)
            for n, enrolled in enumerate((40, 42, 44, 46, 480, 50))
        ),
    )
    assert collect_sorted_rows(result) == [("AB", 1, 1, 2022, 480, 45.0, 4.0, 108.75)]
