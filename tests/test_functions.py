"""Tests for the business rules, using selected edge cases and exact rational arithmetic as a reference."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from termhouse.functions import (
    cells,
    periods,
    rates,
    risk,
    row_warnings,
    spellings,
    standing,
)
from termhouse.functions.text import quoted, trimmed_or_null
from termhouse.operators.silver import with_period
from termhouse.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tests.support import frame


def values(spark, schema: str, rows, column: Column) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in frame(spark, schema, rows).select(column).collect()]


def check(spark, schema: str, column: Column, cases: dict) -> None:
    assert dict(zip(cases, values(spark, schema, cases, column))) == cases


def round_half_away_from_zero(number: Fraction, scale: int) -> Decimal:
    magnitude = math.floor(abs(number) * 10**scale + Fraction(1, 2))
    return Decimal(-magnitude if number < 0 else magnitude).scaleb(-scale)


def test_trim_removes_only_unicode_whitespace(spark):
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    cases = {
        "\t a b\xa0\r\n": "a b",
        "\N{IDEOGRAPHIC SPACE}é\x85": "é",
        zero_width_space: zero_width_space,
        " ": None,
        None: None,
    }
    check(spark, "text string", trimmed_or_null("text"), cases)


def test_quoted_text_round_trips_through_sql_parser(spark):
    text = 'it\'s \\ a \\d "test"\n'
    assert spark.range(1).select(F.expr(quoted(text))).first()[0] == text


def test_normalizes_academic_years(spark):
    cases = {
        **dict.fromkeys(
            [
                "2023-2024",
                "AY 2023-2024",
                "sy 2023–24",
                "2023/2024",
                "2023\xa0—\t24 (final)",
            ],
            "2023-2024",
        ),
        "2023-2025": "2023-2025",
        "1999-00": "1999-1900",
        "2021-202": "2021-202",
        **dict.fromkeys(["2023", "2022 to 2023", "２０２３-２４", " ", None]),
    }
    parsed_df = with_period(
        frame(
            spark,
            "academic_year string, semester string",
            [(text, "1") for text in cases],
        )
    )
    assert [row.academic_year for row in parsed_df.collect()] == list(cases.values())


def test_normalizes_categorical_values(spark):
    check(
        spark,
        "text string",
        spellings.semester("text"),
        {" 1ST Semester ": 1, "Sem 2": 2, "midyear": 3, "4th": None},
    )
    check(
        spark,
        "text string",
        spellings.year_level("text"),
        {"Freshman": 1, "year 5": 5, "7": None, None: None},
    )
    unspecified = dict.fromkeys(["n/a", "", "xyz", None], "Not Specified")
    check(
        spark,
        "text string",
        spellings.gender("text"),
        {"M": "Male", "female": "Female", "Other": "Other", **unspecified},
    )
    check(
        spark,
        "text string",
        spellings.program_code("text"),
        {"b.s. cs_1": "BSCS1", "ßé": None, "--": None, None: None},
    )


def test_parses_numeric_cells(spark):
    cases = {
        "1,200": 1200,
        "12.9": 12.9,
        "-3.7": -3.7,
        " 7 ": 7,
        "1e2": 100,
        "-INF": -math.inf,
        " ": None,
        None: None,
    }
    check(spark, "cell string", cells.parse_number("cell"), cases)
    invalid_numbers = [
        "1d",
        "2f",
        "1 200",
        "1_000",
        "0x10",
        "NAN",
        ",",
        "12\n3",
        "1" * 100_000 + "x",
    ]
    assert all(
        map(
            math.isnan,
            values(spark, "cell string", invalid_numbers, cells.parse_number("cell")),
        )
    )


def test_integer_range_is_checked_after_truncation(spark):
    cases = {
        2147483647.9: False,
        2147483648.0: True,
        -2147483648.9: False,
        -2147483649.0: True,
        math.inf: True,
    }
    check(
        spark,
        "number double",
        cells.is_out_of_range("number"),
        {**cases, math.nan: False, None: False},
    )


def test_fingerprints_match_only_for_rows_equal_after_null_normalization(spark):
    equivalent_rows = [
        ["a", None, "b"],
        ["a", "N/A", "b", ""],
        ["a", "", "b", None, "null"],
    ]
    distinct_rows = [
        ["a", "b"],
        ["ab"],
        ["a", " ", "b"],
        ["A", None, "b"],
        [None, "a", "b"],
        ["a", None, "bÿ"],
    ]
    fingerprints = [
        bytes(value)
        for value in values(
            spark,
            "row array<string>",
            equivalent_rows + distinct_rows,
            cells.row_fingerprint("row"),
        )
    ]
    assert len(set(fingerprints[: len(equivalent_rows)])) == 1
    assert len(set(fingerprints)) == 1 + len(distinct_rows)


def test_period_arithmetic(spark):
    check(
        spark,
        "key int",
        periods.previous_sort_key("key"),
        {20231: 20223, 20232: 20231, 20233: 20232, None: None},
    )
    check(
        spark,
        "key int",
        F.array(periods.year_of("key"), periods.semester_of("key")),
        {20232: [2023, 2], -7: [-1, 3]},
    )
    keys_between = periods.sort_keys_between("a", "b")
    check(
        spark,
        "a int, b int",
        keys_between,
        {(20222, 20232): [20223, 20231], (20223, 20231): []},
    )
    labels = {
        ("2023-2024", 3): "AY 2023-2024 Summer",
        ("x", 4): "AY x Semester 4",
        ("x", None): None,
    }
    check(spark, "academic_year string, semester int", periods.period_label(), labels)
    invalid_years = dict.fromkeys(["2023-2025", "2023-24", "2023-2024\n", None], False)
    check(
        spark,
        "academic_year string",
        periods.is_valid_academic_year(),
        {"2023-2024": True, **invalid_years},
    )


def test_rate_edge_cases(spark):
    schema = "a bigint, b bigint"
    check(
        spark,
        schema,
        rates.acceptance_rate("a", "b"),
        {(97, 800): Decimal("12.13"), (12, 10): 120, (0, 0): None},
    )
    check(
        spark,
        schema,
        rates.dropout_rate("a", "b"),
        {(12, 10): 100, (1, 32): Decimal("3.13"), (None, 5): None},
    )
    check(
        spark,
        schema,
        rates.retention_rate("a", "b"),
        {(12, 10): 0, (0, 3): 100, (1, 0): None, (None, 5): None},
    )
    check(
        spark,
        schema,
        rates.change_percent("a", "b"),
        {(703, 800): Decimal("-12.13"), (5, 0): None, (5, None): None},
    )


def test_percentages_are_exact_for_all_signs_and_products_exceeding_64_bits(spark):
    rng = Random(5)
    pairs = [(97 * 10**15 + offset, 800 * 10**15) for offset in (-1, 0, 1)]
    pairs += [
        (rng.randrange(10**digits), rng.randrange(10 ** (digits - 1), 10**digits))
        for digits in range(1, 19)
    ]
    pairs += [
        (num_sign * num, den_sign * den)
        for num, den in pairs
        for num_sign, den_sign in ((-1, 1), (1, -1), (-1, -1))
    ]
    expected = {
        (num, den): round_half_away_from_zero(Fraction(100 * num, den), 2)
        for num, den in pairs
    }
    check(spark, "a bigint, b bigint", rates.percent("a", "b"), expected)


def test_mean_rate_avoids_double_rounding(spark):
    below_midpoint_df = spark.range(100_001).selectExpr(
        "CAST(if(id < 50000, 0.01, 0) AS decimal(18,2)) AS rate"
    )
    assert below_midpoint_df.agg(rates.mean_rate("rate")).first()[0] == 0


def test_success_rate(spark):
    schema = ", ".join(
        f"{rate}_rate decimal(18,2)" for rate in ("graduation", "retention", "dropout")
    )
    cases = {
        (Decimal("10.01"), 90, 10): Decimal("45.01"),
        (0, 10, 90): 0,
        (None, 90, 10): None,
    }
    check(spark, schema, rates.success_rate(), cases)


def test_statuses(spark):
    schema = ", ".join(
        f"{name} int"
        for name in (
            "year_level",
            "total_enrolled",
            *standing.COUNTED_STATUSES.values(),
        )
    )
    cases = {
        (1, 9, 0, 0, 0, 0, 0): "Active",
        (1, 0, 0, 0, 0, 0, 0): "",
        (5, 9, 0, 0, 0, 0, 0): "Super Senior",
        (
            6,
            9,
            1,
            1,
            1,
            1,
            1,
        ): "Graduate,Dropout,Shifter Out,Shifter In,Returnee,Super Senior",
    }
    check(spark, schema, standing.statuses(), cases)
    check(
        spark,
        schema,
        standing.statuses(Thresholds(super_senior_level=6)),
        {(5, 9, 0, 0, 0, 0, 0): "Active"},
    )


def test_progression(spark):
    check(
        spark,
        "years int",
        standing.expected_level("years"),
        {-1: 1, 3: 3, 9: 4, None: None},
    )
    check(
        spark,
        "level int, years int",
        standing.level_gap("level", "years"),
        {(6, 9): 2, (1, -1): 2, (1, 3): -2},
    )
    check(
        spark,
        "level int, years int",
        standing.is_irregular("level", "years"),
        {(5, 5): False, (4, 5): True},
    )
    remaining = standing.semesters_remaining()
    check(
        spark,
        "year_level int, duration_years int, semester int",
        remaining,
        {(1, 4, 1): 8, (4, 4, 2): 1, (6, 4, 1): 0},
    )


@pytest.mark.parametrize(
    "limits",
    [
        DEFAULT_THRESHOLDS,
        Thresholds(
            max_program_years=4,
            dropout_weight=0.625,
            shifter_weight=0.3333,
            low_risk_max=0.1,
        ),
    ],
)
def test_risk_scores_match_exact_arithmetic(spark, limits):
    rng = Random(3)
    rows = [(1, 4, 0, 4), (1, 8, 5, 8), (6, 1, 1, 0), (6, 10**15, 10**15, 10**15 - 1)]
    rows += [
        (rng.randint(1, 6), rng.randint(1, 64), rng.randint(0, 70), rng.randint(0, 70))
        for _ in range(3000)
    ]
    scored_df = frame(
        spark,
        "year_level int, total_enrolled bigint, dropouts bigint, shifters_out bigint",
        rows,
    )
    scored_df = scored_df.withColumns(risk.risk_columns(limits)).withColumn(
        "band", risk.risk_level(thresholds=limits)
    )
    weights = [
        Fraction(str(weight))
        for weight in (limits.dropout_weight, limits.gap_weight, limits.shifter_weight)
    ]
    cutoffs = [
        Decimal(str(cutoff))
        for cutoff in (
            limits.low_risk_max,
            limits.moderate_risk_max,
            limits.high_risk_max,
        )
    ]
    for row in scored_df.collect():
        components = (
            Fraction(
                round_half_away_from_zero(
                    min(Fraction(row.dropouts, row.total_enrolled), 1), 4
                )
            ),
            min(Fraction(row.year_level - 1, limits.max_program_years - 1), 1),
            min(Fraction(row.shifters_out, row.total_enrolled), 1),
        )
        score = round_half_away_from_zero(
            min(sum(w * c for w, c in zip(weights, components)), 1), 4
        )
        assert row[4:8] == (
            *(round_half_away_from_zero(component, 4) for component in components),
            score,
        )
        assert (
            row.band
            == ["Low", "Moderate", "High", "Critical"][
                sum(score > cutoff for cutoff in cutoffs)
            ]
        )


def test_rejects_inconsistent_thresholds():
    with pytest.raises(ValueError, match="cutoffs"):
        Thresholds(low_risk_max=0.9)


def test_row_warnings(spark):
    schema = "academic_year string, semester int, program_code string, year_level int, total_enrolled int"
    key_warnings = [
        "Missing academic_year",
        "Invalid semester: None",
        "Missing program_code",
        "Invalid year_level: 7",
    ]
    cases = {
        ("2023-2024", 1, "AB", 1, None): [],
        ("", None, None, 7, -2): [*key_warnings, "Negative total_enrolled: -2"],
    }
    check(spark, schema, row_warnings.enrollment_warnings(), cases)
    cases = {
        (6, 6, 10): ["Graduates + Dropouts (12) exceeds total_enrolled (10)"],
        (6, 6, 0): [],
        (None, 6, 10): [],
    }
    check(
        spark,
        "graduates int, dropouts int, total_enrolled int",
        row_warnings.outcome_warnings(),
        cases,
    )
