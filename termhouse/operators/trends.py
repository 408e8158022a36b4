"""Term-over-term enrolment trends and anomaly detection for each program.

Every window here is partitioned over one program's aggregated history, so its size is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termhouse.functions import periods, rates
from termhouse.functions.periods import SORT_KEY_YEAR_STEP, SUMMER
from termhouse.operators.totals import Silver, calendar, build_program_histories
from termhouse.tables import OUTCOME_COUNTS


def _aggregate_by_term(silver: Silver, count_columns: Sequence[str]) -> DataFrame:
    """Sum the count columns by program and calendar term. Periods that share a sort key are merged."""
    histories = build_program_histories(
        silver, ("year_start", "semester"), count_columns
    )
    return histories.filter(periods.is_valid_semester()).withColumn(
        "sort_key", periods.sort_key()
    )


def _sum_over_prior_terms(column: str, max_offset: int, min_offset: int) -> Column:
    """Sum a column over the program's prior terms within the given sort key offsets; null if there are none."""
    window = (
        Window.partitionBy("program_code")
        .orderBy("sort_key")
        .rangeBetween(-max_offset, -min_offset)
    )
    return F.sum(column).over(window)


def compute_calendar_trend(silver: Silver) -> DataFrame:
    """Compare enrolment with the previous calendar term, even if not held, and with the same term a year earlier."""
    last_reported = F.lag(F.struct("sort_key", "total_enrolled")).over(
        Window.partitionBy("program_code").orderBy("sort_key")
    )
    return (
        _aggregate_by_term(silver, ["total_enrolled"])
        .withColumns(
            {
                "previous_sort_key": periods.previous_sort_key("sort_key"),
                "reported": last_reported,
                "year_before": _sum_over_prior_terms(
                    "total_enrolled", SORT_KEY_YEAR_STEP, SORT_KEY_YEAR_STEP
                ),
            }
        )
        .withColumn(
            "term_before",
            F.expr(
                "if(reported.sort_key = previous_sort_key, reported.total_enrolled, NULL)"
            ),
        )
        .select(
            "program_code",
            "sort_key",
            "total_enrolled",
            "previous_sort_key",
            periods.year_of("previous_sort_key").alias("previous_year_start"),
            periods.semester_of("previous_sort_key").alias("previous_semester"),
            rates.change_percent("total_enrolled", "term_before").alias(
                "term_change_pct"
            ),
            rates.change_percent("total_enrolled", "year_before").alias(
                "year_change_pct"
            ),
        )
    )


def find_missing_periods(silver: Silver) -> DataFrame:
    """Return the terms missing between each program's first and last report, flagging whether each was held."""
    known_terms = silver.periods.select("year_start", "semester").distinct()
    return (
        _aggregate_by_term(silver, ["enrollment_rows"])
        .select(
            "program_code",
            F.col("sort_key").alias("last_reported"),
            F.lead("sort_key")
            .over(Window.partitionBy("program_code").orderBy("sort_key"))
            .alias("next_reported"),
        )
        .withColumn(
            "sort_key",
            F.explode(periods.sort_keys_between("last_reported", "next_reported")),
        )
        .withColumns(
            {
                "year_start": periods.year_of("sort_key"),
                "semester": periods.semester_of("sort_key"),
            }
        )
        .join(
            calendar(known_terms, "year_start", "semester", "true AS held"),
            ["year_start", "semester"],
            "left",
        )
        .selectExpr(
            "program_code",
            "sort_key",
            "year_start",
            "semester",
            "held IS NOT NULL AS term_known",
            "last_reported",
            "next_reported",
        )
    )


def headcount_reconciliation(silver: Silver) -> DataFrame:
    """Roll each regular semester's headcount forward from the previous one and report the unexplained difference.

    Summer departures are subtracted from the following first semester.
    """
    arrival_columns = ("new_students", "transferees", "returnees")
    second_semester_offset = SORT_KEY_YEAR_STEP + 1 - 2
    summer_offset = SORT_KEY_YEAR_STEP + 1 - SUMMER
    is_first_semester = F.expr("semester = 1")

    def carry_forward(column: str, min_offset: int) -> Column:
        return F.when(
            is_first_semester,
            _sum_over_prior_terms(column, second_semester_offset, min_offset),
        ).otherwise(_sum_over_prior_terms(column, 1, 1))

    return (
        _aggregate_by_term(
            silver, ("total_enrolled", *arrival_columns, *OUTCOME_COUNTS)
        )
        .withColumn(
            "departures", F.expr("graduates + dropouts + shifters_out - shifters_in")
        )
        .withColumns(
            {
                "opening": carry_forward("total_enrolled", second_semester_offset),
                "net_departures": carry_forward("departures", summer_offset),
                "arrivals": F.expr(" + ".join(arrival_columns)),
            }
        )
        .filter(f"semester != {SUMMER} AND opening IS NOT NULL")
        .withColumn("expected_enrolled", F.expr("opening - net_departures + arrivals"))
        .selectExpr(
            "program_code",
            "year_start",
            "semester",
            "opening",
            "net_departures",
            "arrivals",
            "expected_enrolled",
            "total_enrolled",
            "total_enrolled - expected_enrolled AS unexplained",
        )
    )


def find_decline_streaks(silver: Silver, min_years: int = 2) -> DataFrame:
    """Return the maximal runs of consecutive years in which a program's first-semester enrolment declined."""
    program_window = Window.partitionBy("program_code")
    year_window = program_window.orderBy("year_start")
    return (
        build_program_histories(silver, ("year_start", "semester"), ["total_enrolled"])
        .filter("semester = 1")
        .withColumns(
            {
                "year_before": F.sum("total_enrolled").over(
                    year_window.rangeBetween(-1, -1)
                ),
                "latest_year": F.max("year_start").over(program_window),
            }
        )
        .filter("total_enrolled < year_before")
        # Gaps and islands: the year minus its row number is constant across consecutive years.
        .withColumn("streak", F.col("year_start") - F.row_number().over(year_window))
        .groupBy("program_code", "streak", "latest_year")
        .agg(
            F.expr("min(year_start) AS first_year"),
            F.expr("max(year_start) AS last_year"),
            F.expr("int(count(*)) AS decline_years"),
            F.expr("max(year_before) AS enrolled_before"),
            F.expr("min(total_enrolled) AS enrolled_after"),
        )
        .filter(f"decline_years >= {min_years}")
        .withColumns(
            {
                "change_pct": rates.change_percent("enrolled_after", "enrolled_before"),
                "ongoing": F.expr("last_year = latest_year"),
            }
        )
        .drop("streak", "latest_year")
    )


def find_outliers(
    silver: Silver, min_years: int = 5, max_score: float = 5
) -> DataFrame:
    """Find enrolment outliers per program, semester and year level using the median absolute deviation (MAD).

    Unlike the mean, the median is robust to the order-of-magnitude entry errors this check is meant to detect.
    """
    series_key = ("program_code", "semester", "year_level")
    series_window = Window.partitionBy(*series_key)
    return (
        build_program_histories(
            silver, ("semester", "year_level", "year_start"), ["total_enrolled"]
        )
        .withColumns(
            {
                "years": F.count("*").over(series_window),
                "median_enrolled": F.median("total_enrolled").over(series_window),
            }
        )
        .filter(f"years >= {min_years}")
        .withColumn(
            "median_deviation",
            F.median(F.expr("abs(total_enrolled - median_enrolled)")).over(
                series_window
            ),
        )
        .selectExpr(
            *series_key,
            "year_start",
            "total_enrolled",
            "median_enrolled",
            "median_deviation",
            "(total_enrolled - median_enrolled) / greatest(median_deviation, 1) AS outlier_score",
        )
        .filter(f"abs(outlier_score) > {max_score}")
    )
