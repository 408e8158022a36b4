"""Classical forecasts of enrolment, fitted to every series at once with built-in expressions.

A *series* is one program and semester over the years in which it reported. Missing years are not imputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termhouse.operators.gold import YEAR_LEVELS
from termhouse.operators.totals import Silver, build_program_histories

SERIES_KEYS = ("program_code", "semester")


def build_enrollment_series(
    silver: Silver, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return ``total_enrolled`` per series and ``year_start``."""
    return build_program_histories(
        silver, ("semester", "year_start"), ["total_enrolled"], attributes
    )


def fit_linear_trend(silver: Silver) -> DataFrame:
    """Fit a least-squares line to each series and forecast one year ahead. Single-year series repeat their value."""
    # Use decimals: in floating point, one very large value would make a small covariance vanish in rounding error.
    enrolled_sql = "CAST(total_enrolled AS decimal(19, 0))"
    covariance_sql = f"(double(count(*) * sum(year_start * {enrolled_sql}) - sum(year_start) * sum({enrolled_sql})) / pow(count(*), 2))"
    return (
        build_enrollment_series(silver)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr("int(count(*)) AS year_count"),
            F.expr("max(year_start) + 1 AS forecast_year"),
            F.expr(f"try_divide({covariance_sql}, var_pop(year_start)) AS slope"),
            F.expr(
                f"try_divide(pow({covariance_sql}, 2), var_pop(year_start) * var_pop(total_enrolled)) AS r_squared"
            ),
            F.expr("avg(total_enrolled) AS mean"),
            F.expr(
                "(count(*) * (max(year_start) + 1) - sum(year_start)) / count(*) AS years_past_mean"
            ),
        )
        .withColumn(
            "forecast_enrolled",
            F.expr("greatest(mean + coalesce(slope, 0) * years_past_mean, 0)"),
        )
        .drop("mean", "years_past_mean")
    )


def forecast_holt(
    silver: Silver,
    years: int = 3,
    smoothing_level: float = 0.5,
    smoothing_trend: float = 0.3,
) -> DataFrame:
    """Forecast with Holt's linear trend method. The level is extrapolated along the trend across missing years."""
    prediction_sql = "(state.level + (seen.year_start - state.year) * state.trend)"
    residual_sql = f"(seen.total_enrolled - {prediction_sql})"
    final_state_sql = f"""aggregate(
        history,
        named_struct('year', history[0].year_start, 'level', double(history[0].total_enrolled), 'trend', 0D),
        (state, seen) -> named_struct(
            'year', seen.year_start,
            'level', {prediction_sql} + {smoothing_level}D * {residual_sql},
            'trend', state.trend + {smoothing_level * smoothing_trend}D * {residual_sql}
        )
    )"""
    return (
        build_enrollment_series(silver)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(year_start, total_enrolled))) AS history"
            )
        )
        .selectExpr(*SERIES_KEYS, f"{final_state_sql} AS last")
        .withColumn("horizon", F.expr(f"explode(sequence(1, {years}))"))
        .selectExpr(
            *SERIES_KEYS,
            "horizon",
            "last.year + horizon AS forecast_year",
            "greatest(last.level + horizon * last.trend, 0) AS forecast_enrolled",
        )
    )


def cohort_projection(silver: Silver, years: int = 4) -> DataFrame:
    """Project each program's first-semester cohorts forward one level per year using its historical progression ratios.

    Intake is held at the latest year's value. A missing ratio defaults to 1 within the program's duration, 0 beyond it.
    """
    levels = [level for level, _, _ in YEAR_LEVELS]
    sizes_sql = ", ".join(
        f"sum(if(year_level = {level}, total_enrolled, 0))" for level in levels
    )
    ratios_sql = ", ".join(f"""coalesce(
            try_divide(sum(if(follows, sizes[{level - 1}], 0)), sum(if(follows, before.sizes[{level - 2}], 0))),
            if({level} <= duration_years, 1D, 0D)
        )""" for level in levels[1:])
    start_level_sql = "greatest(year_level - horizon, 1)"
    previous_year = F.lag(F.struct("year_start", "sizes")).over(
        Window.partitionBy("program_code").orderBy("year_start")
    )
    return (
        build_program_histories(
            silver,
            ("semester", "year_start", "year_level"),
            ["total_enrolled"],
            ["duration_years"],
        )
        .filter("semester = 1")
        .groupBy("program_code", "duration_years", "year_start")
        .agg(F.expr(f"array({sizes_sql}) AS sizes"))
        .withColumn("before", previous_year)
        .withColumn("follows", F.expr("before.year_start = year_start - 1"))
        .groupBy("program_code", "duration_years")
        .agg(
            F.expr("max(struct(year_start, sizes)) AS base"),
            F.expr(f"array({ratios_sql}) AS ratios"),
        )
        .withColumn("horizon", F.expr(f"explode(sequence(1, {years}))"))
        .withColumn("year_level", F.expr(f"explode(sequence(1, {len(levels)}))"))
        .selectExpr(
            "program_code",
            "horizon",
            "year_level",
            "base.year_start + horizon AS forecast_year",
            f"""aggregate(
                slice(ratios, {start_level_sql}, year_level - {start_level_sql}),
                double(element_at(base.sizes, {start_level_sql})),
                (students, ratio) -> students * ratio
            ) AS projected_enrolled""",
        )
    )


def backtest(silver: Silver) -> DataFrame:
    """Backtest three simple one-year-ahead forecasts and return error metrics per college and method."""
    methods = {
        "last_year": "double(ago_1)",
        "moving_average": "(ago_1 + ago_2 + ago_3) / 3",
        "drift": "greatest(ago_1 + (ago_1 - ago_3) / 2, 0)",
    }
    stack_args = ", ".join(
        f"'{name}', {prediction} - total_enrolled"
        for name, prediction in methods.items()
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("year_start")
    return (
        build_enrollment_series(silver, ["college"])
        .withColumns(
            {
                f"ago_{lag}": F.lag("total_enrolled", lag).over(series_window)
                for lag in (1, 2, 3)
            }
        )
        .withColumn(
            "unbroken",
            F.lag("year_start", 3).over(series_window) == F.expr("year_start - 3"),
        )
        .filter("unbroken")
        .selectExpr(
            "college",
            "total_enrolled",
            f"stack({len(methods)}, {stack_args}) AS (method_name, error)",
        )
        .groupBy("college", "method_name")
        .agg(
            F.expr("count(*) AS test_points"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("try_divide(sum(abs(error)), sum(total_enrolled)) AS wape"),
        )
    )
