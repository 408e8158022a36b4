"""Tests for the machine learning and statistical models, evaluated on held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from termhouse.forecasting import models, peers, seasonal
from termhouse.operators.totals import Silver, program_totals
from termhouse.queries import forecasts, forecasts_sql
from termhouse.sources.snapshot import Snapshot
from termhouse.tables import SILVER_ENROLLMENT
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    frame,
    collect_sorted_rows,
    collect_concurrently,
)


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def silver(spark, folder) -> Silver:
    return Silver.read(Snapshot(spark, folder))


def inflate_latest_year(df, count_column: str):
    latest_year = df.agg(F.max("academic_year")).first()[0]
    return df.withColumn(
        count_column,
        F.expr(
            f"if(academic_year = '{latest_year}', 3 * {count_column}, {count_column})"
        ),
    )


def test_enrollment_model_beats_prior_year_baseline_without_target_leakage(
    spark, folder, silver, tmp_path
):
    result = forecasts.enrollment_forecast_model(spark, folder, str(tmp_path))
    assert_matches_sql(
        result.drop("predicted_enrolled"), forecasts_sql.HELD_OUT_ENROLLMENT, folder
    )
    error_exprs = (
        f"sum(abs({prefix}_enrolled - actual_enrolled))"
        for prefix in ("predicted", "baseline")
    )
    [(model_error, baseline_error)] = collect_sorted_rows(result, *error_exprs)
    assert model_error < baseline_error and list(tmp_path.glob("enrollment/*/metadata"))

    inflated_silver = silver._replace(
        enrollment=inflate_latest_year(silver.enrollment, "total_enrolled")
    )
    rerun_result = models.predict_enrollment(inflated_silver, str(tmp_path))
    assert collect_sorted_rows(
        rerun_result.drop("actual_enrolled")
    ) == collect_sorted_rows(result.drop("actual_enrolled"))


def test_dropout_model_beats_mean_baseline_without_target_leakage(
    spark, folder, silver, tmp_path
):
    result = forecasts.dropout_rate_model(spark, folder, str(tmp_path))
    assert_matches_sql(
        result.drop("predicted_rate"), forecasts_sql.HELD_OUT_DROPOUT_RATES, folder
    )
    enrolled, actual, predicted = np.array(
        collect_sorted_rows(result, "total_enrolled", "actual_rate", "predicted_rate")
    ).T
    assert enrolled @ abs(predicted - actual) < 0.75 * enrolled @ abs(
        np.average(actual, weights=enrolled) - actual
    )

    inflated_silver = silver._replace(
        outcomes=inflate_latest_year(silver.outcomes, "dropouts")
    )
    rerun_result = models.predict_dropout_rate(inflated_silver, str(tmp_path))
    assert collect_sorted_rows(rerun_result.drop("actual_rate")) == collect_sorted_rows(
        result.drop("actual_rate")
    )


def test_peer_groups_have_low_within_cluster_variance(spark, folder):
    result = forecasts.program_peer_groups(spark, folder)
    assert_matches_sql(result.drop("peer_group"), forecasts_sql.PROGRAM_RATIOS, folder)
    matrix = np.array(collect_sorted_rows(result.drop("program_code")))
    features = (matrix[:, :4] - matrix[:, :4].mean(0)) / matrix[:, :4].std(0)
    labels = matrix[:, 4].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(0) for label in range(4)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.65 * (features**2).sum()


def test_seasonal_forecasts_beat_prior_year_baseline_with_calibrated_intervals(silver):
    actuals = {
        (*series_key, measure, term): value
        for *series_key, terms, measure, values in collect_sorted_rows(
            seasonal.build_term_series(silver)
        )
        for term, value in zip(terms, values)
    }
    latest_year = max(key[-1] for key in actuals) // 3
    train_silver = silver._replace(
        periods=silver.periods.filter(f"year_start < {latest_year}")
    )
    scores = []
    for *series_key, year, semester, forecast, lower, upper, _ in collect_sorted_rows(
        seasonal.seasonal_forecast(train_silver, years=1)
    ):
        assert 0 <= lower <= forecast <= upper
        term = 3 * year + semester - 1
        if (*series_key, term) in actuals and (*series_key, term - 3) in actuals:
            actual = actuals[*series_key, term]
            scores.append(
                (
                    abs(forecast - actual),
                    abs(actuals[*series_key, term - 3] - actual),
                    lower <= actual <= upper,
                )
            )
    model_error, baseline_error, coverage = np.mean(scores, 0)
    assert len(scores) > 500 and model_error < baseline_error and 0.7 < coverage < 0.9


def test_seasonal_forecasts_share_origin_and_preserve_dropout_and_graduate_totals(
    silver,
):
    totals_df = program_totals(
        silver, ("year_start", "semester"), seasonal.MEASURES
    ).filter("semester <= 3")
    latest_term, *outcome_totals = totals_df.selectExpr(
        "max(10 * year_start + semester)", "sum(dropouts)", "sum(graduates)"
    ).first()
    assert (
        seasonal.seasonal_forecast(silver)
        .filter(f"10 * year_start + semester <= {latest_term}")
        .isEmpty()
    )
    college_series_df = seasonal.build_term_series(silver).filter(
        "scope_level = 'college' AND measure != 'total_enrolled'"
    )
    series_totals_df = (
        college_series_df.selectExpr("measure", "explode(values) AS value")
        .groupBy("measure")
        .sum()
    )
    assert collect_sorted_rows(series_totals_df) == list(
        zip(("dropouts", "graduates"), outcome_totals)
    )


def test_seasonal_forecast_detects_trend_break_and_is_robust_to_outlier(spark, silver):
    def expected_enrollment(year: int, semester: int) -> int:
        return round(
            4000
            * 1.15 ** -abs(year + (semester - 1) / 3 - 2020)
            * (1 if semester == 1 else 0.8)
        )

    code = silver.programs.filter("is_active").first().program_code
    history = {
        (year, semester): expected_enrollment(year, semester)
        for year in range(2014, 2025)
        for semester in (1, 2)
    }
    history[2023, 1] *= 10
    rows = [
        {
            "academic_year": f"{year}-{year + 1}",
            "semester": semester,
            "program_code": code,
            "total_enrolled": enrolled,
        }
        for (year, semester), enrolled in history.items()
    ]
    single_program_silver = silver._replace(
        enrollment=frame(spark, SILVER_ENROLLMENT, rows),
        outcomes=silver.outcomes.filter("false"),
    )
    forecast_rows = (
        seasonal.seasonal_forecast(single_program_silver)
        .filter("scope_level = 'program' AND measure = 'total_enrolled'")
        .collect()
    )
    assert {(row.year_start, row.semester) for row in forecast_rows} == {
        (2025, 1),
        (2025, 2),
        (2026, 1),
        (2026, 2),
    }
    for row in forecast_rows:
        assert row.forecast == pytest.approx(
            expected_enrollment(row.year_start, row.semester), rel=0.08
        )
        assert row.trend_break_year in (2019, 2020)


def test_models_handle_edge_case_rows_single_year_and_empty_input(
    spark, odd_folder, tmp_path
):
    edge_case_silver = Silver.read(Snapshot(spark, odd_folder))
    models_by_check = {
        "predicted_enrolled BETWEEN 0 AND 1e18": lambda tables: models.predict_enrollment(
            tables, str(tmp_path)
        ),
        "predicted_rate BETWEEN 0 AND 100": lambda tables: models.predict_dropout_rate(
            tables, str(tmp_path)
        ),
        "peer_group BETWEEN 0 AND 3": peers.peer_groups,
        "forecast BETWEEN 0 AND upper_bound AND upper_bound < 1e20": seasonal.seasonal_forecast,
    }

    def make_job(check: str, year_filter: str):
        return lambda: models_by_check[check](
            edge_case_silver._replace(
                periods=edge_case_silver.periods.filter(year_filter)
            )
        ).selectExpr(check)

    cases = [
        (check, year_filter)
        for check in models_by_check
        for year_filter in ("true", "year_start = 2020", "false")
    ]
    for (check, year_filter), future in collect_concurrently(
        {case: make_job(*case) for case in cases}
    ).items():
        # An enrollment prediction requires a prior year in the same series.
        has_rows = year_filter == "true" or (
            year_filter != "false" and not check.startswith("predicted_enrolled")
        )
        assert set(collect_sorted_rows(future.result())) == (
            {(True,)} if has_rows else set()
        ), check
