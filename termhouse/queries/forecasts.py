"""Forecasting and ML queries. Models are saved to the shared scratch folder unless another path is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termhouse.forecasting import peers, seasonal, series
from termhouse.forecasting.models import predict_dropout_rate, predict_enrollment
from termhouse.operators.totals import Silver
from termhouse.sources.scratch import new_scratch_path
from termhouse.sources.snapshot import Snapshot


def enrollment_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each program's enrollment and forecast one year ahead."""
    return series.fit_linear_trend(Silver.read(Snapshot(spark, folder)))


def enrollment_smoothing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast three years of enrollment using Holt's exponential smoothing."""
    return series.forecast_holt(Silver.read(Snapshot(spark, folder)))


def cohort_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project four years of enrollment per year level using cohort progression ratios."""
    return series.cohort_projection(Silver.read(Snapshot(spark, folder)))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest baseline forecasting methods and return their error metrics per college."""
    return series.backtest(Silver.read(Snapshot(spark, folder)))


def seasonal_forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast two years of enrollment, graduates and dropouts per program and college, with 80% intervals."""
    return seasonal.seasonal_forecast(Silver.read(Snapshot(spark, folder)))


def program_peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster programs into peer groups by their intake and exit ratios."""
    return peers.peer_groups(Silver.read(Snapshot(spark, folder)))


def enrollment_forecast_model(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Predict the latest year's enrollment with a model trained on prior years."""
    return predict_enrollment(
        Silver.read(Snapshot(spark, folder)),
        models or new_scratch_path(spark, "models"),
    )


def dropout_rate_model(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Predict the latest year's dropout rates with a model trained on prior years."""
    return predict_dropout_rate(
        Silver.read(Snapshot(spark, folder)),
        models or new_scratch_path(spark, "models"),
    )
