"""Per-term forecasts with seasonality, trend changepoints and prediction intervals, for every program and college.

Each series is modelled, on a log scale, as an intercept per semester plus a piecewise linear trend whose slope changes
are shrunk toward zero (after Taylor and Letham, "Forecasting at Scale", 2018). Spark aggregates Silver into series,
whose length is bounded by the calendar, and each task fits a batch of them as one stack of small linear systems.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.functions import periods
from termhouse.functions.periods import SUMMER
from termhouse.operators.totals import (
    ROW_COUNTS,
    Silver,
    calendar,
    program_totals,
    sum_by,
    compute_totals,
)
from termhouse.sources.shipping import ship_package
from termhouse.tables import PERIOD_KEY

MEASURES = ("total_enrolled", "graduates", "dropouts")
_SCOPE_COLUMNS = ("scope_level", "college", "program_code")
_SERIES_KEYS = (*_SCOPE_COLUMNS, "measure")
_FORECAST_SCHEMA = ", ".join(
    [
        *(f"{column} string" for column in _SERIES_KEYS),
        "year_start int, semester int, forecast double, lower_bound double, upper_bound double, trend_break_year int",
    ]
)

_NUM_CHANGEPOINTS = 8
_CHANGEPOINT_PRIOR_SCALE = 0.03
_SLOPE_PRIOR_SCALE = 0.1
_NOISE_PRIOR_SCALE = 0.05
_T_DEGREES_OF_FREEDOM = 4
_TREND_BREAK_THRESHOLD = 0.05
_SERIES_PER_FIT = 2_000


def build_term_series(silver: Silver) -> DataFrame:
    """Return one row per active program or college and measure, with ``terms`` (indexed from year 0) and ``values``.

    Terms with zero enrolment are omitted from the enrolment series but kept in the graduate and dropout series.
    """
    scopes_sql = "stack(2, 'program', program_code, is_active, 'college', NULL, true) AS (scope_level, program_code, kept)"
    terms_df = (
        program_totals(
            silver, ("year_start", "semester"), MEASURES, ["college", "is_active"]
        )
        .filter(periods.is_valid_semester())
        .selectExpr(
            "college",
            f"year_start * {SUMMER} + semester - 1 AS term",
            *MEASURES,
            scopes_sql,
        )
        .filter("kept")
    )
    histories = {
        **dict.fromkeys(MEASURES, "history"),
        "total_enrolled": "filter(history, at -> at.total_enrolled > 0)",
    }
    stack_args = ", ".join(
        f"{history}.term, '{measure}', {history}.{measure}"
        for measure, history in histories.items()
    )
    # Fitting costs far more per byte than AQE coalescing assumes, so set the partition count explicitly.
    num_partitions = int(terms_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sum_by(terms_df, (*_SCOPE_COLUMNS, "term"), MEASURES)
        .repartition(num_partitions, *_SCOPE_COLUMNS)
        .groupBy(*_SCOPE_COLUMNS)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(term, {', '.join(MEASURES)}))) AS history"
            )
        )
        .selectExpr(
            *_SCOPE_COLUMNS,
            f"stack({len(MEASURES)}, {stack_args}) AS (terms, measure, values)",
        )
        .filter("size(terms) > 0")
    )


def get_latest_term(silver: Silver) -> int:
    """Return the latest known term that has any Silver row, indexed from year 0."""
    reported_df = compute_totals(silver, PERIOD_KEY, ROW_COUNTS).join(
        calendar(silver.periods, *PERIOD_KEY, "year_start"), list(PERIOD_KEY)
    )
    return (
        reported_df.selectExpr(
            f"max(year_start * {SUMMER} + least(semester, {SUMMER}) - 1)"
        ).first()[0]
        or 0
    )


def seasonal_forecast(
    silver: Silver, years: int = 2, coverage: float = 0.8
) -> DataFrame:
    """Forecast ``years`` ahead of the latest Silver term, covering only the semesters observed in each series.

    ``coverage`` is the nominal coverage of the prediction interval. ``trend_break_year`` is the year of the
    largest slope change, if yearly growth changed there by more than five percentage points.
    """
    ship_package(silver.periods.sparkSession)
    z_score = NormalDist().inv_cdf((1 + coverage) / 2)
    future_terms = get_latest_term(silver) + np.arange(1, years * SUMMER + 1)

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SERIES_PER_FIT):
                yield _forecast_batch(
                    batch.slice(start, _SERIES_PER_FIT), future_terms, z_score
                )

    return build_term_series(silver).mapInArrow(forecast_partition, _FORECAST_SCHEMA)


def _pad_with_mask(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = lists.value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = lists.flatten().to_numpy()
    return matrix, mask


def _fit_robust_ridge(
    design: np.ndarray, log_values: np.ndarray, semester_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit an iteratively reweighted ridge regression; return coefficients, covariance and per-semester noise variance.

    Student's t weights reduce the influence of data entry errors, and reweighting the prior keeps the slope changes
    sparse. Array axes are series, term, and coefficient or semester.
    """
    num_obs = semester_mask.sum(1)
    noise_prior = (
        _NOISE_PRIOR_SCALE**2
        + np.exp(
            -np.einsum("nt,nts->ns", log_values, semester_mask) / np.maximum(num_obs, 1)
        )
        / 2
    )
    noise_var = noise_prior
    weights = np.ones_like(log_values)
    prior_var = np.tile(
        [1e4] * SUMMER
        + [_SLOPE_PRIOR_SCALE**2]
        + [2 * _CHANGEPOINT_PRIOR_SCALE**2] * _NUM_CHANGEPOINTS,
        (len(log_values), 1),
    )
    for _ in range(6):
        weighted_design = (
            design
            * (weights * np.einsum("nts,ns->nt", semester_mask, 1 / noise_var))[
                ..., None
            ]
        ).swapaxes(1, 2)
        covariance = np.linalg.inv(
            weighted_design @ design + np.eye(prior_var.shape[1]) / prior_var[:, None]
        )
        coefs = (covariance @ weighted_design @ log_values[..., None])[..., 0]
        squared_errors = (log_values - np.einsum("ntk,nk->nt", design, coefs)) ** 2 + (
            design @ covariance * design
        ).sum(2)
        weights = (_T_DEGREES_OF_FREEDOM + 1) / (
            _T_DEGREES_OF_FREEDOM
            + squared_errors * np.einsum("nts,ns->nt", semester_mask, 1 / noise_var)
        )
        noise_var = (
            np.einsum("nt,nts->ns", weights * squared_errors, semester_mask)
            + 2 * noise_prior
        ) / (num_obs + 2)
        prior_var[:, -_NUM_CHANGEPOINTS:] = (
            _CHANGEPOINT_PRIOR_SCALE
            * np.sqrt(coefs**2 + covariance.diagonal(0, 1, 2))[:, -_NUM_CHANGEPOINTS:]
        )
    return (
        coefs,
        covariance,
        noise_var * _T_DEGREES_OF_FREEDOM / (_T_DEGREES_OF_FREEDOM - 2),
    )


def _forecast_batch(
    batch: pa.RecordBatch, future_terms: np.ndarray, z_score: float
) -> pa.RecordBatch:
    terms, observed_mask = _pad_with_mask(batch["terms"])
    log_values = np.log1p(_pad_with_mask(batch["values"])[0])
    first_term = terms[:, :1]
    last_term = np.take_along_axis(terms, observed_mask.sum(1, keepdims=True) - 1, 1)
    changepoints = first_term + (last_term - first_term) * np.linspace(
        0.1, 0.85, _NUM_CHANGEPOINTS
    )

    def build_design_matrix(term_indices: np.ndarray) -> np.ndarray:
        term_indices = term_indices[..., None]
        trend = (
            np.concatenate(
                [
                    term_indices - last_term[:, None],
                    np.maximum(term_indices - changepoints[:, None], 0),
                ],
                2,
            )
            / SUMMER
        )
        return np.concatenate([term_indices % SUMMER == np.arange(SUMMER), trend], 2)

    train_design = build_design_matrix(terms)
    future_terms = np.tile(future_terms, (len(terms), 1))
    semester_mask = train_design[..., :SUMMER] * observed_mask[..., None]
    coefs, covariance, noise_var = _fit_robust_ridge(
        train_design, log_values, semester_mask
    )

    future_design = build_design_matrix(future_terms)
    log_mean = np.einsum("ntk,nk->nt", future_design, coefs)
    changepoint_var = (
        _CHANGEPOINT_PRIOR_SCALE**2 * ((future_terms - last_term) / SUMMER) ** 3 / 3
    )
    variance = (
        np.take_along_axis(noise_var, future_terms % SUMMER, 1)
        + (future_design @ covariance * future_design).sum(2)
        + changepoint_var
    )
    slope_changes = np.abs(coefs[:, -_NUM_CHANGEPOINTS:])
    break_years = (
        changepoints[np.arange(len(changepoints)), slope_changes.argmax(1)] // SUMMER
    ).astype(np.int32)

    output_mask = np.take_along_axis(semester_mask.any(1), future_terms % SUMMER, 1)
    series_indices = output_mask.nonzero()[0]
    z_by_column = {"forecast": 0, "lower_bound": -z_score, "upper_bound": z_score}
    return pa.record_batch(
        {
            **{column: batch[column].take(series_indices) for column in _SERIES_KEYS},
            "year_start": (future_terms[output_mask] // SUMMER).astype(np.int32),
            "semester": (future_terms[output_mask] % SUMMER + 1).astype(np.int32),
            **{
                name: np.expm1(
                    (log_mean + z * np.sqrt(variance))[output_mask].clip(0, 44)
                )
                for name, z in z_by_column.items()
            },
            "trend_break_year": pa.array(
                break_years[series_indices],
                mask=(slope_changes.max(1) <= _TREND_BREAK_THRESHOLD)[series_indices],
            ),
        }
    )
