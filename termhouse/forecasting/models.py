"""Spark ML models trained across all programs and evaluated on the latest year.

A row's features are built from earlier years only, so the holdout year cannot leak into a prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termhouse.forecasting.series import SERIES_KEYS, build_enrollment_series
from termhouse.operators.common import union_all
from termhouse.operators.totals import Silver, program_totals
from termhouse.sources.scratch import materialize

# Year-over-year log changes beyond this are more often data entry errors or missing reports than real growth.
GROWTH_CLIP_LIMIT = 0.25

# Expected dropout count at which a program's or class's own history gets the same weight as the baseline rate.
CREDIBILITY_DROPOUT_COUNT = 5


def _with_holdout_flag(df: DataFrame) -> DataFrame:
    """Materialize ``df``, which is read several times, and flag the latest year's rows as ``held_out``."""
    materialized_df = materialize(df)
    return materialized_df.withColumn(
        "held_out",
        F.col("year_start") == materialized_df.agg(F.max("year_start")).first()[0],
    )


def _fit_and_predict(
    df: DataFrame, features: Sequence[str], label: str, weight: str, model_dir: str
) -> DataFrame:
    """Fit a weighted ridge regression, save it in a new subfolder, and score the holdout rows with the saved model.

    Labels are residuals from a reasonable baseline, so predictions stay close to it when training data is sparse.
    """
    feature_array = F.array(*map(F.expr, features)).cast("array<double>")
    examples_df = df.filter("NOT held_out").select(
        feature_array.alias("features"),
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    )
    # One example with zero features and a zero label lets the fit succeed even when there is no earlier year.
    zero_example_df = df.sparkSession.sql(
        f"SELECT array_repeat(0D, {len(features)}) AS features, 0D AS label, 1D AS weight"
    )
    train_df = materialize(union_all([examples_df, zero_example_df])).withColumn(
        "features", array_to_vector("features")
    )
    model_path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    LinearRegression(weightCol="weight", regParam=0.01, solver="normal").fit(
        train_df
    ).save(model_path)
    holdout_df = df.filter("held_out").withColumn(
        "features", array_to_vector(feature_array)
    )
    return LinearRegressionModel.load(model_path).transform(holdout_df)


def _clip_sql(value: str, limit: float) -> str:
    return f"least(greatest(coalesce({value}, 0), -{limit}), {limit})"


def predict_enrollment(silver: Silver, models_dir: str) -> DataFrame:
    """Return predicted and actual enrolment in the latest year for every series that has an earlier year.

    The model learns growth relative to the series' previous value. If that value was an unexplained jump in an
    established series, the value before it is used instead.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("year_start")
    trailing_window = series_window.rowsBetween(-8, -1)
    is_jump_sql = f"age > 3 AND abs(last_growth) > {2 * GROWTH_CLIP_LIMIT} AND abs(growth_before) < {GROWTH_CLIP_LIMIT}"
    features_df = _with_holdout_flag(
        build_enrollment_series(silver)
        .withColumns(
            {
                "baseline_enrolled": F.lag("total_enrolled").over(series_window),
                "years_passed": F.col("year_start")
                - F.lag("year_start").over(series_window),
                "age": F.row_number().over(series_window) - 1,
            }
        )
        .withColumn(
            "growth", F.expr("ln(1 + total_enrolled) - ln(1 + baseline_enrolled)")
        )
        .withColumns(
            {
                "last_growth": F.lag("growth").over(series_window),
                "growth_before": F.lag("growth", 2).over(series_window),
                "usual_growth": F.expr("percentile(growth / years_passed, 0.5)").over(
                    trailing_window
                ),
            }
        )
        .withColumn("undone", F.expr(f"if({is_jump_sql}, last_growth, 0)"))
    ).filter("age > 0")
    # Median growth weighted by series age, lagged growth, and an extra lagged growth term for series still ramping up.
    features = (
        f"{_clip_sql('usual_growth', GROWTH_CLIP_LIMIT)} * least(age / 5, 1) * least(years_passed, 3)",
        _clip_sql("last_growth - undone", GROWTH_CLIP_LIMIT),
        f"if(age < 4, {_clip_sql('last_growth', 4 * GROWTH_CLIP_LIMIT)}, 0)",
    )
    label = _clip_sql("growth + undone", GROWTH_CLIP_LIMIT)
    weight = "sqrt(1 + baseline_enrolled)"
    # Round away floating-point noise, which depends on the order in which partial sums are combined.
    prediction_sql = (
        "round(greatest((1 + baseline_enrolled) * exp(prediction - undone) - 1, 0), 4)"
    )
    return _fit_and_predict(
        features_df, features, label, weight, f"{models_dir}/enrollment"
    ).selectExpr(
        *SERIES_KEYS,
        "year_start",
        "total_enrolled AS actual_enrolled",
        "baseline_enrolled",
        f"{prediction_sql} AS predicted_enrolled",
    )


def predict_dropout_rate(silver: Silver, models_dir: str) -> DataFrame:
    """Return predicted and actual dropout rates in the latest year for every class, including new programs.

    The initial estimate is the baseline rate for the class's year level and semester, scaled by its program's
    historical observed-to-expected dropout ratio. The model learns a correction from the class's own history and size.
    """
    classes_df = _with_holdout_flag(
        program_totals(
            silver,
            ("year_start", "semester", "year_level"),
            ("total_enrolled", "dropouts"),
        )
        .filter("total_enrolled > 0")
        .withColumn("dropouts", F.least("dropouts", "total_enrolled"))
    )
    # Small enough to broadcast: one row per semester and year level.
    baseline_rates = classes_df.filter("NOT held_out").groupBy("semester", "year_level")
    baseline_rates = F.broadcast(
        baseline_rates.agg(F.expr("sum(dropouts) / sum(total_enrolled) AS norm"))
    )

    def compute_dropout_ratio(*partition_cols: str) -> Column:
        """Return the ratio of observed to expected dropouts in earlier years, shrunk toward 1."""
        history_window = Window.partitionBy("program_code", *partition_cols).orderBy(
            "year_start"
        )
        history_window = history_window.rangeBetween(Window.unboundedPreceding, -1)
        observed, expected = (
            F.expr(f"sum({count})").over(history_window)
            for count in ("dropouts", "norm * total_enrolled")
        )
        return F.coalesce(
            (observed + CREDIBILITY_DROPOUT_COUNT)
            / (expected + CREDIBILITY_DROPOUT_COUNT),
            F.lit(1),
        )

    features_df = (
        classes_df.join(baseline_rates, ["semester", "year_level"], "left")
        .fillna({"norm": 0.0})
        .withColumn("program_rate", 100 * F.col("norm") * compute_dropout_ratio())
        .withColumn(
            "class_rate",
            100 * F.col("norm") * compute_dropout_ratio("semester", "year_level"),
        )
        .withColumn("actual_rate", F.expr("100 * dropouts / total_enrolled"))
    )
    features = (
        "program_rate",
        "class_rate - program_rate",
        "100 * norm",
        "program_rate / sqrt(total_enrolled)",
    )
    # Clip the label so that rare dropout spikes do not bias every prediction upward.
    label = _clip_sql("actual_rate - program_rate", 5)
    return _fit_and_predict(
        features_df, features, label, "total_enrolled", f"{models_dir}/dropout_rate"
    ).selectExpr(
        *SERIES_KEYS,
        "year_level",
        "year_start",
        "total_enrolled",
        "actual_rate",
        "round(least(greatest(program_rate + prediction, 0), 100), 4) AS predicted_rate",
    )
