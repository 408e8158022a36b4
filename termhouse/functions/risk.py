"""Rule-based dropout risk scoring for a cohort, exact to four decimal places."""

from __future__ import annotations

from fractions import Fraction
from math import lcm

from pyspark.sql import Column
from pyspark.sql import functions as F

from termhouse.functions.rates import truncated_ratio_sql, rounded_ratio_sql
from termhouse.thresholds import DEFAULT_THRESHOLDS, Thresholds

_SCORE_SCALE = 10_000


def _to_decimal_score(scaled_score_sql: str) -> Column:
    return F.expr(f"CAST({scaled_score_sql} * 0.0001BD AS decimal(5,4))")


def risk_columns(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Return the three risk components (each 0 to 1) and their weighted sum, for use with ``withColumns``.

    Requires ``year_level``, ``total_enrolled``, ``dropouts`` and ``shifters_out``. The dropout component is the
    published dropout rate, so it is rounded before summing; the other two are summed unrounded. The score is null
    for a cohort with no enrolled students.
    """
    max_levels_passed = thresholds.max_program_years - 1
    dropout_rate_sql = rounded_ratio_sql(
        "least(dropouts, total_enrolled)", "total_enrolled", _SCORE_SCALE
    )
    levels_passed_sql = f"least(year_level - 1, {max_levels_passed})"
    shifters_sql = "least(shifters_out, total_enrolled)"

    # Scale by an even common denominator so that the weights and the rounding offset (scale / 2) are integers.
    weights = (
        Fraction(str(thresholds.dropout_weight)),
        Fraction(str(thresholds.gap_weight)) * _SCORE_SCALE / max_levels_passed,
        Fraction(str(thresholds.shifter_weight)) * _SCORE_SCALE,
    )
    weights = [weight.limit_denominator(_SCORE_SCALE) for weight in weights]
    scale = 2 * lcm(*(weight.denominator for weight in weights))
    dropout_weight, gap_weight, shifter_weight = (
        int(weight * scale) for weight in weights
    )
    shifter_term_sql = truncated_ratio_sql(
        shifters_sql, "total_enrolled", shifter_weight
    )
    score_sql = f"({dropout_weight}L * {dropout_rate_sql} + {gap_weight}L * {levels_passed_sql} + {shifter_term_sql} + {scale // 2}L) div {scale}L"
    return {
        "dropout_component": _to_decimal_score(dropout_rate_sql),
        "gap_component": _to_decimal_score(
            rounded_ratio_sql(levels_passed_sql, str(max_levels_passed), _SCORE_SCALE)
        ),
        "shifter_component": _to_decimal_score(
            f"coalesce({rounded_ratio_sql(shifters_sql, 'total_enrolled', _SCORE_SCALE)}, 0)"
        ),
        "risk_score": _to_decimal_score(
            f"CASE WHEN total_enrolled > 0 THEN least({score_sql}, {_SCORE_SCALE}) END"
        ),
    }


def risk_level(
    score: str = "risk_score", thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Map a risk score to its risk level. Upper bounds are inclusive."""
    return F.expr(f"""CASE
        WHEN {score} <= {thresholds.low_risk_max}BD THEN 'Low'
        WHEN {score} <= {thresholds.moderate_risk_max}BD THEN 'Moderate'
        WHEN {score} <= {thresholds.high_risk_max}BD THEN 'High'
        WHEN {score} IS NOT NULL THEN 'Critical'
    END""")


def is_at_risk(
    retention_rate: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return whether the retention rate is below the at-risk threshold. A null rate returns false."""
    return F.expr(
        f"coalesce({retention_rate} < {thresholds.at_risk_retention}BD, false)"
    )
