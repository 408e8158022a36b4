"""Exact percentages and the KPIs derived from them.

Rates are computed with integer arithmetic and rounded once, half away from zero, so a tie such as 97 of 800
always gives 12.13. A rate is null when its denominator is zero. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termhouse.tables import RATE_TYPE

_BASIS_POINT_SCALE = 10_000


def truncated_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for ``scale * numerator / denominator`` truncated toward zero.

    Slower decimal arithmetic is used only where 64-bit integers would overflow.
    """
    return f"""CASE
        WHEN ({denominator}) = 0 THEN NULL
        WHEN abs(bigint({numerator})) < {2**62 // max(scale, 1)}L THEN bigint({numerator}) * {scale}L div ({denominator})
        ELSE CAST({numerator} AS decimal(19, 0)) * {scale} div ({denominator})
    END"""


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for ``scale * numerator / denominator`` rounded half away from zero."""
    sign = f"if((({numerator}) < 0) = (({denominator}) < 0), 1, -1)"
    return (
        f"(({truncated_ratio_sql(numerator, denominator, 2 * scale)} + {sign}) div 2)"
    )


def _rate(basis_points: str) -> Column:
    return F.expr(f"CAST({basis_points} * 0.01BD AS {RATE_TYPE})")


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``. The result may exceed 100."""
    return _rate(rounded_ratio_sql(numerator, denominator, _BASIS_POINT_SCALE))


def capped_percent(numerator: str, denominator: str) -> Column:
    """Return ``percent`` capped at 100."""
    return percent(
        f"if({numerator} > {denominator}, {denominator}, {numerator})", denominator
    )


def change_percent(current: str, previous: str) -> Column:
    """Return the signed percentage change from ``previous`` to ``current``."""
    return percent(f"bigint({current}) - {previous}", previous)


def mean_rate(rate: str) -> Column:
    """Aggregate rates to their unweighted mean, ignoring nulls. ``avg`` on decimals would round twice."""
    return mean_rate_from_sum(f"sum({basis_points_sql(rate)})", f"count({rate})")


def basis_points_sql(rate: str) -> str:
    """Return SQL that converts a rate to integer basis points."""
    return f"bigint({rate} * 100)"


def mean_rate_from_sum(total_basis_points: str, count: str) -> Column:
    """Return the mean of ``count`` rates from their sum in basis points."""
    return _rate(rounded_ratio_sql(total_basis_points, count, 1))


def acceptance_rate(
    accepted: str = "accepted_applicants", applicants: str = "applicants"
) -> Column:
    """Return the percentage of applicants who were accepted. Not capped, so that data entry errors stay visible."""
    return percent(accepted, applicants)


def accepted_exceeds_applicants(
    accepted: str = "accepted_applicants", applicants: str = "applicants"
) -> Column:
    """Return whether the acceptance rate is above 100, which suggests a data entry error."""
    return F.expr(f"{applicants} > 0 AND {accepted} > {applicants}")


def dropout_rate(
    dropouts: str = "dropouts", enrolled: str = "total_enrolled"
) -> Column:
    """Return the percentage of enrolled students who dropped out during the term."""
    return capped_percent(dropouts, enrolled)


def graduation_rate(
    graduates: str = "graduates", enrolled: str = "total_enrolled"
) -> Column:
    """Return the percentage of enrolled students who graduated in the term. For cohorts, see ``cohorts.graduation``."""
    return capped_percent(graduates, enrolled)


def retention_rate(
    dropouts: str = "dropouts", enrolled: str = "total_enrolled"
) -> Column:
    """Return the percentage of enrolled students who did not drop out."""
    return percent(f"if({dropouts} > {enrolled}, 0, {enrolled} - {dropouts})", enrolled)


def outcome_rates() -> dict[str, Column]:
    """Return the dropout, graduation and retention rates shown in every summary, for ``withColumns``."""
    return {
        "dropout_rate": dropout_rate(),
        "graduation_rate": graduation_rate(),
        "retention_rate": retention_rate(),
    }


def net_shifter_balance(
    shifters_in: str = "shifters_in", shifters_out: str = "shifters_out"
) -> Column:
    """Return net transfers: positive if more students shifted into the program than out of it."""
    return F.expr(f"{shifters_in} - {shifters_out}")


def success_rate(
    graduation: str = "graduation_rate",
    retention: str = "retention_rate",
    dropout: str = "dropout_rate",
) -> Column:
    """Return ``(graduation + retention - dropout) / 2``, floored at 0, or null if any of the rates is null."""
    total_basis_points = f"bigint(({graduation} + {retention} - {dropout}) * 100)"
    return _rate(f"if({total_basis_points} < 0, 0, ({total_basis_points} + 1) div 2)")
