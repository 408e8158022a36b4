"""Central configuration of the weights and thresholds used by the business rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Business rule settings. Pass an instance to any rule to override them, e.g. ``Thresholds(at_risk_retention=60)``.

    Weights with up to four decimal places are treated as exact, so 0.35 means 35/100.
    """

    standard_program_years: int = 4
    max_program_years: int = 6
    super_senior_level: int = 5
    irregular_gap: int = 1
    high_risk_gap: int = 2

    dropout_weight: float = 0.40
    gap_weight: float = 0.35
    shifter_weight: float = 0.25
    low_risk_max: float = 0.25
    moderate_risk_max: float = 0.50
    high_risk_max: float = 0.75

    at_risk_retention: float = 50
    survival_semesters: int = 8

    def __post_init__(self) -> None:
        if min(self.dropout_weight, self.gap_weight, self.shifter_weight) < 0:
            raise ValueError("risk weights cannot be negative")
        if not self.low_risk_max <= self.moderate_risk_max <= self.high_risk_max:
            raise ValueError("risk cutoffs must rise from low to high")
        if self.max_program_years < 2:
            raise ValueError("max_program_years must be at least 2")


DEFAULT_THRESHOLDS = Thresholds()
