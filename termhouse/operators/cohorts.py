"""Cohort analysis: year level progression, survival and graduation rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termhouse.functions import rates, risk, standing
from termhouse.functions.standing import SEMESTERS_PER_YEAR
from termhouse.operators.totals import Silver, build_program_histories
from termhouse.sources.scratch import materialize
from termhouse.thresholds import DEFAULT_THRESHOLDS, Thresholds

_STUDY_YEAR = "year_start - admission_year + 1"


def compute_level_progression(
    census: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each cohort's year levels with the level expected from its years since admission."""
    key = ["program_code", "admission_year", "year_start", "year_level"]
    years_column = "years_since_admission"
    level_gap = standing.level_gap("year_level", years_column, thresholds)
    return (
        census.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))
        .groupBy(*key)
        .agg(F.expr("coalesce(sum(head_count), 0) AS head_count"))
        .withColumn(years_column, F.expr(_STUDY_YEAR))
        .withColumns(
            {
                "expected_level": standing.expected_level(years_column, thresholds),
                "level_gap": level_gap,
                "is_irregular": standing.is_irregular(
                    "year_level", years_column, thresholds
                ),
                "high_risk": level_gap >= thresholds.high_risk_gap,
            }
        )
    )


def compute_survival(
    silver: Silver, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the percentage of each entry cohort still enrolled in each regular semester.

    The sheets have no admission year, so cohorts are inferred from year levels: level 1 in the entry year,
    level 2 a year later, and so on. Each reported term is assigned to every cohort whose studies span it.
    """
    max_level = -(-thresholds.survival_semesters // SEMESTERS_PER_YEAR)
    cohort_window = Window.partitionBy("program_code", "entry_year")
    return (
        build_program_histories(
            silver,
            ("year_start", "semester", "year_level"),
            ["total_enrolled"],
            ["duration_years"],
        )
        .filter(f"semester BETWEEN 1 AND {SEMESTERS_PER_YEAR}")
        .withColumn("level", F.expr(f"explode(sequence(1, {max_level}))"))
        .filter("level <= duration_years")
        .groupBy(
            "program_code",
            F.expr("year_start - level + 1 AS entry_year"),
            F.expr(f"{SEMESTERS_PER_YEAR} * (level - 1) + semester AS term_no"),
        )
        .agg(F.expr("sum(if(year_level = level, total_enrolled, 0)) AS enrolled"))
        .filter(f"term_no <= {thresholds.survival_semesters}")
        .withColumn(
            "cohort_size",
            F.expr("max(if(term_no = 1, enrolled, 0))").over(cohort_window),
        )
        .filter("cohort_size > 0")
        .select("program_code", "entry_year", "term_no", "cohort_size", "enrolled")
        .withColumn("survival_pct", rates.percent("enrolled", "cohort_size"))
        .withColumn("at_risk", risk.is_at_risk("survival_pct", thresholds))
        .withColumn(
            "first_at_risk_term",
            F.expr("min(CASE WHEN at_risk THEN term_no END)").over(cohort_window),
        )
    )


def graduation(census: DataFrame, programs: DataFrame) -> DataFrame:
    """Compute each admission cohort's overall and on-time graduation rates, relative to its size at entry.

    A cohort is mature once the census reaches the last year of its program.
    """
    cohorts = materialize(
        census.filter("year_start >= admission_year")
        .groupBy("program_code", "admission_year", "year_start")
        .agg(
            *(
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in ("head_count", "graduates")
            )
        )
        .join(programs.select("program_code", "duration_years"), "program_code")
        .groupBy("program_code", "admission_year", "duration_years")
        .agg(
            F.expr(f"sum(if({_STUDY_YEAR} = 1, head_count, 0)) AS cohort_size"),
            F.expr("sum(graduates) AS graduates"),
            F.expr(
                f"sum(if({_STUDY_YEAR} <= duration_years, graduates, 0)) AS on_time_graduates"
            ),
            F.expr("max(year_start) AS last_counted"),
        )
    )
    latest_census_year = cohorts.agg(F.max("last_counted")).scalar()
    return cohorts.filter("cohort_size > 0").select(
        "program_code",
        "admission_year",
        "cohort_size",
        "graduates",
        "on_time_graduates",
        rates.capped_percent("graduates", "cohort_size").alias("graduation_rate"),
        rates.capped_percent("on_time_graduates", "cohort_size").alias("on_time_rate"),
        (F.expr("admission_year + duration_years - 1") <= latest_census_year).alias(
            "is_mature"
        ),
    )
