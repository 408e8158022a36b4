"""Reports that apply the status, progression and risk rules to Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termhouse.functions import rates, risk, standing
from termhouse.operators.totals import (
    Silver,
    build_program_histories,
    program_totals,
    compute_totals,
)
from termhouse.tables import CLASS_KEY, GROUP, PERIOD_KEY, PROGRAM_PERIOD_KEY
from termhouse.thresholds import DEFAULT_THRESHOLDS, Thresholds

_STATUS_COUNTS = ("total_enrolled", *standing.COUNTED_STATUSES.values())
_RISK_COUNTS = ("total_enrolled", "dropouts", "shifters_out")


def compute_status_flags(
    silver: Silver, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all statuses that apply to each period, program, year level and gender."""
    groups_df = compute_totals(silver, GROUP, _STATUS_COUNTS)
    return groups_df.select(
        *GROUP, "total_enrolled", standing.statuses(thresholds).alias("statuses")
    )


def compute_status_counts(
    silver: Silver, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count groups, programs and students per college, period and status. A group counts under each of its statuses."""
    return (
        build_program_histories(
            silver, (*PERIOD_KEY, "year_level", "gender"), _STATUS_COUNTS, ["college"]
        )
        .withColumn("status", F.explode(F.split(standing.statuses(thresholds), ",")))
        .filter("status != ''")
        .groupBy("college", *PERIOD_KEY, "status")
        .agg(
            F.count("*").alias("group_count"),
            F.count_distinct("program_code").alias("program_count"),
            F.sum(standing.student_count_for_status("status")).alias("students"),
        )
    )


def _with_risk(classes_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    scored_df = classes_df.withColumns(risk.risk_columns(thresholds))
    return scored_df.withColumn(
        "risk_level", risk.risk_level(thresholds=thresholds)
    ).drop("dropouts", "shifters_out")


def risk_scores(
    silver: Silver, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the dropout risk score, its components and the risk level per period, program and year level."""
    return _with_risk(compute_totals(silver, CLASS_KEY, _RISK_COUNTS), thresholds)


def risk_summary(
    silver: Silver, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize enrollment per college, period and risk level, with the highest-risk class in each."""
    df = program_totals(
        silver, (*PERIOD_KEY, "year_level"), _RISK_COUNTS, ["college"]
    ).filter("total_enrolled > 0")
    return (
        _with_risk(df, thresholds)
        .groupBy("college", *PERIOD_KEY, "risk_level")
        .agg(
            F.count("*").alias("group_count"),
            F.sum("total_enrolled").alias("total_enrolled"),
            F.max("risk_score").alias("top_score"),
            F.min(
                F.struct(F.negative("risk_score"), "program_code", "year_level")
            ).alias("worst"),
        )
        .withColumn(
            "all_bands",
            F.sum("total_enrolled").over(Window.partitionBy("college", *PERIOD_KEY)),
        )
        .select(
            "college",
            *PERIOD_KEY,
            "risk_level",
            "group_count",
            "total_enrolled",
            rates.percent("total_enrolled", "all_bands").alias("enrolled_share"),
            "top_score",
            F.expr("worst.program_code AS top_program_code"),
            F.expr("worst.year_level AS top_year_level"),
        )
    )


def find_at_risk_classes(
    silver: Silver, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the classes whose retention rate for a term is low enough to be at risk."""
    return (
        compute_totals(silver, CLASS_KEY, ("total_enrolled", "dropouts"))
        .withColumn("retention_rate", rates.retention_rate())
        .filter(risk.is_at_risk("retention_rate", thresholds))
    )


def compute_super_senior_load(
    silver: Silver, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count students enrolled beyond their program's duration, and those at or above ``super_senior_level``."""
    enrolled = F.col("total_enrolled")
    is_irregular_level = F.expr(f"year_level >= {thresholds.super_senior_level}")
    return (
        program_totals(
            silver, (*PERIOD_KEY, "year_level"), ["total_enrolled"], ["duration_years"]
        )
        .groupBy(*PROGRAM_PERIOD_KEY, "duration_years")
        .agg(
            F.sum(enrolled).alias("total_enrolled"),
            F.sum(F.when(standing.is_super_senior(), enrolled).otherwise(0)).alias(
                "super_seniors"
            ),
            F.sum(F.when(is_irregular_level, enrolled).otherwise(0)).alias(
                "irregular_level_students"
            ),
        )
        .withColumn(
            "super_senior_pct", rates.percent("super_seniors", "total_enrolled")
        )
    )


def semesters_remaining(silver: Silver) -> DataFrame:
    """Count students by semesters until graduation for each college and period, with a cumulative total."""
    cumulative_window = Window.partitionBy("college", *PERIOD_KEY).orderBy(
        "semesters_remaining"
    )
    return (
        program_totals(
            silver,
            (*PERIOD_KEY, "year_level"),
            ["total_enrolled"],
            ["college", "duration_years"],
        )
        .groupBy(
            "college",
            *PERIOD_KEY,
            standing.semesters_remaining().alias("semesters_remaining"),
        )
        .agg(F.sum("total_enrolled").alias("students"))
        .withColumn("students_within", F.sum("students").over(cumulative_window))
    )
