"""Analytics queries for student status, dropout risk, cohorts, trends and management summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termhouse.operators import cohorts, profiles, standing, summaries, trends
from termhouse.operators.totals import Silver
from termhouse.sources import reports
from termhouse.sources.scratch import new_scratch_path
from termhouse.sources.snapshot import Snapshot
from termhouse.tables import COHORT_CENSUS, PROGRAMS, SILVER_ENROLLMENT


def status_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return all statuses that apply to each student group."""
    return standing.compute_status_flags(Silver.read(Snapshot(spark, folder)))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count groups and students by status, college and period."""
    return standing.compute_status_counts(Silver.read(Snapshot(spark, folder)))


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dropout risk score for each class."""
    return standing.risk_scores(Silver.read(Snapshot(spark, folder)))


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each college's enrollment by risk level."""
    return standing.risk_summary(Silver.read(Snapshot(spark, folder)))


def at_risk_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Find classes with a retention rate below 50%."""
    return standing.find_at_risk_classes(Silver.read(Snapshot(spark, folder)))


def super_senior_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count students enrolled beyond their program's duration."""
    return standing.compute_super_senior_load(Silver.read(Snapshot(spark, folder)))


def semesters_remaining(spark: SparkSession, folder: str) -> DataFrame:
    """Count each college's students by number of semesters remaining."""
    return standing.semesters_remaining(Silver.read(Snapshot(spark, folder)))


def cohort_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival rate of each entering cohort by semester."""
    return cohorts.compute_survival(Silver.read(Snapshot(spark, folder)))


def year_level_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each cohort's actual and expected year levels."""
    return cohorts.compute_level_progression(
        Snapshot(spark, folder).read(COHORT_CENSUS)
    )


def cohort_graduation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute graduation rates by admission cohort."""
    snapshot = Snapshot(spark, folder)
    return cohorts.graduation(snapshot.read(COHORT_CENSUS), snapshot.read(PROGRAMS))


def calendar_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute term-over-term and year-over-year enrollment changes."""
    return trends.compute_calendar_trend(Silver.read(Snapshot(spark, folder)))


def missing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each program's reported terms."""
    return trends.find_missing_periods(Silver.read(Snapshot(spark, folder)))


def headcount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each headcount against the previous headcount, arrivals and departures."""
    return trends.headcount_reconciliation(Silver.read(Snapshot(spark, folder)))


def enrollment_decline_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find programs whose enrollment declined in consecutive years."""
    return trends.find_decline_streaks(Silver.read(Snapshot(spark, folder)))


def enrollment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find headcount outliers relative to each class's median enrollment."""
    return trends.find_outliers(Silver.read(Snapshot(spark, folder)))


def institutional_success(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the composite success rate per program and period."""
    return summaries.compute_institutional_success(Silver.read(Snapshot(spark, folder)))


def institution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the executive summary at the institution, college and department levels."""
    return summaries.build_institution_summary(Silver.read(Snapshot(spark, folder)))


def gender_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down enrollment and outcomes by gender for each program and period."""
    return summaries.gender_breakdown(Silver.read(Snapshot(spark, folder)))


def program_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank programs by retention rate and by enrollment."""
    return summaries.rank_programs(Silver.read(Snapshot(spark, folder)))


def shifter_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute student inflow, outflow and net balance from program changes."""
    return summaries.compute_shifter_balance(Silver.read(Snapshot(spark, folder)))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate dropout rate quantiles per period and year level."""
    return profiles.compute_dropout_rate_quantiles(Silver.read(Snapshot(spark, folder)))


def admission_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the admission funnel of applicants, accepted applicants and entrants."""
    return summaries.build_admission_funnel(
        Snapshot(spark, folder).read(SILVER_ENROLLMENT)
    )


def college_report_export(
    spark: SparkSession, folder: str, exports: str | None = None
) -> DataFrame:
    """Export a CSV report per college (to the shared scratch folder by default) and return a manifest of the contents."""
    silver = Silver.read(Snapshot(spark, folder))
    exports = exports or new_scratch_path(spark, "exports")
    reports.write_college_reports(summaries.build_report_lines(silver), exports)
    return summaries.build_report_manifest(reports.read_college_reports(spark, exports))
