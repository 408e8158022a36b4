"""Summaries for management dashboards. Rates are computed from summed counts, never averaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termhouse.functions import rates
from termhouse.operators.common import skew_join
from termhouse.operators.ordering import rank_values
from termhouse.operators.totals import (
    Silver,
    build_program_histories,
    program_totals,
    compute_totals,
)
from termhouse.sources.scratch import materialize
from termhouse.tables import PERIOD_KEY, PROGRAM_PERIOD_KEY, RATE_TYPE

_HEADLINE_COUNTS = ("total_enrolled", "graduates", "dropouts")


def compute_institutional_success(silver: Silver) -> DataFrame:
    """Compute the composite success rate and its three component rates per program and period."""
    return (
        compute_totals(silver, PROGRAM_PERIOD_KEY, _HEADLINE_COUNTS)
        .withColumns(rates.outcome_rates())
        .select(
            *PROGRAM_PERIOD_KEY,
            "total_enrolled",
            "graduation_rate",
            "retention_rate",
            "dropout_rate",
        )
        .withColumn("success_rate", rates.success_rate())
    )


def build_institution_summary(silver: Silver) -> DataFrame:
    """Roll up counts and rates per period at the department, college and institution levels."""
    count_cols = ("total_enrolled", "new_students", "graduates", "dropouts")
    group_cols = [*PERIOD_KEY, "college", "department"]
    scope_sql = "elt(1 + grouping(college) + grouping(department), 'department', 'college', 'institution')"
    return (
        program_totals(silver, PERIOD_KEY, count_cols, ["college", "department"])
        .groupingSets([group_cols, group_cols[:-1], group_cols[:-2]], *group_cols)
        .agg(
            F.expr(f"{scope_sql} AS scope_level"),
            F.expr("count(*) AS program_count"),
            *(F.expr(f"sum({column}) AS {column}") for column in count_cols),
        )
        .withColumns(rates.outcome_rates())
        .select(
            *PERIOD_KEY,
            "scope_level",
            "college",
            "department",
            "program_count",
            *count_cols,
            "graduation_rate",
            "dropout_rate",
            "retention_rate",
        )
    )


def gender_breakdown(silver: Silver) -> DataFrame:
    """Compute enrollment share and rates by gender for each program and period, plus an ``All`` total row."""
    window = Window.partitionBy(*PROGRAM_PERIOD_KEY)
    return (
        compute_totals(silver, (*PROGRAM_PERIOD_KEY, "gender"), _HEADLINE_COUNTS)
        .repartition(*PROGRAM_PERIOD_KEY)
        .withColumn("gender", F.expr("explode(array(gender, 'All'))"))
        .groupBy(*PROGRAM_PERIOD_KEY, "gender")
        .agg(*(F.expr(f"sum({column}) AS {column}") for column in _HEADLINE_COUNTS))
        .withColumns(
            {
                "dropout_rate": rates.dropout_rate(),
                "graduation_rate": rates.graduation_rate(),
            }
        )
        .withColumn(
            "everyone",
            F.expr(
                "max(if(gender = 'All', struct(total_enrolled, dropout_rate), NULL))"
            ).over(window),
        )
        .select(
            *PROGRAM_PERIOD_KEY,
            "gender",
            *_HEADLINE_COUNTS,
            rates.percent("total_enrolled", "everyone.total_enrolled").alias(
                "enrolled_share"
            ),
            "dropout_rate",
            "graduation_rate",
            F.expr(
                f"CAST(dropout_rate - everyone.dropout_rate AS {RATE_TYPE}) AS dropout_gap"
            ),
        )
    )


def rank_programs(silver: Silver) -> DataFrame:
    """Rank each period's programs by retention (within their college and overall) and by size. Ties share a rank.

    A window partitioned by period would sort every program in one task, so ranks are computed from histograms.
    Each program is unpivoted into one row per ranking, so a single pass computes all three ranks.
    """
    program_cols = (*PROGRAM_PERIOD_KEY, "college", "total_enrolled", "retention_rate")
    programs_df = materialize(
        program_totals(silver, PERIOD_KEY, ("total_enrolled", "dropouts"), ["college"])
        .filter("total_enrolled > 0")
        .withColumn("retention_rate", rates.retention_rate())
        .select(*program_cols)
    )
    retention_sql = "bigint(retention_rate * 100)"
    rankings = {
        "college_rank": f"college, {retention_sql}",
        "overall_rank": f"'', {retention_sql}",
        "size_rank": "'', total_enrolled",
    }
    stack_args = ", ".join(
        f"'{rank_name}', {scope_and_score}"
        for rank_name, scope_and_score in rankings.items()
    )
    scores_df = programs_df.selectExpr(
        "*", f"stack({len(rankings)}, {stack_args}) AS (contest, field, score)"
    )
    group_cols = [*PERIOD_KEY, "contest", "field"]
    return (
        skew_join(
            scores_df,
            rank_values(scores_df, group_cols, "score"),
            [*group_cols, "score"],
        )
        .groupBy(*program_cols)
        .agg(
            *(
                F.expr(f"max(if(contest = '{rank_name}', rank, NULL)) AS {rank_name}")
                for rank_name in rankings
            )
        )
    )


def build_admission_funnel(enrollment_df: DataFrame) -> DataFrame:
    """Sum applicants, acceptances and entrants per program and academic year, with each stage's conversion rate."""
    return (
        enrollment_df.groupBy("academic_year", "program_code")
        .agg(
            F.expr("sum(applicants) AS applicants"),
            F.expr("sum(accepted_applicants) AS accepted_applicants"),
            F.expr("sum(new_students) + sum(transferees) AS entrants"),
            F.count_if(rates.accepted_exceeds_applicants()).alias("suspect_rows"),
        )
        .select(
            "academic_year",
            "program_code",
            "applicants",
            "accepted_applicants",
            "entrants",
            rates.acceptance_rate().alias("acceptance_rate"),
            rates.percent("entrants", "accepted_applicants").alias("yield_rate"),
            "suspect_rows",
        )
    )


def compute_shifter_balance(silver: Silver) -> DataFrame:
    """Compute each program's yearly net gain or loss from program changes, and its share of its college's outflow."""
    cumulative_window = Window.partitionBy("program_code").orderBy("year_start")
    balances_df = materialize(
        build_program_histories(
            silver, ["year_start"], ("shifters_in", "shifters_out"), ["college"]
        )
        .withColumn("net_balance", rates.net_shifter_balance())
        .withColumn("cumulative_balance", F.sum("net_balance").over(cumulative_window))
    )
    # A college may have any number of programs, so aggregate and join its total instead of using a window.
    outflows_df = balances_df.groupBy("college", "year_start").agg(
        F.sum("shifters_out").alias("college_outflow")
    )
    return skew_join(balances_df, outflows_df, ["college", "year_start"]).select(
        "program_code",
        "year_start",
        "college",
        "shifters_in",
        "shifters_out",
        "net_balance",
        "cumulative_balance",
        rates.percent("shifters_out", "college_outflow").alias("outflow_share"),
    )


def build_report_lines(silver: Silver) -> DataFrame:
    """Build the college report lines, one per program and period."""
    return program_totals(
        silver, PERIOD_KEY, _HEADLINE_COUNTS, ["college", "program_name"]
    )


def build_report_manifest(lines_df: DataFrame) -> DataFrame:
    """Compute control totals for each college's report, used to verify a delivery."""
    return lines_df.groupBy("college").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT program_code) AS program_count"),
        F.expr("sum(total_enrolled) AS total_enrolled"),
        F.expr("sum(graduates) AS total_graduates"),
        F.expr("sum(dropouts) AS total_dropouts"),
    )
