"""The Gold star schema: three dimensions, the fact table and two rollups."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termhouse.functions import periods, rates
from termhouse.operators.common import skew_join
from termhouse.operators.totals import (
    ROW_COUNTS,
    Silver,
    calendar,
    sum_by,
    compute_totals,
)
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import (
    DIM_PROGRAM,
    DIM_TIME,
    DIM_YEAR_LEVEL,
    FACT_SUM_COLUMNS,
    GROUP,
    PERIOD_KEY,
    PROGRAM_PERIOD_KEY,
)

# Year level, its name, and whether it exceeds the regular degree length.
YEAR_LEVELS = (
    (1, "Freshman", False),
    (2, "Sophomore", False),
    (3, "Junior", False),
    (4, "Senior", False),
    (5, "Super Senior", True),
    (6, "Extended", True),
)

PROGRAM_TOTALS = {
    "total_applicants": "applicants",
    "total_accepted": "accepted_applicants",
    "total_enrolled": "total_enrolled",
    "total_graduates": "graduates",
    "total_dropouts": "dropouts",
    "total_shifters_out": "shifters_out",
    "total_shifters_in": "shifters_in",
}
AVERAGED_RATES = (
    "acceptance_rate",
    "graduation_rate",
    "dropout_rate",
    "retention_rate",
)
TRENDS = {
    "enrollment_change_pct": "total_enrolled",
    "dropout_change_pct": "total_dropouts",
}
HEADLINE_TOTALS = ("total_enrolled", "total_graduates", "total_dropouts")

_COLLEGE_RATES = ("dropout_rate", "graduation_rate")
# Maps each stored college sum to the SQL for one program's contribution.
_COLLEGE_SUMS = {
    **{total: total for total in HEADLINE_TOTALS},
    "program_count": "1L",
    **{
        f"{rate}_sum": f"coalesce({rates.basis_points_sql(f'avg_{rate}')}, 0)"
        for rate in _COLLEGE_RATES
    },
    **{f"{rate}_count": f"bigint(avg_{rate} IS NOT NULL)" for rate in _COLLEGE_RATES},
}


class Dimensions(NamedTuple):
    """The three stored dimension tables, including their surrogate keys."""

    time: DataFrame
    program: DataFrame
    year_level: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> Dimensions:
        return cls(*map(warehouse.read, (DIM_TIME, DIM_PROGRAM, DIM_YEAR_LEVEL)))


def _previous_period(partition_columns: list[str], *value_columns: str) -> Column:
    """Return the row with the greatest sort key strictly below the current one, breaking ties by earliest academic year."""
    preceding_window = (
        Window.partitionBy(*partition_columns)
        .orderBy("sort_key")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.min(F.struct(F.negative("sort_key"), *PERIOD_KEY, *value_columns)).over(
        preceding_window
    )


def build_time_dimension(
    academic_periods: DataFrame, existing_dim: DataFrame
) -> DataFrame:
    """Build the time dimension with each period's labels and previous period.

    Existing periods keep their ``time_id``; it is null for new ones. The window is unpartitioned, which is safe
    because the calendar has only a few rows per year.
    """
    joined = academic_periods.alias("new").join(
        existing_dim.alias("old"), list(PERIOD_KEY), "full"
    )
    year_exprs = (
        f"coalesce(new.{column}, old.{column}) AS {column}"
        for column in ("year_start", "year_end")
    )
    return (
        joined.selectExpr("time_id", *PERIOD_KEY, *year_exprs, "false AS is_current")
        .withColumns(
            {
                "semester_label": periods.semester_label(),
                "full_label": periods.period_label(),
                "sort_key": periods.sort_key(),
            }
        )
        .withColumn("previous", _previous_period([]))
        .selectExpr(
            "* EXCEPT (previous)",
            *(f"previous.{column} AS previous_{column}" for column in PERIOD_KEY),
        )
    )


def build_program_dimension(programs: DataFrame, existing_dim: DataFrame) -> DataFrame:
    """Upsert the program catalogue into the existing dimension.

    Name, college and active flag are overwritten (SCD type 1); department and duration keep their original values.
    """

    def prefer_columns(preferred: str, fallback: str, *columns: str) -> list[str]:
        return [
            f"if({preferred}.present, {preferred}.{column}, {fallback}.{column}) AS {column}"
            for column in columns
        ]

    new = programs.selectExpr("*", "true AS present").alias("new")
    old = existing_dim.selectExpr("*", "true AS present").alias("old")
    return new.join(old, "program_code", "full").selectExpr(
        "program_id",
        "program_code",
        *prefer_columns("new", "old", "program_name", "college", "is_active"),
        *prefer_columns("old", "new", "department", "duration_years"),
        "if(old.present, if(new.present, 'updated', 'kept'), 'inserted') AS merge_action",
    )


def build_year_level_dimension(spark: SparkSession) -> DataFrame:
    """Build the static dimension of six year levels, using the level number as the id."""
    values_sql = ", ".join(
        f"({level}, {level}, '{name}', {is_irregular})"
        for level, name, is_irregular in YEAR_LEVELS
    )
    return spark.sql(
        f"VALUES {values_sql} AS levels ({', '.join(DIM_YEAR_LEVEL.columns)})"
    ).coalesce(1)


def build_fact_metrics(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Compute counts and rates per period, program, year level and gender, aggregated across majors.

    Rows whose period or program has no dimension row are dropped; ``find_unresolved_rows`` lists them.
    """
    return with_fact_rates(
        with_dimension_ids(compute_totals(silver, GROUP, FACT_SUM_COLUMNS), dimensions)
    )


def with_dimension_ids(groups: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace period, program and year level with their dimension ids, dropping unmatched rows."""
    return (
        groups.join(
            calendar(dimensions.time, *PERIOD_KEY, "time_id", "year_start"),
            list(PERIOD_KEY),
        )
        .join(
            F.broadcast(dimensions.year_level.select("year_level", "year_level_id")),
            "year_level",
        )
        .join(dimensions.program.select("program_code", "program_id"), "program_code")
        .drop(*PROGRAM_PERIOD_KEY, "year_level")
    )


def with_fact_rates(counts: DataFrame) -> DataFrame:
    """Add the rates and other metrics derived from the fact counts."""
    return counts.withColumns(
        {
            "acceptance_rate": rates.acceptance_rate(),
            **rates.outcome_rates(),
            "net_shifter_balance": rates.net_shifter_balance(),
            "acceptance_over_100": rates.accepted_exceeds_applicants(),
        }
    )


def find_unresolved_rows(silver: Silver) -> DataFrame:
    """Return the totals excluded from the fact table per period and program, flagging which lookup failed."""
    return (
        compute_totals(
            silver, PROGRAM_PERIOD_KEY, (*ROW_COUNTS, "total_enrolled", "dropouts")
        )
        .join(
            calendar(silver.periods, *PERIOD_KEY, "id AS period_id"),
            list(PERIOD_KEY),
            "left",
        )
        .join(
            silver.programs.selectExpr("program_code", "id AS program_id"),
            "program_code",
            "left",
        )
        .selectExpr(
            *PROGRAM_PERIOD_KEY,
            "period_id IS NULL AS period_missing",
            "program_id IS NULL AS program_missing",
            *ROW_COUNTS,
            "total_enrolled",
            "dropouts",
        )
        .filter("period_missing OR program_missing")
    )


def build_program_rollup(facts: DataFrame) -> DataFrame:
    """Compute totals and unweighted mean rates per program and period.

    A program has at most 24 fact rows per term, so one shuffle by program serves both this and ``with_trends``.
    """
    return (
        facts.repartition("program_id")
        .groupBy("program_id", "time_id", "year_start")
        .agg(
            *(
                F.expr(f"sum({column}) AS {total}")
                for total, column in PROGRAM_TOTALS.items()
            ),
            *(rates.mean_rate(rate).alias(f"avg_{rate}") for rate in AVERAGED_RATES),
        )
    )


def with_trends(rollup: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add period-over-period percent changes; null if the program has no row in the immediately preceding period."""
    period_columns = (
        *PERIOD_KEY,
        "sort_key",
        "previous_academic_year",
        "previous_semester",
    )
    is_preceding = "before.academic_year = previous_academic_year AND before.semester = previous_semester"
    return (
        rollup.join(calendar(dim_time, "time_id", *period_columns), "time_id")
        .withColumn("before", _previous_period(["program_id"], *TRENDS.values()))
        .withColumn("before", F.expr(f"CASE WHEN {is_preceding} THEN before END"))
        .withColumns(
            {
                trend: rates.change_percent(total, f"before.{total}")
                for trend, total in TRENDS.items()
            }
        )
        .drop("before", *period_columns)
    )


def build_program_performance(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the program performance table by adding trends to ``build_program_rollup``."""
    return with_trends(build_program_rollup(facts), dimensions.time)


def build_college_summary(performance: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute totals per college and period, with the unweighted means of its programs' mean rates."""
    return college_totals(compute_college_contributions(performance, dimensions))


def compute_college_contributions(
    performance: DataFrame, dimensions: Dimensions, sign: int = 1
) -> DataFrame:
    """Compute each program row's contribution to its college's sums. A ``sign`` of -1 retracts the contribution."""
    contribution_exprs = (
        f"{sign} * {expr} AS {name}" for name, expr in _COLLEGE_SUMS.items()
    )
    with_college = performance.join(
        dimensions.program.select("program_id", "college"), "program_id"
    )
    return with_college.selectExpr(
        "college", "time_id", "year_start", *contribution_exprs
    )


def college_totals(contributions: DataFrame) -> DataFrame:
    """Sum contributions and stored totals, and derive the mean rates. Colleges with no remaining programs are dropped."""
    sums = sum_by(
        contributions, ("college", "time_id", "year_start"), list(_COLLEGE_SUMS)
    ).filter("program_count > 0")
    return sums.withColumns(
        {
            f"avg_{rate}": rates.mean_rate_from_sum(f"{rate}_sum", f"{rate}_count")
            for rate in _COLLEGE_RATES
        }
    )


def college_changes(fact_deltas: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Sum signed fact deltas by originating batch, college and period."""
    rename_map = {
        "total_enrolled": "enrolled_change",
        "graduates": "graduates_change",
        "dropouts": "dropouts_change",
    }
    with_college = skew_join(
        fact_deltas,
        dimensions.program.select("program_code", "college"),
        ["program_code"],
    )
    return sum_by(
        with_college,
        ("bronze_batch_id", "college", *PERIOD_KEY),
        ("rows_applied", *rename_map),
    ).withColumnsRenamed(rename_map)


def with_dimension_labels(rows: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join the descriptive attributes for each dimension id present in ``rows``."""
    time_key = ["time_id", "year_start"]
    rows = rows.join(
        calendar(dimensions.time, *time_key, *PERIOD_KEY, "full_label AS period_label"),
        time_key,
    )
    if "year_level_id" in rows.columns:
        rows = rows.join(F.broadcast(dimensions.year_level), "year_level_id")
    if "program_id" in rows.columns:
        program_labels = dimensions.program.select(
            "program_id", "program_code", "program_name", "college"
        )
        rows = rows.join(program_labels, "program_id")
    return rows
