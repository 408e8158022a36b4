"""Queries that build and serve the Gold star schema and run the warehouse pipeline end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termhouse.operators import gold, totals
from termhouse.operators.bronze import filter_active, read_bronze_tables
from termhouse.operators.common import union_all
from termhouse.operators.gold import Dimensions
from termhouse.operators.sheets import Inbox
from termhouse.operators.silver import outline, classify_row_changes, standardize
from termhouse.operators.totals import Silver
from termhouse.plans import gold_build, gold_views, silver_merge
from termhouse.plans.warehouse_run import (
    bring_up_to_date,
    reinstate,
    run_warehouse,
    withdraw,
)
from termhouse.sources.scratch import Scratch
from termhouse.sources.snapshot import Snapshot
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import (
    ACADEMIC_PERIODS,
    COLLEGE_CHANGES,
    COLLEGE_SUMMARY,
    FACT_METRICS,
    GROUP,
    PERIOD_KEY,
    PROGRAM_ALIASES,
    PROGRAM_PERFORMANCE,
    PROGRAMS,
    TRANSFORMATION_LOG,
    Table,
)
from termhouse.template import SHEETS

_WITHDRAWN_FILES = r"_(rev2|draft)\.xlsx\z"
_HEADLINES = (*gold.HEADLINE_TOTALS, "avg_dropout_rate", "enrollment_change_pct")
_NATURAL_KEYS = {
    FACT_METRICS: GROUP,
    PROGRAM_PERFORMANCE: ("program_code", *PERIOD_KEY),
    COLLEGE_SUMMARY: ("college", *PERIOD_KEY),
}


def read_with_natural_keys(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a Gold table's measures with natural keys in place of surrogate keys."""
    internal_columns = (*table.key, *table.bookkeeping, "year_start", "refreshed_at")
    measures = [column for column in table.columns if column not in internal_columns]
    return gold.with_dimension_labels(
        warehouse.read(table), Dimensions.read(warehouse)
    ).selectExpr(*_NATURAL_KEYS[table], *measures)


def college_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Compare college totals between two warehouse states and count each college's renamed programs."""
    join_keys = list(_NATURAL_KEYS[COLLEGE_SUMMARY])
    old_names = before.read(PROGRAMS).selectExpr(
        "program_code", "program_name AS old_name"
    )
    rename_counts = (
        gold.with_dimension_labels(
            after.read(PROGRAM_PERFORMANCE), Dimensions.read(after)
        )
        .join(old_names, "program_code")
        .groupBy(*join_keys)
        .agg(F.expr("count_if(program_name != old_name) AS renamed_programs"))
    )
    totals_before = read_with_natural_keys(before, COLLEGE_SUMMARY).selectExpr(
        *join_keys, "total_enrolled AS enrolled_before"
    )
    comparison = totals_before.join(
        read_with_natural_keys(after, COLLEGE_SUMMARY), join_keys, "full"
    ).join(rename_counts, join_keys, "left")
    return comparison.fillna(0, "renamed_programs")


def compare_alias_totals(before: Warehouse, after: Warehouse) -> DataFrame:
    """Compare program totals between two warehouse states, including each program's code after alias resolution."""
    join_keys = list(_NATURAL_KEYS[PROGRAM_PERFORMANCE])
    aliases = after.read(PROGRAM_ALIASES).selectExpr(
        "alias_code AS program_code", "resolved_code", "alias_status"
    )
    return (
        read_with_natural_keys(before, PROGRAM_PERFORMANCE)
        .selectExpr(*join_keys, "total_enrolled AS enrolled_before")
        .join(read_with_natural_keys(after, PROGRAM_PERFORMANCE), join_keys, "full")
        .join(aliases.distinct(), "program_code", "left")
        .selectExpr(
            *join_keys,
            "coalesce(resolved_code, program_code) AS resolved_code",
            "coalesce(alias_status, 'none') AS alias_status",
            "enrolled_before",
            *_HEADLINES,
        )
    )


def college_overview_sql(schema: str) -> str:
    """Build the dashboard SQL for enrollment and program metrics per college and period from the views in ``schema``."""
    return f"""
        WITH groups AS (
            SELECT college, academic_year, semester, period_label, count(*) AS group_count,
                sum(total_enrolled) AS total_enrolled, sum(new_students) AS new_students
            FROM {schema}.v_enrollment_summary GROUP BY ALL
        ), programs AS (
            SELECT college, academic_year, semester, count(*) AS program_count,
                count_if(enrollment_change_pct < 0) AS declining_programs,
                min(struct(-total_enrolled, program_code)).program_code AS largest_program
            FROM {schema}.v_program_kpis GROUP BY ALL
        )
        SELECT * FROM groups JOIN programs USING (college, academic_year, semester)"""


def build_warehouse_from_bronze(snapshot: Snapshot) -> Warehouse:
    """Create a warehouse from the snapshot's Bronze and lookup tables, then build Silver and Gold from them."""
    warehouse = snapshot.working_copy(
        *(sheet.bronze for sheet in SHEETS), ACADEMIC_PERIODS, PROGRAMS
    )
    bring_up_to_date(warehouse)
    return warehouse


def _prepare_star_schema(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, Dimensions, DataFrame]:
    """Create a warehouse, write its dimensions, and build the fact rows without writing them."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy()
    silver = Silver.read(snapshot)
    dimensions = gold_build.sync_dimensions(warehouse, silver)
    return warehouse, dimensions, gold.build_fact_metrics(silver, dimensions)


def _build_warehouse_with_facts(spark: SparkSession, folder: str) -> Warehouse:
    warehouse, _, facts = _prepare_star_schema(spark, folder)
    gold_build.upsert_measures(warehouse, FACT_METRICS, facts)
    return warehouse


def _build_warehouse_with_program_totals(spark: SparkSession, folder: str) -> Warehouse:
    warehouse, dimensions, facts = _prepare_star_schema(spark, folder)
    gold_build.upsert_measures(
        warehouse,
        PROGRAM_PERFORMANCE,
        gold.build_program_performance(facts, dimensions),
    )
    return warehouse


def gold_fact_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table and return it: counts and rates per period, program, year level and gender."""
    return read_with_natural_keys(
        _build_warehouse_with_facts(spark, folder), FACT_METRICS
    )


def gold_program_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Write the program totals and return them, with mean rates and the period-over-period change."""
    return read_with_natural_keys(
        _build_warehouse_with_program_totals(spark, folder), PROGRAM_PERFORMANCE
    )


def gold_college_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary per college and period and return it."""
    warehouse, dimensions, facts = _prepare_star_schema(spark, folder)
    gold_build.upsert_measures(
        warehouse,
        COLLEGE_SUMMARY,
        gold.build_college_summary(gold.build_program_rollup(facts), dimensions),
    )
    return read_with_natural_keys(warehouse, COLLEGE_SUMMARY)


def gold_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all six Gold tables and report their row counts and control totals."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy()
    gold_build.rebuild_gold(warehouse, Silver.read(snapshot)).raise_if_failed()
    return gold_build.build_table_report(warehouse)


def gold_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the time dimension and return it."""
    snapshot = Snapshot(spark, folder)
    return gold_build.sync_time_dimension(
        snapshot.working_copy(), snapshot.read(ACADEMIC_PERIODS)
    )


def gold_unresolved_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report the Silver rows excluded from Gold because they have no matching period or program."""
    return gold.find_unresolved_rows(Silver.read(Snapshot(spark, folder)))


def enrollment_outcomes_join(spark: SparkSession, folder: str) -> DataFrame:
    """Combine enrollment and outcome counts for each major."""
    return totals.combine_enrollment_and_outcomes(Silver.read(Snapshot(spark, folder)))


def _read_view(warehouse: Warehouse, view: str) -> DataFrame:
    return gold_views.select_from_views(
        warehouse, f"SELECT * EXCEPT (refreshed_at) FROM {view}"
    )


def view_enrollment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Select from the main dashboard view, ``v_enrollment_summary``. Facts are stored first unless they already are."""
    if not (warehouse := Warehouse(spark, folder)).parts(FACT_METRICS):
        warehouse = _build_warehouse_with_facts(spark, folder)
    return _read_view(warehouse, gold_views.ENROLLMENT_SUMMARY_VIEW)


def view_program_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Query the comparison view, ``v_program_kpis``, building the program totals first if they are missing."""
    if not (warehouse := Warehouse(spark, folder)).parts(PROGRAM_PERFORMANCE):
        warehouse = _build_warehouse_with_program_totals(spark, folder)
    return _read_view(warehouse, gold_views.PROGRAM_KPIS_VIEW)


def warehouse_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploaded workbooks into a warehouse seeded with only the program catalog; return the college summary."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy(PROGRAMS)
    run_warehouse(warehouse, Inbox.read(snapshot))
    return read_with_natural_keys(warehouse, COLLEGE_SUMMARY)


def silver_rebuild_after_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from Bronze, soft-delete drafts and second revisions, and report changes per program and period."""
    warehouse = build_warehouse_from_bronze(Snapshot(spark, folder))
    silver_before = {sheet: warehouse.read(sheet.silver) for sheet in SHEETS}
    totals_before = read_with_natural_keys(warehouse, PROGRAM_PERFORMANCE)

    withdraw(
        warehouse,
        union_all(read_bronze_tables(warehouse).values()).filter(
            F.col("source_file").rlike(_WITHDRAWN_FILES)
        ),
    )
    join_keys = list(_NATURAL_KEYS[PROGRAM_PERFORMANCE])
    row_changes = union_all(
        classify_row_changes(rows_before, warehouse.read(sheet.silver))
        for sheet, rows_before in silver_before.items()
    )
    return (
        row_changes.groupBy(*join_keys)
        .agg(
            F.count_if("restored").alias("restored_rows"),
            F.count_if("removed").alias("removed_rows"),
        )
        .join(
            totals_before.selectExpr(*join_keys, "total_enrolled AS enrolled_before"),
            join_keys,
        )
        .join(
            read_with_natural_keys(warehouse, PROGRAM_PERFORMANCE).select(
                *join_keys, *_HEADLINES
            ),
            join_keys,
            "left",
        )
    )


def reinstatement_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from Bronze, restore all soft-deleted rows, and report changes per program and period.

    ``regained_rows`` counts the Silver rows that are new, and ``replaced_rows`` those that now come from another batch.
    """
    warehouse = build_warehouse_from_bronze(Snapshot(spark, folder))
    silver_before = {sheet: warehouse.read(sheet.silver) for sheet in SHEETS}
    totals_before = read_with_natural_keys(warehouse, PROGRAM_PERFORMANCE)

    reinstate(
        warehouse,
        union_all(read_bronze_tables(warehouse).values()).filter("is_deleted"),
    )
    join_keys = list(_NATURAL_KEYS[PROGRAM_PERFORMANCE])
    reverse_changes = union_all(
        classify_row_changes(warehouse.read(sheet.silver), rows_before)
        for sheet, rows_before in silver_before.items()
    )
    return (
        reverse_changes.groupBy(*join_keys)
        .agg(
            F.count_if("removed").alias("regained_rows"),
            F.count_if("restored").alias("replaced_rows"),
        )
        .join(
            totals_before.selectExpr(*join_keys, "total_enrolled AS enrolled_before"),
            join_keys,
            "left",
        )
        .join(
            read_with_natural_keys(warehouse, PROGRAM_PERFORMANCE).select(
                *join_keys, *_HEADLINES
            ),
            join_keys,
        )
    )


def corrections_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold from the existing Silver tables, process pending batches, and report each batch's impact per college."""
    layer_tables = (table for sheet in SHEETS for table in (sheet.bronze, sheet.silver))
    warehouse = Snapshot(spark, folder).working_copy(
        *layer_tables, TRANSFORMATION_LOG, ACADEMIC_PERIODS, PROGRAMS
    )
    with Scratch(spark) as scratch:
        bronze_tables = read_bronze_tables(warehouse).items()
        summaries = {
            sheet: scratch.materialize(outline(standardize(filter_active(df), sheet)))
            for sheet, df in bronze_tables
        }
        silver_merge.register_periods(warehouse, union_all(summaries.values()))
        silver_merge.register_programs(warehouse, summaries)
    gold_build.refresh_gold(warehouse).raise_if_failed()

    run_warehouse(warehouse, label="corrections")
    changes = warehouse.read(COLLEGE_CHANGES).drop("refreshed_at")
    current_totals = read_with_natural_keys(warehouse, COLLEGE_SUMMARY)
    comparison = changes.join(current_totals, list(_NATURAL_KEYS[COLLEGE_SUMMARY]))
    return comparison.select(
        *changes.columns, "total_enrolled", "program_count", "avg_dropout_rate"
    )
