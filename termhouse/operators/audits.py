"""Cross-layer audits: log reconciliation, batch lineage and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.functions import periods, row_warnings
from termhouse.functions.spellings import NOT_SPECIFIED
from termhouse.operators import ordering
from termhouse.operators.bronze import filter_active
from termhouse.operators.common import (
    with_pushdown_barrier,
    is_done,
    skew_join,
    union_all,
)
from termhouse.operators.silver import (
    MATCHING_KEY,
    filter_clean,
    normalize_spellings,
    standardize,
)
from termhouse.operators.totals import Silver, calendar, compute_totals
from termhouse.sources.scratch import materialize
from termhouse.tables import CLASS_KEY, NATURAL_KEY, PERIOD_KEY
from termhouse.template import ENROLLMENT, OUTCOMES, Sheet

_BATCH_KEY = ["target_table", "batch_id"]


def reconcile_batches(
    bronze: Mapping[Sheet, DataFrame], ingestion_log: DataFrame
) -> DataFrame:
    """Reconcile each batch's Bronze row count with its latest ingestion log entry."""
    bronze_rows = union_all(
        df.selectExpr(
            f"'{sheet.bronze.name}' AS target_table", "batch_id", "is_deleted"
        )
        for sheet, df in bronze.items()
    )
    latest_entries = (
        ingestion_log.groupBy(*_BATCH_KEY)
        .agg(F.expr("max(struct(started_at, id, rows_inserted, status)) AS entry"))
        .selectExpr(*_BATCH_KEY, "entry.rows_inserted AS logged_rows", "entry.status")
    )
    verdict = (
        F.when(F.expr("status IS NULL"), "unlogged")
        .when(~is_done(), "unfinished")
        .when(F.expr("logged_rows != stored_rows"), "miscounted")
        .otherwise("ok")
    )
    return (
        bronze_rows.groupBy(*_BATCH_KEY)
        .agg(
            F.expr("count(*) AS stored_rows"),
            F.expr("count_if(is_deleted) AS deleted_rows"),
        )
        .join(latest_entries, _BATCH_KEY, "left")
        .withColumn("verdict", verdict)
        .withColumnRenamed("status", "logged_status")
    )


def find_pending_batches(
    bronze: Mapping[Sheet, DataFrame], transformation_log: DataFrame
) -> DataFrame:
    """Return the batches not yet transformed into each Silver table, with their attempt counts."""
    active_rows = union_all(
        filter_active(df).selectExpr(
            f"'{sheet.silver.name}' AS target_table", "batch_id", "ingested_at"
        )
        for sheet, df in bronze.items()
    )
    attempts = transformation_log.groupBy(
        "target_table", F.expr("bronze_batch_id AS batch_id")
    ).agg(
        F.bool_or(is_done()).alias("done"),
        F.expr("count(DISTINCT started_at) AS attempts"),
        F.expr("max(struct(started_at, id, status, error_message)) AS last"),
    )
    return (
        active_rows.groupBy(*_BATCH_KEY)
        .agg(
            F.expr("count(*) AS active_rows"),
            F.expr("min(ingested_at) AS first_ingested"),
        )
        .join(attempts, _BATCH_KEY, "left")
        .filter("done IS NOT TRUE")
        .selectExpr(
            *_BATCH_KEY,
            "active_rows",
            "first_ingested",
            "coalesce(attempts, 0) AS attempts",
            "last.status AS last_status",
            "last.error_message AS last_error",
        )
    )


def _union_silver_tables(silver: Silver, *columns: str) -> DataFrame:
    tables = {ENROLLMENT: silver.enrollment, OUTCOMES: silver.outcomes}
    return union_all(
        df.selectExpr(f"'{sheet.silver.name}' AS target_table", *columns)
        for sheet, df in tables.items()
    )


def build_batch_lineage(
    silver: Silver, ingestion_log: DataFrame, transformation_log: DataFrame
) -> DataFrame:
    """Return each Silver batch's source file, row and program counts, and whether its transformation was logged."""
    is_enrollment, is_outcome = (
        F.expr(f"target_table = '{s.silver.name}'") for s in (ENROLLMENT, OUTCOMES)
    )
    batch_stats = (
        _union_silver_tables(
            silver, "bronze_batch_id", "program_code", "transformed_at"
        )
        .groupBy("bronze_batch_id")
        .agg(
            F.max("transformed_at").alias("last_transformed"),
            F.count_if(is_enrollment).alias("enrollment_rows"),
            F.count_if(is_outcome).alias("outcome_rows"),
            F.count_distinct("program_code").alias("program_count"),
        )
    )
    first_loads = ingestion_log.groupBy(F.expr("batch_id AS bronze_batch_id")).agg(
        F.expr("min(struct(started_at, id, source_file)) AS load")
    )
    run_stats = transformation_log.groupBy("bronze_batch_id").agg(
        F.expr("count_if(status = 'failed') AS failures"),
        F.bool_or(is_done() & is_enrollment).alias("enrollment_logged"),
        F.bool_or(is_done() & is_outcome).alias("outcomes_logged"),
    )
    return (
        batch_stats.join(first_loads, "bronze_batch_id", "left")
        .join(run_stats, "bronze_batch_id", "left")
        .selectExpr(
            "bronze_batch_id",
            "load.source_file",
            "load.started_at AS load_started",
            "last_transformed",
            "enrollment_rows",
            "outcome_rows",
            "program_count",
            "coalesce(failures, 0) AS failed_transformations",
            """(enrollment_rows = 0 OR enrollment_logged IS TRUE) AND (outcome_rows = 0 OR outcomes_logged IS TRUE)
            AS fully_logged""",
        )
    )


def find_integrity_violations(silver: Silver) -> DataFrame:
    """Return one row per Silver row and violation: duplicate key, invalid period or lookup mismatch."""
    key = [*MATCHING_KEY, "target_table"]
    keyed_rows = _union_silver_tables(
        silver,
        "id",
        *CLASS_KEY,
        "coalesce(major, '') AS major",
        f"coalesce(gender, '{NOT_SPECIFIED}') AS gender",
    )
    duplicate_keys = (
        keyed_rows.groupBy(*key)
        .agg(F.expr("min(id) AS first_id"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    duplicate_rows = skew_join(keyed_rows, materialize(duplicate_keys), key).filter(
        "id > first_id"
    )

    period_lookup = calendar(
        silver.periods, "id AS period_id", *PERIOD_KEY, "true AS period_known"
    )
    program_lookup = silver.programs.selectExpr(
        "id AS program_id", "program_code AS listed_code", "college AS listed_college"
    )
    checks = {
        "invalid_year": ~periods.is_valid_academic_year(),
        "invalid_semester": ~periods.is_valid_semester(),
        "period_mismatch": F.expr("period_known IS NULL"),
        "program_mismatch": F.expr("program_code IS DISTINCT FROM listed_code"),
        "college_mismatch": F.expr("college IS DISTINCT FROM listed_college"),
    }
    failed_checks = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        _union_silver_tables(
            silver,
            "id",
            "period_id",
            "program_id",
            *PERIOD_KEY,
            "program_code",
            "college",
        )
        .join(period_lookup, ["period_id", *PERIOD_KEY], "left")
        .transform(skew_join, program_lookup, ["program_id"], "left")
        .withColumn("failed", failed_checks)
        .selectExpr(
            "target_table", "id", "explode(split(nullif(failed, ''), ',')) AS problem"
        )
        .unionByName(
            duplicate_rows.selectExpr("target_table", "id", "'repeated_key' AS problem")
        )
    )


def build_enrollment_warnings(bronze: DataFrame) -> DataFrame:
    """Return one row per active Bronze enrollment row and data quality warning."""
    warning = F.explode(row_warnings.enrollment_warnings()).alias("warning")
    return normalize_spellings(filter_active(bronze)).select("id", warning, "batch_id")


def find_overcounted_groups(silver: Silver) -> DataFrame:
    """Return the groups with positive enrollment whose graduates plus dropouts exceed that enrollment."""
    return (
        compute_totals(silver, NATURAL_KEY, ("total_enrolled", "graduates", "dropouts"))
        .filter("total_enrolled > 0 AND graduates + dropouts > total_enrolled")
        .selectExpr(
            "*",
            "graduates > total_enrolled AS graduates_exceed",
            "dropouts > total_enrolled AS dropouts_exceed",
            "graduates + dropouts - total_enrolled AS excess",
        )
    )


def build_outcome_warnings(silver: Silver) -> DataFrame:
    """Format the results of ``find_overcounted_groups`` as warning messages for data submitters."""
    return find_overcounted_groups(silver).select(
        *NATURAL_KEY, F.explode(row_warnings.outcome_warnings()).alias("warning")
    )


def build_revision_history(
    bronze: DataFrame, rows_per_task: int = 250_000
) -> DataFrame:
    """Return every version of each group's reported head count, with its validity interval."""

    def build_history(
        df: DataFrame, find_versions: Callable[..., DataFrame]
    ) -> DataFrame:
        reports = df.select(
            *MATCHING_KEY, "total_enrolled", "batch_id", "ingested_at", "id", "reasons"
        )
        return (
            find_versions(
                filter_clean(with_pushdown_barrier(reports)),
                MATCHING_KEY,
                "ingested_at",
                "id",
                "total_enrolled",
            )
            .withColumn("major", F.expr("nullif(major, '')"))
            .selectExpr(
                *NATURAL_KEY,
                "version_no",
                "total_enrolled",
                "bigint(total_enrolled) - previous_value AS enrolled_change",
                "batch_id",
                "ingested_at AS valid_from",
                "valid_to",
            )
        )

    standardized = standardize(filter_active(bronze), ENROLLMENT)
    # A skewed key implies a skewed program and major, and those two columns are far cheaper to scan than the full key.
    is_skewed = ordering.detect_skewed_keys(
        standardized, ["program_code", "major"], rows_per_task
    )
    if is_skewed is None:
        return build_history(standardized, ordering.versions)
    unskewed_history = build_history(standardized.filter(~is_skewed), ordering.versions)
    return unskewed_history.unionByName(
        build_history(standardized.filter(is_skewed), ordering.versions_in_slices)
    )
