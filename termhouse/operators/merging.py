"""Merge changes into Silver, and compute the resulting audit counts and deltas.

Merges, withdrawals and alias changes are all expressed as *steps*. A step upserts a batch's row for a natural key,
or deletes the key if ``batch_id`` is null. The new Silver rows, the log counts and the signed deltas that Gold applies
to its totals are all derived from the same steps.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.functions import rates
from termhouse.operators.common import split_by_key_bitmap, skew_join, union_all
from termhouse.operators.ordering import (
    repartition_by_size,
    versions,
    versions_in_slices,
)
from termhouse.operators.silver import MATCHING_KEY, filter_clean, get_latest_per_key
from termhouse.operators.totals import calendar
from termhouse.tables import (
    BUCKET_KEY,
    FACT_SUM_COLUMNS,
    GROUP,
    PERIOD_KEY,
    PROGRAM_PERIOD_KEY,
)
from termhouse.template import Sheet


def _counts_struct_sql(sheet: Sheet, row_count_sql: str, count_template: str) -> str:
    """Return SQL for a struct of a key's row count and count columns, each substituted for ``{}`` in the template."""
    count_fields = ", ".join(
        f"bigint({count_template.format(name)}) AS {name}" for name in sheet.counts
    )
    return f"struct(bigint({row_count_sql}) AS silver_rows, {count_fields})"


def build_merge_steps(
    standardized: DataFrame, sheet: Sheet, use_slices: bool = False
) -> DataFrame:
    """Build one step per key and batch from the batch's latest clean row, sequenced in ingestion order.

    ``before`` holds the counts of the previous step, and ``is_last`` marks the key's final step. Set ``use_slices``
    if a single key could have too many steps for one task.
    """
    latest_row = F.expr(
        f"max(struct(ingested_at, id, college, {', '.join(sheet.counts)})) AS last"
    )
    latest_per_batch = (
        filter_clean(standardized)
        .groupBy(*MATCHING_KEY, "batch_id")
        .agg(latest_row)
        .selectExpr(
            "* EXCEPT (last)", "last.*", f"{sheet.silver.bucket_by} AS {BUCKET_KEY}"
        )
        .withColumn(
            "report",
            F.expr(
                f"struct(batch_id, {_counts_struct_sql(sheet, '1', '{}')} AS tally)"
            ),
        )
    )
    # The key determines program and period. Including them avoids a shuffle if the rows are already partitioned by them.
    key = [BUCKET_KEY, *PROGRAM_PERIOD_KEY]
    history = (versions_in_slices if use_slices else versions)(
        latest_per_batch, key, "ingested_at", "id", "report"
    )
    return history.selectExpr(
        BUCKET_KEY,
        *MATCHING_KEY,
        "batch_id",
        "college",
        *sheet.counts,
        "batch_id AS cause",
        "previous_value.tally AS before",
        "valid_to IS NULL AS is_last",
    )


def build_restatement_steps(
    keys: DataFrame, reports: DataFrame, sheet: Sheet
) -> DataFrame:
    """Build steps that reset each key to its latest row in ``reports``, or delete it if there is none.

    ``keys`` must be distinct and have a ``cause`` column. Reports for other keys are ignored.
    """
    inputs = keys.selectExpr(*MATCHING_KEY, "cause", "true AS wanted"), reports.dropna(
        subset=MATCHING_KEY
    )
    key_aggs = (F.max(column).alias(column) for column in ("cause", "wanted"))
    return (
        get_latest_per_key(
            repartition_by_size(union_all(inputs), PROGRAM_PERIOD_KEY), sheet, *key_aggs
        )
        .filter("wanted")
        .selectExpr(
            f"{sheet.silver.bucket_by} AS {BUCKET_KEY}",
            *MATCHING_KEY,
            "batch_id",
            "college",
            *sheet.counts,
            "cause",
            f"if(false, {_counts_struct_sql(sheet, '0', '0')}, NULL) AS before",
            "true AS is_last",
        )
    )


def _select_join_keys(steps: DataFrame) -> DataFrame:
    """Select the changed keys with a sort-merge join hint.

    A sort-merge join preserves the bucketing of the stored rows, which a broadcast join would lose.
    """
    return steps.filter("is_last").select(BUCKET_KEY).hint("merge")


def with_stored_state(
    stored_rows: DataFrame, steps: DataFrame, sheet: Sheet
) -> DataFrame:
    """Set ``before`` on each key's first step to the totals of its stored rows, and add their lowest id as ``id``."""
    candidate_rows, _ = split_by_key_bitmap(stored_rows, steps, PROGRAM_PERIOD_KEY)
    matched_by_key = candidate_rows.join(
        _select_join_keys(steps), BUCKET_KEY, "left_semi"
    ).groupBy(BUCKET_KEY)
    stored_totals = matched_by_key.agg(
        F.min("id").alias("id"),
        F.expr(f"{_counts_struct_sql(sheet, 'count(*)', 'sum({})')} AS stored"),
    )
    joined = skew_join(steps, stored_totals, [BUCKET_KEY], "left")
    return joined.withColumn("before", F.coalesce("before", "stored")).drop("stored")


def get_unchanged_rows(
    stored_rows: DataFrame, steps: DataFrame, sheet: Sheet
) -> DataFrame:
    """Return the stored rows whose key does not appear in ``steps``."""
    return _with_derived_columns(
        stored_rows.join(_select_join_keys(steps), BUCKET_KEY, "left_anti"), sheet
    )


def get_unchanged_unbucketed_rows(
    stored_rows: DataFrame, steps: DataFrame, sheet: Sheet
) -> DataFrame:
    """Return the same rows as ``get_unchanged_rows``, for unbucketed input that the join would shuffle.

    A bitmap prefilter lets rows of unaffected programs and periods bypass the join.
    """
    candidate_rows, unaffected_rows = split_by_key_bitmap(
        stored_rows, steps, PROGRAM_PERIOD_KEY
    )
    return get_unchanged_rows(candidate_rows, steps, sheet).unionByName(
        _with_derived_columns(unaffected_rows, sheet)
    )


def build_upsert_rows(
    steps: DataFrame,
    sheet: Sheet,
    periods: DataFrame,
    programs: DataFrame,
    transformed_at: datetime,
) -> DataFrame:
    """Build the Silver rows to upsert from the output of ``with_stored_state``. Inserted rows have no id yet.

    The lookup tables must already contain every period and program.
    """
    rows = (
        steps.filter("is_last AND batch_id IS NOT NULL")
        .join(calendar(periods, *PERIOD_KEY, "id AS period_id"), list(PERIOD_KEY))
        .transform(
            skew_join,
            programs.selectExpr("program_code", "id AS program_id"),
            ["program_code"],
        )
        .withColumns(
            {
                "bronze_batch_id": F.col("batch_id"),
                "major": F.expr("nullif(major, '')"),
                "transformed_at": F.lit(transformed_at),
                "merge_action": F.expr("if(id IS NULL, 'inserted', 'updated')"),
            }
        )
    )
    return _with_derived_columns(rows, sheet)


def _with_derived_columns(rows: DataFrame, sheet: Sheet) -> DataFrame:
    if "acceptance_rate" in sheet.silver.columns:
        return rows.withColumn("acceptance_rate", rates.acceptance_rate())
    return rows


def compute_fact_deltas(steps: DataFrame, sheet: Sheet) -> DataFrame:
    """Compute the net change in each fact's counts and Silver row count, per originating batch."""
    after_exprs = {
        "silver_rows": "int(batch_id IS NOT NULL)",
        **{column: column for column in sheet.counts},
    }
    delta_exprs = {
        name: f"coalesce({expr}, 0) - coalesce(before.{name}, 0)"
        for name, expr in after_exprs.items()
    }
    sums = (
        F.expr(f"sum({delta_exprs.get(name, 0)}) AS {name}")
        for name in FACT_SUM_COLUMNS
    )
    return steps.groupBy(F.col("cause").alias("bronze_batch_id"), *GROUP).agg(
        F.count("*").alias("rows_applied"), *sums
    )


def build_merge_audit(
    steps: DataFrame, batch_summary: DataFrame, sheet: Sheet
) -> DataFrame:
    """Count the rows inserted, updated and skipped per batch. A step with no prior state is an insert."""
    inputs = batch_summary.select("batch_id", "reasons", "rows"), steps.selectExpr(
        "batch_id", "before IS NULL AS is_new"
    )
    return (
        union_all(inputs)
        .groupBy(F.expr("batch_id AS bronze_batch_id"))
        .agg(
            F.expr(f"'{sheet.silver.name}' AS target_table"),
            F.expr("sum(rows) AS rows_processed"),
            F.expr("count_if(is_new) AS rows_inserted"),
            F.expr("count_if(NOT is_new) AS rows_updated"),
            F.expr("sum(rows) - count(is_new) AS rows_skipped"),
            F.expr("if(bool_or(reasons != ''), 'partial', 'success') AS status"),
        )
    )
