"""Build Bronze rows from sheet rows, and handle their soft deletion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termhouse.functions import cells
from termhouse.functions.text import quoted, trimmed_or_null
from termhouse.operators import sheets
from termhouse.operators.common import is_done, skew_join
from termhouse.operators.ordering import with_range_slices, with_prefix_sums
from termhouse.operators.sheets import SHEET_KEY
from termhouse.sources.scratch import Scratch
from termhouse.sources.snapshot import Snapshot
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import ALL_COUNTS, REJECTED_ROWS, TEXT_COLUMNS
from termhouse.template import SHEETS, Sheet


def read_bronze_tables(source: Snapshot | Warehouse) -> dict[Sheet, DataFrame]:
    """Read the Bronze table for each sheet."""
    return {sheet: source.read(sheet.bronze) for sheet in SHEETS}


def with_lineage(
    decisions: DataFrame,
    load_id: str,
    started_at: datetime,
    last_id: int,
    scratch: Scratch,
) -> DataFrame:
    """Assign each sheet a ``batch_id``, an ``ingested_at`` and the ``id_offset`` to add to its row numbers.

    Files load in parallel, but timestamps and ids increase by arrival, name, sheet and row, as if they were
    loaded sequentially. Silver relies on that order. All three columns are deterministic, so a retried task
    writes the same rows.
    """
    id_span = F.expr("if(rows_loaded > 0, bigint(last_row_no) - first_row_no + 1, 0)")
    digest = f"md5(concat({quoted(load_id)}, submission))"
    sort_columns = ["arrival", "submission", "sheet_name"]
    sliced = with_range_slices(decisions, sort_columns, scratch)
    return with_prefix_sums(
        sliced, [], sort_columns, sheets_before=F.lit(1), ids_before=id_span
    ).withColumns(
        {
            "batch_id": F.expr(
                f"regexp_replace({digest}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.+)', '$1-$2-$3-$4-$5')"
            ),
            "ingested_at": F.timestamp_micros(
                F.unix_micros(F.lit(started_at)) + F.col("sheets_before")
            ),
            "id_offset": F.expr(f"{last_id}L + 1 + ids_before - first_row_no"),
        }
    )


def build_bronze_rows(decisions: DataFrame, rows: DataFrame, sheet: Sheet) -> DataFrame:
    """Build one sheet's Bronze rows: trim text without normalizing it, truncate counts and drop rejected rows."""
    sheet_filter = f"sheet_name = {quoted(sheet.name)}"
    lineage_columns = ("batch_id", "ingested_at")
    sheets_to_load = decisions.filter(f"{sheet_filter} AND rows_loaded > 0").select(
        *SHEET_KEY, "header", "id_offset", *lineage_columns
    )
    return (
        sheets.parse_numeric_rows(sheets_to_load, rows.filter(sheet_filter))
        .filter(~sheets.is_rejected())
        .withColumns({column: trimmed_or_null(column) for column in TEXT_COLUMNS})
        .selectExpr(
            "id_offset + row_no AS id",
            "source_file",
            "row_no",
            *lineage_columns,
            *TEXT_COLUMNS,
            *(
                f"int(get(numbers, {index})) AS {column}"
                for index, column in enumerate(sheet.counts)
            ),
            "false AS is_deleted",
            "timestamp(NULL) AS deleted_at",
        )
    )


def rejected_rows(submitted_sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the submitted rows that have an out-of-range count, with their raw cells."""
    parsed_rows = sheets.parse_numeric_rows(
        submitted_sheets.select(*SHEET_KEY, "header"), rows
    )
    return parsed_rows.filter(sheets.is_rejected()).select(*REJECTED_ROWS.columns)


def extract_text_rows(submitted_sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return data rows with all seventeen template columns as trimmed text, without validation."""
    return sheets.data_rows(
        submitted_sheets.select(*SHEET_KEY, "header").filter("header IS NOT NULL"), rows
    ).select(
        *SHEET_KEY,
        "row_no",
        *(trimmed_or_null(column).alias(column) for column in TEXT_COLUMNS),
        *(
            trimmed_or_null(sheets.count_cell_sql(column)).alias(column)
            for column in ALL_COUNTS
        ),
    )


def audit_count_conversions(submitted_sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Report the conversion result of each count cell that is not plain digits, and whether its row is rejected."""
    verdict = (
        F.when(F.isnan("number"), "not_number")
        .when(cells.is_out_of_range("number"), "out_of_range")
        .otherwise("converted")
    )
    return (
        sheets.parse_numeric_rows(submitted_sheets, rows)
        .withColumn("row_rejected", sheets.is_rejected())
        .selectExpr(
            *SHEET_KEY,
            "row_no",
            "row_rejected",
            "counts",
            "posexplode(numbers) AS (place, number)",
        )
        .filter(
            f"number IS NOT NULL AND counts[place] NOT RLIKE {quoted(cells.PLAIN_COUNT_PATTERN)}"
        )
        .withColumn("verdict", verdict)
        .selectExpr(
            *SHEET_KEY,
            "row_no",
            f"get({sheets.template_headers_sql(lambda sheet: sheet.counts)}, place) AS column_name",
            "counts[place] AS raw_text",
            "CASE WHEN verdict = 'converted' THEN int(number) END AS count_value",
            "verdict",
            "row_rejected",
        )
    )


def filter_active(bronze: DataFrame) -> DataFrame:
    """Return the rows that are not soft-deleted."""
    return bronze.filter("NOT is_deleted")


def find_abandoned_batches(ingestion_log: DataFrame) -> DataFrame:
    """Return the batches that appear in the ingestion log but have no completed entry."""
    batch_status = ingestion_log.groupBy("batch_id").agg(
        F.bool_or(is_done()).alias("finished")
    )
    return batch_status.filter("NOT finished").select("batch_id")


def soft_delete(
    bronze: DataFrame,
    keys: DataFrame,
    deleted_at: datetime | None,
    key_column: str = "batch_id",
) -> DataFrame:
    """Flag the active rows whose ``key_column`` value is in ``keys`` as deleted. No row is removed.

    If ``deleted_at`` is None, restore the matching rows instead.
    """
    should_delete = F.lit(deleted_at is not None)
    needs_update = F.col("listed").isNotNull() & (F.col("is_deleted") != should_delete)
    return (
        skew_join(
            bronze,
            keys.selectExpr(key_column, "true AS listed").distinct(),
            [key_column],
            "left",
        )
        .withColumns(
            {
                "is_deleted": F.when(needs_update, should_delete).otherwise(
                    F.col("is_deleted")
                ),
                "deleted_at": F.when(needs_update, F.lit(deleted_at)).otherwise(
                    F.col("deleted_at")
                ),
            }
        )
        .drop("listed")
    )


def get_withdrawn_rows(withdrawals: DataFrame) -> DataFrame:
    """Return the rows soft-deleted by these withdrawal entries, even if a later entry reinstates them."""
    return withdrawals.filter("is_deleted")


def get_reinstated_rows(withdrawals: DataFrame) -> DataFrame:
    """Return the rows whose latest entry in ``withdrawals`` reinstates them."""
    recency_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("withdrawal_id"))
    )
    return filter_active(
        withdrawals.withColumn("from_last", recency_rank)
        .filter("from_last = 1")
        .drop("from_last")
    )
