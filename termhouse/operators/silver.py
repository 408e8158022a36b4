"""Bronze to Silver transforms: normalize values, quarantine invalid rows, and keep the latest row per key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termhouse.functions import periods, spellings
from termhouse.functions.spellings import NOT_SPECIFIED
from termhouse.functions.text import concat_matching_labels, trimmed_or_null
from termhouse.operators.common import (
    with_pushdown_barrier,
    semi_join,
    is_done,
    anti_join,
    split_by_key_bitmap,
    union_all,
)
from termhouse.operators.ordering import repartition_by_size
from termhouse.operators.totals import calendar
from termhouse.tables import ALL_COUNTS, PERIOD_KEY, PROGRAM_PERIOD_KEY, TEXT_COLUMNS
from termhouse.template import SHEETS, Sheet

# The natural key with its most selective column first, so that sorts rarely need to compare the other columns.
MATCHING_KEY = ["program_code", *PERIOD_KEY, "major", "year_level", "gender"]


def with_period(
    df: DataFrame, year_col: str = "academic_year", semester_col: str = "semester"
) -> DataFrame:
    """Parse raw year and semester columns into ``academic_year``, ``year_start``, ``year_end`` and ``semester``."""
    return (
        df.withColumns(
            {
                "year_start": spellings.year_start(year_col),
                "year_end": spellings.year_end_digits(year_col),
            }
        )
        .withColumn("year_end", spellings.year_end("year_start", "year_end"))
        .withColumns(
            {
                "academic_year": spellings.academic_year("year_start", "year_end"),
                "semester": spellings.semester(semester_col),
            }
        )
    )


def normalize_spellings(bronze_df: DataFrame) -> DataFrame:
    """Replace raw Bronze text with standard values, or null where it cannot be parsed."""
    return with_period(bronze_df).withColumns(
        {
            "program_code": spellings.program_code("program_course"),
            "program_name": trimmed_or_null("program_course"),
            "college": trimmed_or_null("college_department"),
            "major": trimmed_or_null("major"),
            "year_level": spellings.year_level("year_level"),
            "gender": spellings.gender("gender"),
        }
    )


def standardize(bronze_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Normalize and validate Bronze rows.

    ``reasons`` is empty for valid rows; invalid rows also keep their raw values in ``original``. Null counts become 0.
    A missing major is ``''`` until the row is written, so that natural keys join with plain equality.
    """
    error_conditions = {
        column: f"{column} IS NULL"
        for column in (*PERIOD_KEY, "program_code", "year_level", "college")
    }
    error_conditions["negative_count"] = f"least({', '.join(sheet.counts)}) < 0"
    return (
        normalize_spellings(
            bronze_df.selectExpr(
                "*", f"struct(source_file, {', '.join(sheet.columns)}) AS original"
            )
        )
        .withColumn("reasons", concat_matching_labels(error_conditions))
        .selectExpr(
            "id",
            "batch_id",
            "ingested_at",
            *PERIOD_KEY,
            "year_start",
            "year_end",
            "program_code",
            "program_name",
            "college",
            "coalesce(major, '') AS major",
            "year_level",
            "gender",
            *(f"coalesce({column}, 0) AS {column}" for column in sheet.counts),
            "reasons",
            "CASE WHEN reasons != '' THEN original END AS original",
        )
    )


def filter_clean(standardized_df: DataFrame) -> DataFrame:
    """Return the standardized rows that passed validation and can be loaded into Silver."""
    return standardized_df.filter("reasons = ''")


def outline(standardized_df: DataFrame) -> DataFrame:
    """Keep every invalid row and the first valid row per batch, period and program, with the group size in ``rows``.

    The result is a small fraction of the input, but is enough to derive the lookups, quarantine and row counts.
    """
    invalid_row_id = F.expr("CASE WHEN reasons != '' THEN id END AS unclean_id")
    first_row = F.expr(
        "min(struct(ingested_at, id, program_name, college, year_start, year_end, original)) AS first"
    )
    return (
        repartition_by_size(standardized_df, PROGRAM_PERIOD_KEY)
        .groupBy("program_code", "batch_id", *PERIOD_KEY, "reasons", invalid_row_id)
        .agg(first_row, F.count("*").alias("rows"))
        .selectExpr("* EXCEPT (first, unclean_id)", "first.*")
    )


def build_quarantine_rows(standardized_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the invalid rows with their raw values and all rejection reasons."""
    checked_df = with_pushdown_barrier(
        standardized_df.select("id", "batch_id", "reasons", "ingested_at", "original")
    )
    return checked_df.filter("reasons != ''").selectExpr(
        f"'{sheet.bronze.name}' AS source_table",
        "* EXCEPT (original)",
        *(f"original.{column}" for column in ("source_file", *TEXT_COLUMNS)),
        *(
            f"original.{column}" if column in sheet.counts else f"int(NULL) AS {column}"
            for column in ALL_COUNTS
        ),
    )


def get_latest_per_key(df: DataFrame, sheet: Sheet, *aggregates: Column) -> DataFrame:
    """Return the latest ingested row per natural key, with any extra ``aggregates`` over all the key's rows.

    Uses an aggregate rather than a window, so each task shuffles one row per key however many duplicates it has.
    """
    latest_row = F.expr(
        f"max(struct(ingested_at, id, batch_id, college, {', '.join(sheet.counts)})) AS latest"
    )
    return (
        df.groupBy(*MATCHING_KEY)
        .agg(latest_row, *aggregates)
        .selectExpr("* EXCEPT (latest)", "latest.*")
    )


def find_finished_batches(
    bronze_df: DataFrame, transformation_log_df: DataFrame, sheet: Sheet
) -> DataFrame:
    """Return the batches in ``bronze_df`` that a completed run has already loaded into the sheet's Silver table."""
    completed_df = transformation_log_df.filter(is_done()).filter(
        f"target_table = '{sheet.silver.name}'"
    )
    return (
        bronze_df.select("batch_id")
        .distinct()
        .join(
            completed_df.selectExpr("bronze_batch_id AS batch_id").distinct(),
            "batch_id",
        )
    )


def filter_pending(bronze_df: DataFrame, finished_batches_df: DataFrame) -> DataFrame:
    """Return the Bronze rows whose batch is not in ``finished_batches_df``."""
    return anti_join(bronze_df, finished_batches_df, ["batch_id"])


def find_new_periods(parsed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Build lookup rows for the periods in ``parsed_df`` (from ``with_period``) that are not in ``existing_df``."""
    return (
        parsed_df.filter("academic_year IS NOT NULL AND semester IS NOT NULL")
        .select(*PERIOD_KEY, "year_start", "year_end")
        .distinct()
        .join(calendar(existing_df, *PERIOD_KEY), list(PERIOD_KEY), "left_anti")
        .withColumns(
            {
                "label": periods.period_label(),
                "is_current": F.lit(False),
                "created_at": F.now(),
            }
        )
    )


def find_new_programs(
    standardized: Mapping[Sheet, DataFrame],
    existing_df: DataFrame,
    duration_years: int = 4,
) -> DataFrame:
    """Build catalogue rows for program codes not in ``existing_df``, using the first valid row for each code."""
    occurrences_df = union_all(
        df.selectExpr(
            "program_code",
            "reasons",
            f"struct(ingested_at, {SHEETS.index(sheet)} AS sheet_no, id, program_name, college) AS sighting",
        )
        for sheet, df in standardized.items()
    )
    return (
        filter_clean(with_pushdown_barrier(occurrences_df))
        .groupBy("program_code")
        .agg(F.min("sighting").alias("first"))
        .join(existing_df, "program_code", "left_anti")
        .selectExpr(
            "program_code",
            "first.program_name",
            "first.college",
            "string(NULL) AS department",
            f"{duration_years} AS duration_years",
            "true AS is_active",
            "now() AS created_at",
            "now() AS updated_at",
        )
    )


def upsert_programs(existing_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Upsert the catalogue by code. Updated programs keep their ids, new ones have null ids, others are unchanged."""
    attributes = (
        "program_name",
        "college",
        "department",
        "duration_years",
        "is_active",
        "updated_at",
    )
    new_df = catalogue_df.selectExpr("*", "true AS listed").alias("new")
    old_df = existing_df.alias("old")
    return new_df.join(old_df, "program_code", "full").selectExpr(
        "old.id",
        "program_code",
        "coalesce(old.created_at, new.created_at) AS created_at",
        *(
            f"if(listed, new.{column}, old.{column}) AS {column}"
            for column in attributes
        ),
    )


def _with_matching_key(existing_df: DataFrame) -> DataFrame:
    """Normalize the key of existing rows to match incoming rows, keeping the original values in ``stored_*``."""
    return existing_df.selectExpr(
        "* EXCEPT (major, gender)",
        "major AS stored_major",
        "gender AS stored_gender",
        "coalesce(major, '') AS major",
        f"coalesce(gender, '{NOT_SPECIFIED}') AS gender",
    )


def to_bronze_rows(silver_df: DataFrame) -> DataFrame:
    """Convert Silver rows to equivalent standardized Bronze rows, without an id."""
    normalized_df = _with_matching_key(silver_df).selectExpr(
        "* EXCEPT (id)", "program_code AS program_name"
    )
    return normalized_df.withColumnsRenamed(
        {"bronze_batch_id": "batch_id", "transformed_at": "ingested_at"}
    )


def get_replaced_rows(
    existing_df: DataFrame, incoming_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the existing rows that match an incoming row on the natural key and ``extra_keys``, with the key
    normalized to the incoming format."""
    return semi_join(
        _with_matching_key(existing_df), incoming_df, [*MATCHING_KEY, *extra_keys]
    )


def find_keys_from_batches(existing_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the keys whose existing row matches a source row on key and batch, with that batch as ``cause``.

    Uses a union and aggregation instead of a join: keys compress so well that Spark would broadcast millions of them.
    """
    keys = [*MATCHING_KEY, "batch_id"]
    candidates_df, _ = split_by_key_bitmap(
        to_bronze_rows(existing_df), source_df, [*PROGRAM_PERIOD_KEY, "batch_id"]
    )
    sides = (
        candidates_df.selectExpr(*keys, "true AS stored"),
        source_df.selectExpr(*keys, "false AS stored").dropna(),
    )
    return (
        repartition_by_size(union_all(sides), PROGRAM_PERIOD_KEY)
        .groupBy(*keys)
        .agg(F.expr("bool_or(stored) AND bool_or(NOT stored) AS on_both_sides"))
        .filter("on_both_sides")
        .groupBy(*MATCHING_KEY)
        .agg(F.min("batch_id").alias("cause"))
    )


def exclude_replaced_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the existing rows, unchanged, whose natural key is not in ``incoming_df``."""
    return (
        anti_join(_with_matching_key(existing_df), incoming_df, MATCHING_KEY)
        .drop("major", "gender")
        .withColumnsRenamed({"stored_major": "major", "stored_gender": "gender"})
    )


def classify_row_changes(
    before_df: DataFrame, after_df: DataFrame, lineage_col: str = "bronze_batch_id"
) -> DataFrame:
    """Compare two builds of a Silver table, flagging whether each key in ``before_df`` was ``removed``, or
    ``restored`` with a different ``lineage_col``. Keys must be unique within each build.
    """
    old_df = _with_matching_key(before_df).selectExpr(
        *MATCHING_KEY, f"{lineage_col} AS old", "true AS existed"
    )
    new_df = _with_matching_key(after_df).selectExpr(
        *MATCHING_KEY, f"{lineage_col} AS new"
    )
    return (
        repartition_by_size(union_all([old_df, new_df]), PROGRAM_PERIOD_KEY)
        .groupBy(*MATCHING_KEY)
        .agg(*(F.max(column).alias(column) for column in ("existed", "old", "new")))
        .filter("existed")
        .selectExpr(*MATCHING_KEY, "new IS NULL AS removed", "old != new AS restored")
    )
