"""Data profiling for raw Bronze values and the distribution of dropout rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.functions import periods, spellings
from termhouse.functions.text import normalize_lookup_key
from termhouse.operators.bronze import filter_active
from termhouse.operators.common import with_pushdown_barrier, union_all
from termhouse.operators.silver import with_period
from termhouse.operators.totals import Silver, calendar, compute_totals
from termhouse.tables import GROUP, PERIOD_KEY, TEXT_COLUMNS
from termhouse.template import Sheet


def _typed(bronze: Mapping[Sheet, DataFrame], *columns: str) -> DataFrame:
    return union_all(filter_active(df).selectExpr(*columns) for df in bronze.values())


def profile_period_spellings(bronze: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Count rows per raw year and semester pair, then parse each distinct pair once."""
    raw_df = _typed(bronze, "academic_year AS raw_year", "semester AS raw_semester")
    counts_df = raw_df.groupBy("raw_year", "raw_semester").agg(
        F.count("*").alias("row_count")
    )
    return with_pushdown_barrier(with_period(counts_df, "raw_year", "raw_semester"))


def resolve_periods(
    bronze: Mapping[Sheet, DataFrame], periods_df: DataFrame
) -> DataFrame:
    """Enrich ``profile_period_spellings`` with each period's label, sort key and lookup id."""
    return (
        profile_period_spellings(bronze)
        .join(
            calendar(periods_df, *PERIOD_KEY, "id AS period_id"),
            list(PERIOD_KEY),
            "left",
        )
        .select(
            "raw_year",
            "raw_semester",
            "row_count",
            "academic_year",
            "year_start",
            "year_end",
            "semester",
            periods.is_valid_academic_year().alias("valid_year"),
            periods.sort_key().alias("sort_key"),
            periods.period_label().alias("period_label"),
            "period_id",
        )
    )


def profile_value_spellings(bronze: Mapping[Sheet, DataFrame]) -> DataFrame:
    """List every spelling of semester, year level and gender, and whether it maps to a recognized value."""
    parsers = {
        "semester": spellings.semester,
        "year_level": spellings.year_level,
        "gender": spellings.recognized_gender,
    }
    parsed_value = F.coalesce(
        *(
            F.when(F.expr(f"field_name = '{name}'"), parse("spelling").cast("string"))
            for name, parse in parsers.items()
        )
    )
    return (
        _typed(bronze, "source_file", *parsers)
        .unpivot("source_file", list(parsers), "field_name", "typed")
        .groupBy("field_name", normalize_lookup_key("typed").alias("spelling"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .withColumn("known", parsed_value)
        .select(
            "field_name",
            "spelling",
            F.when(F.expr("field_name = 'gender'"), spellings.gender("spelling"))
            .otherwise(F.col("known"))
            .alias("standard_value"),
            F.expr("known IS NOT NULL AS recognized"),
            "row_count",
            "file_count",
        )
    )


def profile_program_spellings(
    bronze: Mapping[Sheet, DataFrame], programs_df: DataFrame
) -> DataFrame:
    """List each program code in Bronze with its most frequent spelling and its catalogue entry, if any."""
    counts_df = _typed(bronze, "program_course").groupBy("program_course").count()
    return (
        with_pushdown_barrier(
            counts_df.withColumn(
                "program_code", spellings.program_code("program_course")
            )
        )
        .filter("program_code IS NOT NULL")
        .groupBy("program_code")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS spelling_count"),
            F.expr(
                "min(struct(-count, program_course)).program_course AS usual_spelling"
            ),
        )
        .join(
            programs_df.selectExpr("program_code", "id AS program_id", "program_name"),
            "program_code",
            "left",
        )
    )


def profile_text_columns(
    bronze: Mapping[Sheet, DataFrame], precision: int = 15
) -> DataFrame:
    """Compute null counts and approximate distinct counts for each text column, per load month and overall.

    Bronze is scanned once: the overall figures merge the monthly HyperLogLog sketches, whose standard error is
    about 0.6% at the default precision. Values are hashed first because the sketch would ignore empty strings.
    """
    month = F.trunc(periods.utc_date("ingested_at"), "month").alias("month")
    combined_df = union_all(
        df.select(F.lit(sheet.bronze.name).alias("source_table"), month, *TEXT_COLUMNS)
        for sheet, df in bronze.items()
    )
    column_stats_sql = ", ".join(f"""struct(
            '{column}' AS column_name,
            count_if({column} IS NULL) AS nulls,
            hll_sketch_agg(CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END, {precision}) AS sketch
        )""" for column in TEXT_COLUMNS)
    return (
        combined_df.groupBy("source_table", "month")
        .agg(
            F.expr("count(*) AS rows"), F.expr(f"array({column_stats_sql}) AS columns")
        )
        .selectExpr("source_table", "month", "rows", "inline(columns)")
        .withColumn(
            "load_month", F.expr("explode(array(left(string(month), 7), 'all'))")
        )
        .groupBy("source_table", "load_month", "column_name")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(nulls) AS null_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
        )
    )


def compute_dropout_rate_quantiles(silver: Silver, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 of group dropout rates per period and year level, with rank error ``1 / accuracy``."""
    rate_sql = "least(100 * dropouts / total_enrolled, 100D)"
    return (
        compute_totals(silver, GROUP, ("total_enrolled", "dropouts"))
        .filter("total_enrolled > 0")
        .groupBy(*PERIOD_KEY, "year_level")
        .agg(
            F.expr("count(*) AS group_count"),
            F.expr(
                f"percentile_approx({rate_sql}, array(0.5, 0.9, 0.99), {accuracy}) AS at"
            ),
        )
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )
