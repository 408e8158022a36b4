"""Aggregate Silver to a given grain, the first step of nearly every report.

The two Silver tables are unioned and summed rather than joined. This acts as a full outer join in a single shuffle:
duplicate keys cannot fan out, and a skewed program, even one with a third of all rows, is pre-aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.functions.spellings import NOT_SPECIFIED
from termhouse.operators.common import union_all
from termhouse.operators.ordering import repartition_by_size
from termhouse.sources.snapshot import Snapshot
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import (
    ACADEMIC_PERIODS,
    ALL_COUNTS,
    CLASS_KEY,
    ENROLLMENT_COUNTS,
    GROUP,
    NATURAL_KEY,
    OUTCOME_COUNTS,
    PERIOD_KEY,
    PROGRAM_PERIOD_KEY,
    PROGRAMS,
    SILVER_ENROLLMENT,
    SILVER_OUTCOMES,
)

ROW_COUNTS = ("enrollment_rows", "outcome_rows")


class Silver(NamedTuple):
    """The two Silver tables and their two lookup tables."""

    enrollment: DataFrame
    outcomes: DataFrame
    periods: DataFrame
    programs: DataFrame

    @classmethod
    def read(cls, source: Snapshot | Warehouse) -> Silver:
        return cls(
            *map(
                source.read,
                (SILVER_ENROLLMENT, SILVER_OUTCOMES, ACADEMIC_PERIODS, PROGRAMS),
            )
        )


def calendar(periods_df: DataFrame, *columns: str) -> DataFrame:
    """Select columns from a period table with a broadcast hint. It has a few rows a year regardless of data volume."""
    return F.broadcast(periods_df.selectExpr(*columns))


def _union_counts(silver: Silver, count_cols: Sequence[str]) -> DataFrame:
    key_exprs = (
        *CLASS_KEY,
        "nullif(major, '') AS major",
        f"coalesce(gender, '{NOT_SPECIFIED}') AS gender",
    )
    sources = (
        (
            df,
            {
                **{column: column for column in table_cols},
                row_count_col: "1",
                "silver_rows": "1",
            },
        )
        for df, table_cols, row_count_col in zip(
            silver, (ENROLLMENT_COUNTS, OUTCOME_COUNTS), ROW_COUNTS
        )
    )
    return union_all(
        df.selectExpr(
            *key_exprs,
            *(f"{count_exprs.get(column, '0')} AS {column}" for column in count_cols),
        )
        for df, count_exprs in sources
        if count_exprs.keys() & set(count_cols)
    )


def sum_by(df: DataFrame, by: Sequence[str], count_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in count_cols)
    )


def compute_totals(
    silver: Silver, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Sum ``count_cols`` by any subset of the natural key, reading only the tables that have a requested count.

    A group missing from one table gets 0 for that table's counts. Empty majors become null and null genders become
    ``Not Specified``. ``count_cols`` may also include ``enrollment_rows``, ``outcome_rows`` and ``silver_rows``.
    """
    df = _union_counts(silver, count_cols)
    return sum_by(
        repartition_by_size(df, PROGRAM_PERIOD_KEY) if set(GROUP) <= set(by) else df,
        by,
        count_cols,
    )


def _sum_in_known_periods(
    silver: Silver, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    df = _union_counts(silver, count_cols).join(
        calendar(silver.periods, *PERIOD_KEY, "year_start"), list(PERIOD_KEY)
    )
    return sum_by(df, ("program_code", *by), count_cols)


def program_totals(
    silver: Silver,
    by: Sequence[str],
    count_cols: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Like ``compute_totals``, but per program and ``by``, over rows whose period and program are in the lookups.

    ``by`` may include the period's ``year_start``; ``attributes`` are added from the catalogue. The catalogue
    grows with the data, so it is joined after aggregation and Spark decides whether to broadcast it.
    """
    catalogue_df = silver.programs.select("program_code", *attributes)
    return _sum_in_known_periods(silver, by, count_cols).join(
        catalogue_df, "program_code"
    )


def build_program_histories(
    silver: Silver,
    by: Sequence[str],
    count_cols: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return ``program_totals`` partitioned by program, so per-program windows and aggregations need no extra shuffle.

    Each program has at most one row per term and year level, regardless of how many Silver rows it has.
    """
    catalogue_df = silver.programs.select("program_code", *attributes)
    return (
        _sum_in_known_periods(silver, by, count_cols)
        .repartition("program_code")
        .join(catalogue_df, "program_code")
    )


def combine_enrollment_and_outcomes(silver: Silver) -> DataFrame:
    """Return enrollment and outcome counts per natural key, including keys present in only one of the two tables."""
    return compute_totals(silver, NATURAL_KEY, ALL_COUNTS + ROW_COUNTS)
