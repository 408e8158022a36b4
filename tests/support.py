"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termhouse.session import build_session
from termhouse.tables import Table
from tests.odd_tables import EdgeCaseTableBuilder

BASE_TIME = datetime(2026, 3, 2, 12, tzinfo=UTC)


def get_local_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # Tests run thousands of tiny query plans, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def collect_concurrently(
    jobs: Mapping[Hashable, Callable[[], DataFrame]],
) -> dict[Hashable, Future[pa.Table]]:
    """Collect query results concurrently. Small queries spend most of their time in single-threaded planning."""
    with ThreadPoolExecutor(6) as pool:
        return {
            key: pool.submit(lambda job=job: job().toArrow())
            for key, job in jobs.items()
        }


def get_data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def minutes_after_base(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def build_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: str | Table, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(schema if isinstance(schema, str) else schema.schema, rows)
    )


def write_snapshot(folder: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            build_arrow_table(table.schema, rows), folder / f"{table.dataset}.parquet"
        )
    return str(folder)


def write_edge_case_snapshot(folder: Path) -> str:
    return write_snapshot(folder, EdgeCaseTableBuilder(seed=1).build())


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each table in the snapshot folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, "" if isinstance(value, float) else str(value))
        for value in row
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.selectExpr(*columns) if columns else result).toArrow()
    elif columns:
        result = result.select(columns)
    arrays = [
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in result.columns
    ]
    return sorted(zip(*(array.to_pylist() for array in arrays)), key=_row_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table,
    sql: str,
    folder: str,
    surrogate_key: str | None = None,
) -> None:
    """Assert that column names, types and rows match the SQL result.

    The ``surrogate_key`` column is only checked for non-null, unique values.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, folder)
    if surrogate_key:
        assert len(set(actual[surrogate_key].to_pylist()) - {None}) == len(actual)
        actual = actual.drop_columns(surrogate_key)

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"got {get_dtypes(actual)}, expected {get_dtypes(expected)}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
