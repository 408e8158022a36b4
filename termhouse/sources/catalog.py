"""Register Parquet folders as external tables in the Spark catalog. Dropping a table does not delete its files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

from termhouse.functions.text import quoted


def build_qualified_name(*names: str) -> str:
    """Build a qualified SQL identifier, quoting each part with backticks."""
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary table name and drop the table from the catalog on exit."""
    table_name = f"spark_catalog.default.termhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    writer: DataFrameWriter,
    table_name: str,
    folder: str,
    bucket_column: str,
    num_buckets: int,
) -> None:
    """Write a bucketed table to a new folder. Each task writes one file per bucket for which it has rows."""
    # Disable globbing, or Spark would treat a path containing brackets or braces as a glob pattern.
    writer.bucketBy(num_buckets, bucket_column).saveAsTable(
        table_name, "parquet", path=folder, __globPaths__=False
    )


def register_external_table(
    spark: SparkSession,
    table_name: str,
    schema: str,
    location: str,
    year_by_folder: Mapping[str, int],
    clustering: str = "",
) -> None:
    """Register existing folders as a partitioned table. ``year_by_folder`` gives each one's ``year`` partition value."""
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema}, year int, folder int) USING parquet
        PARTITIONED BY (year, folder) {clustering} LOCATION {quoted(location)}"""
    )
    if year_by_folder:
        partitions = (
            f"PARTITION (year = {year}, folder = {index}) LOCATION {quoted(folder)}"
            for index, (folder, year) in enumerate(sorted(year_by_folder.items()))
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}")
