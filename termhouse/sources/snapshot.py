"""Read-only access to a folder of tables.

The folder is either a warehouse, read at its latest committed version, or a plain snapshot with one Parquet file or
folder per table, such as ``silver_enrollment.parquet``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from termhouse.sources.files import ANY_FILE_AGE, literal_path
from termhouse.sources.layout import read_parquet
from termhouse.sources.scratch import new_scratch_path
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import Table


class Snapshot:
    """The tables in ``folder``, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.published = Warehouse(spark, str(folder))

    def paths(self, table: Table) -> list[str]:
        if self.published.version:
            return list(self.published.parts(table).values())
        return [f"{self.published.root}/{table.dataset}.parquet"]

    def read(self, table: Table) -> DataFrame:
        return read_parquet(
            self.spark, table, self.paths(table), self.published.retired(table)
        )

    def stream(self, table: Table, max_bytes_per_trigger: int = 1 << 40) -> DataFrame:
        """Read a plain snapshot's table as a file stream. ``table_stream.follow`` also supports warehouses."""
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        pattern = f"{literal_path(self.published.root)}/{{{table.dataset}}}.parquet"
        reader = self.spark.readStream.schema(table.schema).option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        return reader.options(**ANY_FILE_AGE).parquet(pattern)

    def working_copy(self, *tables: Table) -> Warehouse:
        """Create a warehouse in shared scratch storage with shallow clones of only the given tables."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        with warehouse.transaction():
            for table in tables:
                warehouse.adopt(table, *self._current_paths(table))
        return warehouse

    def _current_paths(self, table: Table) -> list[str]:
        """Return the table's folders, or its individual active files if any files have been superseded."""
        if not (superseded_files := set(self.published.retired(table))):
            return self.paths(table)
        return [
            file
            for file in map(unquote, self.read(table).inputFiles())
            if file.rpartition("/")[2] not in superseded_files
        ]
