"""Physical layout of Parquet tables: partitioned by year, then by hash bucket."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termhouse.functions.text import quoted_list
from termhouse.sources import catalog
from termhouse.sources.files import literal_path
from termhouse.tables import BUCKET_KEY, Table

FILE_NAME = "_metadata.file_name"
# When a clustered table is repartitioned by bucket, years share a task only if they differ by a multiple of this.
_YEAR_PARTITION_STRIDE = 16

# The number of write tasks and an expression for each row's task ID.
TaskPartitioning = tuple[int, Column]


def read_parquet(
    spark: SparkSession,
    table: Table,
    paths: Iterable[str],
    excluded_files: Collection[str] = (),
) -> DataFrame:
    """Read Parquet files or folders with the table's declared schema. Return an empty DataFrame if there are no paths.

    Files named in ``excluded_files`` are pruned without being opened.
    """
    if escaped_paths := [literal_path(path) for path in paths]:
        df = spark.read.schema(table.schema).parquet(*escaped_paths)
        return (
            df.filter(f"{FILE_NAME} NOT IN ({quoted_list(excluded_files)})")
            if excluded_files
            else df
        )
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and bucketing of a table stored under the base path ``home``.

    ``folders`` maps part names to paths. ``in_order`` means they follow this layout, which imported files do not.
    A part name starts with its partition path, such as ``year=2024/bucket=3``. Buckets match Spark's ``bucketBy``,
    and a ``clustered`` table is written and read as a bucketed table so that the planner can use them.
    """

    spark: SparkSession
    table: Table
    home: str
    folders: Mapping[str, str]
    buckets: int
    in_order: bool

    @property
    def partitioning(self) -> dict[str, str]:
        """The SQL expression for each partition column."""
        bucket_expr = (
            self.table.bucket_by
            and f"pmod(hash({self.table.bucket_by}), {self.buckets})"
        )
        return {
            column: expr
            for column, expr in {"year": self.table.year, "bucket": bucket_expr}.items()
            if expr
        }

    def partition_of(self, part: str) -> str:
        return "/".join(part.split("/")[: len(self.partitioning)])

    def years(self, parts: Iterable[str]) -> dict[str, int]:
        """Map each part's folder to its year, or to 0 if it has no year partition."""
        return {
            self.folders[part]: int(re.match(r"(?:year=(-?\d+))?", part)[1] or 0)
            for part in parts
        }

    def year_sizes(self, parts: Iterable[str]) -> dict[int, int]:
        """Return the row count per year for the given parts."""
        years_df = read_parquet(self.spark, self.table, self.years(parts)).selectExpr(
            f"{self.table.year or 0} AS year"
        )
        return dict(years_df.groupBy("year").count().collect())

    def year_groups(
        self, parts: Collection[str], max_bucket_rows: int
    ) -> list[list[str]]:
        """Group parts by year, bin-packing small years up to ``max_bucket_rows`` rows per bucket."""
        year_by_folder = self.years(parts)
        groups = []
        remaining_capacity = 0
        for year, row_count in sorted(self.year_sizes(parts).items()):
            year_parts = [
                part for part in parts if year_by_folder[self.folders[part]] == year
            ]
            if (rows_per_bucket := row_count / len(year_parts)) > remaining_capacity:
                groups.append([])
                remaining_capacity = max_bucket_rows
            groups[-1] += year_parts
            remaining_capacity -= rows_per_bucket
        return groups

    def parts_for(self, df: DataFrame) -> list[str]:
        """Return the parts in the partitions that ``df`` touches, or all parts if pruning is not possible."""
        if not (self.folders and self.partitioning and self.in_order):
            return list(self.folders)
        partition_expr = " || '/' || ".join(
            f"'{column}=' || {expr}" for column, expr in self.partitioning.items()
        )
        # At most one short row per partition is collected.
        affected_partitions = {
            partition
            for (partition,) in df.selectExpr(partition_expr).distinct().collect()
        }
        return [
            part
            for part in self.folders
            if self.partition_of(part) in affected_partitions
        ]

    def read_by_year(self) -> DataFrame:
        """Read the table with its year column taken from the paths, enabling partition pruning in filters and joins."""
        if not (self.folders and self.table.year and self.in_order):
            return read_parquet(self.spark, self.table, self.folders.values())
        reader = self.spark.read.schema(
            f"{self.table.schema}, write string, year int, bucket int"
        )
        df = reader.option("basePath", self.home).parquet(
            *map(literal_path, self.folders.values())
        )
        return df.withColumn(self.table.year, F.col("year")).select(*self.table.columns)

    def read_with_key(self, parts: Iterable[str]) -> DataFrame:
        """Read parts of a clustered table with their ``bucket_key``, using a regular, non-bucketed scan."""
        return read_parquet(self.spark, self.table, self.years(parts)).withColumn(
            BUCKET_KEY, F.expr(self.table.bucket_by)
        )

    @contextmanager
    def read_by_bucket(self, parts: Collection[str]) -> Iterator[DataFrame]:
        """Read parts of a clustered table as a bucketed table, so joins on ``bucket_key`` avoid a shuffle.

        One task reads a bucket across all the given years, so split a large table with ``year_groups``.
        """
        year_by_folder = self.years(parts)
        if not (year_by_folder and self.in_order):
            yield self.read_with_key(parts)
            return
        with catalog.passing_name(self.spark) as temp_table:
            bucket_spec = f"CLUSTERED BY ({BUCKET_KEY}) INTO {self.buckets} BUCKETS"
            catalog.register_external_table(
                self.spark,
                temp_table,
                f"{self.table.schema}, {BUCKET_KEY} binary",
                self.home,
                year_by_folder,
                bucket_spec,
            )
            yield self.spark.table(temp_table).drop("year", "folder")

    def tasks_for(self, df: DataFrame, rows_per_task: int) -> TaskPartitioning | None:
        """Plan balanced write tasks for data distributed like ``df``. Return None if one task can sort it all.

        Tasks get equal ranges of the cumulative row count, so large partitions are split and small ones are combined.
        """
        table = self.table
        parallelism = self.spark.sparkContext.defaultParallelism
        partition_exprs = (
            f"{self.partitioning.get(column, 0)} AS {column}"
            for column in ("year", "bucket")
        )
        counts_df = df.selectExpr(*partition_exprs).groupBy("year", "bucket").count()
        row_counts = {
            (year, bucket): row_count
            for year, bucket, row_count in counts_df.dropna().collect()
        }
        if sum(row_counts.values()) <= rows_per_task:
            return None
        total_rows, map_entries = 0, []
        for year in sorted({year for year, _ in row_counts}):
            offsets = list(
                accumulate(
                    (
                        row_counts.get((year, bucket), 0)
                        for bucket in range(self.buckets)
                    ),
                    initial=total_rows,
                )
            )
            map_entries.append(
                f"{year}, array({', '.join(f'{offset}L' for offset in offsets)})"
            )
            total_rows = offsets[-1]
        year, bucket = (
            column if column in self.partitioning else 0
            for column in ("year", "bucket")
        )
        start, end = (
            f"try_element_at(map({', '.join(map_entries)}), {year})[{bucket} + {step}]"
            for step in (0, 1)
        )
        hash_expr = f"xxhash64({table.runs_by or ', '.join(table.key)})"
        position_expr = f"coalesce({start} + pmod({hash_expr}, nullif({end} - {start}, 0)), pmod({hash_expr}, {total_rows}L))"
        num_tasks = parallelism * ceil(total_rows / (parallelism * rows_per_task))
        return num_tasks, F.expr(
            f"int({position_expr} * {num_tasks} div {total_rows}L)"
        )

    def write(
        self,
        df: DataFrame,
        prebucketed_df: DataFrame | None,
        folder: str,
        last_id: int,
        tasks: TaskPartitioning | None = None,
    ) -> dict[str, int]:
        """Write rows to a new folder and return the metrics ``count``, ``size`` and the table's ``last_id``.

        Rows in ``prebucketed_df`` keep the buckets they were read from and skip the shuffle if the table is ``in_order``.
        """
        table = self.table
        partitioning = self.partitioning
        shuffle_df, *prebucketed_dfs = (
            self._typed(input_df)
            for input_df in (df, prebucketed_df)
            if input_df is not None
        )
        if prebucketed_dfs and not self.in_order:
            shuffle_df = shuffle_df.union(prebucketed_dfs.pop())
        # Rebalancing uses compressed sizes, so on a large table it would give one task millions of rows to sort.
        if tasks:
            df = shuffle_df.repartitionById(*tasks)
        elif table.clustered and self.buckets > 1 and not prebucketed_dfs:
            partition_id = F.expr(
                f"pmod(year, {_YEAR_PARTITION_STRIDE}) * {self.buckets} + bucket"
            )
            df = shuffle_df.repartitionById(
                _YEAR_PARTITION_STRIDE * self.buckets, partition_id
            )
        else:
            df = (
                shuffle_df.hint("rebalance", *partitioning)
                if partitioning
                else shuffle_df
            )
        df = df.union(*prebucketed_dfs) if prebucketed_dfs else df
        if table.clustered:
            df = df.withColumn(BUCKET_KEY, F.expr(table.bucket_by))
        if table.id_column:
            # Assign IDs after the last shuffle so that a retried task cannot duplicate another task's IDs.
            new_id_expr = f"{last_id}L + 1 + monotonically_increasing_id()"
            df = df.withColumn(
                table.id_column, F.expr(f"coalesce({table.id_column}, {new_id_expr})")
            )
        max_id_expr = f"greatest(max({table.id_column or 0}), {last_id}L) AS last_id"
        metrics = map(
            F.expr,
            ("count(*) AS count", f"count_if({table.counted}) AS size", max_id_expr),
        )
        df = df.observe(observation := Observation(), *metrics)
        if table.clustered:
            with catalog.passing_name(df.sparkSession) as temp_table:
                catalog.write_bucketed(
                    df.write.partitionBy(*partitioning),
                    temp_table,
                    folder,
                    BUCKET_KEY,
                    self.buckets,
                )
        else:
            df.write.partitionBy(*partitioning).parquet(folder)
        return observation.get

    def _typed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the declared schema and add the partition columns."""
        table = self.table
        column_exprs = {column: column for column in table.columns}
        if table.id_column and table.id_column not in df.columns:
            column_exprs[table.id_column] = "NULL"
        df = df.selectExpr(
            *(
                f"CAST({column_exprs[c]} AS {data_type}) AS {c}"
                for c, data_type in table.columns.items()
            )
        )
        partitioning = self.partitioning
        return (
            df.selectExpr(
                "*", *(f"{expr} AS {column}" for column, expr in partitioning.items())
            )
            if partitioning
            else df
        )
