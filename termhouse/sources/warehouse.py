"""A warehouse of Parquet tables with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and an interrupted overwrite loses the table.
Every write therefore goes to a new folder, and a versioned JSON metadata file (the *listing*) records which folders,
called *parts*, make up each table. Committing the next version updates all tables atomically.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from math import ceil
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termhouse.functions.text import quoted_list
from termhouse.sources.files import HadoopFileSystem
from termhouse.sources.layout import FILE_NAME, TableLayout, read_parquet
from termhouse.tables import Table

# Appended parts below this row count are compacted once a table or partition has MAX_SMALL_PARTS of them.
SMALL_PART_ROWS = 1_000_000
MAX_SMALL_PARTS = 32
# Target rows per bucket. A table is rebucketed once its buckets reach twice this size.
BUCKET_ROWS = 2_000_000
# Clustered tables use smaller buckets because one task sorts a whole bucket. Also the rows per task for large writes.
SORTED_BUCKET_ROWS = 500_000
# Counting rows per year is cheap relative to a write of at least this fraction of the table.
_LARGE_WRITE_FRACTION = 1 / 16

_METADATA_SECTIONS = (
    "parts",
    "retired",
    "small_parts",
    "bucket_counts",
    "sizes",
    "ids",
    "marks",
)
_IMPORTED_PART_PREFIX = "adopted-"
_PUBLISH_LOCK = Lock()

Transform = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table that this job also wrote. Nothing was committed; retry the job."""


class Warehouse:
    """One job's view of the tables under ``root``. A folder that doesn't exist yet is an empty warehouse.

    Jobs may run concurrently, each with its own view, as long as they write different tables.

    Large tables are partitioned by year and bucket, and an update rewrites only the affected partitions.
    A new table starts with ``buckets`` buckets per year and is rebucketed as it grows.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 1) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self._buckets = buckets
        self.root = self._files.qualified(root)
        self._listing = {"version": 0}
        self._listing = self._latest_listing()
        # Post-commit callbacks for the current transaction, or None outside a transaction.
        self.afterwards: list[Callable[[Warehouse], None]] | None = None

    def reopened(self) -> Warehouse:
        """Return a new view at the latest version, including commits made by other jobs."""
        return Warehouse(self.spark, self.root, self._buckets)

    @property
    def version(self) -> int:
        """The number of commits visible to this view."""
        return self._listing["version"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes atomically, or roll back on failure. Nested transactions join the outer one."""
        if self.afterwards is not None:
            yield
            return
        base_metadata, self.afterwards = deepcopy(self._listing), []
        try:
            yield
            if self._listing != base_metadata:
                self._publish(base_metadata)
        except BaseException:
            self._listing = base_metadata
            raise
        finally:
            callbacks, self.afterwards = self.afterwards, None
        for callback in dict.fromkeys(callbacks):
            callback(self)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a job's progress marker. Markers are committed atomically with the rows they describe."""
        return self._listing["marks"].get(name, default)

    def set_mark(self, name: str, value: Any) -> None:
        with self.transaction():
            self._listing["marks"][name] = value

    def parts(self, table: Table) -> dict[str, str]:
        """Map the table's part names to folders: one per append, or one per partition if it is partitioned."""
        return {
            part: self.located(path)
            for part, path in self._listing["parts"].get(table.name, {}).items()
        }

    def retired(self, table: Table) -> list[str]:
        """Return the names of the table's files that were superseded by a rewrite and are excluded from reads."""
        return self._listing["retired"].get(table.name, [])

    def read(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given parts. Later writes do not affect the returned DataFrame."""
        folders = self.parts(table)
        paths = folders.values() if parts is None else [folders[part] for part in parts]
        return read_parquet(self.spark, table, paths, self.retired(table))

    def layout(self, table: Table) -> TableLayout:
        buckets = self._listing["bucket_counts"].get(table.name)
        base_path = self.located(_get_table_folder(table))
        parts = self.parts(table)
        follows_layout = bool(buckets) and not any(
            part.startswith(_IMPORTED_PART_PREFIX) for part in parts
        )
        return TableLayout(
            self.spark,
            table,
            base_path,
            parts,
            buckets or self._buckets,
            follows_layout,
        )

    def size(self, table: Table) -> int:
        """Return the number of rows matching ``table.counted``. Writes track it, so only imported files need a scan."""
        if self._listing["sizes"].get(table.name) is None:
            with self.transaction():
                self._listing["sizes"][table.name] = self._count(
                    table, self.parts(table)
                )
        return self._listing["sizes"][table.name]

    def last_id(self, table: Table) -> int:
        """Return the highest ID in use. Writes track it, so only imported files need a scan."""
        recorded_max_id, imported_paths = self._listing["ids"].get(table.name, (0, []))
        if not imported_paths:
            return recorded_max_id
        imported_df = read_parquet(self.spark, table, map(self.located, imported_paths))
        return max(
            recorded_max_id, imported_df.agg(F.max(table.id_column)).first()[0] or 0
        )

    def parts_for(self, table: Table, rows: DataFrame) -> list[str]:
        return self.layout(table).parts_for(rows)

    def year_groups(self, table: Table, parts: list[str]) -> list[list[str]]:
        """Group parts by year, combining years only while their buckets together fit the target bucket size."""
        layout = self.layout(table)
        max_bucket_rows = _get_rows_per_bucket(table)
        return (
            [parts]
            if self.size(table) <= layout.buckets * max_bucket_rows
            else layout.year_groups(parts, max_bucket_rows)
        )

    def adopt(self, table: Table, *paths: str) -> None:
        """Initialize the table by importing existing Parquet files in place. They are never copied or modified."""
        qualified_paths = [
            HadoopFileSystem(self.spark, path).qualified(path) for path in paths
        ]
        with self.transaction():
            self._listing["parts"][table.name] = {
                f"{_IMPORTED_PART_PREFIX}{uuid4().hex}": path
                for path in qualified_paths
            }
            self._listing["bucket_counts"][table.name] = self._listing["sizes"][
                table.name
            ] = None
            self._listing["ids"][table.name] = [0, qualified_paths]
            (
                self._listing["appended"][table.name],
                self._listing["retired"][table.name],
            ) = (list(qualified_paths), [])

    def clear(self, table: Table) -> None:
        with self.transaction():
            self._listing["parts"][table.name], self._listing["sizes"][table.name] = (
                {},
                0,
            )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        part: str | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Append rows as a new part. Compact small parts first, unless the caller tracks parts by passing ``part``."""
        with self.transaction():
            if part is None:
                self.compact(table)
            written_df = self.replace(
                table, [], rows, part := part or uuid4().hex, like=like
            )
            if folder := self._listing["parts"].get(table.name, {}).get(part):
                self._listing["appended"].setdefault(table.name, []).append(folder)
        return written_df

    def compact(self, table: Table) -> None:
        """Compact the small parts in each partition that has at least ``MAX_SMALL_PARTS`` of them."""
        parts = self.parts(table)
        partition_of = self.layout(table).partition_of
        small_parts = [
            part
            for part in self._listing["small_parts"].get(table.name, [])
            if part in parts
        ]
        counts_by_partition = Counter(map(partition_of, small_parts))
        if parts_to_compact := [
            part
            for part in small_parts
            if counts_by_partition[partition_of(part)] >= MAX_SMALL_PARTS
        ]:
            self.replace(
                table,
                parts_to_compact,
                self.read(table, parts_to_compact).hint("rebalance"),
                uuid4().hex,
            )

    def make_room(
        self, table: Table, new_rows_per_year: int = 0, just_written: int = 0
    ) -> None:
        """Rebucket the table if its current or expected size calls for more buckets.

        For a large write, a clustered table is sized by its largest year, since the data may be heavily skewed.
        For imported files, only the bucket count is recorded, since the next update rewrites them all anyway.
        """
        layout = self.layout(table)
        use_largest_year = True
        if layout.in_order or not layout.folders:
            rows_per_year = (size := self.size(table)) // (
                len(set(layout.years(layout.folders).values())) or 1
            )
            may_be_full = (
                size + new_rows_per_year
                >= 2 * layout.buckets * _get_rows_per_bucket(table)
            )
            use_largest_year = (
                table.clustered
                and may_be_full
                and 0 < _LARGE_WRITE_FRACTION * size <= new_rows_per_year + just_written
            )
        if use_largest_year:
            rows_per_year = max(layout.year_sizes(layout.folders).values(), default=0)
        estimated_buckets = (rows_per_year + new_rows_per_year) / _get_rows_per_bucket(
            table
        )
        # Rebucketing an empty table is free, so round up and skip the growth threshold.
        target_buckets, threshold = (
            (int(estimated_buckets), 2 * layout.buckets)
            if layout.folders
            else (ceil(estimated_buckets), 0)
        )
        if target_buckets > layout.buckets and target_buckets >= threshold:
            with self.transaction():
                self._listing["bucket_counts"][table.name] = target_buckets
                if layout.in_order:
                    self.replace(table, layout.folders, df := self.read(table), like=df)

    def overwrite(self, table: Table, rows: DataFrame) -> DataFrame:
        return self.replace(table, self.parts(table), rows)

    def upsert(
        self, table: Table, rows: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows by the table's key, rewriting only the affected partitions.

        The keys of ``rows`` are read twice; pass them as ``keys`` if there is a cheaper way to get them. Every existing
        row that matches ``keys`` is removed, even if ``keys`` has only some key columns or ``rows`` has no replacement.
        """
        keys = rows if keys is None else keys
        parts = self.parts_for(table, keys)
        existing_df = self.read(table, parts)
        unchanged_df = existing_df.join(
            keys, [name for name in table.key if name in keys.columns], "left_anti"
        )
        is_large = parts and table.bucket_by and self.size(table) > SORTED_BUCKET_ROWS
        sizing_df = (
            existing_df.unionByName(keys, allowMissingColumns=True)
            if is_large
            else None
        )
        return self.replace(
            table,
            parts,
            unchanged_df.unionByName(rows, allowMissingColumns=True),
            like=sizing_df,
        )

    def delete(self, table: Table, keys: DataFrame) -> DataFrame:
        """Delete rows by the table's key and return the remaining rows of the affected partitions."""
        return self.upsert(table, self.read(table, []), keys)

    def rewrite(
        self, table: Table, row_filter: Transform, transform: Transform
    ) -> DataFrame | None:
        """Apply ``transform`` to only those files of an unpartitioned table that have rows matching ``row_filter``.

        Returns the matching rows as they were before the rewrite, or None if there are none. Only file names are collected.
        """
        if not self.parts(table):
            return None
        matched_files_df = (
            row_filter(self.read(table).withColumn("file", F.col(FILE_NAME)))
            .select("file")
            .distinct()
        )
        if not (file_names := [row.file for row in matched_files_df.collect()]):
            return None
        original_df = self.read(table).filter(
            f"{FILE_NAME} IN ({quoted_list(file_names)})"
        )
        with self.transaction():
            self.replace(table, [], transform(original_df))
            self._listing["retired"][table.name] = [*self.retired(table), *file_names]
            if self._listing["sizes"][table.name] is not None:
                self._listing["sizes"][table.name] -= original_df.filter(
                    table.counted
                ).count()
        return row_filter(original_df)

    def replace(
        self,
        table: Table,
        parts: Iterable[str],
        rows: DataFrame,
        name: str = "",
        staying: DataFrame | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Replace ``parts`` with ``rows`` plus the already bucketed rows in ``staying``, and return the written rows.

        An empty write creates no part. To balance a large write across tasks, pass ``like``: a DataFrame that is
        cheap to count and has about the same number of rows per partition as the output.
        """
        layout = self.layout(table)
        folder = f"{_get_table_folder(table)}/write={uuid4().hex}"
        replaced_parts = set(parts)
        tasks = None if like is None else layout.tasks_for(like, SORTED_BUCKET_ROWS)
        metrics = layout.write(
            rows,
            staying,
            self.located(folder),
            self.last_id(table) if table.id_column else 0,
            tasks,
        )
        if pattern := "/".join(f"{column}=*" for column in layout.partitioning):
            partitions = self._files.names(self.located(folder), pattern)
            new_parts = {
                f"{partition}/{name}".rstrip("/"): f"{folder}/{partition}"
                for partition in partitions
            }
        else:
            new_parts = {name or uuid4().hex: folder} if metrics["count"] else {}
        existing_parts = self._listing["parts"].get(table.name, {})
        remaining_parts = {
            part: folder
            for part, folder in existing_parts.items()
            if part not in replaced_parts
        }
        if conflicting_parts := remaining_parts.keys() & new_parts.keys():
            raise ValueError(
                f"{table.name} already has the parts {sorted(conflicting_parts)}"
            )
        size = self._listing["sizes"].get(table.name) if remaining_parts else 0
        if size is not None:
            size += metrics["size"] - self._count(
                table, replaced_parts if remaining_parts else ()
            )
        small_parts = filter(
            remaining_parts.__contains__,
            self._listing["small_parts"].get(table.name, []),
        )
        new_parts_are_small = metrics["count"] < SMALL_PART_ROWS * len(new_parts)
        with self.transaction():
            self._listing["parts"][table.name] = remaining_parts | new_parts
            self._listing["small_parts"][table.name] = [
                *small_parts,
                *(new_parts if new_parts_are_small else ()),
            ]
            (
                self._listing["bucket_counts"][table.name],
                self._listing["sizes"][table.name],
            ) = (layout.buckets, size)
            self._listing["ids"][table.name] = [metrics["last_id"], []]
            if table.bucket_by:
                self.make_room(table, just_written=metrics["count"])
        return read_parquet(self.spark, table, map(self.located, new_parts.values()))

    def _count(self, table: Table, parts: Iterable[str]) -> int:
        return self.read(table, parts).filter(table.counted).count() if parts else 0

    def located(self, path: str) -> str:
        """Resolve a metadata path. Managed paths are relative to the root so the warehouse can be copied or moved."""
        return self.root + path[1:] if path.startswith("./") else path

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/listings/{version:012d}.json"

    def _latest_listing(self) -> dict[str, Any]:
        """Load the latest metadata. Versions are contiguous, so an exponential search avoids listing the directory."""
        version, step = self.version, 1
        while step:
            found = self._files.exists(self._listing_path(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        metadata = (
            json.loads(self._files.read_text(self._listing_path(version)))
            if version
            else {}
        )
        return (
            {"version": 0, **{section: {} for section in _METADATA_SECTIONS}}
            | metadata
            | {"appended": {}}
        )

    def _publish(self, base_metadata: dict[str, Any]) -> None:
        """Merge this view's changes since ``base_metadata`` into the latest metadata and commit the next version.

        Each version also records the folders it adds under ``appended``, which table streams consume.
        """
        with _PUBLISH_LOCK:
            latest_metadata = self._latest_listing()
            for section in _METADATA_SECTIONS:
                for name, value in self._listing[section].items():
                    if value != base_metadata[section].get(name):
                        if latest_metadata[section].get(name) != base_metadata[
                            section
                        ].get(name):
                            raise ConcurrentWriteError(
                                f"another job has changed {name}"
                            )
                        latest_metadata[section][name] = value
            latest_metadata["version"] += 1
            content = json.dumps(
                latest_metadata | {"appended": self._listing["appended"]}, indent=1
            )
            self._files.publish(
                self._listing_path(latest_metadata["version"]), content.encode()
            )
        self._listing = latest_metadata


def _get_rows_per_bucket(table: Table) -> int:
    return min(BUCKET_ROWS, SORTED_BUCKET_ROWS) if table.clustered else BUCKET_ROWS


def _get_table_folder(table: Table) -> str:
    return f"./{table.name.replace('.', '/')}"
