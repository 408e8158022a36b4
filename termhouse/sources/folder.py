"""List and read the files delivered to a landing folder.

Spark's built-in file readers hold a folder's entire listing in one JVM, skip empty files and names that start with
``_`` or ``.``, and fail on names containing a colon. All of these names occur in user submissions, so files are
listed and opened in tasks instead, using Arrow's file systems (local, HDFS, S3, GCS and Azure).

Senders may also *announce* fully written files by listing them in a manifest: any ``.json`` file under
``delivery_manifests/`` with lines such as ``{"source_file": "a.xlsx", "delivered_at": "2026-03-02T12:00:00Z"}``.
"""

from __future__ import annotations

import errno
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termhouse.sources.files import (
    ANY_FILE_AGE,
    HadoopFileSystem,
    resolve_arrow_file_system,
    literal_path,
    compute_sha256,
)
from termhouse.sources.shipping import ship_package

MANIFEST_FOLDER = "delivery_manifests"

_ROWS_PER_BATCH = 4_096
_DELIVERY_SCHEMA = "source_file string, delivered_at timestamp"
_MANIFEST_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}


def flat_map_rows(
    df: DataFrame,
    generate_rows: Callable[[Iterator[dict]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Flat-map each partition's few input rows, such as file names, to any number of rows in constant memory."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            generate_rows(row for batch in batches for row in batch.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)


def repartition_files(files_df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition file names with an explicit partition count. AQE would size partitions by the names, not the files."""
    return files_df.repartition(
        int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        partition_column,
    )


def deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return each file's latest delivery time, defaulting to the current time if no manifest provides one."""
    return deliveries_df.groupBy("source_file").agg(
        F.coalesce(F.max("delivered_at"), F.now()).alias("delivered_at")
    )


def entries(fs: FileSystem, path: str) -> Iterator[tuple[str, int]]:
    """Yield each file's name and modification time in microseconds. Local folders are scanned in constant memory."""
    if not isinstance(fs, LocalFileSystem):
        listing = fs.get_file_info(FileSelector(path, allow_not_found=True))
        yield from (
            (entry.base_name, entry.mtime_ns // 1000)
            for entry in listing
            if entry.is_file
        )
    elif os.path.isdir(path):
        with os.scandir(path) as listing:
            yield from (
                (entry.name, entry.stat().st_mtime_ns // 1000)
                for entry in listing
                if entry.is_file()
            )


def try_open_file(fs: FileSystem, path: str) -> pa.NativeFile | None:
    """Open a file, or return None if there is no such file. A manifest may list a folder or an invalid path.

    Other errors may be transient, so they are raised and the read is retried.
    """
    try:
        return fs.open_input_file(path)
    except (FileNotFoundError, NotADirectoryError, pa.ArrowInvalid):
        return None
    except OSError as error:
        if (
            error.errno == errno.ENAMETOOLONG
            or fs.get_file_info(path).type == FileType.Directory
        ):
            return None
        raise


@dataclass(frozen=True)
class Folder:
    """A landing folder at ``path``. Each file is identified by its relative path, ``source_file``.

    With ``announced_only``, files are discovered from the manifests and the folder itself is never listed. Use this
    for very large folders in an object store, where Arrow would load the entire listing at once.
    """

    spark: SparkSession
    path: str
    announced_only: bool = False

    def files(self, subfolders: Iterable[str] = ("",)) -> DataFrame:
        """List the files directly in the folder or the given subfolders, with their timestamps as ``delivered_at``.

        A missing subfolder is treated as empty, but a missing root folder raises ``FileNotFoundError``.
        """
        uri = self._uri()
        prefixes = [f"{name}/" if name else "" for name in subfolders]
        if self.announced_only:
            return deduplicate_deliveries(
                self.announced().where(
                    F.regexp_extract("source_file", "(?s).*/", 0).isin(prefixes)
                )
            )

        def list_files(rows: Iterator[dict]) -> Iterator[tuple]:
            fs, root = resolve_arrow_file_system(uri)
            for prefix in (prefixes[row["id"]] for row in rows):
                yield from (
                    (prefix + name, mtime_micros)
                    for name, mtime_micros in entries(fs, f"{root}/{prefix}")
                )

        return flat_map_rows(
            self.spark.range(len(prefixes), numPartitions=len(prefixes)),
            list_files,
            _DELIVERY_SCHEMA,
        )

    def announce(self, files_df: DataFrame) -> None:
        """Atomically write one manifest containing each file's ``source_file`` and ``delivered_at``."""
        uri, manifest_id = self._uri(), uuid4().hex
        writer = files_df.select("source_file", "delivered_at").write.option(
            "timeZone", "UTC"
        )
        writer.json(
            staging_path := f"{uri}/{MANIFEST_FOLDER}.{manifest_id}.draft",
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )
        HadoopFileSystem(self.spark, uri).reveal(
            staging_path, f"{uri}/{MANIFEST_FOLDER}/{manifest_id}"
        )

    def announced(self) -> DataFrame:
        """Read all manifest entries, with the manifest's modification time as ``announced_at``."""
        if not HadoopFileSystem(self.spark, self.path).exists(
            manifests_path := f"{self._uri()}/{MANIFEST_FOLDER}"
        ):
            return self.spark.createDataFrame(
                [], f"{_DELIVERY_SCHEMA}, announced_at timestamp"
            ).limit(0)
        entries_df = (
            self.spark.read.schema(_DELIVERY_SCHEMA)
            .options(**_MANIFEST_READ_OPTIONS)
            .json(literal_path(manifests_path))
        )
        return entries_df.selectExpr(
            "*", "_metadata.file_modification_time AS announced_at"
        )

    def unannounced(self, files_df: DataFrame) -> DataFrame:
        """Return the files that are not in any manifest or were modified after their latest manifest entry."""
        last_announced_at = F.expr(
            "max(greatest(announced_at, delivered_at)) AS announced_at"
        )
        joined_df = files_df.join(
            self.announced().groupBy("source_file").agg(last_announced_at),
            "source_file",
            "left",
        )
        # Hadoop reports a manifest's modification time with only millisecond precision.
        return joined_df.where(
            "coalesce(unix_millis(delivered_at) > unix_millis(announced_at), true)"
        )

    def deliveries(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future manifest entries."""
        reader = self.spark.readStream.schema(_DELIVERY_SCHEMA).options(
            **_MANIFEST_READ_OPTIONS, **ANY_FILE_AGE
        )
        # Unlike a literal path, a glob pattern can refer to a folder that doesn't exist yet.
        return reader.json(f"{literal_path(self._uri())}/{{{MANIFEST_FOLDER}}}")

    def hashed(self, files_df: DataFrame) -> DataFrame:
        """Return each file with its SHA-256 content hash as ``file_hash``, which is null for missing files."""
        return self.read(
            files_df,
            lambda file: [(compute_sha256(file),)],
            "file_hash string",
            if_absent=[(None,)],
        )

    def read(
        self,
        files_df: DataFrame,
        parse: Callable[[pa.NativeFile], Iterable[tuple]],
        schema_ddl: str,
        if_absent: Iterable[tuple] = (),
    ) -> DataFrame:
        """Apply ``parse`` to each file and return its rows, prefixed with ``source_file`` and ``delivered_at``."""
        uri = self._uri()

        def parse_files(files: Iterator[dict]) -> Iterator[tuple]:
            fs, root = resolve_arrow_file_system(uri)
            for file in files:
                if (
                    stream := try_open_file(fs, f"{root}/{file['source_file']}")
                ) is None:
                    yield from ((*file.values(), *row) for row in if_absent)
                    continue
                with stream:
                    yield from ((*file.values(), *row) for row in parse(stream))

        file_metadata_df = files_df.select(
            "source_file", F.unix_micros("delivered_at").alias("micros")
        )
        return flat_map_rows(
            repartition_files(file_metadata_df, "source_file"),
            parse_files,
            f"{_DELIVERY_SCHEMA}, {schema_ddl}",
        )

    def _uri(self) -> str:
        fs = HadoopFileSystem(self.spark, self.path)
        if not fs.exists(self.path):
            raise FileNotFoundError(f"there is no folder {self.path}")
        return fs.qualified(self.path)
