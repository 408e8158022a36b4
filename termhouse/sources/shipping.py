"""Make this package importable in the executors' Python workers, whether or not it is installed there."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from termhouse.sources.files import HadoopFileSystem
from termhouse.sources.scratch import new_scratch_path

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def _iter_module_sources(
    package_dir: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors through shared storage, once per application."""
    with _lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for name, source in _iter_module_sources(
                resources.files("termhouse"), "termhouse"
            ):
                archive.writestr(name, source)
        path = f"{new_scratch_path(spark, 'termhouse')}.zip"
        HadoopFileSystem(spark, path).publish(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)
