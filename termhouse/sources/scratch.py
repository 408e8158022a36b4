"""Shared scratch storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from termhouse.sources.files import literal_path


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="termhouse-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{(checkpoint_dir or _get_local_scratch_root()).rstrip('/')}/{prefix}-{uuid4().hex}"


class Scratch:
    """A temporary folder for one job's intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to scratch storage and read it back, so that it is computed only once.

        Uses Parquet rather than a checkpoint so that later steps can prune columns and plan joins from the actual size.
        """
        df.write.parquet(path := self.new_path())
        return self.spark.read.schema(df.schema).parquet(literal_path(path))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` without cleaning up its files, since the returned DataFrame reads them lazily."""
    return Scratch(df.sparkSession).materialize(df)
