"""Tests for the storage guarantees of warehouse tables."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from termhouse.sources.scratch import Scratch, new_scratch_path
from termhouse.sources.warehouse import ConcurrentWriteError, Warehouse
from termhouse.tables import Table
from tests.support import frame, collect_sorted_rows

NOTES = Table("test.notes", {"id": "bigint", "note": "string"}, id_column="id")
YEARLY = Table(
    "test.yearly",
    {"name": "string", "y": "int", "n": "int"},
    key=("name", "y"),
    year="y",
)


def notes(spark, *texts: str):
    return frame(spark, "note string", zip(texts))


def test_failed_transaction_rolls_back(spark, warehouse):
    warehouse.append(NOTES, notes(spark, "kept"))
    with pytest.raises(KeyboardInterrupt), warehouse.transaction():
        warehouse.overwrite(NOTES, notes(spark, "lost"))
        warehouse.set_mark("progress", 1)
        assert collect_sorted_rows(warehouse.read(NOTES), "note") == [("lost",)]
        assert collect_sorted_rows(warehouse.reopened().read(NOTES), "note") == [
            ("kept",)
        ]
        raise KeyboardInterrupt
    for reader in (warehouse, warehouse.reopened()):
        assert (
            collect_sorted_rows(reader.read(NOTES), "note"),
            reader.mark("progress"),
        ) == ([("kept",)], None)


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    other_table_writer = warehouse.reopened()
    conflicting_writer = warehouse.reopened()
    warehouse.append(NOTES, notes(spark, "first"))
    other_table_writer.upsert(YEARLY, frame(spark, YEARLY, [("a", 2020, 1)]))
    with pytest.raises(ConcurrentWriteError, match=NOTES.name):
        conflicting_writer.append(NOTES, notes(spark, "second"))
    assert collect_sorted_rows(warehouse.reopened().read(NOTES), "note") == [("first",)]
    assert collect_sorted_rows(warehouse.reopened().read(YEARLY)) == [("a", 2020, 1)]


def test_copied_warehouse_reads_its_own_files(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "original")).append(NOTES, notes(spark, "a"))
    copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "original", tmp_path / "copy"))
    )
    assert collect_sorted_rows(
        copy.read(NOTES), "note", "contains(_metadata.file_path, '/copy/')"
    ) == [("a", True)]


def test_ids_are_not_reused_and_external_files_are_not_modified(
    spark, warehouse, tmp_path
):
    source_path = str(tmp_path / "source")
    frame(spark, NOTES, [(70, "adopted")]).write.parquet(source_path)
    warehouse.adopt(NOTES, source_path)
    for texts in (["a", "b"], [], ["c"]):
        warehouse.append(NOTES, notes(spark, *texts))
    ids = dict(collect_sorted_rows(warehouse.read(NOTES), "note", "id"))
    assert len(set(ids.values())) == 4
    assert (
        ids["adopted"] < min(ids["a"], ids["b"]) <= max(ids["a"], ids["b"]) < ids["c"]
    )
    warehouse.overwrite(NOTES, notes(spark))
    assert collect_sorted_rows(spark.read.parquet(source_path)) == [(70, "adopted")]


def test_upsert_rewrites_only_affected_year_partitions(spark, warehouse):
    warehouse.upsert(
        YEARLY, frame(spark, YEARLY, [("a", 2020, 1), ("a", 2021, 1), ("b", 2021, 1)])
    )
    partitions_before = warehouse.parts(YEARLY)
    warehouse.upsert(YEARLY, frame(spark, YEARLY, [("a", 2021, 2), ("a", 2022, 2)]))
    assert collect_sorted_rows(warehouse.read(YEARLY)) == [
        ("a", 2020, 1),
        ("a", 2021, 2),
        ("a", 2022, 2),
        ("b", 2021, 1),
    ]
    assert dict(partitions_before.items() & warehouse.parts(YEARLY).items()).keys() == {
        "year=2020"
    }


def test_scratch_removes_its_own_folder_only(spark):
    other_df = Scratch(spark).materialize(spark.range(2))
    with Scratch(spark) as scratch:
        file = Path(
            scratch.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists()
    assert not file.exists() and other_df.count() == 2


def test_scratch_path_on_cluster_uses_checkpoint_dir_without_local_fallback():
    def make_cluster_session(settings: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=settings,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared/"}), "x"
    ).startswith("hdfs:/shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
