"""Streaming tests with out-of-order micro-batches, a restart for each, and one duplicate delivery."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from termhouse.sources.files import HadoopFileSystem
from termhouse.sources.folder import MANIFEST_FOLDER, Folder
from termhouse.sources.warehouse import Warehouse
from termhouse.streaming import monitors
from termhouse.streaming.export_pickup import (
    write_missing_manifest,
    start_export_ingestion,
)
from termhouse.tables import (
    BRONZE_ENROLLMENT,
    BRONZE_OUTCOMES,
    INGESTION_LOG,
    TRANSFORMATION_DELAYS,
    TRANSFORMATION_LOG,
)
from termhouse.template import ENROLLMENT
from tests.event_log import measured
from tests.submissions import write_csv_export, build_sheet_rows
from tests.support import BASE_TIME, assert_matches_sql, frame, collect_sorted_rows

MICRO_BATCH_COUNT = 4


def publish_then_fail(
    fs: HadoopFileSystem, path: str, content: bytes, publish=HadoopFileSystem.publish
) -> None:
    publish(fs, path, content)
    raise OSError("stopped")


def test_manifests_determine_ingestion_order_and_idle_trigger_runs_no_jobs(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "exports"
    for stem, enrolled in (
        ("a correction", "40"),
        ("report", "400"),
        ("unannounced", "4"),
    ):
        write_csv_export(
            landing_dir,
            ENROLLMENT,
            stem,
            build_sheet_rows(ENROLLMENT, {"total_enrolled": enrolled}),
        )
    delivery_times = {
        "a correction": "2026-03-02T09:00:00Z",
        "report": "2026-03-02T12:00:00+08:00",
        "never sent": None,
    }
    entries = (
        {"source_file": f"enrollment_flow/{stem}.csv", "delivered_at": delivered_at}
        for stem, delivered_at in delivery_times.items()
    )
    (landing_dir / MANIFEST_FOLDER).mkdir()
    (landing_dir / MANIFEST_FOLDER / "north.json").write_text(
        "\n".join([*map(json.dumps, entries), "not a line of a manifest"])
    )

    start_export_ingestion(
        warehouse, Folder(spark, str(landing_dir))
    ).awaitTermination()
    reopened = warehouse.reopened()
    assert [
        row.total_enrolled
        for row in reopened.read(BRONZE_ENROLLMENT).orderBy("id").collect()
    ] == [400, 40]
    assert collect_sorted_rows(
        reopened.read(INGESTION_LOG).filter("status = 'failed'"),
        "source_file",
        "error_message",
    ) == [("enrollment_flow/never sent.csv", "Enrollment_Flow: unreadable")]
    with measured(spark, tmp_path) as idle_metrics:
        start_export_ingestion(
            reopened, Folder(spark, str(landing_dir))
        ).awaitTermination()
    assert idle_metrics["jobs"] == 0


def test_corrected_export_loads_and_invalid_paths_do_not_block_ingestion(
    spark, warehouse, tmp_path
):
    folder = Folder(spark, str(landing_dir := tmp_path / "exports"))
    (landing_dir / "enrollment_flow/a folder.csv").mkdir(parents=True)
    # Synthetic paths that cannot be files: a directory, a name with a NUL byte and an overlong name.
    invalid_entries = [
        (f"enrollment_flow/{stem}.csv", BASE_TIME)
        for stem in ("a folder", "nul\0", "x" * 300)
    ]
    folder.announce(
        frame(spark, "source_file string, delivered_at timestamp", invalid_entries)
    )
    for enrolled in ("many", "40"):
        write_csv_export(
            landing_dir,
            ENROLLMENT,
            "north",
            build_sheet_rows(ENROLLMENT, {"total_enrolled": enrolled}),
        )
        write_missing_manifest(folder)
        start_export_ingestion(warehouse.reopened(), folder).awaitTermination()

    reopened = warehouse.reopened()
    assert collect_sorted_rows(reopened.read(BRONZE_ENROLLMENT), "total_enrolled") == [
        (40,)
    ]
    assert collect_sorted_rows(reopened.read(INGESTION_LOG), "status") == [
        ("failed",)
    ] * 4 + [("success",)]
    assert folder.unannounced(folder.files([ENROLLMENT.folder])).isEmpty()


def test_delay_monitor_micro_batch_reads_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=4)

    def run_monitor() -> None:
        monitors.monitor_transformation_delay(warehouse).awaitTermination()

    success_fields = {
        "status": "success",
        "rows_inserted": 1,
        "started_at": BASE_TIME,
        "completed_at": BASE_TIME,
    }
    ingestion_rows = [
        success_fields | {"batch_id": f"b{n}", "target_table": ENROLLMENT.bronze.name}
        for n in range(30)
    ]
    warehouse.append(INGESTION_LOG, frame(spark, INGESTION_LOG, ingestion_rows))
    run_monitor()
    transformation_row = success_fields | {
        "bronze_batch_id": "b7",
        "target_table": ENROLLMENT.silver.name,
    }
    warehouse.append(
        TRANSFORMATION_LOG, frame(spark, TRANSFORMATION_LOG, [transformation_row])
    )

    original_read = Warehouse.read
    partitions_read = set()
    with monkeypatch.context() as patch:
        patch.setattr(
            Warehouse,
            "read",
            lambda self, table, parts: partitions_read.update(parts)
            or original_read(self, table, parts),
        )
        run_monitor()
    assert (
        len(partitions_read) == 1
        and len(warehouse.reopened().parts(TRANSFORMATION_DELAYS)) == 4
    )
    assert collect_sorted_rows(
        warehouse.reopened().read(TRANSFORMATION_DELAYS).filter("NOT overdue"),
        "batch_id",
    ) == [("b7",)]
