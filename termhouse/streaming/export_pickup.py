"""Streaming ingestion of new export files into Bronze, and optionally through to Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termhouse.plans.bronze_load import load_export_folder, log_loads
from termhouse.plans.warehouse_run import bring_up_to_date
from termhouse.sources import csv_exports
from termhouse.sources.folder import Folder, deduplicate_deliveries
from termhouse.sources.scratch import Scratch
from termhouse.sources.table_stream import Feed
from termhouse.sources.warehouse import Warehouse
from termhouse.streaming import increments


def start_export_ingestion(
    warehouse: Warehouse,
    folder: Folder,
    trigger_interval: str | None = None,
    to_gold: bool = False,
) -> StreamingQuery:
    """Validate and load each file listed in a manifest, in delivery order and without waiting for its paired file.

    The source is a Spark file stream over the folder's manifests, so a trigger with no new manifest starts no job.
    With ``to_gold``, each micro-batch also updates Silver, Gold and the views, and all layers are committed atomically.
    Files are deduplicated by name and content, so neither a restart nor a renamed copy loads anything twice.
    """

    def process_batch(
        batch_warehouse: Warehouse, manifest_df: DataFrame, scratch: Scratch
    ) -> None:
        load_export_folder(
            batch_warehouse,
            folder,
            scratch.materialize(deduplicate_deliveries(manifest_df)),
            in_pairs=False,
        )
        if to_gold:
            bring_up_to_date(batch_warehouse)

    log_loads(warehouse)
    return increments.start(
        Feed(folder.deliveries()),
        warehouse,
        "export_deliveries",
        process_batch,
        trigger_interval,
    )


def write_missing_manifest(folder: Folder) -> None:
    """Write a manifest for exports that were delivered without one. This requires a directory listing.

    Overwritten files are included again, so a file that failed to load can be corrected under the same name.
    """
    export_files_df = csv_exports.among(folder.files(csv_exports.SUBFOLDERS))
    with Scratch(folder.spark) as scratch:
        untracked_files_df = scratch.materialize(folder.unannounced(export_files_df))
        if not untracked_files_df.isEmpty():
            folder.announce(untracked_files_df)
