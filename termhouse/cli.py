"""The command line: ``python -m termhouse COMMAND``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termhouse import queries
from termhouse.operators import ledger, summaries, validation
from termhouse.operators.totals import Silver
from termhouse.plans.gold_build import rebuild_gold, build_table_report
from termhouse.plans.gold_views import publish_views, select_from_views
from termhouse.plans.silver_merge import upsert_catalogue
from termhouse.plans.warehouse_run import (
    apply_aliases,
    reinstate,
    run_warehouse,
    update_catalogue,
    withdraw,
)
from termhouse.queries import analytics, cleaning, forecasts, gold, ingestion, streams
from termhouse.session import build_session
from termhouse.sources import reports
from termhouse.sources.files import literal_path
from termhouse.sources.folder import Folder
from termhouse.sources.scratch import Scratch
from termhouse.sources.warehouse import Warehouse
from termhouse.sources.workbooks import read_workbooks, uploads
from termhouse.streaming.export_pickup import (
    write_missing_manifest,
    start_export_ingestion,
)
from termhouse.streaming.live_silver import follow_bronze
from termhouse.streaming.monitors import monitor_ingestion, monitor_transformation_delay
from termhouse.tables import (
    ALIAS_CHANGES,
    COLLEGE_CHANGES,
    INGESTION_LOG,
    PROGRAMS,
    RUN_LOG,
)

QUERIES = {
    name: query
    for module in (ingestion, cleaning, gold, analytics, forecasts, streams)
    for name, query in queries.discover_queries(module).items()
}


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)


def _read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROGRAMS.schema).parquet(literal_path(path))


def _read_strict_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV file that must have this header and no malformed line."""
    return spark.read.csv(
        literal_path(path), schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take new workbooks and CSV exports through Bronze, Silver and Gold."""
    warehouse = Warehouse(spark, args.warehouse, args.buckets)
    if args.catalogue:
        upsert_catalogue(warehouse, _read_catalogue(spark, args.catalogue))
    inbox, exports = (
        path and Folder(spark, path, args.announced_only)
        for path in (args.uploads, args.exports)
    )
    run_log = run_warehouse(
        warehouse, inbox, exports, args.label, args.triggered_by, args.file
    )
    _write_or_show(run_log.orderBy(F.desc("run_no")), args)


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild Gold from Silver, or carry a changed catalogue through to it, loading nothing."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.catalogue:
        update_catalogue(warehouse, _read_catalogue(spark, args.catalogue))
    else:
        rebuild_gold(warehouse, Silver.read(warehouse)).raise_if_failed()
    _write_or_show(build_table_report(warehouse), args)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check workbooks against the template without loading them."""
    folder = Folder(spark, args.uploads)
    with Scratch(spark) as scratch:
        inbox = read_workbooks(
            folder, scratch, uploads(folder, args.file) if args.file else None
        )
        _write_or_show(
            (
                validation.require_valid(inbox, args.file)
                if args.file
                else validation.validate(inbox)
            ),
            args,
        )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take CSV exports through Bronze, Silver and Gold as they arrive."""
    warehouse = Warehouse(spark, args.warehouse, args.buckets)
    folder = Folder(spark, args.exports)
    if not args.announced_only:
        write_missing_manifest(folder)
    job = start_export_ingestion(
        warehouse, folder, args.every, to_gold=not args.bronze_only
    )
    while not job.awaitTermination(args.list_every):
        if not args.announced_only:
            write_missing_manifest(folder)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow Bronze and the logs, and keep the live tables and both monitors current."""
    warehouse = Warehouse(spark, args.warehouse)
    followers = (follow_bronze, monitor_ingestion, monitor_transformation_delay)
    jobs = [start(warehouse, every=args.every) for start in followers]
    while not all([job.awaitTermination(1) for job in jobs]):
        pass


def _load_batch_and_row_ids(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame | None, DataFrame | None]:
    batches = (
        spark.createDataFrame(zip(args.batch_id), "batch_id string")
        if args.batch_id
        else None
    )
    return batches, (
        _read_strict_csv(spark, args.rows, "target_table string, id long")
        if args.rows
        else None
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag batches or single rows as deleted in Bronze, and take them out of Silver and Gold."""
    warehouse = Warehouse(spark, args.warehouse)
    withdraw(warehouse, *_load_batch_and_row_ids(spark, args))
    _write_or_show(build_table_report(warehouse), args)


def _reinstate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Undo the withdrawal of batches or single rows, in Bronze, Silver and Gold."""
    warehouse = Warehouse(spark, args.warehouse)
    reinstate(warehouse, *_load_batch_and_row_ids(spark, args))
    _write_or_show(build_table_report(warehouse), args)


def _aliases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a CSV file of alias_code and target_code to Silver and Gold, and list all aliases, refused ones first."""
    given = _read_strict_csv(spark, args.file, "alias_code string, target_code string")
    _write_or_show(
        apply_aliases(Warehouse(spark, args.warehouse), given).orderBy(
            F.desc("alias_status"), "alias_code"
        ),
        args,
    )


def _moves(spark: SparkSession, args: argparse.Namespace) -> None:
    """List when aliases made each program code count under another, newest first."""
    _write_or_show(
        Warehouse(spark, args.warehouse).read(ALIAS_CHANGES).orderBy(F.desc("move_id")),
        args,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Offer Gold and its views under a schema of the session's catalog, now and after every build."""
    names = publish_views(Warehouse(spark, args.warehouse), args.schema)
    _write_or_show(spark.createDataFrame(zip(names), "view string"), args)


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """List how corrections, withdrawals and aliases have moved each college's totals, newest first."""
    _write_or_show(
        Warehouse(spark, args.warehouse)
        .read(COLLEGE_CHANGES)
        .orderBy(F.desc("refreshed_at"), "college"),
        args,
    )


def _files(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files that have been submitted, newest first."""
    _write_or_show(
        ledger.status_listing(Warehouse(spark, args.warehouse).read(INGESTION_LOG)),
        args,
    )


def _runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the runs, newest first."""
    _write_or_show(
        Warehouse(spark, args.warehouse).read(RUN_LOG).orderBy(F.desc("run_no")), args
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one CSV report per college."""
    silver = Silver.read(Warehouse(spark, args.warehouse))
    reports.write_college_reports(summaries.build_report_lines(silver), args.reports)
    _write_or_show(
        summaries.build_report_manifest(
            reports.read_college_reports(spark, args.reports)
        ),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the views v_enrollment_summary and v_program_kpis."""
    _write_or_show(
        select_from_views(Warehouse(spark, args.warehouse), args.statement), args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a warehouse or a snapshot folder, changing neither."""
    _write_or_show(QUERIES[args.name](spark, args.folder), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termhouse", description="An enrolment warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *positional: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for name in positional:
            options.add_argument(name)
        options.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        options.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        return options

    run = command(_run, "warehouse")
    run.add_argument("--uploads", help="folder of .xlsx workbooks")
    run.add_argument("--exports", help="folder of per-sheet CSV exports")
    run.add_argument("--file", help="load only this workbook of the uploads")
    run.add_argument("--label", help="a name for this run in the run log")
    run.add_argument("--triggered-by", default="manual")
    command(_validate, "uploads").add_argument(
        "--file", help="check only this workbook, and fail if it is invalid"
    )
    watch = command(_watch, "warehouse", "exports")
    watch.add_argument(
        "--bronze-only",
        action="store_true",
        help="leave Silver and Gold to the next run",
    )
    watch.add_argument(
        "--list-every",
        type=int,
        default=300,
        metavar="SECONDS",
        help="look for unannounced files",
    )
    for options in (run, command(_gold, "warehouse")):
        options.add_argument(
            "--catalogue",
            help="Parquet table of programs to upsert; known codes keep their ids",
        )
    for options in (run, watch):
        options.add_argument(
            "--buckets",
            type=int,
            default=1,
            help="partitions a year that large tables start with",
        )
        options.add_argument(
            "--announced-only",
            action="store_true",
            help="go by manifests, and never list a folder",
        )
    for options in (watch, command(_follow, "warehouse")):
        options.add_argument(
            "--every", help="keep going at this interval, for example '5 minutes'"
        )
    for options in (command(_withdraw, "warehouse"), command(_reinstate, "warehouse")):
        options.add_argument("batch_id", nargs="*")
        options.add_argument(
            "--rows",
            help="CSV file of single rows, with the columns target_table and id",
        )
    command(_aliases, "warehouse", "file")
    command(_moves, "warehouse")
    command(_publish, "warehouse", "schema")
    command(_changes, "warehouse")
    command(_files, "warehouse")
    command(_runs, "warehouse")
    command(_report, "warehouse", "reports")
    command(_sql, "warehouse", "statement")
    command(_query, "folder").add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the process's exit code."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        args.action(spark or build_session(), args)
    except validation.InvalidWorkbook as invalid:
        logging.getLogger(__name__).error("%s", invalid)
        return 1
    return 0
