"""Expose Gold to SQL as persistent views in the Spark catalog or as session-scoped temporary views.

A published schema contains only views. They read external tables in the ``NAME_files`` schema, each an immutable
snapshot of a Gold table. A build therefore swaps each view atomically, and other sessions never hold stale cache
entries.
"""

from __future__ import annotations

import re
from hashlib import sha256
from threading import RLock

from pyspark.sql import DataFrame

from termhouse.functions.text import quoted
from termhouse.sources import catalog
from termhouse.sources.catalog import build_qualified_name
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import GOLD_TABLES, Table

ENROLLMENT_SUMMARY_VIEW = "v_enrollment_summary"
PROGRAM_KPIS_VIEW = "v_program_kpis"

# Including the year in the join key lets Spark turn a filter on periods into partition pruning.
VIEWS = {
    ENROLLMENT_SUMMARY_VIEW: """
        SELECT /*+ BROADCAST(terms, levels) */
            full_label AS period_label, academic_year, semester, college, program_code, program_name,
            level_name AS year_level, gender, total_enrolled, new_students, transferees, returnees, graduates, dropouts,
            dropout_rate, graduation_rate, retention_rate, refreshed_at
        FROM {fact_enrollment_metrics}
        JOIN {dim_time} AS terms USING (time_id, year_start)
        JOIN {dim_year_level} AS levels USING (year_level_id)
        JOIN {dim_program} USING (program_id)""",
    PROGRAM_KPIS_VIEW: """
        SELECT /*+ BROADCAST(terms) */
            academic_year, semester, full_label AS period_label, college, program_code, program_name,
            total_enrolled, total_graduates, total_dropouts,
            avg_acceptance_rate, avg_graduation_rate, avg_dropout_rate, avg_retention_rate,
            enrollment_change_pct, dropout_change_pct, refreshed_at
        FROM {agg_program_performance}
        JOIN {dim_time} AS terms USING (time_id, year_start)
        JOIN {dim_program} USING (program_id)""",
}

# Maps each published schema to the warehouse root, so a copied warehouse doesn't take over the original's views.
_PUBLISHED_AS_KEY = "gold.published_as"
# Schema property identifying the warehouse that last published to the schema.
_OWNER_PROPERTY = "termhouse.warehouse"
_VIEW_LOCK = RLock()


def publish_views(warehouse: Warehouse, schema: str) -> list[str]:
    """Publish the six Gold tables and both dashboard views under ``schema``, and return their qualified names.

    The views are visible to every session that shares the catalog, and each later build updates them. Publishing is
    idempotent and does not rebuild or copy data. Publishing another warehouse under the same name transfers ownership
    of the schema, after which this warehouse's builds no longer update it.
    """
    _swap_views(warehouse.reopened(), schema)
    warehouse.set_mark(
        _PUBLISHED_AS_KEY,
        warehouse.mark(_PUBLISHED_AS_KEY, {}) | {schema: warehouse.root},
    )
    return [
        f"{schema}.{name}"
        for name in (*(table.short_name for table in GOLD_TABLES), *VIEWS)
    ]


def renew_views(warehouse: Warehouse) -> None:
    """Point this session's temporary views and all published views to the newly written Gold tables."""
    _register_temp_views(warehouse)
    for schema, root in warehouse.mark(_PUBLISHED_AS_KEY, {}).items():
        with _VIEW_LOCK:
            if root == warehouse.root and not _has_different_owner(warehouse, schema):
                _swap_views(warehouse.reopened(), schema)


def select_from_views(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a query that references the two views by unqualified name, against the latest Gold committed by any job."""
    with _VIEW_LOCK:
        _register_temp_views(warehouse.reopened())
        return warehouse.spark.sql(query)


def _register_temp_views(warehouse: Warehouse) -> None:
    referenced_tables = (
        table for table in GOLD_TABLES if table.short_name in "".join(VIEWS.values())
    )
    tables = {
        table.short_name: warehouse.layout(table).read_by_year()
        for table in referenced_tables
    }
    with _VIEW_LOCK:
        for name, definition in VIEWS.items():
            warehouse.spark.sql(definition, **tables).createOrReplaceTempView(name)


def _hash_warehouse_root(warehouse: Warehouse) -> str:
    """Hash the root path, since Spark redacts properties whose values look like secrets."""
    return sha256(warehouse.root.encode()).hexdigest()


def _has_different_owner(warehouse: Warehouse, schema: str) -> bool:
    if not warehouse.spark.catalog.databaseExists(build_qualified_name(schema)):
        return False
    properties = dict(
        warehouse.spark.sql(
            f"DESCRIBE SCHEMA EXTENDED {build_qualified_name(schema)}"
        ).collect()
    )["Properties"]
    return (
        _OWNER_PROPERTY in properties
        and _hash_warehouse_root(warehouse) not in properties
    )


def _swap_views(warehouse: Warehouse, schema: str) -> None:
    spark = warehouse.spark
    files_schema = f"{schema}_files"
    with _VIEW_LOCK:
        for name in (schema, files_schema):
            location = quoted(f"{warehouse.root}/schemas/{name}")
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {build_qualified_name(name)} LOCATION {location}"
            )
        spark.sql(
            f"ALTER SCHEMA {build_qualified_name(schema)} SET PROPERTIES ('{_OWNER_PROPERTY}' = '{_hash_warehouse_root(warehouse)}')"
        )
        existing_tables = sorted(
            row.tableName
            for row in spark.sql(
                f"SHOW TABLES IN {build_qualified_name(files_schema)}"
            ).collect()
        )
        table_queries, expired_snapshots = {}, []
        for table in GOLD_TABLES:
            snapshots = [
                name
                for name in existing_tables
                if re.fullmatch(rf"{table.short_name}_\d{{12}}_\w{{16}}", name)
            ]
            current_snapshot = _register_external_table(
                warehouse, table, files_schema, snapshots
            )
            columns = (
                f"year AS {column}" if column == table.year else column
                for column in table.columns
            )
            table_queries[table.short_name] = (
                f"(SELECT {', '.join(columns)} FROM {build_qualified_name(files_schema, current_snapshot)})"
            )
            # Retain the previous snapshot for in-flight queries.
            expired_snapshots += [
                name for name in snapshots if name != current_snapshot
            ][:-1]
        for name, definition in (
            table_queries
            | {
                name: template.format(**table_queries)
                for name, template in VIEWS.items()
            }
        ).items():
            ddl_command = (
                "ALTER"
                if spark.catalog.tableExists(build_qualified_name(schema, name))
                else "CREATE"
            )
            spark.sql(
                f"{ddl_command} VIEW {build_qualified_name(schema, name)} AS {definition}"
            )
        for name in expired_snapshots:
            spark.sql(
                f"DROP TABLE IF EXISTS {build_qualified_name(files_schema, name)}"
            )


def _register_external_table(
    warehouse: Warehouse, table: Table, schema: str, snapshots: list[str]
) -> str:
    """Register the current folders as an external table and return its name. Reuse the latest snapshot if unchanged."""
    layout = warehouse.layout(table)
    digest = sha256(
        repr((table.schema, sorted(layout.folders.values()))).encode()
    ).hexdigest()[:16]
    is_unchanged = snapshots and snapshots[-1].endswith(digest)
    name = (
        snapshots[-1]
        if is_unchanged
        else f"{table.short_name}_{warehouse.version:012d}_{digest}"
    )
    catalog.register_external_table(
        warehouse.spark,
        build_qualified_name(schema, name),
        table.schema,
        layout.home,
        layout.years(layout.folders),
    )
    return name
