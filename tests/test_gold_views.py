"""Tests for Gold views as queried by a dashboard in a separate session. All data is synthetic."""

from __future__ import annotations

import shutil
from uuid import uuid4

import pytest

from termhouse.plans.gold_views import publish_views, renew_views, select_from_views
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import DIM_PROGRAM
from tests.support import frame, collect_sorted_rows


@pytest.fixture
def schema() -> str:
    return f"gold_{uuid4().hex}"


def test_schema_points_to_last_published_warehouse(spark, schema, tmp_path):
    old, new = (Warehouse(spark, str(tmp_path / name)) for name in ("old", "new"))

    def rebuild_and_read_view(warehouse: Warehouse, code: str) -> list[tuple]:
        warehouse.overwrite(
            DIM_PROGRAM, frame(spark, DIM_PROGRAM, [{"program_code": code}])
        )
        renew_views(warehouse)
        return collect_sorted_rows(
            spark.newSession().table(f"{schema}.dim_program"), "program_code"
        )

    publish_views(old, schema)
    publish_views(new, schema)
    assert (
        rebuild_and_read_view(new, "NEW")
        == rebuild_and_read_view(old, "OLD")
        == [("NEW",)]
    )
    publish_views(old, schema)
    assert rebuild_and_read_view(new, "NEWER") == [("OLD",)]
