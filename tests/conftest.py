from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from termhouse.sources.warehouse import Warehouse
from tests import support


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return support.get_local_session()


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return support.write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house [1]"))
