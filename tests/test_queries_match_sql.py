"""Tests that every query expressible in SQL matches its reference SQL on sample and edge-case data."""

from __future__ import annotations

from functools import partial
from importlib import import_module

import pytest

from termhouse.cli import QUERIES
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    collect_concurrently,
    create_session_with_settings,
)

SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
SURROGATE_KEY_COLUMNS = {
    "gold_dim_time": "time_id",
    "silver_period_upsert": "period_id",
    "silver_program_upsert": "program_id",
}

# Read the edge-case tables with non-recommended settings to verify that results don't depend on these settings.
ALTERNATE_SETTINGS = {
    "spark.sql.session.timeZone": "Asia/Kolkata",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.parquet.outputTimestampType": "INT96",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module")
def folders(odd_folder) -> dict[str, str]:
    return {"sample": get_data_folder("sf0.001"), "odd": odd_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    sessions = {
        "sample": spark,
        "odd": create_session_with_settings(spark, ALTERNATE_SETTINGS),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    return collect_concurrently(
        {
            (name, data): partial(QUERIES[name], sessions[data], folders[data])
            for name, data in cases
        }
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_its_sql(results, folders, name, data):
    result = results[name, data].result()
    assert_matches_sql(
        result, SQL[name], folders[data], SURROGATE_KEY_COLUMNS.get(name)
    )
    assert data == "sample" or len(result) > 0


def test_only_approximate_queries_and_models_lack_sql():
    assert QUERIES.keys() - SQL.keys() == {
        "approx_bronze_profile",
        "approx_rate_quantiles",
        "dropout_rate_model",
        "enrollment_forecast_model",
        "program_peer_groups",
        "seasonal_forecast_intervals",
    }
