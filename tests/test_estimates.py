"""Accuracy tests comparing the two approximate queries with exact results."""

from __future__ import annotations

import math

import pytest

from termhouse.queries.analytics import approx_rate_quantiles
from termhouse.queries.analytics_sql import SORTED_DROPOUT_RATES
from termhouse.queries.cleaning import approx_bronze_profile
from termhouse.queries.cleaning_sql import EXACT_BRONZE_PROFILE
from tests.support import (
    get_data_folder,
    collect_sorted_rows,
    run_sql,
    create_session_with_settings,
)


@pytest.fixture(params=["large", "odd"])
def folder(request, odd_folder) -> str:
    return odd_folder if request.param == "odd" else get_data_folder("sf0.1")


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = {
        row[:3]: row[3]
        for row in collect_sorted_rows(run_sql(SORTED_DROPOUT_RATES, folder))
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_rate_quantiles(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for key, (count, *quantiles) in estimated.items():
        assert count == len(exact[key]) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert exact[key][min_rank - 1] <= value <= exact[key][max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, folder):
    non_utc_session = create_session_with_settings(
        spark, {"spark.sql.session.timeZone": "America/Lima"}
    )
    exact = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(run_sql(EXACT_BRONZE_PROFILE, folder))
    }
    estimated = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(approx_bronze_profile(non_utc_session, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.05)
