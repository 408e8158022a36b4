"""Tests that corrections and withdrawals match a full rebuild at a cost proportional to the change.

All rows are synthetic.
"""

from __future__ import annotations

import re
import shutil

import pytest

from termhouse.operators import merging, silver
from termhouse.plans.gold_build import refresh_gold
from termhouse.plans.silver_merge import merge_silver
from termhouse.sources.snapshot import Snapshot
from termhouse.tables import (
    BRONZE_ENROLLMENT,
    COLLEGE_SUMMARY,
    ENROLLMENT_REPORTS,
    SILVER_ENROLLMENT,
)
from termhouse.template import ENROLLMENT
from tests.layers import append_bronze_batch
from tests.support import assert_same_rows, frame, collect_sorted_rows

PROGRAM_COUNT = 1000
ROWS = 24 * PROGRAM_COUNT


def group(row_index: int, enrolled: int) -> dict:
    """Build a row with a unique fact key. All rows share one period, so only bucket pruning can skip data."""
    fact_index, program_index = divmod(row_index, PROGRAM_COUNT)
    row = {
        "year_level": str(1 + fact_index // 4),
        "gender": ["M", "F", "Other", ""][fact_index % 4],
        "total_enrolled": enrolled,
    }
    return row | {
        "program_course": f"P{program_index}",
        "college_department": f"C{program_index % 40}",
    }


def batches(spark, *batch_ids: str):
    return frame(spark, "batch_id string", zip(batch_ids))


def test_concurrent_merge_during_initial_gold_build_is_not_lost(warehouse):
    append_bronze_batch(warehouse, 1, {"total_enrolled": 1})
    merge_silver(warehouse)
    gold_writer = warehouse.reopened()
    append_bronze_batch(warehouse, 2, {"total_enrolled": 2})
    merge_silver(warehouse)
    for expected in (1, 2):
        refresh_gold(gold_writer).raise_if_failed()
        assert collect_sorted_rows(
            gold_writer.read(COLLEGE_SUMMARY), "total_enrolled"
        ) == [(expected,)]


def test_merge_steps_match_with_and_without_range_slicing(spark, odd_folder):
    standardized_df = silver.standardize(
        Snapshot(spark, odd_folder).read(BRONZE_ENROLLMENT), ENROLLMENT
    )
    sliced_df, unsliced_df = (
        merging.build_merge_steps(standardized_df, ENROLLMENT, sliced)
        for sliced in (True, False)
    )
    assert_same_rows(
        *(
            collect_sorted_rows(df, "* EXCEPT (before)", "before.*")
            for df in (sliced_df, unsliced_df)
        )
    )
