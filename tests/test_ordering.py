"""Tests for the range-sliced operators, checked against brute-force results on data with one hot key."""

from __future__ import annotations

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from termhouse.operators import audits, ordering
from termhouse.queries.cleaning_sql import BRONZE_REVISION_HISTORY
from termhouse.sources.scratch import Scratch
from termhouse.sources.snapshot import Snapshot
from termhouse.tables import BRONZE_ENROLLMENT
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    minutes_after_base,
    collect_sorted_rows,
    create_session_with_settings,
)


@pytest.fixture(scope="module")
def many_slices(spark):
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return create_session_with_settings(spark, settings)


def test_prefix_sums_accumulate_across_slices(many_slices):
    amounts = Random(1).choices(range(9), k=300)
    with Scratch(many_slices) as scratch:
        sliced_df = ordering.with_range_slices(
            frame(many_slices, "n int, amount int", enumerate(amounts)), ["n"], scratch
        )
        assert sliced_df.select("slice").distinct().count() > 10
        totals_df = ordering.with_prefix_sums(
            sliced_df, [], ["n"], before=F.col("amount")
        )
        assert_same_rows(
            collect_sorted_rows(totals_df, "n", "before"),
            zip(range(300), accumulate(amounts, initial=0)),
        )


def test_ranks_are_correct_across_value_ranges(spark):
    rng = Random(2)
    rows = [
        (
            rng.choice("aab"),
            rng.choice([-70_000, -1, 0, 5, 65_535, 65_536, 2**40]) + rng.randint(0, 2),
        )
        for _ in range(200)
    ]
    expected = {
        (group, value, 1 + sum(g == group and v > value for g, v in rows))
        for group, value in rows
    }
    assert (
        set(
            collect_sorted_rows(
                ordering.rank_values(
                    frame(spark, "g string, v bigint", rows), ["g"], "v"
                )
            )
        )
        == expected
    )


def test_next_event_is_earliest_at_or_after_row_timestamp(spark):
    rng = Random(3)
    rows = [
        (n, rng.choice("aaabc"), minutes_after_base(rng.randint(0, 80) / 4))
        for n in range(150)
    ]
    events = [
        (rng.choice("aaab"), minutes_after_base(rng.randint(0, 70) / 4))
        for _ in range(30)
    ]
    joined_df = ordering.with_next_event(
        frame(spark, "n int, k string, since timestamp", rows),
        frame(spark, "k string, at timestamp", events),
        ["k"],
        "since",
        "at",
    )
    expected = [
        (
            n,
            min(
                (
                    event_time
                    for k, event_time in events
                    if k == key and event_time >= since
                ),
                default=None,
            ),
        )
        for n, key, since in rows
    ]
    assert_same_rows(collect_sorted_rows(joined_df, "n", "at"), expected)


@pytest.mark.parametrize(
    "find_versions", [ordering.versions, ordering.versions_in_slices]
)
def test_versions_match_with_and_without_slicing(many_slices, find_versions):
    rng = Random(4)
    # The hot key has a run of equal values spanning several slices, and a range where nearly every row changes.
    hot_key_values = [0] * 200 + rng.choices([0, 1, 2], k=200) + [5] * 100
    rows = [("hot", n // 70, n, value) for n, value in enumerate(hot_key_values)]
    rows += [
        (f"k{n % 20}", rng.randint(0, 3), n, rng.randint(0, 1)) for n in range(500, 600)
    ]
    expected = []
    for key, history in groupby(sorted(rows), lambda row: row[0]):
        changes = [next(run) for _, run in groupby(history, lambda row: row[3])]
        previous_values, end_times = [None, *(row[3] for row in changes)], [
            *(row[1] for row in changes[1:]),
            None,
        ]
        expected += [
            (key, row[2], i + 1, previous_values[i], end_times[i])
            for i, row in enumerate(changes)
        ]
    rng.shuffle(rows)
    versions_df = find_versions(
        frame(many_slices, "k string, t int, n int, v int", rows), ["k"], "t", "n", "v"
    )
    assert_same_rows(
        collect_sorted_rows(
            versions_df, "k", "n", "version_no", "previous_value", "valid_to"
        ),
        expected,
    )


def test_detects_only_skewed_keys(spark):
    df = spark.range(900).selectExpr("if(id < 300, 'hot', string(id)) AS k")
    assert set(
        collect_sorted_rows(
            df.filter(ordering.detect_skewed_keys(df, ["k"], rows_per_task=100))
        )
    ) == {("hot",)}
    assert ordering.detect_skewed_keys(df, ["k"], rows_per_task=1000) is None


def test_revision_history_matches_sql_when_some_groups_are_sliced(
    many_slices, odd_folder
):
    bronze_df = Snapshot(many_slices, odd_folder).read(BRONZE_ENROLLMENT)
    assert_matches_sql(
        audits.build_revision_history(bronze_df, rows_per_task=100),
        BRONZE_REVISION_HISTORY,
        odd_folder,
    )
