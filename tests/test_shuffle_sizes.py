"""Tests that large inputs are repartitioned once and unaffected rows are not shuffled. All data is synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from termhouse.operators import merging, silver
from termhouse.operators.common import split_by_key_bitmap
from termhouse.operators.ordering import repartition_by_size
from termhouse.queries import gold, gold_sql
from termhouse.sources.snapshot import Snapshot
from termhouse.tables import BUCKET_KEY, PROGRAM_PERIOD_KEY
from termhouse.template import ENROLLMENT
from tests.event_log import measured
from tests.submissions import DEFAULT_ROW
from tests.support import (
    BASE_TIME,
    assert_matches_sql,
    assert_same_rows,
    get_data_folder,
    frame,
    collect_sorted_rows,
)


def test_merge_steps_are_unchanged_by_repartitioning_and_use_one_shuffle(
    spark, monkeypatch, capsys
):
    bronze_df = Snapshot(spark, get_data_folder("sf0.001")).read(ENROLLMENT.bronze)
    clean_df = silver.filter_clean(silver.standardize(bronze_df, ENROLLMENT))
    monkeypatch.setattr(
        "termhouse.operators.ordering.DEALT_ROWS", clean_df.count() // 2
    )
    repartitioned_df, baseline_df = (
        merging.build_merge_steps(df, ENROLLMENT)
        for df in (repartition_by_size(clean_df, PROGRAM_PERIOD_KEY), clean_df)
    )
    repartitioned_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        *(
            collect_sorted_rows(steps_df, "* EXCEPT (before)", "before.*")
            for steps_df in (repartitioned_df, baseline_df)
        )
    )


def test_repartition_by_size_scales_with_row_count_and_skips_skewed_input(
    spark, monkeypatch
):
    monkeypatch.setattr("termhouse.operators.ordering.DEALT_ROWS", 1000)
    partition_ids_df = repartition_by_size(spark.range(40_000), ["id"]).selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                partition_ids_df.groupBy("task").count()
            )
        )
        < 1200
    )
    skewed_df = spark.range(40_000).selectExpr("greatest(id, 5000) AS id")
    assert repartition_by_size(skewed_df, ["id"]) is skewed_df


def test_undersized_bitmap_allows_false_positives_but_loses_no_rows_or_matches(
    spark, monkeypatch
):
    monkeypatch.setattr("termhouse.operators.common._SCREEN_WORDS", 2)
    split_dfs = split_by_key_bitmap(
        spark.range(1000).selectExpr("nullif(id, 999) AS id"), spark.range(100), ["id"]
    )
    candidate_keys, excluded_keys = (
        [key for (key,) in collect_sorted_rows(df)] for df in split_dfs
    )
    assert set(range(100)) < set(candidate_keys) and excluded_keys
    assert len(candidate_keys + excluded_keys) == 1000 and {
        *candidate_keys,
        *excluded_keys,
    } == {*range(999), None}


def test_stored_state_lookup_does_not_shuffle_unaffected_programs(spark, tmp_path):
    base_row = {
        "academic_year": "2023-2024",
        "semester": 1,
        "year_level": 1,
        "gender": "Female",
        "total_enrolled": 3,
    }
    stored_df = frame(
        spark,
        ENROLLMENT.silver,
        [base_row | {"id": n, "program_code": f"P{n // 2}"} for n in range(4000)],
    )
    bronze_row = DEFAULT_ROW | {
        "id": 1,
        "batch_id": "b1",
        "ingested_at": BASE_TIME,
        "program_course": "P7",
    }
    steps_df = merging.build_merge_steps(
        silver.standardize(frame(spark, ENROLLMENT.bronze, [bronze_row]), ENROLLMENT),
        ENROLLMENT,
    )
    stored_df = stored_df.withColumn(BUCKET_KEY, F.expr(ENROLLMENT.silver.bucket_by))
    with measured(spark, tmp_path) as metrics:
        steps_df = merging.with_stored_state(stored_df, steps_df, ENROLLMENT)
        assert collect_sorted_rows(
            steps_df, "id", "before.silver_rows", "before.total_enrolled"
        ) == [(14, 2, 6)]
    assert metrics["rows_shuffled"] < 100, metrics


def test_enrollment_outcomes_join_does_not_aggregate_before_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("termhouse.operators.ordering.DEALT_ROWS", 1000)
    joined_df = gold.enrollment_outcomes_join(
        spark, folder := get_data_folder("sf0.001")
    )
    joined_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert_matches_sql(joined_df, gold_sql.ENROLLMENT_OUTCOMES_JOIN, folder)
