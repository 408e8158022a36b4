"""Test top-k inner-product search against an all-pairs comparison. All vectors outside the sample dataset are synthetic."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termhouse.llm import queries
from termhouse.llm import top_k as searching
from termhouse.llm.norm_buckets import LARGEST, NO_SCORE, TopKBuffer, Vectors, search
from termhouse.llm.top_k import BlockingConfig, top_k
from tests import support
from tests.llm import corpus


def brute_force_top_k(
    query_rows: list[tuple],
    candidate_rows: list[tuple],
    k: int = 5,
    exclude_self: bool = True,
) -> list[tuple]:
    query_rows, candidate_rows = (
        [row for row in rows if None not in row and None not in row[1]]
        for rows in (query_rows, candidate_rows)
    )
    results = []
    for query_id, query in query_rows:
        scores = [
            (-min(max(sum(map(mul, query, vector)), -LARGEST), LARGEST), vec_id)
            for vec_id, vector in candidate_rows
            if len(vector) == len(query) and not (exclude_self and vec_id == query_id)
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def check_single_task_search(
    vectors: np.ndarray, every: int, k: int, bucket_rows: int
) -> float:
    """Check the search against brute force, sampling queries with stride `every`, and return the fraction of pairs not pruned."""
    ids = np.arange(len(vectors))
    query_vectors = Vectors(ids[::every], vectors[::every])
    top_k_buffer = TopKBuffer(
        k, np.full(len(query_vectors), NO_SCORE), np.full(len(query_vectors), LARGEST)
    )
    pairs_examined = search(
        query_vectors, Vectors(ids, vectors), top_k_buffer, bucket_rows, skip_own=True
    )
    query_idx, rank_idx = top_k_buffer.found.nonzero()
    actual = zip(
        query_vectors.ids[query_idx],
        rank_idx + 1,
        top_k_buffer.ids[query_idx, rank_idx],
        top_k_buffer.scores[query_idx, rank_idx],
    )
    vector_rows = list(enumerate(vectors.tolist()))
    assert list(actual) == brute_force_top_k(vector_rows[::every], vector_rows, k)
    return pairs_examined / len(query_vectors) / len(vectors)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 4),
    st.sampled_from([1, 3, 1000, 2**31, 2**62]),
    st.integers(1, 70),
)
def test_pruning_preserves_top_k_results(seed, dimensions, max_abs_value, bucket_rows):
    vectors = np.random.default_rng(seed).integers(
        -max_abs_value, max_abs_value + 1, (1 + seed % 150, dimensions)
    )
    check_single_task_search(vectors, every=7, k=1 + seed % 4, bucket_rows=bucket_rows)


def test_vectors_with_varying_norms_are_pruned_by_norm():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 8)) * rng.lognormal(5, 1.5, (4000, 1))
    assert (
        check_single_task_search(
            vectors.astype(np.int64), every=100, k=5, bucket_rows=64
        )
        < 0.1
    )


def test_clustered_vectors_with_equal_norms_are_pruned_by_coordinates():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=6000)] + rng.normal(
        0, 0.02, (6000, 16)
    )
    vectors *= 10_000 / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        check_single_task_search(
            vectors.round().astype(np.int64), every=150, k=3, bucket_rows=256
        )
        < 0.4
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return (vec_id, vector) rows that include edge cases. About a third are duplicates of one vector."""
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(400, 6)) * rng.lognormal(3, 1, (400, 1))).astype(int).tolist()
    )
    vectors += [[90] * 6] * 200
    vectors += [None, [], [], [1, None, 1, 1, 1, 1], [0] * 6, [5, -5], [-5, 5]]
    vectors += [[2**62] * 3, [2**62] * 3, [-(2**62)] * 3, [1] * 50_000, [2] * 50_000]
    vector_rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    return [
        *vector_rows,
        vector_rows[0],
        (vector_rows[1][0], [7] * 6),
        (None, [999] * 6),
    ]


@pytest.mark.parametrize(
    "blocking, skip_own",
    [(BlockingConfig(), True), (BlockingConfig(9000, bucket_rows=16), False)],
)
def test_edge_cases_match_brute_force_for_any_block_size(
    spark, rows, blocking, skip_own
):
    query_rows = rows[::9] + rows[-15:]
    input_dfs = (
        support.frame(spark, "vec_id long, vector array<long>", input_rows)
        for input_rows in (query_rows, rows)
    )
    dfs_with_conflicts = (
        df.selectExpr("*", "'mine' AS shard", "'mine' AS length", "'mine' AS score")
        for df in input_dfs
    )
    result_df = top_k(*dfs_with_conflicts, k=4, skip_own=skip_own, blocking=blocking)
    support.assert_same_rows(
        support.collect_sorted_rows(result_df),
        brute_force_top_k(query_rows, rows, 4, skip_own),
    )


def test_queries_are_not_routed_to_low_norm_shards(spark, monkeypatch):
    rows = [(i, [2 ** (i // 10), i % 3]) for i in range(300)]
    vectors_df = support.frame(spark, "vec_id long, vector array<long>", rows)
    routed_counts = []
    original_search_tiles = searching._search_tiles

    def spy_search_tiles(routed_df, *args):
        routed_counts.append(routed_df.count())
        return original_search_tiles(routed_df, *args)

    monkeypatch.setattr(searching, "_search_tiles", spy_search_tiles)
    result_df = top_k(vectors_df, vectors_df, blocking=BlockingConfig(task_values=150))
    support.assert_same_rows(
        support.collect_sorted_rows(result_df), brute_force_top_k(rows, rows)
    )
    assert (
        routed_counts[0] == len(rows)
        and sum(routed_counts[1:])
        < len(rows) * spark.sparkContext.defaultParallelism / 8
    )


def test_candidates_per_query_stay_below_shard_count(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(3000, 8))
    vectors *= 1000 / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = list(enumerate(vectors.astype(int).tolist()))
    n_shards = 150
    vectors_df = support.frame(spark, "vec_id long, vector array<long>", rows)
    candidate_tables = []
    original_search_tiles = searching._search_tiles

    def spy_search_tiles(*args):
        candidate_tables.append(original_search_tiles(*args).toArrow())
        return spark.createDataFrame(candidate_tables[-1])

    monkeypatch.setattr(searching, "_search_tiles", spy_search_tiles)
    result_df = top_k(
        vectors_df.filter("vec_id % 150 = 0"),
        vectors_df,
        blocking=BlockingConfig(task_values=len(rows) * 9 // n_shards),
    )
    support.assert_same_rows(
        support.collect_sorted_rows(result_df),
        brute_force_top_k(query_rows := rows[::150], rows),
    )
    assert (
        len(candidate_tables) == 4
        and sum(map(len, candidate_tables)) < len(query_rows) * n_shards
    )


def test_sample_with_edge_case_embeddings_matches_brute_force(spark, tmp_path):
    edge_cases = [None, [math.nan] * 64, [math.inf] * 64, [None] * 64, [-0.001] * 64]
    rows = corpus.sample("embeddings", "vec_id", "embedding") + [
        (10**6 + 50 * i, vector) for i, vector in enumerate(edge_cases)
    ]
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vector and None not in vector and all(map(math.isfinite, vector))
    ]
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    result_df = queries.nearest_vectors(
        spark, corpus.write_corpus(tmp_path, embeddings=rows)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    support.assert_same_rows(
        support.collect_sorted_rows(result_df),
        brute_force_top_k(
            [row for row in quantized_rows if row[0] % 50 == 0], quantized_rows
        ),
    )
