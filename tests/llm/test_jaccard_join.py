"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest

from termhouse.llm import queries
from termhouse.llm.components import connected_components
from termhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_classes,
)
from termhouse.sources.scratch import Scratch
from tests import support
from tests.event_log import measured
from tests.llm import corpus


def ngrams(text: str | None) -> set:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else {text or ""}
    )


def brute_force_jaccard_clusters(rows: list[tuple]) -> list[tuple]:
    ngram_sets = [ngrams(text) for _, text in rows]
    degrees = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(ngram_sets[a] & ngram_sets[b]) >= 4 * (
            len(ngram_sets[a]) + len(ngram_sets[b])
        ):
            degrees[a], degrees[b], merged_cluster = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged_cluster:
                clusters[member] = merged_cluster
    cluster_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (row[0], cluster_id, degree)
        for row, cluster_id, degree in zip(rows, cluster_ids, degrees)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(0)
    words = corpus.prose(rng, 400).split()
    base_words = corpus.prose(rng, 110).split()
    long_text = corpus.prose(rng, 50_000)
    overlapping_texts = [
        " ".join(words[start : start + 104])
        for start in rng.sample(range(0, 200, 10), 20)
    ]
    boundary_texts = [" ".join(words[310 : 310 + size]) for size in (54, 44, 43)]
    near_duplicates = [
        " ".join(
            word if rng.random() > 0.01 else corpus.prose(rng, 1) for word in base_words
        )
        for _ in range(90)
    ]
    tokenization_cases = [
        "Two words",
        "two, WORDS!",
        "words two",
        "???",
        *corpus.COLLIDING_WORDS,
    ]
    return corpus.with_edge_case_rows(
        [
            *overlapping_texts,
            *boundary_texts,
            *near_duplicates,
            *tokenization_cases,
            long_text,
            f"{long_text} more",
            *[near_duplicates[0]] * 60,
        ]
    )


@pytest.mark.parametrize("block_nodes", [7, 512])
def test_finds_all_similar_pairs_for_any_block_size(spark, rows, block_nodes):
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    clusters_df = jaccard_classes(docs_df, SimilarityConfig(block_nodes=block_nodes))
    support.assert_same_rows(
        support.collect_sorted_rows(clusters_df), brute_force_jaccard_clusters(rows)
    )


@pytest.mark.parametrize("block_nodes", [7, 512])
def test_deduplication_keeps_one_row_per_cluster(spark, rows, block_nodes):
    rows = rows + [(None, text) for text in corpus.find_hash_collision_texts(spark)]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduplicated_df = drop_near_duplicates(
        docs_df, SimilarityConfig(block_nodes=block_nodes)
    )
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row
        for row, (doc_id, cluster_id, _) in zip(
            rows, brute_force_jaccard_clusters(rows)
        )
        if doc_id == cluster_id
    }
    support.assert_same_rows(
        support.collect_sorted_rows(deduplicated_df, "doc_id", "text"), expected
    )


def test_shuffle_scales_linearly_for_templated_near_duplicates(spark, tmp_path):
    words = corpus.prose(Random(1), 120).split()
    rows_shuffled = []
    for count in (1000, 4000):
        pages = [
            (n, " ".join([*words[: n % 120], f"page{n}", *words[n % 120 + 1 :]]))
            for n in range(count)
        ]
        with measured(spark, tmp_path) as metrics:
            clusters_df = jaccard_classes(
                corpus.documents(spark, pages), SimilarityConfig(block_nodes=16)
            )
        assert set(support.collect_sorted_rows(clusters_df, "class_id", "n_links")) == {
            (0, count - 1)
        }
        rows_shuffled.append(metrics["rows_shuffled"])
    assert rows_shuffled[1] < 4.2 * rows_shuffled[0]


def test_sample_corpus_matches_brute_force(spark):
    expected = brute_force_jaccard_clusters(
        corpus.sample("documents", "doc_id", "text")
    )
    clusters_df = queries.near_duplicate_classes(
        spark, support.get_data_folder("sf0.01")
    )
    support.assert_same_rows(support.collect_sorted_rows(clusters_df), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall(threshold):
    config = SimilarityConfig(threshold)
    num_bands, rows_per_band = config.banding()
    assert (
        1 - (1 - threshold**rows_per_band) ** num_bands >= config.recall
        and num_bands * rows_per_band <= config.max_hashes
    )


def test_path_and_star_graphs_form_two_components(spark):
    edges = (
        [(node, node + 1) for node in range(100)]
        + [(999, node) for node in range(200, 300)]
        + [(500, 500)]
    )
    components_df = connected_components(
        support.frame(spark, "a long, b long", edges), Scratch(spark)
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 101), 0
    ) | dict.fromkeys([*range(201, 300), 999], 200)
