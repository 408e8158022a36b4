"""Test the pipeline stages in sequence on a corpus with known cases, and every query on empty tables."""

from __future__ import annotations

from functools import partial
from random import Random

import pytest

import corpus_pipeline
from termhouse.llm import queries
from termhouse.queries import discover_queries
from termhouse.sources.scratch import materialize
from tests import support
from tests.llm import corpus

QUERIES = {
    name: query
    for name, query in discover_queries(queries).items()
    if name not in ("read_table", "quality_model")
}
QUERIES["pipeline"] = corpus_pipeline.run


def test_each_stage_removes_expected_content(spark):
    folder = support.get_data_folder("sf0.01")
    clean_labels = set(corpus.sample("labels", "doc_id", "quality")) & set(
        support.collect_sorted_rows(
            queries.benchmark_contamination(spark, folder),
            "doc_id",
            "int(n_hit = 0 AND n_words > 300)",
        )
    )
    texts = [
        text
        for doc_id, text in corpus.sample("documents", "doc_id", "text")
        if (doc_id, 1) in clean_labels
    ]
    first, second, third = [text for text in texts if not any(map(str.isdigit, text))][
        :3
    ]
    benchmark_text = max(
        (text for (text,) in corpus.sample("benchmark", "text")), key=len
    )
    # The email address is synthetic, and the low-quality text is a deliberately corrupted clean text.
    pii_text = f"{third} jo@example.org"
    low_quality_text = "$$$ ".join(second.split())
    rows = [
        (1, first),
        (1, first),
        (2, first),
        (3, f"{first} End."),
        (4, f"{second}\n{benchmark_text}"),
        (5, pii_text),
    ]
    rows += [(6, low_quality_text), (7, None), (None, "")]
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")
    )

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(
        filter_stages, [[1, 1, 2, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]], strict=True
    ):
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, folder)
        )
        assert (
            docs_df.dtypes == input_dtypes
            and sorted(row.doc_id for row in docs_df.collect()) == expected_ids
        ), name
    expected_texts = {1: first, 5: f"{third} [EMAIL]"}
    passthrough_values = ["mine"] * len(corpus.CONFLICTING_COLUMNS)
    assert support.collect_sorted_rows(docs_df) == [
        (doc_id, text, len(text), *passthrough_values)
        for doc_id, text in expected_texts.items()
    ]
    decoded = support.collect_sorted_rows(
        encode(spark, docs_df, folder), "doc_id", "decoded_sha256"
    )
    assert decoded == [
        (doc_id, corpus.digest(text)) for doc_id, text in expected_texts.items()
    ]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> tuple[list[tuple], str]:
    """Write a corpus with edge-case rows, a very long text ending in a synthetic email address, and a benchmark item."""
    rng = Random(0)
    texts = [
        corpus.prose(rng, 50),
        f"{corpus.prose(rng, 100_000)} jo@example.org",
        corpus.prose(rng, 30),
    ]
    rows = corpus.with_edge_case_rows(texts)
    return rows, corpus.write_corpus(
        tmp_path_factory.mktemp("odd corpus"), rows, benchmark=[(1, texts[2])]
    )


def test_each_stage_handles_edge_cases_and_long_rows_in_isolation(spark, odd_corpus):
    rows, folder = odd_corpus
    docs_df = queries.read_table(spark, folder, "documents")
    stages = {
        name: partial(stage, spark, docs_df, folder)
        for name, stage in corpus_pipeline.STAGES
    }
    results = support.collect_concurrently(stages)
    empty_text_rows = [row for row in rows if not row[1]]
    expected = {
        "quality": [row for row in rows if len((row[1] or "").encode().split()) >= 10],
        "near_duplicates": set(rows) - set(empty_text_rows[1:]),
        "decontamination": [row for row in rows if row != rows[2]],
        "personal_data": [
            (doc_id, text and text.replace("jo@example.org", "[EMAIL]"))
            for doc_id, text in rows
        ],
    }
    for name, expected_rows in expected.items():
        support.assert_same_rows(
            support.collect_sorted_rows(results[name].result(), "doc_id", "text"),
            expected_rows,
        )
    decoded = support.collect_sorted_rows(
        results["byte_bpe"].result(), "doc_id", "decoded_sha256"
    )
    support.assert_same_rows(
        decoded, [(doc_id, corpus.digest(text or "")) for doc_id, text in rows]
    )


def test_full_pipeline_handles_edge_cases_and_long_rows(spark, odd_corpus):
    rows, folder = odd_corpus
    retained_rows = {
        row for row in rows if len((row[1] or "").encode().split()) >= 10
    } - {rows[2]}
    expected = [
        (doc_id, corpus.digest(text.replace("jo@example.org", "[EMAIL]")))
        for doc_id, text in retained_rows
    ]
    support.assert_same_rows(
        support.collect_sorted_rows(
            corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    folder = corpus.write_corpus(tmp_path_factory.mktemp("empty"))
    return support.collect_concurrently(
        {name: partial(query, spark, folder) for name, query in QUERIES.items()}
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == 0
