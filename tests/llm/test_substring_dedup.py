"""Test suffix arrays and substring deduplication against brute-force implementations."""

from __future__ import annotations

import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from termhouse.llm import queries
from termhouse.llm.substring_dedup import remove_duplicate_substrings
from termhouse.llm.suffix_array import permuted_lcp_array, suffix_array
from tests import support
from tests.llm import corpus


def brute_force_substring_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return the ID, size in bytes, removed spans and remaining bytes for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        data[i : i + min_length]
        for _, data in encoded_docs
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if substring_counts[data[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def count_repeated_words(rows: list[tuple], ngram_size: int) -> list[int]:
    words_by_doc = [tuple((text or "").encode().split()) for _, text in rows]
    ngrams_by_doc = [
        [words[i : i + ngram_size] for i in range(len(words) - ngram_size + 1)]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    starts_by_doc = [
        [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        for ngrams in ngrams_by_doc
    ]
    return [
        len({start + offset for start in starts for offset in range(ngram_size)})
        for starts in starts_by_doc
    ]


def assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int, **options
) -> None:
    result = remove_duplicate_substrings(
        corpus.with_conflicting_columns(corpus.documents(spark, rows)),
        min_length,
        **options,
    ).collect()
    assert {row.key for row in result} == {"mine"}
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]
    support.assert_same_rows(
        actual,
        [
            (doc_id, spans, remaining)
            for doc_id, _, spans, remaining in brute_force_substring_dedup(
                rows, min_length
            )
        ],
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.builds(
        bytes.__mul__,
        st.lists(st.sampled_from(b"ab\0\xff"), max_size=60).map(bytes),
        st.integers(1, 9),
    )
)
@example(corpus.prose(Random(0), 800).encode() * 2)
@example(Random(0).randbytes(9000))
def test_suffix_and_lcp_arrays_match_brute_force(data):
    suffix_order = suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_order, [len(data), *suffix_order])
    ]
    assert (
        permuted_lcp_array(np.frombuffer(data, np.uint8), suffix_order)[
            suffix_order
        ].tolist()
        == expected_lcp
    )


def test_sample_corpus_matches_brute_force(spark):
    rows = corpus.sample("documents", "doc_id", "text", scale="sf0.001")
    expected = [
        (doc_id, n, n - len(remaining), len(spans), corpus.digest(remaining))
        for doc_id, n, spans, remaining in brute_force_substring_dedup(rows, 400)
    ]
    assert any(n_removed for _, _, n_removed, _, _ in expected)
    result_df = queries.repeated_substrings(spark, support.get_data_folder("sf0.001"))
    support.assert_same_rows(
        support.collect_sorted_rows(result_df),
        [(*row, n) for row, n in zip(expected, count_repeated_words(rows, 51))],
    )


def test_handles_boundaries_overlaps_and_edge_cases(spark):
    rng = Random(1)
    at_threshold, below_threshold, split_text, repeated_text = (
        corpus.prose(rng, 200)[:size] for size in (400, 399, 600, 450)
    )
    texts = [
        corpus.prose(rng, 100),
        *(
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ),
        *(split_text[:300], split_text[300:], split_text),
        *(
            f"{repeated_text}|{repeated_text}",
            "a" * 400,
            "b" * 401,
            "xyz" * 50_000,
            corpus.prose(rng, 60_000) + repeated_text,
        ),
        # These texts share the first UTF-8 byte of their last character and the last byte of their first character.
        *(f"ä{split_text[::-1]}é", f"Ĥ{split_text[::-1]}è"),
    ]
    null_id_rows = [(None, text) for text in corpus.find_hash_collision_texts(spark)]
    assert_matches_brute_force(
        spark,
        corpus.with_edge_case_rows(texts + corpus.COLLIDING_WORDS) + null_id_rows,
        400,
    )


def test_reports_passages_of_short_words_and_shuffles_texts_once(spark, capsys):
    words = [f"w{i}" for i in range(102)]
    texts = [
        " ".join(words),
        "\n".join(["before", *words[:51], "after"]),
        " ".join(words[52:]),
        None,
    ]
    session = support.create_session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    result_df = remove_duplicate_substrings(
        corpus.documents(session, enumerate(texts)), passage_words=51
    )
    assert support.collect_sorted_rows(
        result_df, "doc_id", "passages.start", "passages.end", "size(removed)"
    ) == [
        (0, [0], [51], 0),
        (1, [1], [52], 0),
        (2, [], [], 0),
        (3, [], [], 0),
    ]
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Bucketed: true")[0]


@pytest.mark.parametrize("shard_bytes", [600, 1 << 20])
def test_many_near_duplicates_match_brute_force_for_any_shard_size(spark, shard_bytes):
    rng = Random(2)
    base = corpus.prose(rng, 80)
    passage = corpus.prose(rng, 15)
    near_duplicates = [
        f"{base[:i]}{rng.choice('ABC')}{base[i:]}"
        for i in rng.choices(range(len(base)), k=60)
    ]
    texts_with_passage = [
        corpus.prose(rng, 9) + passage[rng.randrange(60) :] + corpus.prose(rng, 9)
        for _ in range(90)
    ]
    periodic_texts = [base[:7] * 20_000, base[:31] * 900, base[:31] * 700 + "!"]
    rows = list(
        enumerate(
            near_duplicates
            + texts_with_passage
            + periodic_texts
            + near_duplicates[:5] * 20
        )
    )
    assert_matches_brute_force(spark, rows, 48, shard_bytes=shard_bytes)
