"""Test spelling variant grouping against a brute-force enumeration of single edits. All words are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import pytest

from termhouse.llm.spelling_variants import (
    group_variants,
    find_single_edit_pairs,
    explode_words,
)
from termhouse.sources.scratch import Scratch
from tests import support
from tests.event_log import measured
from tests.llm import corpus


def extract_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def find_neighbours(words: Iterable[str]) -> dict[str, set[str]]:
    vocabulary, neighbours = set(words), {}
    letters = ["", *set("".join(vocabulary))]
    for word in vocabulary:
        splits = [
            (word[:i], word[i + gap :]) for i in range(len(word) + 1) for gap in (0, 1)
        ]
        neighbours[word] = vocabulary.intersection(
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        ) - {word}
    return neighbours


def brute_force_spelling_variants(occurrences: Iterable[str]) -> list[tuple]:
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 5 and n >= 3
    }
    neighbours = find_neighbours(counts)
    top_neighbours = {
        word: min(candidates, key=lambda c: (-counts[c], c))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    ]


def test_finds_each_single_edit_pair_once_in_dense_vocabulary(spark):
    rng = Random(0)
    words = {
        "".join(rng.choices("aaabé😀\0", k=rng.randint(0, 8))) for _ in range(3000)
    }
    actual = find_single_edit_pairs(
        support.frame(spark, "word string", zip(words)), Scratch(spark)
    ).collect()
    expected = [
        (word, neighbour)
        for word, neighbours in find_neighbours(words).items()
        for neighbour in neighbours
        if word < neighbour
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == sorted(expected)


def test_preferred_forms_with_ties_chains_and_thresholds(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colon": 6,
        "solon": 3,
        "solar": 3,
        "polar": 6,
        "molar": 6,
        "sonar": 5,
    }
    counts |= {"lonely": 3, "rarer": 2, "colo": 99, None: 9}
    occurrences_df = support.frame(
        spark, "word string", zip(Counter(counts).elements())
    )
    assert support.collect_sorted_rows(
        group_variants(occurrences_df.selectExpr("*", "'mine' AS n", "'mine' AS form"))
    ) == [
        ("colon", "color", "colour", 6, 2, 12),
        ("color", "colour", "colour", 12, 2, 24),
        ("colour", None, "colour", 24, 1, None),
        ("lonely", None, "lonely", 3, 0, None),
        ("molar", None, "molar", 6, 2, None),
        ("polar", None, "polar", 6, 2, None),
        ("solar", "molar", "molar", 3, 3, 6),
        ("solon", "colon", "colour", 3, 1, 6),
        ("sonar", None, "sonar", 5, 1, None),
    ]
    with pytest.raises(ValueError):
        group_variants(occurrences_df, dominance=1)


def test_groups_very_long_words(spark):
    long_word = "ab" * 200_000
    counts = {
        long_word: 6,
        long_word[:999] + long_word[1000:]: 3,
        long_word[:-7] + "x" + long_word[-6:]: 3,
        f"x{long_word}x": 3,
    }
    result_df = group_variants(
        support.frame(spark, "word string", zip(Counter(counts).elements()))
    )
    assert support.collect_sorted_rows(
        result_df, "length(word)", "n_near", "length(root)"
    ) == [
        (399_999, 1, 400_000),
        (400_000, 1, 400_000),
        (400_000, 2, 400_000),
        (400_002, 0, 400_002),
    ]


def test_explode_words_handles_edge_cases(spark):
    rows = corpus.with_edge_case_rows(
        ["ÉCOLE École école×2 naïve-NAÏVE ĀĀ", corpus.prose(Random(0), 60_000)]
    )
    result_df = explode_words(
        corpus.with_conflicting_columns(corpus.documents(spark, rows)).selectExpr(
            "*", "1 AS word"
        )
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (doc_id, word) for doc_id, text in rows for word in extract_words(text)
    )


def test_empty_input_returns_no_rows(spark):
    assert group_variants(explode_words(corpus.documents(spark, []))).count() == 0


def test_nested_prefixes_need_fewer_jobs_than_word_lengths(spark, tmp_path):
    # Each synthetic word is a prefix of the next longer one and has a competing variant of the same length.
    lengths = range(4, 304)
    words = [
        first_letter + "o" * length
        for length in lengths
        for first_letter in "nnnnnnggg"
    ]
    with measured(spark, tmp_path) as metrics:
        result_df = group_variants(support.frame(spark, "word string", zip(words)))
    support.assert_same_rows(
        support.collect_sorted_rows(result_df), brute_force_spelling_variants(words)
    )
    assert metrics["jobs"] < len(lengths)
