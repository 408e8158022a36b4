"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import pytest

from termhouse.llm import queries
from termhouse.llm.decontamination import decontaminate, find_contamination
from tests import support
from tests.llm import corpus


def split_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        for start in range(max(len(words := split_words(text)) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        ids_digest = corpus.digest(",".join(sorted(map(str, matched_ids))))
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                ids_digest,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


@pytest.fixture(scope="module")
def tables() -> tuple[list[tuple], list[tuple]]:
    rng = Random(0)
    long_item_words = corpus.prose(rng, 60).split()
    short_item = corpus.prose(rng, 10)
    null_id_item = corpus.prose(rng, 20)
    low_entropy_texts = [
        " ".join(rng.choices(["heads", "tails"], k=count))
        for count in [150, 11, *[60] * 30]
    ]
    items = [
        (2, " ".join(long_item_words)),
        (10, " ".join(long_item_words[5:30])),
        (3, short_item),
        (3, "Straße"),
        (None, null_id_item),
        (4, None),
    ]
    items += [
        (5, "..."),
        (6, "la " * 20),
        (7, low_entropy_texts[0]),
        (8, low_entropy_texts[1]),
        items[0],
    ]
    texts = [
        *(
            f"{corpus.prose(rng, 30)} {' '.join(long_item_words[start : start + size])}"
            for start in range(30)
            for size in (12, 13)
        ),
        *(
            f"{' '.join(long_item_words[:13])} {corpus.prose(rng, num_clean_words)}"
            for num_clean_words in (247, 248)
        ),
        *(
            " ".join(long_item_words[:7]),
            " ".join(long_item_words[7:14]),
            ",\n".join(long_item_words).upper(),
            short_item,
            short_item[:-1],
            null_id_item,
        ),
        *(
            "la " * 5000,
            f"{corpus.prose(rng, 60_000)} {short_item}",
            *low_entropy_texts[2:],
        ),
    ]
    return corpus.with_edge_case_rows(texts), items


def test_contamination_matches_brute_force(spark, tmp_path, tables):
    result_df = queries.benchmark_contamination(
        spark, corpus.write_corpus(tmp_path, *tables)
    )
    support.assert_same_rows(
        support.collect_sorted_rows(result_df), brute_force_contamination(*tables)
    )


@pytest.mark.parametrize("gram", [1, 13])
def test_drops_contaminated_rows_for_any_ngram_size(spark, tables, gram):
    rows, items = tables
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    clean_df = decontaminate(
        docs_df, support.frame(spark, "item_id long, text string", items), gram=gram
    )
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row, result in zip(rows, brute_force_contamination(rows, items))
        if not result[-1]
    ]
    support.assert_same_rows(
        support.collect_sorted_rows(clean_df, "doc_id", "text"), expected
    )


def test_hash_collisions_do_not_cause_false_positives(spark):
    (item_text, clean_text), (word, colliding_word) = (
        corpus.find_hash_collision_texts(spark),
        corpus.COLLIDING_WORDS,
    )
    docs_df = corpus.documents(
        spark, [(None, text) for text in (item_text, clean_text, word, colliding_word)]
    )
    clean_df = decontaminate(
        docs_df,
        support.frame(spark, "item_id long, text string", [(1, item_text), (2, word)]),
    )
    assert support.collect_sorted_rows(clean_df, "text") == sorted(
        zip([clean_text, colliding_word])
    )


def test_span_offsets_are_relative_to_each_document(spark):
    docs_df = corpus.documents(
        spark, [(1, "one two"), *[(2, "a red fox, red fox and red fox")] * 2]
    ).coalesce(1)
    result_df = find_contamination(
        docs_df, support.frame(spark, "item_id string, text string", [("q", "Red fox")])
    )
    assert [
        (list(map(tuple, row.hit_spans)), row.item_ids)
        for row in result_df.sort("doc_id").collect()
    ] == [
        ([], []),
        *[([(1, 5), (6, 8)], ["q"])] * 2,
    ]


def test_sample_corpus_matches_brute_force(spark):
    expected = brute_force_contamination(
        corpus.sample("documents", "doc_id", "text"),
        corpus.sample("benchmark", "item_id", "text"),
    )
    assert any(row[-1] for row in expected)
    result_df = queries.benchmark_contamination(
        spark, support.get_data_folder("sf0.01")
    )
    support.assert_same_rows(support.collect_sorted_rows(result_df), expected)
