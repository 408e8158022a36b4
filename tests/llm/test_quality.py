"""Test quality metrics against a pure Python reference, and the classifier on held-out documents."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np

from termhouse.llm import queries
from termhouse.llm.quality import assess_quality, train_quality_model
from tests import support
from tests.llm import corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_quality_metrics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = list(filter(WORD.search, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_and_verdicts_for_edge_cases_without_usable_labels(spark, tmp_path):
    rng = Random(0)
    texts = [corpus.prose(rng, n_words) for n_words in (9, 10, 60_000)] + [
        "a b c",
        "d e a b c d e",
        "a " * 5,
        "a " * 6,
    ]
    texts += [
        f"v w x y z {corpus.prose(rng, n_filler_words)} v w x y z"
        for n_filler_words in (39, 40)
    ]
    texts += [
        "one\n \none\none\r\n \n#*$%&|<>\none",
        *(text for (text,) in corpus.sample("documents", "text")),
    ]
    texts += [" ".join(f"a b c d {word}" for word in corpus.COLLIDING_WORDS)]
    rows = corpus.with_edge_case_rows(texts)
    folder = corpus.write_corpus(
        tmp_path, rows, labels=[(1, None), (None, 1), (10**9, 0), (0, 0)]
    )
    expected = [
        (doc_id, *(metrics := compute_quality_metrics(text)), not metrics[-1], 0.5)
        for doc_id, text in rows
    ]
    support.assert_same_rows(
        support.collect_sorted_rows(queries.quality_verdicts(spark, folder)), expected
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark):
    docs_df, labels_df = (
        queries.read_table(spark, support.get_data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_rows=1000
    )
    scored_df = assess_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    y_true, y_pred, y_prob = np.array(
        scored_df.select("quality", "kept", "probability").collect()
    ).T
    assert y_pred[y_true == 1].mean() > 0.99 and y_pred[y_true == 0].mean() < 0.1
    assert (
        np.mean((y_prob - y_true) ** 2) < 0.01
        and abs(y_prob.mean() - y_true.mean()) < 0.02
    )
