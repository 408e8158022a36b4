"""Extract a page's main text as the maximum-scoring span of tokens (Pasternack and Roth, 2009).

Weights learned from labelled pages give each token a probability p of belonging to the main text. A word scores
-log(1 - p), which is positive, and a tag scores log(p), which is negative. The magnitude is the surprisal of a word
outside the main text or a tag inside it. A mid-article advert adds no score and incurs only a small penalty, so the
span extends across it, and its low-probability words are filtered out afterwards.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.llm.batches import map_texts, sanitize_text
from termhouse.llm.html_features import TokenFeatures, extract_token_features
from termhouse.llm.html_tokens import Token, tokenize
from termhouse.sources.folder import flat_map_rows

# With no learned weights, these log odds give the method's untrained baseline scores: 1 per word and -3.25 per tag.
_DEFAULT_WEIGHTS = {"word": 0.54, "headline": 0.54, "tag": -3.21}
# Corresponds to a word probability of about 0.1.
_MIN_WORD_SCORE = 0.1
_L2_PENALTY = 0.03


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Find the first maximum-sum subarray using Kadane's algorithm. Return an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best_total:
            best_span = slice(start, position + 1)
            best_total = total
    return best_span


def make_scorer(weights: Mapping[str, float]) -> Callable[[TokenFeatures], float]:
    """Return a cached function that scores a word or tag from its features."""

    @lru_cache(maxsize=1 << 14)
    def score_token(token_features: TokenFeatures) -> float:
        log_odds = sum(
            weights.get(name, 0.0) + _DEFAULT_WEIGHTS.get(name, 0.0)
            for name in token_features.features()
        )
        return float(
            -np.logaddexp(0, -log_odds)
            if token_features.is_tag
            else np.logaddexp(0, log_odds)
        )

    return score_token


def parse_page(html: str) -> tuple[list[Token], list[int], list[TokenFeatures]]:
    """Parse a page and return its tokens, their word counts and their features."""
    tokens, elements = tokenize(html)
    word_counts = [len(token.text.split()) for token in tokens]
    return tokens, word_counts, extract_token_features(tokens, elements, word_counts)


def extract_page_text(html: str, scorer: Callable[[TokenFeatures], float]) -> str:
    """Return the text of the highest-scoring span, extended to block boundaries so it never ends mid-sentence."""
    tokens, word_counts, token_features = parse_page(html)
    scores = list(map(scorer, token_features))
    best_span = find_max_subarray(
        score if token.tag else score * count
        for token, count, score in zip(tokens, word_counts, scores)
    )
    start = next((i for i in range(best_span.start, 0, -1) if tokens[i - 1].breaks), 0)
    stop = next(
        (i for i in range(best_span.stop, len(tokens)) if tokens[i].breaks), len(tokens)
    )
    fragments = (
        " " if token.breaks or token.text and score < _MIN_WORD_SCORE else token.text
        for token, score in zip(tokens[start:stop], scores[start:stop])
    )
    return " ".join("".join(fragments).split())


def extract_main_text(pages_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add a ``text`` column with the article extracted from the full ``html``. Character references are decoded, and
    words and blocks are separated by single spaces.

    Rows, including duplicates, are processed independently of each other and of their other columns, without a
    shuffle. Null or content-free pages produce an empty string. Malformed or truncated markup is tolerated, and time
    and memory are linear in its length. Ties between spans or articles go to the first. Empty input produces empty
    output, and an existing ``text`` column is replaced.
    """
    weights = dict(weights)

    def extract_batch(pages: pa.Array) -> list[list[str]]:
        scorer = make_scorer(weights)
        return [[extract_page_text(html, scorer) for html in pages.to_pylist()]]

    return map_texts(pages_df, sanitize_text("html"), extract_batch, "text string")


def _label_tokens(tokens: Sequence[Token], main_text: str) -> list[bool] | None:
    """Label the words that match ``main_text`` block by block, and the tags between them. Return None if not found."""
    target, matched_length, labels = "".join(main_text.split()), 0, []
    for _, block in groupby(tokens, lambda token: token.breaks):
        texts = [token.text for token in block]
        block_text = "".join("".join(texts).split())
        is_match = bool(block_text) and target.startswith(block_text, matched_length)
        matched_length += is_match * len(block_text)
        labels += [is_match] * len(texts)
    if matched_length < len(target) or not tokens:
        return None
    matched_indices = [i for i, label in enumerate(labels) if label] or [-1]
    return [
        matched_indices[0] <= i <= matched_indices[-1] if token.tag else labels[i]
        for i, token in enumerate(tokens)
    ]


def train_weights(labelled_df: DataFrame, max_pages: int = 5000) -> dict[str, float]:
    """Fit a token-level logistic regression on up to ``max_pages`` hash-sampled pages with ``html`` and ground-truth
    ``text`` columns. Pages are skipped unless their text consists of whole blocks of the page, in order.
    """

    def count_feature_labels(pages: Iterator[dict]) -> Iterator[tuple]:
        example_counts = Counter()
        for page in pages:
            tokens, word_counts, token_features = parse_page(page["html"])
            labelled_tokens = zip(
                tokens,
                word_counts,
                token_features,
                _label_tokens(tokens, page["text"]) or (),
            )
            example_counts.update(
                (feature_set, label)
                for token, count, feature_set, label in labelled_tokens
                if token.tag or count
            )
        return (
            (feature_set.features(), label * count, count)
            for (feature_set, label), count in example_counts.items()
        )

    pages_df = labelled_df.select(
        sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
    )
    sample_df = pages_df.orderBy(F.xxhash64("html", "text")).limit(max_pages)
    sample_df = sample_df.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism
    )
    feature_counts_df = (
        flat_map_rows(
            sample_df,
            count_feature_labels,
            "features array<string>, inside long, seen long",
        )
        .groupBy("features")
        .sum()
    )
    return _fit_logistic_regression(sorted(feature_counts_df.collect()))


def _fit_logistic_regression(
    feature_counts: Sequence[tuple[list[str], int, int]],
) -> dict[str, float]:
    """Fit weights using damped Newton's method, given each distinct feature set with its positive and total counts."""
    feature_index = {
        name: i
        for i, name in enumerate(
            sorted({name for features, _, _ in feature_counts for name in features})
        )
    }
    design_matrix = np.zeros((len(feature_counts), len(feature_index)))
    for row, (features, _, _) in zip(design_matrix, feature_counts):
        row[[feature_index[name] for name in features]] = 1
    positives, totals = (
        np.array([record[i] for record in feature_counts]) for i in (1, 2)
    )
    default_weights = np.array(
        [_DEFAULT_WEIGHTS.get(name, 0.0) for name in feature_index]
    )
    weights = np.zeros(len(feature_index))
    for _ in range(30):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ (default_weights + weights)))
        hessian = design_matrix.T * (
            totals * probs * (1 - probs)
        ) @ design_matrix + _L2_PENALTY * np.eye(len(feature_index))
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (positives - totals * probs) - _L2_PENALTY * weights,
        )
        weights += step / max(1.0, abs(step).max(initial=0) / 2)
    return dict(zip(feature_index, weights.round(3).tolist()))
