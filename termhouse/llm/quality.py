"""Judge the quality of texts: two fixed rules, then a calibrated logistic regression on hashed n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termhouse.llm.batches import map_texts, to_record_batch, iter_slices, sanitize_text
from termhouse.llm.texts import (
    ASCII_SPACE,
    Pieces,
    RollingHash,
    Sequences,
    among,
    decode_code_points,
    mix64,
    concat_ranges,
    split,
)
from termhouse.sources.scratch import Scratch
from termhouse.sources.shipping import ship_package

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_WORD_NGRAMS = (1, 2)
_CHARACTER_NGRAMS = (2, 4)
# Each length of word or character n-grams has so many hash buckets of its own.
_NUM_HASH_BUCKETS = 1 << 14
_NUM_FEATURES = _NUM_HASH_BUCKETS * (len(_WORD_NGRAMS) + len(_CHARACTER_NGRAMS))
_TRAINING_PARTITIONS = 12
_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, probability double, kept boolean"
)


@dataclass(frozen=True)
class QualityThresholds:
    """A text needs ``min_words``, may have ``max_repeat_percent`` of them in repeated five-word windows, and must
    be good with ``min_probability``."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5

    def base_failed(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """The calibrated log odds that a text is good: ``bias`` plus the weighted frequencies of its n-grams."""

    weights: np.ndarray
    bias: float

    def probabilities(self, words: Sequences, points: Sequences) -> np.ndarray:
        odds = np.full(len(words), self.bias)
        for buckets in _ngram_buckets(words, points):
            present = buckets.lengths > 0
            sums = np.add.reduceat(
                self.weights.take(buckets.values), buckets.offsets[:-1][present]
            )
            odds[present] += sums / buckets.lengths[present]
        return _sigmoid(odds)


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Measure and judge every whole ``text``, whose words are separated by ASCII white space. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters of ``#*$%&|<>``);
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words in five-word windows that the text has more than once;
    - ``base_failed``: too few words or too many repeated ones;
    - ``probability`` that the text is good, and ``kept``: not failed, and probable enough.

    Each row is judged by itself, repeated or not and whatever its other columns hold, and nothing is shuffled. A null
    text has no words and fails. A very long one is read whole, in some fifty bytes of memory for each of its own. An
    empty table stays empty, and existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def assess(column: pa.Array) -> list:
        texts = Sequences.of_bytes(column)
        words, points, repeats = _analyze_texts(texts)
        probability = shared.value.probabilities(words, points)
        failed = limits.base_failed(words.lengths, repeats)
        return [
            words.lengths,
            points.lengths - texts.count(among(texts.values, ASCII_SPACE)),
            texts.count(among(texts.values, _SYMBOLS)),
            [
                _count_duplicate_lines(texts[number].tobytes())
                for number in range(len(texts))
            ],
            repeats,
            failed,
            probability,
            ~failed & (probability >= limits.min_probability),
        ]

    return map_texts(docs, sanitize_text("text"), assess, _ASSESSMENT_SCHEMA)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with their columns as they were."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return assess_quality(rows, model, limits).where("kept").select("row.*")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    max_rows: int = 5000,
) -> QualityModel:
    """Fit on the documents whose ``labels`` give a ``quality`` of 1 (good) or 0, at most ``max_rows`` by hash of id.

    Texts that fail the fixed rules are left out, since the model never decides on those. Four fifths of the rest
    fit the weights and one fifth calibrates them (Platt, 1999). Null labels are ignored, and of several for one id
    the worst counts. Without both kinds of text to fit on, the model gives every text the smoothed share of good
    ones, which is one half if there are no labels at all.
    """
    verdicts = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
    )
    sample = (
        verdicts.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .repartition(_TRAINING_PARTITIONS)
    )
    labelled = texts.select(
        "label",
        (F.hash("doc_id") % 5 == 0).alias("held_out"),
        sanitize_text("text").alias("text"),
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.materialize(_vectorize(labelled, limits))
        fitting = examples.where("NOT held_out")
        good, bad = fitting.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not (good and bad):
            return QualityModel(
                np.zeros(_NUM_FEATURES), math.log((good + 1) / (bad + 1))
            )
        fitted = LogisticRegression(regParam=1.0, maxIter=20, tol=1e-4).fit(fitting)
        held_out = (
            fitted.transform(examples.where("held_out"))
            .select("rawPrediction", "label")
            .collect()
        )
    slope, shift = _fit_calibration(
        np.array([odds[1] for odds, _ in held_out]),
        np.array([label for _, label in held_out]),
    )
    return QualityModel(
        slope * fitted.coefficients.toArray(), slope * fitted.intercept + shift
    )


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -odds))


def _fit_calibration(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and shift that make held-out log odds fit their labels; no change if one kind has no example."""
    good = (labels == 1).sum()
    bad = (labels == 0).sum()
    if not (good and bad):
        return 1.0, 0.0
    targets = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    design = np.column_stack([odds, np.ones(len(odds))])
    line = np.zeros(2)
    # The loss curves at most a quarter as much as that of least squares, so these steps always lower it.
    step = 4 * np.linalg.pinv(design)
    for _ in range(2000):
        line += step @ (targets - _sigmoid(design @ line))
    return float(line[0]), float(line[1])


def _analyze_texts(texts: Sequences) -> tuple[Sequences, Sequences, np.ndarray]:
    """The hashes of the words, the code points, and each text's number of repeated words."""
    pieces = split(texts, ~among(texts.values, ASCII_SPACE))
    return (
        (words := pieces.hashes()),
        decode_code_points(texts)[0],
        _count_repeated_words(pieces, words),
    )


def _hash_windows(
    units: Sequences, hashes: RollingHash, length: int
) -> tuple[Sequences, np.ndarray]:
    """The hashes of each text's runs of ``length`` units, and where those start."""
    starts = concat_ranges(
        units.offsets[:-1], np.maximum(units.lengths - length + 1, 0)
    )
    return (
        Sequences(
            hashes.grams(length).take(starts), np.searchsorted(starts, units.offsets)
        ),
        starts,
    )


def _ngram_buckets(words: Sequences, points: Sequences) -> Iterator[Sequences]:
    """For each length of word and of character n-grams, the feature that each n-gram of each text counts for."""
    first = 0
    for units, lengths in ((words, _WORD_NGRAMS), (points, _CHARACTER_NGRAMS)):
        hashes = RollingHash(units.values)
        for length in lengths:
            grams, _ = _hash_windows(units, hashes, length)
            yield Sequences(
                grams.values.view(np.int64) & _NUM_HASH_BUCKETS - 1 | first,
                grams.offsets,
            )
            first += _NUM_HASH_BUCKETS


def _count_repeated_words(pieces: Pieces, words: Sequences) -> np.ndarray:
    """Hashes propose the windows that a text has twice, and the words' bytes confirm them."""
    windows, starts = _hash_windows(words, RollingHash(words.values), _REPEAT_WINDOW)
    keys = windows.values + mix64(windows.owners().view(np.uint64))
    ordered = np.sort(keys)
    covered = np.zeros(len(words.values), bool)
    if len(twice := ordered[1:][ordered[1:] == ordered[:-1]]):
        suspected = twice.take(np.searchsorted(twice, keys), mode="clip") == keys
        places = starts[suspected, None] + np.arange(_REPEAT_WINDOW)
        involved, among_involved = np.unique(places, return_inverse=True)
        spelled = np.column_stack(
            [
                windows.owners()[suspected],
                pieces[involved].contents().numbers()[among_involved],
            ]
        )
        numbers = Sequences(
            spelled.ravel(), np.arange(len(spelled) + 1) * spelled.shape[1]
        ).numbers()
        covered[places[np.bincount(numbers)[numbers] > 1]] = True
    return words.count(covered)


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _vectorize(labelled: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Replace each ``text`` that passes the fixed rules by the sparse vector of its n-gram frequencies."""
    ship_package(labelled.sparkSession)
    fields = StructType.fromDDL("label double, held_out boolean").add(
        "features", VectorUDT()
    )
    schema = to_arrow_schema(fields)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            words, points, repeats = _analyze_texts(Sequences.of_bytes(rows["text"]))
            families = list(_ngram_buckets(words, points))
            cells = np.concatenate(
                [family.owners() * _NUM_FEATURES + family.values for family in families]
            )
            cells, counts = np.unique(cells, return_counts=True)
            owners, features = np.divmod(cells, _NUM_FEATURES)
            frequencies = (
                counts
                / np.stack([family.lengths for family in families])[
                    features // _NUM_HASH_BUCKETS, owners
                ]
            )
            offsets = np.searchsorted(owners, np.arange(len(rows) + 1)).astype(np.int32)
            sparse = [
                np.zeros(len(rows), np.int8),
                np.full(len(rows), _NUM_FEATURES, np.int32),
            ]
            sparse += [
                pa.ListArray.from_arrays(offsets, values)
                for values in (features.astype(np.int32), frequencies)
            ]
            vectors = pa.StructArray.from_arrays(sparse, VectorUDT.sqlType().names)
            passed = ~limits.base_failed(words.lengths, repeats)
            yield to_record_batch(
                [rows["label"], rows["held_out"], vectors], schema
            ).filter(passed)

    return labelled.mapInArrow(vectorize, fields)
