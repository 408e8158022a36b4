"""Detect benchmark contamination in training documents using winnowing.

Each *window* of consecutive words is fingerprinted by the minimum hash of its k-grams. A window shared by a document
and a benchmark item has the same fingerprint in both, so joining on fingerprints produces no false negatives.
Each candidate match is then expanded to the windows that selected it, which are compared word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.llm.batches import document_key, map_texts, sanitize_text
from termhouse.llm.spans import merge_spans, total_length
from termhouse.llm.texts import (
    Fingerprints,
    Pieces,
    RollingHash,
    Sequences,
    group_structs_by_text,
    lengths_to_offsets,
    split_plain_words,
    concat_ranges,
    winnow,
)
from termhouse.operators.common import semi_join, skew_join
from termhouse.sources.scratch import Scratch, materialize

_FINGERPRINTS_SCHEMA = "marks array<struct<fingerprint: long, width: int, first: int, words: array<string>>>"
_BITMAP_BITS_PER_FINGERPRINT = 1 << 12
_MAX_BITMAP_BITS = 1 << 27


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Find the words in each ``text`` covered by a run of ``window_size`` words that also occurs in a benchmark item.

    Words are runs of letters and digits, with A to Z lowercased. A shorter item is treated as a single window. ``gram``
    (the k-gram size) trades fingerprint count against false-positive candidates and never changes the result.

    For each row, returns ``doc_id``, ``n_words``, ``hit_spans`` (maximal runs of matched words), ``n_hit``, sorted
    ``item_ids`` and ``contaminated``, which is true if at least one word and ``min_percent`` of all words match.

    Each row is evaluated on its own text, even if it is a duplicate or has a null or duplicate id. Null text has no
    words, and long text is searched in full. Item ids are deduplicated; items with a null id still match but are not
    listed. Either input may be empty, and other columns are ignored.
    """
    with Scratch(docs_df.sparkSession) as scratch:
        scored_df = _score_contamination(
            docs_df, benchmark_df, window_size, gram, min_percent, scratch
        )
        return materialize(
            scored_df.select(
                "key.doc_id",
                "n_words",
                "hit_spans",
                "n_hit",
                "item_ids",
                "contaminated",
            )
        )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    with Scratch(docs_df.sparkSession) as scratch:
        scored_df = _score_contamination(
            docs_df, benchmark_df, window_size, gram, min_percent, scratch
        )
        contaminated_keys_df = materialize(
            scored_df.filter("contaminated").select("key").distinct()
        )
    keyed_df = docs_df.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(contaminated_keys_df, "key", "left_anti").select("row.*")


def _score_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int,
    gram: int,
    min_percent: int,
    scratch: Scratch,
) -> DataFrame:
    item_fingerprints_df = scratch.materialize(
        _fingerprint_items(benchmark_df, window_size, gram)
    )
    doc_fingerprints_df = scratch.materialize(
        _fingerprint_documents(docs_df, item_fingerprints_df, gram)
    )
    candidates_df = semi_join(
        doc_fingerprints_df.select("key", F.inline("marks")),
        item_fingerprints_df,
        ["fingerprint", "width"],
    )
    item_windows_df = (
        _expand_to_windows(item_fingerprints_df, "item_id")
        .select("fingerprint", "window", "item_id")
        .distinct()
    )
    matches_df = (
        skew_join(
            _expand_to_windows(candidates_df, "key"),
            item_windows_df,
            ["fingerprint", "window"],
        )
        .groupBy("key")
        .agg(
            merge_spans(F.collect_set("span")).alias("hit_spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        doc_fingerprints_df.drop("marks")
        .join(matches_df, "key", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
        )
        .withColumn("n_hit", total_length(F.col("hit_spans")))
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def _expand_to_windows(fingerprints_df: DataFrame, id_column: str) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it, with the ``window`` text and its ``span``."""
    exploded_df = fingerprints_df.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS step"
    )
    return exploded_df.selectExpr(
        id_column,
        "fingerprint",
        "array_join(slice(words, step + 1, width), ' ') AS window",
        "struct(first + step AS start, first + step + width AS end) AS span",
    )


def _compute_fingerprints(
    words: Pieces,
    widths: Iterable[int],
    gram: int,
    predicate: Callable[[Fingerprints, int], np.ndarray],
) -> pa.Array:
    """Return each text's fingerprints that satisfy ``predicate``, per window width, with the words they cover."""
    word_hashes = words.hashes()
    rolling_hash = RollingHash(word_hashes.values)
    results = [np.empty((5, 0), np.int64)]
    for width in widths:
        candidates = winnow(word_hashes, rolling_hash, width, min(gram, width))
        selected = np.flatnonzero(predicate(candidates, width))
        results.append(
            np.stack(
                [
                    *(column[selected].view(np.int64) for column in candidates),
                    np.full(len(selected), width),
                ]
            )
        )
    results = np.concatenate(results, axis=1)
    text_indices, fingerprint, start, stop, width = results[:, results[0].argsort()]
    word_counts = stop - start + width - 1
    covered_words = (
        words[concat_ranges(word_hashes.offsets[text_indices] + start, word_counts)]
        .to_binary()
        .cast(pa.string())
    )
    context = pa.ListArray.from_arrays(
        lengths_to_offsets(word_counts).astype(np.int32), covered_words
    )
    return group_structs_by_text(
        text_indices,
        len(word_hashes),
        fingerprint=fingerprint,
        width=width,
        first=start,
        words=context,
    )


def _fingerprint_items(
    benchmark_df: DataFrame, window_size: int, gram: int
) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        words = split_plain_words(Sequences.of_bytes(texts))
        widths = np.minimum(np.diff(words.offsets), window_size)
        return [
            _compute_fingerprints(
                words,
                set(widths.tolist()) - {0},
                gram,
                lambda candidates, width: widths[candidates.owners] == width,
            )
        ]

    return map_texts(
        benchmark_df, sanitize_text("text"), fingerprint_batch, _FINGERPRINTS_SCHEMA
    ).select("item_id", F.inline("marks"))


def _fingerprint_documents(
    docs_df: DataFrame, item_fingerprints_df: DataFrame, gram: int
) -> DataFrame:
    """Compute each document's word count and fingerprints, dropping those that cannot match a benchmark item.

    A broadcast bitmap of benchmark fingerprints filters out almost all rows before the join. It is capped at 16 MB;
    a benchmark of many millions of words only raises its false positive rate.
    """
    fingerprint_count, widths = item_fingerprints_df.agg(
        F.count("*"), F.collect_set("width")
    ).first()
    mask = (
        min(
            1 << (_BITMAP_BITS_PER_FINGERPRINT * (fingerprint_count + 1)).bit_length(),
            _MAX_BITMAP_BITS,
        )
        - 1
    )
    grouped_by_cell = item_fingerprints_df.groupBy(
        F.expr(f"(fingerprint & {mask}) >> 6 AS cell")
    )
    nonzero_cells = grouped_by_cell.agg(
        F.expr("bit_or(1L << int(fingerprint & 63)) AS bits")
    ).toArrow()
    bitmap = np.zeros(mask // 64 + 1, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_bitmap = docs_df.sparkSession.sparkContext.broadcast(bitmap)

    def is_in_bitmap(candidates: Fingerprints, _: int) -> np.ndarray:
        bit_indices = candidates.hashes.view(np.int64) & mask
        return broadcast_bitmap.value.take(bit_indices >> 6) >> (bit_indices & 63) & 1

    def fingerprint_batch(texts: pa.Array) -> list:
        words = split_plain_words(Sequences.of_bytes(texts))
        return [
            np.diff(words.offsets),
            _compute_fingerprints(words, widths, gram, is_in_bitmap),
        ]

    keyed_df = docs_df.select(document_key().alias("key"), "text")
    return map_texts(
        keyed_df,
        sanitize_text("text"),
        fingerprint_batch,
        f"n_words long, {_FINGERPRINTS_SCHEMA}",
    ).drop("text")
