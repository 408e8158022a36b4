"""Exact map-side token counting, using a broadcast table for frequent pre-tokens and worker caches for the rest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.llm.batches import map_texts, sanitize_text
from termhouse.llm.pretokens import PieceKeys, PieceTable, Tokenizer
from termhouse.llm.texts import Sequences, lengths_to_offsets

_SAMPLED_TEXT_BYTES = 1 << 13


def build_token_count_table(
    docs: DataFrame, tokenizer: Tokenizer, sample_rows: int, max_entries: int
) -> PieceTable:
    """Build a token count lookup for the top ``max_entries`` pre-tokens in ``sample_rows`` texts of up to 8 KB each."""
    sample = (
        docs.filter(F.octet_length("text") <= _SAMPLED_TEXT_BYTES)
        .select(sanitize_text("text"))
        .take(sample_rows)
    )
    pieces = tokenizer.split(
        Sequences.of_bytes(pa.array([text for (text,) in sample], pa.string()))
    )
    keys = PieceKeys.of(pieces)
    _, first_indices, frequencies = np.unique(
        keys.hashes, return_index=True, return_counts=True
    )
    top_indices = first_indices[np.argsort(-frequencies, kind="stable")[:max_entries]][
        ::-1
    ]
    table = PieceTable(4 * max(max_entries, 1))
    table.put(
        keys[top_indices],
        tokenizer.encode_pieces(
            Sequences.of_bytes(pieces[top_indices].to_binary())
        ).lengths,
    )
    return table


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sample_rows: int = 1000,
    max_entries: int = 1 << 15,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, without a shuffle.

    The broadcast lookup table uses ``128 * max_entries`` bytes. The sample used to build it only affects which
    cache tier serves a pre-token, never the resulting counts.

    Rows are counted independently, regardless of duplicates or other columns. Null text has 0 tokens, and long text
    is never truncated. Empty input returns no rows, and an existing ``n_tokens`` column is overwritten.
    """
    table = build_token_count_table(docs, tokenizer, sample_rows, max_entries)
    broadcast_state = docs.sparkSession.sparkContext.broadcast((table, tokenizer))

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        lookup_table, worker_tokenizer = broadcast_state.value
        pieces = worker_tokenizer.split(Sequences.of_bytes(texts))
        keys = PieceKeys.of(pieces)
        token_counts = lookup_table.get(keys)
        misses = np.flatnonzero(token_counts == 0)
        _, token_counts[misses] = worker_tokenizer.cache.locate(
            pieces[misses], keys[misses]
        )
        return [np.diff(lengths_to_offsets(token_counts)[pieces.offsets])]

    return map_texts(docs, sanitize_text("text"), count_batch_tokens, "n_tokens long")
