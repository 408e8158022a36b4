"""Byte-level BPE, using a minimal perfect hash for in-vocabulary pre-tokens and heap-based merging for the rest."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termhouse.llm.batches import map_texts, sanitize_text
from termhouse.llm.perfect_hash import MinimalPerfectHash
from termhouse.llm.pretokens import PieceKeys, Tokenizer
from termhouse.llm.texts import (
    Pieces,
    Sequences,
    decode_code_points,
    lengths_to_offsets,
    concat_ranges,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _character_classes() -> np.ndarray:
    """Classify every code point using tiktoken's regex engine, whose Unicode version differs from Python's."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        matcher = tiktoken.Encoding(
            "matcher", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(all_chars)).decode()
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


class ByteBpe(Tokenizer):
    """Tokenizer loaded from a ``.tiktoken`` rank file, using ``SPLIT_PATTERN`` and no special tokens.

    The file only needs to exist on the machine that constructs the tokenizer.
    """

    cache_slots = 1 << 21

    def __init__(self, path: str) -> None:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = Sequences.of_bytes(
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            )
        )
        self._classes = _character_classes()

        keys = PieceKeys.of(
            Pieces(self._tokens, self._tokens.offsets[:-1], self._tokens.offsets[1:])
        )
        ids = np.flatnonzero(keys.fit())
        self._perfect = MinimalPerfectHash(keys.hashes[ids])
        self._slot_ids = ids[np.argsort(self._perfect.slots(keys.hashes[ids]))]
        self._slot_keys = keys.words[self._slot_ids]

    def split(self, texts: Sequences) -> Pieces:
        """Split texts into ``SPLIT_PATTERN`` matches: runs of a single character class, with two exceptions."""
        code_points, byte_offsets = decode_code_points(texts)
        codes = code_points.values
        classes = self._classes.take(code_points.values)
        chars_remaining = code_points.room()
        is_start = np.ones(len(codes) + 1, bool)
        is_start[1:-1] = classes[1:] != classes[:-1]
        is_start[code_points.offsets] = True

        # Split off the last whitespace character before other text. If it is a space, attach it to the next piece.
        last_spaces = np.flatnonzero(
            (classes == _SPACE) & is_start[1:] & (chars_remaining > 1)
        )
        is_start[last_spaces] = True
        is_start[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False

        # An apostrophe at the start of a match forms one piece with the contraction suffix that follows it.
        apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes[chars_remaining[apostrophes] > len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[codes[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        boundaries = np.append(byte_offsets[is_start[:-1]], len(texts.values))
        return Pieces(texts, boundaries[:-1], boundaries[1:])

    def encode(self, texts: Sequences) -> Sequences:
        pieces = self.split(texts)
        keys = PieceKeys.of(pieces)
        slots = self._perfect.slots(keys.hashes)
        is_token = keys.match(self._slot_keys.take(slots, axis=0))
        hits = np.flatnonzero(is_token)
        misses = np.flatnonzero(~is_token)
        starts = np.zeros(len(pieces), np.int64)
        counts = np.ones(len(pieces), np.int64)
        starts[misses], counts[misses] = self.cache.locate(pieces[misses], keys[misses])
        ids = self.cache.ids.take(concat_ranges(starts, counts))
        offsets = lengths_to_offsets(counts)
        ids[offsets[hits]] = self._slot_ids[slots[hits]]
        return Sequences(ids, offsets[pieces.offsets])

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a piece in O(n log n) by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        get_rank, size = self._ranks.get, len(piece)
        if (rank := get_rank(piece)) is not None:
            return [rank]
        # Parts form a doubly linked list indexed by their starting byte offset.
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            mid = next_start[start]
            if mid >= end or next_start[mid] != end:
                continue
            next_start[start], prev_start[end], next_start[mid] = end, start, size
            if (left := prev_start[start]) >= 0 and (
                rank := get_rank(piece[left:end])
            ) is not None:
                heapq.heappush(heap, (rank, left, end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, next_start[end]))
        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[piece[start : next_start[start]]])
            start = next_start[start]
        return ids

    def decode(self, ids: Sequences) -> Sequences:
        if ids.values.max(initial=0) >= len(self._tokens):
            raise ValueError(f"id {ids.values.max()} is not in the vocabulary")
        tokens = self._tokens.take(ids.values)
        return Sequences(tokens.values, tokens.offsets[ids.offsets])


def _apply_tokenizer(
    df: DataFrame,
    source: Column,
    tokenizer: ByteBpe,
    batch_fn: Callable,
    output_ddl: str,
) -> DataFrame:
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return map_texts(
        df,
        source,
        lambda values: batch_fn(broadcast_tokenizer.value, Sequences.of_bytes(values)),
        output_ddl,
    )


def encode(
    docs_df: DataFrame, tokenizer: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``n_tokens`` and ``token_ids`` (packed little-endian 32-bit integers).

    If ``round_trip`` is set, also decode the ids in the same pass and add the result as ``decoded``.

    Rows, including duplicates, are encoded independently of each other and of their other columns, without a shuffle.
    Null text produces no tokens, and long text is never truncated. Empty input produces empty output, and existing
    columns with the output names are replaced.
    """

    def encode_batch(bpe: ByteBpe, texts: Sequences) -> list:
        ids = bpe.encode(texts)
        return [
            ids.lengths,
            ids.to_binary(),
            *([bpe.decode(ids).to_binary()] if round_trip else []),
        ]

    output_ddl = "n_tokens long, token_ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return _apply_tokenizer(
        docs_df, sanitize_text("text"), tokenizer, encode_batch, output_ddl
    )


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null decodes to empty bytes; unknown ids raise an error.

    As in ``encode``, rows (including duplicates) are processed independently and in full, and empty input stays empty.
    """

    def decode_batch(bpe: ByteBpe, packed_ids: Sequences) -> list:
        return [
            bpe.decode(
                Sequences(packed_ids.values.view("<u4"), packed_ids.offsets // 4)
            ).to_binary()
        ]

    return _apply_tokenizer(
        df, F.col("token_ids"), tokenizer, decode_batch, "decoded binary"
    )
