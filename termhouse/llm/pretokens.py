"""Tokenizer base class and a per-worker cache that avoids re-encoding repeated pre-tokens."""

from __future__ import annotations

import weakref
from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np

from termhouse.llm.texts import (
    Pieces,
    Sequences,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

KEY_BYTES = 23
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_KEY_MASKS = _BYTE_MASKS[np.clip(np.arange(KEY_BYTES + 1)[:, None] - [0, 8, 16], 0, 8)]


class PieceKeys:
    """Hash table keys that pack each piece's bytes and length into three 64-bit words.

    This lets lookups compare contents, not just hashes. Pieces longer than ``KEY_BYTES`` are never stored or matched.
    """

    def __init__(self, words: np.ndarray, hashes: np.ndarray) -> None:
        self.words, self.hashes = words, hashes

    @classmethod
    def of(cls, pieces: Pieces) -> PieceKeys:
        padded = np.append(pieces.texts.values, np.zeros(KEY_BYTES + 1, np.uint8))
        byte_windows = np.ndarray(
            len(padded) - KEY_BYTES, f"V{KEY_BYTES + 1}", padded, strides=1
        )
        lengths = pieces.ends - pieces.starts
        lengths[lengths > KEY_BYTES] = 0
        words = byte_windows[pieces.starts].view("<u8").reshape(-1, 3)
        words &= _KEY_MASKS.take(lengths, axis=0)
        words.view(np.uint8)[:, KEY_BYTES] = lengths
        return cls(words, mix64(mix64(mix64(words[:, 2]) + words[:, 1]) + words[:, 0]))

    def __getitem__(self, indices: np.ndarray) -> PieceKeys:
        return PieceKeys(self.words.take(indices, axis=0), self.hashes[indices])

    def fit(self) -> np.ndarray:
        return self.words[:, 2] != 0

    def match(self, stored: np.ndarray) -> np.ndarray:
        first, second, third = (self.words[:, i] == stored[:, i] for i in range(3))
        return first & second & third & self.fit()


class PieceTable:
    """Fixed-size hash table mapping pieces to positive integers. A collision evicts the existing entry."""

    def __init__(self, slots: int) -> None:
        self._mask = (1 << (slots - 1).bit_length()) - 1
        self._rows = np.zeros((self._mask + 1, 4), np.uint64)

    def get(self, keys: PieceKeys) -> np.ndarray:
        """Return the stored value for each key, or 0 if it is missing."""
        rows = self._rows.take(keys.hashes.view(np.int64) & self._mask, axis=0)
        return (rows[:, 3] * keys.match(rows)).view(np.int64)

    def put(self, keys: PieceKeys, values: np.ndarray) -> None:
        """Store the values. If several keys map to the same slot, the last write wins."""
        valid_indices = np.flatnonzero(keys.fit())
        rows = np.column_stack([keys.words, values.astype(np.uint64)])
        self._rows[keys.hashes[valid_indices].view(np.int64) & self._mask] = rows[
            valid_indices
        ]


class EncodingCache:
    """Per-worker cache of encoded pre-tokens. Uses 40 bytes per slot and resets when full."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Avoid a reference cycle so that memory is freed as soon as the worker releases the tokenizer.
        self._tokenizer = weakref.proxy(tokenizer)
        self._slots = tokenizer.cache_slots
        self._reset()

    def _reset(self) -> None:
        self._places = PieceTable(self._slots)
        self.ids = np.zeros(2 * self._slots, np.uint32)
        self._used = 0

    def locate(self, pieces: Pieces, keys: PieceKeys) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's offset in ``ids`` and its token count, encoding any cache misses.

        The result is valid only until the next call.
        """
        if self._used > 1.8 * self._slots:
            self._reset()
        packed_ranges = self._places.get(keys)
        if len(misses := np.flatnonzero(packed_ranges == 0)):
            distinct = pieces[misses].to_binary().dictionary_encode()
            encoded = self._tokenizer.encode_pieces(
                Sequences.of_bytes(distinct.dictionary)
            )
            packed_ranges[misses] = self._store(encoded)[distinct.indices]
            self._places.put(keys[misses], packed_ranges[misses])
        return packed_ranges >> 32, packed_ranges & 0xFFFFFFFF

    def _store(self, encoded: Sequences) -> np.ndarray:
        offsets = self._used + encoded.offsets
        if offsets[-1] > len(self.ids):
            self.ids = np.resize(self.ids, offsets[-1])
        self.ids[self._used : offsets[-1]] = encoded.values
        self._used = offsets[-1]
        return offsets[:-1] << 32 | encoded.lengths


class Tokenizer(ABC):
    """Base class for tokenizers whose tokens never cross pre-token boundaries.

    Operators broadcast the tokenizer. Python workers reuse broadcast values across tasks, so the cache persists too.
    """

    cache_slots = 1 << 22

    @abstractmethod
    def split(self, texts: Sequences) -> Pieces:
        """Split UTF-8 texts into pre-tokens."""

    @abstractmethod
    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a single pre-token as token ids."""

    def encode_pieces(self, pieces: Sequences) -> Sequences:
        """Encode a batch of pre-tokens as token ids."""
        ids, offsets = [], [0]
        for piece in pieces.to_binary().to_pylist():
            ids += self.encode_piece(piece)
            offsets.append(len(ids))
        return Sequences(np.array(ids, np.uint32), np.array(offsets))

    @cached_property
    def cache(self) -> EncodingCache:
        return EncodingCache(self)

    def __getstate__(self) -> dict:
        """Exclude cached properties from the pickled state."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    def encode(self, texts: Sequences) -> Sequences:
        pieces = self.split(texts)
        starts, counts = self.cache.locate(pieces, PieceKeys.of(pieces))
        return Sequences(
            self.cache.ids.take(concat_ranges(starts, counts)),
            lengths_to_offsets(counts)[pieces.offsets],
        )
