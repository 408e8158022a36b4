"""Vectorized word splitting, n-gram hashing and winnowing over batches of texts stored as flat NumPy arrays."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ASCII_SPACE = string.whitespace.encode()
ASCII_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
PLAIN_WORD_BYTES = ASCII_ALPHANUMERIC + bytes(range(0x80, 0x100))

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def among(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(value in members for value in range(256))), bool
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers, so that every output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_HASH_MULTIPLIER))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(len(positions))
    return positions


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


@dataclass(frozen=True)
class Sequences:
    """A ragged array of bytes, hashes or token ids per text. Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Sequences:
        """Build byte sequences from an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> Sequences:
        return gather_ranges(self.values, self.offsets[indices], self.lengths[indices])

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that contains each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def room(self) -> np.ndarray:
        """Return the remaining sequence length at each value, including the value itself."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each sequence."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def to_binary(self) -> pa.Array:
        """Serialize each sequence as the little-endian bytes of its values."""
        data = np.ascontiguousarray(self.values, self.values.dtype.newbyteorder("<"))
        buffers = [None, pa.py_buffer(self.offsets * data.itemsize), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the sequences so that equal ones share an id. Unlike hashes, the ids never collide."""
        return self.to_binary().dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class Pieces:
    """Ordered byte ranges of ``texts``, such as words. Ranges never cross text boundaries."""

    texts: Sequences
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, selection: np.ndarray) -> Pieces:
        return Pieces(self.texts, self.starts[selection], self.ends[selection])

    @property
    def offsets(self) -> np.ndarray:
        """The number of pieces before each text, followed by the total count."""
        return np.searchsorted(self.starts, self.texts.offsets)

    def hashes(self) -> Sequences:
        return Sequences(
            RollingHash.of_bytes(self.texts.values).between(self.starts, self.ends),
            self.offsets,
        )

    def contents(self) -> Sequences:
        return gather_ranges(self.texts.values, self.starts, self.ends - self.starts)

    def to_binary(self) -> pa.Array:
        return self.contents().to_binary()


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Sequences:
    """Copy possibly overlapping ranges of ``values`` into separate sequences."""
    return Sequences(
        values.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )


def split(
    texts: Sequences, mask: np.ndarray, split_points: np.ndarray | None = None
) -> Pieces:
    """Split texts into maximal runs of bytes selected by ``mask``, also splitting before each of ``split_points``."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[texts.offsets] = True
    if split_points is not None:
        is_boundary[split_points] = True
    return Pieces(
        texts, np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)
    )


def split_plain_words(texts: Sequences) -> Pieces:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A to Z."""
    lowercased = Sequences(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )
    return split(lowercased, among(lowercased.values, PLAIN_WORD_BYTES))


def decode_code_points(texts: Sequences) -> tuple[Sequences, np.ndarray]:
    """Decode UTF-8 texts, returning their code points and the byte offset of each code point."""
    byte_offsets = np.flatnonzero(texts.values & 0xC0 != 0x80)
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return (
        Sequences(code_points, np.searchsorted(byte_offsets, texts.offsets)),
        byte_offsets,
    )


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


class RollingHash:
    """Computes the 64-bit polynomial hash of any range of ``values`` in constant time.

    Equal ranges have equal hashes, but collisions can be constructed, so hash matches must be verified.
    """

    def __init__(self, values: np.ndarray) -> None:
        count = 1 << max(19, len(values).bit_length())
        self._inverse_powers = _powers(pow(_HASH_MULTIPLIER, -1, 1 << 64), count)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * _powers(_HASH_MULTIPLIER, count)[: len(values)], out=self._sums[1:]
        )

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> RollingHash:
        return cls(_BYTE_CODES.take(data))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of ``length`` values, indexed by start position."""
        differences = self._sums[length:] - self._sums[:-length]
        return mix64(differences * self._inverse_powers[: len(differences)])


class Fingerprints(NamedTuple):
    """Selected n-grams, each with its text index, its hash, and the range of starts of its windows within that text."""

    owners: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def winnow(
    texts: Sequences, rolling_hash: RollingHash, window_size: int, ngram_size: int
) -> Fingerprints:
    """Select the minimum-hash n-gram in every window of ``window_size`` values, taking the leftmost on ties.

    The selection depends only on the window's content, so identical windows always have the same fingerprint, while
    adjacent windows usually share one (Schleimer, Wilkerson and Aiken, 2003).
    """
    ngram_hashes = rolling_hash.grams(ngram_size)
    minima = (ngram_hashes & ~_LOW_32_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    min_positions = (minima & _LOW_32_MASK).view(np.int64)
    tail_lengths = np.minimum(texts.lengths, window_size - 1)
    invalid_starts = concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
    min_positions[invalid_starts[invalid_starts < len(min_positions)]] = -1
    first, stop = runs(min_positions)
    is_valid = min_positions[first] >= 0
    first, stop = first[is_valid], stop[is_valid]
    text_indices = np.searchsorted(texts.offsets, first, "right") - 1
    return Fingerprints(
        text_indices,
        ngram_hashes[min_positions[first]],
        first - texts.offsets[text_indices],
        stop - texts.offsets[text_indices],
    )


def group_structs_by_text(
    text_indices: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group rows into one list of structs for each of ``count`` texts. Rows must be sorted by ``text_indices``."""
    offsets = np.searchsorted(text_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
