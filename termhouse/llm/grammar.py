"""Re-Pair compression (Larsson and Moffat, 2000): encode an id sequence as a grammar of two-symbol rules."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

from termhouse.llm.texts import lengths_to_offsets, concat_ranges, runs

# A rule is stored as three integers, so it only saves space when used at least four times.
_MIN_PAIR_COUNT = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.005


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are ids. Nonterminal ``terminals + r`` produces ``left[r]``
    followed by ``right[r]``, which together expand to ``lengths[r]`` ids."""

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.append(1, self.lengths)

    def _size(self, symbols: np.ndarray) -> np.ndarray:
        return self._sizes.take(symbols - (self.terminals - 1), mode="clip")

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._size(self.sequence))

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``. Only symbols that overlap the range are expanded, and each
        distinct symbol is expanded once."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        # Gather ids from ``phrases``: terminals read their own position, and nonterminals read their rule's expansion.
        rules = np.flatnonzero(
            np.bincount(np.maximum(symbols - (self.terminals - 1), 0))[1:]
        )
        rule_offsets = np.zeros(len(self._sizes), np.int64)
        rule_offsets[rules + 1] = (
            len(symbols) + lengths_to_offsets(self.lengths[rules])[:-1]
        )
        source_offsets = np.maximum(
            rule_offsets.take(symbols - (self.terminals - 1), mode="clip"),
            np.arange(len(symbols)),
        )
        phrases = np.append(
            symbols.astype(np.uint32), self._spell(rules + self.terminals)
        )
        ids = phrases.take(
            concat_ranges(source_offsets, np.diff(self._offsets[first : last + 1]))
        )
        return ids[start - self._offsets[first] :][: stop - start]

    def _spell(self, symbols: np.ndarray) -> np.ndarray:
        """Expand symbols to ids, in order. The stored lengths give the output offset of each half of a rule."""
        offsets = lengths_to_offsets(self._size(symbols))
        ids = np.empty(offsets[-1], np.uint32)
        offsets = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < self.terminals
            ids[offsets[is_terminal]] = symbols[is_terminal]
            rules = symbols[~is_terminal] - self.terminals
            offsets = offsets[~is_terminal]
            left = self.left[rules]
            symbols = np.append(left, self.right[rules])
            offsets = np.append(offsets, offsets + self._size(left))
        return ids


def _slots(pairs: np.ndarray, seed: int) -> np.ndarray:
    """Hash each pair to a slot in a table sized at one to two slots per occurrence."""
    hashes = pairs.view(np.uint64) * np.uint64(pow(0x9E3779B97F4A7C15, seed, 1 << 64))
    hashes >>= np.uint64(64 - (len(pairs) | 255).bit_length())
    return hashes.view(np.int64)


def _find_frequent_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of pairs that are more frequent than both overlapping pairs.

    Replacing pairs in descending frequency order would reach these first, so they can all be replaced in one pass.
    Only positions in ``is_candidate`` are checked, and rare pairs are cleared from it in place, since a pair of
    existing symbols never becomes more frequent. Colliding pairs are counted together, which only affects the order.
    """
    positions = np.flatnonzero(is_candidate[:-1])
    left = sequence.take(positions)
    right = sequence[1:].take(positions)
    pairs = np.column_stack([left, right]).view(np.int64).ravel()
    slots = _slots(pairs, seed)
    frequency = np.bincount(slots).astype(np.int32).take(slots)
    is_candidate[positions] = is_selected = frequency >= _MIN_PAIR_COUNT

    # Pairs overlap within a run of the same symbol, so skip every second occurrence.
    repeats = np.flatnonzero(left == right)
    starts, ends = runs(positions[repeats] - np.arange(len(repeats)))
    frequency[
        repeats[(np.arange(len(repeats)) - starts.repeat(ends - starts)) % 2 == 1]
    ] = 0

    outranks_previous = (frequency[1:] > frequency[:-1]) | (
        (frequency[1:] == frequency[:-1]) & (slots[1:] > slots[:-1])
    )
    is_disjoint = np.diff(positions) > 1
    is_selected[1:] &= outranks_previous | is_disjoint
    is_selected[:-1] &= ~outranks_previous | is_disjoint
    selected = np.flatnonzero(is_selected)
    return positions.take(selected), pairs.take(selected)


def _assign_rule_ids(pairs: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index for each new rule, and each occurrence's zero-based rule id (-1 if none).

    A pair that loses its slot to a hash collision gets no rule in this pass and is retried with the next ``seed``.
    """
    slots = _slots(pairs, seed)
    indices = np.arange(len(pairs), dtype=np.int32)
    index_by_slot = np.empty(slots.max(initial=0) + 1, np.int32)
    index_by_slot[slots] = indices
    representatives = index_by_slot.take(slots)
    representatives = np.where(
        pairs.take(representatives) == pairs, representatives, indices
    )
    frequent_indices = np.flatnonzero(np.bincount(representatives) >= _MIN_PAIR_COUNT)
    rule_ids = np.full(len(pairs), -1, np.int32)
    rule_ids[frequent_indices] = np.arange(len(frequent_indices))
    return frequent_indices, rule_ids.take(representatives)


def compress(ids: np.ndarray) -> Grammar:
    """Repeatedly replace frequent pairs of adjacent symbols with new symbols, provided the symbols fit in 32 bits."""
    num_terminals = int(ids.max(initial=0)) + 1
    sequence = ids.astype(np.uint32)
    is_candidate = np.full(len(ids), num_terminals + len(ids) < 1 << 32)
    rules = np.empty((2, 0), np.int64)
    sizes = np.ones(1, np.int64)
    for seed in count(1, 2):
        positions, pairs = _find_frequent_pairs(sequence, is_candidate, seed)
        representatives, rule_ids = _assign_rule_ids(pairs, seed + 1)
        new_rules = sequence[positions[representatives] + [[0], [1]]].astype(np.int64)
        replaced = np.flatnonzero(rule_ids >= 0)
        positions = positions.take(replaced)
        symbols = rule_ids.take(replaced) + np.int64(num_terminals + rules.shape[1])

        keep_mask = np.ones(len(sequence), bool)
        is_candidate[positions - 1], sequence[positions], keep_mask[positions + 1] = (
            True,
            symbols,
            False,
        )
        remaining = np.flatnonzero(keep_mask)
        sequence = sequence.take(remaining)
        is_candidate = is_candidate.take(remaining)
        rules = np.append(rules, new_rules, axis=1)
        sizes = np.append(
            sizes, sizes.take(new_rules - (num_terminals - 1), mode="clip").sum(axis=0)
        )
        if len(positions) <= _MIN_GAIN * len(sequence):
            break
    return Grammar(num_terminals, *rules, sizes[1:], sequence.astype(np.int64))


def pack_bits(values: np.ndarray) -> bytes:
    """Serialize values as a 4-byte little-endian count followed by one bit plane per bit of the largest value."""
    values = values.astype(np.uint32)
    planes = [
        np.packbits(values & (1 << bit) != 0)
        for bit in range(int(values.max(initial=1)).bit_length())
    ]
    return len(values).to_bytes(4, "little") + b"".join(
        plane.tobytes() for plane in planes
    )


def unpack_bits(packed: bytes) -> np.ndarray:
    values = np.zeros(int.from_bytes(packed[:4], "little"), np.uint32)
    if len(values):
        for bit, plane in enumerate(
            np.frombuffer(packed, np.uint8, offset=4).reshape(
                -1, (len(values) + 7) // 8
            )
        ):
            values |= np.unpackbits(plane, count=len(values)).astype(np.uint32) << bit
    return values.astype(np.int64)
