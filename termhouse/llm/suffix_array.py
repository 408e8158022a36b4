"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP arrays (Kärkkäinen,
Manzini and Puglisi, 2009).

A suffix is *S-type* if it sorts before the suffix that follows it, and *L-type* otherwise. An S-type suffix directly
after an L-type one is *leftmost S-type* (LMS). The order of the LMS suffixes determines the order of all others.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from termhouse.llm.texts import lengths_to_offsets, concat_ranges, runs

# Approximate block size at which vectorized operations become faster than a Python loop.
_SMALL_BLOCK = 48


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique sentinel 0."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    starts, ends = runs(text)
    is_s_type = np.repeat(
        np.append(text[starts[:-1]] < text[starts[1:]], True), ends - starts
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Induced sorting from any initial order sorts the LMS substrings, whose ranks form the reduced string.
    _, sorted_s_type = _induced_sort(
        text, is_s_type, lms_positions[_stable_order(text[lms_positions])]
    )
    seeds = sorted_s_type[is_lms[sorted_s_type]]
    ranks = _name_substrings(text, lms_positions, (is_lms.cumsum() - 1)[seeds])
    if ranks.max() + 1 < len(ranks):
        seeds = lms_positions[_sort_suffixes(ranks)]

    sorted_l_type, sorted_s_type = _induced_sort(text, is_s_type, seeds)
    s_type_offsets = lengths_to_offsets(
        np.bincount(text[is_s_type], minlength=int(text.max()) + 1)
    )
    order = np.full(len(text), -1)
    order[np.arange(len(sorted_l_type)) + s_type_offsets.take(text[sorted_l_type])] = (
        sorted_l_type
    )
    order[order < 0] = sorted_s_type
    return order


def _stable_order(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize <= 2:
        return symbols.argsort(kind="stable")
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


def _name_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[order]
    differs = np.append(False, lengths[1:] != lengths[:-1])
    if len(same_length := np.flatnonzero(~differs)[1:]):
        positions = concat_ranges(starts[same_length], lengths[same_length])
        mismatches = (
            text[positions]
            != text[
                positions
                + np.repeat(
                    starts[same_length - 1] - starts[same_length], lengths[same_length]
                )
            ]
        )
        differs[same_length] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(lengths[same_length])[:-1]
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = differs.cumsum()
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the L-type suffixes with a forward scan from ``seeds``, then the S-type suffixes with a backward scan."""
    sorted_l_type = _induction_pass(text, ~is_s_type, seeds)
    s_type_descending = _induction_pass(
        text.max() - text,
        np.append(is_s_type[:-1], False),
        sorted_l_type[is_s_type[sorted_l_type - 1]][::-1],
    )
    return sorted_l_type, np.append(len(text) - 1, s_type_descending[::-1])


def _induction_pass(
    text: np.ndarray, target_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan suffixes in sorted order, appending each predecessor in ``target_mask`` to the bucket of its first symbol.

    Within a bucket, the target suffixes precede the seeds. All entries before the first empty slot are final, so they
    are processed as one block.
    """
    alphabet_size = int(text.max()) + 1
    target_offsets = lengths_to_offsets(
        np.bincount(text[target_mask], minlength=alphabet_size)
    )
    heads = target_offsets + lengths_to_offsets(
        np.bincount(text[seeds], minlength=alphabet_size)
    )
    slots = np.full(heads[-1], -1)
    slots[target_offsets[1:].take(text[seeds]) + np.arange(len(seeds))] = seeds
    slots_view, heads_view, text_view, mask_view = map(
        memoryview, (slots, heads, text, target_mask)
    )

    position = block_size = 0
    while position < len(slots):
        lookahead = slots[position : position + 4 * max(block_size, _SMALL_BLOCK)]
        block_size = int(lookahead.argmin())
        block_size = block_size if lookahead[block_size] < 0 else len(lookahead)
        if block_size < _SMALL_BLOCK:
            block_size = _SMALL_BLOCK
            for suffix in slots_view[position : position + block_size]:
                if mask_view[suffix - 1]:
                    symbol = text_view[suffix - 1]
                    slots_view[heads_view[symbol]] = suffix - 1
                    heads_view[symbol] += 1
        else:
            induced = lookahead[:block_size] - 1
            induced = induced[target_mask[induced]]
            buckets = text[induced]
            order = _stable_order(buckets)
            buckets = buckets[order]
            starts, ends = runs(buckets)
            buckets = buckets[starts].astype(np.int64)
            sizes = ends - starts
            first_free = heads[buckets]
            slots[(first_free - starts).repeat(sizes) + np.arange(len(order))] = (
                induced[order]
            )
            heads[buckets] = first_free + sizes
        position += block_size
    return slots[target_mask[slots]]


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in ``order``, by text position.

    Most values are one less than at the previous position. Only the remaining, irreducible values need comparisons.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[order] = np.append(size, order[:-1])[:size]
    # Pad the two copies with different sentinels so that every comparison ends in a mismatch.
    left, right = (
        np.append(data.astype(np.int16), np.full(size + 8, sentinel, np.int16))
        for sentinel in (-1, -2)
    )
    pending_positions = np.flatnonzero(
        np.append(-1, left[: size - 1])[:size] != right[predecessors - 1]
    )

    match_ends = np.zeros(size, np.int64)
    matched = 0
    width = 8
    while len(pending_positions):
        left_windows = sliding_window_view(left, width)
        right_windows = sliding_window_view(right, width)
        mismatches = (
            left_windows[pending_positions + matched]
            != right_windows[predecessors[pending_positions] + matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[pending_positions] = pending_positions + matched + first_mismatch
        pending_positions = pending_positions[(first_mismatch == 0) & ~mismatches[:, 0]]
        matched, width = matched + width, matched + width
    return np.maximum.accumulate(match_ends) - np.arange(size)
