"""Per-task top-k inner product search: score a block of queries against vectors bucketed by norm.

If a query's current k-th best score is t, a vector in a bucket can improve on it only with a cosine of at least
t / (query norm * the bucket's maximum norm), the *local threshold*. Above 1, this bucket and all with smaller norms
are pruned. Near 1, only vectors close to the query in every coordinate remain. Otherwise vectors are pruned by norm
alone (Teflioudi, Gemulla and Mykytiuk, 2015). Floats only generate candidates; final scores use exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from termhouse.llm.texts import concat_ranges

NO_SCORE, LARGEST = -(2**63), 2**63 - 1
# Every bound is relaxed by this tolerance, which far exceeds any floating-point error.
FLOAT_TOLERANCE = 1e-6

_MIN_COSINE_FOR_COORDINATES = 0.9
_FOCUS_COORDINATES = 4
# Approximate cost of scanning one coordinate index entry, measured in matrix product cells.
_INDEX_ENTRY_COST = 16
_VALUES_PER_BATCH = 1 << 19

Pairs = tuple[np.ndarray, np.ndarray]


class Vectors:
    """Integer vectors, one per row, with their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids = ids
        self.values = values
        self.floats = values.astype(np.float64)
        self.lengths = np.linalg.norm(self.floats, axis=1)

    def __len__(self) -> int:
        return len(self.ids)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.floats / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def coordinate_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """A sorted index of all unit vector entries, with coordinate c offset by 4 * c, and the row of each entry."""
        shifted = (self.directions + 4 * np.arange(self.values.shape[1])).ravel()
        order = shifted.argsort()
        return shifted[order], order // self.values.shape[1]


class TopKBuffer:
    """The running top ``k`` scores and ids per query. Slots where ``found`` is false hold the initial threshold."""

    def __init__(self, k: int, scores: np.ndarray, ids: np.ndarray) -> None:
        self.k = k
        self.scores, self.ids = (
            np.repeat(initial[:, None], k, axis=1) for initial in (scores, ids)
        )
        self.found = np.zeros(self.scores.shape, bool)

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        affected_queries = np.unique(query_indices)
        query_indices = np.concatenate([affected_queries.repeat(self.k), query_indices])
        buffers = (self.scores, self.ids, self.found)
        merged = [
            np.append(old[affected_queries], new)
            for old, new in zip(buffers, (scores, ids, np.ones(len(ids), bool)))
        ]
        order = np.lexsort((merged[1], ~merged[0], query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(self.k)
        ]
        for old, new in zip(buffers, merged):
            old[affected_queries] = new[top_indices]


def search(
    queries: Vectors,
    vectors: Vectors,
    top_k: TopKBuffer,
    bucket_size: int,
    skip_own: bool,
) -> int:
    """Update ``top_k`` with every vector that improves a query's results. Returns the number of pairs left after pruning."""
    order = np.lexsort((vectors.ids, -vectors.lengths))
    n_examined = 0
    for vector_indices in _iter_chunks(order, bucket_size):
        bucket = Vectors(vectors.ids[vector_indices], vectors.values[vector_indices])
        active_queries = np.flatnonzero(
            queries.lengths * bucket.lengths[0] * (1 + FLOAT_TOLERANCE)
            >= top_k.scores[:, -1]
        )
        if not len(active_queries):
            break
        for query_indices in _iter_chunks(
            active_queries, _VALUES_PER_BATCH // len(bucket)
        ):
            n_examined += _search_bucket(
                queries, query_indices, bucket, top_k, skip_own
            )
    return n_examined


def _iter_chunks(indices: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + max(chunk_size, 1)]
        for start in range(0, len(indices), max(chunk_size, 1))
    )


def _search_bucket(
    queries: Vectors,
    query_indices: np.ndarray,
    bucket: Vectors,
    top_k: TopKBuffer,
    skip_own: bool,
) -> int:
    min_norms = (
        top_k.scores[query_indices, -1]
        / np.maximum(queries.lengths[query_indices], 1)
        / (1 + FLOAT_TOLERANCE)
    )
    prefix_sizes = np.searchsorted(-bucket.lengths, -min_norms, "right")
    local_threshold = min_norms / max(bucket.lengths[0], 1)

    use_coordinates = local_threshold >= _MIN_COSINE_FOR_COORDINATES
    candidates = []
    n_examined = 0
    if use_coordinates.any():
        scan_budgets = prefix_sizes[use_coordinates] // _INDEX_ENTRY_COST
        within_budget, pairs = _prune_by_coordinates(
            queries,
            query_indices[use_coordinates],
            local_threshold[use_coordinates],
            bucket,
            scan_budgets,
        )
        use_coordinates[use_coordinates] = within_budget
        candidates.append(pairs)
        n_examined += len(pairs[0])
    if not use_coordinates.all():
        remaining_queries = query_indices[~use_coordinates]
        prefix_size = prefix_sizes[~use_coordinates].max()
        candidates.append(
            _prune_by_norm(
                queries, remaining_queries, bucket, prefix_size, top_k, skip_own
            )
        )
        n_examined += len(remaining_queries) * prefix_size

    rows, columns = map(np.concatenate, zip(*candidates))
    eligible_pairs = np.flatnonzero(
        ~((queries.ids[rows] == bucket.ids[columns]) & skip_own)
    )
    for chunk in _iter_chunks(
        eligible_pairs, _VALUES_PER_BATCH // (bucket.values.shape[1] + 1)
    ):
        top_k.admit(
            rows[chunk],
            _exact_inner_products(queries, rows[chunk], bucket, columns[chunk]),
            bucket.ids[columns[chunk]],
        )
    return n_examined


def _prune_by_coordinates(
    queries: Vectors,
    query_indices: np.ndarray,
    min_cosines: np.ndarray,
    bucket: Vectors,
    scan_budgets: np.ndarray,
) -> tuple[np.ndarray, Pairs]:
    """Prune by coordinates: two vectors' angles to any axis differ by at most the angle between the vectors.

    Returns a mask of the queries whose most selective focus coordinate fits ``scan_budgets``, and their candidate pairs.
    """
    directions = queries.directions[query_indices]
    focus_coords = np.argsort(-abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(
        np.take_along_axis(directions, focus_coords, axis=1).clip(-1, 1)
    )
    max_angles = np.arccos(min_cosines.clip(max=1))[:, None] + FLOAT_TOLERANCE
    low = np.cos((axis_angles + max_angles).clip(max=np.pi)) - FLOAT_TOLERANCE
    high = np.cos((axis_angles - max_angles).clip(min=0)) + FLOAT_TOLERANCE

    entries, vector_indices = bucket.coordinate_lists
    starts = np.searchsorted(entries, low + 4 * focus_coords)
    counts = np.searchsorted(entries, high + 4 * focus_coords, "right") - starts
    most_selective = np.arange(len(query_indices)), counts.argmin(axis=1)
    within_budget = counts[most_selective] <= scan_budgets
    counts = counts[most_selective] * within_budget
    rows = np.arange(len(query_indices)).repeat(counts)
    columns = vector_indices[concat_ranges(starts[most_selective], counts)]
    values = bucket.directions[columns[:, None], focus_coords[rows]]
    in_bounds = ((low[rows] <= values) & (values <= high[rows])).all(axis=1)
    return within_budget, (query_indices[rows[in_bounds]], columns[in_bounds])


def _prune_by_norm(
    queries: Vectors,
    query_indices: np.ndarray,
    bucket: Vectors,
    prefix_size: int,
    top_k: TopKBuffer,
    skip_own: bool,
) -> Pairs:
    """Prune by norm: score only the first ``prefix_size`` vectors and return the pairs that could enter the top k."""
    products = queries.floats[query_indices] @ bucket.floats[:prefix_size].T
    ids = bucket.ids[:prefix_size]
    if skip_own:
        products[queries.ids[query_indices, None] == ids] = -np.inf
    error_bounds = (
        FLOAT_TOLERANCE * queries.lengths[query_indices, None] * bucket.lengths[0]
    )
    # Ties go to the smaller id, so large groups of duplicate vectors do not repeatedly become candidates.
    min_scores = (
        top_k.scores[query_indices, -1:]
        - error_bounds
        + (ids >= top_k.ids[query_indices, -1:])
    )
    if error_bounds.max() > FLOAT_TOLERANCE * LARGEST / 2:
        products = np.where(
            np.isfinite(products), products.clip(NO_SCORE, LARGEST), products
        )
    is_candidate = products >= min_scores
    if len(rows_over_k := np.flatnonzero(is_candidate.sum(axis=1) > top_k.k)):
        kth_best = np.partition(products[rows_over_k], -top_k.k, axis=1)[
            :, -top_k.k, None
        ]
        is_candidate[rows_over_k] &= (
            products[rows_over_k] >= kth_best - error_bounds[rows_over_k]
        )
    rows, columns = is_candidate.nonzero()
    return query_indices[rows], columns


def _exact_inner_products(
    queries: Vectors,
    query_indices: np.ndarray,
    bucket: Vectors,
    vector_indices: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products, clipped to the int64 range."""
    left = queries.values[query_indices]
    right = bucket.values[vector_indices]
    if (
        queries.lengths[query_indices] * bucket.lengths[vector_indices]
    ).max() < LARGEST / 2:
        return np.einsum("ij,ij->i", left, right)
    return (
        (left.astype(object) * right)
        .sum(axis=1)
        .clip(-LARGEST, LARGEST)
        .astype(np.int64)
    )
