"""Z-fast trie over one shard of sequences (Belazzougui, Boldi and Vigna, 2010).

The trie is compacted: it has nodes only where sequences diverge or end. Among the depths on a node's incoming edge,
the *two-fattest* is the one with the most trailing zeros, and the prefix at that depth is the node's *handle*. Nodes
are hashed by handle, so finding where a sequence of length n exits the trie takes O(log n) lookups.
"""

from __future__ import annotations

import numpy as np

from termhouse.llm.texts import Sequences

ROOT, ABSENT = 0, -1
_INITIAL_BATCH_SIZE = 64


def two_fattest(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    differing_bit = np.frexp(low ^ high)[1] - 1
    return high >> differing_bit << differing_bit


class ZFastTrie:
    """Trie of non-empty sequences, each represented by its prefix codes from shortest to longest.

    Equal prefixes share a code. Codes are consecutive integers starting at 1, so they serve as a perfect hash. A node
    is identified by its prefix code. ``parents`` maps each node to its parent and is ``ABSENT`` for other codes;
    ``places`` maps each code to the index of its first occurrence in the prefixes.
    """

    def __init__(self, prefixes: Sequences) -> None:
        self._codes = prefixes.values
        self._starts = prefixes.offsets[:-1]
        self._lengths = prefixes.lengths
        self.places = np.append(0, np.unique(self._codes, return_index=True)[1])
        # A node's prefixes are read from its representative: the first sequence that passes through it.
        self._guides = prefixes.owners()[self.places]
        self._depths = self.places - self._starts[self._guides] + 1
        self._depths[ROOT] = 0
        self.parents, self._by_handle, self._by_name = np.full(
            (3, len(self.places)), ABSENT
        )

        # Insert in random order so that sequences exiting on the same branch are partitioned as in quicksort.
        pending = np.random.default_rng(0).permutation(len(prefixes))
        batch_size = _INITIAL_BATCH_SIZE
        while len(pending):
            self._insert(pending[:batch_size])
            pending = pending[
                self.parents[self._prefix(pending, self._lengths[pending])] == ABSENT
            ]
            batch_size = min(2 * batch_size, len(pending))

    def exit_nodes(self, batch: np.ndarray) -> np.ndarray:
        """Find each sequence's exit node by fat binary search.

        A sequence leaves the trie at its exit node or on that node's incoming edge. The search ends at either the
        exit node or its parent; a lookup by *name* (the first prefix on an edge) determines which.
        """
        nodes = np.full(len(batch), ROOT)
        high = self._lengths[batch]
        while len(active := np.flatnonzero(self._depths[nodes] < high)):
            depths = two_fattest(self._depths[nodes[active]], high[active])
            matches = self._by_handle[self._prefix(batch[active], depths)]
            nodes[active[matches != ABSENT]] = matches[matches != ABSENT]
            high[active[matches == ABSENT]] = depths[matches == ABSENT] - 1
        longer_idx = np.flatnonzero(self._depths[nodes] < self._lengths[batch])
        children = self._by_name[
            self._prefix(batch[longer_idx], self._depths[nodes[longer_idx]] + 1)
        ]
        nodes[longer_idx[children != ABSENT]] = children[children != ABSENT]
        return nodes

    def _insert(self, batch: np.ndarray) -> None:
        """Split edges where sequences exit the trie, and attach one sequence as a leaf on each new branch."""
        exits = self.exit_nodes(batch)
        lcp_lengths = self._shared_depths(batch, exits)
        forks = self._prefix(batch, lcp_lengths)

        nodes, first_idx = np.unique(np.concatenate([forks, exits]), return_index=True)
        edges = np.tile(exits, 2)[first_idx]
        order = np.lexsort((self._depths[nodes], edges))[int(nodes[0] == ROOT) :]
        nodes, edges = nodes[order], edges[order]
        self._attach(
            nodes,
            np.where(
                np.diff(edges, prepend=ABSENT), self.parents[edges], np.roll(nodes, 1)
            ),
        )

        longer_idx = np.flatnonzero(lcp_lengths < self._lengths[batch])
        leaf_idx = longer_idx[
            np.unique(
                self._prefix(batch[longer_idx], lcp_lengths[longer_idx] + 1),
                return_index=True,
            )[1]
        ]
        self._attach(
            self._prefix(batch[leaf_idx], self._lengths[batch[leaf_idx]]),
            forks[leaf_idx],
        )

    def _attach(self, nodes: np.ndarray, parents: np.ndarray) -> None:
        """Link nodes to their parents and index them by handle and name.

        A split edge's handle and name are each inherited by one of its segments, so no entry becomes stale.
        """
        representatives = self._guides[nodes]
        parent_depths = self._depths[parents]
        self.parents[nodes] = parents
        self._by_handle[
            self._prefix(
                representatives, two_fattest(parent_depths, self._depths[nodes])
            )
        ] = nodes
        self._by_name[self._prefix(representatives, parent_depths + 1)] = nodes

    def _shared_depths(self, batch: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Find the longest common prefix (LCP) length of each sequence and its node by binary search."""
        low = np.zeros(len(batch), np.int64)
        high = np.minimum(self._lengths[batch], self._depths[nodes])
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_match = self._prefix(batch, middle) == self._prefix(
                self._guides[nodes], middle
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low

    def _prefix(self, sequences: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return np.where(
            depths > 0, self._codes[self._starts[sequences] + depths - 1], ROOT
        )
