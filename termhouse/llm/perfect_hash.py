"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from itertools import count

import numpy as np

from termhouse.llm.texts import Sequences, mix64, lengths_to_offsets


class MinimalPerfectHash:
    """Maps n distinct 64-bit hashes to slots 0 to n - 1 without collisions. Unknown hashes map to an arbitrary slot.

    Hashes are grouped into small buckets. Each bucket, largest first, gets a seed that maps its hashes to free slots.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self._size = len(hashes)
        self._seeds = np.zeros(self._size // 2 + 1, np.uint32)
        bucket_ids = self._scaled(hashes, len(self._seeds))
        bucket_sizes = np.bincount(bucket_ids)
        hashes_by_bucket = Sequences(
            hashes[np.argsort(bucket_ids)], lengths_to_offsets(bucket_sizes)
        )
        is_free = np.ones(self._size, bool)
        for bucket_id in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes)
        ]:
            self._seeds[bucket_id] = self._seed_for(
                hashes_by_bucket[bucket_id], is_free
            )
            is_free[self.slots(hashes_by_bucket[bucket_id])] = False

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return self._seeded(
            hashes, self._seeds.take(self._scaled(hashes, len(self._seeds)))
        )

    @staticmethod
    def _scaled(hashes: np.ndarray, size: int) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).view(
            np.int64
        )

    def _seeded(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._scaled(mix64(hashes + seeds), self._size)

    def _seed_for(self, bucket_hashes: np.ndarray, is_free: np.ndarray) -> int:
        if len(set(bucket_hashes.tolist())) < len(bucket_hashes):
            raise ValueError("the hashes are not distinct")
        for base_seed in count(0, 256):
            slots = self._seeded(
                bucket_hashes,
                np.arange(base_seed, base_seed + 256, dtype=np.uint32)[:, None],
            )
            for seed_offset in np.flatnonzero(is_free[slots].all(axis=1)):
                if len(set(slots[seed_offset].tolist())) == len(bucket_hashes):
                    return base_seed + seed_offset
