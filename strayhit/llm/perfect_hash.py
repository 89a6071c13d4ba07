"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho, Dietzfelbinger, 2009)."""

from dataclasses import dataclass
from itertools import count

import numpy as np

from strayhit.llm.batches import lengths_to_offsets
from strayhit.llm.hashing import mix64

_KEYS_PER_BUCKET = 3
_SEEDS_PER_ATTEMPT = 128


@dataclass(frozen=True)
class PerfectHash:
    """Maps `size` known 64-bit keys to slots `0` to `size - 1` without collisions.

    Each key hashes to a bucket, whose seed determines the key's slot. Unknown keys map to arbitrary
    slots, so callers must check the key against the slot's contents.
    """

    seeds: np.ndarray
    size: int

    @staticmethod
    def build(keys: np.ndarray) -> "PerfectHash":
        """Build a hash for distinct keys, placing large buckets first while most slots are free."""
        if not 0 < len(keys) == len(np.unique(keys)):
            raise ValueError("a perfect hash needs at least one key, and none twice")
        seeds = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.uint32)
        buckets = (keys % len(seeds)).astype(np.int64)
        bucket_sizes = np.bincount(buckets)
        keys_by_bucket = keys[np.argsort(buckets)]
        offsets = lengths_to_offsets(bucket_sizes)
        is_free = np.ones(len(keys), bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes)
        ]:
            seeds[bucket], slots = _find_bucket_seed(
                keys_by_bucket[offsets[bucket] : offsets[bucket + 1]], is_free
            )
            is_free[slots] = False
        return PerfectHash(seeds, len(keys))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot index of each key."""
        return _slots(keys, self.seeds[keys % len(self.seeds)], self.size)


def _slots(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix64(keys + seeds) % size).astype(np.int64)


def _find_bucket_seed(keys: np.ndarray, is_free: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the first seed that maps the keys to distinct free slots, along with those slots."""
    for first_seed in count(step=_SEEDS_PER_ATTEMPT):
        seeds = np.arange(first_seed, first_seed + _SEEDS_PER_ATTEMPT, dtype=np.uint32)
        slots = _slots(keys, seeds[:, None], len(is_free))
        for row in np.flatnonzero(is_free[slots].all(axis=1)):
            if len(set(slots[row].tolist())) == len(keys):
                return first_seed + row, slots[row]
