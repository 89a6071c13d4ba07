"""Improved consistent weighted sampling (Ioffe, 2010) and weighted Jaccard similarity helpers."""

from functools import cached_property

import numpy as np

from strayhit.llm.hashing import mix64

_TABLE_BITS = 12
_KEY_BATCH_SIZE = 1024


class WeightedMinHashSampler:
    """Draws samples whose collision probability is the weighted Jaccard similarity of two sets.

    The algorithm needs random variables r, c ~ Gamma(2, 1) and β ~ Uniform(0, 1) for each key and
    sample. They come from tabulation hashing: five bit fields of the key index five random tables,
    and each Gamma variable is the sum of two exponential variables.
    """

    def __init__(self, n_samples: int, seed: int):
        self.n_samples, self.seed = n_samples, seed

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        rng = np.random.default_rng(self.seed)
        shape = (1 << _TABLE_BITS, self.n_samples)
        exponentials = [rng.standard_exponential(shape, np.float32) for _ in range(4)]
        return [*exponentials, rng.random(shape, np.float32)]

    def sample(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sample's key and level, given 64-bit keys and positive weights."""
        sample_indices = np.arange(self.n_samples)
        min_log_a = np.full(self.n_samples, np.inf, np.float32)
        samples = np.zeros(self.n_samples, np.uint64)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            batch = slice(start, start + _KEY_BATCH_SIZE)
            r1, r2, c1, c2, beta = (
                table[(keys[batch] >> i * _TABLE_BITS) % len(table)]
                for i, table in enumerate(self._tables)
            )
            r = r1 + r2
            level = np.floor(np.log(weights[batch, None], dtype=np.float32) / r + beta)
            log_a = np.log(c1 + c2) - r * (level - beta + 1)
            min_indices = log_a.argmin(axis=0)
            candidates = keys[batch][min_indices] + level[
                min_indices, sample_indices
            ].astype(np.int64).view(np.uint64)
            samples = np.where(
                log_a[min_indices, sample_indices] < min_log_a, candidates, samples
            )
            min_log_a = np.minimum(min_log_a, log_a[min_indices, sample_indices])
        return mix64(samples)


def band_hashes(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit hash per LSH band, salted by position to keep bands distinct."""
    salted_hashes = mix64(samples + np.arange(len(samples), dtype=np.uint64))
    return salted_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def intersection_weight(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each shared key. Both key arrays must be sorted and non-empty."""
    other_indices = np.searchsorted(other_keys, keys).clip(max=len(other_keys) - 1)
    min_weights = np.minimum(weights, other_weights[other_indices])
    return float(min_weights[other_keys[other_indices] == keys].sum(dtype=np.float64))
