"""Vectorized 64-bit hashing of byte strings and windows of values."""

import numpy as np
import xxhash

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAX_SHORT_SPAN_BYTES = 32
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(_GOLDEN_RATIO)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]`. Short spans are hashed in vectorized steps of eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_words = words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_words + lengths.astype(np.uint64) * np.uint64(_GOLDEN_RATIO))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_SHORT_SPAN_BYTES, 8):
        next_words = (
            words[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_words)
        pending = pending[lengths[pending] > offset + 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class RollingHash:
    """Polynomial rolling hash of any window of `values`, in constant time using prefix sums.

    Different seeds give independent hashes.
    """

    def __init__(self, values: np.ndarray, seed: int = 0):
        # A base congruent to 5 modulo 8 has the maximum period modulo 2^64.
        base = xxhash.xxh3_64_intdigest(b"", seed) & ~7 | 5
        powers = np.full(len(values), base, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(values) + 1, pow(base, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hash the windows of the given `length` that begin at `starts`."""
        window_sums = self._sums[starts + length] - self._sums[starts]
        return mix64(window_sums * self._inverse_powers[starts])

    def everywhere(self, length: int) -> np.ndarray:
        """Hash every sliding window of the given `length`, in order. `length` must be positive."""
        return mix64(
            (self._sums[length:] - self._sums[:-length])
            * self._inverse_powers[:-length]
        )
