"""Vectorized splitting of a batch of texts on ASCII whitespace, with words held in flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strayhit.llm.batches import get_data_and_offsets, lengths_to_offsets
from strayhit.llm.hashing import hash_spans


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` has words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Split texts into words. The array must not contain nulls."""
        data, offsets = get_data_and_offsets(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        bounds = np.searchsorted(starts, offsets)
        return Words(
            data, offsets, starts, ends, bounds, hash_spans(data, starts, ends)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
