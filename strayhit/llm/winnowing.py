"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of `gram` code points gets a rolling hash. The minimum of every `window` consecutive
hashes is stored with its position, with ties going to the rightmost. Selection depends only on the
window's content, so two texts with a common substring of `gram + window - 1` code points always
share an entry, whose positions locate the match. Matches shorter than `gram` are ignored.

A fingerprint is a single binary value of `ENTRY_DTYPE` records, ordered by position.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lit,
    regexp_extract_all,
    struct,
    substr,
    transform,
)

from strayhit.llm.batches import map_texts
from strayhit.llm.columns import column, clean_text_column
from strayhit.llm.hashing import RollingHash

ENTRY_DTYPE = np.dtype([("hash", ">u8"), ("position", ">u4")])

_WINDOWS_PER_STEP = 2**16
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Winnowing:
    """Winnowing fingerprinter. The defaults detect every shared passage of 64+ code points."""

    gram: int = 20
    window: int = 45

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be positive")

    def entries(self, text: str) -> np.ndarray:
        """Return the fingerprint of `text`, shrinking the n-gram and window to fit short texts."""
        if not text:
            return np.empty(0, ENTRY_DTYPE)
        gram = min(self.gram, len(text))
        window = min(self.window, len(text) - gram + 1)
        overlap = gram + window - 2
        chunks, last_position = [], -1
        for start in range(0, len(text) - overlap, _WINDOWS_PER_STEP):
            encoded = text[start : start + _WINDOWS_PER_STEP + overlap].encode(
                "utf-32-le"
            )
            hashes = RollingHash(
                np.frombuffer(encoded, "<u4") + np.uint64(1)
            ).everywhere(gram)
            min_indices = rightmost_minima(hashes, window)
            min_indices = min_indices[min_indices + start > last_position]
            chunk = np.empty(len(min_indices), ENTRY_DTYPE)
            chunk["hash"], chunk["position"] = hashes[min_indices], min_indices + start
            chunks.append(chunk.tobytes())
            last_position = (
                min_indices[-1] + start if len(min_indices) else last_position
            )
        return np.frombuffer(b"".join(chunks), ENTRY_DTYPE)


def rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of each window's rightmost minimum, by the upper 32 bits."""
    # Pack the inverted index into the lower bits so that taking the minimum also breaks ties.
    minima = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    distinct = np.concatenate([minima[:1], minima[1:][minima[1:] != minima[:-1]]])
    return (~distinct & _LOW_32_BITS_MASK).astype(np.int64)


def fingerprint_texts(
    docs: DataFrame,
    text_col: str = "text",
    compare_with: Sequence[str] = (),
    winnowing: Winnowing = Winnowing(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the `fingerprint` of each row's full text.

    Each text column NAME in `compare_with` adds `NAME_fingerprint` and `NAME_likeness`, the Jaccard
    similarity between its hashes and those of `text_col`.

    Null or empty text has an empty fingerprint, and two empty fingerprints have similarity 1. Long
    texts are hashed in chunks. Rows are processed independently, so duplicates and nulls are
    allowed, and empty input produces empty output. Output columns overwrite `keep` columns of the
    same name.
    """

    def fingerprint_batch(*columns: pa.Array) -> list[pa.Array]:
        base_texts, *comparison_columns = (texts.to_pylist() for texts in columns)
        fingerprints = {
            text: winnowing.entries(text)
            for text in set(base_texts).union(*comparison_columns)
        }
        hashes = {
            text: set(entries["hash"].tolist())
            for text, entries in fingerprints.items()
        }

        def pack_fingerprints(texts: list[str]) -> pa.Array:
            return pa.array(
                [fingerprints[text].tobytes() for text in texts], pa.binary()
            )

        results = [pack_fingerprints(base_texts)]
        for texts in comparison_columns:
            similarities = [
                _jaccard(hashes[a], hashes[b]) for a, b in zip(base_texts, texts)
            ]
            results += [pack_fingerprints(texts), pa.array(similarities, pa.float64())]
        return results

    fields = ["fingerprint BINARY"]
    fields += [
        f"`{name}_fingerprint` BINARY, `{name}_likeness` DOUBLE"
        for name in compare_with
    ]
    text_columns = [clean_text_column(name) for name in (text_col, *compare_with)]
    return map_texts(docs, text_columns, fingerprint_batch, ", ".join(fields), keep)


def fingerprint_entries(name: str = "fingerprint") -> Column:
    """Unpack a fingerprint into an array of `hash` (hex) and `position` to explode and join on."""
    n_hash_digits = 2 * ENTRY_DTYPE["hash"].itemsize
    records = regexp_extract_all(
        F.hex(column(name)), lit(f".{{{2 * ENTRY_DTYPE.itemsize}}}"), 0
    )
    return transform(
        records,
        lambda record: struct(
            F.left(record, lit(n_hash_digits)).alias("hash"),
            conv(substr(record, lit(n_hash_digits + 1)), 16, 10)
            .cast("long")
            .alias("position"),
        ),
    )


def _jaccard(left: set[int], right: set[int]) -> float:
    n_shared = len(left & right)
    return n_shared / (len(left) + len(right) - n_shared) if left or right else 1.0
