"""Exact substring deduplication across a corpus, using difference-cover anchors.

A difference cover modulo `period` is a set of residues whose differences produce every residue.
For any two positions, some common offset of less than `period` words moves both to cover positions
(Burkhardt and Kärkkäinen, 2003). An *anchor* is the `window - period + 1` words at a cover
position, so two identical windows always contain an identical anchor at the same offset.

1. Hash and count only the anchors across the corpus: 5 of every 21 positions by default.
2. Expand each duplicate anchor to the full windows containing it, and count those windows.
   Occurrences are never compared pairwise, so cost stays linear even with a million copies.
3. Remove the words covered by duplicate windows.
"""

from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from strayhit.llm.batches import to_binary_array, map_texts, lengths_to_offsets
from strayhit.llm.blocks import Blocks, KeyHashes, GlobalCounts, find_hot_keys
from strayhit.llm.columns import rewrite_text, row_hash
from strayhit.llm.hashing import RollingHash
from strayhit.llm.words import Words, concatenated_ranges
from strayhit.operators.joins import lookup_join
from strayhit.storage import checkpoint_with_metrics

_COUNTS_SCHEMA = "n_words LONG, n_removed LONG"
_MAX_SEARCH_PERIOD = 32


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, period: int = 21, text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    All occurrences are removed, including the first and repeats within one document. Duplicates
    are detected on the original input, and words are compared without normalization. Whitespace
    following a removed passage is removed too; all other bytes are preserved. `period` affects
    only performance.

    Returns every input row with its columns, the deduplicated text, `n_words` (before removal) and
    `n_removed`. The counts overwrite existing columns of the same names. Null text stays null and,
    like empty text, has zero words. Texts may be any length. Ids may be null or duplicated: each
    row is a separate document, so duplicate rows count as repeats of each other and may make up
    any fraction of the table. Empty input produces empty output.
    """
    finder = _RepeatFinder(window, period)

    def deduplicate(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("row", row_hash(df))
        sizes = hashed_df.selectExpr("row", "octet_length(text) AS size")
        sizes = checkpoint_with_metrics(sizes, "coalesce(sum(size), 0) AS size")
        size_stats = sizes.n_rows, sizes.metrics["size"]
        hot_keys = find_hot_keys(sizes.frame, ["row"])
        if not hot_keys.n_rows:
            return finder.search(Blocks.deal(df, *size_stats))

        # Every window of a duplicate row is a duplicate. Keep one copy for other rows to match.
        hot_df = lookup_join(
            hashed_df, hot_keys, ["row"], "left_semi", sizes.frame
        ).drop("row")
        non_hot_df = lookup_join(hashed_df, hot_keys, ["row"], "left_anti", sizes.frame)
        search_df = non_hot_df.unionByName(
            hot_df.select("text").distinct(), allowMissingColumns=True
        )
        deduped_df = (
            finder.search(Blocks.deal(search_df, *size_stats))
            .where("row IS NOT NULL")
            .drop("row")
        )
        schema = f"text STRING, {_COUNTS_SCHEMA}"
        deduped_hot_df = map_texts(
            hot_df, [hot_df["text"]], finder.cut_whole, schema, df.columns
        )
        return deduped_df.unionByName(deduped_hot_df)

    return rewrite_text(docs, text_col, deduplicate, ["n_words", "n_removed"])


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a set of residues whose differences produce every residue modulo `period`.

    Short periods use exhaustive search for a minimum cover. Longer periods use a construction of
    size about 2√period.
    """
    if period > _MAX_SEARCH_PERIOD:
        step = isqrt(period)
        return tuple(sorted({*range(step), *range(0, period, step)}))
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


class _RepeatFinder:
    """Runs the three deduplication steps per block. Positions are word indices within a block."""

    def __init__(self, window: int, period: int):
        if not 1 <= period <= window:
            raise ValueError("period must be between 1 and window")
        self.window, self.period = window, period
        self.in_cover = np.isin(np.arange(period), difference_cover(period))

    def search(self, blocks: Blocks) -> DataFrame:
        # An anchor hash collision only adds candidates, so a shorter key is safe.
        anchor_counts = blocks.count(self.anchor_keys, check_bytes=5)
        window_counts = blocks.count(
            self.window_keys, check_bytes=8, given=[anchor_counts]
        )
        schema = StructType(
            [*blocks.rows.drop("block").schema, *StructType.fromDDL(_COUNTS_SCHEMA)]
        )
        return blocks.apply(self.cut, schema, given=[anchor_counts, window_counts])

    def anchor_keys(self, texts: pa.Array) -> KeyHashes:
        _, hashes = self._anchors(Words.of(texts))
        return KeyHashes(hashes, hashes)

    def window_keys(self, texts: pa.Array, anchor_counts: GlobalCounts) -> KeyHashes:
        words = Words.of(texts)
        starts = self._extend(words, anchor_counts)
        return KeyHashes(
            *(
                RollingHash(words.hashes, seed).at(starts, self.window)
                for seed in (0, 1)
            )
        )

    def cut(
        self, block: pa.Table, anchor_counts: GlobalCounts, window_counts: GlobalCounts
    ) -> pa.Table:
        words = Words.of(block["text"].combine_chunks())
        starts = self._extend(words, anchor_counts)
        duplicate_starts = starts[
            window_counts.of(RollingHash(words.hashes).at(starts, self.window)) > 1
        ]
        removed_indices = _union_ranges(
            duplicate_starts, duplicate_starts + self.window
        )
        return (
            block.set_column(
                block.column_names.index("text"),
                "text",
                _remove_words(words, removed_indices),
            )
            .drop_columns("block")
            .append_column("n_words", pa.array(words.counts))
            .append_column(
                "n_removed",
                pa.array(np.diff(np.searchsorted(removed_indices, words.bounds))),
            )
        )

    def cut_whole(self, texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts)
        n_removed = np.where(words.counts >= self.window, words.counts, 0)
        remaining_texts = _remove_words(
            words, concatenated_ranges(words.bounds[:-1], n_removed)
        )
        return [remaining_texts, pa.array(words.counts), pa.array(n_removed)]

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        anchor_length = self.window - self.period + 1
        n_positions = np.maximum(words.counts - anchor_length + 1, 0)
        local_positions = concatenated_ranges(np.zeros_like(n_positions), n_positions)
        starts = local_positions + np.repeat(words.bounds[:-1], n_positions)
        starts = starts[self.in_cover[local_positions % self.period]]
        return starts, RollingHash(words.hashes).at(starts, anchor_length)

    def _extend(self, words: Words, anchor_counts: GlobalCounts) -> np.ndarray:
        """Return the start positions of windows that contain a duplicate anchor."""
        starts, hashes = self._anchors(words)
        duplicate_starts = starts[anchor_counts.of(hashes) > 1]
        text_indices = np.searchsorted(words.bounds, duplicate_starts, side="right") - 1
        first = np.maximum(
            duplicate_starts - self.period + 1, words.bounds[text_indices]
        )
        last = np.minimum(
            duplicate_starts, words.bounds[text_indices + 1] - self.window
        )
        return _union_ranges(first[first <= last], last[first <= last] + 1)


def _union_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return all positions covered by the half-open ranges. Both inputs must be ascending."""
    starts = np.maximum(starts, np.concatenate([[0], ends])[:-1])
    return concatenated_ranges(starts, ends - starts)


def _remove_words(words: Words, removed_indices: np.ndarray) -> pa.Array:
    """Return the texts without the words at `removed_indices` and their trailing whitespace."""
    text_ends = words.text_offsets[
        np.searchsorted(words.bounds, removed_indices, side="right")
    ]
    starts = words.starts[removed_indices]
    lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[removed_indices + 1], text_ends
        )
        - starts
    )
    remaining_data = np.delete(words.data, concatenated_ranges(starts, lengths))
    offset_shifts = lengths_to_offsets(lengths)[
        np.searchsorted(removed_indices, words.bounds)
    ]
    return to_binary_array(remaining_data, words.text_offsets - offset_shifts).view(
        pa.string()
    )
