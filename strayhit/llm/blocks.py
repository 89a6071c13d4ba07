"""Count hashed n-grams across the corpus and return the counts to the documents containing them.

Aggregating one row per n-gram and joining back would shuffle several times the text size and skew
every occurrence of a common phrase into one task. Instead, documents are partitioned into blocks
of a few megabytes. Each block sends its *distinct* keys and their local counts to hash buckets,
packed into one request row per bucket. Each bucket sums the counts and responds to every request
with the global counts, in the same key order.

With more than `MAX_FAN_OUT` blocks, each row would carry too few keys and a common phrase would
again skew its bucket. Counts are then aggregated over several levels, and the results propagate
back along the same path; two levels handle a quarter of a petabyte. At any scale, a group in a
task has at most `MAX_FAN_OUT` rows and about as many keys as one block.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from strayhit.llm.batches import to_binary_array, get_data_and_offsets
from strayhit.llm.columns import row_hash
from strayhit.llm.hashing import mix64
from strayhit.llm.memory import call_and_release
from strayhit.operators.frames import aggregate, get_shuffle_partitions
from strayhit.storage import Measured, checkpoint_with_metrics

BLOCK_BYTES = 4 * 2**20
MIN_BLOCKS = 16
MAX_FAN_OUT = 8_192

_BYTES_PER_ROW = 64
_COUNT_DTYPE = np.dtype(np.uint32)
_RESPONSE_SCHEMA = "bucket INT, sender INT, counts BINARY"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, checks BINARY, routes BINARY"


class KeyHashes(NamedTuple):
    """Two 64-bit hashes for each key occurrence.

    `route` identifies a key within a block, and its high bits select the bucket. The low bytes of
    `check` identify the key within that bucket. Bucket size is bounded, so a key's collision
    probability does not grow with the corpus.
    """

    route: np.ndarray
    check: np.ndarray


@dataclass(frozen=True)
class GlobalCounts:
    """Corpus-wide counts of one sender's distinct keys. Counts saturate at 2^32 - 1."""

    answers: pa.Table

    def of(self, route: np.ndarray) -> np.ndarray:
        """Look up each occurrence's count. `route` must hold the occurrences that were sent."""
        counts = _unpack_binary_column(
            self.answers.sort_by("bucket"), "counts", _COUNT_DTYPE
        )
        return counts[np.unique(route, return_inverse=True)[1]]


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into blocks. All steps of a query plan reuse the same shuffle."""

    rows: DataFrame
    n_blocks: int

    @staticmethod
    def deal(docs: DataFrame, n_rows: int, text_bytes: int) -> "Blocks":
        """Hash-partition rows on all columns, so duplicates of a `text` spread across blocks.

        Identical rows land in the same block, so filter out those from `find_hot_keys` first.
        """
        n_blocks = max(
            MIN_BLOCKS, (text_bytes + _BYTES_PER_ROW * n_rows) // BLOCK_BYTES + 1
        )
        block_id = pmod(row_hash(docs), n_blocks).cast("int")
        return Blocks(docs.withColumn("block", block_id), n_blocks)

    def count(
        self,
        extract_keys: Callable[..., KeyHashes],
        check_bytes: int,
        given: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Count the keys from `extract_keys(texts, *global_counts)` over all blocks; see `apply`.

        With `check_bytes` set to 5, about one key in a million collides with another and shares
        its count. With 8, about one in 10^13 does.
        """
        n_levels = math.ceil(math.log(self.n_blocks, MAX_FAN_OUT))
        level = _ShuffleLevel(
            0, n_levels, math.ceil(self.n_blocks ** (1 / n_levels)), check_bytes
        )

        def build_requests(block: pa.Table, *global_counts: GlobalCounts) -> pa.Table:
            keys = extract_keys(block["text"].combine_chunks(), *global_counts)
            return level.requests(
                block["block"][0].as_py(), keys, np.ones(len(keys.route), _COUNT_DTYPE)
            )

        return level.answers(self.apply(build_requests, _REQUEST_SCHEMA, given))

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str | StructType,
        given: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Call `func(block, *global_counts)` per block, with one `GlobalCounts` per `given` count."""
        blocks = _group_round_robin(self.rows, "block")
        n_steps = len(given)
        if not given:
            return blocks.applyInArrow(
                lambda block: call_and_release(func, block), schema
            )

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            by_step = (
                responses.filter(pc.equal(responses["step"], step))
                for step in range(n_steps)
            )
            return call_and_release(func, block, *map(GlobalCounts, by_step))

        step_dfs = (
            responses.withColumn("step", lit(step))
            for step, responses in enumerate(given)
        )
        responses_by_block = _group_round_robin(
            reduce(DataFrame.union, step_dfs), "sender"
        )
        return blocks.cogroup(responses_by_block).applyInArrow(process_block, schema)


def find_hot_keys(sizes_df: DataFrame, keys: Sequence[str]) -> Measured:
    """Return the `keys` whose duplicate rows alone would exceed the block size.

    `sizes_df` must contain each row's key columns and the `size` of its text.
    """
    key_stats = aggregate(
        sizes_df, keys, "count(*) AS n", f"sum(size + {_BYTES_PER_ROW}L) AS size"
    )
    return checkpoint_with_metrics(
        key_stats.where(f"n > 1 AND size > {BLOCK_BYTES}").select(*keys)
    )


@dataclass(frozen=True)
class _ShuffleLevel:
    """One level of buckets in the multi-level aggregation.

    Block and bucket ids have `n_levels` digits in base `fan_out`. A key's bucket id is its sender's
    id with this level's digit replaced by one derived from the key, so the bucket at the last level
    depends only on the key.
    """

    number: int
    n_levels: int
    fan_out: int
    check_bytes: int

    @property
    def is_last(self) -> bool:
        return self.number == self.n_levels - 1

    def requests(self, sender: int, keys: KeyHashes, counts: np.ndarray) -> pa.Table:
        """Build one request row per target bucket, with the sender's distinct keys and counts."""
        order = np.argsort(keys.route)
        starts = _find_run_offsets(keys.route[order])[:-1]
        routes = keys.route[order[starts]] >> 32
        checks = keys.check[order[starts]]
        digits = (routes * self.fan_out >> 32).astype(np.int64)
        offsets = _find_run_offsets(digits)
        stride = self.fan_out**self.number
        buckets = (
            sender + (digits[offsets[:-1]] - sender // stride % self.fan_out) * stride
        )
        sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
        truncated_checks = (
            checks.view(np.uint8).reshape(-1, 8)[:, : self.check_bytes].ravel()
        )
        return pa.table(
            {
                "bucket": buckets.astype(np.int32),
                "sender": np.full(len(buckets), sender, np.int32),
                "counts": to_binary_array(_clip_counts(sums), offsets),
                "checks": to_binary_array(truncated_checks, offsets * self.check_bytes),
                "routes": (
                    pa.nulls(len(buckets), pa.binary())
                    if self.is_last
                    else to_binary_array(routes.astype(np.uint32), offsets)
                ),
            }
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one response row per request row, with the global counts of its keys."""
        buckets = _group_round_robin(requests, "bucket")
        if self.is_last:
            return buckets.applyInArrow(
                lambda rows: call_and_release(self._add_up, rows), _RESPONSE_SCHEMA
            )
        next_level = _ShuffleLevel(
            self.number + 1, self.n_levels, self.fan_out, self.check_bytes
        )

        def forward_requests(rows: pa.Table) -> pa.Table:
            counts = _unpack_binary_column(rows, "counts", _COUNT_DTYPE)
            return next_level.requests(
                rows["bucket"][0].as_py(), self._rerouted(rows), counts
            )

        def relay_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            return _build_response(
                rows, GlobalCounts(responses).of(self._rerouted(rows).route)
            )

        forwarded_df = buckets.applyInArrow(
            lambda rows: call_and_release(forward_requests, rows), _REQUEST_SCHEMA
        )
        return buckets.cogroup(
            _group_round_robin(next_level.answers(forwarded_df), "sender")
        ).applyInArrow(
            lambda rows, responses: call_and_release(relay_responses, rows, responses),
            _RESPONSE_SCHEMA,
        )

    def _add_up(self, rows: pa.Table) -> pa.Table:
        key_index = np.unique(self._checks(rows), return_inverse=True)[1]
        return _build_response(
            rows,
            _clip_counts(
                np.bincount(
                    key_index, _unpack_binary_column(rows, "counts", _COUNT_DTYPE)
                )
            )[key_index],
        )

    def _rerouted(self, rows: pa.Table) -> KeyHashes:
        checks = self._checks(rows)
        return KeyHashes(
            mix64(
                mix64(checks)
                + _unpack_binary_column(rows, "routes", np.dtype(np.uint32))
            ),
            checks,
        )

    def _checks(self, rows: pa.Table) -> np.ndarray:
        truncated = _unpack_binary_column(rows, "checks", np.dtype(np.uint8)).reshape(
            -1, self.check_bytes
        )
        return (
            np.pad(truncated, [(0, 0), (0, 8 - self.check_bytes)])
            .view(np.uint64)
            .ravel()
        )


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by `id_col`. Groups are equally sized, so round-robin balances better than hashing."""
    return df.repartitionById(get_shuffle_partitions(df), id_col).groupBy(id_col)


def _build_response(requests: pa.Table, global_counts: np.ndarray) -> pa.Table:
    offsets = (
        get_data_and_offsets(requests["counts"].combine_chunks())[1]
        // _COUNT_DTYPE.itemsize
    )
    routing_cols = requests.select(["bucket", "sender"])
    return routing_cols.append_column("counts", to_binary_array(global_counts, offsets))


def _unpack_binary_column(table: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    return get_data_and_offsets(table[name].combine_chunks())[0].view(dtype)


def _clip_counts(sums: np.ndarray) -> np.ndarray:
    return sums.clip(max=np.iinfo(_COUNT_DTYPE).max).astype(_COUNT_DTYPE)


def _find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)
