"""Distributed prefix sums (running totals) within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strayhit.functions.sql_text import over_preceding_rows
from strayhit.operators.frames import aggregate, with_columns

_ROWS_PER_SLICE = 200_000
_MIN_SLICES = 256


def with_prefix_sum(
    df: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    value: str,
    id_cols: Sequence[str],
    rank: str = "0",
) -> DataFrame:
    """Add `before`, the sum of `value` over the preceding rows with the same non-null `keys`.

    Rows are ordered by `rank`, a small integer, and then in a deterministic pseudorandom order
    derived from `id_cols`. Each group is hash-partitioned into slices of bounded size. Only the
    slice totals are combined in a single task, so one group may contain all `n_rows`. `df` is read
    twice, so pass a materialized DataFrame.
    """
    n_slices = max(_MIN_SLICES, n_rows // _ROWS_PER_SLICE)
    hash_bucket = f"pmod(xxhash64('slice', {', '.join(id_cols)}), {n_slices})"
    sliced = with_columns(df, _slice=f"({rank}) * {n_slices}L + {hash_bucket}")
    slice_keys = [*keys, "_slice"]
    slice_offsets = aggregate(sliced, slice_keys, f"sum({value}) AS _total").selectExpr(
        *slice_keys,
        f"coalesce(sum(_total) {over_preceding_rows(keys, ['_slice'])}, 0) AS _start",
    )
    slice_prefix_sum = (
        f"coalesce(sum({value}) {over_preceding_rows(slice_keys, id_cols)}, 0)"
    )
    return (
        with_columns(sliced, _within=slice_prefix_sum)
        .join(slice_offsets, slice_keys)
        .selectExpr(*df.columns, "_start + _within AS before")
    )
