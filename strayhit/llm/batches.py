"""Helpers for running vectorized Python over text columns in chunks of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from strayhit.llm.columns import column, exclude_columns
from strayhit.llm.memory import release_memory

CHUNK_BYTES = 2 * 2**20


def map_texts(
    df: DataFrame,
    text_cols: Sequence[Column],
    func: Callable[..., Sequence[pa.Array]],
    result_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` to `text_cols` and return the `keep` columns plus the `result_ddl` fields.

    `text_cols` must be non-null string or binary columns. `func` receives one Arrow array per
    column and returns one per result field. A result field replaces a `keep` column of the same
    name. No shuffle is required.
    """
    result_schema = StructType.fromDDL(result_ddl)
    keep = exclude_columns(keep, result_schema.names)
    n_text_cols = len(text_cols)
    input_df = df.select(*text_cols, *map(column, keep))
    input_df = input_df.toDF(*(f"_{i}" for i in range(n_text_cols + len(keep))))
    output_schema = StructType([*input_df.schema[n_text_cols:], *result_schema])
    output_names = output_schema.names

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, n_text_cols):
                results = func(*chunk.columns[:n_text_cols])
                yield pa.RecordBatch.from_arrays(
                    [*chunk.columns[n_text_cols:], *results], output_names
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from process_chunks(batches)
        release_memory()

    return input_df.mapInArrow(process_partition, output_schema).toDF(
        *keep, *result_schema.names
    )


def _split_batch(batch: pa.RecordBatch, n_text_cols: int) -> Iterator[pa.RecordBatch]:
    row_bytes = sum(
        pc.binary_length(texts).to_numpy() for texts in batch.columns[:n_text_cols]
    )
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(row_bytes)[:-1] // CHUNK_BYTES, prepend=-1)
    )
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `items` into binary values at `offsets`, which are measured in items, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_binary_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary `parts` between each pair of consecutive `offsets`."""
    data, part_offsets = get_data_and_offsets(parts)
    return to_binary_array(data, part_offsets[offsets])
