"""Pack tokenized documents into fixed-capacity sequences using best-two-fit bin packing.

Best-two-fit (Friesen and Langston, 1991) fills one sequence at a time with the longest chunks that
fit, then swaps the shortest chunk for the two unpacked chunks that best fill the remaining space.

The algorithm depends only on chunk lengths, so it runs on the corpus's length histogram, which has
at most `capacity` rows, and produces packing patterns with repeat counts. Each chunk is then
assigned a position based on its rank among chunks of the same length. The result is equivalent to
a single global pass, regardless of corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, concat, expr, lit

from strayhit.llm.columns import pack_row_struct, row_hash
from strayhit.llm.running import with_prefix_sum
from strayhit.llm.tokenizing import tokenize
from strayhit.llm.tokens import TOKEN_ID_DTYPE
from strayhit.operators.frames import aggregate, count_by
from strayhit.storage import checkpoint

DEFAULT_SEQUENCE_LENGTH = 2048
_PLACEMENT_FIELDS = (
    "size",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks if it exceeds `capacity`.

    Returns the id, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and binary-encoded `token_ids`. Only the first chunk can be shorter than `capacity`. A
    null or empty text produces one chunk containing `end_id`. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    eos_token = lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes())
    tokens_df = tokenize(docs, tokenizer_path, text_col, keep=[id_col]).toDF(
        "id", "ids"
    )
    n_tokens_expr = f"(length(ids) div {bytes_per_token})"
    chunk_ends_expr = (
        f"sequence(({n_tokens_expr} - 1) % {capacity} + 1, {n_tokens_expr}, {capacity})"
    )
    return (
        tokens_df.withColumn("ids", concat("ids", eos_token))
        .selectExpr("*", f"posexplode({chunk_ends_expr}) AS (piece, stop)")
        .selectExpr("*", f"greatest(stop - {capacity}, 0) AS start")
        .selectExpr(
            "id",
            "piece",
            "start",
            "stop - start AS length",
            f"substring(ids, start * {bytes_per_token} + 1, (stop - start) * {bytes_per_token}) AS token_ids",
        )
        .withColumnRenamed("id", id_col)
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a `sequence_id` (consecutive from 0) and an `offset` in that sequence.

    `chunks` must have a `length` column with values from 1 to `capacity`. Other columns are
    preserved, except that existing `sequence_id` and `offset` columns are overwritten. Chunks of
    equal length are placed in a deterministic order, duplicate rows are placed separately, and
    empty input produces empty output. Sequences are ordered by their longest chunk, so shuffle them
    before training.
    """
    row_struct = pack_row_struct(chunks, ["sequence_id", "offset"])
    checkpointed_df = checkpoint(
        chunks.select("length", row_hash(chunks).alias("draw"), row_struct)
    )
    valid_length_expr = f"if(length BETWEEN 1 AND {capacity}, length, NULL) AS length"
    histogram = dict(count_by(checkpointed_df, [valid_length_expr]).collect())
    if None in histogram:
        raise ValueError(f"every length must be between 1 and {capacity}")

    # Safe to broadcast: the bound on placement rows depends only on capacity; see `plan_sequences`.
    schema = pa.schema((name, pa.int64()) for name in _PLACEMENT_FIELDS)
    placement_rows = [
        dict(zip(_PLACEMENT_FIELDS, placement))
        for placement in _plan_placements(histogram, capacity)
    ]
    placements_df = chunks.sparkSession.createDataFrame(
        pa.Table.from_pylist(placement_rows, schema)
    )
    ranked_df = with_prefix_sum(
        checkpointed_df, sum(histogram.values()), ["length"], "1", ["draw"]
    )
    join_condition = expr(
        "length = size AND before >= first_rank AND before < end_rank"
    )
    return ranked_df.join(broadcast(placements_df), join_condition).selectExpr(
        "row.*",
        "first_sequence + (before - first_rank) div per_sequence AS sequence_id",
        "first_offset + (before - first_rank) % per_sequence * size AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id`, with `token_ids` and `offsets`."""
    sorted_chunks_expr = "sort_array(collect_list(struct(offset, token_ids))) AS parts"
    return aggregate(packed, ["sequence_id"], sorted_chunks_expr).selectExpr(
        "sequence_id",
        "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "parts.offset AS offsets",
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (the chunk lengths in one sequence) and its repeat count.

    A pattern repeats until one of its lengths is nearly exhausted, with fewer chunks remaining than
    a sequence holds. The number of patterns is therefore bounded by capacity, not by chunk counts.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern, free_space, available = Counter(), capacity, remaining.copy()
        while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
            length = int(candidate_lengths[-1])
            pattern[length] = min(int(available[length]), free_space // length)
            available[length] -= pattern[length]
            free_space -= length * pattern[length]

        shortest, swapped_out = min(pattern), Counter()
        pair = _find_best_fit_pair(available, shortest + free_space)
        if sum(pair) > shortest:
            swapped_out[shortest] = 1
            pattern = pattern - swapped_out + Counter(pair)

        repeats = int(
            min(
                (remaining[length] - swapped_out[length]) // n
                for length, n in pattern.items()
            )
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _find_best_fit_pair(counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two chunk lengths that best fill `free_space`, or an empty tuple if no pair fits.

    Ties favor the most balanced pair, which saves very short chunks for later sequences.
    """
    lengths = np.flatnonzero(counts[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    pair_sums = np.where(
        (longer > shorter) | (counts[shorter] > 1), shorter + longer, 0
    )
    if not pair_sums.any():
        return ()
    return int(shorter[pair_sums.argmax()]), int(longer[pair_sums.argmax()])


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_PLACEMENT_FIELDS` rows that map rank ranges of each chunk length to sequences."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + n * repeats, n, sequence_id, offset
            next_rank[length] += n * repeats
            offset += n * length
        sequence_id += repeats
