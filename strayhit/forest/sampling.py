"""Per-tree uniform sampling without replacement from a count table."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from strayhit.forest.settings import DEFAULT_FOREST, ForestSettings
from strayhit.functions.sql_text import over_clause
from strayhit.operators.frames import aggregate, count_by
from strayhit.operators.joins import lookup_join
from strayhit.operators.ordering import with_running_count
from strayhit.storage import Measured, checkpoint_with_metrics

TREES_PER_BLOCK = 25

_DRAWS_SCHEMA = "block INT, tree_ids ARRAY<INT>, ordinals ARRAY<BIGINT>"
# Keeps the sampling RNG stream independent of the one used to build trees.
_SAMPLING_RNG_STREAM = 2
# A row's random key (the `ticket` column) is its hashed id scaled to [0, 1). Oversampling by
# `_SPARE_TICKETS` makes a retry very unlikely.
_RANDOM_KEY_RANGE = 2**52
_SPARE_TICKETS = 16


def sample_vectors(
    counts: Measured,
    features: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST,
    keys: Sequence[str] = (),
    seed_offset: str = "0",
) -> DataFrame:
    """Return one row per group of `keys`, `block` of trees, and vector sampled by that block.

    Sorting a group's rows by their features assigns each vector a range of positions. Each tree
    samples distinct positions, which any task can reproduce from just the seed and the group size.
    Each vector lists the draws in its range: `tree_ids` holds the trees that sampled it, and
    `ordinals` which of its `n` rows they sampled. `seed_offset` is a SQL expression over `keys`
    that is added to the seed.
    """
    if "n" in features:
        raise ValueError("no feature can be named n, which holds the counts")
    ranges_df = with_running_count(counts, keys, features).selectExpr(
        *keys,
        *features,
        f"{settings.seed}L + {seed_offset} AS seed",
        "n",
        "n_before",
        "n_total",
    )
    passthrough_cols = [*keys, *features, "seed"]
    schema = StructType(
        [
            *(ranges_df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(_DRAWS_SCHEMA),
        ]
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = np.asarray(batch["seed"])
            totals = np.asarray(batch["n_total"])
            for seed, total in sorted(
                set(zip(seeds.tolist(), totals.tolist(), strict=True))
            ):
                vectors = batch.filter((seeds == seed) & (totals == total))
                for block_id in range(math.ceil(settings.trees / TREES_PER_BLOCK)):
                    draws = _sample_block_positions(settings, seed, total, block_id)
                    yield _select_sampled_vectors(vectors, block_id, *draws).select(
                        schema.names
                    )

    return ranges_df.mapInArrow(sample_partition, schema)


def _sample_block_positions(
    settings: ForestSettings, seed: int, total: int, block_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions sampled by a block of trees, ascending, and the tree id of each."""
    rng = np.random.default_rng([seed, _SAMPLING_RNG_STREAM, block_id])
    tree_ids = np.arange(settings.trees, dtype=np.int32)[block_id * TREES_PER_BLOCK :][
        :TREES_PER_BLOCK
    ]
    sample_size = min(settings.sample_size, total)
    positions = np.concatenate(
        [rng.choice(total, sample_size, replace=False) for _ in tree_ids]
    )
    order = np.argsort(positions, kind="stable")
    return positions[order], tree_ids[order // sample_size]


def _select_sampled_vectors(
    vectors: pa.RecordBatch, block_id: int, positions: np.ndarray, tree_ids: np.ndarray
) -> pa.RecordBatch:
    """Filter to vectors whose range contains a sampled position, and append the matching draws."""
    range_starts = np.asarray(vectors["n_before"])
    first_draw = np.searchsorted(positions, range_starts)
    draw_counts = (
        np.searchsorted(positions, range_starts + np.asarray(vectors["n"])) - first_draw
    )
    offsets = np.concatenate([[0], draw_counts.cumsum()]).astype(np.int32)
    draw_indices = np.arange(offsets[-1]) + np.repeat(
        first_draw - offsets[:-1], draw_counts
    )
    ordinals = positions[draw_indices] - np.repeat(range_starts, draw_counts)
    return (
        vectors.append_column(
            "block", pa.array(np.full(len(vectors), block_id, np.int32))
        )
        .append_column(
            "tree_ids", pa.ListArray.from_arrays(offsets, tree_ids[draw_indices])
        )
        .append_column("ordinals", pa.ListArray.from_arrays(offsets, ordinals))
        .filter(draw_counts > 0)
    )


def sample_rows(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Map `sample_vectors` draws to source rows: one `tree_id`, `id_col` and features per draw.

    Rows with equal features are interchangeable to a tree, so the k distinct rows sampled for a
    vector are defined as those with the k lowest hashed ids. `id_col` must be unique. `df` is
    scanned more than once, so materialize it first.
    """
    counts = checkpoint_with_metrics(count_by(df, features))
    draws = checkpoint_with_metrics(
        sample_vectors(counts, features, settings)
        .selectExpr(
            *features, "inline(arrays_zip(tree_ids, ordinals)) AS (tree_id, ordinal)"
        )
        .selectExpr(
            "tree_id",
            *features,
            f"dense_rank() {over_clause(features, ['ordinal'])} AS place",
        )
    )
    target_counts = aggregate(draws.frame, features, "max(place) AS k")
    target_counts = checkpoint_with_metrics(
        lookup_join(target_counts, counts, features), "coalesce(sum(k), 0) AS total"
    )

    random_key_expr = f"pmod(xxhash64({settings.seed}L, {id_col}), {_RANDOM_KEY_RANGE}) / {_RANDOM_KEY_RANGE} AS ticket"
    candidates_df = lookup_join(
        df.selectExpr(id_col, *features, random_key_expr), target_counts, features
    )
    # Shuffle only the rows with the lowest random keys. If any vector gets fewer than k rows, retry
    # with a higher threshold.
    oversample_factor = 2
    while True:
        selected = checkpoint_with_metrics(
            candidates_df.where(
                f"ticket * n < {oversample_factor}D * (k + {_SPARE_TICKETS})"
            )
            .selectExpr(
                "*",
                f"row_number() {over_clause(features, ['ticket', id_col])} AS place",
            )
            .where("place <= k")
        )
        if selected.n_rows == target_counts.metrics["total"]:
            sampled_df = lookup_join(draws.frame, selected, [*features, "place"])
            return sampled_df.select("tree_id", id_col, *features)
        oversample_factor *= 4
