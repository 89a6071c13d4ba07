"""Cluster near-duplicate documents using weighted MinHash over TF-IDF word shingles.

1. Exact duplicates are removed, so each distinct text is processed once.
2. Shingles are counted across the distinct texts and weighted by TF-IDF, so boilerplate contributes
   less to similarity than rare passages do.
3. Each text's signature of consistent weighted samples is split into LSH bands. Texts that match on
   an entire band share a bucket.
4. Two texts are connected by an edge if they share a bucket and their exact weighted Jaccard
   similarity meets the threshold. Clusters are the connected components of this graph.

Buckets are never expanded into all pairs. Members are compared with one pivot, then with more
pivots in each iteration, skipping pivots already in the same cluster. A cluster of a million near
duplicates therefore needs about a million comparisons. Texts just below the threshold are pruned
inside the join, using an upper bound on the intersection weight. The resulting clusters are the
same as those from comparing all pairs in each bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from strayhit.llm.batches import map_texts, lengths_to_offsets
from strayhit.llm.blocks import Blocks, KeyHashes, GlobalCounts, find_hot_keys
from strayhit.llm.columns import pack_row_struct, column, clean_text_column
from strayhit.llm.components import connected_components
from strayhit.llm.hashing import RollingHash
from strayhit.llm.weighted_minhash import (
    WeightedMinHashSampler,
    band_hashes,
    intersection_weight,
)
from strayhit.llm.words import Words, concatenated_ranges
from strayhit.operators.frames import aggregate, with_columns
from strayhit.operators.joins import lookup_join
from strayhit.storage import (
    Measured,
    CheckpointFunction,
    checkpoint_and_release,
    checkpoint_with_metrics,
    scratch_tables,
)

_PIVOT_GROWTH_FACTOR = 32
_ROUNDING_TOLERANCE = 1e-9
_SHINGLE_DTYPE = np.dtype([("key", "<u8"), ("weight", "<f4")])
# Weight of a text's non-unique shingles, binned by shingle hash. The sum of the per-bin minimums is
# an upper bound on the intersection weight of two texts.
_BIN_COLUMNS = [f"bin{i}" for i in range(32)]
_SKETCH_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "buckets": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        **dict.fromkeys(("total", "private", *_BIN_COLUMNS), pa.float64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for near-duplicate detection.

    A shingle is `shingle_words` consecutive lowercased words; a shorter text is a single shingle.
    Given N distinct texts, a shingle with document frequency `df` and term frequency `tf` has weight
    `(1 + ln tf) * (1 + ln(N / max(df, rare_share * N))) ** idf_power`.

    Every edit creates shingles unique to one text. `rare_share` caps their IDF, which would
    otherwise grow with corpus size and lower the similarity of the same two texts. `idf_power`
    dampens the IDF. Without it, the text shared by a large cluster of near duplicates would be
    down-weighted as boilerplate, and the cluster would go undetected.

    With 20 bands of 5 samples, a pair with similarity 0.8 shares a bucket with probability 0.9996.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 20
    band_size: int = 5
    seed: int = 42
    rare_share: float = 0.01

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError("threshold must be in (0, 1], and all sizes positive")
        if not 0 <= self.rare_share <= 1:
            raise ValueError("rare_share must be between 0 and 1")

    def weights(self, tf: np.ndarray, df: np.ndarray, n_texts: int) -> np.ndarray:
        """Compute shingle weights from term frequencies `tf` and document frequencies `df`."""
        doc_fraction = np.clip(df / n_texts, self.rare_share, 1)
        return (1 + np.log(tf)) * (1 - np.log(doc_fraction)) ** self.idf_power


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per integer id, with its `cluster_id` and a `kept` flag.

    `cluster_id` is the smallest id in the cluster, and `kept` is true for that id. Null texts are
    treated as empty, and all texts without words form one cluster. Texts are never truncated, and
    the similarity threshold is inclusive. Rows with the same id are treated as one document that
    can match on any of its texts. Rows with a null id are dropped, other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("id"),
        clean_text_column(text_col).alias("text"),
    )
    texts = texts.where("id IS NOT NULL").selectExpr(
        "*", "unhex(sha2(text, 256)) AS digest"
    )
    with scratch_tables(docs.sparkSession) as store:
        digests_df = store(
            texts.selectExpr("id", "digest", "octet_length(text) AS size")
        )
        exact_edges_df, blocks_and_count = _deduplicate_exact(texts, digests_df, store)
        sketches = _compute_sketches(*blocks_and_count, similarity)
        similarity_edges_df = _build_similarity_edges(
            sketches, similarity.threshold - _ROUNDING_TOLERANCE, store
        )
        clusters_df = connected_components(
            similarity_edges_df.union(exact_edges_df), store
        ).frame.toDF("id", "root")
        labeled_df = digests_df.select("id").distinct().join(clusters_df, "id", "left")
        result_df = with_columns(
            labeled_df, cluster_id="coalesce(root, id)", kept="root IS NULL"
        )
        return checkpoint_and_release(
            result_df.drop("root").withColumnRenamed("id", id_col)
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each near-duplicate cluster.

    Clusters come from `find_near_duplicates`, and rows are returned unchanged. If several rows have
    the smallest id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    canonical_df = find_near_duplicates(docs, similarity, id_col, text_col).where(
        "kept"
    )
    rows_df = docs.select(
        column(id_col).cast("long").alias("cluster_id"), pack_row_struct(docs)
    )
    row_number_expr = f"row_number() OVER (PARTITION BY cluster_id ORDER BY row.`{text_col}`) AS place"
    ranked_df = rows_df.join(canonical_df, "cluster_id", "left_semi").selectExpr(
        "row", row_number_expr
    )
    return ranked_df.where("place = 1").select("row.*")


def _deduplicate_exact(
    texts: DataFrame, digests_df: DataFrame, store: CheckpointFunction
) -> tuple[DataFrame, tuple[Blocks, int]]:
    """Return exact duplicate-to-original edges, plus the distinct texts as blocks and their count."""
    agg_exprs = ("min(id) AS original", "max(id) AS last", "max(size) AS size")
    total_size_expr = "coalesce(sum(size), 0) AS size"
    originals = checkpoint_with_metrics(
        aggregate(digests_df, ["digest"], *agg_exprs), total_size_expr, store=store
    )
    duplicated_digests = checkpoint_with_metrics(
        originals.frame.where("last > original").drop("last", "size"), store=store
    )
    duplicates = lookup_join(digests_df, duplicated_digests, ["digest"]).where(
        "id > original"
    )
    duplicates = checkpoint_with_metrics(
        duplicates.select("id", "original", "digest"), store=store
    )
    join_keys = ["id", "digest"]
    distinct_df = lookup_join(
        texts, duplicates, join_keys, "left_anti", hot_in=digests_df
    )
    if (hot_keys := find_hot_keys(digests_df, join_keys)).n_rows:
        deduped_hot_df = lookup_join(
            distinct_df, hot_keys, join_keys, "left_semi", hot_in=digests_df
        ).distinct()
        distinct_df = lookup_join(
            distinct_df, hot_keys, join_keys, "left_anti", hot_in=digests_df
        ).union(deduped_hot_df)
    blocks = Blocks.deal(
        distinct_df.select("id", "text"), originals.n_rows, originals.metrics["size"]
    )
    return duplicates.frame.select("id", "original"), (blocks, originals.n_rows)


def _compute_sketches(
    blocks: Blocks, n_texts: int, similarity: SimilarityConfig
) -> Measured:
    """Compute each text's LSH buckets, shared shingles, and `total`, `private` and bin weights.

    `private` is the weight of the shingles unique to the text. A text is omitted if that weight
    alone keeps it below the threshold, since it cannot match any other text.
    """
    sampler = WeightedMinHashSampler(
        similarity.bands * similarity.band_size, similarity.seed
    )

    def extract_shingle_keys(texts: pa.Array) -> KeyHashes:
        keys, _, _ = _compute_shingles(pc.unique(texts), similarity.shingle_words)
        return KeyHashes(keys, keys)

    def generate_sketch_rows(
        block: pa.Table, doc_freqs: GlobalCounts
    ) -> Iterator[tuple]:
        texts = pc.unique(block["text"])
        ids = block["id"].take(pc.index_in(texts, block["text"].combine_chunks()))
        keys, tf, offsets = _compute_shingles(texts, similarity.shingle_words)
        df = doc_freqs.of(keys)
        shingles = np.empty(len(keys), _SHINGLE_DTYPE)
        shingles["key"] = keys
        shingles["weight"] = similarity.weights(tf, df, n_texts)
        total_weights, unique_weights = (
            np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
            for weights in (shingles["weight"], shingles["weight"] * (df == 1))
        )
        for row in np.flatnonzero(
            1 - unique_weights / total_weights
            >= similarity.threshold - _ROUNDING_TOLERANCE
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            signature = sampler.sample(keys[row_slice], shingles["weight"][row_slice])
            buckets = band_hashes(signature, similarity.bands)
            shared_shingles = shingles[row_slice][df[row_slice] > 1]
            bin_indices = (shared_shingles["key"] % len(_BIN_COLUMNS)).astype(np.int64)
            bin_weights = np.bincount(
                bin_indices, shared_shingles["weight"], len(_BIN_COLUMNS)
            )
            yield ids[row].as_py(), buckets, shared_shingles.tobytes(), total_weights[
                row
            ], unique_weights[row], *bin_weights

    def sketch_block(block: pa.Table, doc_freqs: GlobalCounts) -> pa.Table:
        rows = [
            dict(zip(_SKETCH_SCHEMA.names, row))
            for row in generate_sketch_rows(block, doc_freqs)
        ]
        return pa.Table.from_pylist(rows, _SKETCH_SCHEMA)

    doc_freqs = blocks.count(extract_shingle_keys, check_bytes=5)
    sketches = blocks.apply(
        sketch_block, from_arrow_schema(_SKETCH_SCHEMA), [doc_freqs]
    )
    return checkpoint_with_metrics(sketches, store=checkpoint_and_release)


def _compute_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their counts, and per-text offsets."""
    words = Words.of(pc.utf8_lower(texts))
    n_shingles = np.maximum(words.counts - shingle_words + 1, 1)
    hashes = RollingHash(words.hashes).at(
        concatenated_ranges(words.bounds[:-1], n_shingles),
        np.repeat(np.minimum(words.counts, shingle_words), n_shingles),
    )
    bounds = pairwise(lengths_to_offsets(n_shingles))
    keys, counts = zip(
        *(np.unique(hashes[start:end], return_counts=True) for start, end in bounds)
    )
    return (
        np.concatenate(keys),
        np.concatenate(counts),
        lengths_to_offsets(list(map(len, keys))),
    )


def _build_similarity_edges(
    sketches: Measured, threshold: float, store: CheckpointFunction
) -> DataFrame:
    """Return edges with the same connected components as verifying all pairs in every bucket."""
    members_df = sketches.frame.selectExpr(
        "explode(buckets) AS bucket", "id", "total", "private", "id AS label"
    )
    clusters_df = sketches.frame.selectExpr("id AS node", "id AS root").limit(0)
    for iteration in count():
        unresolved = checkpoint_with_metrics(
            _select_unresolved_members(members_df, threshold, iteration, store),
            store=store,
        )
        if not unresolved.n_rows:
            return clusters_df
        members_df = unresolved.frame.where("NOT is_pivot").drop("is_pivot")
        pairs = _generate_candidate_pairs(unresolved, sketches, threshold, store)
        if pairs.n_rows and (edges := _verify(pairs, sketches, threshold)).n_rows:
            components = connected_components(clusters_df.union(edges.frame), store)
            clusters_df = components.frame
            with_root_df = lookup_join(
                members_df, components.select("node AS id", "root"), ["id"], "left"
            )
            members_df = store(
                with_columns(with_root_df, label="coalesce(root, id)").drop("root")
            )


def _select_unresolved_members(
    members_df: DataFrame, threshold: float, iteration: int, store: CheckpointFunction
) -> DataFrame:
    """Return the members that could still match another cluster in their bucket, with `is_pivot`.

    A bucket's `lead`, the member with the lowest `private` weight, is always a pivot because it is
    the most likely original. After the first iteration, a growing sample of the members outside the
    lead's cluster also become pivots.
    """
    buckets_df = aggregate(
        members_df,
        ["bucket"],
        "min(struct(private, id, label)) AS lead",
        "count(*) AS n",
        "min(label) < max(label) AS is_mixed",
    )
    mixed_buckets_df = buckets_df.where("is_mixed").selectExpr(
        "bucket",
        "n",
        *(f"lead.{name} AS lead_{name}" for name in ("private", "id", "label")),
    )
    n_pivots = _PIVOT_GROWTH_FACTOR**iteration if iteration else 0
    is_sampled_expr = f"label != lead_label AND pmod(xxhash64(id), {2**32}) / {2**32} * n < {n_pivots}"
    return (
        lookup_join(
            members_df,
            checkpoint_with_metrics(mixed_buckets_df, store=store),
            ["bucket"],
        )
        .where(f"total - private >= {threshold}D * (total + lead_private)")
        .selectExpr(
            *members_df.columns, f"id = lead_id OR {is_sampled_expr} AS is_pivot"
        )
    )


def _generate_candidate_pairs(
    members: Measured, sketches: Measured, threshold: float, store: CheckpointFunction
) -> Measured:
    """Pair each pivot with its bucket's members from other clusters, pruning by bin weights."""
    bin_weights = replace(sketches.select("id", "total", *_BIN_COLUMNS), text_bytes=0)
    with_bins_df = lookup_join(members.frame, bin_weights, ["id", "total"])
    pivot_cols = (
        f"{name} AS pivot_{name}" for name in ("id", "total", "label", *_BIN_COLUMNS)
    )
    pivots = checkpoint_with_metrics(
        with_bins_df.where("is_pivot").selectExpr("bucket", *pivot_cols), store=store
    )
    max_intersection_expr = " + ".join(
        f"least({name}, pivot_{name})" for name in _BIN_COLUMNS
    )
    pairs = (
        lookup_join(with_bins_df, pivots, ["bucket"], hot_in=members.frame)
        .where("label != pivot_label")
        .where(
            _meets_threshold_sql(
                max_intersection_expr, "total + pivot_total", threshold
            )
        )
        .selectExpr("least(id, pivot_id) AS a", "greatest(id, pivot_id) AS b")
    )
    return checkpoint_with_metrics(pairs.distinct(), store=store)


def _meets_threshold_sql(
    intersection: str, combined_weight: str, threshold: float
) -> str:
    """Build a SQL predicate for `intersection / (combined_weight - intersection) >= threshold`."""
    return f"{intersection} >= {threshold / (1 + threshold)}D * ({combined_weight})"


def _verify(pairs: Measured, sketches: Measured, threshold: float) -> Measured:
    """Return the pairs whose exact weighted Jaccard similarity meets the threshold."""

    def compute_intersection_weights(left: pa.Array, right: pa.Array) -> list[pa.Array]:
        weights = []
        for serialized_pair in zip(left.to_pylist(), right.to_pylist()):
            a, b = (np.frombuffer(buffer, _SHINGLE_DTYPE) for buffer in serialized_pair)
            weights.append(
                intersection_weight(a["key"], a["weight"], b["key"], b["weight"])
            )
        return [pa.array(weights, pa.float64())]

    joined_df = pairs.frame
    for side in ("a", "b"):
        side_df = sketches.frame.selectExpr(
            f"id AS {side}", f"total AS total_{side}", f"shingles AS shingles_{side}"
        )
        candidate_sketches_df = lookup_join(
            side_df, pairs.derive(pairs.frame.select(side).distinct()), [side]
        )
        joined_df = lookup_join(
            joined_df,
            sketches.derive(candidate_sketches_df),
            [side],
            hot_in=pairs.frame,
        )
    shingle_cols = [col("shingles_a"), col("shingles_b")]
    passthrough_cols = ["a", "b", "total_a", "total_b"]
    scored_df = map_texts(
        joined_df,
        shingle_cols,
        compute_intersection_weights,
        "shared DOUBLE",
        passthrough_cols,
    )
    edges_df = scored_df.where(
        _meets_threshold_sql("shared", "total_a + total_b", threshold)
    )
    return checkpoint_with_metrics(
        edges_df.select("a", "b"), store=checkpoint_and_release
    )
