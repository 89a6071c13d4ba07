"""Connected components for graphs that may have high-degree nodes and long chains."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strayhit.llm.memory import call_and_release
from strayhit.operators.frames import aggregate
from strayhit.operators.joins import lookup_join
from strayhit.storage import Measured, CheckpointFunction, checkpoint_with_metrics

EDGES_PER_GROUP = 500_000
_EDGE_SCHEMA = "node LONG, root LONG"


def connected_components(edges: DataFrame, store: CheckpointFunction) -> Measured:
    """Map each non-root `node` to its `root`, the smallest id in its component.

    `edges` holds undirected edges as two columns of non-null long ids. `store` checkpoints the
    intermediate results.

    Internally, edges always point to the smaller id. Each iteration contracts bounded groups of
    edges into one star per local component, then applies pointer jumping: every edge is redirected
    to its target's parent. This converges in a logarithmic number of iterations, when only stars
    remain. Each group emits at most one edge per node, so even the edges of a high-degree node
    never all land in one task.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_star_edges(pa.table(batch)).to_batches()

    current_edges = checkpoint_with_metrics(
        edges.toDF("node", "root").mapInArrow(contract_batches, _EDGE_SCHEMA),
        store=store,
    )
    while True:
        group_id = expr(
            f"pmod(xxhash64(node), {current_edges.n_rows // EDGES_PER_GROUP + 1})"
        )
        grouped = current_edges.frame.withColumn("group", group_id).groupBy("group")
        contracted_df = grouped.applyInArrow(
            lambda group: call_and_release(_compute_star_edges, group), _EDGE_SCHEMA
        )
        star_edges = checkpoint_with_metrics(contracted_df, store=store)
        min_roots_df = aggregate(star_edges.frame, ["node"], "min(root) AS above").toDF(
            "root", "above"
        )
        parents = checkpoint_with_metrics(min_roots_df, store=store)
        redirected_df = lookup_join(
            star_edges.frame, parents, ["root"], "left"
        ).selectExpr(
            "node", "coalesce(above, root) AS root", "above IS NOT NULL AS skipped"
        )
        current_edges = checkpoint_with_metrics(
            redirected_df, "count_if(skipped) AS n_skipped", store=store
        )
        if (
            parents.n_rows == star_edges.n_rows
            and not current_edges.metrics["n_skipped"]
        ):
            return star_edges


def _compute_star_edges(edges: pa.Table) -> pa.Table:
    """Return an edge from each non-root node to the smallest id in its component of `edges`."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
    left, right = endpoint_indices.reshape(2, -1)
    root = np.arange(len(ids))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
    is_child = ids != ids[root]
    return pa.table({"node": ids[is_child], "root": ids[root[is_child]]})
