"""Build isolation trees on the executors, one block of trees per `applyInArrow` group."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from strayhit.forest.trees import LEAF, TREE_SCHEMA, to_feature_matrix, build_tree_block
from strayhit.functions.sql_text import string_literals


def build_trees(
    samples_df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Build trees from `sample_vectors` output: one row per group and tree, with nodes as arrays.

    Features are not standardized first. Splits are drawn uniformly between a node's minimum and
    maximum, so shifting or scaling a feature transforms the splits equally and changes no score.
    """
    key_fields = [samples_df.schema[key] for key in keys]
    schema = StructType(StructType.fromDDL(TREE_SCHEMA).fields + key_fields)

    def build_block(block: pa.Table) -> pa.Table:
        tree_ids = block["tree_ids"].combine_chunks()
        vectors = to_feature_matrix([block[name] for name in features])
        rows = np.repeat(vectors, tree_ids.value_lengths(), axis=0)
        trees = build_tree_block(
            np.asarray(tree_ids.flatten()), rows, block["seed"][0].as_py()
        )
        for key in keys:
            trees = trees.append_column(key, pa.repeat(block[key][0], len(trees)))
        return trees

    # Blocks are small but CPU-heavy. Repartition so AQE does not coalesce them into too few tasks.
    n_partitions = samples_df.sparkSession.sparkContext.defaultParallelism
    blocks_df = samples_df.drop("ordinals").repartition(n_partitions, *keys, "block")
    return blocks_df.groupBy(*keys, "block").applyInArrow(build_block, schema)


def explode_tree_nodes(
    trees_df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Explode trees into one row per node. Values <= `split` go left; leaves have a null split."""
    nodes_df = trees_df.selectExpr(
        *keys, "tree_id", "inline(arrays_zip(node_id, size, feature, split))"
    )
    return nodes_df.selectExpr(
        *keys,
        "tree_id",
        "node_id",
        "length(bin(node_id)) - 1 AS depth",
        "size",
        f"if(feature = {LEAF}, NULL, elt(feature + 1, {string_literals(features)})) AS feature",
        f"if(feature = {LEAF}, NULL, split) AS split",
    )
