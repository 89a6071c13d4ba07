"""Helpers for fitting standalone reference forests to validate the forest-based jobs."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strayhit.forest import DEFAULT_FOREST, ForestSettings
from strayhit.forest.growing import build_trees, explode_tree_nodes
from strayhit.forest.sampling import sample_vectors
from strayhit.storage import checkpoint_with_metrics
from tests.support.brute_force import FEATURES, ReferenceScorer
from tests.support.compare import Row, collect_rows


def make_count_table(
    spark: SparkSession, counts: dict[tuple, int], features: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Build a count table from a mapping of feature vectors to row counts."""
    rows = [
        dict(zip(features, vector, strict=True), n=n) for vector, n in counts.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def fit_reference_scorer(
    spark: SparkSession,
    rows: list[Row],
    features: tuple[str, ...] = FEATURES,
    settings: ForestSettings = DEFAULT_FOREST,
) -> ReferenceScorer:
    """Fit a forest on only the given rows and return a reference scorer for it."""
    counts = Counter(tuple(row[name] for name in features) for row in rows)
    samples = sample_vectors(
        checkpoint_with_metrics(make_count_table(spark, counts, features)),
        features,
        settings,
    )
    return ReferenceScorer(
        collect_rows(explode_tree_nodes(build_trees(samples, features), features)),
        features,
    )
