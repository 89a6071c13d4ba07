"""One forest and cutoff per group, such as a server or a week, all fitted in the same job."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from strayhit.filesystem import is_write_committed
from strayhit.forest.cutoffs import ANOMALY_LABEL_EXPR, compute_score_cutoffs
from strayhit.forest.growing import build_trees
from strayhit.forest.sampling import sample_vectors
from strayhit.forest.settings import (
    DEFAULT_CONTAMINATION,
    DEFAULT_FOREST,
    ForestSettings,
    validate_contamination,
)
from strayhit.forest.trees import PackedForest, to_feature_matrix
from strayhit.functions.sql_text import double_literal
from strayhit.operators.joins import SALT_COLUMN, lookup_join, salt_hot_keys
from strayhit.operators.parsing import FEATURES
from strayhit.storage import Measured, checkpoint, checkpoint_with_metrics

VECTORS_PER_TASK = 250_000


@dataclass(frozen=True)
class GroupedDetector:
    """Forests and cutoffs for any number of groups, kept in DataFrames and never collected."""

    keys: tuple[str, ...]
    features: tuple[str, ...]
    trees: DataFrame
    cutoffs: Measured

    @classmethod
    def fit(
        cls,
        counts: Measured,
        keys: Sequence[str],
        features: Sequence[str] = FEATURES,
        contamination: float | str = DEFAULT_CONTAMINATION,
        settings: ForestSettings = DEFAULT_FOREST,
        seed_offset: str = "0",
    ) -> tuple["GroupedDetector", Measured]:
        """Fit on a count table grouped by `keys`; also return the table labeled as by `judge`.

        `contamination` is a number, or a column of `counts` holding each group's rate. Each group
        gets exactly the forest it would get if fitted alone, with `seed_offset` added to the seed.
        """
        if not isinstance(contamination, str):
            contamination = double_literal(validate_contamination(contamination))
        samples_df = sample_vectors(counts, features, settings, keys, seed_offset)
        trees = checkpoint(build_trees(samples_df, features, keys))
        scores = _score_by_group(counts, trees, keys, features)
        cutoffs = checkpoint_with_metrics(
            compute_score_cutoffs(scores, features, contamination, keys)
        )
        detector = cls(tuple(keys), tuple(features), trees, cutoffs)
        return detector, detector._with_verdict(scores)

    def judge(self, vectors: Measured) -> Measured:
        """Add `score`, `cutoff` and `anomaly` to distinct vectors; null for unfitted groups."""
        return self._with_verdict(
            _score_by_group(vectors, self.trees, self.keys, self.features)
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Like `judge`, but for arbitrary rows. `df` is scanned twice, so materialize it first."""
        join_keys = [*self.keys, *self.features]
        return lookup_join(
            df,
            self.judge(checkpoint_with_metrics(df.select(*join_keys).distinct())),
            join_keys,
        )

    def _with_verdict(self, scores: Measured) -> Measured:
        cutoffs = self.cutoffs.select(*self.keys, "cutoff")
        joined_df = lookup_join(scores.frame, cutoffs, self.keys, "left")
        return scores.derive(joined_df.selectExpr("*", ANOMALY_LABEL_EXPR))

    def save(self, folder: str) -> None:
        """Write the trees and cutoffs, then the key and feature names, which mark completion."""
        self.trees.write.mode("overwrite").parquet(f"{folder}/trees")
        self.cutoffs.frame.write.mode("overwrite").parquet(f"{folder}/cutoffs")
        metadata = pa.table(
            {"key_names": [list(self.keys)], "features": [list(self.features)]}
        )
        spark = self.trees.sparkSession
        spark.createDataFrame(metadata).write.mode("overwrite").parquet(
            f"{folder}/names"
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether `save` has completed in `folder`."""
        return is_write_committed(spark, f"{folder}/names")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GroupedDetector":
        """Load a grouped detector written by `save`."""
        metadata = spark.read.parquet(f"{folder}/names").first()
        trees = spark.read.parquet(f"{folder}/trees")
        cutoffs = checkpoint_with_metrics(spark.read.parquet(f"{folder}/cutoffs"))
        return cls(tuple(metadata.key_names), tuple(metadata.features), trees, cutoffs)


def _score_by_group(
    vectors: Measured, trees: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> Measured:
    """Cogroup vectors with their group's trees and score them, salting hot keys to limit skew."""
    n_splits = vectors.n_rows // VECTORS_PER_TASK + 1
    salted_vectors, salted_trees = salt_hot_keys(vectors.frame, trees, keys, n_splits)
    schema = StructType(list(vectors.frame.schema)).add("score", DoubleType())

    def score_group(group: pa.Table, forest: pa.Table) -> pa.Table:
        scores = pa.nulls(len(group), pa.float64())
        if len(group) and len(forest):
            matrix = to_feature_matrix([group[name] for name in features])
            scores = pa.array(PackedForest.of(forest).score(matrix)[1])
        return group.drop_columns(SALT_COLUMN).append_column("score", scores)

    cogrouped = salted_vectors.groupBy(*keys, SALT_COLUMN).cogroup(
        salted_trees.groupBy(*keys, SALT_COLUMN)
    )
    return checkpoint_with_metrics(cogrouped.applyInArrow(score_group, schema))
