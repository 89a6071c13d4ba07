"""A fitted forest and its score cutoff, small enough to serialize with every task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from strayhit.filesystem import is_write_committed
from strayhit.forest.cutoffs import ANOMALY_LABEL_EXPR
from strayhit.forest.growing import build_trees
from strayhit.forest.sampling import sample_vectors
from strayhit.forest.settings import DEFAULT_FOREST, ForestSettings
from strayhit.forest.trees import TREE_SCHEMA, PackedForest, to_feature_matrix
from strayhit.functions.sql_text import double_literal
from strayhit.operators.frames import evaluate_once
from strayhit.storage import Measured

_MODEL_SCHEMA = (
    "features ARRAY<STRING>, sample_size INT, contamination DOUBLE, cutoff DOUBLE, "
    f"trees ARRAY<STRUCT<{TREE_SCHEMA}>>"
)


@dataclass(frozen=True)
class Forest:
    """Isolation trees over named features. Fitting on empty input gives no trees and null scores."""

    features: tuple[str, ...]
    trees: pa.Table

    @classmethod
    def fit(
        cls,
        counts: Measured,
        features: Sequence[str],
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> "Forest":
        """Sample and train on the executors; collect only the trees, bounded by `settings`."""
        trees_df = build_trees(sample_vectors(counts, features, settings), features)
        return cls(tuple(features), trees_df.toArrow().sort_by("tree_id"))

    @property
    def sample_size(self) -> int:
        """The number of rows each tree was trained on."""
        return self.trees["size"][0][0].as_py() if len(self.trees) else 0

    def score(self, df: DataFrame) -> DataFrame:
        """Add `mean_path` and `score` to a table or stream. Higher scores are more anomalous."""
        scored_df = evaluate_once(df, "_scored", self.score_of(*self.features))
        return scored_df.selectExpr("*", "_scored.mean_path", "_scored.score").drop(
            "_scored"
        )

    def score_of(self, *feature_exprs: str) -> Column:
        """Return a struct of `mean_path` and `score`, given one SQL expression per feature."""
        if not len(self.trees):
            return expr(
                "named_struct('mean_path', double(NULL), 'score', double(NULL))"
            )
        return self._scorer(*map(expr, feature_exprs))

    @cached_property
    def _scorer(self) -> Callable[..., Column]:
        packed_forest = PackedForest.of(self.trees)

        def isolation_score(*columns: pa.Array) -> pa.Array:
            results = packed_forest.score(to_feature_matrix(columns))
            return pa.StructArray.from_arrays(results, names=["mean_path", "score"])

        return arrow_udf(isolation_score, "mean_path DOUBLE, score DOUBLE")


@dataclass(frozen=True)
class Detector:
    """A forest and the score cutoff that flags the `contamination` fraction of its training rows."""

    forest: Forest
    contamination: float
    cutoff: float | None

    def label(self, df: DataFrame) -> DataFrame:
        """Add `score`, `cutoff` and `anomaly` (-1 or 1) to a table or stream without a shuffle.

        All three are null if the detector was fitted on empty input.
        """
        scored_df = self.forest.score(df).drop("mean_path")
        with_cutoff_df = scored_df.selectExpr(
            "*", f"{double_literal(self.cutoff)} AS cutoff"
        )
        return with_cutoff_df.selectExpr("*", ANOMALY_LABEL_EXPR)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the detector as a single Parquet row, so readers never see a partial model."""
        forest = self.forest
        tree_columns = [column.combine_chunks() for column in forest.trees.columns]
        trees = pa.StructArray.from_arrays(
            tree_columns, names=forest.trees.column_names
        )
        row = {
            "features": [list(forest.features)],
            "sample_size": [forest.sample_size],
            "contamination": [self.contamination],
            "cutoff": pa.array([self.cutoff], pa.float64()),
            "trees": pa.ListArray.from_arrays([0, len(trees)], trees),
        }
        model_df = spark.createDataFrame(pa.table(row), _MODEL_SCHEMA)
        model_df.write.mode("overwrite").parquet(f"{folder}/model")

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether `save` has completed in `folder`."""
        return is_write_committed(spark, f"{folder}/model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Detector":
        """Load a detector written by `save`."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(f"{folder}/model").toArrow()
        trees = pa.Table.from_struct_array(row["trees"][0].values)
        forest = Forest(tuple(row["features"][0].as_py()), trees)
        return cls(forest, row["contamination"][0].as_py(), row["cutoff"][0].as_py())
