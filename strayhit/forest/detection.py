"""Fit a single forest on a dataset, then score and label that same dataset."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from strayhit.forest.cutoffs import (
    ANOMALY_LABEL_EXPR,
    IS_FLAGGED,
    compute_score_cutoffs,
)
from strayhit.forest.model import Detector, Forest
from strayhit.forest.settings import (
    DEFAULT_CONTAMINATION,
    DEFAULT_FOREST,
    ForestSettings,
    validate_contamination,
)
from strayhit.functions.sql_text import double_literal
from strayhit.operators.frames import count_by
from strayhit.operators.joins import lookup_join
from strayhit.operators.parsing import FEATURES
from strayhit.storage import Measured, checkpoint_with_metrics


@dataclass(frozen=True)
class Detection:
    """A forest fitted on a count table, with an anomaly label for each vector in that table.

    Each distinct vector is scored once and the results are joined back, so input rows never pass
    through Python. Scores and the cutoff are computed lazily. To label rows outside the training
    data, use `detector`.
    """

    counts: Measured
    forest: Forest
    contamination: float

    @classmethod
    def of_counts(
        cls,
        counts: DataFrame,
        features: Sequence[str] = FEATURES,
        contamination: float = DEFAULT_CONTAMINATION,
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> "Detection":
        """Checkpoint a count table and fit a forest on it."""
        validate_contamination(contamination)
        checkpointed = checkpoint_with_metrics(
            counts.select(*features, "n"), "coalesce(sum(n), 0) AS total"
        )
        return cls(
            checkpointed, Forest.fit(checkpointed, features, settings), contamination
        )

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        contamination: float = DEFAULT_CONTAMINATION,
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> "Detection":
        """Aggregate `df` into a count table and fit a forest on it."""
        return cls.of_counts(count_by(df, features), features, contamination, settings)

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the forest's feature columns."""
        return self.forest.features

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return self.counts.metrics["total"]

    @cached_property
    def scores(self) -> Measured:
        """The count table with `mean_path` and `score`."""
        return checkpoint_with_metrics(self.forest.score(self.counts.frame))

    def cutoffs(self, contaminations: Sequence[float]) -> dict[float, float]:
        """Return the cutoff per contamination rate; empty if there are no training rows."""
        rates_sql = ", ".join(
            double_literal(validate_contamination(c)) for c in contaminations
        )
        cutoffs_df = compute_score_cutoffs(
            self.scores, self.features, f"explode(array({rates_sql}))"
        )
        return {row.contamination: row.cutoff for row in cutoffs_df.collect()}

    @cached_property
    def detector(self) -> Detector:
        """The fitted forest and its score cutoff."""
        cutoff = self.cutoffs([self.contamination]).get(self.contamination)
        return Detector(self.forest, self.contamination, cutoff)

    @cached_property
    def verdicts(self) -> Measured:
        """The count table with `score`, `cutoff` and `anomaly`."""
        cutoff_expr = f"{double_literal(self.detector.cutoff)} AS cutoff"
        return self.scores.select(*self.features, "n", "score", cutoff_expr).select(
            "*", ANOMALY_LABEL_EXPR
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `mean_path` and `score` to training rows."""
        return self._attach(df, self.scores, "mean_path", "score")

    def label(self, df: DataFrame) -> DataFrame:
        """Add `score`, `cutoff` and `anomaly` to training rows. Tied scores get the same label."""
        return self._attach(df, self.verdicts, "score", "cutoff", "anomaly")

    def anomalies(self, df: DataFrame) -> DataFrame:
        """Like `label`, but keep only the rows that score strictly above the cutoff."""
        return self._attach(
            df, self.verdicts.where(IS_FLAGGED), "score", "cutoff", "anomaly"
        )

    def _attach(self, df: DataFrame, vectors: Measured, *columns: str) -> DataFrame:
        return lookup_join(df, vectors.select(*self.features, *columns), self.features)
