"""Classifier that identifies which candidate spans are PII."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from strayhit.llm.batches import map_texts
from strayhit.llm.boosting import BoostedTrees, BoostingParams, fit_matrix, sigmoid
from strayhit.llm.columns import clean_text_column
from strayhit.llm.pii.features import extract_features
from strayhit.llm.pii.spans import (
    KINDS,
    find_base_spans,
    find_candidate_spans,
    find_trigger_lines,
)

DEFAULT_BOOSTING_PARAMS = BoostingParams(n_trees=60, depth=5, learning_rate=0.5)

_HOLDOUT_MODULUS = 4
_CANDIDATE_BATCH_SIZE = 20_000
_CANDIDATE_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    + [("features", pa.list_(pa.float64()))]
)
_CANDIDATES_SCHEMA = (
    "found ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG, features: ARRAY<DOUBLE>>>"
)


class Finding(NamedTuple):
    """A detected PII span. Strict-rule matches have probability 1; others use the model's score."""

    kind: str
    start: int
    end: int
    is_base: bool
    probability: float


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree classifier with Platt calibration and a decision threshold per PII kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    @staticmethod
    def fit(
        labeled_df: DataFrame,
        max_candidates: int = 20_000,
        miss_cost: float = 2.0,
        params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    ) -> "PiiDetector":
        """Train on rows of `text` and `spans`, an array of `kind`, `start` and `end` structs.

        A candidate is positive if it exactly matches a labeled span. Training uses a deterministic
        sample of at most `max_candidates` candidates. Three quarters are used to fit the trees, and
        the rest are held out for calibration (Platt, 1999) and threshold selection. `miss_cost` is
        the cost of a false negative relative to a false positive.
        """
        features, kinds, labels = _sample_candidates(labeled_df, max_candidates)
        is_holdout = np.arange(len(labels)) % _HOLDOUT_MODULUS == 0
        if len(set(labels[is_holdout])) < 2:
            raise ValueError("the examples need both true and false candidates")
        trees = fit_matrix(features[~is_holdout], labels[~is_holdout], params)
        kinds, labels = kinds[is_holdout], labels[is_holdout]
        log_odds = trees.log_odds(features[is_holdout])
        calibration = _fit_platt_scaling(log_odds, labels)
        probabilities = sigmoid(np.polyval(calibration, log_odds))
        thresholds = {
            kind: _select_min_cost_threshold(
                probabilities[kinds == kind], labels[kinds == kind], miss_cost
            )
            for kind in KINDS
        }
        return PiiDetector(trees, calibration, thresholds)

    def find(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then by kind.

        Base (strict-rule) spans are always included. A candidate that meets its threshold is
        included unless other findings already cover it.
        """
        findings, candidates = [[] for _ in texts], []
        for text, text_findings in zip(texts, findings):
            for line in find_trigger_lines(text):
                base_spans = set(find_base_spans(text, *line))
                text_findings += (Finding(*span, True, 1.0) for span in base_spans)
                candidate_spans = set(find_candidate_spans(text, *line)) - base_spans
                candidates += ((text, span, text_findings) for span in candidate_spans)
        for batch_start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[batch_start : batch_start + _CANDIDATE_BATCH_SIZE]
            features = np.array(
                [extract_features(text, span) for text, span, _ in batch], np.float64
            )
            for (_, span, text_findings), probability in zip(
                batch, self.probability(features).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    text_findings.append(Finding(*span, False, probability))
        return [_drop_covered_findings(text_findings) for text_findings in findings]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each row of candidate features."""
        return sigmoid(np.polyval(self.calibration, self.trees.log_odds(features)))


def _drop_covered_findings(findings: Iterable[Finding]) -> list[Finding]:
    def sort_key(finding: Finding) -> tuple:
        return (
            finding.start,
            -finding.end,
            not finding.is_base,
            -finding.probability,
            finding.kind,
        )

    retained, max_end = [], 0
    for finding in sorted(findings, key=sort_key):
        if finding.is_base or finding.end > max_end:
            retained.append(finding)
            max_end = max(max_end, finding.end)
    return sorted(
        retained,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _sample_candidates(labeled_df: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Return the features, kinds and labels of the `limit` candidates with the lowest hashes."""

    def extract_candidates(texts: pa.Array) -> list[pa.Array]:
        candidates = []
        for text in texts.to_pylist():
            spans = {
                span
                for line in find_trigger_lines(text)
                for span in find_candidate_spans(text, *line)
            }
            candidates.append(
                [
                    (*span, list(map(float, extract_features(text, span))))
                    for span in spans
                ]
            )
        return [pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))]

    texts_df = labeled_df.select("text", "spans", xxhash64("text").alias("draw"))
    label_expr = (
        "exists(spans, s -> s.kind = kind AND s.start = start AND s.end = end) IS TRUE"
    )
    sample = (
        map_texts(
            texts_df,
            [clean_text_column("text")],
            extract_candidates,
            _CANDIDATES_SCHEMA,
            ["spans", "draw"],
        )
        .selectExpr("spans", "draw", "inline(found)")
        .withColumn("draw", xxhash64("draw", "kind", "start", "end"))
        .selectExpr("draw", "features", "kind", f"{label_expr} AS label")
        .orderBy("draw")
        .limit(limit)
        .toArrow()
    )
    features = np.array(sample["features"].to_numpy().tolist())
    return features, sample["kind"].to_numpy(), sample["label"].to_numpy()


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method. Label smoothing keeps the slope finite."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([log_odds, np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(25):
        p = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (p * (1 - p)) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - p))
    return float(coefficients[0]), float(coefficients[1])


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest holdout cost.

    Ties go to the value closest to the Bayes-optimal threshold, `1 / (1 + miss_cost)`.
    """

    def compute_cost(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        weighted_errors = (
            miss_cost * (labels & ~predictions).sum() + (~labels & predictions).sum()
        )
        return weighted_errors, abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(2, 19)), key=compute_cost)
