"""Gradient-boosted trees for binary classification, on a small matrix or a DataFrame of any size.

The trees are *oblivious*: all nodes at a level share the same split. A tree is therefore a few
comparisons and a leaf lookup table, which is as easy to evaluate in SQL as in NumPy. Training takes
Newton steps on the logistic loss (Friedman, 2001) and accesses the data only through histograms.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from strayhit.functions.sql_text import double_literal
from strayhit.operators.frames import aggregate
from strayhit.storage import checkpoint

Split = tuple[int, float]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for model size and training."""

    n_trees: int
    depth: int
    learning_rate: float
    n_bins: int = 32
    l2: float = 1.0


@dataclass(frozen=True)
class ObliviousTree:
    """A tree where leaf index bit `i` is set if the feature of `splits[i]` exceeds its threshold."""

    splits: tuple[Split, ...]
    leaves: tuple[float, ...]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model. A row's leaf values sum to its log-odds of the positive class."""

    trees: tuple[ObliviousTree, ...] = ()

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Predict log-odds for a matrix with one column per feature."""
        leaf_values = (
            np.take(tree.leaves, _leaf_index(tree.splits, matrix))
            for tree in self.trees
        )
        return sum(leaf_values, np.zeros(len(matrix)))

    def log_odds_sql(self, features: Sequence[str]) -> str:
        """Build a SQL expression that predicts log-odds from the `features` columns."""
        terms = ["0D"]
        for tree in self.trees:
            leaves = ", ".join(map(double_literal, tree.leaves))
            terms.append(f"array({leaves})[{_leaf_index_sql(tree.splits, features)}]")
        return " + ".join(terms)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_matrix(
    matrix: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> BoostedTrees:
    """Fit a model on an in-memory sample."""
    bin_edges = [
        _compute_bin_edges(
            np.quantile(values, _quantile_probabilities(params), method="lower")
        )
        for values in matrix.T
    ]
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, matrix.T)]
    )
    flat_bins = bins + np.arange(len(bin_edges)) * params.n_bins
    log_odds_cache = {BoostedTrees(): np.zeros(len(matrix))}

    def fill_histograms(
        model: BoostedTrees, splits: Sequence[Split], histograms: np.ndarray
    ) -> None:
        if model not in log_odds_cache:
            log_odds_cache[model] = log_odds_cache.popitem()[1] + BoostedTrees(
                model.trees[-1:]
            ).log_odds(bins)
        p = sigmoid(log_odds_cache[model])
        indices = (
            flat_bins + _leaf_index(splits, bins)[:, None] * histograms[0, 0].size
        ).ravel()
        for histogram, values in zip(histograms, (labels - p, p * (1 - p))):
            histogram.flat = np.bincount(
                indices, np.repeat(values, len(bin_edges)), histogram.size
            )

    return _fit_boosted_trees(bin_edges, fill_histograms, params)


def fit_table(
    df: DataFrame, features: Sequence[str], label: str, params: BoostingParams
) -> BoostedTrees:
    """Fit a model on a materialized DataFrame without nulls, using one aggregation per tree level.

    Rows with identical binned features are pre-aggregated. Only histograms, whose size is fixed by
    `params`, are collected to the driver. An empty DataFrame yields a model with no trees.
    """
    probabilities = (
        f"array({', '.join(map(double_literal, _quantile_probabilities(params)))})"
    )
    quantile_exprs = (
        f"percentile_approx(double({name}), {probabilities})" for name in features
    )
    quantiles = df.selectExpr(*quantile_exprs).first()
    if quantiles[0] is None:
        return BoostedTrees()
    bin_edges = list(map(_compute_bin_edges, quantiles))
    bin_exprs = [
        " + ".join(f"int({name} > {double_literal(edge)})" for edge in edges)
        + f" AS {name}"
        for name, edges in zip(features, bin_edges)
    ]
    count_exprs = ("count(*) AS n", f"count_if({label}) AS n_yes")
    counts_df = checkpoint(
        aggregate(df.selectExpr(*bin_exprs, label), features, *count_exprs)
    )

    def fill_histograms(
        model: BoostedTrees, splits: Sequence[Split], histograms: np.ndarray
    ) -> None:
        exploded_df = counts_df.selectExpr(
            "*",
            f"1 / (1 + exp(-({model.log_odds_sql(features)}))) AS p",
            f"{_leaf_index_sql(splits, features)} AS leaf",
        ).selectExpr("*", f"posexplode(array({', '.join(features)})) AS (feature, bin)")
        derivative_exprs = ("sum(n_yes - n * p)", "sum(n * p * (1 - p))")
        histogram_df = aggregate(
            exploded_df, ["leaf", "feature", "bin"], *derivative_exprs
        )
        for *index, gradient, hessian in histogram_df.collect():
            histograms[:, *index] = gradient, hessian

    return _fit_boosted_trees(bin_edges, fill_histograms, params)


def _fit_boosted_trees(
    bin_edges: Sequence[np.ndarray],
    fill_histograms: Callable[[BoostedTrees, Sequence[Split], np.ndarray], None],
    params: BoostingParams,
) -> BoostedTrees:
    """Grow trees on bin indices, then convert their thresholds back to feature values.

    `fill_histograms` writes the loss's negative gradient and Hessian sums by leaf, feature and bin.
    """
    has_edge = (
        np.arange(params.n_bins)
        < np.array([len(edges) for edges in bin_edges])[:, None]
    )
    model = BoostedTrees()
    for _ in range(params.n_trees):
        splits = []
        for level in range(params.depth):
            histograms = np.zeros((2, 2**level, len(bin_edges), params.n_bins))
            fill_histograms(model, splits, histograms)
            left_sums = histograms.cumsum(axis=-1)
            gradient, hessian = np.concatenate(
                [left_sums, left_sums[..., -1:] - left_sums], axis=1
            )
            newton_steps = gradient / (hessian + params.l2)
            # Round to float32 so that summation order cannot break ties between equally good splits.
            gain = np.where(has_edge, (gradient * newton_steps).sum(axis=0), -1).astype(
                np.float32
            )
            splits.append(divmod(int(gain.argmax()), params.n_bins))
        leaves = params.learning_rate * newton_steps[:, *splits[-1]]
        model = BoostedTrees(
            (*model.trees, ObliviousTree(tuple(splits), tuple(leaves.tolist())))
        )
    return BoostedTrees(
        tuple(
            replace(
                tree,
                splits=tuple((f, float(bin_edges[f][edge])) for f, edge in tree.splits),
            )
            for tree in model.trees
        )
    )


def _quantile_probabilities(params: BoostingParams) -> np.ndarray:
    return np.linspace(0, 1, params.n_bins)


def _compute_bin_edges(quantiles: Sequence[float]) -> np.ndarray:
    """Return the midpoints between distinct quantiles. A constant feature gets one dummy edge."""
    values = np.unique(quantiles)
    return (values[1:] + values[:-1]) / 2 if len(values) > 1 else values


def _leaf_index(splits: Sequence[Split], matrix: np.ndarray) -> np.ndarray:
    bits = (
        (matrix[:, feature] > threshold) << bit
        for bit, (feature, threshold) in enumerate(splits)
    )
    return sum(bits, np.zeros(len(matrix), np.int64))


def _leaf_index_sql(splits: Sequence[Split], features: Sequence[str]) -> str:
    bits = (
        f"if({features[feature]} > {double_literal(threshold)}, {1 << bit}, 0)"
        for bit, (feature, threshold) in enumerate(splits)
    )
    return " + ".join(["0", *bits])
