"""Mergeable quantile sketches stored as plain tables (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose bounds grow geometrically, giving quantiles within 1%
relative error from at most a few thousand rows. Sketches are merged by summing counts. Unlike
sampling-based sketches, they are deterministic regardless of partitioning, merge order or retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from strayhit.functions.sql_text import over_clause
from strayhit.operators.frames import aggregate, count_by

RELATIVE_ERROR = 0.01
MIN_INDEXABLE_VALUE = 1e-9
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Build a sketch of the non-negative `value` per group, with columns `keys`, `bucket` and `n`."""
    bucket = f"int(ceil(ln(greatest({value}, {MIN_INDEXABLE_VALUE}D)) / {math.log(_BUCKET_GROWTH_FACTOR)}D))"
    return count_by(df, [*keys, f"{bucket} AS bucket"])


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same `keys`."""
    return aggregate(sketches, [*keys, "bucket"], "sum(n) AS n")


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge sketches by `keys` and return each group's count `n` and estimated quantiles.

    `probabilities` maps each output column name to a probability q. The column holds the estimated
    value at rank floor(q * (n - 1)).
    """
    cumulative_counts = merge(sketches, keys).selectExpr(
        "*",
        f"sum(n) {over_clause(keys, ['bucket'])} AS reached",
        f"sum(n) {over_clause(keys)} AS total",
    )
    bucket_value = (
        f"2 * pow({_BUCKET_GROWTH_FACTOR}D, bucket) / {_BUCKET_GROWTH_FACTOR + 1}D"
    )
    quantile_exprs = (
        f"min({bucket_value}) FILTER (WHERE reached > {probability}D * (total - 1)) AS {name}"
        for name, probability in probabilities.items()
    )
    return aggregate(cumulative_counts, keys, "sum(n) AS n", *quantile_exprs)
