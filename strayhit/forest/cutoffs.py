"""Convert a contamination rate (the fraction of rows to flag) into an anomaly score cutoff."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strayhit.operators.frames import aggregate
from strayhit.operators.ordering import with_running_count
from strayhit.storage import Measured

IS_FLAGGED = "score > cutoff"
ANOMALY_LABEL_EXPR = (
    f"CASE {IS_FLAGGED} WHEN true THEN -1 WHEN false THEN 1 END AS anomaly"
)


def compute_score_cutoffs(
    scores: Measured,
    features: Sequence[str],
    contamination: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return `keys`, `contamination` and `cutoff` for a count table with a `score` column.

    The cutoff is the exact, linearly interpolated `1 - contamination` quantile of the scores,
    weighted by `n`. `contamination` is a SQL expression: a numeric literal, a column that is
    constant within each group, or a generator that yields several values.
    """
    # Use decimals: in double precision 0.07 * 100 exceeds 7, which would flag one extra row.
    position_expr = (
        "CAST(contamination AS DECIMAL(19, 18)) * CAST(n_total - 1 AS DECIMAL(18, 0))"
    )
    boundary_scores_df = (
        with_running_count(scores, keys, ["-score", *features])
        .selectExpr(
            *keys,
            "score",
            "n",
            "n_before",
            "n_total",
            f"{contamination} AS contamination",
        )
        .selectExpr("*", f"{position_expr} AS position")
        .where("n_before <= ceil(position) AND floor(position) < n_before + n")
    )
    weight_expr = "max(double(ceil(position) - position))"
    return aggregate(
        boundary_scores_df,
        [*keys, "contamination"],
        f"min(score) + {weight_expr} * (max(score) - min(score)) AS cutoff",
    )
