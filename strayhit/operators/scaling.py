"""Means, standard deviations and z-scores of non-negative integer features.

A status may need all 63 bits, where doubles cannot distinguish adjacent integers. Sums therefore
use exact integer arithmetic, which also makes results independent of row order and batching.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegralType

from strayhit.functions.sql_text import double_literal, unpivot_features
from strayhit.operators.frames import aggregate
from strayhit.operators.parsing import FEATURES
from strayhit.storage import checkpoint

OUTLIER_STDDEV_THRESHOLD = 3

_N_SUMS = 6


def exact_sums_expr(value_expr: str, weight_expr: str = "1") -> str:
    """Build the SQL aggregate for `Moments.of_sums`, using 32-bit halves to avoid overflow."""
    high = f"CAST(shiftright(bigint({value_expr}), 32) AS DECIMAL(10, 0))"
    low = f"CAST(bigint({value_expr}) & {2**32 - 1} AS DECIMAL(10, 0))"
    terms = ("1", high, low, f"{high} * {high}", f"{high} * {low}", f"{low} * {low}")
    sums = (
        f"coalesce(sum({term} * CAST({weight_expr} AS DECIMAL(16, 0))), 0)"
        for term in terms
    )
    return f"array({', '.join(sums)})"


def merge_sums_expr(sums_col: str) -> str:
    """Build a SQL aggregate that sums `exact_sums_expr` results element-wise."""
    return (
        f"array({', '.join(f'sum({sums_col}[{index}])' for index in range(_N_SUMS))})"
    )


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of integer values."""

    n: int
    total: int
    squares: int

    @classmethod
    def of_sums(cls, sums: Sequence[Decimal]) -> "Moments":
        """Build moments from the result of `exact_sums_expr`."""
        n, high, low, high_high, high_low, low_low = map(int, sums)
        return cls(
            n, (high << 32) + low, (high_high << 64) + (high_low << 33) + low_low
        )

    @property
    def mean(self) -> Fraction:
        """The exact mean; 0 if there are no values."""
        return Fraction(self.total, self.n or 1)

    @property
    def std(self) -> float:
        """The population standard deviation; exactly 0 if all values are equal."""
        return math.sqrt(Fraction(self._spread, self.n**2 or 1))

    @property
    def _spread(self) -> int:
        return self.n * self.squares - self.total**2

    def normal_range(self, n_stddevs: float) -> tuple[int, int]:
        """Return the inclusive integer range within `n_stddevs` standard deviations of the mean."""
        scaled_margin = math.isqrt(
            math.floor(Fraction(str(n_stddevs)) ** 2 * self._spread)
        )
        n = self.n or 1
        return -((scaled_margin - self.total) // n), (self.total + scaled_margin) // n

    def z_score(self, value_expr: str) -> str:
        """Build the SQL expression that standardizes `value_expr`; 0 for a constant feature."""
        if not self.std:
            return "0D"
        int_part, frac_part = divmod(self.mean, 1)
        return f"({value_expr} - {int_part}L - {double_literal(frac_part)}) / {double_literal(self.std)}"


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding per-feature moments. Its transforms also support streaming."""

    moments: dict[str, Moments]

    @classmethod
    def fit(cls, counts_df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Fit on a count table, weighting each row by `n`."""
        for name in features:
            if not isinstance(counts_df.schema[name].dataType, IntegralType):
                raise TypeError(f"{name} is not an integer column")
        sums = aggregate(
            counts_df, [], *(exact_sums_expr(name, "n") for name in features)
        ).first()
        return cls(dict(zip(features, map(Moments.of_sums, sums), strict=True)))

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add `FEATURE_z` for each feature, with mean 0 and population standard deviation 1."""
        z_scores = (
            f"{moments.z_score(name)} AS {name}_z"
            for name, moments in self.moments.items()
        )
        return df.selectExpr("*", *z_scores)

    def outliers(
        self, df: DataFrame, n_stddevs: float = OUTLIER_STDDEV_THRESHOLD
    ) -> DataFrame:
        """Return one row per input row and `feature` whose absolute z-score exceeds `n_stddevs`."""
        conditions, feature_structs = [], []
        for name, moments in self.moments.items():
            low, high = moments.normal_range(n_stddevs)
            conditions.append(f"{name} NOT BETWEEN {low} AND {high}")
            feature_structs.append(
                f"named_struct('feature', '{name}', 'feature_value', bigint({name}), "
                f"'z', {moments.z_score(name)}, '_is_outlier', {conditions[-1]})"
            )
        return (
            df.where(" OR ".join(conditions))
            .selectExpr("*", f"inline(array({', '.join(feature_structs)}))")
            .where("_is_outlier")
            .drop("_is_outlier")
        )


def with_mean_and_std(df: DataFrame, sums_col: str) -> DataFrame:
    """Replace a column of `exact_sums_expr` results with `mean` and `std`."""

    def compute_stats(column: pa.Array) -> pa.Array:
        results = [
            {"mean": float(moments.mean), "std": moments.std}
            for moments in map(Moments.of_sums, column.to_pylist())
        ]
        return pa.array(results, pa.struct({"mean": pa.float64(), "std": pa.float64()}))

    stats_df = df.withColumn(
        sums_col, arrow_udf(compute_stats, "mean DOUBLE, std DOUBLE")(sums_col)
    )
    return stats_df.select("*", f"{sums_col}.*").drop(sums_col)


def measure_drift(
    history_df: DataFrame, live_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute per-feature drift between two count tables; return no rows if either is empty.

    `mean_shift` is in historical standard deviations, `total_variation` is the total variation
    distance, and `n_unseen` counts live rows whose value never occurs in the history.
    """
    combined_df = checkpoint(
        history_df.selectExpr(*features, "n AS n_history", "0L AS n_live").union(
            live_df.selectExpr(*features, "0L", "n")
        )
    )
    history_stats = Scaler.fit(
        combined_df.withColumnRenamed("n_history", "n"), features
    ).moments
    live_stats = Scaler.fit(
        combined_df.withColumnRenamed("n_live", "n"), features
    ).moments
    n_history = history_stats[features[0]].n
    n_live = live_stats[features[0]].n

    def build_case_expr(feature_values: dict[str, float | None]) -> str:
        cases = (
            f"WHEN '{name}' THEN {double_literal(value)}"
            for name, value in feature_values.items()
        )
        return f"CASE feature {' '.join(cases)} END"

    mean_shifts = {
        name: (
            (live_stats[name].mean - history_stats[name].mean) / history_stats[name].std
            if history_stats[name].std
            else None
        )
        for name in features
    }
    value_counts_df = aggregate(
        combined_df.selectExpr(unpivot_features(features), "n_history", "n_live"),
        ["feature", "value"],
        "sum(n_history) AS n_history",
        "sum(n_live) AS n_live",
    ).where(f"{n_history} > 0 AND {n_live} > 0")
    return aggregate(
        value_counts_df,
        ["feature"],
        f"{build_case_expr({name: history_stats[name].mean for name in features})} AS history_mean",
        f"{build_case_expr({name: live_stats[name].mean for name in features})} AS live_mean",
        f"{build_case_expr(mean_shifts)} AS mean_shift",
        f"least(sum(abs(n_history / {n_history} - n_live / {n_live})) / 2, 1) AS total_variation",
        "sum(if(n_history = 0, n_live, 0)) AS n_unseen",
    )
