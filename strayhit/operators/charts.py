"""Aggregations that produce the data for the traffic charts.

Each function takes a counts table with `hour`, `day_of_week` and `n`, and builds one chart per
group of `keys`. Groups are pre-aggregated to at most 24 hourly counts before any bins or grid
points are generated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strayhit.operators.frames import aggregate

HISTOGRAM_BINS = 24
DENSITY_GRID_POINTS = 200


def weekday_chart(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count entries per weekday, omitting weekdays with no entries."""
    return aggregate(counts, [*keys, "day_of_week"], "sum(n) AS n")


def histogram_chart(
    counts: DataFrame, keys: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count entries in equal-width bins from the minimum to the maximum hour, keeping empty bins.

    The last bin includes its right edge. With only one distinct hour, the range is hour +/- 0.5.
    """
    # Integer arithmetic assigns an hour that falls exactly on a bin edge to the correct bin.
    bin_index = f"least({bins - 1}, (h.hour - lo) * {bins} DIV (hi - lo))"
    in_bin = f"bin = if(lo = hi, {bins // 2}, {bin_index})"
    range_start = "if(lo = hi, lo - 0.5D, lo)"
    range_width = "greatest(hi - lo, 1)"
    return (
        _aggregate_hourly_counts(counts, keys)
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            *keys,
            "bin",
            f"{range_start} + bin * {range_width} / {bins} AS bin_lo",
            f"{range_start} + (bin + 1) * {range_width} / {bins} AS bin_hi",
            f"aggregate(hours, 0L, (total, h) -> total + if({in_bin}, h.n, 0)) AS n",
        )
    )


def density_chart(
    counts: DataFrame,
    keys: Sequence[str] = (),
    n_points: int = DENSITY_GRID_POINTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the hours, with bandwidth from Scott's rule.

    `scaled` is the density scaled to overlay a histogram with `bins` bins. Groups with only one
    distinct hour are omitted.
    """
    sum_of_squares = (
        "aggregate(hours, 0D, (total, h) -> total + h.n * pow(h.hour - mean, 2))"
    )
    kernel = "exp(-0.5D * pow((x - h.hour) / bandwidth, 2)) / sqrt(2 * pi())"
    density = (
        f"aggregate(hours, 0D, (total, h) -> total + h.n * {kernel}) / (n * bandwidth)"
    )
    return (
        _aggregate_hourly_counts(counts, keys)
        .where("lo < hi")
        .selectExpr(
            "*", f"sqrt({sum_of_squares} / (n - 1)) * pow(n, -0.2D) AS bandwidth"
        )
        .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS grid_idx")
        .selectExpr("*", f"lo + grid_idx * (hi - lo) / {n_points - 1} AS x")
        .selectExpr("*", f"{density} AS density")
        .selectExpr(
            *keys,
            "grid_idx",
            "x",
            "bandwidth",
            "density",
            f"density * n * (hi - lo) / {bins} AS scaled",
        )
    )


def all_charts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Union the three charts as `chart`, `point`, `x` and `y`. `counts` is scanned three times."""

    def select_points(
        df: DataFrame, chart_name: str, point_col: str, x_col: str, y_col: str
    ) -> DataFrame:
        return df.selectExpr(
            *keys,
            f"'{chart_name}' AS chart",
            f"{point_col} AS point",
            f"double({x_col}) x",
            f"double({y_col}) y",
        )

    return (
        select_points(histogram_chart(counts, keys), "histogram", "bin", "bin_lo", "n")
        .union(
            select_points(
                density_chart(counts, keys), "density", "grid_idx", "x", "scaled"
            )
        )
        .union(
            select_points(
                weekday_chart(counts, keys),
                "weekday",
                "day_of_week",
                "day_of_week",
                "n",
            )
        )
    )


def _aggregate_hourly_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-empty group with its hourly counts, min/max/mean hour and total."""
    return aggregate(
        aggregate(counts, [*keys, "hour"], "sum(n) AS n"),
        keys,
        "sort_array(collect_list(struct(hour, n))) AS hours",
        "min(hour) AS lo",
        "max(hour) AS hi",
        "sum(hour * n) / sum(n) AS mean",
        "sum(n) AS n",
    ).where("n > 0")
