"""Hourly request volume per server, which per-request anomaly scores do not capture.

Both analyses start from hourly counts, so the work per server is bounded by the number of hours
rather than by its traffic volume.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from strayhit.functions.sql_text import over_clause
from strayhit.functions.times import SECONDS_PER_HOUR, truncate_to_utc_hour
from strayhit.operators.frames import aggregate, count_by, with_columns
from strayhit.operators.scaling import OUTLIER_STDDEV_THRESHOLD, Moments

BASELINE_HOURS = 168


def compute_hourly_counts(entries: DataFrame) -> DataFrame:
    """Count entries per `server_id` and UTC `hour_start`."""
    return count_by(
        entries, ["server_id", f"{truncate_to_utc_hour('datetime')} AS hour_start"]
    )


def flag_spikes(
    hourly_counts: DataFrame,
    window_hours: int = BASELINE_HOURS,
    num_stddevs: int = OUTLIER_STDDEV_THRESHOLD,
) -> DataFrame:
    """Flag spikes against a rolling baseline of the previous `window_hours`; idle hours count as 0."""

    def rolling_sum(expr: str) -> str:
        # Subtracting two cumulative sums is O(1) per row; a sliding frame is recomputed for each row.
        frames = (
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {k} PRECEDING"
            for k in (1, window_hours + 1)
        )
        windows = (
            over_clause(["server_id"], ["hour_number"], frame) for frame in frames
        )
        return " - ".join(f"coalesce(sum({expr}) {window}, 0)" for window in windows)

    # Scaling by `window_hours` keeps the deviation from the mean and the variance exact integers.
    n = "CAST(n AS DECIMAL(15, 0))"
    indexed = with_columns(
        hourly_counts, hour_number=f"unix_seconds(hour_start) DIV {SECONDS_PER_HOUR}"
    )
    rolling_stats = indexed.selectExpr(
        "*",
        f"int({rolling_sum('1')}) AS active_hours",
        f"{rolling_sum(n)} AS total",
        f"{rolling_sum(f'{n} * {n}')} AS squares",
    ).selectExpr(
        "*",
        f"{window_hours} * {n} - total AS excess",
        f"{window_hours} * squares - total * total AS spread",
    )
    return rolling_stats.selectExpr(
        *hourly_counts.columns,
        "active_hours",
        f"double(total) / {window_hours} AS baseline_mean",
        f"sqrt(spread) / {window_hours} AS baseline_std",
        f"active_hours > 0 AND excess > 0 AND excess * excess > {num_stddevs**2} * spread AS spike",
    )


def compute_clipped_baselines(
    hourly_counts: DataFrame, num_stddevs: float = OUTLIER_STDDEV_THRESHOLD
) -> DataFrame:
    """Compute each server's baseline hourly volume by iterative sigma clipping.

    The loop runs over a server's distinct counts, of which there are at most sqrt(2n) for n entries.
    """

    def clip_server_counts(group: pa.Table) -> pa.Table:
        hours_by_count = dict(
            zip(group["n"].to_pylist(), group["hours"].to_pylist(), strict=True)
        )
        inliers, moments, rounds = _sigma_clip(hours_by_count, num_stddevs)
        return pa.table(
            {
                "server_id": group["server_id"][:1],
                "n_hours": [sum(hours_by_count.values())],
                "n_kept": [moments.n],
                "rounds": pa.array([rounds], pa.int32()),
                "mean": [float(moments.mean)],
                "std": [moments.std],
                "max_kept": [max(inliers)],
            }
        )

    frequencies = aggregate(hourly_counts, ["server_id", "n"], "count(*) AS hours")
    return frequencies.groupBy("server_id").applyInArrow(
        clip_server_counts,
        "server_id BIGINT, n_hours BIGINT, n_kept BIGINT, rounds INT, "
        "mean DOUBLE, std DOUBLE, max_kept BIGINT",
    )


def _sigma_clip(
    frequencies: dict[int, int], num_stddevs: float
) -> tuple[dict[int, int], Moments, int]:
    """Return the inlier frequencies, their moments, and the number of rounds that removed values."""
    for rounds in count():
        moments = Moments(
            *(sum(n * value**k for value, n in frequencies.items()) for k in range(3))
        )
        low, high = moments.normal_range(num_stddevs)
        inliers = {value: n for value, n in frequencies.items() if low <= value <= high}
        if len(inliers) in (0, len(frequencies)):
            return frequencies, moments, rounds
        frequencies = inliers
