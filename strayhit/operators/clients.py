"""Traffic statistics by client IP address.

A single IP, such as a proxy, may account for much of the traffic. To avoid skew, every shuffle
here either uses a composite key or moves only partial aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strayhit.functions.text import IS_ERROR
from strayhit.operators.frames import aggregate

HEAVY_HITTER_SHARE = 0.005

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The error of a frequent-items sketch with k counters is less than 3.5 / k of the row count.
_MAX_TRACKED_CLIENTS = 10_000
_SKETCH_ERROR = 3.5 / _MAX_TRACKED_CLIENTS
_SKETCHES_PER_MERGE = 512

# Expand each entry to one row per dimension. Requests, dates and servers only need distinct counts,
# so entry counts and timestamps use only the hour rows, which form at most 24 groups per client.
_FACET_STACK_EXPR = """stack(4,
    request, NULL,     NULL,      NULL, NULL,   NULL,
    NULL,    log_date, NULL,      NULL, NULL,   NULL,
    NULL,    NULL,     server_id, NULL, NULL,   NULL,
    NULL,    NULL,     NULL,      hour, status, datetime
) AS (request, log_date, server_id, hour, status, datetime)"""


def profile_clients(entries: DataFrame) -> DataFrame:
    """Summarize each IP: volume, errors, first and last seen, distinct counts and peak hour."""
    facet_counts_df = aggregate(
        entries.selectExpr("ip", _FACET_STACK_EXPR),
        ["ip", "request", "log_date", "server_id", "hour"],
        "count(hour) AS n",
        f"count_if({IS_ERROR}) AS n_errors",
        "min(datetime) AS first_seen",
        "max(datetime) AS last_seen",
    )
    return aggregate(
        facet_counts_df,
        ["ip"],
        "sum(nvl2(hour, n, 0)) AS n",
        "sum(nvl2(hour, n_errors, 0)) AS n_errors",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
        "count(log_date) AS n_days",
        "count(server_id) AS n_servers",
        "count(request) AS n_distinct_requests",
        # Pack count and hour (earliest wins ties) into one number to keep this a hash aggregate.
        "int(23 - max(n * 24 + 23 - hour) % 24) AS usual_hour",
    )


def profile_clients_daily(entries: DataFrame) -> DataFrame:
    """Summarize activity per IP and date."""
    status_counts_df = aggregate(
        entries,
        ["ip", "log_date", "status"],
        "count(*) AS n",
        "bit_or(shiftleft(1, hour)) AS hours",
    )
    return aggregate(
        status_counts_df,
        ["ip", "log_date"],
        "sum(n) AS n_requests",
        "bit_count(bit_or(hours)) AS n_hours",
        "count(*) AS n_statuses",
        f"sum(if({IS_ERROR}, n, 0)) / sum(n) AS error_share",
    )


def estimate_distinct_clients(entries: DataFrame) -> DataFrame:
    """Estimate distinct IPs per weekday and hour, per weekday, per hour and overall.

    Each entry updates one of 168 HyperLogLog sketches, which are merged for the coarser groups.
    """
    sketches_df = aggregate(
        entries,
        ["day_of_week", "hour"],
        "count(*) AS n",
        f"hll_sketch_agg(ip, {_HLL_REGISTER_BITS}) AS sketch",
    )
    return sketches_df.cube("day_of_week", "hour").agg(
        expr("sum(n) AS n"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_clients"),
    )


def estimate_heavy_hitters(
    entries: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find every IP that accounts for at least `min_share` of all entries or of error entries.

    Only fixed-size sketches are shuffled, regardless of IP cardinality, and they are merged in two
    stages. Estimates are within 0.035% of the scope's total.
    """
    threshold = min_share - _SKETCH_ERROR
    if threshold < _SKETCH_ERROR:
        raise ValueError(
            f"shares below {2 * _SKETCH_ERROR} are lost in the sketch's error"
        )
    scoped_df = entries.selectExpr(
        "ip",
        f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS merge_group",
        f"explode(if({IS_ERROR}, array('all', 'errors'), array('all'))) AS scope",
    )
    partial_df = aggregate(
        scoped_df,
        ["scope", "merge_group"],
        "count(*) AS n",
        f"approx_top_k_accumulate(ip, {_MAX_TRACKED_CLIENTS}) AS sketch",
    )
    merged_df = aggregate(
        partial_df,
        ["scope"],
        "sum(n) AS n_total",
        f"approx_top_k_combine(sketch, {_MAX_TRACKED_CLIENTS}) AS sketch",
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_CLIENTS})) AS (ip, n_estimate)"
    return merged_df.selectExpr("scope", top_k_expr, "n_total").where(
        f"n_estimate >= {threshold}D * n_total"
    )
