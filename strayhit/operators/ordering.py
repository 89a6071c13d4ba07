"""Running totals, ranking and sessionization without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_json, lit

from strayhit.functions.sql_text import count_below, over_clause, over_preceding_rows
from strayhit.functions.times import floor_to_multiple
from strayhit.operators.frames import (
    aggregate,
    evaluate_once,
    get_shuffle_partitions,
    with_columns,
)
from strayhit.operators.joins import lookup_join
from strayhit.storage import Measured, checkpoint, checkpoint_with_metrics

MIN_ROWS_PER_RANGE = 40_000

_SAMPLES_PER_RANGE = 64


def with_preceding_aggregates(
    df: DataFrame,
    n_rows: int,
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    keep: str = "true",
) -> DataFrame:
    """Add aggregates over all preceding rows in a global ordering, excluding the current row.

    `sums` and `latest` map new column names to SQL expressions: `sums` gives running totals and
    `latest` the last non-null value. All rows are aggregated, but only those matching the `keep`
    predicate are returned. `order_by` must uniquely identify each row.

    The data is range-partitioned evenly, even if that splits a key; the approximate `n_rows` only
    sets the number of ranges. Each range is aggregated locally, then combined with the totals of
    earlier ranges. Sampling the bounds scans `df` an extra time, so pass a materialized DataFrame.
    """
    sums, latest = sums or {}, latest or {}
    n_ranges = min(get_shuffle_partitions(df), max(n_rows // MIN_ROWS_PER_RANGE, 1))
    local_window = over_preceding_rows(["_range"], order_by)
    partial_df = checkpoint(
        _with_range_id(df, n_rows, n_ranges, order_by)
        .repartitionById(n_ranges, "_range")
        .selectExpr(
            "*",
            *(
                f"coalesce(sum({expr}) {local_window}, 0) AS {name}"
                for name, expr in sums.items()
            ),
            *(
                f"last({expr}, true) {local_window} AS {name}"
                for name, expr in latest.items()
            ),
            f"lead(_range) {over_clause(['_range'], order_by)} IS NULL AS _ends_range",
        )
        .where(f"({keep}) OR _ends_range")
    )

    # This unpartitioned window only processes one row per range.
    global_window = over_preceding_rows([], ["_range"])
    carryover_df = partial_df.where("_ends_range").selectExpr(
        "_range",
        *(
            f"sum({name} + {expr}) {global_window} AS _carried_{name}"
            for name, expr in sums.items()
        ),
        *(
            f"last(coalesce({expr}, {name}), true) {global_window} AS _carried_{name}"
            for name, expr in latest.items()
        ),
    )
    return (
        partial_df.where(keep)
        .join(broadcast(carryover_df), "_range")
        .selectExpr(
            *df.columns,
            *(f"{name} + coalesce(_carried_{name}, 0) AS {name}" for name in sums),
            *(f"coalesce({name}, _carried_{name}) AS {name}" for name in latest),
        )
    )


def _with_range_id(
    df: DataFrame, n_rows: int, n_ranges: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign each row a `_range` partition ID using sampled bounds.

    Spark's range partitioning would do the same, but a window on its partition IDs shuffles again.
    """
    if n_ranges == 1:
        return evaluate_once(df, "_range", "0")
    sort_key = (
        f"struct({', '.join(f'{expr} AS _{i}' for i, expr in enumerate(order_by))})"
    )
    n_samples = _SAMPLES_PER_RANGE * n_ranges
    keys_df = df.selectExpr(f"{sort_key} AS key")
    sample_df = keys_df.sample(min(n_samples / n_rows, 1.0), seed=0).limit(
        8 * n_samples
    )
    bound_expr = f"get(keys, int(i / {n_ranges} * size(keys)))"
    bounds_expr = f"transform(sequence(1, {n_ranges - 1}), i -> {bound_expr})"
    sorted_keys_df = aggregate(sample_df, [], "sort_array(collect_list(key)) AS keys")
    bounds_json = lit(sorted_keys_df.selectExpr(f"to_json({bounds_expr})").first()[0])
    with_bounds_df = df.withColumn(
        "_bounds", from_json(bounds_json, sorted_keys_df.schema["keys"].dataType)
    )
    return with_columns(
        with_bounds_df, _range=count_below("_bounds", n_ranges - 1, sort_key)
    ).drop("_bounds")


def with_running_count(
    counts: Measured, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `n_before`, the sum of `n` over a group's preceding rows, and the group's `n_total`."""
    if counts.is_small:
        return counts.frame.selectExpr(
            "*",
            f"coalesce(sum(n) {over_preceding_rows(keys, order_by)}, 0) AS n_before",
            f"sum(n) {over_clause(keys)} AS n_total",
        )
    running_df = with_preceding_aggregates(
        counts.frame, counts.n_rows, [*keys, *order_by], sums={"n_before": "n"}
    )
    if not keys:
        total = counts.frame.agg(F.sum("n")).first()[0]
        return running_df.withColumn("n_total", lit(total).cast("bigint"))
    group_stats = checkpoint_with_metrics(
        aggregate(running_df, keys, "min(n_before) AS _start", "sum(n) AS n_total")
    )
    joined_df = lookup_join(running_df, group_stats, keys)
    return joined_df.withColumn("n_before", F.expr("n_before - _start")).drop("_start")


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    min_size: int = 1,
    weight: str = "1",
) -> DataFrame:
    """Add `session_start`, starting a new session per key after more than `gap` idle seconds.

    Sessions whose total `weight` is below `min_size` are dropped.

    Rows in the same `gap`-second time bucket always share a session, so only each bucket's first
    and last timestamps are sorted. A key's window is thus bounded by time span, not row count.
    `time_col` must hold whole seconds. `df` is rescanned, so pass a materialized DataFrame.
    """
    bucketed_df = with_columns(
        df, _slot=floor_to_multiple(f"unix_seconds({time_col})", max(gap, 1))
    )
    buckets_df = aggregate(
        bucketed_df,
        [*keys, "_slot"],
        f"min({time_col}) AS first_at",
        f"max({time_col}) AS last_at",
        f"sum({weight}) AS size",
    )
    bucket_window = over_clause(keys, ["_slot"])
    idle_seconds = (
        f"unix_seconds(first_at) - unix_seconds(lag(last_at) {bucket_window})"
    )
    sessions_df = (
        buckets_df.selectExpr(
            "*", f"if({idle_seconds} <= {gap}, NULL, first_at) AS opens_at"
        )
        .selectExpr("*", f"max(opens_at) {bucket_window} AS session_start")
        .selectExpr(
            "*", f"sum(size) {over_clause([*keys, 'session_start'])} AS session_size"
        )
        .where(f"session_size >= {min_size}")
        .select(*keys, "_slot", "session_start")
    )
    return lookup_join(
        bucketed_df, checkpoint_with_metrics(sessions_df), [*keys, "_slot"]
    ).drop("_slot")
