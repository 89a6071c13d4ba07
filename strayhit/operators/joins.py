"""Lookup joins that handle data skew by broadcasting or salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from strayhit.operators.frames import count_by, get_shuffle_partitions
from strayhit.storage import Measured, checkpoint_with_metrics

SALT_COLUMN = "_salt"

# Splits much smaller than a task keep partitions balanced even when several hash to the same one.
_SPLITS_PER_TASK = 8


def lookup_join(
    df: DataFrame,
    lookup: Measured,
    on: Sequence[str],
    how: str = "inner",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join of `df` to a lookup table with at most a few rows per join key.

    A small table is broadcast, so `df` is not shuffled. Otherwise `df` is scanned twice: once
    to find its hot keys, and once for a shuffle join in which those keys are salted. If `df` is
    expensive to compute, pass a cheaper DataFrame with the same keys as `hot_in`.
    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if lookup.is_small:
        return _null_safe_join(df, lookup.frame, on, how, "broadcast")
    n_splits = _SPLITS_PER_TASK * get_shuffle_partitions(df)
    salted_df, salted_lookup_df = salt_hot_keys(df, lookup.frame, on, n_splits, hot_in)
    return _null_safe_join(
        salted_df, salted_lookup_df, [*on, SALT_COLUMN], how, "merge"
    ).drop(SALT_COLUMN)


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    shares: int,
    hot_in: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides, limiting each salted key to about 1/`shares` of `df`.

    Rows with a hot key are salted by a hash of their content, which is deterministic across task
    retries, and the matching rows in `lookup_df` are replicated for each salt. Fewer than `shares`
    keys can be hot, which bounds the broadcast size.
    """
    if shares <= 1:
        return df.withColumn(SALT_COLUMN, lit(0)), lookup_df.withColumn(
            SALT_COLUMN, lit(0)
        )
    key_counts = checkpoint_with_metrics(
        count_by(df if hot_in is None else hot_in, on), "sum(n) AS total"
    )
    split_size = (key_counts.metrics["total"] or 0) // shares + 1
    hot_keys_df = key_counts.frame.where(f"n > {split_size}").selectExpr(
        *on, f"int(ceil(n / {split_size})) AS _salts"
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = _null_safe_join(side_df, hot_keys_df, on, "left", "broadcast")
        return joined_df.withColumn(SALT_COLUMN, expr(salt_expr)).drop("_salts")

    return (
        add_salt(df, "int(pmod(xxhash64(*), coalesce(_salts, 1)))"),
        add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
    )


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, join_hint: str
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in on}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    right_df = lookup_df.withColumnsRenamed(key_aliases).hint(join_hint)
    return df.join(right_df, expr(condition), how).drop(*key_aliases.values())
