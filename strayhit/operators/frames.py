"""Helpers for writing DataFrame transformations with SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count per key in column `n`."""
    return aggregate(df, keys, "count(*) AS n")


def with_columns(df: DataFrame, /, **column_exprs: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions over the existing ones."""
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def evaluate_once(df: DataFrame, name: str, expr: str | Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into every predicate that it pushes down. Generator
    output blocks predicate pushdown, and a single-element `explode` has negligible overhead.
    """
    column = F.expr(expr) if isinstance(expr, str) else expr
    return df.withColumn(name, explode(array(column)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
