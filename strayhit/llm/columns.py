"""Column helpers and SQL expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def clean_text_column(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the `names` not in `excluded`. Matching is case-insensitive, as in Spark."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def pack_row_struct(df: DataFrame, excluded: Iterable[str] = ()) -> Column:
    """Pack the input columns into a `row` struct to avoid name collisions with operator columns."""
    return struct(*map(column, exclude_columns(df.columns, excluded))).alias("row")


def row_hash(df: DataFrame) -> Column:
    """Hash all columns whose types Spark can hash."""
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(*map(column, hashable_cols))


def rewrite_text(
    docs: DataFrame,
    text_col: str,
    rewrite: Callable[[DataFrame], DataFrame],
    added: Sequence[str],
) -> DataFrame:
    """Transform `text_col` with `rewrite` and append the `added` columns.

    `rewrite` receives the text as a non-null `text` column and the other columns under temporary
    aliases, which it must pass through. Those columns keep their original names and order in the
    output. A null text stays null, and an added column replaces an existing one of the same name.
    """
    names = exclude_columns(docs.columns, added)
    aliases = {
        name: f"_carried{i}"
        for i, name in enumerate(exclude_columns(names, [text_col]))
    }
    input_df = docs.select(
        clean_text_column(text_col).alias("text"),
        column(text_col).isNotNull().alias("_has_text"),
        *(column(name).alias(alias) for name, alias in aliases.items()),
    )
    text_expr = "if(_has_text, text, NULL)"
    restored_cols = (expr(aliases.get(name, text_expr)).alias(name) for name in names)
    return rewrite(input_df).select(*restored_cols, *added)


def let_binding(name: str, value: str, body: str) -> str:
    """Build SQL for `body` with `name` bound to `value`, evaluated once even inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"
