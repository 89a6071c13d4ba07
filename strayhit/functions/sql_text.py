"""Builders for SQL literals, window clauses and other general-purpose SQL fragments."""

from collections.abc import Iterable, Sequence
from datetime import date


def double_literal(number: float | None) -> str:
    """Format a float as a SQL double without losing precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def string_literals(names: Iterable[str]) -> str:
    """Format names as comma-separated string literals. The names are not escaped."""
    return ", ".join(f"'{name}'" for name in names)


def date_literals(dates: Iterable[date]) -> str:
    """Format dates as comma-separated date literals."""
    return ", ".join(f"DATE '{day}'" for day in dates)


def long_array_literal(numbers: Iterable[int]) -> str:
    """Format integers as an `ARRAY<BIGINT>` literal."""
    return (
        f"CAST(array({', '.join(f'{number}L' for number in numbers)}) AS ARRAY<BIGINT>)"
    )


def count_below(bounds: str, max_size: int, value: str) -> str:
    """Count the elements of the ascending array `bounds` below `value`, using binary search."""
    step_sizes = ", ".join(
        str(1 << bit) for bit in reversed(range(max(max_size, 1).bit_length()))
    )
    step_expr = (
        f"if(get({bounds}, _found + _step - 1) < {value}, _found + _step, _found)"
    )
    return f"aggregate(array({step_sizes}), 0, (_found, _step) -> {step_expr})"


def over_clause(
    keys: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the `OVER` clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def over_preceding_rows(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build an `OVER` clause whose frame covers all rows before the current row."""
    return over_clause(
        keys, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )


def unpivot_features(features: Sequence[str]) -> str:
    """Build a generator expression that unpivots integer columns into `(feature, value)` rows."""
    structs = (
        f"named_struct('feature', '{name}', 'value', bigint({name}))"
        for name in features
    )
    return f"inline(array({', '.join(structs)}))"
