"""Parse CSV log exports from raw records with `record_id`, `file_name` and `csv_text`.

The record with the lowest id in a file is its header, and each file is parsed with its own header.
Sources that already identify headers can provide an `is_header` column, which saves two passes.
"""

from pyspark.sql import DataFrame

from strayhit.functions import csv_cells
from strayhit.functions.sql_text import string_literals
from strayhit.functions.text import parse_unsigned_long
from strayhit.functions.times import time_text_or_null
from strayhit.operators.frames import aggregate, evaluate_once, with_columns
from strayhit.operators.grammars import DEFAULT_GRAMMAR, REQUIRED_FIELDS
from strayhit.operators.joins import lookup_join
from strayhit.operators.parsing import FEATURES, cast_prechecked_fields
from strayhit.storage import checkpoint, checkpoint_with_metrics

# Each file uses the first layout whose columns all appear in its header.
LAYOUTS = {
    "lines": ("line",),
    "parsed": REQUIRED_FIELDS,
    "features": ("ip", *FEATURES),
}

_LAYOUT_COLUMNS = sorted({name for names in LAYOUTS.values() for name in names})
_IS_WELL_FORMED = "(cells IS NOT NULL AND array_size(cells) = width)"


def classify_records(records: DataFrame) -> DataFrame:
    """Return each data record with its `layout`, its `outcome` and, if loaded, its parsed values.

    `outcome` is `no_layout`, `malformed` (invalid quoting, or a different column count than the
    header), `bad_value` or `loaded`. The parsed values are `ip`, `request` and the features.
    """
    cell_exprs = {
        f"{name}_cell": csv_cells.parse_cell(f"get(cells, {name}_at)")
        for name in _LAYOUT_COLUMNS
    }
    df = with_columns(
        _extract_data_records(records, _with_layout(_extract_headers(records))),
        **cell_exprs,
    )

    # Each layout enters the line -> fields -> features pipeline at a different stage.
    df = DEFAULT_GRAMMAR.split_for_typing(df.withColumnRenamed("line_cell", "line"))
    df = with_columns(
        df,
        ip="coalesce(ip, ip_cell)",
        datetime=f"coalesce(datetime, {time_text_or_null('datetime_cell')})",
        request="coalesce(request, request_cell)",
        status="coalesce(status, status_cell)",
    )
    df = cast_prechecked_fields(df)
    for name in ("hour", "day_of_week"):
        df = evaluate_once(
            df, name, f"coalesce({name}, {parse_unsigned_long(f'{name}_cell')})"
        )

    outcome_expr = f"""CASE
        WHEN layout IS NULL THEN 'no_layout'
        WHEN NOT {_IS_WELL_FORMED} THEN 'malformed'
        WHEN hour <= 23 AND day_of_week <= 6 AND status IS NOT NULL THEN 'loaded'
        ELSE 'bad_value'
    END"""
    value_exprs = {
        "ip": "ip",
        "request": "request",
        "hour": "int(hour)",
        "day_of_week": "int(day_of_week)",
        "status": "status",
    }
    return df.selectExpr("*", f"{outcome_expr} AS outcome").selectExpr(
        *records.columns,
        "layout",
        "outcome",
        *(
            f"if(outcome = 'loaded', {expr}, NULL) AS {name}"
            for name, expr in value_exprs.items()
        ),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Return the data records that parse successfully, in any layout."""
    return classify_records(records).where("outcome = 'loaded'").drop("outcome")


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return each file's column names and types, inferred from all of its well-formed records."""
    headers = checkpoint(_extract_headers(records))
    column_keys = ["file_name", "column_index"]
    cells_df = (
        _extract_data_records(records, headers)
        .where(_IS_WELL_FORMED)
        .selectExpr("file_name", "posexplode(cells) AS (column_index, raw)")
        .selectExpr(*column_keys, f"{csv_cells.parse_cell('raw')} AS value")
    )
    column_stats_df = aggregate(
        cells_df,
        column_keys,
        f"max({csv_cells.value_type_rank('value')}) AS type_rank",
        "count(value) AS n_values",
        "count_if(value IS NULL) AS n_null",
    )
    column_names_df = headers.selectExpr(
        "file_name", "posexplode(names) AS (column_index, column_name)"
    )
    return column_names_df.join(column_stats_df, column_keys, "left").selectExpr(
        *column_keys,
        "column_name",
        f"array({string_literals(csv_cells.VALUE_TYPES)})[coalesce(type_rank, 0)] AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_null, 0) AS n_null",
    )


def _extract_headers(records: DataFrame) -> DataFrame:
    """Return one row per file with its `header_id`, column `names` and column count (`width`)."""
    if "is_header" in records.columns:
        headers = records.where("is_header")
    else:
        # Including the text in the aggregation would force Spark to sort all records.
        header_ids = checkpoint_with_metrics(
            aggregate(records, ["file_name"], "min(record_id) AS record_id")
        )
        headers = lookup_join(
            records, header_ids, ["file_name", "record_id"], "left_semi"
        )
    header_expr = f"{csv_cells.strip_byte_order_mark('csv_text')} AS header"
    header_text_df = headers.selectExpr(
        "file_name", "record_id AS header_id", header_expr
    )
    names_expr = f"transform({csv_cells.split_raw_cells('header')}, raw -> {csv_cells.parse_cell('raw')})"
    parsed_df = header_text_df.selectExpr(
        "file_name", "header_id", f"{names_expr} AS names"
    )
    return parsed_df.selectExpr("*", "array_size(names) AS width")


def _with_layout(headers: DataFrame) -> DataFrame:
    """Add the detected `layout` and a `COLUMN_at` index for each column that the layout uses."""

    def build_index_expr(name: str) -> str:
        matching_layouts = [
            layout for layout, names in LAYOUTS.items() if name in names
        ]
        return f"if(layout IN ({string_literals(matching_layouts)}), int(array_position(names, '{name}')) - 1, NULL)"

    when_clauses = (
        f"WHEN array_size(array_except(array({string_literals(names)}), names)) = 0 THEN '{layout}'"
        for layout, names in LAYOUTS.items()
    )
    headers = with_columns(headers, layout=f"CASE {' '.join(when_clauses)} END")
    return with_columns(
        headers, **{f"{name}_at": build_index_expr(name) for name in _LAYOUT_COLUMNS}
    )


def _extract_data_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-header records with their raw `cells` and their file's header metadata."""
    joined_df = lookup_join(
        records, checkpoint_with_metrics(headers.drop("names")), ["file_name"]
    )
    data_df = joined_df.where("record_id <> header_id")
    return evaluate_once(data_df, "cells", csv_cells.split_raw_cells("csv_text"))
