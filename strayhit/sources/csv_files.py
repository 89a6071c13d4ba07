"""Read raw records from CSV directories, and write tables as CSV files with a header."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strayhit.functions.csv_cells import CELL_PATTERN, QUOTED_TEXT_PATTERN
from strayhit.operators.frames import aggregate, with_columns
from strayhit.operators.joins import lookup_join
from strayhit.operators.ordering import with_preceding_aggregates
from strayhit.sources import text_files
from strayhit.sources.tables import Table
from strayhit.storage import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    scratch_tables,
)

_LINE_KEY = ["file_path", "line_no"]
_LINES_PER_CHUNK = 4_096

# Match well-formed lines that open a quoted field, continue one, or close one and end the record.
_OPENS_QUOTED_FIELD = (
    rf"""line RLIKE r'^(?:{CELL_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'"""
)
_CONTINUES_QUOTED_FIELD = rf"""line RLIKE r'^{QUOTED_TEXT_PATTERN}(?:",(?:{CELL_PATTERN},)*+"{QUOTED_TEXT_PATTERN})?\z'"""
_CLOSES_QUOTED_FIELD = (
    rf"""line RLIKE r'^{QUOTED_TEXT_PATTERN}"(?:,{CELL_PATTERN})*+\r?\z'"""
)

# Round-trip strings exactly, including quotes, surrounding whitespace and embedded line breaks.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CsvTable(Table):
    """A table stored as CSV files, each with a header row."""

    def overwrite(self, df: DataFrame) -> None:
        df.selectExpr(*self.columns).write.mode("overwrite").options(
            **_LOSSLESS_CSV_OPTIONS
        ).csv(self.path)

    def read_folders(self, paths: list[str]) -> DataFrame:
        # By default Spark also reads a quoted empty field as null, because it matches `nullValue`.
        null_sentinel = uuid.uuid4().hex
        return self.spark.read.options(**_LOSSLESS_CSV_OPTIONS).csv(
            paths, self.schema, nullValue=null_sentinel
        )


def read_csv_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every file under `input_dir` as `record_id`, `file_name`, `csv_text` and `is_header`.

    `record_id` is the line number at which the record starts in its file.

    Spark's CSV reader applies one header to all files, and cannot split a file in multiline mode.
    This reader splits files like plain text and reassembles multiline records of any length from
    their content alone: lines are merged if they form one correctly quoted record with as many
    fields as the header. Any other line is a separate record, so a truncated record or an
    unbalanced quote does not affect other records. The only text that is materialized is that of
    headers and multiline records.
    """
    raw_lines = text_files.with_read_order(
        text_files.read_log_files(spark, input_dir).drop("server_id")
    )
    with scratch_tables(spark) as materialize:
        line_flags = materialize(_classify_line_quoting(raw_lines))
        offsets = text_files.compute_line_offsets(line_flags)
        line_map = checkpoint_with_metrics(
            _get_header_and_multiline_rows(
                text_files.with_line_numbers(line_flags, offsets)
            )
        )

    lines = text_files.with_line_numbers(raw_lines, offsets)
    assembled_df = aggregate(
        lookup_join(lines, line_map, _LINE_KEY),
        ["first AS line_no", "file_path"],
        "array_join(sort_array(collect_list(struct(line_no, line))).line, char(10)) AS line",
    )
    strip_cr_expr = "if(endswith(line, char(13)), left(line, length(line) - 1), line)"
    record_exprs = (
        "line_no AS record_id",
        "file_path AS file_name",
        f"{strip_cr_expr} AS csv_text",
    )
    single_line_df = lookup_join(lines, line_map, _LINE_KEY, "left_anti").selectExpr(
        *record_exprs, "false"
    )
    return (
        checkpoint(assembled_df)
        .selectExpr(*record_exprs, "line_no = 1 AS is_header")
        .union(single_line_df)
    )


def _classify_line_quoting(lines: DataFrame) -> DataFrame:
    """Flag whether each line can open, continue or close a quoted field, and count its delimiters.

    `outside` and `inside` are the counts if the line starts outside or inside a quoted field.
    """

    def count_char(text_expr: str, char: str) -> str:
        return f"(octet_length({text_expr}) - octet_length(replace({text_expr}, '{char}')))"

    def count_delimiters(text_expr: str) -> str:
        return count_char(f"""regexp_replace({text_expr}, '"[^"]*+"?', '')""", ",")

    quote_counts = with_columns(lines, n_quotes=count_char("line", '"'))
    classified_df = quote_counts.selectExpr(
        "*",
        "n_quotes % 2 = 1 AS is_odd",
        f"is_odd AND {_OPENS_QUOTED_FIELD} AS opens",
        f"is_odd AND {_CLOSES_QUOTED_FIELD} AS closes",
        f"n_quotes = 0 OR NOT is_odd AND {_CONTINUES_QUOTED_FIELD} AS continues",
    )
    return with_columns(
        classified_df,
        outside=f"if(opens OR split = 0, {count_delimiters('line')}, 0)",
        inside=f"if(closes OR continues AND n_quotes > 0, {count_delimiters('char(34) || line')}, 0)",
    ).drop("line", "n_quotes")


def _get_header_and_multiline_rows(line_flags: DataFrame) -> DataFrame:
    """Map each line of a header or multiline record to the record's starting line, `first`."""
    first_lines = line_flags.where("line_no = 1")
    header_rows = first_lines.selectExpr(*_LINE_KEY, "line_no AS first")
    odd_quote_lines = checkpoint_with_metrics(
        line_flags.where("is_odd").select(*_LINE_KEY, "opens", "closes")
    )
    if not odd_quote_lines.n_rows:
        return header_rows

    # A multiline record spans from one line with an odd number of quotes to the next such line.
    lag_exprs = {"previous": "struct(file_path, line_no, opens)"}
    spans = with_preceding_aggregates(
        odd_quote_lines.frame,
        odd_quote_lines.n_rows,
        _LINE_KEY,
        {"place": "1"},
        lag_exprs,
    ).selectExpr(
        "file_path",
        "place",
        "previous.line_no AS first",
        "line_no AS last",
        "closes AND previous.opens AND previous.file_path = file_path AS is_pair",
    )
    valid_spans = _filter_well_formed_spans(
        spans.where("is_pair"), line_flags, first_lines
    )
    spans = lookup_join(spans, valid_spans, ["place"], "left")

    # Some lines can either close or open a record. Consecutive ones alternate between the two.
    run_start_exprs = {"row_start": "if(fits, NULL, place)"}
    candidates = with_preceding_aggregates(
        spans, odd_quote_lines.n_rows, ["place"], latest=run_start_exprs, keep="fits"
    )
    multiline_rows = _explode_spans(
        candidates.where("(place - row_start) % 2 = 1")
    ).where("line_no > 1")
    return header_rows.union(multiline_rows.select(*header_rows.columns))


def _filter_well_formed_spans(
    spans: DataFrame, line_flags: DataFrame, first_lines: DataFrame
) -> Measured:
    """Return the `place` of each span that is correctly quoted and has the header's field count."""
    span_stats = aggregate(
        lookup_join(
            line_flags, checkpoint_with_metrics(_explode_spans(spans)), _LINE_KEY
        ),
        ["file_path", "place", "first"],
        "bool_and(is_odd OR continues) AS is_unbroken",
        "sum(if(line_no = first, outside, inside)) AS separators",
    )
    well_quoted_spans = checkpoint(span_stats.where("is_unbroken"))
    single_line_headers = first_lines.selectExpr(
        "file_path", "false AS is_span", "outside AS separators"
    )
    multiline_headers = well_quoted_spans.where("first = 1").selectExpr(
        "file_path", "true", "separators"
    )
    headers = single_line_headers.union(multiline_headers)
    header_widths = checkpoint_with_metrics(
        aggregate(headers, ["file_path"], "max_by(separators, is_span) AS separators")
    )
    valid_spans = lookup_join(
        well_quoted_spans, header_widths, ["file_path", "separators"]
    )
    return checkpoint_with_metrics(valid_spans.selectExpr("place", "true AS fits"))


def _explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per line, in two stages to avoid building large arrays."""
    chunks = with_columns(
        spans, step=f"explode(sequence(first, last, {_LINES_PER_CHUNK}))"
    )
    line_no_expr = f"explode(sequence(step, least(step + {_LINES_PER_CHUNK - 1}, last))) AS line_no"
    return chunks.selectExpr("file_path", line_no_expr, "place", "first")
