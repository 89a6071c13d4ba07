"""Read and write plain and compressed log files. LF is the only line separator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from strayhit.functions.csv_cells import BYTE_ORDER_MARK
from strayhit.functions.sql_text import over_clause
from strayhit.operators.frames import aggregate
from strayhit.operators.joins import lookup_join
from strayhit.operators.ordering import with_running_count
from strayhit.storage import (
    Measured,
    checkpoint_with_metrics,
    attach_observation,
    pin_partitions,
)

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS file_path",
    "_metadata.file_block_start AS split",
)

_SPLIT_KEY = ("file_path", "split")
_RAW_SERVER_ID_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/server_id=', -1), '/', 1)"
)
# Check the characters first: a failed cast is slow, and would fail for every line of the file.
SERVER_ID_EXPR = f"if(btrim({_RAW_SERVER_ID_EXPR}, '-0123456789') = '', try_cast({_RAW_SERVER_ID_EXPR} AS BIGINT), NULL)"


def read_log_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under `input_dir` in one scan as `file_path`, `split`, `server_id` and `line`.

    Compression is inferred from the file extension. `split` is the starting byte offset of the
    input split that contains the line. `server_id` is parsed from a `server_id=N` directory in the
    path, and is null if there is none. Filters on `server_id` or `file_path` prune files.
    """
    raw_df = spark.read.options(**TEXT_OPTIONS).text(input_dir)
    return raw_df.selectExpr(
        *FILE_METADATA_COLUMNS, f"{SERVER_ID_EXPR} AS server_id", "value AS line"
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace `split` with `line_no`, the 1-based line number within the file.

    `lines` must be whole files, directly from a scan. They are neither materialized nor shuffled: a
    first pass counts the lines in each split. Line numbers do not depend on how files are split.
    """
    indexed_df = with_read_order(lines)
    return with_line_numbers(indexed_df, compute_line_offsets(indexed_df))


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add `read_order`, an index that is consecutive within a split and stable across actions."""
    return pin_partitions(lines.withColumn("read_order", monotonically_increasing_id()))


def compute_line_offsets(indexed_df: DataFrame) -> Measured:
    """Compute the `line_offset` of each split, which converts `read_order` to a line number."""
    splits = checkpoint_with_metrics(
        aggregate(indexed_df, _SPLIT_KEY, "count(*) AS n", "min(read_order) AS first")
    )
    running_counts = with_running_count(splits, ["file_path"], ["split"])
    return splits.derive(
        running_counts.selectExpr(*_SPLIT_KEY, "n_before + 1 - first AS line_offset")
    )


def with_line_numbers(indexed_df: DataFrame, offsets: Measured) -> DataFrame:
    """Replace `split` and `read_order` with `line_no`, for any subset of the rows `offsets` covers."""
    joined_df = lookup_join(indexed_df, offsets, _SPLIT_KEY)
    passthrough_expr = "* EXCEPT (split, read_order, line_offset)"
    return joined_df.selectExpr(passthrough_expr, "read_order + line_offset AS line_no")


def append_log_files(
    lines: DataFrame, output_dir: str, compression: str = "none"
) -> None:
    """Append the non-null lines to `output_dir` as UTF-8 files, partitioned by `server_id`."""

    def write_text_files(df: DataFrame, *partition_by: str) -> None:
        writer = (
            df.write.partitionBy(*partition_by)
            .mode("append")
            .option("maxRecordsPerFile", 0)
        )
        writer.text(output_dir, compression=compression, lineSep="\n")

    starts_with_bom = f"startswith(line, '{BYTE_ORDER_MARK}')"
    lines = lines.select("server_id", "line")
    observed_df, observation = attach_observation(
        lines, f"count_if({starts_with_bom}) AS n_marked"
    )
    write_text_files(observed_df.where(f"NOT {starts_with_bom}"), "server_id")

    # Readers strip a byte-order mark (BOM) at the start of a file. To preserve lines that begin
    # with a BOM, write them to separate files that start with an extra one.
    if observation.get["n_marked"]:
        is_first = f"row_number() {over_clause(['server_id', 'part'], ['line'])} = 1"
        prepend_bom_expr = f"concat(if({is_first}, '{BYTE_ORDER_MARK}', ''), line)"
        bom_lines = lines.where(starts_with_bom).withColumn(
            "part", spark_partition_id()
        )
        write_text_files(
            bom_lines.withColumn("line", expr(prepend_bom_expr)), "server_id", "part"
        )
