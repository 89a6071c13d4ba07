"""Streaming sources with the columns `message_id`, `received_at`, `server_id` and binary `payload`.

The streaming jobs accept any stream with this schema, so adapting another source only takes a
`select`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from strayhit.filesystem import is_file
from strayhit.sources.datasets import SCHEMAS
from strayhit.sources.text_files import (
    FILE_METADATA_COLUMNS,
    SERVER_ID_EXPR,
    TEXT_OPTIONS,
    number_lines,
)

# Cap the micro-batch size so that little work is lost if the job stops while processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def stream_messages(
    spark: SparkSession,
    path: str,
    max_files: int | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet message table, limiting batches by `max_files` if set, else `max_bytes`."""
    if is_file(spark, path):
        # The file source accepts only directories and globs, so express a single file as a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return (
        _build_stream_reader(spark, max_files, max_bytes)
        .schema(SCHEMAS["log_messages"])
        .parquet(path)
    )


def stream_log_files(
    spark: SparkSession,
    input_dir: str,
    max_files: int | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream new, fully written text files from a directory, with one message per line.

    `received_at` is the file's modification time. A streaming DataFrame cannot number its rows, so
    `ensure_message_ids` assigns `message_id` per micro-batch.
    """
    reader = (
        _build_stream_reader(spark, max_files, max_bytes)
        .schema("value STRING")
        .options(**TEXT_OPTIONS)
    )
    return reader.text(input_dir).selectExpr(
        *FILE_METADATA_COLUMNS,
        "_metadata.file_modification_time AS received_at",
        f"{SERVER_ID_EXPR} AS server_id",
        "binary(value) AS payload",
    )


def ensure_message_ids(batch_df: DataFrame) -> DataFrame:
    """Ensure that a complete micro-batch has `message_id`, `file_path` and `line_no` columns.

    A log line's ID depends only on its file path and line number, so it is stable across restarts.
    Messages that already have an ID keep it, and get a null `file_path` and `line_no`.
    """
    if "message_id" in batch_df.columns:
        return batch_df.selectExpr(
            "*", "string(NULL) AS file_path", "bigint(NULL) AS line_no"
        )
    message_id_expr = "shiftright(xxhash64(file_path), 1) + line_no AS message_id"
    return number_lines(batch_df).selectExpr("*", message_id_expr)


def _build_stream_reader(
    spark: SparkSession, max_files: int | None, max_bytes: int
) -> DataStreamReader:
    if max_files is not None:
        return spark.readStream.option("maxFilesPerTrigger", max_files)
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)
