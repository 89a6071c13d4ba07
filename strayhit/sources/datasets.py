"""Schemas and readers for the input tables, each stored as a `NAME.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_lines": "line_id BIGINT, server_id BIGINT, collected_on DATE, line STRING",
    "log_messages": "message_id BIGINT, received_at TIMESTAMP, server_id BIGINT, payload BINARY",
    "csv_records": "record_id BIGINT, file_name STRING, csv_text STRING",
    "csv_file_lines": "line_id BIGINT, file_id BIGINT, line STRING",
    "request_records": (
        "request_id BIGINT, exported_at TIMESTAMP, "
        "ip STRING, datetime STRING, request STRING, status STRING"
    ),
    "web_servers": "server_id BIGINT, host_name STRING, contamination DOUBLE",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table whose first column is unique, with enough partitions to parse it in parallel.

    Parsing costs several times as much as a shuffle, so a scan that would leave most cores idle
    is repartitioned first. A large table is never shuffled.
    """
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])
