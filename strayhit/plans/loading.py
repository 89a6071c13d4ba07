"""Load raw logs into a typed table and quarantine the rejected rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from strayhit.operators.csv_logs import classify_records
from strayhit.operators.frames import with_columns
from strayhit.operators.parsing import (
    DEFAULT_PARSE_OPTIONS,
    ParseOptions,
    classify_lines,
)
from strayhit.sources.csv_files import read_csv_records
from strayhit.sources.tables import Table, write_routed_tables

LINE_TABLE_SCHEMAS = {
    "requests": (
        "line_id BIGINT, server_id BIGINT, ip STRING, datetime TIMESTAMP, "
        "local_time TIMESTAMP_NTZ, log_date DATE, request STRING, status BIGINT, log_month DATE"
    ),
    "quarantine": "line_id BIGINT, server_id BIGINT, outcome STRING, raw_line STRING",
}
CSV_TABLE_SCHEMAS = {
    "requests": (
        "record_id BIGINT, file_name STRING, layout STRING, "
        "ip STRING, request STRING, hour INT, day_of_week INT, status BIGINT"
    ),
    "quarantine": (
        "record_id BIGINT, file_name STRING, layout STRING, outcome STRING, raw_record STRING"
    ),
}


class LoadResult(NamedTuple):
    """The output tables of a load. Every input row is written to exactly one of them."""

    requests: Table
    quarantine: Table

    def read_all(self) -> DataFrame:
        """Return the union of both tables, with `outcome` set to `loaded` for the requests."""
        loaded = self.requests.read().selectExpr("*", "'loaded' AS outcome")
        return loaded.unionByName(self.quarantine.read(), allowMissingColumns=True)


def load_lines(
    lines: DataFrame, output_dir: str, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> LoadResult:
    """Parse `lines` once and write both tables under `output_dir`, overwriting any previous load.

    The requests are partitioned by `log_month` to allow partition pruning on time ranges.
    """
    classified = classify_lines(lines, options).withColumnRenamed("line", "raw_line")
    rows = with_columns(classified, log_month="trunc(log_date, 'month')")
    route_expr = "if(outcome = 'entry', 'requests', 'quarantine')"
    return LoadResult(
        **write_routed_tables(
            rows,
            f"{output_dir}/access_logs",
            route_expr,
            LINE_TABLE_SCHEMAS,
            "log_month",
        )
    )


def load_csv(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> LoadResult:
    """Load raw CSV records, from a DataFrame or a directory, into request and quarantine tables."""
    records = (
        source if isinstance(source, DataFrame) else read_csv_records(spark, source)
    )
    rows = classify_records(records).withColumnRenamed("csv_text", "raw_record")
    route_expr = "if(outcome = 'loaded', 'requests', 'quarantine')"
    return LoadResult(
        **write_routed_tables(
            rows, f"{output_dir}/csv_logs", route_expr, CSV_TABLE_SCHEMAS
        )
    )
