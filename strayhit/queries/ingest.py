"""Queries that parse, validate and load logs."""

from pyspark.sql import DataFrame, SparkSession

from strayhit.operators import parsing, quality
from strayhit.operators.csv_logs import infer_column_types, parse_records
from strayhit.operators.exports import latest_versions
from strayhit.operators.frames import aggregate
from strayhit.operators.grammars import REQUIRED_FIELDS, WIDE_GRAMMAR
from strayhit.operators.parsing import FEATURES
from strayhit.plans.loading import load_csv, load_lines
from strayhit.plans.request_table import RequestTable
from strayhit.plans.traffic_counts import (
    TrafficCounts,
    count_across_sources,
    list_delivery_dates,
)
from strayhit.queries.inputs import (
    access_lines,
    csv_records,
    history,
    read_received_entries,
)
from strayhit.sources.datasets import read_table
from strayhit.storage import new_output_folder


def extract_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four raw text fields from each line that matches the grammar."""
    return parsing.extract_fields(access_lines(spark, data_dir)).select(
        "line_id", *REQUIRED_FIELDS
    )


def type_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the timestamp and status of each exported record; invalid values become null."""
    return parsing.cast_fields(read_table(spark, data_dir, "request_records")).select(
        "request_id",
        "exported_at",
        "datetime",
        "local_time",
        "offset_minutes",
        "status",
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's IP and features: hour and weekday in the logged local time, and status."""
    return history(spark, data_dir, "line_id", "ip")


def parse_wide_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines with the wide grammar, which accepts byte counts, user names and IPv6."""
    return parsing.parse_wide_lines(
        access_lines(spark, data_dir), WIDE_GRAMMAR
    ).selectExpr(
        "line_id",
        "ip AS client",
        "user_name",
        "datetime",
        "request",
        "status",
        "size_bytes",
        "referrer",
        "agent",
    )


def strict_delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parse failures in each server's daily log and whether it passes strict validation."""
    return quality.validate_deliveries(access_lines(spark, data_dir))


def dropped_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lines that do not match the grammar, grouped by pattern."""
    return quality.summarize_unmatched_patterns(access_lines(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each server's delivery lag, which is a lower bound on alert latency."""
    return quality.compute_delivery_lag_stats(read_received_entries(spark, data_dir))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name and narrowest data type of each column in each CSV export."""
    return infer_column_types(csv_records(spark, data_dir))


def load_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log lines into request and quarantine tables, and return each line's outcome."""
    result = load_lines(
        access_lines(spark, data_dir), new_output_folder(spark, "line-load")
    )
    return result.read_all().select(
        "line_id",
        "server_id",
        "outcome",
        "ip",
        "datetime",
        "local_time",
        "log_date",
        "request",
        "status",
        "raw_line",
    )


def load_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports into feature and quarantine tables, and return each record's outcome."""
    result = load_csv(
        spark, csv_records(spark, data_dir), new_output_folder(spark, "csv-load")
    )
    return result.read_all().select(
        "record_id", "file_name", "layout", "outcome", "ip", "request", *FEATURES
    )


def incremental_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic count table in two runs: a backfill, then the latest delivery.

    The second run receives the full input and skips the deliveries that are already merged.
    """
    lines = access_lines(spark, data_dir)
    counts = TrafficCounts(spark, new_output_folder(spark, "traffic-counts"))
    for latest_date in list_delivery_dates(read_table(spark, data_dir, "access_lines"))[
        -1:
    ]:
        counts.merge(lines.where(f"collected_on < DATE '{latest_date}'"))
    counts.merge(lines)
    return counts.read()


def upsert_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports in two chronological batches and return the latest row per request."""
    records = read_table(spark, data_dir, "request_records")
    split_seconds = (
        aggregate(records, [], "bigint(avg(unix_seconds(exported_at)))").first()[0] or 0
    )
    table = RequestTable(spark, new_output_folder(spark, "request-table"))
    table.upsert(
        records.where(f"exported_at < timestamp_seconds({split_seconds})"), run_id=1
    )
    table.upsert(
        records.where(f"exported_at >= timestamp_seconds({split_seconds})"), run_id=2
    )
    return table.read()


def source_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature vectors across text logs, messages, CSV and deduplicated gateway exports."""
    exports = parsing.parse_fields(read_table(spark, data_dir, "request_records"))
    return count_across_sources(
        {
            "lines": history(spark, data_dir),
            "messages": read_received_entries(spark, data_dir),
            "csv": parse_records(csv_records(spark, data_dir)),
            "exported": latest_versions(exports, "hour", "day_of_week"),
        }
    )
