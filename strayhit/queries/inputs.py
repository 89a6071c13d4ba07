"""Inputs shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from strayhit.forest import Detection
from strayhit.operators.frames import count_by
from strayhit.operators.parsing import FEATURES, parse_lines, parse_messages
from strayhit.plans.reports import Report
from strayhit.sources.datasets import read_for_parsing


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw access log lines."""
    return read_for_parsing(spark, data_dir, "access_lines")


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of the CSV exports."""
    return read_for_parsing(spark, data_dir, "csv_records")


def history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Parse the historical access logs and select `columns` followed by the features."""
    return parse_lines(access_lines(spark, data_dir)).selectExpr(*columns, *FEATURES)


def compute_history_counts(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Count historical entries, grouped by `keys` and the features."""
    return count_by(history(spark, data_dir, *keys), [*keys, *FEATURES])


def run_history_detection(spark: SparkSession, data_dir: str) -> Detection:
    """Run the default detection on historical counts, for callers that need no row-level data."""
    return Detection.of_counts(compute_history_counts(spark, data_dir))


def build_history_report(spark: SparkSession, data_dir: str, *columns: str) -> Report:
    """Build a report on historical entries with default settings, including the given columns."""
    return Report.of(history(spark, data_dir, *columns))


def read_received_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the received messages as a batch DataFrame and parse them into entries."""
    return parse_messages(read_for_parsing(spark, data_dir, "log_messages"))
