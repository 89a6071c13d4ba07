"""Queries that run a streaming job until it has processed all available messages."""

from pyspark.sql import DataFrame, SparkSession

from strayhit.queries.inputs import history
from strayhit.sources.datasets import read_table, table_path
from strayhit.sources.streams import stream_messages
from strayhit.storage import new_output_folder
from strayhit.streaming.bursts import ErrorBursts
from strayhit.streaming.ingest import MessageDecoder, RequestIngest
from strayhit.streaming.job import StreamJob
from strayhit.streaming.monitors import AlertMonitor, NoveltyMonitor, ServerLabeller
from strayhit.streaming.notifications import AlertThrottle
from strayhit.streaming.refit import DailyRefitMonitor
from strayhit.streaming.retransmits import RetransmitFilter
from strayhit.streaming.statistics import (
    AlertRate,
    ChartCounts,
    FeatureStats,
    StatusWindows,
)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append parsed live requests and their features to a table."""
    return _run_stream_job(spark, data_dir, RequestIngest)


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a log line, with a rejection reason if it is invalid."""
    return _run_stream_job(spark, data_dir, MessageDecoder)


def stream_drop_retransmits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop messages that duplicate one sent within the previous minute."""
    deduplicated = _run_stream_job(spark, data_dir, RetransmitFilter)
    return deduplicated.selectExpr(
        "* EXCEPT (payload)", "octet_length(payload) AS n_bytes"
    )


def stream_chart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts for the hour and weekday charts."""
    return _run_stream_job(spark, data_dir, ChartCounts)


def stream_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean, standard deviation and range of each feature per server."""
    return _run_stream_job(spark, data_dir, FeatureStats)


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, errors and late arrivals per server in sliding ten-minute windows."""
    return _run_stream_job(spark, data_dir, StatusWindows)


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more failed requests from one IP, with gaps of at most a minute."""
    return _run_stream_job(spark, data_dir, ErrorBursts)


def live_monitor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live requests flagged by a detector fitted on historical logs."""
    return _run_stream_job(spark, data_dir, AlertMonitor, history(spark, data_dir))


def live_monitor_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live requests that are anomalous among those received on the same date."""
    return _run_stream_job(spark, data_dir, DailyRefitMonitor)


def stream_unseen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live requests whose hour, weekday and status combination is not in historical logs."""
    return _run_stream_job(spark, data_dir, NoveltyMonitor, history(spark, data_dir))


def stream_server_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each live request using its server's detector and contamination."""
    historical_entries = history(spark, data_dir, "server_id")
    servers = read_table(spark, data_dir, "web_servers")
    return _run_stream_job(spark, data_dir, ServerLabeller, historical_entries, servers)


def stream_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly fraction of live requests that trigger an alert."""
    return _run_stream_job(spark, data_dir, AlertRate, history(spark, data_dir))


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle live alerts to at most one notification per IP every 15 minutes."""
    return _run_stream_job(spark, data_dir, AlertThrottle, history(spark, data_dir))


def _run_stream_job(
    spark: SparkSession, data_dir: str, job: type[StreamJob], *inputs: DataFrame
) -> DataFrame:
    messages = stream_messages(spark, table_path(data_dir, "log_messages"))
    return job(spark, new_output_folder(spark, job.__name__), *inputs).catch_up(
        messages
    )
