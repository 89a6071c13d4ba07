"""Triage queries for the batch report's anomalies: by client, path, time and contributing feature.

Most queries checkpoint a few narrow columns between fitting and labelling. Those that need the
request text re-parse the lines instead, which is cheaper than materializing most of the log again.
"""

from pyspark.sql import DataFrame, SparkSession

from strayhit.forest import Detection
from strayhit.operators import triage
from strayhit.operators.frames import aggregate
from strayhit.operators.parsing import FEATURES, parse_lines
from strayhit.queries.inputs import (
    history,
    compute_history_counts,
    run_history_detection,
    build_history_report,
)
from strayhit.sources.datasets import read_table
from strayhit.storage import checkpoint


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and IP addresses that would be flagged at each contamination level."""
    report = build_history_report(spark, data_dir, "ip")
    return triage.sweep_contamination(report.detection, report.entries)


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily median, 95th and 99th percentile scores, for monitoring threshold drift."""
    daily_counts = checkpoint(compute_history_counts(spark, data_dir, "log_date"))
    detection = Detection.of_counts(aggregate(daily_counts, FEATURES, "sum(n) AS n"))
    return triage.compute_daily_score_quantiles(detection, daily_counts)


def top_anomalies_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most anomalous requests per date, with their raw log lines."""
    report = build_history_report(spark, data_dir, "line_id", "log_date")
    top_anomalies = triage.build_daily_review_list(report.detection, report.entries)
    enriched_df = triage.with_raw_lines(
        top_anomalies, read_table(spark, data_dir, "access_lines")
    )
    return enriched_df.select("log_date", "place", "line_id", "line", "score")


def anomalous_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the client IP addresses that sent flagged requests."""
    return triage.rank_clients(
        build_history_report(spark, data_dir, "ip", "datetime").labelled
    )


def anomalous_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flagged requests by HTTP method and path."""
    entries = history(spark, data_dir, "ip", "request")
    return triage.summarize_flagged_paths(
        run_history_detection(spark, data_dir), entries
    )


def anomaly_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged and total requests by weekday and hour."""
    return triage.count_by_hour_of_week(run_history_detection(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each IP address's flagged requests into incidents, so an attack is reported once."""
    report = build_history_report(
        spark, data_dir, "line_id", "server_id", "ip", "datetime"
    )
    return triage.group_incidents(report.anomalies)


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the same IP address's activity in the five minutes around each flagged request."""
    report = build_history_report(spark, data_dir, "line_id", "ip", "datetime")
    context = triage.count_surrounding_activity(
        report.detection, report.entries, carry=()
    )
    enriched_df = triage.with_raw_lines(
        context, read_table(spark, data_dir, "access_lines")
    )
    return parse_lines(enriched_df).select(
        *context.columns[:3], "request", *context.columns[3:]
    )


def anomaly_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of hour, weekday and status for each flagged feature combination."""
    explanations = triage.explain_anomalies(run_history_detection(spark, data_dir))
    return explanations.withColumnRenamed("day_of_week_effect", "weekday_effect")
