"""Queries that fit isolation forests and use them to score and label requests."""

from pyspark.sql import DataFrame, SparkSession

from strayhit.forest import Detection, Detector
from strayhit.forest.growing import build_trees, explode_tree_nodes
from strayhit.forest.sampling import sample_rows, sample_vectors
from strayhit.operators.clients import profile_clients_daily
from strayhit.operators.parsing import FEATURES, parse_fields
from strayhit.plans import multi_model
from strayhit.plans.reports import Report, analyze_csv, analyze_lines
from strayhit.queries.inputs import (
    access_lines,
    csv_records,
    history,
    compute_history_counts,
    run_history_detection,
    build_history_report,
)
from strayhit.sources.datasets import read_table
from strayhit.storage import checkpoint, checkpoint_with_metrics, new_output_folder

CLIENT_DAY_FEATURES = ("n_requests", "n_hours", "n_statuses", "error_share")


def batch_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the most anomalous 1% of requests and the traffic charts; return the anomalies."""
    report = analyze_lines(spark, access_lines(spark, data_dir))
    return report.write(new_output_folder(spark, "line-report"))["anomalies"].read()


def csv_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report for the CSV exports of any supported layout; return the anomalies."""
    report = analyze_csv(spark, csv_records(spark, data_dir))
    return report.write(new_output_folder(spark, "csv-report"), "csv")[
        "anomalies"
    ].read()


def forest_subsamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subsample of entries used to build each tree of `forest_fit`."""
    return sample_rows(
        checkpoint(history(spark, data_dir, "line_id")), "line_id", FEATURES
    )


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the full log and return one row per tree node."""
    samples = sample_vectors(
        checkpoint_with_metrics(compute_history_counts(spark, data_dir)), FEATURES
    )
    return explode_tree_nodes(build_trees(samples, FEATURES), FEATURES)


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's mean path length and anomaly score using the `forest_fit` forest."""
    report = build_history_report(spark, data_dir, "line_id")
    return report.detection.score(report.entries)


def contamination_labels(
    spark: SparkSession, data_dir: str, contamination: float = 0.05
) -> DataFrame:
    """Label each entry as an outlier (-1) or inlier (1) at the given contamination."""
    return Report.of(history(spark, data_dir, "line_id"), contamination).labelled


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the detector fitted on historical logs, reload it and label the gateway exports."""
    model_path = new_output_folder(spark, "detector")
    run_history_detection(spark, data_dir).detector.save(spark, model_path)

    exports = parse_fields(read_table(spark, data_dir, "request_records"))
    exports = exports.select("request_id", "exported_at", "ip", *FEATURES)
    return Detector.load(spark, model_path).label(exports).where("anomaly IS NOT NULL")


def server_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies using a separate forest and contamination for each server."""
    entries = history(spark, data_dir, "line_id", "server_id", "ip")
    flagged = multi_model.detect_per_server(
        entries, read_table(spark, data_dir, "web_servers")
    )
    return flagged.select(
        "line_id",
        "server_id",
        "host_name",
        "contamination",
        "ip",
        *FEATURES,
        "score",
        "cutoff"
    )


def weekly_rolling_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining by scoring each week with the previous week's model."""
    labelled = multi_model.backtest_weekly(
        history(spark, data_dir, "line_id", "log_date")
    )
    return labelled.select(
        "line_id", "week_start", *FEATURES, "score", "cutoff", "anomaly"
    )


def detector_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions across five seeds to separate stable anomalies from random noise."""
    return multi_model.vote_across_seeds(compute_history_counts(spark, data_dir))


def trimmed_forest_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in three passes, each refitted without the previously flagged entries."""
    return multi_model.detect_with_trimming(history(spark, data_dir, "line_id"))


def client_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP's daily activity to detect scans and floods of individually normal requests."""
    daily_profiles = checkpoint(
        profile_clients_daily(history(spark, data_dir, "ip", "log_date"))
    )
    labelled = Detection.of_rows(daily_profiles, CLIENT_DAY_FEATURES).label(
        daily_profiles
    )
    return labelled.withColumnRenamed("n_requests", "n").drop("cutoff")
