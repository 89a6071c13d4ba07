"""Traffic queries: charts, feature statistics, client profiles and hourly volume."""

from pyspark.sql import DataFrame, SparkSession

from strayhit.operators import charts, clients, volume
from strayhit.operators.frames import count_by
from strayhit.operators.parsing import FEATURES
from strayhit.operators.scaling import Scaler, measure_drift
from strayhit.queries.inputs import (
    history,
    compute_history_counts,
    read_received_entries,
)
from strayhit.storage import checkpoint


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by hour of day in 24 equal-width bins."""
    return charts.histogram_chart(count_by(history(spark, data_dir), ["hour"]))


def hour_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of the hour of day, with a scaled version to overlay on the histogram."""
    return charts.density_chart(count_by(history(spark, data_dir), ["hour"]))


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per day of the week."""
    return charts.weekday_chart(count_by(history(spark, data_dir), ["day_of_week"]))


def server_traffic_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three charts for each server in a single scan."""
    counts = count_by(
        history(spark, data_dir, "server_id"), ["server_id", "hour", "day_of_week"]
    )
    return charts.all_charts(checkpoint(counts), ["server_id"])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each entry's features to zero mean and unit variance."""
    entries = checkpoint(history(spark, data_dir, "line_id"))
    return Scaler.fit(count_by(entries, FEATURES)).standardize(entries).drop(*FEATURES)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature values with an absolute z-score above 3, as a baseline for the forest."""
    entries = checkpoint(history(spark, data_dir, "line_id", "ip"))
    outliers = Scaler.fit(count_by(entries, FEATURES)).outliers(entries)
    return outliers.select("line_id", "feature", "ip", "feature_value", "z")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift from historical logs to received messages, to decide when to refit."""
    live_counts = count_by(read_received_entries(spark, data_dir), FEATURES)
    return measure_drift(compute_history_counts(spark, data_dir), live_counts)


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP's typical activity, as context for its anomalies."""
    columns = ("ip", "server_id", "datetime", "log_date", "request")
    return clients.profile_clients(history(spark, data_dir, *columns))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct IPs in each bin of the hour and weekday charts."""
    return clients.estimate_distinct_clients(history(spark, data_dir, "ip"))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy-hitter IPs by traffic or errors, which skew what counts as normal."""
    return clients.estimate_heavy_hitters(history(spark, data_dir, "ip"))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's hourly volume and flag spikes against a trailing one-week baseline."""
    entries = history(spark, data_dir, "server_id", "datetime")
    return volume.flag_spikes(volume.compute_hourly_counts(entries))


def clipped_traffic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's baseline hourly volume after removing outliers by sigma clipping."""
    entries = history(spark, data_dir, "server_id", "datetime")
    return volume.compute_clipped_baselines(volume.compute_hourly_counts(entries))
