"""Compare the detection queries with a reference scorer that traverses the trees row by row."""

from datetime import timedelta

import pytest

from strayhit.forest import ForestSettings
from strayhit.queries import detection, triage
from strayhit.queries.sql import load_statement
from tests.support.brute_force import FEATURES, read_entries, filter_flagged, group_rows
from tests.support.compare import assert_same_rows, select_columns, run_sql
from tests.support.forests import fit_reference_scorer

PREDICTION_COLUMNS = ("score", "cutoff", "anomaly")


def assert_columns_match(df, expected, *columns):
    assert expected
    assert_same_rows(df, select_columns(expected, *columns))


def test_forest_scores(spark, awkward_dir, labelled, walker):
    expected = [entry | {"mean_path": walker.mean_path(entry)} for entry in labelled]
    scores_df = detection.forest_scores(spark, awkward_dir)
    assert_columns_match(
        scores_df, expected, "line_id", *FEATURES, "mean_path", "score"
    )


@pytest.mark.usefixtures("any_size")
def test_batch_anomaly_report(spark, awkward_dir, labelled):
    report_df = detection.batch_anomaly_report(spark, awkward_dir)
    assert_columns_match(
        report_df,
        filter_flagged(labelled),
        "line_id",
        "ip",
        *FEATURES,
        *PREDICTION_COLUMNS
    )


def test_contamination_labels(spark, awkward_dir, history, walker):
    labels_df = detection.contamination_labels(spark, awkward_dir)
    assert_columns_match(
        labels_df,
        walker.label(history, history, 0.05),
        "line_id",
        *FEATURES,
        *PREDICTION_COLUMNS
    )


def test_csv_anomaly_report(spark, awkward_dir):
    records = run_sql(load_statement("load_csv_logs"), awkward_dir)
    loaded_records = [record for record in records if record["outcome"] == "loaded"]
    expected = filter_flagged(
        fit_reference_scorer(spark, loaded_records).label(
            loaded_records, loaded_records
        )
    )
    report_df = detection.csv_anomaly_report(spark, awkward_dir)
    assert_columns_match(
        report_df,
        expected,
        "record_id",
        "file_name",
        "ip",
        *FEATURES,
        *PREDICTION_COLUMNS
    )


def test_saved_model_scoring(spark, awkward_dir, history, walker):
    expected = walker.label(read_entries(awkward_dir, "request_records"), history)
    labels_df = detection.saved_model_scoring(spark, awkward_dir)
    assert_columns_match(
        labels_df,
        expected,
        "request_id",
        "exported_at",
        "ip",
        *FEATURES,
        *PREDICTION_COLUMNS
    )


def test_server_anomalies(spark, awkward_dir, history):
    server_configs = {
        1: ("one", 0.07),
        2: ("two", 0.5),
        3: ("three", 0.01),
        4: ("four", 0.01),
    }
    expected = []
    for (server_id,), entries in group_rows(history, "server_id").items():
        host_name, contamination = server_configs.get(server_id, (None, 0.01))
        rows = filter_flagged(
            fit_reference_scorer(spark, entries).label(entries, entries, contamination)
        )
        expected += [
            row | {"host_name": host_name, "contamination": contamination}
            for row in rows
        ]
    columns = (
        "line_id",
        "server_id",
        "host_name",
        "contamination",
        "ip",
        *FEATURES,
        *PREDICTION_COLUMNS[:2],
    )
    assert_columns_match(
        detection.server_anomalies(spark, awkward_dir), expected, *columns
    )


def test_weekly_rolling_detection(spark, awkward_dir, history):
    entries_with_week = [
        e | {"week_start": e["log_date"] - timedelta(e["day_of_week"])} for e in history
    ]
    entries_by_week = dict(group_rows(entries_with_week, "week_start"))
    expected = []
    for (week_start,), current_week in entries_by_week.items():
        previous_week = entries_by_week.get((week_start - timedelta(7),), [])
        if len(group_rows(previous_week, "day_of_week")) == 7:
            expected += fit_reference_scorer(spark, previous_week).label(
                current_week, previous_week
            )
    backtest_df = detection.weekly_rolling_detection(spark, awkward_dir)
    assert_columns_match(
        backtest_df, expected, "line_id", "week_start", *FEATURES, *PREDICTION_COLUMNS
    )


def test_detector_stability(spark, awkward_dir, history):
    vectors = [
        group[0] | {"n": len(group)}
        for group in group_rows(history, *FEATURES).values()
    ]
    predictions = []
    for run_id in range(1, 6):
        scorer = fit_reference_scorer(
            spark, history, settings=ForestSettings(seed=41 + run_id)
        )
        predictions += [
            row | {"run_id": run_id} for row in scorer.label(vectors, history)
        ]
    expected = [
        row | {"flagged": row["anomaly"] == -1, "votes": len(filter_flagged(group))}
        for group in group_rows(predictions, *FEATURES).values()
        for row in group
    ]
    stability_df = detection.detector_stability(spark, awkward_dir)
    assert_columns_match(
        stability_df, expected, "run_id", *FEATURES, "n", "score", "flagged", "votes"
    )


def test_trimmed_forest_refit(spark, awkward_dir, history):
    remaining, expected = history, []
    for round_no in (1, 2, 3):
        scorer = fit_reference_scorer(
            spark, remaining, settings=ForestSettings(seed=41 + round_no)
        )
        rows = scorer.label(remaining, remaining)
        expected += [
            row | {"round_no": round_no, "n_remaining": len(rows)}
            for row in filter_flagged(rows)
        ]
        remaining = [row for row in rows if row["anomaly"] == 1]
    columns = ("line_id", *FEATURES, "round_no", "n_remaining", "score", "cutoff")
    assert_columns_match(
        detection.trimmed_forest_refit(spark, awkward_dir), expected, *columns
    )


def test_client_day_anomalies(spark, awkward_dir, history):
    features = ("requests", "n_hours", "n_statuses", "error_share")
    client_days = [
        {
            "ip": ip,
            "log_date": log_date,
            "n": len(entries),
            "requests": len(entries),
            "n_hours": len(group_rows(entries, "hour")),
            "n_statuses": len(group_rows(entries, "status")),
            "error_share": sum(400 <= entry["status"] <= 599 for entry in entries)
            / len(entries),
        }
        for (ip, log_date), entries in group_rows(history, "ip", "log_date").items()
    ]
    expected = fit_reference_scorer(spark, client_days, features).label(
        client_days, client_days
    )
    labels_df = detection.client_day_anomalies(spark, awkward_dir)
    assert_columns_match(
        labels_df, expected, "ip", "log_date", "n", *features[1:], "score", "anomaly"
    )


@pytest.mark.parametrize(
    "query",
    [
        detection.batch_anomaly_report,
        detection.csv_anomaly_report,
        detection.forest_subsamples,
        detection.forest_fit,
        detection.forest_scores,
        detection.contamination_labels,
        detection.saved_model_scoring,
        detection.server_anomalies,
        detection.weekly_rolling_detection,
        detection.detector_stability,
        detection.trimmed_forest_refit,
        detection.client_day_anomalies,
        triage.contamination_sweep,
        triage.approx_score_cutoffs,
        triage.top_anomalies_per_day,
        triage.anomalous_clients,
        triage.anomalous_paths,
        triage.anomaly_incidents,
        triage.anomaly_context,
        triage.anomaly_explanations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
