"""Tests for physical plan properties that affect performance at scale."""

import pytest

from strayhit.operators import ordering
from strayhit.operators.csv_logs import _extract_headers
from strayhit.operators.triage import (
    build_daily_review_list,
    count_surrounding_activity,
)
from strayhit.queries import detection, ingest, inputs, traffic
from tests.support.made_up import BUSY_CLIENT_IP

SLOW_OPERATORS = ("Python", "InArrow", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture
def plan_of(spark, fleet_dir, configure, capsys):
    """Return a function that gets a query's physical plan, with more input splits than cores."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(query):
        query(spark, fleet_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [ingest.extract_line_fields, ingest.time_features, ingest.parse_wide_format],
)
def test_parsing_avoids_shuffles_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not any(operator in plan for operator in ("Exchange", *SLOW_OPERATORS))


@pytest.mark.parametrize(
    "query",
    [traffic.hour_histogram, traffic.hour_density, traffic.approx_heavy_clients],
)
def test_summaries_scan_one_column_and_evaluate_regex_once(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == plan.count("ReadSchema: struct<line:string>") == 1
    assert plan.count(" - - ") == 1
    assert not any(operator in plan for operator in SLOW_OPERATORS)


def test_scoring_uses_broadcast_join(plan_of):
    plan = plan_of(detection.contamination_labels)
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("hashpartitioning", *SLOW_OPERATORS)
    )


def test_review_list_applies_partial_limit_before_shuffle(plan_of):
    def build_review_list(spark, data_dir):
        report = inputs.build_history_report(spark, data_dir, "line_id", "log_date")
        return build_daily_review_list(report.detection, report.entries)

    plan = plan_of(build_review_list)
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "row_number(), 20, Partial"
    )


def test_surrounding_activity_shuffles_only_flagged_clients_once_and_splits_hot_key(
    spark, awkward_dir, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 1)
    monkeypatch.setattr(
        ordering, "checkpoint", lambda df: captured_dfs.append(df) or df
    )
    report = inputs.build_history_report(
        spark, awkward_dir, "line_id", "ip", "datetime"
    )
    count_surrounding_activity(report.detection, report.entries, carry=())

    (partitioned_df,) = captured_dfs
    plan = partitioned_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Exchange") == 1 and plan.index("- Exchange") < plan.index(
        "LeftSemi"
    )
    assert (
        partitioned_df.where(f"ip = '{BUSY_CLIENT_IP}'")
        .select("_range")
        .distinct()
        .count()
        > 1
    )


def test_csv_header_extraction_avoids_sort(plan_of):
    plan = plan_of(
        lambda spark, data_dir: _extract_headers(inputs.csv_records(spark, data_dir))
    )
    assert "Sort" not in plan
