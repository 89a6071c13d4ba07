"""Tests that skew-aware operators return the same results as their standard equivalents."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from strayhit.operators.joins import SALT_COLUMN, lookup_join, salt_hot_keys
from strayhit.operators.ordering import (
    with_preceding_aggregates,
    with_running_count,
    sessionize,
)
from strayhit.operators.throttling import throttle_alerts
from strayhit.storage import SMALL_TABLE_BYTES_KEY, checkpoint_with_metrics
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a fifth a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 < 3 THEN NULL ELSE id % 50 END AS key"
    )
    return spark.range(3_000).selectExpr("id", key_expr, "id % 7 AS n")


@pytest.fixture
def table(spark):
    keys = [None, 0, 0, *range(1, 25)]
    return spark.createDataFrame(list(enumerate(keys)), "value INT, key BIGINT")


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(rows, table, how):
    right_df = table.withColumnRenamed("key", "other_key")
    expected = rows.join(right_df, rows.key.eqNullSafe(right_df.other_key), how).drop(
        "other_key"
    )
    assert_same_rows(
        lookup_join(rows, checkpoint_with_metrics(table), ["key"], how),
        collect_rows(expected),
    )


def test_salting_balances_hot_keys_and_replicates_only_their_lookup_rows(rows, table):
    salted_df, salted_lookup_df = salt_hot_keys(rows, table, ["key"], shares=30)
    assert (
        max(
            Counter((row.key, row[SALT_COLUMN]) for row in salted_df.collect()).values()
        )
        < 150
    )
    replica_counts = Counter((row.key, row.value) for row in salted_lookup_df.collect())
    assert {key for (key, _), n in replica_counts.items() if n > 1} == {None, 0}


def test_string_size_counts_toward_broadcast_threshold(spark, configure, rows):
    def is_broadcast(length):
        lookup = checkpoint_with_metrics(
            spark.range(10).selectExpr("id AS key", f"repeat('x', {length}) AS text")
        )
        plan = (
            lookup_join(rows, lookup, ["key"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return "SortMergeJoin" not in plan

    configure({SMALL_TABLE_BYTES_KEY: "10000"})
    assert (is_broadcast(10), is_broadcast(1_000)) == (True, False)


@pytest.mark.usefixtures("large_tables")
def test_preceding_aggregates_propagate_across_range_partitions(rows, configure):
    configure({"spark.sql.shuffle.partitions": "11"})
    sparse_expr = "if(id % 1000 = 500, id, NULL)"
    window = "OVER (ORDER BY key, -id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = rows.selectExpr(
        "*",
        f"coalesce(sum(n) {window}, 0) AS total",
        f"last({sparse_expr}, true) {window} AS seen",
    )
    actual = with_preceding_aggregates(
        rows, 3_000, ["key", "-id"], {"total": "n"}, {"seen": sparse_expr}, keep="n < 2"
    )
    assert_same_rows(actual, collect_rows(expected.where("n < 2")))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_counts_match_for_small_and_large_table_plans(request, rows, keys):
    expected = collect_rows(
        with_running_count(checkpoint_with_metrics(rows), keys, ["id"])
    )
    request.getfixturevalue("large_tables")
    assert_same_rows(
        with_running_count(checkpoint_with_metrics(rows), keys, ["id"]), expected
    )


@pytest.mark.usefixtures("any_size")
def test_session_continues_when_inactivity_equals_gap(spark):
    expected_starts = {-130: -130, -70: -130, -9: -9, 0: -9, 59: -9, 119: -9, 180: 180}
    events_df = spark.createDataFrame(
        [("a", second) for second in expected_starts], "key STRING, second INT"
    )
    events_df = events_df.selectExpr("*", "timestamp_seconds(second) AS at")
    sessions_df = sessionize(events_df, ["key"], "at", gap=60)
    assert (
        dict(sessions_df.selectExpr("second", "unix_seconds(session_start)").collect())
        == expected_starts
    )


@pytest.mark.usefixtures("any_size")
def test_throttling_matches_reference_over_many_consecutive_quiet_periods(spark):
    rng = random.Random(0)
    start = datetime(1969, 12, 31, 23, 58, tzinfo=UTC)
    offsets_by_ip = {
        "relentless": [rng.randrange(2_000) / 10 for _ in range(1_500)],
        "occasional": [rng.randrange(600) for _ in range(60)],
        "exact": [0, 9.999999, 10, 20, 20, 39.999999, 40, 60],
    }
    rows = [
        (ip, start + timedelta(seconds=s))
        for ip, offsets in offsets_by_ip.items()
        for s in offsets
    ]
    rng.shuffle(rows)
    alerts_df = spark.createDataFrame(
        [(message_id, *row, rng.random()) for message_id, row in enumerate(rows)],
        "message_id BIGINT, ip STRING, received_at TIMESTAMP, score DOUBLE",
    )
    expected = brute_force.reference_throttle_alerts(
        collect_rows(alerts_df), quiet_seconds=10
    )
    assert_same_rows(
        throttle_alerts(alerts_df, quiet_seconds=10).select(*expected[0]), expected
    )
