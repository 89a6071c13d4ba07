"""Tests for client profile edge cases and shuffle size."""

from datetime import UTC, date, datetime

import pytest

from strayhit.operators.clients import profile_clients
from tests.support.compare import collect_rows

ENTRY_SCHEMA = (
    "ip STRING, server_id BIGINT, datetime TIMESTAMP, log_date DATE, request STRING,"
    " hour INT, status BIGINT"
)
EARLY = datetime(2024, 3, 1, 3, tzinfo=UTC)
LATE = datetime(2024, 3, 2, 23, tzinfo=UTC)
FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)

# Synthetic test entries.
EDGE_CASE_ENTRIES = [
    ("tie", 3, LATE, SATURDAY, "GET /", 23, 599),
    ("tie", 23, LATE, SATURDAY, "get /", 23, 600),
    ("tie", 3, EARLY, FRIDAY, "", 3, 400),
    ("tie", None, EARLY, FRIDAY, None, 3, 399),
    (None, 1, EARLY, FRIDAY, "GET /", 3, None),
    ("no hour", 1, EARLY, FRIDAY, "GET /a", None, 500),
    ("no hour", 2, LATE, SATURDAY, "GET /b", 23, 200),
    ("nothing", None, None, None, None, None, None),
]


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return the total shuffle bytes written. Requires AQE to be disabled."""

    def sum_shuffle_bytes(node):
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("copies", [1, 2])
def test_ignores_nulls_and_counts_duplicate_entries(spark, copies):
    profiles_df = profile_clients(
        spark.createDataFrame(EDGE_CASE_ENTRIES * copies, ENTRY_SCHEMA)
    )
    early = EARLY.replace(tzinfo=None)
    late = LATE.replace(tzinfo=None)
    assert [tuple(row.values()) for row in collect_rows(profiles_df.orderBy("ip"))] == [
        (None, copies, 0, early, early, 1, 1, 1, 3),
        ("no hour", copies, 0, early, late, 2, 2, 2, 23),
        ("nothing", 0, 0, None, None, 0, 0, 0, None),
        ("tie", 4 * copies, 2 * copies, early, late, 2, 2, 3, 3),
    ]


def test_empty_input_returns_no_profiles(spark):
    assert profile_clients(spark.createDataFrame([], ENTRY_SCHEMA)).collect() == []


def test_timestamps_are_not_shuffled_per_distinct_request(spark, configure):
    def measure_profile_shuffle(seconds_expr):
        entries_df = spark.range(0, 20_000, numPartitions=2).selectExpr(
            "string(id % 10) AS ip",
            "id % 3 AS server_id",
            f"timestamp_seconds({seconds_expr}) AS datetime",
            "DATE '1970-01-01' AS log_date",
            "concat('GET /', id) AS request",
            "0 AS hour",
            "200 AS status",
        )
        return measure_shuffle_bytes(profile_clients(entries_df))

    configure({"spark.sql.adaptive.enabled": "false"})
    # Constant timestamps compress to almost nothing, so the difference is the cost of shuffling varied ones.
    assert (
        0
        < measure_profile_shuffle("pmod(hash(id), 3600)")
        < 1.1 * measure_profile_shuffle("0")
    )
