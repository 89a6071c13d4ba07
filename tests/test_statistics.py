"""Edge case tests for charts, feature scaling, volume baselines and sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from strayhit.operators.charts import density_chart, histogram_chart
from strayhit.operators.clients import estimate_distinct_clients, estimate_heavy_hitters
from strayhit.operators.scaling import Scaler, measure_drift
from strayhit.operators.volume import compute_clipped_baselines, flag_spikes
from strayhit.queries.ingest import approx_delivery_lag
from strayhit.queries.traffic import approx_distinct_clients, approx_heavy_clients
from tests.support.brute_force import read_entries, group_rows
from tests.support.compare import collect_rows
from tests.support.forests import make_count_table


def make_counts_df(spark, column, values):
    return make_count_table(spark, Counter((value,) for value in values), (column,))


def make_hourly_df(spark, counts):
    start = datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(None, start + timedelta(hours=hour), n) for hour, n in enumerate(counts)]
    return spark.createDataFrame(
        rows, "server_id BIGINT, hour_start TIMESTAMP, n BIGINT"
    )


def test_histogram_bins_span_observed_hours(spark):
    bins = histogram_chart(make_counts_df(spark, "hour", [10, 11, 12])).collect()
    assert len(bins) == 24
    assert {row.bin: row.n for row in bins if row.n} == {0: 1, 12: 1, 23: 1}


def test_single_hour_falls_in_middle_bin_and_has_no_density_curve(spark):
    counts_df = make_counts_df(spark, "hour", [5, 5])
    bins = histogram_chart(counts_df).collect()
    assert (bins[0].bin_lo, bins[12].n, bins[23].bin_hi) == (4.5, 2, 5.5)
    assert density_chart(counts_df).collect() == []


def test_density_uses_scotts_bandwidth(spark):
    first_row = density_chart(make_counts_df(spark, "hour", [10, 11, 12])).first()
    assert first_row[:4] == pytest.approx((0, 10, 0.802742, 0.249343), abs=1e-6)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3], [-1.224745, 0, 1.224745]),
        ([2**63 - 3, 2**63 - 2, 2**63 - 1], [-1.224745, 0, 1.224745]),
        ([5, 5, 5], [0]),
    ],
)
def test_standardize_uses_population_stddev(spark, values, expected):
    counts_df = make_counts_df(spark, "x", values)
    scaled_rows = (
        Scaler.fit(counts_df, ["x"]).standardize(counts_df).orderBy("x").collect()
    )
    assert [row.x_z for row in scaled_rows] == pytest.approx(expected, abs=1e-6)


def test_scaler_rejects_non_integer_columns_instead_of_truncating(spark):
    with pytest.raises(TypeError, match="x"):
        Scaler.fit(make_counts_df(spark, "x", [0.5]), ["x"])


@pytest.mark.parametrize("odd_value", [0, 700])
@pytest.mark.parametrize(("others", "n_outliers"), [(9, 0), (10, 1)])
def test_value_at_exactly_three_sigma_is_not_an_outlier(
    spark, odd_value, others, n_outliers
):
    values = [200] * others + [odd_value]
    counts_df = make_counts_df(spark, "x", values)
    assert Scaler.fit(counts_df, ["x"]).outliers(counts_df).count() == n_outliers
    assert (
        compute_clipped_baselines(make_hourly_df(spark, values)).first().n_kept
        == len(values) - n_outliers
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    baseline = compute_clipped_baselines(
        make_hourly_df(spark, [1] * 100 + [8**k for k in range(1, 21)])
    ).first()
    assert baseline[1:] == (120, 100, 20, 1.0, 0.0, 1)


@pytest.mark.parametrize("scale", [1, 10**11])
def test_spike_must_strictly_exceed_threshold(spark, scale):
    def is_spike(n):
        flagged_df = flag_spikes(make_hourly_df(spark, [scale, 3 * scale] * 84 + [n]))
        return flagged_df.where("active_hours = 168").first().spike

    assert (is_spike(5 * scale), is_spike(5 * scale + 1)) == (False, True)


def test_drift_handles_constant_feature_and_empty_live_data(spark):
    history_df = make_counts_df(spark, "x", [5, 5])
    live_df = make_counts_df(spark, "x", [5, 7, 7, 9])
    assert tuple(measure_drift(history_df, live_df, ["x"]).first()) == (
        "x",
        5,
        7,
        None,
        0.75,
        3,
    )
    assert measure_drift(history_df, live_df.where("n < 0"), ["x"]).collect() == []


@pytest.fixture(scope="module")
def crowd(spark):
    """Return far more IPs than any sketch has counters, a few near the heavy-hitter threshold."""
    return spark.range(0, 200_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'proxy'"
        " WHEN id % 10 = 1 THEN concat('near ', int(sqrt(id % 391)))"
        " ELSE string(id) END AS ip",
        "int(id % 2) AS hour",
        "int(id % 7) AS day_of_week",
        "if(id % 11 < 4, 404, 200) AS status",
    )


def test_distinct_client_estimates_are_within_tolerance(
    spark, fleet_dir, empty_dir, crowd
):
    for estimates_df, entries in (
        (approx_distinct_clients(spark, fleet_dir), read_entries(fleet_dir)),
        (approx_distinct_clients(spark, empty_dir), []),
        (estimate_distinct_clients(crowd), collect_rows(crowd)),
    ):
        cube_masks = (
            {},
            {"hour": None},
            {"day_of_week": None},
            {"hour": None, "day_of_week": None},
        )
        groups = group_rows(
            (e | mask for e in entries for mask in cube_masks), "day_of_week", "hour"
        )
        rows = estimates_df.collect()
        assert Counter(row[:3] for row in rows) == Counter(
            (*k, len(v)) for k, v in groups.items()
        )
        for row in rows:
            exact_count = len({entry["ip"] for entry in groups[row[:2]]})
            assert row.n_clients == pytest.approx(exact_count, rel=0.03)


def test_all_heavy_hitters_are_found_with_counts_within_tolerance(
    spark, fleet_dir, empty_dir, crowd
):
    assert approx_heavy_clients(spark, empty_dir).collect() == []
    for estimates, entries in (
        (approx_heavy_clients(spark, fleet_dir).collect(), read_entries(fleet_dir)),
        (estimate_heavy_hitters(crowd).collect(), collect_rows(crowd)),
    ):
        error_entries = [entry for entry in entries if 400 <= entry["status"] <= 599]
        for scope, scope_entries in (("all", entries), ("errors", error_entries)):
            exact_counts = Counter(entry["ip"] for entry in scope_entries)
            estimates_by_ip = {row.ip: row for row in estimates if row.scope == scope}
            assert {
                ip for ip, n in exact_counts.items() if n >= 0.005 * len(scope_entries)
            } <= set(estimates_by_ip)
            for ip, row in estimates_by_ip.items():
                assert exact_counts[ip] >= 0.004 * len(
                    scope_entries
                ) and row.n_total == len(scope_entries)
                assert abs(row.n_estimate - exact_counts[ip]) <= 0.00035 * len(
                    scope_entries
                )


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir", "empty_dir"])
def test_lag_quantiles_are_observed_values_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    entries_by_server = group_rows(read_entries(data_dir, "log_messages"), "server_id")
    rows = approx_delivery_lag(spark, data_dir).collect()
    assert len(rows) == len(entries_by_server)
    for row in rows:
        delays = (
            entry["received_at"] - entry["datetime"]
            for entry in entries_by_server[row[:1]]
        )
        lags = sorted(delay // timedelta(milliseconds=1) for delay in delays)
        assert (row.n, row.min_ms, row.max_ms) == (len(lags), lags[0], lags[-1])
        for q, estimate in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            ranks = range(
                bisect_left(lags, estimate) + 1, bisect_right(lags, estimate) + 1
            )
            assert any(abs(rank - q * row.n) <= 0.001 * row.n + 1 for rank in ranks)
