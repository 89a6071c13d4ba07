"""Test that streaming results do not depend on batch boundaries, arrival order or restarts."""

import os
import random
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count
from statistics import fmean
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from strayhit.queries import inputs, live
from strayhit.queries.sql import load_statement
from strayhit.sources.datasets import read_table
from strayhit.sources.streams import stream_log_files, stream_messages
from strayhit.streaming.bursts import ErrorBursts
from strayhit.streaming.ingest import MessageDecoder, RequestIngest
from strayhit.streaming.monitors import AlertMonitor, NoveltyMonitor, ServerLabeller
from strayhit.streaming.notifications import AlertThrottle
from strayhit.streaming.refit import BatchRefitMonitor, DailyRefitMonitor
from strayhit.streaming.retraining import Retrainer, RetrainingMonitor
from strayhit.streaming.retransmits import RetransmitFilter
from strayhit.streaming.statistics import (
    SNAPSHOTS,
    AlertRate,
    ChartCounts,
    FeatureStats,
    StatusWindows,
)
from tests.support import brute_force, made_up
from tests.support.brute_force import FEATURES, filter_flagged, group_rows
from tests.support.compare import (
    assert_same_rows,
    select_columns,
    collect_rows,
    run_sql,
)
from tests.support.forests import fit_reference_scorer
from tests.support.made_up import LIVE_START, line

PREDICTION_COLUMNS = ("score", "cutoff", "anomaly")
NORMAL_LINE = line("03/Apr/2024:13:00:00 +0000", 200)
ANOMALOUS_LINE = line("07/Apr/2024:23:00:00 +0000", 599)


class MessageFeeder:
    """Feeds messages to a streaming job, one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.job_folder = str(folder / "job")
        self._numbers = count()
        (folder / "inbox").mkdir()

    @property
    def stream(self):
        return stream_messages(self.spark, str(self.folder / "inbox"), max_files=1)

    def message(self, text, seconds=0):
        payload = text if isinstance(text, bytes) else text.encode()
        return next(self._numbers), LIVE_START + timedelta(seconds=seconds), 1, payload

    def deliver(self, *messages):
        staging_path = self.folder / f"{next(self._numbers)}.parquet"
        made_up.write_table(staging_path, "log_messages", messages)
        staging_path.rename(self.folder / "inbox" / staging_path.name)

    def run(self, job, *messages):
        self.deliver(*messages)
        return job.catch_up(self.stream)

    def lose_last_commit(self, job_subdir="job"):
        """Delete the last checkpoint commit to simulate a post-write crash and force a replay."""
        commits_dir = self.folder / job_subdir / "checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def run_roughly(self, job_factory):
        """Run a new job per batch of edge-case messages, with out-of-order data and a replay."""
        rng = random.Random(5)
        messages = made_up.log_messages()
        batches = [[], [], []]
        for index, message in enumerate(messages):
            in_order_batch = index * 3 // len(messages)
            batches[rng.randrange(3) if rng.random() < 0.3 else in_order_batch].append(
                message
            )
        self.run(job_factory(), *batches[0])
        self.run(job_factory(), *batches[1])
        self.lose_last_commit()
        return self.run(job_factory(), *batches[2])


class RecordingHook:
    """Records the key and the message ids of each call."""

    def __init__(self):
        self.calls = []

    def __call__(self, alerts_df, key):
        self.calls.append((key, sorted(row.message_id for row in alerts_df.collect())))


def wait_for_queries(*queries):
    """Wait on each query twice, as the first wait may return on a stale file listing."""
    for query in queries * 2:
        query.processAllAvailable()


@contextmanager
def unreadable(files):
    """Temporarily corrupt files so that a job fails if it reads them."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@pytest.fixture
def feed(spark, tmp_path):
    return MessageFeeder(spark, tmp_path)


@pytest.fixture
def past(spark, awkward_dir):
    return inputs.history(spark, awkward_dir, "server_id", "log_date")


@pytest.fixture
def past_once(past):
    """Return a callable that gives the history on its first call and an empty DataFrame after.

    A restarted job must not refit on the empty history.
    """
    histories = iter([past])
    return lambda: next(histories, past.where("false"))


@pytest.fixture(scope="module")
def arrivals(awkward_dir):
    return brute_force.read_entries(awkward_dir, "log_messages")


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (RequestIngest, "stream_log_ingest"),
        (MessageDecoder, "stream_decode_messages"),
        (ChartCounts, "stream_chart_counts"),
        (FeatureStats, "stream_feature_stats"),
        (StatusWindows, "stream_status_windows"),
        (ErrorBursts, "stream_error_bursts"),
    ],
)
def test_jobs_without_history_match_sql(spark, feed, awkward_dir, job, name):
    result_df = feed.run_roughly(lambda: job(spark, feed.job_folder))
    assert_same_rows(result_df, run_sql(load_statement(name), awkward_dir))


def test_retransmit_filter_matches_sql(spark, feed, awkward_dir):
    deduplicated_df = feed.run_roughly(lambda: RetransmitFilter(spark, feed.job_folder))
    expected = run_sql(load_statement("stream_drop_retransmits"), awkward_dir)
    payloads = {message[0]: message[3] for message in made_up.log_messages()}
    expected = [row | {"payload": payloads[row["message_id"]]} for row in expected]
    assert_same_rows(
        deduplicated_df,
        select_columns(expected, "message_id", "received_at", "server_id", "payload"),
    )


@pytest.mark.usefixtures("any_size")
def test_novelty_monitor_matches_sql(spark, feed, awkward_dir, past_once):
    result_df = feed.run_roughly(
        lambda: NoveltyMonitor(spark, feed.job_folder, past_once())
    )
    assert_same_rows(
        result_df, run_sql(load_statement("stream_unseen_features"), awkward_dir)
    )


def test_alert_monitor_matches_reference(
    spark, feed, awkward_dir, past_once, arrivals, history, walker
):
    expected = filter_flagged(walker.label(arrivals, history))
    expected = select_columns(
        expected, "message_id", "received_at", "ip", *FEATURES, *PREDICTION_COLUMNS
    )
    assert 0 < len(expected) < len(arrivals)
    assert_same_rows(live.live_monitor_alerts(spark, awkward_dir), expected)
    result_df = feed.run_roughly(
        lambda: AlertMonitor(spark, feed.job_folder, past_once())
    )
    assert_same_rows(result_df, expected)


def test_alert_rate_matches_reference(
    spark, feed, awkward_dir, past_once, arrivals, history, walker
):
    rows_with_hour = (
        row | {"start": row["received_at"].replace(minute=0, second=0, microsecond=0)}
        for row in walker.label(arrivals, history)
    )
    expected = [
        {
            "hour_start": hour_start,
            "n": len(hour_rows),
            "n_alerts": len(filter_flagged(hour_rows)),
            "alert_share": len(filter_flagged(hour_rows)) / len(hour_rows),
            "mean_score": fmean(row["score"] for row in hour_rows),
        }
        for (hour_start,), hour_rows in group_rows(rows_with_hour, "start").items()
    ]
    assert_same_rows(live.stream_alert_rate(spark, awkward_dir), expected)
    result_df = feed.run_roughly(lambda: AlertRate(spark, feed.job_folder, past_once()))
    assert_same_rows(result_df, expected)


def test_alert_throttle_matches_reference(
    spark, feed, awkward_dir, past_once, arrivals, history, walker
):
    expected = brute_force.reference_throttle_alerts(
        filter_flagged(walker.label(arrivals, history))
    )
    assert_same_rows(live.stream_alert_throttle(spark, awkward_dir), expected)
    result_df = feed.run_roughly(
        lambda: AlertThrottle(spark, feed.job_folder, past_once())
    )
    assert_same_rows(result_df, expected)


def test_server_labels_match_reference(
    spark, feed, awkward_dir, past_once, arrivals, history
):
    expected = []
    for server_key, server_rows in group_rows(arrivals, "server_id").items():
        if training_rows := group_rows(history, "server_id")[server_key]:
            contamination = {(1,): 0.07, (2,): 0.5}.get(server_key, 0.01)
            expected += fit_reference_scorer(spark, training_rows).label(
                server_rows, training_rows, contamination
            )
        else:
            expected += [row | dict.fromkeys(PREDICTION_COLUMNS) for row in server_rows]
    expected = select_columns(
        expected, "message_id", "server_id", *FEATURES, *PREDICTION_COLUMNS
    )
    assert_same_rows(live.stream_server_labels(spark, awkward_dir), expected)
    servers_df = read_table(spark, awkward_dir, "web_servers")
    result_df = feed.run_roughly(
        lambda: ServerLabeller(spark, feed.job_folder, past_once(), servers_df)
    )
    assert_same_rows(result_df, expected)


def test_daily_refit_matches_reference(spark, feed, awkward_dir, arrivals):
    rows_with_date = (
        row | {"batch_date": row["received_at"].date()} for row in arrivals
    )
    expected = [
        row
        for day_rows in group_rows(rows_with_date, "batch_date").values()
        for row in filter_flagged(
            fit_reference_scorer(spark, day_rows).label(day_rows, day_rows)
        )
    ]
    expected = select_columns(
        expected, "message_id", "batch_date", "ip", *FEATURES, *PREDICTION_COLUMNS
    )
    assert expected
    assert_same_rows(live.live_monitor_refit(spark, awkward_dir), expected)
    assert_same_rows(
        feed.run_roughly(lambda: DailyRefitMonitor(spark, feed.job_folder)), expected
    )


def test_monitor_tolerates_corrupt_payload_and_calls_hook_only_for_alerts(
    spark, feed, past
):
    hook = RecordingHook()
    anomaly = feed.message(ANOMALOUS_LINE)
    monitor = AlertMonitor(spark, feed.job_folder, past, on_alert=hook)
    # The first payload is corrupted on purpose.
    for message in (feed.message(b"\xffA"), feed.message(NORMAL_LINE), anomaly):
        feed.deliver(message)
    query = monitor.start(feed.stream, interval="0 seconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [ids for _, ids in hook.calls] == [[anomaly[0]]]


def test_daily_refit_can_retract_all_alerts_for_a_date(spark, feed):
    hook = RecordingHook()
    anomaly = feed.message(ANOMALOUS_LINE)
    monitor = DailyRefitMonitor(spark, feed.job_folder, on_alert=hook)
    assert feed.run(monitor, feed.message("no entry")).count() == 0
    assert feed.run(monitor, anomaly).count() == 0
    assert (
        feed.run(monitor, *(feed.message(NORMAL_LINE) for _ in range(50))).count() == 1
    )
    assert feed.run(monitor, feed.message(ANOMALOUS_LINE)).count() == 0
    assert hook.calls == [(date(2024, 4, 1), [anomaly[0]])]


def test_daily_refit_sends_each_alert_once_after_date_closes(spark, feed):
    def make_normal_messages(day):
        return [feed.message(NORMAL_LINE, day * 86_400) for _ in range(50)]

    hook = RecordingHook()
    anomaly = feed.message(ANOMALOUS_LINE)
    # On the second date, the first anomalous entry is flagged only until another ties its score.
    batches = [
        [anomaly, *make_normal_messages(0)],
        make_normal_messages(0),
        make_normal_messages(0),
    ]
    batches += [
        [feed.message(ANOMALOUS_LINE, 86_400), *make_normal_messages(1)],
        [feed.message(ANOMALOUS_LINE, 86_400)],
    ]
    for batch in batches:
        feed.deliver(*batch)
    monitor = DailyRefitMonitor(spark, feed.job_folder, on_alert=hook)
    query = monitor.start(feed.stream, "0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert hook.calls == [(date(2024, 4, 1), [anomaly[0]])]

    late_anomaly = feed.message(line("06/Apr/2024:01:00:00 +0000", 404))
    assert feed.run(monitor, late_anomaly).count() == 2
    assert hook.calls == [
        (date(2024, 4, 1), [anomaly[0]]),
        (date(2024, 4, 1), [late_anomaly[0]]),
    ]


def test_catch_up_does_not_send_alerts_retracted_later_in_backlog(spark, feed):
    feed.deliver(
        feed.message(ANOMALOUS_LINE), *(feed.message(NORMAL_LINE) for _ in range(50))
    )
    feed.deliver(feed.message(NORMAL_LINE, 86_400))
    feed.deliver(feed.message(ANOMALOUS_LINE))
    hook = RecordingHook()
    monitor = DailyRefitMonitor(spark, feed.job_folder, on_alert=hook)
    assert (monitor.catch_up(feed.stream).count(), hook.calls) == (0, [])


def test_daily_refit_does_not_reread_entries_of_open_date(spark, feed):
    monitor = DailyRefitMonitor(spark, feed.job_folder)
    feed.deliver(
        feed.message(ANOMALOUS_LINE), *(feed.message(NORMAL_LINE) for _ in range(50))
    )
    query = monitor.start(feed.stream, "0 seconds")
    try:
        wait_for_queries(query)
        with unreadable(feed.folder.glob("job/entries/*/*/*.parquet")):
            feed.deliver(feed.message(NORMAL_LINE))
            wait_for_queries(query)
    finally:
        query.stop()
    assert [row.status for row in monitor.read().collect()] == [599]


def test_batch_refit_scores_each_batch_independently(spark, feed):
    hook = RecordingHook()
    outlier = feed.message(NORMAL_LINE)
    monitor = BatchRefitMonitor(spark, feed.job_folder, on_alert=hook)
    feed.deliver(feed.message("no entry"))
    assert feed.run(monitor, feed.message(ANOMALOUS_LINE)).count() == 0
    feed.run(monitor, outlier, *(feed.message(ANOMALOUS_LINE) for _ in range(50)))
    feed.lose_last_commit()
    assert [row.message_id for row in monitor.catch_up(feed.stream).collect()] == [
        outlier[0]
    ]
    assert hook.calls == [(2, [outlier[0]])] * 2


def test_throttle_window_persists_across_restarts_and_midnight(spark, feed, past):
    hook = RecordingHook()
    messages = [
        feed.message(ANOMALOUS_LINE, seconds)
        for seconds in (-10, 889, 1700, 1800, 2600)
    ]
    for message in messages:
        job = AlertThrottle(spark, feed.job_folder, past, on_notification=hook)
        result_df = feed.run(job, message)
    assert sorted(result_df.select("message_id", "n_alerts").collect()) == [
        (0, 2),
        (2, 2),
        (4, 1),
    ]
    assert hook.calls == [(0, [0]), (2, [2]), (4, [4])]


def test_late_alerts_shift_windows_but_sent_notifications_stay_throttled(
    spark, feed, past
):
    hook = RecordingHook()
    job = AlertThrottle(spark, feed.job_folder, past, on_notification=hook)
    first, earlier, earliest = (
        feed.message(ANOMALOUS_LINE, seconds) for seconds in (0, -500, -1000)
    )

    def run_and_collect(message):
        return sorted(feed.run(job, message).select("message_id", "n_alerts").collect())

    assert run_and_collect(first) == [(0, 1)]
    assert run_and_collect(earlier) == [(1, 2)]
    assert run_and_collect(earliest) == [(0, 1), (2, 2)]
    assert [ids for _, ids in hook.calls] == [[0], [2]]


def test_late_error_merges_multi_day_bursts(spark, feed):
    def make_errors(*hours):
        log_lines = (
            line(LIVE_START + timedelta(hours=h), 404, request=f"/{h % 5}")
            for h in hours
        )
        return map(feed.message, log_lines)

    job = ErrorBursts(spark, feed.job_folder, gap=3_600)
    assert feed.run(job, *make_errors(*range(60), *range(61, 120))).count() == 2
    (burst,) = feed.run(job, *make_errors(60)).collect()
    assert (burst.n, burst.n_distinct_requests) == (120, 5)


def test_extending_month_long_burst_does_not_read_earlier_days(spark, feed):
    def make_error(hour, request):
        return feed.message(
            line(LIVE_START + timedelta(hours=hour), 404, request=request)
        )

    job = ErrorBursts(spark, feed.job_folder, gap=3_600)
    feed.run(job, *(make_error(hour, f"/{hour % 7}") for hour in range(30 * 24)))
    feed.deliver(make_error(30 * 24, "/0"), make_error(30 * 24, "/new"))
    with unreadable(feed.folder.glob("job/**/*.parquet")):
        query = job.start(feed.stream, "0 seconds")
        query.processAllAvailable()
        query.stop()
    assert [row[-2:] for row in job.read().collect()] == [(30 * 24 + 2, 8)]


def test_retransmit_filter_deduplicates_file_lines_and_rejects_null_ids(
    spark, tmp_path, feed
):
    (tmp_path / "logs").mkdir()
    job = RetransmitFilter(spark, str(tmp_path / "files"))
    for name, mtime in (("later", 1_030), ("earlier", 1_000)):
        (tmp_path / "logs" / name).write_text("same")
        os.utime(tmp_path / "logs" / name, (mtime, mtime))
        deduplicated_df = job.catch_up(stream_log_files(spark, str(tmp_path / "logs")))
    assert deduplicated_df.selectExpr("unix_seconds(received_at)").collect() == [
        (1_000,)
    ]
    with pytest.raises(StreamingQueryException, match="needs a message_id"):
        feed.run(RetransmitFilter(spark, feed.job_folder), (None, LIVE_START, 1, b"x"))


def test_earlier_duplicate_replaces_stored_message_across_midnight(spark, feed):
    job = RetransmitFilter(spark, feed.job_folder)
    later = feed.message("same", 30)
    earlier = feed.message("same", -30)
    assert [row.message_id for row in feed.run(job, later).collect()] == [later[0]]
    assert [row.message_id for row in feed.run(job, earlier).collect()] == [earlier[0]]


def test_concurrent_reads_are_consistent_and_snapshot_count_is_bounded(spark, feed):
    job = ChartCounts(spark, feed.job_folder)
    initial_conf = spark.conf.getAll
    feed.run(job, feed.message(NORMAL_LINE))
    for _ in range(SNAPSHOTS + 4):
        feed.deliver(feed.message(NORMAL_LINE))
    query = job.start(feed.stream, "0 seconds")
    observed_counts = [1]
    try:
        while query.isActive and observed_counts[-1] < SNAPSHOTS + 5:
            hour_count, weekday_count = (row.n for row in job.read().collect())
            assert (
                hour_count == weekday_count >= observed_counts[-1]
                and spark.conf.getAll == initial_conf
            )
            observed_counts.append(hour_count)
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(list(feed.folder.glob("job/totals/parts/*/slot=*"))) == SNAPSHOTS


def test_interrupted_merge_does_not_double_count(spark, feed, monkeypatch):
    def fail(*_):
        raise InterruptedError

    job = StatusWindows(spark, feed.job_folder)
    feed.run(job, feed.message(NORMAL_LINE), feed.message(ANOMALOUS_LINE))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("strayhit.sources.versioned.rename", fail)
        feed.run(job, feed.message(NORMAL_LINE))
    assert [row.n for row in job.read().collect()] == [1, 1, 1, 1]
    assert sorted(row.n for row in job.catch_up(feed.stream).collect()) == [1, 1, 2, 2]
    assert len(list(feed.folder.glob("job/totals/parts/*/slot=*"))) == 3


def test_quarantine_preserves_raw_payloads(spark, feed):
    decoder = MessageDecoder(spark, feed.job_folder)
    # One synthetic invalid payload for each failure outcome.
    invalid_payloads = {
        "undecodable": b"\xff",
        "unmatched": b"",
        "bad_time": line("never").encode(),
        "bad_status": line(status=2**63).encode(),
    }
    feed.run(decoder, *map(feed.message, [NORMAL_LINE, *invalid_payloads.values()]))
    assert (
        dict(decoder.read_quarantine().select("outcome", "payload").collect())
        == invalid_payloads
    )


def test_ingest_streams_text_files_from_directory(spark, tmp_path):
    server_dir = tmp_path / "logs" / "server_id=3"
    server_dir.mkdir(parents=True)
    for status in (200, 404):
        # The first line is corrupted on purpose.
        text = f"{line()}\xff\n{line(status=status)}\n"
        (server_dir / f"{status}.log").write_bytes(text.encode("latin-1"))
        stream_df = stream_log_files(spark, str(tmp_path / "logs"))
        requests_df = RequestIngest(spark, str(tmp_path / "job")).catch_up(stream_df)
    assert sorted((row.server_id, row.status) for row in requests_df.collect()) == [
        (3, 200),
        (3, 404),
    ]
    assert len({row.message_id for row in requests_df.collect()} - {None}) == 2


@pytest.mark.usefixtures("tiny_splits")
def test_file_stream_alerts_report_each_source_line_once(spark, tmp_path):
    def collect_source_lines(alerts_df):
        return sorted(
            (row.file_path[-1], row.line_no, row.line) for row in alerts_df.collect()
        )

    history_df = spark.createDataFrame([(13, 2, 200)] * 300 + [(23, 6, 599)], FEATURES)
    (tmp_path / "logs").mkdir()
    calls = []
    for name, n_anomalies in (("a", 2), ("b", 0), ("c", 1)):
        # The first line is corrupted on purpose.
        log_lines = [
            f"{ANOMALOUS_LINE}\xff",
            "",
            *[NORMAL_LINE] * 20,
            *[ANOMALOUS_LINE] * n_anomalies,
        ]
        (tmp_path / "logs" / name).write_bytes("\n".join(log_lines).encode("latin-1"))
        monitor = AlertMonitor(
            spark,
            str(tmp_path / "job"),
            history_df,
            on_alert=lambda df, _: calls.append(collect_source_lines(df)),
        )
        monitor.catch_up(stream_log_files(spark, str(tmp_path / "logs")))
    assert calls == [
        [("a", 23, ANOMALOUS_LINE), ("a", 24, ANOMALOUS_LINE)],
        [("c", 23, ANOMALOUS_LINE)],
    ]
    assert collect_source_lines(monitor.read_traced()) == calls[0] + calls[1]


def test_empty_history_yields_no_alerts_and_marks_all_entries_unseen(
    spark, tmp_path, arrivals
):
    data_dir = made_up.write_data_dir(tmp_path, log_messages=made_up.log_messages())
    assert live.live_monitor_alerts(spark, data_dir).collect() == []
    assert live.stream_alert_throttle(spark, data_dir).collect() == []
    hourly_rates = live.stream_alert_rate(spark, data_dir).collect()
    assert sum(row.n for row in hourly_rates) == len(arrivals)
    assert {(row.n_alerts, row.mean_score) for row in hourly_rates} == {(0, None)}
    labels = live.stream_server_labels(spark, data_dir).collect()
    assert [label[-3:] for label in labels] == [(None, None, None)] * len(arrivals)
    assert live.stream_unseen_features(spark, data_dir).where(
        "new_status"
    ).count() == len(arrivals)


def test_labelling_continues_during_blocked_refit_then_uses_new_detector(
    spark, feed, past, monkeypatch
):
    def deliver_and_label():
        feed.deliver(*map(feed.message, [ANOMALOUS_LINE] * 99 + [NORMAL_LINE]))
        wait_for_queries(label_query)

    refit_allowed = Event()
    original_refit = Retrainer._refit
    monkeypatch.setattr(
        Retrainer,
        "_refit",
        lambda *args: refit_allowed.wait(300) and original_refit(*args),
    )
    monitor = RetrainingMonitor(spark, feed.job_folder, past, days=7)
    with monitor.running(feed.stream, "50 milliseconds", "50 milliseconds") as queries:
        refit_query, label_query = queries
        deliver_and_label()
        deliver_and_label()
        refit_allowed.set()
        wait_for_queries(refit_query)
        refit_allowed.clear()
        deliver_and_label()
        refit_allowed.set()
        wait_for_queries(refit_query)
    assert not any(query.isActive for query in queries)

    labels = collect_rows(monitor.read())
    assert sorted(row["model"] for row in labels) == [0] * 200 + [2] * 100
    assert {(row["model"], row["status"]) for row in filter_flagged(labels)} == {
        (0, 599),
        (2, 200),
    }
    assert sorted(refit.n for refit in monitor.retrainer.read().collect()) == [
        100,
        200,
        300,
    ]


def test_refit_tolerates_outlier_timestamps_and_replay_uses_same_detector(
    spark, feed, past
):
    def make_normal_messages(seconds):
        return [feed.message(NORMAL_LINE, seconds) for _ in range(100)]

    far_future, far_past = (
        feed.message(NORMAL_LINE, seconds) for seconds in (10**9, -(10**9))
    )
    monitor = RetrainingMonitor(spark, feed.job_folder, past, days=7)
    for batch in (
        make_normal_messages(0),
        [far_future],
        [far_past, *make_normal_messages(60)],
        make_normal_messages(120),
    ):
        labels = collect_rows(feed.run(monitor, *batch))
    assert (
        sorted(row["model"] for row in labels)
        == [0] * 100 + [1] + [2] * 101 + [3] * 100
    )
    refits = sorted(monitor.retrainer.read().collect())
    assert [(refit.last_day, refit.n) for refit in refits] == [
        (LIVE_START.date(), n) for n in (100, 100, 200, 300)
    ]
    feed.lose_last_commit("job/monitor")
    assert_same_rows(monitor.catch_up(feed.stream), labels)
