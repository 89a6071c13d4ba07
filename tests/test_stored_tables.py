"""Test that batch table writes are idempotent, order-independent and recover from failures."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest

from strayhit.forest import Detection
from strayhit.operators.parsing import ParseOptions
from strayhit.plans.loading import load_lines
from strayhit.plans.reports import analyze_lines
from strayhit.plans.request_table import RequestTable
from strayhit.plans.traffic_counts import TrafficCounts
from strayhit.queries.sql import load_statement
from strayhit.sources import versioned
from strayhit.sources.datasets import SCHEMAS, read_table
from strayhit.sources.tables import PartitionedTable
from tests.support.brute_force import read_entries, filter_flagged
from tests.support.compare import assert_same_rows, run_sql
from tests.support.made_up import DEFAULT_TIME, line


@contextmanager
def stopped_before(monkeypatch, table_class, method, folder_name):
    """Inject a failure just before the named table is written and expect the job to raise."""
    original_method = getattr(table_class, method)

    def fail(table, *args):
        if folder_name in Path(table.path).parts:
            raise InterruptedError
        return original_method(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table_class, method, fail)
        yield


@contextmanager
def stopped_before_publishing(monkeypatch):
    """Inject a failure between writing and committing files and expect the job to raise."""

    def fail(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "rename", fail)
        yield


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "access_lines")


def test_report_overwrites_only_its_own_outputs(
    spark, tmp_path, awkward_dir, lines, labelled
):
    (tmp_path / "notes.txt").write_text("keep")
    analyze_lines(spark, lines.where("server_id = 1"), contamination=0.3).write(
        str(tmp_path)
    )
    tables = analyze_lines(spark, lines).write(str(tmp_path))
    assert tables.pop("anomalies").read().count() == len(filter_flagged(labelled))
    assert list(tables) == ["hour_histogram", "hour_density", "weekday_counts"]
    for name, table in tables.items():
        assert_same_rows(table.read(), run_sql(load_statement(name), awkward_dir))
    assert (tmp_path / "notes.txt").exists()


def test_reload_overwrites_requests_and_quarantine(tmp_path, lines, history):
    tables = load_lines(lines, str(tmp_path))
    assert tables.requests.read().count() == len(history)
    assert any(
        "/log_month=2024-03-01/" in path for path in tables.requests.read().inputFiles()
    )
    assert tables.quarantine.read().count() == lines.count() - len(history)
    load_lines(lines.where("server_id = 4"), str(tmp_path))
    assert (tables.requests.read().count(), tables.quarantine.read().count()) == (1, 0)


def test_merge_handles_out_of_order_deliveries_and_failures(
    spark, tmp_path, monkeypatch, awkward_dir, lines
):
    counts = TrafficCounts(spark, str(tmp_path))
    assert counts.merge(lines.where("day(collected_on) = 27")) == [date(2024, 3, 27)]
    committed_rows = sorted(counts.read().collect())
    with stopped_before(monkeypatch, PartitionedTable, "replace", "counts"):
        counts.merge(lines.where("day(collected_on) IN (26, 28)"))
    with stopped_before_publishing(monkeypatch):
        counts.merge(lines.where("day(collected_on) < 27"))
    assert sorted(counts.read().collect()) == committed_rows
    assert [day.day for day in counts.merge(lines)] == [25, 26, 28]
    assert counts.merge(lines) == []
    assert_same_rows(
        counts.read(),
        run_sql(load_statement("incremental_traffic_counts"), awkward_dir),
    )


def test_detector_fit_on_stored_counts_matches_fit_on_full_log(spark, tmp_path, lines):
    counts = TrafficCounts(spark, str(tmp_path))
    counts.merge(lines)
    expected = analyze_lines(spark, lines).detection.detector
    assert Detection.of_counts(counts.read_feature_counts()).detector == expected


def test_merge_does_not_reparse_merged_delivery(spark, tmp_path):
    def make_delivery(day, text):
        return spark.createDataFrame(
            [(day, 1, date(2024, 1, day), text)], SCHEMAS["access_lines"]
        )

    counts = TrafficCounts(spark, str(tmp_path), ParseOptions(strict=True))
    counts.merge(make_delivery(1, line()))
    unparseable_df = make_delivery(1, line("no time"))
    counts.merge(unparseable_df.union(make_delivery(2, line())))
    assert [(row.n, row.n_deliveries) for row in counts.read().collect()] == [(2, 2)]


def test_delivery_without_valid_entries_is_marked_merged(spark, tmp_path):
    invalid_df = spark.createDataFrame(
        [(1, 1, date(2024, 1, 1), "noise")], SCHEMAS["access_lines"]
    )
    counts = TrafficCounts(spark, str(tmp_path))
    assert (counts.merge(invalid_df), counts.merge(invalid_df)) == (
        [date(2024, 1, 1)],
        [],
    )
    assert counts.read().collect() == []


def test_upsert_handles_stale_exports_reruns_and_failures(
    spark, tmp_path, monkeypatch, awkward_dir
):
    records_df = read_table(spark, awkward_dir, "request_records")
    is_older = "exported_at = TIMESTAMP '2024-04-01 00:00:00Z'"
    table = RequestTable(spark, str(tmp_path))
    table.upsert(records_df.where(f"NOT {is_older}"), run_id=1)
    with stopped_before(monkeypatch, PartitionedTable, "replace", "requests"):
        table.upsert(records_df.where(is_older), run_id=2)
    table.upsert(records_df.where(is_older), run_id=2)
    table.upsert(records_df.where(f"NOT {is_older}"), run_id=1)

    assert_same_rows(
        table.read(), run_sql(load_statement("upsert_request_records"), awkward_dir)
    )
    n_valid = len(read_entries(awkward_dir, "request_records"))
    assert table.quarantine.read().count() == records_df.count() - n_valid


@pytest.mark.parametrize("step", [1, 251 * 2**22, 2**53])
def test_upsert_rewrites_only_affected_key_range(spark, tmp_path, step):
    def make_records(indices, status):
        rows = [
            (i * step, datetime(2024, 4, 1), "a", DEFAULT_TIME, "b", str(status))
            for i in indices
        ]
        return spark.createDataFrame(rows, SCHEMAS["request_records"])

    table = RequestTable(spark, str(tmp_path), rows_per_range=100)
    table.upsert(make_records(range(-200, 200), 200), run_id=1)
    table.upsert(make_records(range(200, 400), 200), run_id=2)
    files_before = set(table.read().inputFiles())
    for status in (301, 302, 303):
        table.upsert(make_records([399, 400], status), run_id=status)
    assert (
        len(files_before) > 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert (
        max(
            len(list(part.glob("slot=*"))) for part in tmp_path.glob("requests/parts/*")
        )
        == 2
    )
    assert Counter(row.status for row in table.read().collect()) == {200: 599, 303: 2}


def test_upsert_scans_input_once(spark, tmp_path, awkward_dir):
    records_df = read_table(spark, awkward_dir, "request_records")
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    RequestTable(spark, str(tmp_path)).upsert(
        records_df.mapInArrow(count_rows, records_df.schema), 1
    )
    assert n_rows_read.value == records_df.count()


def test_replace_overwrites_only_listed_and_written_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), "part INT, text STRING", ("part",)
    )
    table.replace(
        spark.createDataFrame([(1, "old"), (2, "old"), (3, "old")], table.schema)
    )
    assert table.replace(
        spark.createDataFrame([(1, "new")], table.schema), [1, 2, 9]
    ) == [1]
    assert sorted(map(tuple, table.read().collect())) == [(1, "new"), (3, "old")]
    assert [tuple(row) for row in table.read_partitions([2, 3, 9]).collect()] == [
        (3, "old")
    ]
