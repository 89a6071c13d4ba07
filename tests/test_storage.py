"""Tests that intermediate results are written to shared storage and survive task failures."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from strayhit.filesystem import DirectoryTracker, exists
from strayhit.plans.reports import analyze_lines
from strayhit.queries.inputs import access_lines
from strayhit.storage import (
    CHECKPOINT_DIR_KEY,
    OUTPUT_DIR_KEY,
    checkpoint_with_metrics,
    new_output_folder,
    new_work_folder,
    scratch_tables,
    get_shared_folder,
)
from tests.support.brute_force import filter_flagged
from tests.support.compare import assert_same_rows, select_columns


def mock_session_without_checkpoint_dir(master):
    """Return a mock SparkSession with no checkpoint directory configured."""
    session = Mock()
    session.conf.get.return_value = None
    context = session.sparkContext
    context.master = master
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return session


def test_work_folders_are_unique_and_under_checkpoint_dir():
    session = Mock(conf={CHECKPOINT_DIR_KEY: "hdfs://cluster.example/shared/"})
    first = new_work_folder(session, "job")
    second = new_work_folder(session, "job")
    assert first != second and first.startswith("hdfs://cluster.example/shared/job-")


def test_cluster_outputs_prefer_persistent_storage_over_checkpoint_dir():
    conf = {
        CHECKPOINT_DIR_KEY: "hdfs:///shared",
        "spark.sql.warehouse.dir": "hdfs:///tables",
    }
    session = Mock(conf=conf)
    assert new_output_folder(session, "job").startswith("hdfs:///tables/job-")
    conf["spark.sql.warehouse.dir"] = "file:/home/me/spark-warehouse"
    assert new_output_folder(session, "job").startswith("hdfs:///shared/job-")
    conf[OUTPUT_DIR_KEY] = "hdfs:///results/"
    assert new_output_folder(session, "job").startswith("hdfs:///results/job-")


def test_only_tracked_directories_can_be_removed(spark, tmp_path):
    with scratch_tables(spark) as materialize:
        files = materialize(spark.range(3)).inputFiles()
    assert files and not any(exists(spark, path) for path in files)
    with pytest.raises(FileExistsError):
        DirectoryTracker(spark).create(str(tmp_path))
    with pytest.raises(KeyError):
        DirectoryTracker(spark).remove(str(tmp_path))


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(mock_session_without_checkpoint_dir("yarn"))


def test_local_session_creates_and_reuses_temp_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    shared_dir = get_shared_folder(session)
    assert Path(shared_dir).is_dir() and get_shared_folder(session) == shared_dir


def test_checkpoint_metrics_count_rows_and_text_bytes(spark):
    rows = [("é", b"abc", 1), (None, None, 2)]
    result = checkpoint_with_metrics(
        spark.createDataFrame(rows, "a STRING, b BINARY, c INT"), "sum(c) AS total"
    )
    assert (result.n_rows, result.text_bytes, result.metrics) == (2, 5, {"total": 3})


def test_task_retries_do_not_change_row_counts_or_anomalies(
    spark, awkward_dir, labelled
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")

    lines_df = access_lines(spark, awkward_dir)
    flaky_df = lines_df.mapInArrow(fail_on_first_attempt, lines_df.schema)
    assert checkpoint_with_metrics(flaky_df).n_rows == lines_df.count()
    anomalies_df = analyze_lines(spark, flaky_df).anomalies
    assert_same_rows(
        anomalies_df, select_columns(filter_flagged(labelled), *anomalies_df.columns)
    )
