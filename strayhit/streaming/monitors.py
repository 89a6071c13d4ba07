"""Streaming jobs that score live requests against a historical baseline."""

from abc import abstractmethod
from dataclasses import KW_ONLY, dataclass, replace
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strayhit.filesystem import is_write_committed
from strayhit.forest import DEFAULT_FOREST, ForestSettings, GroupedDetector
from strayhit.forest.cutoffs import IS_FLAGGED
from strayhit.operators.frames import with_columns
from strayhit.operators.joins import lookup_join
from strayhit.operators.parsing import FEATURES
from strayhit.plans.multi_model import fit_server_detectors
from strayhit.sources.tables import BatchTable, Table
from strayhit.storage import checkpoint, checkpoint_with_metrics
from strayhit.streaming.job import (
    FEATURE_SCHEMA,
    PREDICTION_SCHEMA,
    AlertHook,
    DetectionJob,
    StreamJob,
    call_alert_hook,
    foreach_batch,
)

ALERT_SCHEMA = f"message_id BIGINT, received_at TIMESTAMP, ip STRING, {FEATURE_SCHEMA}, {PREDICTION_SCHEMA}"
TRACE_SCHEMA = (
    "server_id BIGINT, file_path STRING, line_no BIGINT, line STRING, datetime TIMESTAMP, "
    "request STRING"
)


@dataclass(kw_only=True)
class AlertingJob(StreamJob):
    """Base class for jobs that store each batch's predictions and pass its alerts to `on_alert`.

    Both stored and delivered alerts include the raw log line, plus the file path and line number
    if they came from a watched directory.
    """

    on_alert: AlertHook | None = None

    _SCHEMA: ClassVar[str] = ALERT_SCHEMA

    @abstractmethod
    def _judge(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Return the labelled entries to store."""

    @property
    def _verdicts(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/alerts", f"{self._SCHEMA}, {TRACE_SCHEMA}"
        )

    def read(self) -> DataFrame:
        return replace(self._verdicts, schema=self._SCHEMA).read()

    def read_traced(self) -> DataFrame:
        """Read the alerts with the columns that trace each one to its source log line."""
        return self._verdicts.read().where(IS_FLAGGED)

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_batch(messages, self._raise)

    def _raise(self, messages: DataFrame, batch_id: int) -> None:
        predictions = self._judge(self._entries(messages), batch_id)
        text_exprs = {
            name: f"if({IS_FLAGGED}, {name}, NULL)" for name in ("line", "request")
        }
        batch_table = self._verdicts.batch(batch_id)
        batch_table.overwrite(with_columns(predictions, **text_exprs))
        if self.on_alert:
            call_alert_hook(
                self.on_alert, batch_table.read().where(IS_FLAGGED), batch_id
            )


@dataclass
class AlertMonitor(AlertingJob, DetectionJob):
    """Raises an alert for each request flagged by the detector fitted on `history`."""

    def _judge(self, entries: DataFrame, batch_id: int) -> DataFrame:
        return self.detector.label(entries).where(IS_FLAGGED)


@dataclass
class ServerLabeller(StreamJob):
    """Labels each request with its server's detector, or null if the server has no history."""

    history: DataFrame
    servers: DataFrame
    _: KW_ONLY
    settings: ForestSettings = DEFAULT_FOREST

    @cached_property
    def detectors(self) -> GroupedDetector:
        """Per-server detectors, fitted and saved once; restarts load them and skip `history`."""
        path = f"{self.folder}/detectors"
        if GroupedDetector.is_saved(self.spark, path):
            return GroupedDetector.load(self.spark, path)
        detectors, _ = fit_server_detectors(self.history, self.servers, self.settings)
        detectors.save(path)
        return detectors

    @property
    def _labels(self) -> BatchTable:
        schema = f"message_id BIGINT, server_id BIGINT, {FEATURE_SCHEMA}, {PREDICTION_SCHEMA}"
        return BatchTable(self.spark, f"{self.folder}/labels", schema)

    def read(self) -> DataFrame:
        return self._labels.read()

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        detectors = self.detectors

        def label_batch(batch_df: DataFrame, batch_id: int) -> None:
            entries = self._entries(batch_df).select(
                "message_id", "server_id", *FEATURES
            )
            self._labels.batch(batch_id).overwrite(detectors.label(checkpoint(entries)))

        return foreach_batch(messages, label_batch)


@dataclass
class NoveltyMonitor(StreamJob):
    """Stores the requests whose feature vector does not occur in `history`.

    A forest scores an unseen vector like its nearest known neighbours, so it may not flag it.
    The known vectors are saved on the first run; restarts do not read `history`.
    """

    history: DataFrame

    @property
    def _novelties(self) -> BatchTable:
        schema = f"message_id BIGINT, ip STRING, {FEATURE_SCHEMA}, new_status BOOLEAN"
        return BatchTable(self.spark, f"{self.folder}/novelties", schema)

    def read(self) -> DataFrame:
        return self._novelties.read()

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        vector_table = Table(self.spark, f"{self.folder}/vectors", FEATURE_SCHEMA)
        if not is_write_committed(self.spark, vector_table.path):
            vector_table.overwrite(self.history.select(*FEATURES).distinct())
        vectors = checkpoint_with_metrics(vector_table.read())
        statuses = vectors.derive(
            vectors.frame.selectExpr("status", "true AS known").distinct()
        )

        def write_novelties(batch_df: DataFrame, batch_id: int) -> None:
            entries = self._entries(batch_df).select("message_id", "ip", *FEATURES)
            unseen = lookup_join(entries, vectors, FEATURES, "left_anti")
            unseen = lookup_join(unseen, statuses, ["status"], "left")
            novelties = unseen.selectExpr("*", "known IS NULL AS new_status")
            self._novelties.batch(batch_id).overwrite(novelties)

        return foreach_batch(messages, write_novelties)
