"""Base classes for streaming jobs: output directory, checkpointing and the two trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strayhit.forest import (
    DEFAULT_CONTAMINATION,
    DEFAULT_FOREST,
    Detection,
    Detector,
    ForestSettings,
)
from strayhit.operators.parsing import (
    DEFAULT_PARSE_OPTIONS,
    FEATURES,
    ParseOptions,
    parse_messages,
)
from strayhit.sources.streams import ensure_message_ids
from strayhit.sources.tables import PartitionValue, PartitionedTable

FEATURE_SCHEMA = "hour INT, day_of_week INT, status BIGINT"
PREDICTION_SCHEMA = "score DOUBLE, cutoff DOUBLE, anomaly INT"

# Called with already persisted rows and their batch key. Delivery is at-least-once: if the job
# stops right after a call, the call is repeated with the same key on restart.
AlertHook = Callable[[DataFrame, PartitionValue], None]


@dataclass
class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint under `folder`.

    A new job using the same folder resumes from the checkpoint without losing or duplicating
    rows.
    """

    spark: SparkSession
    folder: str
    _: KW_ONLY
    options: ParseOptions = DEFAULT_PARSE_OPTIONS

    DEFAULT_INTERVAL: ClassVar[str] = "10 seconds"

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process a micro-batch every `interval` until the caller stops the returned query."""
        return self._launch(messages, processingTime=interval or self.DEFAULT_INTERVAL)

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all currently available messages, then stop and return the result."""
        self._launch(messages, availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result for all messages processed so far."""

    @abstractmethod
    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the job's tables."""

    def _launch(
        self, messages: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        return self._resume(self._writer(messages).trigger(**trigger_options))

    def _resume(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def _entries(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages, self.options).drop("payload")

    def _daily_journal(self, name: str, schema: str) -> PartitionedTable:
        path = f"{self.folder}/{name}"
        schema = f"{schema}, day DATE, batch_id BIGINT"
        return PartitionedTable(self.spark, path, schema, ("day", "batch_id"))


@dataclass
class DetectionJob(StreamJob):
    """Base class for jobs that score messages with a detector fitted on `history`."""

    history: DataFrame
    _: KW_ONLY
    contamination: float = DEFAULT_CONTAMINATION
    settings: ForestSettings = DEFAULT_FOREST
    detector: Detector = field(init=False, repr=False)

    def _launch(
        self, messages: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        self.detector = self._load_or_fit()
        return super()._launch(messages, **trigger_options)

    def _load_or_fit(self) -> Detector:
        """Fit and save the detector on the first run; on restart, load it and skip `history`."""
        path = f"{self.folder}/detector"
        if Detector.is_saved(self.spark, path):
            return Detector.load(self.spark, path)
        detection = Detection.of_rows(
            self.history, FEATURES, self.contamination, self.settings
        )
        detection.detector.save(self.spark, path)
        return detection.detector

    def _labelled(self, messages: DataFrame) -> DataFrame:
        return self.detector.label(self._entries(messages))


def foreach_batch(
    messages: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Ensure each micro-batch has message ids, then pass it and its id to `process_batch`."""
    return messages.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(ensure_message_ids(df), batch_id)
    )


def call_alert_hook(
    hook: AlertHook, alerts: DataFrame, batch_key: PartitionValue
) -> None:
    """Call the hook unless `alerts` is empty."""
    if not alerts.isEmpty():
        hook(alerts, batch_key)
