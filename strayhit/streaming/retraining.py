"""Continuous retraining: one query refits in the background while another hot-swaps the models.

The queries share only a model registry directory, so a slow or failed refit never blocks
alerting, and they can run in separate applications.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass, field
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strayhit.filesystem import (
    exists,
    is_write_committed,
    list_directory,
    read_text,
    write_text,
)
from strayhit.forest import (
    DEFAULT_CONTAMINATION,
    DEFAULT_FOREST,
    Detection,
    Detector,
    ForestSettings,
)
from strayhit.functions.times import utc_epoch_day
from strayhit.operators.frames import aggregate, count_by, with_columns
from strayhit.operators.parsing import DEFAULT_PARSE_OPTIONS, FEATURES, ParseOptions
from strayhit.sources.tables import BatchTable, Table
from strayhit.sources.versioned import VersionedTable
from strayhit.storage import checkpoint
from strayhit.streaming.job import FEATURE_SCHEMA, AlertHook, StreamJob
from strayhit.streaming.monitors import ALERT_SCHEMA, AlertingJob

# Use whole weeks so that every weekday is equally represented.
TRAINING_DAYS = 14
MIN_TRAINING_ENTRIES = 100
RECENT_ENTRIES = 1_000
INITIAL_MODEL_VERSION = 0


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of detectors, versioned in refit order starting at `INITIAL_MODEL_VERSION`."""

    spark: SparkSession
    folder: str

    def has(self, version: int) -> bool:
        """Return whether the given version has been published."""
        return Detector.is_saved(self.spark, f"{self.folder}/{version}")

    def publish(self, detector: Detector, version: int) -> None:
        """Save a detector. An existing version may be in use, so it is never overwritten."""
        if not self.has(version):
            detector.save(self.spark, f"{self.folder}/{version}")

    def load(self, version: int) -> Detector:
        """Load a published detector."""
        return Detector.load(self.spark, f"{self.folder}/{version}")

    def newest(self) -> int:
        """Return the latest published version."""
        versions = sorted(
            map(int, list_directory(self.spark, self.folder)), reverse=True
        )
        return next(filter(self.has, versions))


@dataclass
class Retrainer(StreamJob):
    """After each batch, fits a detector on the last `days` days and publishes it to the registry.

    The training window ends on the median arrival day of the most recent entries, so a single bad
    timestamp cannot shift it, and a whole batch of them is corrected by the next batch. No
    detector is published if the window has fewer than `min_entries` entries.

    Only counts are stored. The entries in `history` train the initial detector and fill the
    window until live traffic replaces them. The result has one row per refit.
    """

    shelf: ModelRegistry
    history: DataFrame
    _: KW_ONLY
    days: int = TRAINING_DAYS
    min_entries: int = MIN_TRAINING_ENTRIES
    contamination: float = DEFAULT_CONTAMINATION
    settings: ForestSettings = DEFAULT_FOREST

    DEFAULT_INTERVAL = "1 hour"

    @property
    def _history_counts(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/history",
            f"{FEATURE_SCHEMA}, n BIGINT, day DATE",
        )

    @property
    def _live_counts(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/counts", f"{FEATURE_SCHEMA}, n BIGINT"
        )

    @property
    def _refits(self) -> BatchTable:
        schema = "model BIGINT, last_day DATE, n BIGINT, cutoff DOUBLE"
        return BatchTable(self.spark, f"{self.folder}/refits", schema)

    def read(self) -> DataFrame:
        return self._refits.read()

    def publish_initial(self) -> None:
        """Store the history counts and publish the initial detector, unless already done."""
        if not is_write_committed(self.spark, self._history_counts.path):
            self._history_counts.overwrite(
                count_by(self.history, ["log_date AS day", *FEATURES])
            )
        if not self.shelf.has(INITIAL_MODEL_VERSION):
            self.shelf.publish(
                self._fit(self._history_counts.read()).detector, INITIAL_MODEL_VERSION
            )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        self.publish_initial()
        entries = with_columns(
            self._entries(messages), part=utc_epoch_day("received_at")
        )
        return entries.select("part", *FEATURES).writeStream.foreachBatch(self._refit)

    def _refit(self, entries: DataFrame, batch_id: int) -> None:
        if not (
            self._live_counts.has_batch(batch_id) or self._count(entries, batch_id)
        ):
            return
        end_day = _weighted_median(dict(self._live_counts.version().notes["recent"]))
        window = range(end_day - self.days + 1, end_day + 1)
        history_counts = self._history_counts.read().where(
            f"unix_date(day) BETWEEN {window[0]} AND {end_day}"
        )
        live_counts = self._live_counts.read(window)
        detection = self._fit(
            live_counts.unionByName(history_counts, allowMissingColumns=True)
        )
        if detection.n_rows < self.min_entries:
            return

        version = INITIAL_MODEL_VERSION + 1 + batch_id
        self.shelf.publish(detection.detector, version)
        summary = aggregate(
            detection.verdicts.frame, [], "sum(n) AS n", "max(cutoff) AS cutoff"
        )
        summary = with_columns(
            summary, model=f"{version}L", last_day=f"date_from_unix_date({end_day})"
        )
        self._refits.batch(batch_id).overwrite(summary)

    def _count(self, entries: DataFrame, batch_id: int) -> bool:
        """Merge a batch into the stored counts and return whether it had any entries."""
        batch_counts = checkpoint(count_by(entries, entries.columns))
        arrivals_by_day = dict(aggregate(batch_counts, ["part"], "sum(n)").collect())
        if arrivals_by_day:
            counts_table = self._live_counts
            recent = _count_recent_arrivals(
                dict(counts_table.version().notes.get("recent", ())), arrivals_by_day
            )
            combined_counts = counts_table.read(arrivals_by_day).unionByName(
                batch_counts
            )
            totals = aggregate(combined_counts, entries.columns, "sum(n) AS n")
            counts_table.commit(
                totals,
                list(arrivals_by_day),
                batch_id=batch_id,
                recent=list(recent.items()),
            )
        return bool(arrivals_by_day)

    def _fit(self, counts: DataFrame) -> Detection:
        totals = aggregate(counts, FEATURES, "sum(n) AS n")
        return Detection.of_counts(totals, FEATURES, self.contamination, self.settings)


def _count_recent_arrivals(
    previous_counts: Mapping[int, int], batch_counts: Mapping[int, int]
) -> Counter:
    """Return the batch's daily counts, padded up to `RECENT_ENTRIES` with scaled previous ones."""
    shortfall = max(RECENT_ENTRIES - sum(batch_counts.values()), 0)
    scale = min(shortfall / max(sum(previous_counts.values()), 1), 1)
    return Counter(batch_counts) + Counter(
        {day: int(n * scale) for day, n in previous_counts.items()}
    )


def _weighted_median(counts: Mapping[int, int]) -> int:
    values = sorted(counts)
    total = sum(counts.values())
    cumulative_counts = accumulate(counts[value] for value in values)
    return next(
        value
        for value, n in zip(values, cumulative_counts, strict=True)
        if 2 * n >= total
    )


@dataclass
class HotSwapMonitor(AlertingJob):
    """Labels each batch with the latest detector in the registry when the batch starts.

    Each row records the detector's version as `model`, and a replayed batch reuses that version.
    Start the `Retrainer` first, as it publishes the initial detector.
    """

    shelf: ModelRegistry
    _in_use: dict[int, Detector] = field(default_factory=dict, init=False, repr=False)

    _SCHEMA = f"{ALERT_SCHEMA}, model BIGINT"

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        if not self.shelf.has(INITIAL_MODEL_VERSION):
            raise RuntimeError(f"there is no initial detector in {self.shelf.folder}")
        return super()._writer(messages)

    def _judge(self, entries: DataFrame, batch_id: int) -> DataFrame:
        version = self._choose_model(batch_id)
        if version not in self._in_use:
            self._in_use = {version: self.shelf.load(version)}
        return with_columns(self._in_use[version].label(entries), model=f"{version}L")

    def _choose_model(self, batch_id: int) -> int:
        """Return the model version for a batch.

        Only the last batch can be replayed, so only its version is persisted.
        """
        path = f"{self.folder}/last-choice"
        saved_state = read_text(self.spark, path) if exists(self.spark, path) else ""
        saved_batch_id, _, version = saved_state.partition(" ")
        if saved_batch_id != str(batch_id):
            version = self.shelf.newest()
            write_text(self.spark, path, f"{batch_id} {version}")
        return int(version)


class RetrainingMonitor:
    """Runs a `HotSwapMonitor` and a `Retrainer` that share a model registry under `folder`.

    `retrainer_kwargs` accepts `days`, `min_entries`, `contamination` and `settings`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        *,
        options: ParseOptions = DEFAULT_PARSE_OPTIONS,
        on_alert: AlertHook | None = None,
        **retrainer_kwargs: Any,
    ) -> None:
        registry = ModelRegistry(spark, f"{folder}/models")
        self.retrainer = Retrainer(
            spark,
            f"{folder}/retrainer",
            registry,
            history,
            options=options,
            **retrainer_kwargs,
        )
        self.monitor = HotSwapMonitor(
            spark, f"{folder}/monitor", registry, options=options, on_alert=on_alert
        )

    @contextmanager
    def running(
        self,
        messages: DataFrame,
        interval: str | None = None,
        refit_interval: str | None = None,
    ) -> Iterator[list[StreamingQuery]]:
        """Run both queries on `messages` until the `with` block ends."""
        queries = []
        try:
            queries.append(self.retrainer.start(messages, refit_interval))
            queries.append(self.monitor.start(messages, interval))
            yield queries
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Label all currently available messages, then refit on them for the next run.

        Labelling first prevents an attack from being scored by a model that was trained on it.
        """
        self.retrainer.publish_initial()
        labels = self.monitor.catch_up(messages)
        self.retrainer.catch_up(messages)
        return labels

    def read(self) -> DataFrame:
        """Read the labels of all messages processed so far."""
        return self.monitor.read()
