"""Monitors that need no history because they fit on the incoming entries themselves.

Even normal traffic has relative outliers, so prefer `AlertMonitor` when history is available.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strayhit.forest import (
    DEFAULT_CONTAMINATION,
    DEFAULT_FOREST,
    Detection,
    ForestSettings,
    GroupedDetector,
)
from strayhit.forest.cutoffs import IS_FLAGGED
from strayhit.forest.settings import validate_contamination
from strayhit.functions.times import utc_date
from strayhit.operators.frames import aggregate, count_by, with_columns
from strayhit.operators.joins import lookup_join
from strayhit.operators.parsing import FEATURES
from strayhit.sources.tables import PartitionedTable, with_batch_id
from strayhit.sources.versioned import VersionedTable
from strayhit.storage import checkpoint_with_metrics, attach_observation
from strayhit.streaming.job import (
    FEATURE_SCHEMA,
    PREDICTION_SCHEMA,
    AlertHook,
    StreamJob,
    call_alert_hook,
    foreach_batch,
)
from strayhit.streaming.monitors import AlertingJob

_ENTRY_SCHEMA = f"message_id BIGINT, ip STRING, {FEATURE_SCHEMA}"
_DAY_PARTITION_EXPR = "bigint(unix_date(day)) AS part"
_EPOCH = date(1970, 1, 1)


@dataclass(kw_only=True)
class _RefitMonitor(StreamJob):
    """Shared settings for monitors that fit their own forests."""

    contamination: float = DEFAULT_CONTAMINATION
    settings: ForestSettings = DEFAULT_FOREST
    on_alert: AlertHook | None = None

    def __post_init__(self) -> None:
        validate_contamination(self.contamination)


class BatchRefitMonitor(_RefitMonitor, AlertingJob):
    """Fits a forest on each micro-batch and immediately alerts on its outliers.

    Unlike the other jobs, its result depends on batch boundaries.
    """

    def _judge(self, entries: DataFrame, batch_id: int) -> DataFrame:
        detection = Detection.of_rows(
            entries, FEATURES, self.contamination, self.settings
        )
        return detection.anomalies(entries)


class DailyRefitMonitor(_RefitMonitor):
    """Fits a forest on the entries received on each UTC date and alerts on their outliers.

    Each batch only journals its entries and updates the daily counts. A date is scored from those
    counts when it is closed. A running job closes earlier dates once most of a batch was received
    on a new date; `catch_up` ingests the whole backlog first, then closes all dates at once.
    `on_alert` then receives any unsent alerts, keyed by date. A late entry reopens its date.
    `read` scores open dates using the data received so far.
    """

    DEFAULT_INTERVAL = "5 minutes"

    @property
    def _journal(self) -> PartitionedTable:
        return self._daily_journal("entries", _ENTRY_SCHEMA)

    @property
    def _counts(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/counts", f"{FEATURE_SCHEMA}, n BIGINT"
        )

    @property
    def _alerts(self) -> VersionedTable:
        """The alerts table, where `found_in` is the counts version that first produced an alert.

        A retracted alert keeps its key and `found_in`; its other columns become null.
        """
        schema = f"{_ENTRY_SCHEMA}, {PREDICTION_SCHEMA}, found_in BIGINT"
        return VersionedTable(self.spark, f"{self.folder}/alerts", schema)

    def catch_up(self, messages: DataFrame) -> DataFrame:
        backlog_writer = foreach_batch(messages, self._count).trigger(availableNow=True)
        self._resume(backlog_writer).awaitTermination()
        self._close(self._open_days())
        return self.read()

    def read(self) -> DataFrame:
        open_days = self._open_days()
        alerts = _select_dated_alerts(
            self._alerts.read(self._alerts.version().parts.keys() - open_days)
        )
        return (
            alerts.union(_select_dated_alerts(self._outliers(open_days)))
            if open_days
            else alerts
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_batch(messages, self._record)

    def _record(self, messages: DataFrame, batch_id: int) -> None:
        self._count(messages, batch_id)
        current_day = self._counts.version().notes.get("today")
        if current_day != self._alerts.version().notes.get("today"):
            self._close({day for day in self._open_days() if day < current_day})
            self._alerts.commit(None, today=current_day)

    def _count(self, messages: DataFrame, batch_id: int) -> None:
        if self._counts.has_batch(batch_id):
            return
        entries = with_columns(self._entries(messages), day=utc_date("received_at"))
        entries, observation = attach_observation(
            entries, "percentile_approx(unix_date(day), 0.5) AS day"
        )
        dates = self._journal.replace(with_batch_id(entries, batch_id))
        if not dates:
            return
        partition_paths = [
            f"{self._journal.path}/day={day}/batch_id={batch_id}" for day in dates
        ]
        batch_counts = count_by(
            self._journal.read_folders(partition_paths),
            [_DAY_PARTITION_EXPR, *FEATURES],
        )
        epoch_days = [(day - _EPOCH).days for day in dates]
        combined_counts = self._counts.read(epoch_days).unionByName(batch_counts)
        totals = aggregate(combined_counts, ["part", *FEATURES], "sum(n) AS n")
        self._counts.commit(
            totals, epoch_days, batch_id=batch_id, today=observation.get["day"]
        )

    def _closed_in(self) -> dict[int, int]:
        """Map each day to the counts version at which it was last closed."""
        return dict(self._alerts.version().notes.get("closed_in", ()))

    def _open_days(self) -> set[int]:
        closed_versions = self._closed_in()
        partitions = self._counts.version().parts
        return {
            day
            for day, partition in partitions.items()
            if partition.version > closed_versions.get(day, 0)
        }

    def _close(self, days: Collection[int]) -> None:
        if not days:
            return
        version = self._counts.version().number
        closed_versions = self._closed_in()
        existing_alerts = self._alerts.read(days).select(
            "part", "message_id", "found_in"
        )
        alerts = self._outliers(days).join(
            existing_alerts, ["part", "message_id"], "full"
        )
        self._alerts.commit(
            with_columns(alerts, found_in=f"coalesce(found_in, {version})"), days
        )
        for day in sorted(days) if self.on_alert else ():
            unsent = self._alerts.read([day]).where(
                f"found_in > {closed_versions.get(day, 0)}"
            )
            call_alert_hook(
                self.on_alert, _select_dated_alerts(unsent), _EPOCH + timedelta(day)
            )
        self._alerts.commit(
            None, closed_in=[*(closed_versions | dict.fromkeys(days, version)).items()]
        )

    def _outliers(self, days: Collection[int]) -> DataFrame:
        _, predictions = GroupedDetector.fit(
            checkpoint_with_metrics(self._counts.read(days)),
            ["part"],
            FEATURES,
            self.contamination,
            self.settings,
        )
        entries = self._journal.read_partitions(
            [_EPOCH + timedelta(day) for day in days]
        )
        flagged = predictions.where(IS_FLAGGED)
        return lookup_join(
            entries.selectExpr("*", _DAY_PARTITION_EXPR), flagged, ["part", *FEATURES]
        )


def _select_dated_alerts(alerts: DataFrame) -> DataFrame:
    batch_date_expr = "date_from_unix_date(int(part)) AS batch_date"
    prediction_cols = ("score", "cutoff", "anomaly")
    return alerts.where(IS_FLAGGED).selectExpr(
        "message_id", batch_date_expr, "ip", *FEATURES, *prediction_cols
    )
