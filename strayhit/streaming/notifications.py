"""Administrator notifications: live alerts throttled per IP address."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strayhit.forest.cutoffs import IS_FLAGGED
from strayhit.functions.sql_text import over_clause
from strayhit.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_date
from strayhit.operators.frames import aggregate, with_columns
from strayhit.operators.throttling import QUIET_SECONDS, throttle_alerts
from strayhit.sources.tables import PartitionedTable, with_batch_id
from strayhit.streaming.job import (
    AlertHook,
    DetectionJob,
    call_alert_hook,
    foreach_batch,
)

_NOTIFICATION_START_SCHEMA = "message_id BIGINT, ip STRING, received_at TIMESTAMP"
_NOTIFICATION_COLUMNS = ("message_id", "ip", "received_at", "n_alerts", "max_score")
_NOTIFICATION_KEY = ["ip", "received_at"]
_ARRIVAL_MICROS_EXPR = "unix_micros(received_at)"


@dataclass(kw_only=True)
class AlertThrottle(DetectionJob):
    """Maintains a notification table with at most one row per IP address every `quiet_seconds`.

    Alerts and notifications are journalled, so quiet periods survive a restart. A batch can only
    affect notifications that start later than one quiet period before its earliest alert, and it
    writes a new version of those. A late alert can therefore shift the start of a notification
    that was already sent. The table reflects the change, but `on_notification` never receives a
    notification that starts within a quiet period of one already sent for that address.
    """

    quiet_seconds: int = QUIET_SECONDS
    on_notification: AlertHook | None = None

    DEFAULT_INTERVAL = "1 minute"

    def __post_init__(self) -> None:
        if not 0 < 2 * self.quiet_seconds <= SECONDS_PER_DAY:
            raise ValueError("quiet_seconds must be positive and at most half a day")

    @property
    def _alerts(self) -> PartitionedTable:
        return self._daily_journal(
            "alerts", f"{_NOTIFICATION_START_SCHEMA}, score DOUBLE"
        )

    @property
    def _versions(self) -> PartitionedTable:
        schema = f"{_NOTIFICATION_START_SCHEMA}, n_alerts BIGINT, max_score DOUBLE, is_sent BOOLEAN"
        return self._daily_journal("notifications", schema)

    def read(self) -> DataFrame:
        latest_expr = (
            "max_by(struct(message_id, n_alerts, max_score), batch_id) AS latest"
        )
        notifications = aggregate(
            self._versions.read(), _NOTIFICATION_KEY, latest_expr
        ).select(*_NOTIFICATION_KEY, "latest.*")
        return notifications.where("n_alerts IS NOT NULL").select(
            *_NOTIFICATION_COLUMNS
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_batch(messages, self._update)

    def _update(self, messages: DataFrame, batch_id: int) -> None:
        alerts = self._labelled(messages).where(IS_FLAGGED)
        written_days = self._alerts.replace(_with_journal_columns(alerts, batch_id))
        if not written_days:
            return
        days = [
            day for day in self._alerts.days() if day >= written_days[0] - timedelta(1)
        ]
        alerts = self._alerts.read_partitions(days)
        min_arrival_df = aggregate(
            alerts.where(f"batch_id = {batch_id}"), [], f"min({_ARRIVAL_MICROS_EXPR})"
        )
        quiet_micros = self.quiet_seconds * MICROS_PER_SECOND
        cutoff_micros = min_arrival_df.first()[0] - quiet_micros
        is_after_cutoff = f"{_ARRIVAL_MICROS_EXPR} > {cutoff_micros}"

        versions = self._versions.read_partitions(days).where(
            f"batch_id < {batch_id} AND received_at > timestamp_micros({cutoff_micros - quiet_micros})"
        )
        was_open_expr = "max_by(n_alerts IS NOT NULL, batch_id) AS was_open"
        existing = aggregate(
            versions, _NOTIFICATION_KEY, was_open_expr, "bool_or(is_sent) AS was_sent"
        )
        # The last notification starts up to the cutoff carry the state of all earlier alerts.
        throttle_input = alerts.where(
            f"received_at > timestamp_micros({cutoff_micros})"
        ).unionByName(
            existing.where(f"was_open AND NOT {is_after_cutoff}"),
            allowMissingColumns=True,
        )
        # An existing notification that is no longer produced gets a tombstone (null `n_alerts`).
        changes = throttle_alerts(throttle_input, self.quiet_seconds).join(
            existing, _NOTIFICATION_KEY, "full"
        )
        window_frame = f"RANGE BETWEEN {quiet_micros - 1} PRECEDING AND {quiet_micros - 1} FOLLOWING"
        is_suppressed = f"count_if(was_sent) {over_clause(['ip'], [_ARRIVAL_MICROS_EXPR], window_frame)} > 0"
        changes = with_columns(
            changes, is_sent=f"n_alerts IS NOT NULL AND NOT {is_suppressed}"
        )
        self._versions.replace(
            _with_journal_columns(changes.where(is_after_cutoff), batch_id)
        )

        if self.on_notification:
            to_send = self._versions.read_partitions(days).where(
                f"batch_id = {batch_id} AND is_sent"
            )
            call_alert_hook(
                self.on_notification, to_send.select(*_NOTIFICATION_COLUMNS), batch_id
            )


def _with_journal_columns(df: DataFrame, batch_id: int) -> DataFrame:
    return with_batch_id(with_columns(df, day=utc_date("received_at")), batch_id)
