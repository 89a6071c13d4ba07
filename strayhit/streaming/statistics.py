"""Running statistics of the live traffic."""

from abc import abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strayhit.forest.cutoffs import IS_FLAGGED
from strayhit.functions.sql_text import unpivot_features
from strayhit.functions.text import IS_CLIENT_ERROR, IS_SERVER_ERROR
from strayhit.functions.times import utc_epoch_day, truncate_to_utc_hour
from strayhit.operators.frames import aggregate, with_columns
from strayhit.operators.parsing import FEATURES
from strayhit.operators.scaling import (
    exact_sums_expr,
    merge_sums_expr,
    with_mean_and_std,
)
from strayhit.sources.versioned import VersionedTable
from strayhit.streaming.job import DetectionJob, StreamJob

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
LATE_AFTER_SECONDS = 3_600

# These tables are small and change often, so retain extra snapshots to give readers more time.
SNAPSHOTS = 8


class _RunningAggregate(StreamJob):
    """Base class for incremental aggregates that accept arbitrarily late data.

    Spark's streaming state could never be evicted and could not be queried externally, so the
    aggregates are stored in a versioned table that gives readers a consistent snapshot. If there
    is a time key, the table is partitioned by day and a batch rewrites only the affected days.
    """

    _KEYS: ClassVar[tuple[str, ...]]
    _TIME_KEY: ClassVar[str | None] = None
    _SCHEMA: ClassVar[str]
    # Merge expressions for the columns that are not plain sums.
    _MERGES: ClassVar[Mapping[str, str]] = {}

    @abstractmethod
    def _terms(self, messages: DataFrame) -> DataFrame:
        """Convert a batch to rows matching `_SCHEMA`: grouping keys and partial aggregates."""

    @property
    def _totals(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/totals", self._SCHEMA, SNAPSHOTS
        )

    def read(self) -> DataFrame:
        return self._totals.read().drop("part")

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(self._update)

    def _update(self, messages: DataFrame, batch_id: int) -> None:
        partition_expr = utc_epoch_day(self._TIME_KEY) if self._TIME_KEY else "0L"
        partials = with_columns(self._terms(messages), part=partition_expr)
        self._totals.merge_batch(self._merge(partials), batch_id, self._merge)

    def _merge(self, partials: DataFrame) -> DataFrame:
        keys = ["part", *self._KEYS]
        value_cols = (name for name in partials.columns if name not in keys)
        merge_exprs = (
            f"{self._MERGES.get(name, f'sum({name})')} AS {name}" for name in value_cols
        )
        return aggregate(partials, keys, *merge_exprs)


class ChartCounts(_RunningAggregate):
    """Counts entries by hour and by weekday, as recorded in the log line."""

    _KEYS = ("chart", "bucket")
    _SCHEMA = "chart STRING, bucket INT, n BIGINT, last_received_at TIMESTAMP"
    _MERGES: ClassVar = {"last_received_at": "max(last_received_at)"}

    def _terms(self, messages: DataFrame) -> DataFrame:
        unpivot_expr = unpivot_features(["hour", "day_of_week"])
        unpivoted = self._entries(messages).selectExpr("received_at", unpivot_expr)
        return unpivoted.selectExpr(
            "feature AS chart",
            "int(value) AS bucket",
            "1 AS n",
            "received_at AS last_received_at",
        )


class FeatureStats(_RunningAggregate):
    """Tracks the mean, population standard deviation and range of each feature per server."""

    _KEYS = ("server_id", "feature")
    _SCHEMA = (
        "server_id BIGINT, feature STRING, n BIGINT, sums ARRAY<DECIMAL(38, 0)>, "
        "min_value BIGINT, max_value BIGINT"
    )
    _MERGES: ClassVar = {
        "sums": merge_sums_expr("sums"),
        "min_value": "min(min_value)",
        "max_value": "max(max_value)",
    }

    def read(self) -> DataFrame:
        moments = with_mean_and_std(super().read(), "sums")
        return moments.select(*self._KEYS, "n", "mean", "std", "min_value", "max_value")

    def _terms(self, messages: DataFrame) -> DataFrame:
        return aggregate(
            self._entries(messages).selectExpr("server_id", unpivot_features(FEATURES)),
            self._KEYS,
            "count(*) AS n",
            f"{exact_sums_expr('value')} AS sums",
            "min(value) AS min_value",
            "max(value) AS max_value",
        )


class StatusWindows(_RunningAggregate):
    """Counts each server's requests and errors in sliding event-time windows.

    Entries that arrive more than an hour late, which a watermark would drop, are counted
    separately as `n_late`.
    """

    _KEYS = ("server_id", "window_start")
    _TIME_KEY = "window_start"
    _SCHEMA = (
        "server_id BIGINT, window_start TIMESTAMP, "
        "n BIGINT, n_client_errors BIGINT, n_server_errors BIGINT, n_late BIGINT"
    )

    def _terms(self, messages: DataFrame) -> DataFrame:
        deadline = f"timestamp_seconds(unix_seconds(datetime) + {LATE_AFTER_SECONDS})"
        entries = with_columns(
            self._entries(messages), in_time=f"received_at <= {deadline}"
        )
        return entries.selectExpr(
            "server_id",
            f"window(datetime, '{WINDOW_LENGTH}', '{WINDOW_SLIDE}').start AS window_start",
            "int(in_time) AS n",
            f"int(in_time AND {IS_CLIENT_ERROR}) AS n_client_errors",
            f"int(in_time AND {IS_SERVER_ERROR}) AS n_server_errors",
            "int(NOT in_time) AS n_late",
        )


class AlertRate(_RunningAggregate, DetectionJob):
    """Tracks the fraction of requests that raise an alert per UTC hour of arrival.

    A spike suggests an attack; a sustained increase suggests a stale detector.
    """

    _KEYS = ("hour_start",)
    _TIME_KEY = "hour_start"
    _SCHEMA = (
        "hour_start TIMESTAMP, n BIGINT, n_alerts BIGINT, score_sum DECIMAL(38, 17)"
    )

    def read(self) -> DataFrame:
        totals = super().read()
        return with_columns(
            totals, alert_share="n_alerts / n", mean_score="double(score_sum) / n"
        ).drop("score_sum")

    def _terms(self, messages: DataFrame) -> DataFrame:
        return self._labelled(messages).selectExpr(
            f"{truncate_to_utc_hour('received_at')} AS hour_start",
            "1 AS n",
            f"if({IS_FLAGGED}, 1, 0) AS n_alerts",
            # Use decimals so that the sum does not depend on row order.
            "CAST(score AS DECIMAL(22, 17)) AS score_sum",
        )
