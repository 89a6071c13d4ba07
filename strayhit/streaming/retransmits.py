"""Deduplication of retransmitted messages, to prevent duplicate alerts."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strayhit.functions.sql_text import over_preceding_rows
from strayhit.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    floor_to_multiple,
    utc_date,
)
from strayhit.operators.frames import aggregate, with_columns
from strayhit.sources.datasets import SCHEMAS
from strayhit.sources.tables import BatchTable, PartitionedTable, with_batch_id
from strayhit.storage import checkpoint_with_metrics
from strayhit.streaming.job import StreamJob, foreach_batch

RETRANSMIT_WINDOW_SECONDS = 60


@dataclass(kw_only=True)
class RetransmitFilter(StreamJob):
    """Drops a message if its server sent the same payload at most `seconds` earlier.

    The previous duplicate counts even if it was dropped, so a continuous run of duplicates yields
    one message. Null payloads are dropped. Message ids must be unique; a null id raises an error.

    Before any shuffle, duplicates within a time bucket of `seconds` are reduced to their first
    message and last arrival time. Each batch is compared with the stored buckets near it in time.
    If it contains an earlier duplicate of a message already kept, that message is retracted.
    """

    seconds: int = RETRANSMIT_WINDOW_SECONDS

    DEFAULT_INTERVAL = "1 minute"

    def __post_init__(self) -> None:
        if not 0 < self.seconds <= SECONDS_PER_DAY:
            raise ValueError("seconds must be positive and at most a day")

    @property
    def _slots(self) -> PartitionedTable:
        return self._daily_journal(
            "slots",
            "server_id BIGINT, digest BINARY, message_id BIGINT, first_at BIGINT, last_at BIGINT, "
            "kept BOOLEAN",
        )

    @property
    def _kept(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/messages", SCHEMAS["log_messages"]
        )

    @property
    def _withdrawn(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/withdrawn", "message_id BIGINT")

    def read(self) -> DataFrame:
        return self._kept.read().join(self._withdrawn.read(), "message_id", "left_anti")

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_batch(messages, self._filter)

    def _filter(self, messages: DataFrame, batch_id: int) -> None:
        messages = with_columns(
            messages.where("payload IS NOT NULL"),
            message_id="coalesce(message_id, raise_error('every message needs a message_id'))",
            arrival="unix_micros(received_at)",
            day=utc_date("received_at"),
        )
        time_range = aggregate(
            messages, [], "collect_set(day)", "min(arrival)", "max(arrival)"
        )
        days, min_arrival, max_arrival = time_range.first()
        if not days:
            return
        window_micros = self.seconds * MICROS_PER_SECOND
        nearby_days = {day + timedelta(offset) for day in days for offset in (-1, 0, 1)}
        stored_buckets = self._slots.read_partitions(nearby_days).where(
            f"batch_id < {batch_id} AND last_at >= {min_arrival - window_micros} AND first_at <= {max_arrival + window_micros}"
        )
        new_buckets = with_batch_id(
            _aggregate_by_time_bucket(messages, window_micros), batch_id
        )

        over_preceding = over_preceding_rows(
            ["server_id", "digest"], ["first_at", "message_id"]
        )
        prev_arrival_expr = f"max(last_at) {over_preceding}"
        changes = checkpoint_with_metrics(
            new_buckets.unionByName(
                stored_buckets.withColumnRenamed("kept", "was_kept"),
                allowMissingColumns=True,
            )
            .selectExpr(
                "*",
                f"coalesce(first_at - {prev_arrival_expr} > {window_micros}, true) AS kept",
            )
            .where(f"batch_id = {batch_id} OR was_kept AND NOT kept"),
            "count_if(was_kept) AS n_withdrawn",
        )
        new_buckets = changes.frame.where(f"batch_id = {batch_id}")
        self._slots.replace(new_buckets)
        deduplicated = new_buckets.where("kept").selectExpr(
            "*", "timestamp_micros(first_at) AS received_at"
        )
        self._kept.batch(batch_id).overwrite(deduplicated)
        if changes.metrics["n_withdrawn"]:
            self._withdrawn.batch(batch_id).overwrite(changes.frame.where("was_kept"))


def _aggregate_by_time_bucket(messages: DataFrame, bucket_micros: int) -> DataFrame:
    """Return the first message and the first and last arrival per server, payload and bucket."""
    buckets = aggregate(
        messages,
        [
            "server_id",
            "payload",
            f"{floor_to_multiple('arrival', bucket_micros)} AS slot",
        ],
        "min(struct(arrival, message_id)) AS first",
        "max(arrival) AS last_at",
    )
    return buckets.selectExpr(
        "server_id",
        "payload",
        "unhex(sha2(payload, 256)) AS digest",
        "first.message_id",
        "first.arrival AS first_at",
        "last_at",
        f"{utc_date('timestamp_micros(first.arrival)')} AS day",
    )
