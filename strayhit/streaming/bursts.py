"""Detect bursts of failed requests from one IP address, such as scans and brute-force logins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strayhit.functions.sql_text import over_clause, over_preceding_rows
from strayhit.functions.text import IS_ERROR
from strayhit.functions.times import floor_to_multiple, utc_epoch_day
from strayhit.operators.frames import aggregate, with_columns
from strayhit.operators.joins import lookup_join
from strayhit.sources.tables import BatchTable
from strayhit.sources.versioned import VersionedTable
from strayhit.storage import checkpoint_with_metrics
from strayhit.streaming.job import StreamJob

BURST_GAP_SECONDS = 60
BURST_MIN_ERRORS = 5

_BURST_AGGREGATES = ("min(first) AS first", "max(last) AS last", "sum(n) AS n")


@dataclass(kw_only=True)
class ErrorBursts(StreamJob):
    """Sessionizes failed requests by IP address and reports sessions with at least `min_errors`.

    Consecutive failures in a session are at most `gap` seconds apart in event time. Sessions are
    stored as summaries (first second, last second, count), split at UTC midnight. A micro-batch
    merges only into the summaries of its own IP addresses and days, so open sessions survive a
    restart, a late failure can merge two existing sessions, and a months-long session costs no more
    per batch than a new one. Request digests are append-only. Reads merge sessions across days and
    count their distinct digests.
    """

    gap: int = BURST_GAP_SECONDS
    min_errors: int = BURST_MIN_ERRORS

    DEFAULT_INTERVAL = "5 minutes"

    @property
    def _runs(self) -> VersionedTable:
        schema = "ip STRING, first BIGINT, last BIGINT, n BIGINT"
        return VersionedTable(self.spark, f"{self.folder}/runs", schema)

    @property
    def _digests(self) -> BatchTable:
        schema = "ip STRING, tick BIGINT, digest BINARY"
        return BatchTable(self.spark, f"{self.folder}/digests", schema)

    @property
    def _tick(self) -> int:
        """The time bucket size in seconds. An IP's failures in one bucket always share a session."""
        return max(self.gap, 1)

    def read_summaries(self) -> DataFrame:
        """Read the bursts without `n_distinct_requests`, a cheaper option for monitoring."""
        bursts = self._join_runs(self._runs.read(), ["ip"]).where(
            f"n >= {self.min_errors}"
        )
        timestamp_exprs = (
            "timestamp_seconds(first) AS started_at",
            "timestamp_seconds(last) AS ended_at",
        )
        return bursts.selectExpr("ip", *timestamp_exprs, "n")

    def read(self) -> DataFrame:
        bursts = self.read_summaries()
        first_bucket_expr = floor_to_multiple("unix_seconds(started_at)", self._tick)
        buckets_expr = f"explode(sequence({first_bucket_expr}, unix_seconds(ended_at), {self._tick}))"
        burst_buckets = checkpoint_with_metrics(with_columns(bursts, tick=buckets_expr))
        digests = lookup_join(self._digests.read(), burst_buckets, ["ip", "tick"])
        return aggregate(
            digests, bursts.columns, "count(DISTINCT digest) AS n_distinct_requests"
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        failures = self._entries(messages).where(IS_ERROR)
        return failures.selectExpr(
            "ip",
            f"{utc_epoch_day('datetime')} AS part",
            f"{floor_to_multiple('unix_seconds(datetime)', self._tick)} AS tick",
            "unhex(sha2(request, 224)) AS digest",
            "unix_seconds(datetime) AS first",
            "unix_seconds(datetime) AS last",
            "1 AS n",
        ).writeStream.foreachBatch(self._update)

    def _update(self, failures: DataFrame, batch_id: int) -> None:
        if self._runs.has_batch(batch_id):
            return
        request_stats = aggregate(
            failures, ["ip", "part", "tick", "digest"], *_BURST_AGGREGATES
        )
        updates = checkpoint_with_metrics(request_stats, "collect_set(part) AS days")
        if not (days := updates.metrics["days"]):
            return
        self._digests.batch(batch_id).overwrite(updates.frame)

        existing_df = self._runs.read(days)
        batch_ips = updates.derive(updates.frame.select("ip").distinct())
        affected_df, unchanged_df = (
            lookup_join(existing_df, batch_ips, ["ip"], how) for how in ("semi", "anti")
        )
        bucket_stats = aggregate(
            updates.frame, ["ip", "part", "tick"], *_BURST_AGGREGATES
        ).drop("tick")
        merged_df = self._join_runs(
            affected_df.unionByName(bucket_stats), ["ip", "part"]
        )
        self._runs.commit(unchanged_df.unionByName(merged_df), days, batch_id=batch_id)

    def _join_runs(self, sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge sessions that overlap or are at most `gap` seconds apart.

        Each key has at most two input rows per time bucket.
        """
        order_by = ["first", "last"]
        prev_end_expr = f"max(last) {over_preceding_rows(keys, order_by)}"
        boundaries_df = with_columns(
            sessions, opens=f"if(first - {prev_end_expr} <= {self.gap}, NULL, first)"
        )
        sessionized_df = with_columns(
            boundaries_df, run=f"max(opens) {over_clause(keys, order_by)}"
        )
        return aggregate(sessionized_df, [*keys, "run"], *_BURST_AGGREGATES).drop("run")
