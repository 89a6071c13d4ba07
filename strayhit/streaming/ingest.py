"""Ingest raw messages as decoded lines and parsed requests. Replaying a batch is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strayhit.operators.parsing import classify_lines, decode_messages
from strayhit.sources.tables import BatchTable, PartitionedTable, with_batch_id
from strayhit.streaming.job import StreamJob, foreach_batch


class RequestIngest(StreamJob):
    """Appends every parsed log entry in the stream to a typed request table."""

    @property
    def _requests(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.folder}/requests",
            "message_id BIGINT, received_at TIMESTAMP, server_id BIGINT, ip STRING, "
            "datetime TIMESTAMP, request STRING, status BIGINT, hour INT, day_of_week INT",
        )

    def read(self) -> DataFrame:
        return self._requests.read()

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_batch(messages, self._append)

    def _append(self, messages: DataFrame, batch_id: int) -> None:
        self._requests.batch(batch_id).overwrite(self._entries(messages))


class MessageDecoder(StreamJob):
    """Decodes every message, records its outcome, and quarantines invalid ones with their payload."""

    @property
    def _messages(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/messages",
            "message_id BIGINT, n_bytes INT, line STRING, outcome STRING, payload BINARY, "
            "destination STRING, batch_id BIGINT",
            ("destination", "batch_id"),
        )

    def read(self) -> DataFrame:
        return self._messages.read().drop("payload", *self._messages.partition_by)

    def read_quarantine(self) -> DataFrame:
        """Read the quarantined messages, with their raw payload and the reason in `outcome`."""
        return self._messages.read_partitions(["quarantine"]).drop(
            *self._messages.partition_by
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_batch(messages, self._append)

    def _append(self, messages: DataFrame, batch_id: int) -> None:
        classified_df = classify_lines(
            decode_messages(messages), self.options
        ).selectExpr(
            "message_id",
            "octet_length(payload) AS n_bytes",
            "line",
            "if(line IS NULL, 'undecodable', outcome) AS outcome",
            "if(outcome = 'entry', NULL, payload) AS payload",
            "if(outcome = 'entry', 'usable', 'quarantine') AS destination",
        )
        self._messages.replace(with_batch_id(classified_df, batch_id))
