"""A persistent table holding the latest version of each exported request."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from strayhit.functions.sql_text import count_below, long_array_literal
from strayhit.operators.exports import latest_versions
from strayhit.operators.frames import aggregate, with_columns
from strayhit.operators.parsing import classify_fields
from strayhit.sources.tables import BatchTable
from strayhit.sources.versioned import VersionedTable
from strayhit.storage import checkpoint_with_metrics, scratch_tables

ROWS_PER_RANGE = 2_000_000

_MAX_REQUEST_ID = 2**63 - 1
_IS_VALID = "outcome = 'entry'"
_REQUEST_SCHEMA = (
    "request_id BIGINT, exported_at TIMESTAMP, ip STRING, datetime TIMESTAMP, "
    "local_time TIMESTAMP_NTZ, request STRING, status BIGINT"
)
_QUARANTINE_SCHEMA = (
    "request_id BIGINT, exported_at TIMESTAMP, ip STRING, raw_datetime STRING, "
    "request STRING, raw_status STRING, outcome STRING"
)


class RequestTable:
    """A table range-partitioned by `request_id`, where upserts rewrite only affected partitions.

    Each partition is identified by its inclusive upper bound and is split when it exceeds
    `rows_per_range`. The partition count therefore scales with the row count, whether ids are dense
    or sparse. Each partition retains only one previous version, for concurrent readers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_range: int = ROWS_PER_RANGE
    ):
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)
        self._requests = VersionedTable(
            spark, f"{folder}/requests", _REQUEST_SCHEMA, slots=2
        )
        self._rows_per_range = rows_per_range

    def upsert(self, records: DataFrame, run_id: int) -> None:
        """Upsert a batch of raw export records, quarantining those with an invalid time or status.

        Use a unique `run_id` for each run, and reuse it when retrying an interrupted run.
        """
        upper_bounds = {*self._requests.version().parts, _MAX_REQUEST_ID}
        records = records.selectExpr(
            "*", "datetime AS raw_datetime", "status AS raw_status"
        )
        affected_parts_expr = f"collect_set(if({_IS_VALID}, part, NULL)) AS ranges"
        with scratch_tables(records.sparkSession) as store:
            staged = checkpoint_with_metrics(
                _assign_range_partitions(classify_fields(records), upper_bounds),
                affected_parts_expr,
                store=store,
            )
            self.quarantine.batch(run_id).overwrite(
                staged.frame.where(f"NOT {_IS_VALID}")
            )
            if affected_parts := staged.metrics["ranges"]:
                existing = self._requests.read(affected_parts)
                versions = existing.union(
                    staged.frame.where(_IS_VALID).select(*existing.columns)
                )
                latest = _assign_range_partitions(
                    latest_versions(versions), upper_bounds | self._new_ends(versions)
                )
                self._requests.commit(latest, affected_parts)

    def read(self) -> DataFrame:
        """Read the latest version of each request."""
        return self._requests.read().drop("part")

    def _new_ends(self, versions: DataFrame) -> set[int]:
        """Return new upper bounds that split oversized partitions into roughly half-full ones."""
        sizes = aggregate(versions, ["part"], "approx_count_distinct(request_id) AS n")
        oversized = dict(sizes.where(f"n > {self._rows_per_range}").collect())
        if not oversized:
            return set()
        n_ranges = 2 * sum(oversized.values()) // self._rows_per_range
        quantiles = ", ".join(f"{i / n_ranges}D" for i in range(1, n_ranges))
        split_points_expr = (
            f"percentile_approx(request_id, array({quantiles}), {20 * n_ranges})"
        )
        return set(
            aggregate(
                versions.where(versions.part.isin(*oversized)), [], split_points_expr
            ).first()[0]
        )


def _assign_range_partitions(
    requests: DataFrame, upper_bounds: Collection[int]
) -> DataFrame:
    bounds_array = long_array_literal(sorted(upper_bounds))
    return with_columns(
        requests,
        part=f"{bounds_array}[{count_below(bounds_array, len(upper_bounds), 'request_id')}]",
    )
