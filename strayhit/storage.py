"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from strayhit.filesystem import DirectoryTracker

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.strayhit.outputDir"
SMALL_TABLE_BYTES_KEY = "spark.strayhit.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 * 2**20

# Materializes a DataFrame to shared storage and returns a DataFrame that reads from there.
CheckpointFunction = Callable[[DataFrame], DataFrame]

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="strayhit-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for results that must outlive the checkpoint directory's retention.

    The path is under the directory set by `OUTPUT_DIR_KEY`, or else under the SQL warehouse. If the
    warehouse is on the local filesystem, as it is by default, the checkpoint directory is used.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root and (root := spark.conf.get("spark.sql.warehouse.dir")).startswith(
        "file:"
    ):
        return new_work_folder(spark, prefix)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def pin_partitions(frame: DataFrame) -> DataFrame:
    """Plan `frame` now, without materializing it, so that all later actions see the same partitions.

    Spark otherwise recomputes file splits for each action, based on the cores available at the time.
    """
    spark, jdf = frame.sparkSession, frame._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory and truncate its lineage."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()


def checkpoint_as_table(frame: DataFrame) -> DataFrame:
    """Like `checkpoint`, but backed by Parquet files, for use in iterative joins.

    A checkpoint inherits Spark's size estimate, which each join multiplies until computing it
    stalls the planner. Reading back from Parquet resets the estimate to the actual file size.
    """
    return _materialize_to_parquet(frame, new_work_folder(frame.sparkSession, "table"))


def checkpoint_and_release(frame: DataFrame) -> DataFrame:
    """Like `checkpoint`, but also delete the upstream shuffle files.

    Spark otherwise keeps them until the next garbage collection, so shuffle files from successive
    steps of a job would accumulate on the executors' disks.
    """
    checkpointed_df = checkpoint(frame)
    frame._jdf.queryExecution().executedPlan().execute().cleanShuffleDependencies(True)
    return checkpointed_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFunction]:
    """Yield a function like `checkpoint_as_table` whose files are deleted when the context exits."""
    dir_tracker = DirectoryTracker(spark)
    scratch_dir = dir_tracker.create(new_work_folder(spark, "scratch"))
    try:
        yield lambda frame: _materialize_to_parquet(
            frame, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        dir_tracker.remove(scratch_dir)


def _materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def attach_observation(
    frame: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates as observed metrics, computed by the next action on the result."""
    observation = Observation()
    return frame.observe(observation, *map(expr, agg_exprs)), observation


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame of scalar columns, with upper bounds on its size.

    Operators take this type when they use the size to choose between a small-table optimization,
    such as a broadcast, and a plan that scales to any size.
    """

    frame: DataFrame
    n_rows: int
    text_bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast or to sort in a single task."""
        configured_limit = self.frame.sparkSession.conf.get(SMALL_TABLE_BYTES_KEY, None)
        row_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(self.frame.columns)
        estimated_bytes = self.n_rows * row_bytes + self.text_bytes
        return estimated_bytes <= int(configured_limit or DEFAULT_SMALL_TABLE_BYTES)

    def derive(self, frame: DataFrame) -> "Measured":
        """Reuse the size bounds for `frame`, which must not exceed them in rows or text bytes."""
        return replace(self, frame=frame)

    def where(self, condition: str) -> "Measured":
        """Filter by a SQL condition. A large table is measured again, as the result may be small."""
        filtered_df = self.frame.where(condition)
        return (
            self.derive(filtered_df)
            if self.is_small
            else checkpoint_with_metrics(filtered_df)
        )

    def select(self, *expressions: str) -> "Measured":
        """Project SQL expressions, which must not increase the total text size."""
        return self.derive(self.frame.selectExpr(*expressions))


def checkpoint_with_metrics(
    frame: DataFrame, *agg_exprs: str, store: CheckpointFunction = checkpoint
) -> Measured:
    """Checkpoint `frame`, collecting its size and any extra named aggregates in the same pass."""
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in frame.dtypes
        if dtype.startswith(("string", "binary"))
    ]
    observed_df, observation = attach_observation(
        frame,
        "count(*) AS n_rows",
        f"coalesce(sum({' + '.join(['0L', *length_exprs])}), 0) AS text_bytes",
        *agg_exprs,
    )
    checkpointed_df = store(observed_df)
    metrics = dict(observation.get)
    return Measured(
        checkpointed_df, metrics.pop("n_rows"), metrics.pop("text_bytes"), metrics
    )
