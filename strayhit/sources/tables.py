"""Parquet output tables with idempotent writes, so jobs can safely be rerun or resumed."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strayhit.filesystem import exists, list_directory
from strayhit.functions.sql_text import string_literals
from strayhit.storage import attach_observation

PartitionValue = date | int | str


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared schema. It reads as empty until it is written."""

    spark: SparkSession
    path: str
    schema: str

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_folders([self.path] if exists(self.spark, self.path) else [])

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        df.selectExpr(*self.columns).write.mode("overwrite").parquet(self.path)

    def read_folders(self, paths: list[str]) -> DataFrame:
        """Read the given directories of the table."""
        reader = self.spark.read.schema(self.schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.columns)


@dataclass(frozen=True)
class BatchTable(Table):
    """A table with one directory per micro-batch, so a replayed batch overwrites its own output."""

    def batch(self, batch_id: int) -> Table:
        """Return the sub-table for one micro-batch."""
        return Table(self.spark, f"{self.path}/batch_id={batch_id:d}", self.schema)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table that supports partition-level reads and overwrites.

    A *partition* is a value of the first column of `partition_by`, and is never null. Writes do
    not shuffle, so a large partition is written in parallel by all tasks that hold its rows.
    """

    partition_by: tuple[str, ...]

    def days(self) -> list[date]:
        """Return the sorted partition dates of a date-partitioned table."""
        return sorted(map(date.fromisoformat, self._folders()))

    def read_partitions(self, partitions: Collection[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing files in other partitions."""
        return self.read_folders(self._folders_of(partitions))

    def replace(
        self, df: DataFrame, partitions: Collection[PartitionValue] = ()
    ) -> list[PartitionValue]:
        """Dynamically overwrite the leaf partitions in `df` and return the top-level values written.

        Any of `partitions` that receives no rows is truncated.
        """
        partitions_expr = f"collect_set({self.partition_by[0]}) AS partitions"
        df, observation = attach_observation(
            df.selectExpr(*self.columns), partitions_expr
        )
        writer = df.write.partitionBy(*self.partition_by).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        written_partitions = sorted(observation.get["partitions"])
        for partition_dir in self._folders_of(
            set(partitions) - set(written_partitions)
        ):
            self.read_folders([]).drop(*self.partition_by).write.mode(
                "overwrite"
            ).parquet(partition_dir)
        return written_partitions

    def _folders_of(self, partitions: Collection[PartitionValue]) -> list[str]:
        partition_dirs = self._folders() if partitions else {}
        return [
            partition_dirs[value]
            for value in map(str, partitions)
            if value in partition_dirs
        ]

    def _folders(self) -> dict[str, str]:
        """Map each existing partition value, as a string, to its directory."""
        prefix = f"{self.partition_by[0]}="
        names = (
            name
            for name in list_directory(self.spark, self.path)
            if name.startswith(prefix)
        )
        return {name.removeprefix(prefix): f"{self.path}/{name}" for name in names}


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_id` column, so each micro-batch can be written to its own partition."""
    return df.selectExpr("*", f"{batch_id:d}L AS batch_id")


def write_routed_tables(
    df: DataFrame,
    output_dir: str,
    route_expr: str,
    schemas: Mapping[str, str],
    *partition_by: str,
) -> dict[str, Table]:
    """Overwrite several tables, each at `output_dir/destination=NAME`, in one pass and one commit.

    `route_expr` is a SQL expression that gives each row's destination table. Columns outside that
    table's schema are written as null.
    """
    tables = {
        name: Table(df.sparkSession, f"{output_dir}/destination={name}", schema)
        for name, schema in schemas.items()
    }

    def mask_column(column: str) -> str:
        destinations = string_literals(
            name for name in tables if column in tables[name].columns
        )
        return f"if(destination IN ({destinations}), {column}, NULL) AS {column}"

    columns = dict.fromkeys(
        column for table in tables.values() for column in table.columns
    )
    routed_df = df.selectExpr("*", f"{route_expr} AS destination")
    output_df = routed_df.selectExpr(*map(mask_column, columns), "destination")
    writer = output_df.write.partitionBy("destination", *partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        output_dir
    )
    return tables
