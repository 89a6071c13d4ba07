"""Versioned Parquet tables that support read-modify-write updates with concurrent readers."""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from strayhit.filesystem import list_directory, read_text, rename, write_text
from strayhit.sources.tables import PartitionedTable
from strayhit.storage import checkpoint_with_metrics

MergeFunction = Callable[[DataFrame], DataFrame]

_POINTER_PREFIX = "_version-"
_MANIFEST_PREFIX = "_manifest-"
_MAX_LISTING_ATTEMPTS = 5


class PartMetadata(NamedTuple):
    """The slot that holds a partition's data, and the table version that wrote it."""

    slot: int
    version: int


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `notes` holds the metadata that the writer committed with the data."""

    number: int = 0
    parts: Mapping[int, PartMetadata] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A table partitioned by its last column, `part`, for a single writer and concurrent readers.

    Each partition rotates through a fixed number of slot directories. A commit writes the changed
    partitions to their next slots, records all current slots in a manifest, and then renames the
    version pointer to publish it. An interrupted commit therefore leaves the previous version
    intact, unchanged partitions are not rewritten, and the directory count does not grow with the
    number of commits. A DataFrame returned by `read` stays valid for `slots - 1` further commits.
    """

    spark: SparkSession
    path: str
    schema: str
    slots: int = 4

    @cached_property
    def _files(self) -> PartitionedTable:
        schema = f"{self.schema}, part BIGINT, slot INT"
        return PartitionedTable(
            self.spark, f"{self.path}/parts", schema, ("part", "slot")
        )

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        version_number = self._pointer()
        if not version_number:
            return TableVersion()
        manifest = json.loads(read_text(self.spark, self._manifest(version_number)))
        parts = {
            int(part): PartMetadata(*entry) for part, entry in manifest["parts"].items()
        }
        return TableVersion(version_number, parts, manifest["notes"])

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the latest version. If `parts` is given, list and read only those partitions."""
        part_metadata = self.version().parts
        selected_parts = (
            part_metadata if parts is None else part_metadata.keys() & set(parts)
        )
        paths = [
            f"{self._files.path}/part={part}/slot={part_metadata[part].slot}"
            for part in selected_parts
        ]
        return self._files.read_folders(paths).drop("slot")

    def commit(
        self, df: DataFrame | None, parts: Collection[int] = (), **notes: Any
    ) -> None:
        """Overwrite the partitions in `parts` with `df` and update the notes.

        `df` must not contain rows for any other existing partition.
        """
        current = self.version()
        next_version, part_metadata = current.number + 1, dict(current.parts)
        next_slots = {
            part: (part_metadata.pop(part).slot + 1) % self.slots
            for part in part_metadata.keys() & parts
        }
        if df is not None:
            map_args = ", ".join(
                f"{part}L, {slot}" for part, slot in ({0: 0} | next_slots).items()
            )
            output_df = df.selectExpr(
                "*", f"coalesce(map({map_args})[part], 0) AS slot"
            )
            written_parts = self._files.replace(output_df.hint("rebalance", "part"))
            part_metadata |= {
                part: PartMetadata(next_slots.get(part, 0), next_version)
                for part in written_parts
            }

        pointer_path = f"{self.path}/{_POINTER_PREFIX}{current.number}"
        if not current.number:
            write_text(self.spark, pointer_path, "")
        manifest = {"parts": part_metadata, "notes": {**current.notes, **notes}}
        write_text(self.spark, self._manifest(next_version), json.dumps(manifest))
        rename(self.spark, pointer_path, f"{self.path}/{_POINTER_PREFIX}{next_version}")

    def merge(self, df: DataFrame, merge_fn: MergeFunction, **notes: Any) -> None:
        """Merge `df` into the partitions it affects and update the notes.

        `merge_fn` receives the union of the existing and new rows, and returns their replacement.
        """
        updates = checkpoint_with_metrics(df, "collect_set(part) AS parts")
        parts = updates.metrics["parts"]
        merged_df = (
            merge_fn(self.read(parts).unionByName(updates.frame)) if parts else None
        )
        self.commit(merged_df, parts, **notes)

    def merge_batch(
        self, df: DataFrame, batch_id: int, merge_fn: MergeFunction
    ) -> None:
        """Like `merge`, but skip a micro-batch that has already been committed."""
        if not self.has_batch(batch_id):
            self.merge(df, merge_fn, batch_id=batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch has been committed, in which case a replay must skip it."""
        return self.version().notes.get("batch_id", -1) >= batch_id

    def _manifest(self, version_number: int) -> str:
        return f"{self.path}/{_MANIFEST_PREFIX}{version_number % self.slots}"

    def _pointer(self) -> int:
        # Retry, because a directory listing can miss the pointer during a concurrent rename.
        for _ in range(_MAX_LISTING_ATTEMPTS):
            names = list_directory(self.spark, self.path)
            versions = [
                int(n.removeprefix(_POINTER_PREFIX))
                for n in names
                if n.startswith(_POINTER_PREFIX)
            ]
            if versions or not any(name.startswith(_MANIFEST_PREFIX) for name in names):
                return max(versions, default=0)
        raise OSError(f"{self.path} has lost its version pointer")
