"""Partition documents into balanced shards that co-locate linked documents, using only built-in SQL.

The algorithm is balanced label propagation (Ugander and Backstrom, 2013). Linked documents are
initially assigned to shards by hash. Each step joins documents to their neighbours' shards and
proposes moving each document to the shard with most of its neighbours. Moves are accepted in order
of decreasing gain, up to a quota: the size two shards can swap, plus the target's spare capacity.
Unlinked documents never add to the edge cut, so they are assigned last to balance the shards.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from strayhit.functions.sql_text import count_below, long_array_literal
from strayhit.llm.columns import pack_row_struct, column, row_hash
from strayhit.llm.running import with_prefix_sum
from strayhit.operators.frames import aggregate, with_columns
from strayhit.operators.joins import lookup_join
from strayhit.storage import (
    Measured,
    CheckpointFunction,
    checkpoint,
    checkpoint_with_metrics,
    scratch_tables,
)


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int = 16,
    max_steps: int = 10,
    id_col: str = "doc_id",
    size_col: str = "size",
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both numbered consecutively from 0.

    `links` is an undirected edge list with two id columns. Each shard's total size ends up within
    about one document of the mean; a connected component larger than a shard is split. Slots follow
    a deterministic pseudorandom order. All columns are shuffled, so drop the text first and join it
    back afterwards.

    A size that is null or below 1 counts as 1. Rows with a null id have no links; rows with the same
    id share its links and each get a slot. Duplicate links, self-loops and links to null or unknown
    ids are ignored. On a tie, a document stays in its current shard. Existing `shard` and `slot`
    columns are overwritten, and empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    size = greatest(column(size_col).cast("long"), lit(1)).alias("size")
    row_struct = pack_row_struct(docs, ["shard", "slot"])
    keyed_docs = docs.select(
        column(id_col).alias("id"), size, row_hash(docs).alias("draw"), row_struct
    )
    with scratch_tables(docs.sparkSession) as store:
        rows = checkpoint_with_metrics(
            keyed_docs, "coalesce(sum(size), 0) AS size", store=store
        )
        balancer = _ShardBalancer(n_shards, rows.metrics["size"], rows.n_rows, store)
        assignments = balancer.propagate(rows.frame, links, max_steps)
        partially_assigned = store(
            rows.frame.join(assignments.select("id", "shard"), "id", "left")
        )
        balanced = store(balancer.fill(partially_assigned))
        with_slots = with_prefix_sum(balanced, rows.n_rows, ["shard"], "1", ["draw"])
        return checkpoint(with_slots.selectExpr("row.*", "shard", "before AS slot"))


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows with `shard` and `slot` columns as Parquet files partitioned into `path/shard=N`.

    Reading a shard's files in filename order gives its rows in slot order, with all other columns
    unchanged. Multiple tasks write each shard, one slot range per task. `path` must not already
    exist, and empty input creates no shard directories.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)


def link_equal_values(
    docs: DataFrame, value_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Link each document to the smallest id with the same value, avoiding an all-pairs join.

    Nulls compare as equal. `docs` is read twice, so pass a materialized DataFrame of ids and digests.
    """
    values = docs.select(column(id_col).alias("id"), column(value_col).alias("value"))
    groups = aggregate(values, ["value"], "min(id) AS first", "max(id) AS last")
    duplicate_groups = checkpoint_with_metrics(
        groups.where("first < last").drop("last")
    )
    return (
        lookup_join(values, duplicate_groups, ["value"])
        .where("id > first")
        .select("id", "first")
    )


class _ShardBalancer:
    """Runs one shard assignment. Only aggregate sizes, such as shard loads, are collected to the driver."""

    def __init__(
        self, n_shards: int, total_size: int, n_rows: int, store: CheckpointFunction
    ):
        self.n_shards = n_shards
        self.n_rows = n_rows
        self.store = store
        self.capacity = -(-total_size // n_shards)
        self.mean_size = total_size // max(n_rows, 1)

    def propagate(self, df: DataFrame, links: DataFrame, max_steps: int) -> DataFrame:
        """Return the `id`, `size` and `shard` of linked documents, with no shard over capacity."""
        symmetric_edges_expr = (
            "inline(array(struct(a AS id, b AS voter), struct(b AS id, a AS voter)))"
        )
        edges = self.store(
            links.toDF("a", "b")
            .where("a != b")
            .selectExpr(symmetric_edges_expr)
            .distinct()
        )
        linked_docs = df.join(edges.select("id").distinct(), "id")
        initial_assignments = with_columns(
            aggregate(linked_docs, ["id"], "sum(size) AS size"),
            shard=f"int(pmod(xxhash64(id), {self.n_shards}))",
        )
        assignments = checkpoint_with_metrics(initial_assignments, store=self.store)
        was_idle = False
        for step in range(max_steps):
            proposals = checkpoint_with_metrics(
                self._wishes(edges, assignments, step), store=self.store
            )
            if not proposals.n_rows:
                break
            moves = self._admit(
                proposals.frame.where("may_move"), self._room(assignments.frame)
            )
            updated = assignments.frame.join(moves, "id", "left").selectExpr(
                "id",
                "size",
                "coalesce(target, shard) AS shard",
                "target IS NOT NULL AS has_moved",
            )
            assignments = checkpoint_with_metrics(
                updated, "count_if(has_moved) = 0 AS is_idle", store=self.store
            )
            if was_idle and assignments.metrics["is_idle"]:
                break
            was_idle = assignments.metrics["is_idle"]
        return self._trim(assignments.frame)

    def fill(self, df: DataFrame) -> DataFrame:
        """Assign rows with a null `shard`, large rows first so that small ones can even out the loads."""
        is_large_expr = f"size > {self.mean_size}"
        unassigned = with_columns(df.where("shard IS NULL"), is_large=is_large_expr)
        with_offsets = with_prefix_sum(
            unassigned, self.n_rows, ["is_large"], "size", ["draw"]
        )
        with_offsets, assigned = self.store(with_offsets), df.where("shard IS NOT NULL")
        tier_sizes = aggregate(with_offsets, ["is_large"], "sum(size)").collect()
        for is_large, tier_size in sorted(tier_sizes, reverse=True):
            cumulative_capacity = list(
                accumulate(max(spare, 0) for spare in self._room(assigned))
            )
            boundaries = long_array_literal(
                tier_size * end // cumulative_capacity[-1]
                for end in cumulative_capacity[:-1]
            )
            shard_expr = count_below(boundaries, self.n_shards, "before + size / 2")
            newly_assigned = with_columns(
                with_offsets.where(f"is_large = {is_large}"), shard=shard_expr
            )
            assigned = assigned.union(newly_assigned.select(*df.columns))
        return assigned

    def _wishes(self, edges: DataFrame, assignments: Measured, step: int) -> DataFrame:
        """Propose moves for documents with more neighbours in a `target` shard than in their own.

        `gain` is the difference in neighbour counts. Two neighbours moving to each other's shard
        would oscillate forever, so a document may move only towards a neighbour with a smaller id
        in even steps, and only towards one with a larger id in odd steps.
        """
        neighbour_counts = aggregate(
            lookup_join(edges, assignments.select("id AS voter", "shard"), ["voter"]),
            ["id", "shard"],
            "count(*) AS n",
            f"bool_or(voter {'>' if step % 2 else '<'} id) AS may_move",
        )
        candidate_struct = (
            f"struct(n, may_move, xxhash64(shard, {step}) AS draw, shard)"
        )
        candidates = aggregate(
            neighbour_counts, ["id"], f"collect_list({candidate_struct}) AS options"
        )
        current_shard_count = (
            "coalesce(get(filter(options, option -> option.shard = shard), 0).n, 0)"
        )
        best_candidates = with_columns(
            assignments.frame.join(candidates, "id"), best="array_max(options)"
        )
        proposal_exprs = (
            "best.shard AS target",
            "best.may_move",
            f"best.n - {current_shard_count} AS gain",
        )
        return best_candidates.selectExpr("id", "size", "shard", *proposal_exprs).where(
            "gain > 0"
        )

    def _admit(self, proposals: DataFrame, spare_capacity: Sequence[int]) -> DataFrame:
        """Return the `id` and `target` of the proposed moves that fit their shard pair's quota."""
        pair_keys = ["shard", "target"]
        pair_window = (
            "OVER (PARTITION BY least(shard, target), greatest(shard, target))"
        )
        target_capacity = f"greatest({long_array_literal(spare_capacity)}[target], 0)"
        net_inflow = "greatest(sum(wanted - swapped) OVER (PARTITION BY target), 1)"
        quotas = (
            aggregate(proposals, pair_keys, "sum(size) AS wanted")
            .selectExpr(
                "*", f"least(wanted, sum(wanted) {pair_window} - wanted) AS swapped"
            )
            .selectExpr(
                *pair_keys,
                f"swapped + (wanted - swapped) * ({target_capacity} / {net_inflow}) AS quota",
            )
        )
        with_offsets = with_prefix_sum(
            proposals, self.n_rows, pair_keys, "size", ["id"], "-int(log2(gain))"
        )
        with_quotas = lookup_join(
            with_offsets,
            checkpoint_with_metrics(quotas, store=self.store),
            pair_keys,
            hot_in=proposals,
        )
        return with_quotas.where("before + size / 2 <= quota").select("id", "target")

    def _trim(self, assignments: DataFrame) -> DataFrame:
        """Drop assignments that exceed a shard's capacity, since hashing and quotas are approximate."""
        if min(self._room(assignments)) >= 0:
            return assignments
        with_offsets = with_prefix_sum(
            assignments, self.n_rows, ["shard"], "size", ["id"]
        )
        return with_offsets.where(f"before + size <= {self.capacity}")

    def _room(self, assignments: DataFrame) -> list[int]:
        loads = dict(aggregate(assignments, ["shard"], "sum(size)").collect())
        return [self.capacity - loads.get(shard, 0) for shard in range(self.n_shards)]
