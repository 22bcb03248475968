"""Shuffle rows to the subtrees below a `TreeTop` for training or scoring.

Adjacent subtrees are grouped into a *batch* of bounded size. A row is shuffled once per batch,
however many of its subtrees the row reaches. Batches run in sequential *waves*, so only one wave's
shuffle files are on disk at a time. Stored subtrees are shuffled to the rows instead when that
moves less data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from lapsewatch.models.crown import (
    RowBlock,
    TreeTop,
    Node,
    RoutingTable,
    map_partition_payloads,
    read_blocks,
)
from lapsewatch.models.splits import LEAF, TreeParams, SplitLimits
from lapsewatch.models.subtrees import (
    CACHED_ROWS,
    TreeTraverser,
    to_fixed_point_votes,
    build_subtrees,
)
from lapsewatch.operators.cells import FEATURES
from lapsewatch.session import get_task_count
from lapsewatch.workspace import materialize, released_shuffles

# Approximate maximum number of training samples, or stored nodes, per batch.
BATCH_SIZE = 1 << 20

# Approximate maximum number of 4-byte values shuffled per wave, unless cores would be left idle.
WAVE_VALUES = 1 << 29

# Serialized size of a stored node, in 4-byte values.
VALUES_PER_NODE = 12

_NO_VOTE = _BEFORE_SUBTREES = -1
_PAYLOAD_SCHEMA = "batch int, is_voter boolean, parcel binary"

Nodes = Mapping[str, np.ndarray]


class Subtrees(NamedTuple):
    """Subtree sizes, with functions to build a wave's payloads and turn a batch's into nodes."""

    sizes: Mapping[int, int]
    parcels: Callable[[Mapping[int, int]], DataFrame]
    nodes_of: Callable[[list], Nodes]


def pending_subtrees(
    crown: TreeTop, blocks: DataFrame, params: TreeParams, salt: int
) -> Subtrees:
    """Return the subtrees to be trained from the tree top's pending nodes."""
    metadata = {
        node: (pending.depth, pending.balance) for node, pending in crown.buds.items()
    }

    def build_payloads(wave: Mapping[int, int]) -> DataFrame:
        targets = {node: (batch, metadata[node]) for node, batch in wave.items()}
        routes_bc = blocks.sparkSession.sparkContext.broadcast(
            tuple(crown.routes(targets))
        )

        def emit_payloads(records: Iterable[tuple]) -> Iterator[tuple]:
            routes = RoutingTable(*routes_bc.value)
            for block in read_blocks(records):
                samples = routes.members(block, salt)
                for batch, indices, assignments in _group_rows_by_batch(
                    block, samples, routes.targets
                ):
                    yield batch, False, (
                        block.inputs.take(indices, 1),
                        block.labels[indices],
                        assignments,
                    )

        return map_partition_payloads(blocks, emit_payloads, _PAYLOAD_SCHEMA)

    sizes = {node: pending.rows for node, pending in crown.buds.items()}
    return Subtrees(
        sizes, build_payloads, lambda payloads: _grow_batch_subtrees(payloads, params)
    )


def stored_subtrees(nodes: DataFrame) -> Subtrees:
    """Return the subtrees stored in a `splits.NODE_SCHEMA` table with a ``subtree`` column."""
    names = ("node", "depth", "rows", "share", "axis", "cut")

    def build_payloads(wave: Mapping[int, int]) -> DataFrame:
        wave_bc = nodes.sparkSession.sparkContext.broadcast(wave)

        def emit_payloads(subtrees: Iterable[tuple]) -> Iterator[tuple]:
            for subtree, *columns in subtrees:
                yield wave_bc.value[subtree], False, dict(
                    zip(names, map(np.array, columns))
                )

        wave_df = nodes.sparkSession.createDataFrame(
            pa.table({"subtree": pa.array(wave, "int64")})
        )
        grouped = nodes.join(wave_df, "subtree", "left_semi").groupBy("subtree")
        subtrees_df = grouped.agg(collect_list(struct(*names)).alias("nodes"))
        return map_partition_payloads(
            subtrees_df.select("subtree", *(f"nodes.{n}" for n in names)),
            emit_payloads,
            _PAYLOAD_SCHEMA,
        )

    return Subtrees(
        dict(nodes.groupBy("subtree").count().collect()), build_payloads, _concat_arrays
    )


def store_nodes(
    spark: SparkSession, crown: TreeTop, subtrees: Subtrees, inputs: int, columns: str
) -> DataFrame:
    """Materialize the given ``columns`` of all subtree nodes as a table."""
    column_types = dict(column.split() for column in columns.split(", "))
    build_nodes = subtrees.nodes_of
    array_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in column_types.items()
    )

    def emit_nodes(records: Iterable[tuple]) -> Iterator[tuple]:
        for _, batch_records in groupby(records, itemgetter(0)):
            nodes = build_nodes([payload for *_, payload in batch_records])
            for start in range(0, len(nodes["node"]), CACHED_ROWS):
                yield tuple(
                    nodes[name][start : start + CACHED_ROWS] for name in column_types
                )

    wave_dfs = []
    for wave in _plan_waves(
        spark, crown, subtrees.sizes, sum(subtrees.sizes.values()) * (inputs + 2)
    ):
        nodes_df = map_partition_payloads(
            _partition_by_batch(subtrees.parcels(wave), wave), emit_nodes, array_schema
        )
        with released_shuffles(spark):
            wave_dfs.append(
                materialize(nodes_df.select(inline(arrays_zip(*column_types))))
            )
    return reduce(DataFrame.union, wave_dfs)


def vote_columns(prunings: Sequence[SplitLimits]) -> list[str]:
    return ["row", *(f"vote_{i}" for i in range(len(prunings)))]


def sum_votes(votes: DataFrame) -> DataFrame:
    """Sum the `vote_columns` by ``row``."""
    return votes.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in votes.columns[1:])
    )


def vote(
    voters: DataFrame,
    crown: TreeTop,
    subtrees: Subtrees,
    prunings: Sequence[SplitLimits],
    values: int,
) -> DataFrame:
    """Score the row blocks in ``voters`` and return partial sums of the `vote_columns`.

    ``values`` is the estimated shuffle size, in 4-byte values.
    """
    spark = voters.sparkSession
    top_votes = {
        node: _pruned_path_votes(path, prunings) for node, path in crown.ends()
    }
    leaves = dict.fromkeys(node for node in top_votes if node in crown.nodes)
    wave_dfs = []
    for wave in _plan_waves(spark, crown, subtrees.sizes, values):
        batch_by_node = wave if wave_dfs else wave | leaves
        targets = {
            node: (batch, top_votes[node]) for node, batch in batch_by_node.items()
        }
        payloads_df = subtrees.parcels(wave).union(
            _build_scoring_payloads(voters, crown, targets)
        )
        votes_df = _score_batches(
            _partition_by_batch(payloads_df, wave), subtrees.nodes_of, prunings
        )
        with released_shuffles(spark):
            wave_dfs.append(materialize(sum_votes(votes_df)))
    return reduce(DataFrame.union, wave_dfs)


def station_count(spark: SparkSession, voters: int) -> int:
    """Return the partition count for `score_by_streaming_subtrees`, at one batch of rows each."""
    cores = spark.sparkContext.defaultParallelism
    return max(math.ceil(voters / BATCH_SIZE / cores), 1) * cores


def score_by_streaming_subtrees(
    voters: DataFrame, crown: TreeTop, subtrees: Subtrees, num_partitions: int
) -> DataFrame:
    """Return the `vote_columns` for one group's row blocks, using unpruned `stored_subtrees`.

    Each row is shuffled once. All subtrees are streamed through every partition, one at a time.
    """
    positions = {
        node: i for i, (node, _) in enumerate(crown.ends()) if node in subtrees.sizes
    }
    leaf_votes = {
        n.node: int(to_fixed_point_votes(n.share))
        for n in crown.nodes.values()
        if n.axis == LEAF
    }
    targets = {
        node: (positions.get(node), leaf_votes.get(node))
        for node in positions | leaf_votes
    }
    routes_bc = voters.sparkSession.sparkContext.broadcast(tuple(crown.routes(targets)))

    def distribute_rows(records: Iterable[tuple]) -> Iterator[tuple]:
        for group, keys, inputs, _ in read_blocks(records):
            for partition_id in range(min(num_partitions, len(keys))):
                row_slice = slice(partition_id, None, num_partitions)
                yield partition_id, _BEFORE_SUBTREES, (
                    group,
                    keys[row_slice],
                    inputs[:, row_slice],
                )

    def score_partition(records: Iterable[tuple]) -> Iterator[tuple]:
        routes = RoutingTable(*routes_bc.value)
        for _, partition_records in groupby(records, itemgetter(0)):
            by_position = groupby(partition_records, itemgetter(1))
            position, items = next(by_position)
            if position != _BEFORE_SUBTREES:
                continue
            groups, keys, inputs = zip(*(payload for *_, payload in items))
            block = RowBlock(groups[0], np.concatenate(keys), np.concatenate(inputs, 1))
            features = np.ascontiguousarray(block.inputs.T)
            votes = np.zeros_like(block.keys)
            for node, rows in routes.rows(block):
                target_position, node_votes = routes.targets[node]
                if target_position is not None:
                    ((*_, nodes),) = next(
                        items
                        for position, items in by_position
                        if position == target_position
                    )
                    traverser = TreeTraverser(nodes)
                    starts = traverser.locate([node]).repeat(len(rows))
                    node_votes = to_fixed_point_votes(nodes["share"])[
                        traverser.follow(starts, features.take(rows, 0))
                    ]
                votes[rows] += node_votes
            for start in range(0, len(votes), CACHED_ROWS):
                yield block.keys[start : start + CACHED_ROWS], votes[
                    start : start + CACHED_ROWS
                ]

    all_partition_ids = explode(sequence(lit(0), lit(num_partitions - 1)))
    partitioned_df = (
        map_partition_payloads(
            voters, distribute_rows, "station int, turn int, parcel binary"
        )
        .union(subtrees.parcels(positions).select(all_partition_ids, "batch", "parcel"))
        .repartitionById(num_partitions, "station")
        .sortWithinPartitions("station", "turn")
    )
    return _compute_votes(partitioned_df, score_partition, [SplitLimits()])


def _plan_waves(
    spark: SparkSession, crown: TreeTop, sizes: Mapping[int, int], values: int
) -> list[dict[int, int]]:
    """Return at least one wave, each mapping its subtrees to their batch IDs."""
    total = sum(sizes.values())
    num_tasks = get_task_count(spark)
    batch_size = min(BATCH_SIZE, total // num_tasks + 1)
    batches_per_wave = (
        max(total * WAVE_VALUES // (values + 1) // batch_size // num_tasks, 1)
        * num_tasks
    )
    waves, offset = {0: {}}, 0
    for node, _ in crown.ends():
        if node in sizes:
            wave, batch = divmod(offset // batch_size, batches_per_wave)
            waves.setdefault(wave, {})[node] = batch
            offset += sizes[node]
    return list(waves.values())


def _partition_by_batch(payloads_df: DataFrame, wave: Mapping[int, int]) -> DataFrame:
    num_partitions = max(
        max(wave.values(), default=0) + 1, get_task_count(payloads_df.sparkSession)
    )
    return payloads_df.repartitionById(num_partitions, "batch").sortWithinPartitions(
        "batch", "is_voter"
    )


def _group_rows_by_batch(
    block: RowBlock, routed_rows: Iterable[tuple], targets: Mapping
) -> Iterator[tuple]:
    """Yield each batch with its row indices and, per subtree, the subset of rows routed there."""
    positions = np.empty(len(block.keys), np.int32)
    for batch, entries in groupby(routed_rows, lambda entry: targets[entry[0]][0]):
        entries, in_batch = list(entries), np.zeros(len(positions), bool)
        for _, rows, *_ in entries:
            in_batch[rows] = True
        indices = np.flatnonzero(in_batch)
        positions[indices] = np.arange(len(indices))
        assignments = [
            (node, targets[node][1], positions[rows], *rest)
            for node, rows, *rest in entries
        ]
        yield batch, indices, assignments


def _grow_batch_subtrees(payloads: list, params: TreeParams) -> Nodes:
    assignments = [
        (*entry, inputs, labels)
        for inputs, labels, entries in payloads
        for entry in entries
    ]
    assignments.sort(key=itemgetter(0))
    results, buffer, buffered_rows = [], [], 0
    for _, node_assignments in groupby(assignments, itemgetter(0)):
        for (
            node,
            (depth, balance),
            rows,
            sample_counts,
            inputs,
            labels,
        ) in node_assignments:
            constants = {"node": node, "depth": np.int32(depth), "balance": balance}
            churned = sample_counts * labels[rows]
            columns = {
                FEATURES: inputs.T[rows],
                "active": sample_counts - churned,
                "churned": churned,
            }
            buffer.append(
                columns
                | {name: np.full(len(rows), value) for name, value in constants.items()}
            )
            buffered_rows += len(rows)
        if buffered_rows >= CACHED_ROWS or node == assignments[-1][0]:
            samples = _concat_arrays(buffer)
            buffer = []
            buffered_rows = 0
            features = pa.FixedSizeListArray.from_arrays(
                samples[FEATURES].ravel(), params.inputs
            )
            results.append(
                build_subtrees(pa.table(samples | {FEATURES: features}), params)
            )
    return _concat_arrays(results)


def _concat_arrays(parts: Sequence[Nodes]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _pruned_path_votes(
    path: Sequence[Node], prunings: Sequence[SplitLimits]
) -> list[int]:
    """Return each pruning's vote if it terminates on this tree-top path, otherwise `_NO_VOTE`."""
    terminal_nodes = (
        next(
            (
                node
                for node in path
                if node.axis == LEAF or not limits.allow(node.depth, node.rows)
            ),
            None,
        )
        for limits in prunings
    )
    return [
        _NO_VOTE if node is None else int(to_fixed_point_votes(node.share))
        for node in terminal_nodes
    ]


def _build_scoring_payloads(
    voters: DataFrame, crown: TreeTop, targets: Mapping[int, tuple]
) -> DataFrame:
    """Route the rows to be scored to their batches.

    Tree-top leaves have no batch, so their votes are summed per block and can go to any task.
    """
    routes_bc = voters.sparkSession.sparkContext.broadcast(tuple(crown.routes(targets)))
    num_tasks = get_task_count(voters.sparkSession)

    def emit_payloads(records: Iterable[tuple]) -> Iterator[tuple]:
        routes = RoutingTable(*routes_bc.value)
        for block in read_blocks(records):
            leaf_totals = []

            def accumulate_or_forward(node: int, rows: np.ndarray) -> bool:
                batch, votes = routes.targets[node]
                if batch is None:
                    leaf_totals[:] = leaf_totals or [
                        np.zeros(len(block.keys), np.int64) for _ in votes
                    ]
                    for total, leaf_vote in zip(leaf_totals, votes):
                        total[rows] += leaf_vote
                return batch is not None

            routed_rows = (
                entry for entry in routes.rows(block) if accumulate_or_forward(*entry)
            )
            for batch, indices, assignments in _group_rows_by_batch(
                block, routed_rows, routes.targets
            ):
                yield batch, True, (
                    block.keys[indices],
                    block.inputs.take(indices, 1),
                    assignments,
                    0,
                )
            if leaf_totals:
                partition_id = hash((int(block.keys.min()),)) % num_tasks
                yield partition_id, True, (block.keys, None, [], leaf_totals)

    return map_partition_payloads(voters, emit_payloads, _PAYLOAD_SCHEMA)


def _score_batches(
    payloads_df: DataFrame,
    build_nodes: Callable[[list], Nodes],
    prunings: Sequence[SplitLimits],
) -> DataFrame:
    """Score each batch, keeping only its subtrees in memory and streaming its row payloads."""

    def score_partition(records: Iterable[tuple]) -> Iterator[tuple]:
        for (_, is_voter), batch_records in groupby(records, itemgetter(0, 1)):
            if not is_voter:
                traverser = TreeTraverser(
                    build_nodes([payload for *_, payload in batch_records])
                )
                continue
            for *_, (keys, inputs, assignments, leaf_totals) in batch_records:
                votes = np.zeros((len(prunings), len(keys)), np.int64) + leaf_totals
                starts = (
                    traverser.locate([entry[0] for entry in assignments])
                    if assignments
                    else []
                )
                for start, (_, top_votes, rows) in zip(starts, assignments):
                    subtree_votes = traverser.vote(
                        np.full(len(rows), start), inputs.T[rows], prunings
                    )
                    top_votes = np.array(top_votes)[:, None]
                    votes[:, rows] += np.where(
                        top_votes == _NO_VOTE, subtree_votes, top_votes
                    )
                yield keys, *votes

    return _compute_votes(payloads_df, score_partition, prunings)


def _compute_votes(
    payloads_df: DataFrame,
    score_fn: Callable[..., Iterable[tuple]],
    prunings: Sequence[SplitLimits],
) -> DataFrame:
    names = vote_columns(prunings)
    votes_df = map_partition_payloads(
        payloads_df, score_fn, ", ".join(f"{name} array<bigint>" for name in names)
    )
    return votes_df.select(inline(arrays_zip(*names)))
