"""Train the top levels of a forest: the roots and the nodes too large for a single task.

Rows are stored once, in blocks of bounded size. The splits found so far, about one per large node,
are broadcast. Tasks route their blocks through them and shuffle only histograms to find new splits.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    percentile_approx,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.models import bootstrap, splits
from lapsewatch.models.splits import LEAF, TreeParams
from lapsewatch.operators.cells import FEATURES, to_feature_matrix
from lapsewatch.session import create_local_df, get_task_count
from lapsewatch.workspace import materialize, released_shuffles

BLOCK_ROWS = 262_144

# Approximate rows per range when partitioning a group by feature value. One task evaluates a range.
RANGE_ROWS = 1 << 20

_BATCH_BYTES = 1 << 22
_TRIAL_SCHEMA = "node bigint, trial int, axis int, low double, high double"


class Node(NamedTuple):
    """A tree node, matching `splits.NODE_SCHEMA`."""

    node: int
    depth: int
    rows: int
    share: float
    axis: int = LEAF
    cut: float | None = None
    gain: float = 0.0


class PendingNode(NamedTuple):
    """A node awaiting a split; ``first_trial`` is the offset of its next candidate feature."""

    depth: int
    rows: int
    balance: float
    first_trial: int = 0


class RowBlock(NamedTuple):
    """A block of rows from one group: keys, one array per feature, and optional labels."""

    group: int
    keys: np.ndarray
    inputs: np.ndarray
    labels: np.ndarray | None = None


class RoutingTable(NamedTuple):
    """The splits that route rows from each group's ``roots`` to the ``targets`` nodes."""

    roots: Mapping[int, list[int]]
    forks: Mapping[int, tuple[int, float, int, int]]
    targets: Collection[int]

    def rows(self, block: RowBlock) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each target node with the indices of the block's rows that reach it."""
        for root in self.roots.get(block.group, ()):
            yield from self._descend(block, root, np.arange(len(block.keys)))

    def members(
        self, block: RowBlock, salt: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Like `rows`, but limited to each tree's bootstrap sample and with the sample counts."""
        for root in self.roots.get(block.group, ()):
            sample_counts = bootstrap.copies(salt, root, block.keys)
            for node, rows in self._descend(
                block, root, np.flatnonzero(sample_counts > 0)
            ):
                yield node, rows, sample_counts[rows]

    def _descend(self, block: RowBlock, root: int, rows: np.ndarray) -> Iterator[tuple]:
        stack = [(root, rows)]
        while stack:
            node, rows = stack.pop()
            if not len(rows):
                continue
            if node in self.targets:
                yield node, rows
                continue
            feature, threshold, left, right = self.forks[node]
            goes_right = block.inputs[feature][rows] > np.float64(threshold)
            for child, mask in ((right, goes_right), (left, ~goes_right)):
                if child in self.forks or child in self.targets:
                    stack.append((child, rows.compress(mask)))


@dataclass(frozen=True)
class TreeTop:
    """Each group's ``roots``, the finalized ``nodes``, and the pending nodes below (``buds``)."""

    roots: Mapping[int, list[int]]
    nodes: dict[int, Node]
    buds: dict[int, PendingNode]

    def ends(self) -> Iterator[tuple[int, tuple[Node, ...]]]:
        """Yield each terminal node, tree by tree, with the finalized nodes on the path to it."""
        children = self._children()
        stack = [(root, ()) for roots in self.roots.values() for root in roots][::-1]
        while stack:
            node, path = stack.pop()
            path = (*path, self.nodes[node]) if node in self.nodes else path
            if node in children:
                stack += [(child, path) for child in reversed(children[node])]
            elif path:
                yield node, path

    def routes(self, targets: Collection[int]) -> RoutingTable:
        children, node_splits = self._children(), {}
        for parent in sorted(map(self.nodes.get, children), key=lambda n: -n.depth):
            if any(
                child in node_splits or child in targets
                for child in children[parent.node]
            ):
                node_splits[parent.node] = (
                    parent.axis,
                    parent.cut,
                    *children[parent.node],
                )
        roots = {
            group: [
                root for root in group_roots if root in node_splits or root in targets
            ]
            for group, group_roots in self.roots.items()
        }
        return RoutingTable(roots, node_splits, targets)

    def _children(self) -> dict[int, list[int]]:
        parents = np.array(
            [n.node for n in self.nodes.values() if n.axis != LEAF], np.int64
        )
        return dict(
            zip(
                parents.tolist(),
                bootstrap.node_draw(parents[:, None], np.arange(2)).tolist(),
            )
        )


def map_partition_payloads(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples. Intended for rows with large payloads.

    A last column named ``parcel`` is pickled: Spark sees bytes and ``func`` sees plain containers
    of arrays, since this package may not be installed on executors. If the output has no such
    column, ``func`` must yield arrays of equal length.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    unpickle_input, pickle_output = (
        names[-1] == "parcel" for names in (df.columns, schema.names)
    )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for *keys, last in zip(*batch.to_pydict().values()):
                yield *keys, pickle.loads(last) if unpickle_input else last

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for *keys, last in func(deserialize(batches)):
            buffer.append(
                (
                    *keys,
                    (
                        pickle.dumps(last, pickle.HIGHEST_PROTOCOL)
                        if pickle_output
                        else last
                    ),
                )
            )
            buffered_bytes += (
                len(buffer[-1][-1]) if pickle_output else 8 * len(last) * len(schema)
            )
            if buffered_bytes > _BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)

    return df.mapInArrow(process_partition, ddl)


def store_blocks(
    df: DataFrame, group_sizes: Mapping[int, int], key: str, *label: str
) -> DataFrame:
    """Materialize the rows of the groups in ``group_sizes`` as serialized `RowBlock` payloads."""
    spark = df.sparkSession
    total_rows = sum(group_sizes.values())
    cores = spark.sparkContext.defaultParallelism
    target_blocks = math.ceil(total_rows / BLOCK_ROWS / cores) * cores
    block_ranges = []
    num_blocks = 0
    for group, size in group_sizes.items():
        block_ranges.append(
            (group, num_blocks, math.ceil(size * target_blocks / total_rows))
        )
        num_blocks += block_ranges[-1][-1]

    def serialize_block(table: pa.Table) -> pa.Table:
        keys, *labels = (table[name].to_numpy() for name in (key, *label))
        # Adding zero normalizes -0.0 to 0.0.
        inputs = np.ascontiguousarray(
            to_feature_matrix(table[FEATURES]).T
        ) + np.float32(0)
        block = RowBlock(
            table["group"][0].as_py(),
            keys,
            inputs,
            *(x.astype(np.int8) for x in labels),
        )
        return pa.table(
            {"parcel": [pickle.dumps(tuple(block), pickle.HIGHEST_PROTOCOL)]}
        )

    groups_df = broadcast(
        create_local_df(spark, block_ranges, "group bigint, first int, blocks int")
    )
    block_id = (
        (col("first") + pmod(xxhash64(key), col("blocks"))).cast("int").alias("block")
    )
    assigned_df = df.join(groups_df, "group").select(
        block_id, "group", key, FEATURES, *label
    )
    blocks = assigned_df.repartitionById(max(num_blocks, 1), "block").groupBy("block")
    return materialize(blocks.applyInArrow(serialize_block, "parcel binary"))


def read_blocks(records: Iterable[tuple]) -> Iterator[RowBlock]:
    return (RowBlock(*payload) for (payload,) in records)


def grow_tree_top(
    tree_top: TreeTop,
    blocks: DataFrame,
    edges: Mapping[int, list[list[float]]],
    params: TreeParams,
    salt: int,
    max_subtree_rows: int,
) -> TreeTop:
    """Split the pending nodes, then level by level all descendants over ``max_subtree_rows``."""
    frontier, tree_top = tree_top.buds, TreeTop(
        tree_top.roots, dict(tree_top.nodes), {}
    )
    while frontier:
        routes = tree_top.routes(
            {node: tuple(pending) for node, pending in frontier.items()}
        )
        best_splits = _find_best_splits(blocks, routes, edges, params, salt)
        current_level, frontier = frontier, {}
        for node, (
            loss,
            _,
            threshold,
            feature,
            left_counts,
            total_counts,
        ) in best_splits:
            pending = current_level[node]
            leaf = _make_leaf(node, pending, total_counts)
            next_trial = pending.first_trial + params.tried
            can_split = params.may_split(pending.depth, total_counts)
            if can_split and threshold is None and next_trial < params.inputs:
                frontier[node] = pending._replace(first_trial=next_trial)
                continue
            if not can_split or threshold is None:
                tree_top.nodes[node] = leaf
                continue
            tree_top.nodes[node] = leaf._replace(
                axis=feature, cut=threshold, gain=-loss
            )
            child_counts = left_counts, np.subtract(total_counts, left_counts).tolist()
            for child, counts in zip(
                bootstrap.node_draw(node, np.arange(2)).tolist(), child_counts
            ):
                pending_child = PendingNode(
                    pending.depth + 1, counts[0], pending.balance
                )
                if pending_child.rows <= max_subtree_rows:
                    tree_top.buds[child] = pending_child
                elif params.may_split(pending_child.depth, counts):
                    frontier[child] = pending_child
                else:
                    tree_top.nodes[child] = _make_leaf(child, pending_child, counts)
    return tree_top


def compute_range_edges(
    df: DataFrame, group_sizes: Mapping[int, int], num_features: int
) -> dict[int, list]:
    """Estimate range boundaries per large group and feature. They do not affect the splits."""
    num_ranges = {
        group: math.ceil(n / RANGE_ROWS)
        for group, n in group_sizes.items()
        if n > RANGE_ROWS
    }
    if not num_ranges:
        return {}
    max_ranges = max(num_ranges.values())
    probabilities = [i / max_ranges for i in range(max_ranges)]
    quantiles = (
        percentile_approx(get(FEATURES, n), probabilities, 20 * max_ranges)
        for n in range(num_features)
    )
    quantiles_df = (
        df.where(col("group").isin(*num_ranges)).groupBy("group").agg(array(*quantiles))
    )
    edges = {}
    for group, feature_quantiles in quantiles_df.collect():
        indices = [
            i * max_ranges // num_ranges[group] for i in range(1, num_ranges[group])
        ]
        edges[group] = [
            sorted({values[i] for i in indices}) for values in feature_quantiles
        ]
    return edges


def _make_leaf(node: int, pending: PendingNode, counts: list[int]) -> Node:
    return Node(
        node,
        pending.depth,
        counts[0],
        splits.weighted_churn_probability(*counts[1:], pending.balance),
    )


def _find_best_splits(
    blocks: DataFrame,
    routes: RoutingTable,
    edges: Mapping[int, list],
    params: TreeParams,
    salt: int,
) -> list:
    """Return each target's best split; ``cut`` is null if its candidate features are constant."""
    spark = blocks.sparkSession
    routes_bc = spark.sparkContext.broadcast(tuple(routes))

    def build_histograms(records: Iterable[tuple]) -> Iterator[tuple]:
        routing_table = RoutingTable(*routes_bc.value)
        for block in read_blocks(records):
            builders = [
                splits.HistogramBuilder(values, block.labels) for values in block.inputs
            ]
            for node, rows, sample_counts in routing_table.members(block, salt):
                candidates = params.input_order(np.int64(node))[
                    PendingNode(*routing_table.targets[node]).first_trial :
                ]
                for trial, feature in enumerate(candidates[: params.tried].tolist()):
                    boundaries = (
                        edges[block.group][feature] if block.group in edges else []
                    )
                    for part in splits.partition_histogram(
                        builders[feature].of(rows, sample_counts), boundaries
                    ):
                        yield node, trial, feature, *part

    def evaluate_range(table: pa.Table) -> pa.Table:
        (metadata,) = table[:1].drop_columns("parcel").to_pylist()
        histograms = [pickle.loads(payload.as_buffer()) for payload in table["parcel"]]
        balance = PendingNode(
            *RoutingTable(*routes_bc.value).targets[metadata["node"]]
        ).balance
        best_split = splits.find_best_split(
            histograms, metadata["low"], metadata["high"], balance
        )
        return pa.Table.from_pylist([metadata | best_split], result_schema)

    result_ddl = f"{_TRIAL_SCHEMA}, loss double, cut double, lower array<bigint>, whole array<bigint>"
    result_schema = to_arrow_schema(StructType.fromDDL(result_ddl))
    keys = ("node", "trial", "low")
    num_values = (
        sum(PendingNode(*pending).rows for pending in routes.targets.values())
        * params.tried
    )
    best_splits_df = (
        map_partition_payloads(
            blocks, build_histograms, f"{_TRIAL_SCHEMA}, parcel binary"
        )
        .repartition(
            max(
                min(get_task_count(spark), num_values // BLOCK_ROWS + 1),
                num_values >> 24,
            ),
            *keys,
        )
        .groupBy(*keys)
        .applyInArrow(evaluate_range, result_ddl)
        .groupBy("node")
        .agg(F.min(struct("loss", "trial", "cut", "axis", "lower", "whole")))
    )
    with released_shuffles(spark):
        best_splits = best_splits_df.collect()
    routes_bc.destroy()
    return best_splits
