"""Spatial partitioning of points into cells that each fit in one task.

The neighbour search processes one cell at a time. An oversized cell is divided by axis-aligned
splits chosen from a bounded sample, and all its points are then reassigned. This repeats until
every cell is within capacity. Splits are stored as DataFrames and joined to the points.

A cell's ID is its path in the tree: '01' lies below the first split and above the second.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapsewatch.functions.columns import with_pushdown_barrier
from lapsewatch.functions.draws import uniform_draw
from lapsewatch.operators.skew import KeySalter, skew_join
from lapsewatch.session import get_skewed_task_count
from lapsewatch.workspace import materialize

FEATURES, CELL = "features", "cell"

# An extra coordinate that separates duplicate points and makes row order in a task deterministic.
TIE_BREAK_COL = "tie_break"

# Minimum fraction of the points on each side of a split.
MIN_SPLIT_FRACTION = 1 / 8

_LAYER_DEPTH = 8
_SAMPLE_ROWS = 32_768
_LEAF_AXIS = -1
_TASK_STRIDE = 73


class AxisSplit(NamedTuple):
    """An axis-aligned split: points above ``value`` on ``axis`` go to the right child."""

    axis: int
    value: float


@dataclass(frozen=True)
class SpatialPartitioner:
    """A k-d tree for each group of points, stored in layers of up to eight levels."""

    by: tuple[str, ...]
    layers: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        by: Sequence[str],
        capacity: int,
        choose_cut: Callable[[pa.Table], AxisSplit | None],
    ) -> SpatialPartitioner:
        """Split the rows from `prepare_points` until each cell holds at most ``capacity``.

        If ``choose_cut`` finds no split for a sample, split at the median tie-break value.
        """
        partitioner, keys = cls(tuple(by)), [*by, CELL]
        while True:
            assigned = partitioner.assign(points)
            cell_sizes = assigned.groupBy(*keys).count()
            oversized_cells = materialize(cell_sizes.filter(col("count") > capacity))
            if oversized_cells.isEmpty():
                return partitioner
            is_sampled = (
                uniform_draw("cut", len(partitioner.layers), TIE_BREAK_COL, *by)
                * col("count")
                < _SAMPLE_ROWS
            )
            splits = apply_per_cell(
                skew_join(assigned, oversized_cells, keys, "inner").filter(is_sampled),
                keys,
                partial(_build_split_layer, choose_cut, capacity // 2),
                "axes array<int>, cuts array<double>",
            )
            partitioner = cls(
                partitioner.by, (*partitioner.layers, materialize(splits))
            )

    def assign(self, points: DataFrame) -> DataFrame:
        """Set ``cell`` to the ID of the cell containing each point."""
        return self._descend(points, {})

    def locate(self, points: DataFrame) -> DataFrame:
        """Like `assign`, but also add ``margin``, a lower bound on the distance to other cells."""
        axis, _, distance = _locate_relative_to_split(col("node"))
        margin_update = {"margin": least("margin", when(axis >= 0, distance))}
        return self._descend(
            points.withColumn("margin", lit(float("inf"))), margin_update
        )

    def within(self, points: DataFrame, radius: Column) -> DataFrame:
        """Explode each point into one row for its own cell and each cell closer than ``radius``."""
        zero_distances = array_repeat(lit(0.0), size(FEATURES) + 1)
        candidates = points.withColumns(
            {"slack": radius * radius, "gaps": zero_distances}
        )
        for layer in self.layers:
            leaves = inline(_find_leaves_within_radius())
            exploded = self._with_cuts(candidates, layer).select(
                *points.columns, leaves
            )
            candidates = exploded.withColumn(CELL, _node_path(col("node"))).drop("node")
        return candidates.drop("slack", "gaps")

    def _descend(self, points: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
        """Route each point to its cell, applying ``updates`` at every ``node`` on the path."""
        node = col("node")
        axis, offset, _ = _locate_relative_to_split(node)
        next_node = when(axis >= 0, node * 2 + (offset > 0).cast("int")).otherwise(node)
        step = with_pushdown_barrier(node=next_node, **updates)
        passthrough_cols = points.drop(*updates).columns
        for layer in self.layers:
            routed = self._with_cuts(points, layer).withColumn("node", lit(1))
            for _ in range(_LAYER_DEPTH):
                routed = routed.select(*passthrough_cols, "axes", "cuts", step)
            points = routed.withColumn(CELL, _node_path(node)).select(*points.columns)
        return points

    def _with_cuts(self, points: DataFrame, layer: DataFrame) -> DataFrame:
        return skew_join(points, layer, [*self.by, CELL])


def prepare_points(df: DataFrame, tie_key: str) -> DataFrame:
    """Add the tie-break and root cell that `SpatialPartitioner` needs to rows with ``features``."""
    return df.withColumns(
        {TIE_BREAK_COL: uniform_draw("tie", 0, tie_key), CELL: lit("")}
    )


def to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty ``features`` column to a matrix with one row per point."""
    return np.asarray(pc.list_flatten(features)).reshape(len(features), -1)


def apply_per_cell(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., dict],
    schema: str,
    other_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to the rows of each cell and return ``keys`` plus its output columns.

    If ``other_df`` is given, it is cogrouped and ``func`` also receives its rows for the cell. Only
    those rows must then fit in a task, because skewed cells in ``df`` are salted across tasks.
    """
    output_schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    num_tasks = get_skewed_task_count(df.sparkSession)
    # Cells are few but expensive. Map integer keys to partitions directly to avoid hash collisions.
    int_keys = [key for key, dtype in df.select(*keys).dtypes if dtype == "int"]
    key_hash = xxhash64(lit(0), *(key for key in keys if key not in int_keys))

    def group_by_cell(table: DataFrame, salt_cols: Sequence[str] = ()):
        partition_id = pmod(key_hash, lit(num_tasks))
        for key in [*int_keys, *salt_cols]:
            partition_id = partition_id * _TASK_STRIDE + col(key)
        table = table.withColumn(
            "_task", pmod(partition_id, lit(num_tasks)).cast("int")
        )
        return table.repartitionById(num_tasks, "_task").groupBy(
            "_task", *keys, *salt_cols
        )

    def apply_with_keys(cell: pa.Table, *others: pa.Table) -> pa.Table:
        if not all(table.num_rows for table in (cell, *others)):
            return pa.table({})
        result = pa.table(func(cell, *others))
        for key in reversed(keys):
            result = result.add_column(0, key, pa.repeat(cell[key][0], result.num_rows))
        return result

    if other_df is None:
        return group_by_cell(df).applyInArrow(
            lambda cell: apply_with_keys(_sort_points(cell)), output_schema
        )
    salter = KeySalter.measure(df, keys)
    # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
    replicated = salter.copy(other_df)
    cogrouped = group_by_cell(salter.deal(df), salter.columns).cogroup(
        group_by_cell(replicated.toDF(*replicated.columns), salter.columns)
    )
    return cogrouped.applyInArrow(
        lambda cell, other: apply_with_keys(cell, _sort_points(other)), output_schema
    )


def _sort_points(cell: pa.Table) -> pa.Table:
    """Sort points by the tie-break column, if present, so their order is deterministic."""
    return cell.sort_by(TIE_BREAK_COL) if TIE_BREAK_COL in cell.column_names else cell


def _build_split_layer(
    choose_cut: Callable[[pa.Table], AxisSplit | None], target: int, sample: pa.Table
) -> dict:
    """Build one layer of splits for an oversized cell, stopping at about ``target`` points."""
    num_nodes = 2**_LAYER_DEPTH
    axes = np.full(num_nodes, _LEAF_AXIS, np.int32)
    thresholds = np.zeros(num_nodes)
    sample_weight = sample["count"][0].as_py() / sample.num_rows
    pending = [(1, sample)]
    while pending:
        node, subset = pending.pop()
        if (
            node >= num_nodes
            or subset.num_rows < 2
            or subset.num_rows * sample_weight <= target
        ):
            continue
        points = np.column_stack(
            [to_feature_matrix(subset[FEATURES]), subset[TIE_BREAK_COL]]
        )
        split = choose_cut(subset) or AxisSplit(
            points.shape[1] - 1, np.median(points[:, -1])
        )
        axes[node], thresholds[node] = split.axis, split.value
        goes_right = points[:, split.axis] > split.value
        pending += [
            (2 * node, subset.filter(~goes_right)),
            (2 * node + 1, subset.filter(goes_right)),
        ]
    return {"axes": [axes], "cuts": [thresholds]}


def _locate_relative_to_split(node: Column) -> tuple[Column, Column, Column]:
    """Return the split axis (negative or null at a leaf) and the point's offset and distance."""
    axis = col("axes")[node]
    offset = coalesce(get(FEATURES, axis), col(TIE_BREAK_COL)) - col("cuts")[node]
    return axis, offset, when(axis < size(FEATURES), F.abs(offset)).otherwise(0.0)


def _node_path(node: Column) -> Column:
    """Append the node's path to the cell ID. Children are 2n and 2n + 1, so its bits encode it."""
    return concat(CELL, substring(F.bin(node), 2, _LAYER_DEPTH))


def _find_leaves_within_radius() -> Column:
    """Traverse the near child of every split, and the far child too if it is within the radius.

    ``gaps`` is the per-axis squared distance to a node's bounding box, and ``slack`` is the squared
    radius minus their sum.
    """

    def make_state(node: Column, slack: Column, sq_distances: Column) -> Column:
        return struct(
            node.alias("node"), slack.alias("slack"), sq_distances.alias("gaps")
        )

    def expand_node(state: Column) -> Column:
        axis, offset, distance = _locate_relative_to_split(state["node"])
        side = (offset > 0).cast("int")
        sq_distance = F.pow(distance, 2)
        slack = state["slack"] + state["gaps"][axis] - sq_distance
        sq_distances = transform(
            state["gaps"],
            lambda x, index: when(index == axis, sq_distance).otherwise(x),
        )
        near = make_state(state["node"] * 2 + side, state["slack"], state["gaps"])
        far = make_state(state["node"] * 2 + 1 - side, slack, sq_distances)
        children = when(slack > 0, array(near, far)).otherwise(array(near))
        return when(axis >= 0, children).otherwise(array(state))

    root = array(make_state(lit(1), col("slack"), col("gaps")))
    levels = lit([0] * _LAYER_DEPTH)
    return aggregate(
        levels, root, lambda frontier, _: flatten(transform(frontier, expand_node))
    )
