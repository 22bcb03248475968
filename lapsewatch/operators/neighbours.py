"""K-nearest-neighbour search using spatial partitioning to avoid comparing all pairs.

Each point is first compared with the points in its own cell. That gives an upper bound on the
distance to its true neighbours, so only the other cells within that radius need to be searched.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number

from lapsewatch.operators.cells import (
    CELL,
    FEATURES,
    MIN_SPLIT_FRACTION,
    TIE_BREAK_COL,
    SpatialPartitioner,
    AxisSplit,
    prepare_points,
    to_feature_matrix,
    apply_per_cell,
)
from lapsewatch.operators.skew import skew_join
from lapsewatch.workspace import materialize

DEFAULT_NUM_NEIGHBOURS = 5
CELL_CAPACITY = 8192

# The fraction of the search radius within which other cells are searched. At 1 the result is
# exact. At a smaller factor r, no neighbour is more than 1/r times as far as the true one
# (Arya et al., "An optimal algorithm for approximate nearest neighbor searching", 1998).
EXACT_RADIUS_FACTOR = 1.0
APPROX_RADIUS_FACTOR = 0.6

_QUERIES_PER_BLOCK = 128

# Machine epsilon and the smallest normal number for float32.
_SINGLE_STEP, _SINGLE_TINY = 2.0**-23, 2.0**-126


def find_nearest_neighbours(
    rows: DataFrame,
    key: str,
    count: int = DEFAULT_NUM_NEIGHBOURS,
    by: Sequence[str] = (),
    reach: float = EXACT_RADIUS_FACTOR,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Find each row's ``count`` nearest in-group neighbours by Euclidean distance on ``features``.

    Returns ``by``, ``key``, ``neighbour_rank`` (1-based), ``neighbour_id`` and ``distance``.
    The input is scanned several times, so materialize it first.
    """
    points = prepare_points(rows.select(*by, key, FEATURES), key)
    if points.groupBy(*by).count().filter(col("count") > capacity).isEmpty():
        return _search_cells(points, by, key, count)
    search = partial(_search_across_cells, by, key, count, reach, capacity)
    vector_cols = [*by, FEATURES]
    hot_vectors = (
        points.groupBy(*vector_cols).count().filter(col("count") > max(capacity, count))
    )
    hot_vectors = materialize(hot_vectors.select(*vector_cols))
    if hot_vectors.isEmpty():
        return search(points)

    # A heavily duplicated vector spans many cells, all of which nearby queries would have to scan.
    # Search the duplicates separately, and keep a few representatives for the remaining points.
    hot_points, other_points = (
        skew_join(points, hot_vectors, vector_cols, how)
        for how in ("left_semi", "left_anti")
    )
    vector_window = Window.partitionBy(*vector_cols).orderBy(key)
    numbered = hot_points.withColumn("copy", row_number().over(vector_window))
    representatives = materialize(numbered.filter(col("copy") <= count).drop("copy"))
    neighbours = search(materialize(other_points.unionByName(representatives)))
    return neighbours.join(representatives, [*by, key], "left_anti").unionByName(
        search(materialize(hot_points))
    )


def _search_across_cells(
    by: Sequence[str],
    key: str,
    count: int,
    reach: float,
    capacity: int,
    points: DataFrame,
) -> DataFrame:
    partitioner = SpatialPartitioner.fit(points, by, capacity, _split_widest_axis)
    members = materialize(partitioner.locate(points))
    local_neighbours = materialize(_search_cells(members, by, key, count))
    kth_distances = local_neighbours.filter(col("neighbour_rank") == count).select(
        *by, key, "distance"
    )
    boundary_queries = (
        members.join(kth_distances, [*by, key], "left")
        .withColumn("radius", coalesce("distance", lit(float("inf"))))
        .filter(col("radius") * reach > col("margin"))
        .select(*by, key, FEATURES, col(CELL).alias("home"), "radius")
    )
    cross_cell_queries = partitioner.within(
        materialize(prepare_points(boundary_queries, key)), col("radius") * reach
    )
    cross_cell_queries = cross_cell_queries.filter(col(CELL) != col("home")).drop(
        "home", TIE_BREAK_COL
    )
    cross_cell_neighbours = _search_cells(cross_cell_queries, by, key, count, members)
    distance_window = Window.partitionBy(*by, key).orderBy("distance", "neighbour_id")
    return (
        local_neighbours.unionByName(cross_cell_neighbours)
        .withColumn("neighbour_rank", row_number().over(distance_window))
        .filter(col("neighbour_rank") <= count)
    )


def _search_cells(
    seekers: DataFrame,
    by: Sequence[str],
    key: str,
    count: int,
    members: DataFrame | None = None,
) -> DataFrame:
    key_type = seekers.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, neighbour_rank int, neighbour_id {key_type}, distance double"
    return apply_per_cell(
        seekers, [*by, CELL], partial(_search_single_cell, key, count), schema, members
    ).drop(CELL)


def _split_widest_axis(
    sample: pa.Table, smallest_side: float = MIN_SPLIT_FRACTION
) -> AxisSplit | None:
    """Return the most balanced split on the axis with the widest trimmed range."""
    sorted_values = np.sort(to_feature_matrix(sample[FEATURES]), axis=0)
    trim_count = int(len(sorted_values) * smallest_side)
    trimmed = sorted_values[trim_count : len(sorted_values) - trim_count]
    axis = int(np.argmax(trimmed[-1] - trimmed[0]))
    split_candidates = np.flatnonzero(np.diff(trimmed[:, axis]))
    if not split_candidates.size:
        return _split_widest_axis(sample, 0) if trim_count else None
    split_index = split_candidates[
        np.argmin(np.abs(split_candidates + 1 - len(trimmed) / 2))
    ]
    low, high = trimmed[split_index : split_index + 2, axis]
    return AxisSplit(axis, min((low + high) / 2, np.nextafter(high, low)))


def _search_single_cell(
    key: str, count: int, seekers: pa.Table, members: pa.Table | None = None
) -> dict:
    """Find a cell's nearest ``members`` for each query in ``seekers``; self-join by default."""
    members = seekers if members is None else members
    origins, targets = to_feature_matrix(seekers[FEATURES]), to_feature_matrix(
        members[FEATURES]
    )
    radius = np.inf
    if "radius" in seekers.column_names:
        retained_indices = _prune_queries_by_radius(
            origins, seekers["radius"].to_numpy(), targets
        )
        seekers, origins = seekers.take(retained_indices), origins[retained_indices]
        radius = seekers["radius"].to_numpy()[:, None]
    candidates = _shortlist(origins, targets, min(count + 1, len(targets)))
    distances = np.column_stack(
        [np.linalg.norm(origins - targets[column], axis=1) for column in candidates.T]
    )
    self_indices = pc.index_in(seekers[key], members[key]).fill_null(-1).to_numpy()
    distances[candidates == self_indices[:, None]] = np.inf
    order = np.lexsort((candidates, distances))[:, :count]
    distances, candidates = (
        np.take_along_axis(array, order, 1) for array in (distances, candidates)
    )
    query_indices, ranks = np.nonzero(distances < radius)
    return {
        key: seekers[key].take(query_indices),
        "neighbour_rank": (ranks + 1).astype(np.int32),
        "neighbour_id": members[key].take(candidates[query_indices, ranks]),
        "distance": distances[query_indices, ranks],
    }


def _prune_queries_by_radius(
    origins: np.ndarray, radii: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the indices of the query points that may have a target within their radius.

    Few cross-cell queries do. They are pruned by the targets' bounding box, then by float32
    distances. Both checks allow for rounding error, so no true neighbour is dropped.
    """
    low = targets.min(axis=0)
    high = targets.max(axis=0)
    safety_factor = 1 - 4 * (targets.shape[1] + 4) * _SINGLE_STEP
    box_distances = np.linalg.norm(origins - origins.clip(low, high), axis=1)
    near_indices = np.flatnonzero(~(box_distances * safety_factor > radii))
    origins = origins[near_indices] - targets[0]
    targets = targets - targets[0]
    scale = max(np.abs(origins).max(initial=0), np.abs(targets).max()) or 1.0
    origins = origins / scale
    targets = targets / scale
    left = np.column_stack([-origins, np.ones(len(origins))]).astype(np.float32)
    right = np.vstack(
        [targets.T, np.vecdot(targets, targets) * safety_factor / 2]
    ).astype(np.float32)
    lower_bounds = np.vecdot(origins, origins) * safety_factor / 2
    for start in range(0, len(origins), _QUERIES_PER_BLOCK):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        lower_bounds[block] += (left[block] @ right).min(axis=1)
    return near_indices[
        ~(lower_bounds > (radii[near_indices] / scale) ** 2 / 2 + _SINGLE_TINY)
    ]


def _shortlist(origins: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Return the unsorted indices of each query's nearest targets, via blocked matrix products."""
    centre = np.median(targets, axis=0)
    origins = origins - centre
    targets = targets - centre
    half_squared_norms = np.einsum("ij,ij->i", targets, targets) / 2
    nearest = np.empty((len(origins), size), np.intp)
    for start in range(0, len(origins), _QUERIES_PER_BLOCK):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        distance_scores = half_squared_norms - origins[block] @ targets.T
        nearest[block] = np.argpartition(distance_scores, size - 1, axis=1)[:, :size]
    return nearest
