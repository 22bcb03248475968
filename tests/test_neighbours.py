from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from lapsewatch.operators import neighbours, oversampling
from lapsewatch.operators.cells import CELL, SpatialPartitioner, prepare_points
from lapsewatch.operators.neighbours import (
    APPROX_RADIUS_FACTOR,
    find_nearest_neighbours,
)
from lapsewatch.workspace import materialize
from tests.support import nearest_distances, table, values


def create_points_df(spark, points, labels=None, groups=None):
    labels = [0] * len(points) if labels is None else labels
    groups = ["all"] * len(points) if groups is None else groups
    rows = list(
        zip(range(len(points)), np.asarray(points, float).tolist(), labels, groups)
    )
    return table(
        spark, "id bigint, features array<double>, label int, shop string", rows
    )


def to_distance_matrix(pairs, points):
    pairs = pairs.toPandas().sort_values(["id", "neighbour_rank"])
    assert (pairs.id != pairs.neighbour_id).all()
    assert not pairs.duplicated(["id", "neighbour_id"]).any()
    expected = np.linalg.norm(points[pairs.id] - points[pairs.neighbour_id], axis=1)
    np.testing.assert_allclose(pairs.distance, expected)
    return pairs.distance.to_numpy().reshape(len(points), -1)


@pytest.mark.parametrize("capacity", [10_000, 100, 4])
def test_exact_search_matches_brute_force(spark, capacity):
    rng = np.random.default_rng(1)
    duplicates = np.ones((400, 3))
    grid = rng.integers(0, 4, (200, 3))
    points = np.vstack(
        [duplicates, grid, rng.lognormal(size=(599, 3)), [[1e4, -1e4, 0]]]
    )
    pairs_df = find_nearest_neighbours(
        create_points_df(spark, points), "id", capacity=capacity
    )
    np.testing.assert_allclose(
        to_distance_matrix(pairs_df, points), nearest_distances(points, 5)
    )


def test_search_near_duplicate_points_limits_cell_probes(spark, monkeypatch):
    points = np.vstack(
        [np.zeros((2000, 2)), np.random.default_rng(5).normal(size=(200, 2))]
    )
    probe_counts = []
    original_within = SpatialPartitioner.within

    def spy_within(partitioner, query_df, radius):
        probes_df = original_within(partitioner, query_df, radius)
        probe_counts.append(probes_df.count())
        return probes_df

    monkeypatch.setattr(SpatialPartitioner, "within", spy_within)
    pairs_df = find_nearest_neighbours(
        create_points_df(spark, points), "id", capacity=50
    )
    np.testing.assert_allclose(
        to_distance_matrix(pairs_df, points), nearest_distances(points, 5)
    )
    assert sum(probe_counts) < 600


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
@pytest.mark.parametrize("reaching", [0, 10])
def test_cell_search_only_ranks_queries_with_a_candidate_in_radius(scale, reaching):
    query_points, cell_points = (
        np.random.default_rng(6).normal(100, size=(2, 300, 12)) * scale
    )
    min_distances = np.linalg.norm(query_points[:, None] - cell_points, axis=2).min(
        axis=1
    )
    radii = min_distances * np.where(np.arange(300) < reaching, 1 + 1e-12, 0.99)
    queries = pa.table(
        {"id": np.arange(300), "features": query_points.tolist(), "radius": radii}
    )
    candidates = pa.table({"id": np.arange(300, 600), "features": cell_points.tolist()})
    with patch.object(
        neighbours, "_shortlist", wraps=neighbours._shortlist
    ) as shortlist_spy:
        result = neighbours._search_single_cell("id", 5, queries, candidates)
    assert result["id"].to_pylist() == list(range(reaching))
    np.testing.assert_allclose(result["distance"], min_distances[:reaching])
    assert len(shortlist_spy.call_args.args[0]) == reaching


def test_search_stays_within_groups_without_broadcasts(spark, as_if_large):
    points = np.random.default_rng(2).normal(size=(120, 2))
    points_df = create_points_df(spark, points, groups=["large"] * 100 + ["small"] * 20)
    pairs_df = find_nearest_neighbours(points_df, "id", by=["shop"], capacity=30)
    expected = np.vstack(
        [nearest_distances(points[:100], 5), nearest_distances(points[100:], 5)]
    )
    np.testing.assert_allclose(to_distance_matrix(pairs_df, points), expected)


def test_approximate_search_stays_within_error_bound(spark):
    rng = np.random.default_rng(3)
    points = np.hstack([rng.normal(size=(3000, 8)), rng.random((3000, 6)) < 0.2])
    pairs_df = find_nearest_neighbours(
        create_points_df(spark, points), "id", reach=APPROX_RADIUS_FACTOR, capacity=300
    )
    distances = to_distance_matrix(pairs_df, points)
    exact_distances = nearest_distances(points, 5)
    assert (distances <= exact_distances / APPROX_RADIUS_FACTOR + 1e-9).all()
    assert (distances <= exact_distances[:, -1:] + 1e-9).mean() > 0.95


@pytest.mark.parametrize(("size", "rows"), [(0, 0), (1, 0), (3, 6)])
def test_search_handles_fewer_than_k_points(spark, size, rows):
    assert (
        find_nearest_neighbours(
            create_points_df(spark, np.zeros((size, 2))), "id"
        ).count()
        == rows
    )


def test_cells_respect_capacity_when_all_points_are_identical(spark):
    points_df = materialize(
        prepare_points(create_points_df(spark, np.zeros((2000, 2))), "id")
    )
    partitioner = SpatialPartitioner.fit(
        points_df, [], capacity=50, choose_cut=lambda sample: None
    )
    sizes = [
        size for _, size in values(partitioner.assign(points_df).groupBy(CELL).count())
    ]
    assert sum(sizes) == 2000 and max(sizes) <= 50


def test_synthetic_rows_interpolate_neighbours_and_balance_classes(spark, monkeypatch):
    monkeypatch.setattr(oversampling, "_RUN_LENGTH", 2)
    points = np.random.default_rng(4).normal(size=(1300, 2))
    points_df = create_points_df(spark, points, labels=[0] * 40 + [1] * 1260)
    synthetic_df = oversampling.generate_synthetic_rows(points_df, "id", "label")
    samples = synthetic_df.toPandas()
    assert sorted(samples.synthetic_id) == list(range(1, 1221)) and set(
        samples.label
    ) == {0}
    base = points[samples.base_id]
    neighbour = points[samples.neighbour_id]
    interpolated = base + samples.mix.to_numpy()[:, None] * (neighbour - base)
    np.testing.assert_allclose(np.stack(samples.features), interpolated)
    kth_distances = nearest_distances(points[:40], 5)[samples.base_id, -1]
    assert (np.linalg.norm(neighbour - base, axis=1) <= kth_distances + 1e-12).all()
    assert samples.groupby(["base_id", "neighbour_id"]).ngroups == 200
    assert (
        samples.mix.between(0, 1, inclusive="left").all()
        and abs(samples.mix.mean() - 0.5) < 0.05
    )
    rerun_df = oversampling.generate_synthetic_rows(
        points_df.repartition(5), "id", "label"
    )
    assert values(rerun_df) == values(synthetic_df)


def test_each_group_is_oversampled_independently(spark):
    labels = {
        "even": [0, 0, 1, 1],
        "lone": [0, 0, 0, 1],
        "one": [1, 1],
        "pair": [1, 1] + [0] * 7,
    }
    rows = [
        (label, group)
        for group, group_labels in labels.items()
        for label in group_labels
    ]
    points_df = create_points_df(spark, np.arange(len(rows))[:, None], *zip(*rows))
    balanced_df = oversampling.oversample(
        points_df.withColumnRenamed("id", "example_id"), by=["shop"]
    )
    counts_df = balanced_df.groupBy("shop").agg(
        count_distinct("example_id"), F.sum("label")
    )
    assert values(counts_df) == [
        ("even", 4, 2),
        ("lone", 4, 1),
        ("one", 2, 2),
        ("pair", 14, 7),
    ]
