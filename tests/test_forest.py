from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, expr, lit, when, xxhash64

from lapsewatch.functions.draws import poisson_draw, salt
from lapsewatch.models import batches, bootstrap, splits, subtrees
from lapsewatch.models.forest import Forest, ForestSettings, fit_and_score
from lapsewatch.models.splits import LEAF, TreeParams, SplitLimits
from lapsewatch.models.subtrees import build_subtrees
from lapsewatch.sources import files
from tests.support import area_under_roc, table, values

EXAMPLES_SCHEMA = "example_id bigint, features array<double>, label int"
FEATURE_NAMES = ["strong", "first", "second", "noise", "constant"]
SMALL_FOREST_SETTINGS = ForestSettings(trees=40)


def make_synthetic_examples(spark, size, seed):
    random = np.random.default_rng(seed)
    x = np.column_stack([random.normal(size=(size, 4)), np.ones(size)])
    y = 2 * x[:, 0] + 2 * x[:, 1] * x[:, 2] + random.normal(size=size) > 0.5
    return table(
        spark,
        EXAMPLES_SCHEMA,
        list(zip(range(size), x.tolist(), y.astype(int).tolist())),
    )


def compute_auc(scored):
    return area_under_roc(*zip(*values(scored, "label", "churn_probability")))


def extract_first_probability(scored):
    return scored.withColumn("churn_probability", col("churn_probability")[0])


def fit_single_tree(points, labels, limits, tried, balance=1.0):
    same = {"node": 7, "depth": 0, "balance": balance}
    members = {name: [value] * len(labels) for name, value in same.items()}
    members |= {"features": points.tolist(), "active": 1 - labels, "churned": labels}
    return build_subtrees(pa.table(members), TreeParams(limits, tried, points.shape[1]))


def collect_nodes(forest):
    nodes = forest.crown.unionByName(forest.subtrees.drop("subtree"))
    return values(nodes.withColumn("cut", when(col("axis") != LEAF, col("cut"))))


def track_stored_row_counts(monkeypatch):
    """A list that gets the number of rows of every table stored from now on."""
    sizes, write = [], files.write_table

    def counting(rows, path, **options):
        stored = write(rows, path, **options)
        sizes.append(stored.count())
        return stored

    monkeypatch.setattr(files, "write_table", counting)
    return sizes


@pytest.fixture(scope="module")
def training(spark):
    return make_synthetic_examples(spark, 3000, seed=1)


@pytest.fixture(scope="module")
def holdout(spark):
    return make_synthetic_examples(spark, 2000, seed=2)


@pytest.fixture(scope="module")
def forest(training):
    return Forest.fit(training, SMALL_FOREST_SETTINGS)


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.booleans()), min_size=2)
)
@settings(deadline=None)
def test_a_split_removes_the_most_weighted_impurity(rows):
    x = np.array(rows, float)[:, :2]
    y = np.array(rows, int)[:, 2]
    weights = np.where(y == 1, 4.0, 1.0)

    def impurity(inside):
        return (
            weights[inside]
            @ y[inside]
            * (1 - np.average(y[inside], weights=weights[inside]))
        )

    def gain_of(above):
        return impurity(above | ~above) - impurity(above) - impurity(~above)

    options = [
        x[:, axis] > value for axis in (0, 1) for value in np.unique(x[:, axis])[:-1]
    ]
    nodes = fit_single_tree(x, y, SplitLimits(1), tried=2, balance=4.0)
    gain, axis, cut = (nodes[name][0] for name in ("gain", "axis", "cut"))
    if options and 0 < y.mean() < 1:
        assert gain == pytest.approx(max(map(gain_of, options)), abs=1e-9)
        assert gain == pytest.approx(gain_of(x[:, axis] > cut), abs=1e-9)
    else:
        assert axis == LEAF


def test_trees_respect_their_limits():
    random = np.random.default_rng(0)
    points = random.normal(size=(500, 3))
    labels = random.integers(2, size=500)
    nodes = fit_single_tree(points, labels, SplitLimits(), 1)
    assert set(nodes["share"][nodes["axis"] == LEAF]) == {0, 1}
    nodes = fit_single_tree(points, labels, SplitLimits(min_split=10), 1)
    assert nodes["rows"][nodes["axis"] != LEAF].min() == 10
    assert fit_single_tree(points, labels, SplitLimits(2), 1)["depth"].max() == 2


def test_cuts_inside_a_run_of_one_class_are_not_weighed():
    points = np.arange(-5000.0, 5000.0)[:, None]
    with patch.object(subtrees, "gini_gain", wraps=subtrees.gini_gain) as weigh:
        nodes = fit_single_tree(
            points, (points[:, 0] > -7).astype(int), SplitLimits(), 1
        )
    assert nodes["cut"][0] == -6.5 and nodes["rows"].tolist() == [10_000, 4994, 5006]
    assert sum(len(call.args[0][0]) for call in weigh.call_args_list) == 1


def test_a_subtree_grown_in_parts_is_the_same(monkeypatch):
    random = np.random.default_rng(1)
    points = random.normal(size=(600, 3)).round(1)
    labels = random.integers(2, size=600)
    whole = pa.table(fit_single_tree(points, labels, SplitLimits(), 2))
    monkeypatch.setattr(subtrees, "CACHED_ROWS", 20)
    in_parts = pa.table(fit_single_tree(points, labels, SplitLimits(), 2))
    assert in_parts != whole and in_parts.sort_by("node") == whole.sort_by("node")


def test_one_walk_down_a_tree_serves_every_pruning():
    random = np.random.default_rng(2)
    points = random.normal(size=(400, 3)).astype(np.float32)
    labels = random.integers(2, size=400)
    prunings = [
        SplitLimits(3),
        SplitLimits(6, 10),
        SplitLimits(min_split=5),
        SplitLimits(),
    ]
    starts = labels * 0
    paths = subtrees.TreeTraverser(fit_single_tree(points, labels, SplitLimits(), 1))
    with patch.object(paths, "follow", wraps=paths.follow) as follow:
        votes = paths.vote(starts, points, prunings)
    assert follow.call_count == 1
    for limits, cut_back in zip(prunings, votes):
        grown = subtrees.TreeTraverser(fit_single_tree(points, labels, limits, 1))
        assert (
            grown.vote(starts, points, [SplitLimits()])[0].tolist() == cut_back.tolist()
        )


def test_bootstrap_copies_are_poisson(spark):
    copies = np.array(values(spark.range(50_000).select(poisson_draw("test", 1, "id"))))
    assert (copies.mean(), copies.var()) == pytest.approx((1, 1), abs=0.03)


def test_the_trees_are_the_same_wherever_their_nodes_are_split(spark):
    """With ties, a constant input, unequal classes, and a third of the rows equal."""
    rows = [(n, [0.0, 0.0, 1.0], int(n % 4 == 0)) for n in range(60)]
    rows += [
        (n, [n % 3 + 0.1, n % 2, 1.0], int(0 in (n % 3, n % 7))) for n in range(60, 180)
    ]
    examples = table(spark, EXAMPLES_SCHEMA, rows)
    few = ForestSettings(trees=4)
    usual = Forest.fit(examples, few)
    with patch.multiple(
        "lapsewatch.models.forest", SMALL_NODE_ROWS=25, BROADCAST_NODES=0
    ):
        by_levels = Forest.fit(examples, few)
        scores = values(by_levels.score(examples))
    assert usual.crown.filter("depth > 0").isEmpty()
    assert by_levels.crown.filter("depth > 0 and axis < 0 and rows > 25").count() >= 4
    assert collect_nodes(by_levels) == collect_nodes(usual)
    assert scores == values(usual.score(examples))
    assert len({score for key, _, score in scores if key < 60}) == 1


def test_root_splits_stay_varied_on_many_rows(spark):
    examples = spark.range(140_000).selectExpr(
        "id as example_id",
        "array(double(hash(id, 1)), double(hash(id, 2))) as features",
        "int(features[0] + features[1] + hash(id, 3) > 0) as label",
    )
    stumps = Forest.fit(examples, ForestSettings(trees=12, max_depth=1))
    roots = values(stumps.crown.filter("depth = 0"), "axis", "cut")
    assert len(set(roots)) >= 11 and {axis for axis, _ in roots} == {0, 1}


def test_unpruned_trees_know_their_training_rows(forest, training):
    assert compute_auc(forest.score(training)) > 0.999


def test_a_forest_too_large_to_broadcast_scores_the_same(
    request, monkeypatch, forest, holdout
):
    some = holdout.filter("example_id < 60")
    expected = values(forest.score(some))
    monkeypatch.setattr("lapsewatch.models.forest.BROADCAST_NODES", 0)
    assert values(replace(forest).score(some)) == expected
    request.getfixturevalue("as_if_large")
    assert values(replace(forest).score(some)) == expected


def test_a_forest_that_is_not_kept_gives_the_same_scores(forest, training, holdout):
    passing = extract_first_probability(
        fit_and_score(training, holdout, forest.settings)
    )
    assert values(passing) == values(forest.score(holdout))


def test_a_forest_fitted_on_nothing_still_scores_every_row(training, holdout):
    scored = Forest.fit(training.limit(0), SMALL_FOREST_SETTINGS).score(holdout)
    assert values(scored, "churn_probability") == [(0.0,)] * holdout.count()


def test_cutting_back_is_growing_less(training, holdout):
    grid = [
        replace(SMALL_FOREST_SETTINGS, max_depth=d, min_split=n)
        for d, n in [(6, 2), (1, 2), (None, 100)]
    ]
    scored = fit_and_score(
        training,
        holdout,
        SMALL_FOREST_SETTINGS,
        prunings=[each.limits for each in grid],
    )
    for limited, cut_back in zip(grid, zip(*(row[-1] for row in values(scored)))):
        grown = values(Forest.fit(training, limited).score(holdout))
        assert cut_back == tuple(row[-1] for row in grown)


def test_groups_learn_from_their_own_rows_only(training, holdout):
    def scores(*shops):
        sides = [
            rows.withColumn("shop", explode(lit(list(shops)))).withColumn(
                "label", expr("if(shop = 'b', 1 - label, label)")
            )
            for rows in (training, holdout)
        ]
        return extract_first_probability(
            fit_and_score(*sides, SMALL_FOREST_SETTINGS, by=["shop"])
        )

    together = scores("a", "b")
    assert values(together.filter("shop = 'a'")) == values(scores("a"))
    assert compute_auc(together.filter("shop = 'b'")) > 0.9


def test_tasks_draw_the_roots_and_bootstraps_that_spark_draws(spark):
    root = xxhash64(lit(-5).cast("long"), lit(3))
    drawn = spark.range(-500, 500).select(
        "id", root, salt("t", 1), poisson_draw("t", 1, root, "id")
    )
    keys, roots, salts, copies = np.array(values(drawn)).T
    assert bootstrap.roots(-5, 3)[-1] == roots[0]
    assert bootstrap.copies(salts[0], roots[0], keys).tolist() == copies.tolist()


def test_many_small_groups_store_no_row_per_tree_and_share_no_vote(spark, monkeypatch):
    examples = spark.range(120).selectExpr(
        "id % 60 as shop",
        "id as example_id",
        "array(double(id)) features",
        "int(id < 60) label",
    )
    sizes = track_stored_row_counts(monkeypatch)
    together = values(
        fit_and_score(examples, examples, SMALL_FOREST_SETTINGS, ["shop"])
    )
    assert max(sizes) == len(together) == 120
    alone = examples.filter("shop = 0")
    assert together[:2] == values(
        fit_and_score(alone, alone, SMALL_FOREST_SETTINGS, ["shop"])
    )


def test_large_groups_store_no_tallies_and_score_as_small_ones(spark, monkeypatch):
    """With blocks, ranges of values, batches and waves so small that there are several of each."""
    examples = make_synthetic_examples(spark, 300, seed=3).withColumn(
        "shop", expr("int(example_id < 30)")
    )
    few = ForestSettings(trees=6)
    prunings = [SplitLimits(), SplitLimits(1), SplitLimits(5, 10)]
    expected = values(fit_and_score(examples, examples, few, ["shop"], prunings))
    monkeypatch.setattr("lapsewatch.models.forest.SMALL_NODE_ROWS", 100)
    sizes = track_stored_row_counts(monkeypatch)
    with (
        patch.multiple("lapsewatch.models.crown", BLOCK_ROWS=30, RANGE_ROWS=70),
        patch.multiple("lapsewatch.models.batches", BATCH_SIZE=80, WAVE_VALUES=1),
    ):
        assert (
            values(fit_and_score(examples, examples, few, ["shop"], prunings))
            == expected
        )
    assert max(sizes) == 300


def test_a_node_that_sheds_few_rows_at_a_time_costs_no_job_per_level(spark):
    """Narrow stripes at one end leave nearly all the rows in one node, level after level."""
    examples = spark.range(150_000).selectExpr(
        "id as example_id",
        "array(double(id)) as features",
        "int(log2(id + 1)) % 2 as label",
    )
    noisy = examples.withColumn(
        "label", expr("if(example_id < 4096, label, example_id % 2)")
    )
    fitted = Forest.fit(noisy, ForestSettings(trees=2, max_depth=6))
    assert fitted.subtrees.filter("rows > 90000 and axis >= 0").count() >= 2
    assert values(fitted.crown, "depth") == [(0,), (0,)]


def test_many_rows_are_not_shuffled_to_every_tree_of_a_stored_forest(
    spark, monkeypatch
):
    """With leaves in the crown, subtrees at several depths, and some that no row reaches."""
    examples = make_synthetic_examples(spark, 200, seed=4)
    examples = examples.withColumn("label", expr("if(features[0] > 0.2, 1, label)"))
    monkeypatch.setattr("lapsewatch.models.forest.SMALL_NODE_ROWS", 30)
    fitted = Forest.fit(examples, ForestSettings(trees=4))
    assert not fitted.crown.filter("axis < 0").isEmpty()
    rows = make_synthetic_examples(spark, 4000, seed=5).filter("features[1] > 0")
    expected = values(fitted.score(rows))
    monkeypatch.setattr("lapsewatch.models.forest.BROADCAST_NODES", 0)
    monkeypatch.setattr(batches, "station_count", lambda *_: 5)
    with patch.object(batches, "vote", wraps=batches.vote) as to_every_tree:
        assert values(replace(fitted).score(rows)) == expected
    assert not to_every_tree.called


def test_members_are_tallied_on_an_input_of_few_values_without_sorting():
    random = np.random.default_rng(6)
    column = random.integers(-9, 9, 2000).astype(np.float32)
    labels = random.integers(2, size=2000)
    rows = np.flatnonzero((column != 3) & (random.random(2000) < 0.6))
    copies = random.integers(1, 6, len(rows), np.int8)
    expected = splits.tally(splits.encode_sort_keys(column, labels)[rows], copies)
    with patch.object(splits, "tally", side_effect=AssertionError):
        counted = splits.HistogramBuilder(column, labels).of(rows, copies)
    assert [part.tolist() for part in counted] == [part.tolist() for part in expected]
