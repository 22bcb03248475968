"""Random forests of any depth, for one dataset or for thousands of groups in a single job.

MLlib is limited to depth 30, holds every node in one process and fits one model per job. An
unpruned forest grows with its data, so here the model is a table of nodes. Every tree draws its own
Poisson bootstrap sample from all rows. Spark splits the roots and then, level by level, every node
that is still large; these nodes form the *tree top* (`Forest.crown`). The rows of each small node
are then shuffled to a task that builds its subtree with the same split rule (Panda et al.,
"PLANET", 2009), so the trees do not depend on the size threshold. When training per group, the
roots of a small group are themselves treated as small nodes.

Training rows have ``example_id``, ``features`` and ``label`` columns; class weights are balanced.
The result depends on the rows and the seed, but not on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from lapsewatch.functions.draws import salt
from lapsewatch.models import batches, bootstrap
from lapsewatch.models.crown import (
    PendingNode,
    TreeTop,
    Node,
    grow_tree_top,
    compute_range_edges,
    store_blocks,
)
from lapsewatch.models.splits import (
    NODE_SCHEMA,
    UNLIMITED_DEPTH,
    TreeParams,
    SplitLimits,
)
from lapsewatch.models.subtrees import (
    VOTE_SCALE,
    TreeTraverser,
    to_fixed_point_votes,
    build_subtrees,
)
from lapsewatch.operators.cells import FEATURES, to_feature_matrix, apply_per_cell
from lapsewatch.operators.neighbours import EXACT_RADIUS_FACTOR
from lapsewatch.operators.skew import skew_join
from lapsewatch.policy import SEED
from lapsewatch.session import create_local_df, ensure_parallelism, get_task_count
from lapsewatch.sources import files
from lapsewatch.workspace import materialize

# Rules for the number of candidate features per split.
MAX_FEATURES_RULES = {"sqrt": math.sqrt, "log2": math.log2}

# Nodes with more rows than this use distributed splits. Smaller ones are built within one task.
SMALL_NODE_ROWS = batches.BATCH_SIZE // 2

# When training per group, groups of up to this many rows have whole trees built within tasks.
SMALL_GROUP_ROWS = 65_536

# Forests of up to this many nodes (28 bytes each) are broadcast. Larger ones require a shuffle.
BROADCAST_NODES = 2_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Without ``max_depth`` the trees are unpruned.

    Oversampling uses exact nearest neighbours unless ``neighbour_reach`` is lowered for speed.
    """

    trees: int = 300
    max_depth: int | None = None
    min_split: int = 2
    inputs_per_split: str = "sqrt"
    seed: int = SEED
    neighbour_reach: float = EXACT_RADIUS_FACTOR

    @property
    def name(self) -> str:
        """A short label for the tuned hyperparameters, such as '10/2/sqrt'."""
        return f"{self.max_depth or 'none'}/{self.min_split}/{self.inputs_per_split}"

    @property
    def limits(self) -> SplitLimits:
        return SplitLimits(self.max_depth or UNLIMITED_DEPTH, self.min_split)

    def inputs_tried(self, num_features: int) -> int:
        return max(1, int(MAX_FEATURES_RULES[self.inputs_per_split](num_features)))


@dataclass(frozen=True)
class Forest:
    """A fitted forest, stored as `splits.NODE_SCHEMA` tables of its tree top and its subtrees."""

    settings: ForestSettings
    crown: DataFrame
    subtrees: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, settings: ForestSettings) -> Forest:
        spark = train_df.sparkSession
        training = _prepare_training_data(train_df, settings, by=())
        tree_top, subtrees = _grow_forest(training, settings)
        schema = f"subtree bigint, {NODE_SCHEMA}"
        subtrees_df = batches.store_nodes(
            spark, tree_top, subtrees, training.growth.inputs, schema
        )
        return cls(
            settings,
            materialize(create_local_df(spark, tree_top.nodes.values(), NODE_SCHEMA)),
            subtrees_df,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``churn_probability``. Other columns must form a unique key."""
        df = ensure_parallelism(df).withColumn(FEATURES, _single_precision())
        broadcast_forest = self._whole
        num_trees = self.settings.trees
        if broadcast_forest is None:
            return self._score_by_subtree(df)
        traverser_cache: list[TreeTraverser] = []

        @arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            nodes, roots = broadcast_forest.value
            traverser_cache[:] = traverser_cache or [TreeTraverser(nodes)]
            (traverser,), x, votes = (
                traverser_cache,
                to_feature_matrix(features),
                np.zeros(len(features), int),
            )
            for root in traverser.locate(roots):
                leaves = traverser.follow(np.full(len(x), root), x)
                votes += to_fixed_point_votes(nodes["share"][leaves])
            return pa.array(votes / VOTE_SCALE / num_trees)

        return df.withColumn("churn_probability", predict_probability(FEATURES)).drop(
            FEATURES
        )

    def importances(self, feature_names: Sequence[str]) -> dict[str, float]:
        """Return feature importances, as each feature's share of the total impurity decrease."""
        gains = dict(self._nodes.groupBy("axis").sum("gain").collect())
        total_gain = math.fsum(gains.values()) or 1.0
        return {
            name: gains.get(idx, 0.0) / total_gain
            for idx, name in enumerate(feature_names)
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_table(self.crown, f"{folder}/crown")
        files.write_table(self.subtrees, f"{folder}/subtrees")
        files.write_json(spark, f"{folder}/forest.json", asdict(self.settings))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forest:
        settings = ForestSettings(**files.read_json(spark, f"{folder}/forest.json"))
        tables = (
            files.read_parquet_artifact(spark, f"{folder}/{name}")
            for name in ("crown", "subtrees")
        )
        return cls(settings, *tables)

    @property
    def _nodes(self) -> DataFrame:
        return self.crown.unionByName(self.subtrees.drop("subtree"))

    @cached_property
    def _whole(self) -> Broadcast | None:
        """A cached broadcast of all nodes and the root IDs, or None above `BROADCAST_NODES`."""
        if self._nodes.count() > BROADCAST_NODES:
            return None
        nodes = _table_to_numpy(self._nodes.drop("rows", "gain").toArrow())
        roots = nodes["node"][nodes.pop("depth") == 0]
        return self.crown.sparkSession.sparkContext.broadcast((nodes, roots))

    def _score_by_subtree(self, df: DataFrame) -> DataFrame:
        nodes = {
            row.node: Node(*row) for row in self.crown.select(*Node._fields).collect()
        }
        tree_top = TreeTop(
            {0: [node.node for node in nodes.values() if node.depth == 0]}, nodes, {}
        )
        df = _store_with_row_ids(df, self.settings, ()).withColumn(
            "group", lit(0).cast("long")
        )
        subtrees = batches.stored_subtrees(self.subtrees)
        num_rows, num_features = df.agg(
            count("*"), zeroifnull(F.max(F.size(FEATURES)))
        ).first()
        spark = df.sparkSession
        num_trees = self.settings.trees
        num_nodes = sum(subtrees.sizes.values())
        num_partitions = batches.station_count(spark, num_rows)
        row_replication = min(
            max(get_task_count(spark), num_nodes // batches.BATCH_SIZE), num_trees
        )
        node_shuffle_cost = num_nodes * num_partitions * batches.VALUES_PER_NODE
        row_shuffle_cost = num_rows * (row_replication * (num_features + 2) + num_trees)
        if node_shuffle_cost < row_shuffle_cost:
            blocks = store_blocks(df, {0: num_rows}, "row")
            votes_df = materialize(
                batches.score_by_streaming_subtrees(
                    blocks, tree_top, subtrees, num_partitions
                )
            )
        else:
            votes_df = _score_rows(df, tree_top, subtrees, [self.settings.limits])
        votes_df = _mean_votes(df, votes_df, self.settings)
        return votes_df.withColumn("churn_probability", col("churn_probability")[0])


def fit_and_score(
    train_df: DataFrame,
    df: DataFrame,
    settings: ForestSettings,
    by: Sequence[str] = (),
    prunings: Sequence[SplitLimits] = (),
) -> DataFrame:
    """Fit one forest per group and score ``df``, discarding each subtree as soon as it is used.

    ``churn_probability`` is an array with one prediction per entry in ``prunings``, or a single
    prediction by default. Pruning a tree to given limits is equivalent to growing it with those
    limits, so one fit covers a whole hyperparameter grid.
    """
    training = _prepare_training_data(train_df, settings, by)
    prunings = prunings or [settings.limits]
    df = ensure_parallelism(df).withColumn(
        FEATURES, _single_precision(training.growth.inputs)
    )
    df = _store_with_row_ids(df, settings, by)
    is_small = col("n") <= (min(SMALL_GROUP_ROWS, SMALL_NODE_ROWS) if by else 0)
    small, large = (training.only(condition) for condition in (is_small, ~is_small))
    vote_dfs = [_score_small_groups(small, df, settings, prunings)] if by else []
    if not (by and large.groups.isEmpty()):
        large_group_df = skew_join(df, large.groups, ["group"], "left_semi")
        vote_dfs.append(
            _score_rows(large_group_df, *_grow_forest(large, settings), prunings)
        )
    return _mean_votes(df, reduce(DataFrame.unionByName, vote_dfs), settings)


class _TrainingData(NamedTuple):
    """Training rows keyed by ``group``, with per-group counts ``n`` and class weights ``balance``.

    ``size`` is the total number of training rows.
    """

    points: DataFrame
    groups: DataFrame
    size: int
    growth: TreeParams
    salt: int

    def only(self, condition: Column) -> _TrainingData:
        return self._replace(groups=self.groups.filter(condition))


def _single_precision(num_features: int = 0) -> Column:
    """Cast features to float32 to halve their size, zero-padding groups with fewer levels."""
    padding = array_repeat(lit(0.0), num_features - F.size(FEATURES))
    return concat(FEATURES, padding).cast("array<float>")


def _group_key(settings: ForestSettings, by: Sequence[str]) -> Column:
    return xxhash64(lit(settings.seed), *by).alias("group")


def _prepare_training_data(
    train_df: DataFrame, settings: ForestSettings, by: Sequence[str]
) -> _TrainingData:
    label = col("label")
    example_id = col("example_id").cast("long")
    examples_df = materialize(
        ensure_parallelism(
            train_df.select(_group_key(settings, by), example_id, FEATURES, label)
        )
    )
    class_weight = greatest(F.sum(1 - label), lit(1)) / greatest(F.sum(label), lit(1))
    size_exprs = count("*").alias("n"), F.max(F.size(FEATURES)).alias("width")
    groups_df = materialize(
        examples_df.groupBy("group").agg(class_weight.alias("balance"), *size_exprs)
    )
    total_exprs = (nvl(expr, lit(1)) for expr in (F.sum("n"), F.max("width")))
    num_rows, num_features, bootstrap_salt = groups_df.agg(
        *total_exprs, salt("bootstrap", settings.seed)
    ).first()
    tree_params = TreeParams(
        settings.limits, settings.inputs_tried(num_features), num_features
    )
    examples_df = examples_df.withColumn(FEATURES, _single_precision(num_features))
    return _TrainingData(examples_df, groups_df, num_rows, tree_params, bootstrap_salt)


def _store_with_row_ids(
    df: DataFrame, settings: ForestSettings, by: Sequence[str]
) -> DataFrame:
    """Materialize the rows to score with a ``row`` ID that is shuffled in place of ``identity``."""
    identity = struct(*df.drop(FEATURES).columns).alias("identity")
    row_id = monotonically_increasing_id().alias("row")
    return materialize(df.select(_group_key(settings, by), row_id, FEATURES, identity))


def _mean_votes(
    df: DataFrame, votes_df: DataFrame, settings: ForestSettings
) -> DataFrame:
    means = array(
        *(F.sum(name) / VOTE_SCALE / settings.trees for name in votes_df.columns[1:])
    )
    # Force a sort-merge join: identities compress so well that Spark would broadcast millions.
    joined_df = df.join(batches.sum_votes(votes_df).hint("merge"), "row")
    scores_df = joined_df.groupBy("identity").agg(means.alias("churn_probability"))
    return scores_df.select("identity.*", "churn_probability")


def _score_small_groups(
    training: _TrainingData,
    df: DataFrame,
    settings: ForestSettings,
    prunings: Sequence[SplitLimits],
) -> DataFrame:
    """Return votes by ``row`` for small groups, shuffling rows once per tree batch (``team``)."""
    num_trees = settings.trees
    tree_params = training.growth
    bootstrap_salt = training.salt
    vote_cols = batches.vote_columns(prunings)
    pairs_per_batch = min(
        batches.BATCH_SIZE,
        training.size * num_trees // get_task_count(df.sparkSession) + 1,
    )
    num_batches = least(
        ceil(col("n") * num_trees / pairs_per_batch), lit(num_trees)
    ).cast("int")
    groups_df = training.groups.select("group", "balance", num_batches.alias("teams"))

    def replicate_per_batch(source_df: DataFrame) -> DataFrame:
        batch_id = explode(sequence(lit(0), col("teams") - 1))
        return skew_join(source_df, groups_df, ["group"], "inner").withColumn(
            "team", batch_id
        )

    def compute_votes(scoring_table: pa.Table, train_table: pa.Table) -> dict:
        (batch_info,), x = train_table[:1].to_pylist(), to_feature_matrix(
            scoring_table[FEATURES]
        )
        roots = bootstrap.roots(batch_info["group"], num_trees)[
            batch_info["team"] :: batch_info["teams"]
        ]
        example_ids = train_table["example_id"].to_numpy()
        labels = train_table["label"].to_numpy()
        votes = np.zeros((len(prunings), len(x)), np.int64)
        chunk_size = SMALL_GROUP_ROWS // max(len(example_ids), len(x)) + 1
        for root_chunk in np.split(roots, range(chunk_size, len(roots), chunk_size)):
            sample_counts = bootstrap.copies(
                bootstrap_salt, root_chunk[:, None], example_ids
            )
            tree_idx, row_idx = np.nonzero(sample_counts)
            if not len(row_idx):
                continue
            samples = {
                "node": root_chunk[tree_idx],
                "depth": np.zeros(len(tree_idx), np.int32),
                "balance": np.full(len(tree_idx), batch_info["balance"]),
                FEATURES: train_table[FEATURES].take(row_idx),
                "active": sample_counts[tree_idx, row_idx] * (1 - labels[row_idx]),
                "churned": sample_counts[tree_idx, row_idx] * labels[row_idx],
            }
            traverser = TreeTraverser(build_subtrees(pa.table(samples), tree_params))
            root_idx = traverser.locate(root_chunk[sample_counts.any(axis=1)])
            tree_votes = traverser.vote(
                root_idx.repeat(len(x)), np.tile(x, (len(root_idx), 1)), prunings
            )
            votes += tree_votes.reshape(len(prunings), len(root_idx), -1).sum(axis=1)
        return dict(zip(vote_cols, [scoring_table["row"], *votes]))

    schema = ", ".join(f"{name} bigint" for name in vote_cols)
    scoring_df = replicate_per_batch(df.drop("identity"))
    train_df = replicate_per_batch(training.points)
    return apply_per_cell(
        scoring_df, ["group", "team"], compute_votes, schema, train_df
    ).drop("group", "team")


def _grow_forest(
    training: _TrainingData, settings: ForestSettings
) -> tuple[TreeTop, batches.Subtrees]:
    """Grow the top of every group's trees and return it with the subtrees still to be built."""
    examples_df, groups_df, _, tree_params, bootstrap_salt = training
    group_sizes, roots, pending_nodes = {}, {}, {}
    for group, size, class_weight in sorted(
        groups_df.select("group", "n", "balance").collect()
    ):
        group_sizes[group], roots[group] = (
            size,
            bootstrap.roots(group, settings.trees).tolist(),
        )
        pending_nodes |= dict.fromkeys(roots[group], PendingNode(0, size, class_weight))
    blocks = store_blocks(examples_df, group_sizes, "example_id", "label")
    edges = compute_range_edges(examples_df, group_sizes, tree_params.inputs)
    tree_top = grow_tree_top(
        TreeTop(roots, {}, pending_nodes),
        blocks,
        edges,
        tree_params,
        bootstrap_salt,
        SMALL_NODE_ROWS,
    )
    return tree_top, batches.pending_subtrees(
        tree_top, blocks, tree_params, bootstrap_salt
    )


def _score_rows(
    df: DataFrame,
    tree_top: TreeTop,
    subtrees: batches.Subtrees,
    prunings: Sequence[SplitLimits],
) -> DataFrame:
    """Route every row through the top of each tree, then shuffle it to the subtree it reaches."""
    group_stats = df.groupBy("group").agg(count("*"), F.max(F.size(FEATURES))).collect()
    group_sizes = {row[0]: row[1] for row in group_stats}
    num_features = max((row[2] for row in group_stats), default=0)
    num_traversals = sum(
        size * len(tree_top.roots[group]) for group, size in group_sizes.items()
    )
    num_values = (num_traversals + sum(subtrees.sizes.values())) * (
        num_features + 2 + len(prunings)
    )
    return batches.vote(
        store_blocks(df, group_sizes, "row"), tree_top, subtrees, prunings, num_values
    )


def _table_to_numpy(table: pa.Table) -> dict[str, np.ndarray]:
    return {name: table[name].to_numpy() for name in table.column_names}
