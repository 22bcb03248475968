"""Build decision subtrees within a task for small collected nodes, using the `splits` criterion."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from lapsewatch.models.bootstrap import node_draw
from lapsewatch.models.splits import (
    LEAF,
    TreeParams,
    SplitLimits,
    weighted_churn_probability,
    flip_negative_bits,
    gini_gain,
)
from lapsewatch.operators.cells import FEATURES, to_feature_matrix

# Votes are fixed-point integers with this scale, so their sum is exact and order-independent.
VOTE_SCALE = float(1 << 32)

# Approximate number of rows processed per batch, sized to fit in the CPU cache.
CACHED_ROWS = 32_768

# Sort key layout, from high to low bits: node index, feature value, tag (sample weight and label).
_VALUE_SHIFT = 8
_OWNER_SHIFT = 40
_SIGN = np.uint32(1 << 31)

# Maps a tag to packed class counts: active in the low 32 bits, churned in the high 32 bits.
_PACKED_COUNTS_BY_TAG = np.array(
    [tag >> 1 << 32 * (tag & 1) for tag in range(1 << _VALUE_SHIFT)]
)
_TAG = (1 << _VALUE_SHIFT) - 1
_LOW_HALF = (1 << 32) - 1

_TRAVERSAL_STEPS_PER_PASS = 4

ColumnArrays = dict[str, np.ndarray]


class _Members(NamedTuple):
    """Training samples: each one's node index within the level, tag and offset into ``codes``."""

    owner: np.ndarray
    tags: np.ndarray
    places: np.ndarray
    codes: np.ndarray

    def only(self, mask: np.ndarray) -> "_Members":
        indices = np.flatnonzero(mask)
        return _Members(*(column[indices] for column in self[:-1]), self.codes)

    def along(self, axes: np.ndarray) -> np.ndarray:
        """Return each sample's encoded feature value on its node's axis."""
        return self.codes.ravel().take(self.places + axes.take(self.owner))


def to_fixed_point_votes(shares: np.ndarray) -> np.ndarray:
    return np.rint(shares * VOTE_SCALE).astype(np.int64)


def build_subtrees(members: pa.Table, params: TreeParams) -> ColumnArrays:
    """Grow a subtree from each input node as `splits.NODE_SCHEMA` rows, rooted at ``subtree``."""
    pending = [_init_root_level(members, params.inputs)]
    levels = []
    while pending:
        level, samples = pending.pop()
        can_split = params.may_split(
            level["depth"], [level["rows"], *_unpack_class_counts(level["copies"])]
        )
        splittable_idx = np.flatnonzero(can_split)
        num_nodes = len(can_split)
        split_columns = dict(
            axis=np.full(num_nodes, LEAF, np.int32),
            cut=np.zeros(num_nodes),
            gain=np.zeros(num_nodes),
        )
        levels.append(level | split_columns)
        if not len(splittable_idx):
            continue
        level, samples = _filter_nodes(level, samples, splittable_idx)
        axis, gain, lower_code, upper_code, *left_counts = _find_best_splits(
            level, samples, params
        )
        split_idx = np.flatnonzero(axis != LEAF)
        threshold = (_decode_values(lower_code) + _decode_values(upper_code)) / 2
        for column, values in zip(split_columns.values(), (axis, threshold, gain)):
            column[splittable_idx[split_idx]] = values[split_idx]
        if len(split_idx) < len(splittable_idx):
            level, samples = _filter_nodes(level, samples, split_idx)
        goes_right = (
            samples.along(axis[split_idx]) > lower_code[split_idx][samples.owner]
        )
        children = _children(level, *(counts[split_idx] for counts in left_counts))
        pending += _chunk_level(
            children, samples._replace(owner=2 * samples.owner + goes_right)
        )
    nodes = {
        name: np.concatenate([chunk[name] for chunk in levels]) for name in levels[0]
    }
    churn_probability = weighted_churn_probability(
        *_unpack_class_counts(nodes.pop("copies")), nodes.pop("balance")
    )
    return nodes | {"share": churn_probability}


def _init_root_level(
    members: pa.Table, num_features: int
) -> tuple[ColumnArrays, _Members]:
    nodes, first_idx, node_idx = np.unique(
        members["node"], return_index=True, return_inverse=True
    )
    active, churned = (
        members[name].to_numpy().astype(np.uint8) for name in ("active", "churned")
    )
    active_counts, churned_counts = (
        np.bincount(node_idx, weights).astype(np.int64) for weights in (active, churned)
    )
    level = {name: members[name].to_numpy()[first_idx] for name in ("depth", "balance")}
    level |= dict(
        subtree=nodes,
        node=nodes,
        rows=np.bincount(node_idx),
        copies=churned_counts << 32 | active_counts,
    )
    # Adding zero normalises -0.0 to 0.0.
    values = np.add(to_feature_matrix(members[FEATURES]), 0, dtype=np.float32)
    codes = flip_negative_bits(values.view(np.int32)).view(np.uint32) ^ _SIGN
    tags = (active + churned) << 1 | (churned > 0)
    return level, _Members(
        node_idx, tags, np.arange(len(node_idx)) * num_features, codes
    )


def _decode_values(codes: np.ndarray) -> np.ndarray:
    return (
        flip_negative_bits((codes ^ _SIGN).view(np.int32))
        .view(np.float32)
        .astype(float)
    )


def _unpack_class_counts(copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (copies & _LOW_HALF).astype(float), (copies >> 32).astype(float)


def _filter_nodes(
    level: ColumnArrays, samples: _Members, indices: np.ndarray
) -> tuple[ColumnArrays, _Members]:
    new_idx = np.full(len(level["node"]), -1)
    new_idx[indices] = np.arange(len(indices))
    samples = samples._replace(owner=new_idx[samples.owner])
    return {name: column[indices] for name, column in level.items()}, samples.only(
        samples.owner >= 0
    )


def _children(
    level: ColumnArrays, rows: np.ndarray, copies: np.ndarray
) -> ColumnArrays:
    """Build the next level from each left child's ``rows`` and packed class counts (``copies``)."""
    children = {name: column.repeat(2) for name, column in level.items()}
    children["node"] = node_draw(children["node"], np.arange(2 * len(rows)) & 1)
    children["depth"] += 1
    for name, left_counts in (("rows", rows), ("copies", copies)):
        children[name][::2] = left_counts
        children[name][1::2] -= left_counts
    return children


def _chunk_level(
    level: ColumnArrays, samples: _Members
) -> list[tuple[ColumnArrays, _Members]]:
    """Split a level too large for the CPU cache into two chunks, each with its own ``codes``."""
    end_offsets = level["rows"].cumsum()
    num_samples = len(samples.owner)
    smaller_chunk_sizes = np.minimum(end_offsets, num_samples - end_offsets)
    if num_samples < 2 * CACHED_ROWS or smaller_chunk_sizes.max() < CACHED_ROWS // 2:
        return [(level, samples)]
    chunks = []
    for indices in np.split(
        np.arange(len(end_offsets)), [smaller_chunk_sizes.argmax() + 1]
    ):
        nodes, (node_idx, tags, offsets, codes) = _filter_nodes(level, samples, indices)
        num_features = codes.shape[1]
        compacted = np.arange(len(node_idx)) * num_features, codes.take(
            offsets // num_features, 0
        )
        chunks.append((nodes, _Members(node_idx, tags, *compacted)))
    return chunks


def _find_best_splits(
    level: ColumnArrays, samples: _Members, params: TreeParams
) -> list[np.ndarray]:
    """Return each node's best axis (`LEAF` if all features are constant) and threshold stats."""
    num_nodes = len(level["node"])
    axis = np.full(num_nodes, LEAF)
    gain = np.full(num_nodes, -1.0)
    best = [
        axis,
        gain,
        *np.full((2, num_nodes), _SIGN),
        *np.zeros((2, num_nodes), np.int64),
    ]
    for trial, axes in enumerate(params.input_order(level["node"]).T):
        if trial % params.tried == 0:
            pending_idx = np.flatnonzero(axis == LEAF)
            if not len(pending_idx):
                break
            nodes, pending_samples = (
                _filter_nodes(level, samples, pending_idx)
                if trial
                else (level, samples)
            )
            base_keys = pending_samples.owner << _OWNER_SHIFT | pending_samples.tags
        axes = axes[pending_idx]
        keys = np.left_shift(pending_samples.along(axes), _VALUE_SHIFT, dtype=np.int64)
        keys |= base_keys
        splittable_idx, *split_stats = _find_best_thresholds(keys, nodes)
        better_idx = np.flatnonzero(split_stats[0] > gain[pending_idx[splittable_idx]])
        improved_nodes = pending_idx[splittable_idx[better_idx]]
        for column, values in zip(best, (axes[splittable_idx], *split_stats)):
            column[improved_nodes] = values[better_idx]
    return best


def _find_best_thresholds(
    keys: np.ndarray, level: ColumnArrays
) -> tuple[np.ndarray, ...]:
    """Return splittable nodes, their best gain, the codes around the split and left-child counts.

    Gain is convex over a run of one class, so a split between two untied samples of the same class
    is never optimal (Fayyad and Irani, "On the handling of continuous-valued attributes", 1992).
    """
    keys.sort()
    start_offsets = level["rows"].cumsum() - level["rows"]
    values = keys >> _VALUE_SHIFT
    tags = keys.astype(np.uint8)
    is_tied = values[1:] == values[:-1]
    is_boundary = ((tags[1:] ^ tags[:-1]) & 1).view(bool)
    is_boundary[1:] |= is_tied[:-1]
    is_boundary[:-1] |= is_tied[1:]
    is_boundary[start_offsets[1:] - 1] = False
    candidates = np.flatnonzero(is_boundary & ~is_tied)
    node_idx = keys[candidates] >> _OWNER_SHIFT
    running_counts = _PACKED_COUNTS_BY_TAG[keys & _TAG]
    running_counts[start_offsets[1:]] -= level["copies"][:-1]
    left_counts = running_counts.cumsum(out=running_counts)[candidates]
    parent_counts = [
        counts[node_idx] for counts in _unpack_class_counts(level["copies"])
    ]
    gains = gini_gain(
        _unpack_class_counts(left_counts), parent_counts, level["balance"][node_idx]
    )
    best_gain = np.full(len(start_offsets), -1.0)
    first_best_idx = np.full(len(start_offsets), len(candidates))
    np.maximum.at(best_gain, node_idx, gains)
    max_gain_idx = np.flatnonzero(gains == best_gain[node_idx])
    np.minimum.at(first_best_idx, node_idx[max_gain_idx], max_gain_idx)
    splittable_idx = np.flatnonzero(best_gain >= 0)
    best_idx = first_best_idx[splittable_idx]
    split_pos = candidates[best_idx]
    adjacent_codes = (
        values[pos].astype(np.uint32) for pos in (split_pos, split_pos + 1)
    )
    return (
        splittable_idx,
        best_gain[splittable_idx],
        *adjacent_codes,
        split_pos + 1 - start_offsets[splittable_idx],
        left_counts[best_idx],
    )


class TreeTraverser:
    """Routes points through trees of `splits.NODE_SCHEMA` rows, addressing nodes by index."""

    def __init__(self, nodes: Mapping[str, np.ndarray]) -> None:
        self.nodes = nodes
        self.locate = pd.Index(nodes["node"]).get_indexer
        self._splits = nodes["axis"] != LEAF
        self._axes = nodes["axis"].clip(0)
        # A leaf is its own child, so traversal can take several steps between checks for leaves.
        self._children = np.arange(len(self._splits)).repeat(2).reshape(-1, 2)
        internal_nodes = np.flatnonzero(self._splits)
        for side in range(2):
            self._children[internal_nodes, side] = self.locate(
                node_draw(nodes["node"][internal_nodes], side)
            )
        self._votes: dict[SplitLimits, np.ndarray] = {}

    def follow(self, start_nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point reaches from its start node."""
        leaves = start_nodes.copy()
        values = points.ravel()
        thresholds = self.nodes["cut"]
        children = self._children.ravel()
        for batch_start in range(0, len(start_nodes), CACHED_ROWS):
            node_idx = start_nodes[batch_start : batch_start + CACHED_ROWS]
            point_idx = np.arange(batch_start, batch_start + len(node_idx))
            while len(pending_idx := np.flatnonzero(self._splits[node_idx])):
                point_idx = point_idx[pending_idx]
                node_idx = node_idx[pending_idx]
                offsets = point_idx * points.shape[1]
                for _ in range(_TRAVERSAL_STEPS_PER_PASS):
                    goes_right = values.take(
                        offsets + self._axes.take(node_idx)
                    ) > thresholds.take(node_idx)
                    node_idx = children.take(2 * node_idx + goes_right)
                leaves[point_idx] = node_idx
        return leaves

    def vote(
        self,
        start_nodes: np.ndarray,
        points: np.ndarray,
        prunings: Sequence[SplitLimits],
    ) -> np.ndarray:
        """Return the pruned tree's vote for each set of limits (rows) and each point (columns)."""
        leaves = self.follow(start_nodes, points)
        return np.array([self._votes_under(limits)[leaves] for limits in prunings])

    def _votes_under(self, limits: SplitLimits) -> np.ndarray:
        """Return each node's vote under ``limits``; pruned nodes use their surviving ancestor's."""
        if limits not in self._votes:
            can_split = limits.allow(self.nodes["depth"], self.nodes["rows"])
            pruned_splits = np.flatnonzero(self._splits & ~can_split)
            terminal_idx = np.arange(len(can_split))
            terminal_idx[self._children[pruned_splits]] = pruned_splits[:, None]
            while not np.array_equal(
                ancestor_idx := terminal_idx[terminal_idx], terminal_idx
            ):
                terminal_idx = ancestor_idx
            self._votes[limits] = to_fixed_point_votes(
                self.nodes["share"][terminal_idx]
            )
        return self._votes[limits]
