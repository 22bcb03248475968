"""Decision tree split rules, and the class histograms used to split a node of any size.

Each node has a 64-bit ID that seeds its child IDs and its feature order. A node evaluates the first
few features in that order, and the next few only if those are constant within the node. Candidate
thresholds are the midpoints between consecutive values; the one with the largest Gini impurity
decrease is chosen, taking the first on a tie. A tree is therefore fully determined by its rows and
its root ID, regardless of where each node is split.

Each row of a tree's bootstrap sample has its ``node``, that node's ``depth``, ``features``, its
``active`` and ``churned`` bootstrap counts, and ``balance``, the weight of the churned class.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np

from lapsewatch.models.bootstrap import node_draw

Values = TypeVar("Values", float, np.ndarray)

# A feature's values in ascending order, each with its row count and active and churned
# bootstrap counts.
ClassHistogram = tuple[np.ndarray, np.ndarray]

# A row goes to child 1 if feature ``axis`` exceeds ``cut``. ``share`` is the weighted churn rate.
NODE_SCHEMA = "node bigint, depth int, rows bigint, share double, axis int, cut double, gain double"
LEAF = -1

UNLIMITED_DEPTH = 2**30

# A node's random draws 0 and 1 are its child IDs; draws from this offset on order the features.
FEATURE_DRAW_OFFSET = 2

# With at least this many rows per distinct feature value, counting is faster than sorting.
_MIN_ROWS_PER_DISTINCT_VALUE = 8


class SplitLimits(NamedTuple):
    """Stopping criteria: a split needs a depth under ``max_depth`` and at least ``min_split`` rows."""

    max_depth: int = UNLIMITED_DEPTH
    min_split: int = 2

    def allow(self, depth: Values, rows: Values) -> Values:
        return (depth < self.max_depth) & (rows >= self.min_split)


class TreeParams(NamedTuple):
    """Split limits, candidate features per split (``tried``) and total features (``inputs``)."""

    limits: SplitLimits
    tried: int
    inputs: int

    def input_order(self, node_ids: np.ndarray) -> np.ndarray:
        return node_draw(
            node_ids[..., None], np.arange(self.inputs) + FEATURE_DRAW_OFFSET
        ).argsort()

    def may_split(self, depth: Values, counts: Sequence[Values]) -> Values:
        """Return whether nodes are impure and within limits, given (rows, active, churned) counts."""
        return self.limits.allow(depth, counts[0]) & (np.minimum(*counts[1:]) > 0)


def weighted_churn_probability(
    active: Values, churned: Values, balance: Values
) -> Values:
    return churned * balance / (churned * balance + active)


def gini_gain(
    lower: Sequence[Values], whole: Sequence[Values], balance: Values
) -> Values:
    """Return the weighted Gini impurity decrease of a split.

    ``lower`` and ``whole`` are the (active, churned) counts of the left child and of the parent.
    """
    left_weight = lower[0] + lower[1] * balance
    right_weight = (whole[0] - lower[0]) + (whole[1] - lower[1]) * balance
    cross_diff = lower[1] * balance * whole[0] - whole[1] * balance * lower[0]
    return (
        cross_diff
        * cross_diff
        / (left_weight * right_weight * (left_weight + right_weight))
    )


def encode_sort_keys(values: np.ndarray, payload: np.ndarray) -> np.ndarray:
    """Encode float32 ``values`` as order-preserving int64 keys, with ``payload`` in the low 32 bits.

    Sorting these keys is several times faster than an argsort of the values.
    """
    return flip_negative_bits(values.view(np.int32)).astype(np.int64) << 32 | payload


def tally(sort_keys: np.ndarray, copies: np.ndarray) -> ClassHistogram:
    """Build a class histogram from `encode_sort_keys` keys whose payload is the label."""
    values, run_starts, payload = _sort_and_find_runs(sort_keys | copies << 1)
    copies = payload >> 1
    churned = copies * (payload & 1)
    return values, _sum_runs(
        np.array([np.ones_like(payload), copies - churned, churned]), run_starts
    )


class HistogramBuilder:
    """Builds the class histogram of one feature for any subset of a block's rows.

    A low-cardinality feature is binned once, so a node's rows can be counted instead of sorted.
    """

    def __init__(self, values: np.ndarray, labels: np.ndarray) -> None:
        self._codes = encode_sort_keys(values, labels)
        self._distinct = np.unique(values)
        self._cells = None
        if len(self._distinct) * _MIN_ROWS_PER_DISTINCT_VALUE <= len(values):
            self._cells = np.searchsorted(self._distinct, values) * 2 + labels

    def of(self, rows: np.ndarray, copies: np.ndarray) -> ClassHistogram:
        if len(self._distinct) * _MIN_ROWS_PER_DISTINCT_VALUE > len(rows):
            return tally(self._codes.take(rows), copies)
        bins = self._cells.take(rows)
        num_bins = 2 * len(self._distinct)
        row_counts, class_counts = (
            np.bincount(bins, weights, num_bins) for weights in (None, copies)
        )
        counts = np.array(
            [row_counts[::2] + row_counts[1::2], class_counts[::2], class_counts[1::2]],
            np.int32,
        )
        non_empty = np.flatnonzero(counts[0])
        return self._distinct[non_empty], counts.take(non_empty, 1)


def partition_histogram(
    whole: ClassHistogram, edges: Sequence[float]
) -> Iterator[tuple[float, float, list[ClassHistogram]]]:
    """Range-partition a histogram at ``edges``, yielding each range's bounds and histogram parts.

    Counts on either side of a range are collapsed into one bin at the nearest value outside it,
    which is enough to evaluate any split within the range.
    """
    values, counts = whole
    edge_offsets = np.searchsorted(values, np.float32(edges)).tolist()
    bounds = zip([-np.inf, *edges, np.inf], [0, *edge_offsets, len(values)])
    for (low, start), (high, stop) in pairwise(bounds):
        range_counts = counts[:, start:stop]
        parts = [
            (
                values[start:stop],
                range_counts.astype(np.min_scalar_type(range_counts.max(initial=0))),
            )
        ]
        for nearest_idx, outside_counts in (
            (start - 1, counts[:, :start]),
            (stop, counts[:, stop:]),
        ):
            if outside_counts.size:
                parts.append(
                    (values[[nearest_idx]], outside_counts.sum(1, keepdims=True))
                )
        yield low, high, parts


def find_best_split(
    block_histograms: Sequence[list[ClassHistogram]],
    low: float,
    high: float,
    balance: float,
) -> dict:
    """Find a node's best split in one range by merging all blocks' `partition_histogram` parts.

    Only thresholds that directly follow a value in the range are considered. In the result,
    ``cut`` is the threshold, ``loss`` the negated gain, ``lower`` the left child's counts and
    ``whole`` the node's counts.
    """
    values, counts = (
        np.concatenate(arrays, -1) for arrays in zip(*sum(block_histograms, []))
    )
    values, run_starts, order = _sort_and_find_runs(
        encode_sort_keys(values, np.arange(len(values)))
    )
    cumulative_counts = counts.take(order, 1).cumsum(1, dtype=np.int64)
    total_counts = cumulative_counts[:, -1].tolist()
    start, stop = np.searchsorted(values[:-1], np.float32([low, high]))
    if start == stop:
        return {"loss": np.inf, "whole": total_counts}
    left_counts = cumulative_counts.take(run_starts[start + 1 : stop + 1] - 1, 1)
    gains = gini_gain(left_counts[1:].astype(float), total_counts[1:], balance)
    best_idx = gains.argmax()
    threshold = values[start + best_idx : start + best_idx + 2].mean(dtype=float)
    return {
        "loss": -gains[best_idx],
        "cut": threshold,
        "lower": left_counts[:, best_idx].tolist(),
        "whole": total_counts,
    }


def flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    """Map float32 bit patterns to order-preserving integers. The mapping is its own inverse."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


def _sort_and_find_runs(
    sort_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the keys in place and return the distinct values, their run starts and all payloads."""
    sort_keys.sort()
    value_bits = (sort_keys >> 32).astype(np.int32)
    run_starts = np.flatnonzero(np.append(True, value_bits[1:] != value_bits[:-1]))
    return (
        flip_negative_bits(value_bits[run_starts]).view(np.float32),
        run_starts,
        sort_keys.astype(np.int32),
    )


def _sum_runs(counts: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    run_ends = np.append(run_starts[1:], counts.shape[1]) - 1
    return np.diff(
        counts.cumsum(1, dtype=counts.dtype).take(run_ends, 1), prepend=np.int32(0)
    )
