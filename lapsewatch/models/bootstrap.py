"""Seeded random draws for forests, computed in NumPy to match Spark's ``xxhash64``.

Each task computes bootstrap counts for its own rows, so rows are not replicated per tree.
"""

import numpy as np

from lapsewatch.functions.draws import POISSON_CDF

# The five XXH64 primes, and the seed that Spark uses.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_SPARK_SEED = 42


def node_draw(nodes: np.ndarray, draw_index: np.ndarray) -> np.ndarray:
    """Return each node's deterministic pseudorandom value for ``draw_index``."""
    return _hash_longs(nodes ^ draw_index, _SPARK_SEED)


def roots(group: int, num_trees: int) -> np.ndarray:
    """Return the root node ID of each tree in a group: the hash of the group and tree number."""
    state = _as_uint64(_hash_longs(group, _SPARK_SEED)) + (_P5 + 4)
    state = state ^ np.arange(1, num_trees + 1, dtype=np.uint64) * _P1
    return _avalanche((state << 23 | state >> 41) * _P2 + _P3)


def copies(salt: int, root: np.ndarray | int, example_ids: np.ndarray) -> np.ndarray:
    """Return each example's bootstrap count for the tree at ``root``.

    Matches `draws.poisson_draw` of the root and example ID, with ``salt`` from `draws.salt`.
    """
    uniforms = (
        _as_uint64(_hash_longs(example_ids, _hash_longs(root, salt))) >> 11
    ) / float(2**53)
    counts = np.zeros(uniforms.shape, np.int8)
    max_uniform = uniforms.max()
    for threshold in POISSON_CDF:
        if threshold <= max_uniform:
            counts += uniforms >= threshold
    return counts


def _hash_longs(values: np.ndarray | int, seeds: np.ndarray | int) -> np.ndarray:
    lane = _as_uint64(values) * _P2
    state = (lane << 31 | lane >> 33) * _P1 ^ _as_uint64(seeds) + (_P5 + 8)
    return _avalanche((state << 27 | state >> 37) * _P1 + _P4)


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return (state ^ state >> 32).view(np.int64)


def _as_uint64(values: np.ndarray | int) -> np.ndarray:
    return np.atleast_1d(np.asarray(values, np.int64)).view(np.uint64)
