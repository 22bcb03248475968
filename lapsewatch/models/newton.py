"""Newton solver that fits many logistic regression models in a few shared passes over the data.

MLlib fits one model at a time, with one pass per iteration. A single very large account makes
frequency, spend and tickets nearly collinear, and each fit then takes hundreds of passes. Newton's
method is robust to this ill-conditioning. Each pass is one aggregation for all settings and folds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.operators.cells import FEATURES, to_feature_matrix

# A model has converged when the expected decrease is below this fraction of its initial objective.
_TOLERANCE = 1e-9
_MAX_REWEIGHTING_STEPS = 200
_EPSILON = 1e-10


def minimise(
    train_df: DataFrame,
    num_folds: int,
    num_features: int,
    c: np.ndarray,
    is_l1: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Return coefficients fitted on the ``fold``, ``features``, ``label`` and ``weight`` columns.

    ``c`` and ``is_l1`` hold one value per setting. All other arrays in this module are indexed by
    fold, setting and term, where the last term is the intercept.
    """
    cached_df = train_df.select("fold", FEATURES, "label", "weight").persist()
    try:
        return _descend(cached_df, num_folds, num_features, c, is_l1, max_iterations)
    finally:
        cached_df.unpersist()


def _descend(
    train_df: DataFrame,
    num_folds: int,
    num_features: int,
    c: np.ndarray,
    is_l1: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    best_terms = np.zeros((num_folds, len(c), num_features + 1))
    step = np.zeros_like(best_terms)
    best_objective = np.full(best_terms.shape[:2], np.inf)
    tolerance = None
    expected_decrease = best_objective.copy()
    for _ in range(max_iterations):
        candidate = best_terms + step
        sums = _sum_derivatives(train_df, candidate) * c[:, None, None]
        hessian = sums[..., :-1, :-1]
        gradient = sums[..., :-1, -1]
        loss = sums[..., -1, -1]
        objective = loss + _penalty(candidate, is_l1)
        tolerance = objective * _TOLERANCE if tolerance is None else tolerance
        next_step = _newton_step(candidate, gradient, hessian, is_l1)
        next_decrease = (
            _penalty(candidate, is_l1)
            - _penalty(candidate + next_step, is_l1)
            - np.vecdot(gradient, next_step)
        )
        # Backtracking line search: if a step increased the objective, retry at half the step size.
        improved = objective <= best_objective
        best_terms[improved], best_objective[improved] = (
            candidate[improved],
            objective[improved],
        )
        step = np.where(improved[..., None], next_step, step / 2)
        expected_decrease = np.where(improved, next_decrease, expected_decrease / 2)
        if (expected_decrease <= tolerance).all():
            break
    return best_terms


def _penalty(terms: np.ndarray, is_l1: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(terms[..., :-1])
    return np.where(is_l1, magnitudes.sum(-1), (magnitudes * magnitudes).sum(-1) / 2)


def _newton_step(
    terms: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, is_l1: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the penalty plus the quadratic approximation of the loss.

    An L1 penalty is approximated by iteratively reweighted L2 penalties. One sweep of coordinate
    descent then sets the near-zero coefficients to exactly 0.
    """
    rhs = hessian @ terms[..., None] - gradient[..., None]
    l2_weights = np.ones_like(terms)
    identity = np.eye(terms.shape[-1])
    for _ in range(_MAX_REWEIGHTING_STEPS if is_l1.any() else 1):
        l2_weights[..., -1] = _EPSILON
        solution = np.linalg.solve(hessian + l2_weights[..., None] * identity, rhs)[
            ..., 0
        ]
        l2_weights = np.where(
            is_l1[:, None], 1 / np.maximum(np.abs(solution), _EPSILON), 1.0
        )
    for j in range(terms.shape[-1] - 1):
        diagonal = hessian[..., j, j]
        residual = (
            rhs[..., j, 0]
            - np.vecdot(hessian[..., j, :], solution)
            + diagonal * solution[..., j]
        )
        soft_thresholded = (residual - np.clip(residual, -1, 1)) / np.maximum(
            diagonal, _EPSILON
        )
        solution[..., j] = np.where(is_l1, soft_thresholded, solution[..., j])
    return solution - terms


def _sum_derivatives(train_df: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Aggregate the log loss and its derivatives as ``[[Hessian, gradient], [0, loss]]`` per model."""
    partial_sums_df = train_df.mapInArrow(
        partial(_partition_sums, terms), "entry bigint, part double"
    )
    flat_indices, values = (
        partial_sums_df.groupBy("entry").sum("part").toArrow().columns
    )
    sums = _empty_sums(terms)
    sums.flat[flat_indices.to_numpy()] = values.to_numpy()
    return sums


def _partition_sums(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = _empty_sums(terms)
    for batch in batches:
        folds, labels, weights = (
            batch[name].to_numpy() for name in ("fold", "label", "weight")
        )
        for fold in np.unique(folds):
            fold_mask = folds == fold
            features = to_feature_matrix(batch[FEATURES].filter(fold_mask))
            # Pad with zeros, since a fold whose encoder saw fewer levels has fewer features.
            x = np.pad(features, ((0, 0), (0, terms.shape[-1] - features.shape[1])))
            x[:, -1], y, weight = 1, labels[fold_mask], weights[fold_mask]
            for model_sums, margin in zip(sums[fold], terms[fold] @ x.T):
                prob = (1 + np.tanh(margin / 2)) / 2
                model_sums[:-1, :-1] += (x.T * (weight * prob * (1 - prob))) @ x
                model_sums[:-1, -1] += (weight * (prob - y)) @ x
                model_sums[-1, -1] += weight @ np.logaddexp(
                    0, np.where(y, -margin, margin)
                )
    yield pa.record_batch({"entry": np.flatnonzero(sums), "part": sums[sums != 0]})


def _empty_sums(terms: np.ndarray) -> np.ndarray:
    num_folds, num_settings, num_terms = terms.shape
    return np.zeros((num_folds, num_settings, num_terms + 1, num_terms + 1))
