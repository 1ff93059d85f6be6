"""Shared classifier training utilities: bounded class-balanced sampling and an L-BFGS optimizer."""

import math
import warnings
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    xxhash64,
)

MAX_CLASSES = 1000
_HASH_RANGE = 1 << 60
# Downsampling keeps this multiple of a class's quota, so random variation rarely leaves too few.
_OVERSAMPLING_FACTOR = 1.2
# Quotas are filled from hash buckets of about this many rows, so no task receives an entire class.
_LANE_ROWS = 64


class ConvergenceError(RuntimeWarning):
    """Warning issued when optimization stops before converging."""


def balanced_sample(df: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct labelled rows, with an equal quota (minimum 1) per label.

    Rows are selected by a hash of all their columns, so the sample is independent of partitioning,
    duplicate rows count once, and null or duplicate ids are safe. Each class is downsampled
    map-side, so only about its quota is shuffled, regardless of class size.
    """
    labelled = df.filter(col(label).isNotNull())
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    class_sizes = (
        labelled.groupBy(label)
        .agg(count_distinct(row_hash))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} values")
    if not class_sizes:
        return labelled
    quota = max(max_rows // len(class_sizes), 1)
    class_size = map_from_arrays(*(lit(list(values)) for values in zip(*class_sizes)))[
        col(label)
    ]
    num_buckets = math.ceil(quota / _LANE_ROWS)
    downsampled = labelled.filter(
        row_hash / _HASH_RANGE * class_size < _OVERSAMPLING_FACTOR * quota + 20
    ).distinct()
    bucket_window = Window.partitionBy(label, row_hash % num_buckets).orderBy(
        row_hash, *df.columns
    )
    rank = (row_number().over(bucket_window) - 1) * num_buckets + row_hash % num_buckets
    flagged = downsampled.select(
        struct("*"), (rank < quota) | (class_size <= quota)
    ).toDF("row", "kept")
    return flagged.filter("kept").select("row.*")


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int = 300,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimize an objective that returns its value and gradient, using L-BFGS.

    Stops when a step's relative improvement is within ``tolerance``. If it exhausts ``steps`` or
    the line search fails first, it warns with ``ConvergenceError`` and returns the best point.
    """
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        delta_x = -_compute_lbfgs_step(gradient, history)
        for _ in range(40):
            next_loss, next_gradient = objective(x + delta_x)
            if next_loss <= loss + 1e-4 * (gradient @ delta_x):
                break
            delta_x = delta_x / 2
        else:
            break
        if delta_x @ (next_gradient - gradient) > 1e-12:
            history.append((delta_x, next_gradient - gradient))
        improvement = loss - next_loss
        x = x + delta_x
        loss = next_loss
        gradient = next_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            return x
    grad_norm = np.linalg.norm(gradient)
    warnings.warn(
        f"the fit ended at {loss:.6g} on a slope of {grad_norm:.3g}",
        ConvergenceError,
        2,
    )
    return x


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step
