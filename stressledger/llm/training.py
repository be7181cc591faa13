"""Shared training utilities for the small models: bounded sampling and an Adam optimizer."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, xxhash64


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows by hash, independent of row order and partitioning."""
    row_hash = xxhash64(*df.columns)
    # Filter out most rows before the shuffle so that the final distinct and sort stay small.
    fraction = (2 * max_rows + 100) / max(
        df.agg(approx_count_distinct(row_hash)).first()[0], 1
    )
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam from zero-initialized weights, decaying the learning rate linearly to zero."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights
