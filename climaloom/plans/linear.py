"""Gram matrices (X'X) for least-squares regression and principal component analysis.

Spark aggregates any number of rows into a matrix whose size depends only on the number of variables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Number of input rows that a task converts to a dense block at a time.
_DENSE_ROWS = 1024

# Number of Gram matrix rows that a task computes or emits at a time.
_PRODUCT_ROWS = 128

_MAX_NEWTON_STEPS = 200


def cross_products(variables: Sequence[str]) -> Column:
    """Aggregate a few double columns or SQL expressions into the upper triangle of X'X, in row-major order."""
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(variables, 2)
    )
    return expr(f"array({sums})")


def to_symmetric_matrices(triangles: np.ndarray, size: int) -> np.ndarray:
    """Expand the upper triangles from `cross_products` into symmetric matrices, preserving any leading axes."""
    matrices = np.empty((*triangles.shape[:-1], size, size))
    rows, columns = np.triu_indices(size)
    matrices[..., rows, columns] = matrices[..., columns, rows] = triangles
    return matrices


def compute_gram_matrix(sparse_rows: DataFrame, labels: np.ndarray) -> np.ndarray:
    """Compute X'X of a tall matrix with sorted column `labels`. Each row has an `entries` array of (`label`, `value`)."""
    size = len(labels)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = np.zeros((size, size))
        for batch in batches:
            for start in range(0, batch.num_rows, _DENSE_ROWS):
                block = batch.column("entries").slice(start, _DENSE_ROWS)
                entries = block.flatten()
                active_cols, col_idx = np.unique(
                    np.searchsorted(labels, entries.field("label")), return_inverse=True
                )
                dense = np.zeros((len(block), len(active_cols)))
                row_idx = np.repeat(
                    np.arange(len(block)), block.value_lengths().to_numpy()
                )
                dense[row_idx, col_idx] = entries.field("value").to_numpy()
                for offset in range(0, len(active_cols), _PRODUCT_ROWS):
                    chunk = slice(offset, offset + _PRODUCT_ROWS)
                    partial[np.ix_(active_cols[chunk], active_cols[offset:])] += (
                        dense[:, chunk].T @ dense[:, offset:]
                    )
        for offset in range(0, size, _PRODUCT_ROWS):
            upper = np.triu(partial[offset : offset + _PRODUCT_ROWS], offset)
            i, j = np.nonzero(upper)
            yield pa.record_batch({"i": offset + i, "j": j, "product": upper[i, j]})

    partials = sparse_rows.select("entries").mapInArrow(
        compute_partial_gram, "i long, j long, product double"
    )
    totals = partials.groupBy("i", "j").agg(F.sum("product")).toArrow()
    i, j, products = (column.to_numpy() for column in totals.columns)
    gram = np.zeros((size, size))
    gram[i, j] = gram[j, i] = products
    return gram


def fit_ridge_weights(gram: np.ndarray, penalty: float | np.ndarray) -> np.ndarray:
    """Fit ridge weights from a Gram matrix whose last variable is the target. All are 0 if the input had no rows.

    Weights are rounded to six decimals so that Spark's floating-point summation order doesn't affect predictions.
    """
    n_features = len(gram) - 1
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(n_features), gram[:-1, -1]
    ).round(6)


def fit_logistic_weights(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method, on distinct examples weighted by their `counts`."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (counts * (labels - probability)) - penalty * weights
        hessian = (features.T * (counts * probability * (1 - probability))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        # Damp the update, since a full Newton step can overshoot far from the optimum.
        weights += step / max(1.0, np.abs(features @ step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, penalty: float = 1.0
) -> Column:
    """Fit ridge regression on a few non-null features in one aggregation and return the prediction expression."""
    variables = [*features, target]
    sums = np.array(
        [total or 0.0 for total in df.agg(cross_products(variables)).first()[0]]
    )
    return weighted_sum(
        features,
        fit_ridge_weights(to_symmetric_matrices(sums, len(variables)), penalty),
    )


def weighted_sum(features: Sequence[str], weights: np.ndarray) -> Column:
    """Return a linear model's weighted sum of features as a column expression."""
    return expr(
        " + ".join(
            f"{weight:.6f}D * {feature}"
            for feature, weight in zip(features, weights, strict=True)
        )
    )
