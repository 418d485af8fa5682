"""Gamma distribution fitting and CDF on NumPy arrays, for use on executors. Spark provides neither."""

from __future__ import annotations

import numpy as np

# At or above this shape, the cube root of a gamma variable is normal to within 1e-6 (Wilson and Hilferty, 1931).
_NORMAL_APPROX_SHAPE = 10_000


def fit_shape(log_gap: np.ndarray) -> np.ndarray:
    """Estimate the maximum-likelihood shape from `log_gap` = log(mean(x)) - mean(log(x)), which must be positive."""
    shape = (3 - log_gap + np.sqrt((log_gap - 3) ** 2 + 24 * log_gap)) / (12 * log_gap)
    # The initial estimate is within 1.5 percent, and each iteration adds almost one digit of accuracy.
    for _ in range(14):
        shape *= _log_minus_digamma(shape) / log_gap
    return shape


def _log_minus_digamma(shape: np.ndarray) -> np.ndarray:
    """Compute log(shape) - digamma(shape) with the asymptotic series, shifting the argument up for accuracy."""
    shifted = shape + 10
    series = (
        1 / (2 * shifted)
        + 1 / (12 * shifted**2)
        - 1 / (120 * shifted**4)
        + 1 / (252 * shifted**6)
    )
    return (
        series
        + sum(1 / (shape + offset) for offset in range(10))
        - np.log1p(10 / shape)
    )


def gamma_cdf(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the CDF of the unit-scale gamma distribution at `x`."""
    probability = np.zeros(len(x))
    use_normal = shape >= _NORMAL_APPROX_SHAPE
    z = (
        (np.cbrt(x[use_normal] / shape[use_normal]) - 1 + 1 / (9 * shape[use_normal]))
        * 3
        * np.sqrt(shape[use_normal])
    )
    probability[use_normal] = _normal_cdf(z)
    use_series = ~use_normal & (x > 0)
    probability[use_series] = _power_series(shape[use_series], x[use_series])
    return probability


def _power_series(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    # Cap x where the CDF reaches 1 to ten decimal places; larger values would only need more terms.
    x = np.minimum(x, shape + 10 * np.sqrt(shape) + 25)
    term = np.exp(shape * np.log(x) - x - _log_gamma(shape + 1))
    total, n = term.copy(), 0
    while (term > 1e-17 * total).any():
        n += 1
        term *= x / (shape + n)
        total += term
    return np.minimum(total, 1)


def normal_quantile(probability: np.ndarray) -> np.ndarray:
    """Return the standard normal quantile. Probabilities within 1e-9 of 0 or 1 are clipped, giving about -6 and 6."""
    tail = np.maximum(np.minimum(probability, 1 - probability), 1e-9)
    # Start from Polya's approximation; each iteration of Halley's method triples the number of correct digits.
    z = -np.sqrt(-np.pi / 2 * np.log(4 * tail * (1 - tail)))
    for _ in range(5):
        step = (_normal_cdf(z) - tail) * np.sqrt(2 * np.pi) * np.exp(z**2 / 2)
        z -= step / (1 + z * step / 2)
    return np.where(probability > 0.5, -z, z)


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal CDF, using the fact that Z^2 / 2 is gamma-distributed with shape 1/2."""
    return (
        1
        + np.sign(z) * _power_series(np.full(len(z), 0.5), np.maximum(z**2 / 2, 1e-300))
    ) / 2


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute the log-gamma function with Stirling's series, shifting the argument up for accuracy."""
    shifted = x + 20
    series = (
        1 / (12 * shifted)
        - 1 / (360 * shifted**3)
        + 1 / (1260 * shifted**5)
        - 1 / (1680 * shifted**7)
    )
    shift_correction = np.log(
        np.prod([(x + offset) / shifted for offset in range(20)], axis=0)
    )
    return (
        (x - 0.5) * np.log(shifted)
        - shifted
        + np.log(2 * np.pi) / 2
        + series
        - shift_correction
    )
