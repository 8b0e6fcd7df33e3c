"""Vectorized quantile function for the beta distribution."""

import math

import numpy as np

BISECTION_ITERATIONS = 32
MAX_TERMS = 400
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute the inverse CDF at `probability` for each pair of shape parameters, using bisection."""
    log_beta = _log_gamma(alpha) + _log_gamma(beta) - _log_gamma(alpha + beta)
    x = np.full(len(alpha), 0.5)
    for iteration in range(2, BISECTION_ITERATIONS):
        # The continued fraction converges quickly below the mean; above it, use the symmetry relation.
        reflected = x > (alpha + 1) / (alpha + beta + 2)
        a, b, z = np.where(reflected, (beta, alpha, 1 - x), (alpha, beta, x))
        tail = (
            np.exp(a * np.log(z) + b * np.log1p(-z) - log_beta)
            / a
            / _continued_fraction(a, b, z)
        )
        x += np.sign(probability - np.where(reflected, 1 - tail, tail)) / 2**iteration
    return x


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction 1 + d1 / (1 + d2 / ...) of the incomplete beta function."""
    value = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    for n in range(1, MAX_TERMS):
        m = n // 2
        factor = -(a + m) * (a + b + m) if n % 2 else m * (b - m)
        term = factor * x / ((a + n - 1) * (a + n))
        c, d = 1 + term / c, 1 / (1 + term * d)
        value *= c * d
        if n % 2 and np.all(np.abs(c * d - 1) < 1e-13):
            break
    return value
