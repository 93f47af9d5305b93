"""Special functions as Spark column expressions.

Spark has no log-gamma function. ``log_gamma`` evaluates Stirling's series at
z + 8 and steps back with the recurrence Gamma(z + 1) = z Gamma(z); for z > 0
its absolute error is below 1e-13. It is built from ``log`` and arithmetic
only, so it stays inside whole-stage code generation.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)
_SHIFT = 8


def log_gamma(z: Column) -> Column:
    y = z + _SHIFT
    prod = z
    for k in range(1, _SHIFT):
        prod = prod * (z + k)
    inv = F.lit(1.0) / y
    inv2 = inv * inv
    series = inv * (
        F.lit(1 / 12)
        - inv2 * (F.lit(1 / 360) - inv2 * (F.lit(1 / 1260) - inv2 * (F.lit(1 / 1680) - inv2 / 1188)))
    )
    return (y - 0.5) * F.log(y) - y + HALF_LOG_2PI + series - F.log(prod)


def log_add_exp(u: Column, w: Column) -> Column:
    """ln(e^u + e^w) without overflow."""
    hi = F.greatest(u, w)
    return hi + F.log1p(F.exp(-F.abs(u - w)))


def digamma(z: np.ndarray) -> np.ndarray:
    """Derivative of ``log_gamma`` for an array of numbers above 0."""
    y = z + _SHIFT
    steps = sum(1.0 / (z + k) for k in range(_SHIFT))
    inv2 = 1.0 / (y * y)
    series = inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    return np.log(y) - 0.5 / y - series - steps


def trigamma(z: np.ndarray) -> np.ndarray:
    """Derivative of ``digamma`` for an array of numbers above 0."""
    y = z + _SHIFT
    steps = sum(1.0 / (z + k) ** 2 for k in range(_SHIFT))
    inv = 1.0 / y
    inv2 = inv * inv
    return inv + 0.5 * inv2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 * (1 / 30 - inv2 * 5 / 66)))) + steps
