"""Statistical column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun 26.2.17: coefficients of the polynomial in t = 1 / (1 + p x)
# approximating the upper tail of the standard normal distribution (error < 7.5e-8).
AS_P = 0.2316419
AS_B = [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429]


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF of ``z``, as a JVM-side expression."""
    x = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * x)
    poly = F.lit(0.0)
    for b in reversed(AS_B):
        poly = (poly + F.lit(b)) * t
    density = F.exp(-(x * x) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    upper = density * poly
    return F.when(z >= 0, F.lit(1.0) - upper).otherwise(upper)


def normal_cdf_py(z: float) -> float:
    """The same approximation in Python, for checks."""
    x = abs(z)
    t = 1.0 / (1.0 + AS_P * x)
    poly = 0.0
    for b in reversed(AS_B):
        poly = (poly + b) * t
    upper = math.exp(-x * x / 2.0) / math.sqrt(2.0 * math.pi) * poly
    return 1.0 - upper if z >= 0 else upper
