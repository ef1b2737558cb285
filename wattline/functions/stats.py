"""Distribution functions written as Spark expressions, for statistics that
are computed on already-aggregated rows."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Steps of the continued fraction; it settles within a few times the square root of the degrees of freedom.
STEPS = 2_000
TINY = 1e-300


def _log_gamma(z: Column) -> Column:
    """Logarithm of the gamma function for positive ``z``: Stirling's series at ``z + 8``."""
    x = z + 8.0
    series = 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5) - 1 / (1680 * x ** 7)
    below = z
    for k in range(1, 8):
        below = below * (z + k)
    return (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + series - F.log(below)


def _away_from_zero(x: Column) -> Column:
    return F.when(F.abs(x) < TINY, F.lit(TINY)).otherwise(x)


def _beta_fraction(a: Column, b: Column, x: Column) -> Column:
    """Continued fraction of the incomplete beta function (Lentz's method)."""
    def step(s, k):
        even = k * (b - k) * x / ((a + 2 * k - 1) * (a + 2 * k))
        odd = -(a + k) * (a + b + k) * x / ((a + 2 * k) * (a + 2 * k + 1))
        d1, c1 = 1 / _away_from_zero(1 + even * s["d"]), _away_from_zero(1 + even / s["c"])
        half = F.struct(d1.alias("d"), c1.alias("c"), (s["h"] * d1 * c1).alias("h"))
        return F.aggregate(F.array(odd), half, lambda t, e: F.struct(
            (1 / _away_from_zero(1 + e * t["d"])).alias("d"), _away_from_zero(1 + e / t["c"]).alias("c"),
            (t["h"] / _away_from_zero(1 + e * t["d"]) * _away_from_zero(1 + e / t["c"])).alias("h")))
    d = 1 / _away_from_zero(1 - (a + b) * x / (a + 1))
    start = F.struct(d.alias("d"), F.lit(1.0).alias("c"), d.alias("h"))
    steps = F.transform(F.sequence(F.lit(1), F.lit(STEPS)), lambda k: k.cast("double"))
    return F.aggregate(steps, start, step, lambda s: s["h"])


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: the regularised incomplete beta function
    of ``dof / 2`` and one half at ``dof / (dof + t * t)``, for any number of
    degrees of freedom.  Far tails keep their relative precision."""
    v = dof.cast("double")
    a, b = v / 2, F.lit(0.5)
    x, y = v / (v + t * t), t * t / (v + t * t)
    front = F.exp(_log_gamma(a + b) - _log_gamma(a) - _log_gamma(b) + a * -F.log1p(t * t / v) + b * F.log(y))
    tail = F.when(x < (a + 1) / (a + b + 2), front * _beta_fraction(a, b, x) / a).otherwise(
        1 - front * _beta_fraction(b, a, y) / b)
    return (F.when(t.isNull() | v.isNull() | (v < 1), F.lit(None).cast("double")).when(t == 0, F.lit(1.0)).otherwise(tail))
