"""Numeric helpers that are safe under ANSI mode and match the NumPy/pandas
conventions the analyses are defined with."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The smallest positive double step pandas/NumPy use to guard a MAPE division.
MAPE_EPS = 2.220446049250313e-16


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col) -> Column:
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(col, is_double: bool) -> Column:
    c = _c(col)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def round_half_even(col, places: int) -> Column:
    """NumPy-style rounding: half-to-even on the scaled double (0.125 -> 0.12)."""
    scale = float(10 ** places)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def pearson(x, y) -> Column:
    """Pearson r over pairs where both are non-null; null for a constant side or n < 2.

    Built from the regression moments, which never divide by zero under ANSI.
    """
    x, y = _c(x), _c(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def hdd(t, base: float = 18.0) -> Column:
    """Heating degree days, null when the temperature is null."""
    t = _c(t)
    return F.when(t.isNotNull(), F.greatest(F.lit(base) - t, F.lit(0.0)))


def cdd(t, base: float = 21.0) -> Column:
    """Cooling degree days, null when the temperature is null."""
    t = _c(t)
    return F.when(t.isNotNull(), F.greatest(t - F.lit(base), F.lit(0.0)))


def pct_of(diff, base) -> Column:
    """100 * diff / base, null when base is 0 or null."""
    return F.try_divide(F.lit(100.0) * _c(diff), _c(base))
