"""Calendar expressions over date or timestamp columns.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names used by the default scheme (December to February is winter).
SEASONS = ["Winter", "Spring", "Summer", "Fall"]
# English day names, Monday first, as used for ordering weekday tables.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday(col) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(_c(col)).cast("int")


def season(col) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, otherwise Fall (from a date)."""
    m = F.month(_c(col))
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").otherwise("Fall"))


def season_of_month(m: Column) -> Column:
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").otherwise("Fall"))


def season_binned(col) -> Column:
    """Jan-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Autumn; December is null."""
    m = F.month(_c(col))
    return (F.when(m.isin(1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").when(m.isin(9, 10, 11), "Autumn"))


def day_name(col) -> Column:
    return F.date_format(_c(col), "EEEE")


def month_name(col) -> Column:
    return F.date_format(_c(col), "MMMM")


def iso_week(col) -> Column:
    return F.weekofyear(_c(col)).cast("int")


def is_weekend(col) -> Column:
    return (F.weekday(_c(col)) >= 5).cast("int")


def is_month_start(col) -> Column:
    return (F.dayofmonth(_c(col)) == 1).cast("int")


def is_month_end(col) -> Column:
    d = F.to_date(_c(col))
    return (d == F.last_day(d)).cast("int")


def cyc_sin(x: Column, period: float) -> Column:
    return F.sin(F.lit(2 * math.pi) * x / F.lit(float(period)))


def cyc_cos(x: Column, period: float) -> Column:
    return F.cos(F.lit(2 * math.pi) * x / F.lit(float(period)))


def weather_day(time_col="time") -> Column:
    """The day a daily-weather row describes.

    The stored time is the local midnight written in winter time, so in summer
    it reads 23:00 of the previous day; adding one hour lands on the right day.
    """
    return F.to_date(_c(time_col) + F.expr("INTERVAL 1 HOUR"))


def epoch_seconds(col) -> Column:
    """Seconds since 1970-01-01 of a wall-clock timestamp, free of any time zone."""
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), _c(col))


def from_epoch_seconds(col) -> Column:
    """The wall-clock timestamp ``col`` seconds after 1970-01-01 (no zone)."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=_c(col))
