"""Parsing of text exports: timestamps with bare-date midnights and numbers
with a decimal comma.  Failures give null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp layouts: a bare ISO date (midnight) or date and time.
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A plain decimal number once the comma is read as a point.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed(col) -> Column:
    """Text without leading and trailing white space of any sort."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def parse_wallclock(col) -> Column:
    """``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` to timestamp_ntz; else null."""
    s = _trimmed(col)
    ok = s.rlike(DATE_ONLY) | s.rlike(DATE_TIME)
    return F.when(ok, s.try_cast("timestamp_ntz"))


def parse_decimal_comma(col) -> Column:
    """Text like ``7,24`` to 7.24; anything that is not then a number gives null."""
    s = F.translate(_trimmed(col), ",", ".")
    return F.when(s.rlike(NUMBER), s.try_cast("double"))
